"""Payload profiles and repeated events against plain Python; all events are made up for the test."""

from __future__ import annotations

import json
import random
from collections import defaultdict

from pyspark.sql import functions as F

from chainyard.operators.events import repeated_events
from chainyard.operators.profiles import daily_profiles, merged_profile
from tests.helpers import log


def day(n):
    return f"2024-01-{n:02d}T05:00:00Z"


def test_merged_days_equal_the_whole(spark):
    rng = random.Random(3)
    rows = [
        (i, day(rng.randint(1, 9)), "A", {"n": rng.gauss(0, 50), "k": rng.choice([1, 2, "1", None]), "wide": f"v{i}"} | ({"Rare": i} if i % 99 == 0 else {}))
        for i in range(4000)
    ]
    rows += [(5000, day(1), "B", '{"n": 4, "": [1, 2]}'), (5001, day(2), "B", '{"n": 4.0, "": [1,2], "x": null}'), (5002, day(3), "B", '{"n": "4"}')]
    rows += [(5003, day(1), "B", "[1]"), (5004, day(1), "B", None), (5005, day(1), "B", '{"n": 1'), (5006, day(1), "C", "7"), (5007, day(1), "B", '{} {"n": 2}')]
    days = daily_profiles(log(spark, rows)).cache()
    for last in (9, 4):
        got = {(r.event_type, r.payload_key): r for r in merged_profile(days.where(F.dayofmonth("day") <= last)).collect()}
        events, values = defaultdict(int), defaultdict(list)
        for i, when, kind, payload in rows:
            payload = json.loads(payload) if i in (5000, 5001, 5002) else payload
            if isinstance(payload, dict) and when <= day(last):
                events[kind] += 1
                for key, value in payload.items():
                    values[kind, key].append(value)
        assert got.keys() == values.keys()
        for (kind, key), found in values.items():
            row, filled = got[kind, key], [v for v in found if v is not None]
            numbers = sorted(v for v in filled if isinstance(v, (int, float)))
            assert (row.event_count, row.filled_count) == (events[kind], len(filled))
            distinct = len({json.dumps(float(v) if isinstance(v, int) else v) for v in filled})
            assert abs(row.distinct_values - distinct) <= 0.05 * distinct
            if not numbers:
                assert row[5:] == (None, None, None)
                continue
            assert (row.smallest_number, row.largest_number) == (numbers[0], numbers[-1])
            assert sum(v < row.median_number for v in numbers) <= 0.51 * len(numbers)
            assert sum(v > row.median_number for v in numbers) <= 0.51 * len(numbers)


def test_repeated_events_compare_by_value(spark):
    rows = [
        (1, day(1), "A", '{"a": 1, "b": [1, 2]}'), (2, day(1), "A", '{"b":[1,2],"a":1.0}'), (3, day(1), "A", '{"b":[2,1],"a":1}'),
        (4, day(2), "A", '{"a": 1, "b": [1, 2]}'), (5, day(1), "a", '{"a": 1, "b": [1, 2]}'), (6, day(1), "A", None), (7, day(1), "A", "null"),
        (8, day(1), "A", '{"a": 1, "b": [1, 2], "c": null}'), (9, day(1), "A", "no JSON"), (10, day(1), "A", "no  JSON"), (11, day(1), "A", "no JSON"),
        (12, day(1), "A", '{"a": 1e0, "b": [1, 2]}'), (13, day(1), "A", ""),
    ]
    table = log(spark, rows)
    removed = {r.event_id: r.kept_event_id for r in repeated_events(table).collect()}
    assert removed == {2: 1, 12: 1, 7: 6, 11: 9}
    assert repeated_events(table.where(~F.col("event_id").isin(*removed))).isEmpty()


def test_field_values_are_not_parsed_again(spark, capsys):
    """Each payload is checked and parsed once; its fields' values come from there."""
    spark.conf.set("spark.sql.debug.maxToStringFields", 1000)
    try:
        daily_profiles(log(spark, [])).explain("cost")
    finally:
        spark.conf.unset("spark.sql.debug.maxToStringFields")
    optimized = capsys.readouterr().out.split("== Physical Plan ==")[0]
    assert optimized.count("lengthOfJsonArray") == 2
