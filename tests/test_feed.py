"""Feed parsing, daily file selection, the mark, id assignment and the quality report.

All feed lines below are invented for the tests.
"""

from __future__ import annotations

import datetime as dt
import itertools

from pyspark.sql import functions as F

from chainyard.operators import events as E
from tests.helpers import feed, log, ts


def line(t, kind="SalesOrderCreated", payload='{"order_id": "x"}'):
    return f'{{"timestamp": "{t}", "event_type": "{kind}", "payload": {payload}}}'


def test_parse_keeps_only_single_objects(spark):
    good = line("2024-01-01T00:00:00Z")
    rows = feed(spark, [
        ("a.jsonl", 1, ""),
        ("a.jsonl", 2, "   \t　 "),
        ("a.jsonl", 3, good[:-5]),                     # cut off
        ("a.jsonl", 4, good + good),                   # two glued records
        ("a.jsonl", 5, good + " ]"),                   # trailing text
        ("a.jsonl", 6, '{"a": 1, "a": 2}'),            # repeated member
        ("a.jsonl", 7, '{"a": NaN}'),
        ("a.jsonl", 8, "[1, 2]"),
        ("a.jsonl", 9, '"text"'),
        ("a.jsonl", 10, "null"),
        ("a.jsonl", 11, "  " + good + " \t"),
        ("a.jsonl", 12, "{}"),
    ])
    parsed = {r.line_no: r for r in E.parse_feed_lines(rows).collect()}
    assert sorted(parsed) == [11, 12]
    assert parsed[11].ts_text == "2024-01-01T00:00:00Z" and parsed[11].event_type == "SalesOrderCreated"
    assert parsed[11].payload == '{"order_id":"x"}'
    assert parsed[12].ts_text is None and parsed[12].payload is None


def test_daily_file_selection(spark):
    names = spark.createDataFrame(
        [(n,) for n in ["2024-01-01.jsonl", "2024-01-02.jsonl", "2024-02-30.jsonl", "history.jsonl",
                        "2024-01-03.jsonl.part", "20240104.jsonl", "2024-1-05.jsonl"]],
        "file_name string",
    )
    mark_time = ts("2024-01-02T05:00:00Z").replace(tzinfo=dt.timezone.utc)
    mark = E.Mark(int(mark_time.timestamp() * 1_000_000), 10)
    got = sorted(r.file_name for r in E.select_daily_files(names, mark).collect())
    assert got == ["2024-01-02.jsonl"]
    everything = sorted(r.file_name for r in E.select_daily_files(names, E.Mark(None, 0)).collect())
    assert everything == ["2024-01-01.jsonl", "2024-01-02.jsonl"]


def _mark(spark, when):
    return E.read_mark(log(spark, [(100, when, "SalesOrderCreated", None)]))


def test_mark_is_strict_and_bad_times_drop(spark):
    mark = _mark(spark, "2024-01-02T05:00:00Z")
    rows = feed(spark, [
        ("2024-01-02.jsonl", 1, line("2024-01-02T04:59:59Z")),
        ("2024-01-02.jsonl", 2, line("2024-01-02T05:00:00Z")),
        ("2024-01-02.jsonl", 3, line("2024-01-02T07:00:00+02:00")),   # equals the mark
        ("2024-01-02.jsonl", 4, line("2024-01-02 05:00:01")),
        ("2024-01-02.jsonl", 5, line("now")),
        ("2024-01-02.jsonl", 6, line("2024-01-02T05:00:00.5Z")),
        ("2024-01-02.jsonl", 7, line("2024-01-02T05:00:00.5Z")),
    ])
    out = {r.line_no: r.reason for r in E.line_outcomes(rows, mark).collect()}
    assert out == {1: "late", 2: "late", 3: "late", 4: None, 5: "bad_time", 6: None, 7: None}
    kept = E.new_log_records(E.kept_records(E.line_outcomes(rows, mark)), mark.max_event_id)
    ids = {r.line_no: r.event_id for r in kept.collect()}
    assert ids == {4: 101, 6: 102, 7: 103}


def test_ids_follow_file_then_line_order_brute_force(spark):
    # Invented lines over three files, with gaps in line numbers and repeated copies.
    data = []
    for f, n in itertools.product(["2024-01-03.jsonl", "2024-01-01.jsonl", "2024-01-02.jsonl"], range(1, 40, 3)):
        data.append((f, n * 70001, line("2024-01-01T00:00:00Z")))
    data.append(("2024-01-02.jsonl", 70001, line("2024-01-01T00:00:00Z")))
    rows = feed(spark, data).withColumn("extra", F.lit(None).cast("string"))
    recs = E.assign_event_ids(rows.select("file_name", "line_no", "line"), 500).collect()
    got = sorted((r.file_name, r.line_no, r.event_id) for r in recs)
    expected = sorted(data, key=lambda r: (r[0].encode(), r[1]))
    assert [g[2] for g in sorted(got, key=lambda g: g[2])] == list(range(501, 501 + len(data)))
    ordered = sorted(got, key=lambda g: g[2])
    assert [(g[0], g[1]) for g in ordered] == [(e[0], e[1]) for e in expected]


def test_quality_report_law(spark):
    mark = _mark(spark, "2024-01-02T05:00:00Z")
    rows = feed(spark, [
        ("2024-01-02.jsonl", 1, ""),
        ("2024-01-02.jsonl", 2, "{oops"),
        ("2024-01-02.jsonl", 3, line("x2024")),
        ("2024-01-02.jsonl", 4, line("2024-01-01T00:00:00Z")),
        ("2024-01-02.jsonl", 5, line("2024-01-03T00:00:00Z")),
        ("notes.jsonl", 1, line("2024-01-03T00:00:00Z")),
    ])
    report = {r.file_name: r for r in E.feed_quality_report(E.line_outcomes(rows, mark)).collect()}
    r = report["2024-01-02.jsonl"]
    assert r.selected and (r.total_lines, r.blank_lines, r.rejected_lines, r.bad_time_rows, r.late_rows, r.kept_rows) == (5, 1, 1, 1, 1, 1)
    n = report["notes.jsonl"]
    assert not n.selected and n.kept_rows == 0 and n.total_lines == 1


def test_high_water_mark_empty_log(spark):
    empty = log(spark, [])
    row = E.high_water_mark(empty).collect()[0]
    assert row.mark is None and row.mark_date is None
