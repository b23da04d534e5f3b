"""Records that the daily load lost: found by value, appended once. All feed lines are invented."""

from __future__ import annotations

import json

import pytest

from chainyard.functions.canonical_json import canonical_json
from chainyard.plans import jobs as J
from chainyard.session import fresh_folder
from chainyard.sources.warehouse import Warehouse
from tests.helpers import feed, log

SAME_VALUES = [
    ['{"a": 4, "b": [1, 2.50]}', '{ "b":[1.0,2.5] ,"a":4.00}', r'{"a":4e0,"b":[10e-1,25E-1]}'],
    ["1e10", "10000000000", "10000000000.0"], ["2e-9", "0.000000002", "0.0000000020"], ["1e30", "1" + "0" * 30],
    ['"4.0"'], ['"1.0E10"'], ['"4"'], ['{"a":4,"b":[2.5,1]}'], ['{"A":4,"b":[1,2.5]}'], ['{"a":4,"b":[1,2.5],"c":null}'],
    [None, "null", " null "], ['"null"'], ["[]"], ["{}"], ["{"], ["{ "], ['{"a":1} x'], ['{"a":1}'], ["-1.5e3", "-1500"],
    ['{"x":"say \\"1.0E5\\" - 7","n":1e5}', '{"n":100000,"x":"say \\"1.0E5\\" - 7"}'], ["0", "0.0", "-0", "0e5"],
]


def test_equal_values_have_one_text(spark):
    texts = spark.createDataFrame([(i, t) for i, group in enumerate(SAME_VALUES) for t in group], "i int, t string")
    found = texts.select("i", "t", canonical_json(texts.t).alias("c")).collect()
    by_value = {}
    for r in found:
        by_value.setdefault(r.c, set()).add(r.i)
    assert all(len(groups) == 1 for groups in by_value.values()) and len(by_value) == len(SAME_VALUES), by_value


def line(when, payload, kind="PaymentReceived"):
    return json.dumps({"timestamp": when, "event_type": kind, "payload": payload})


def warehouse(spark, rows):
    folder = fresh_folder(spark, "seed")
    log(spark, rows).write.parquet(folder)
    wh = Warehouse(spark, fresh_folder(spark, "warehouse"), seed_log=folder)
    wh.create_tables()
    return wh


def test_late_records_are_appended_once(spark):
    wh = warehouse(spark, [
        (3, "2024-03-05T00:00:00Z", "PaymentReceived", '{"b": [1, 2], "a": 4.0}'),
        (4, "2024-03-05T00:00:00Z", "PaymentReceived", None),
        (9, "2024-03-10T00:00:00Z", "InvoiceCreated", "{}"),
    ])
    late = line("2024-03-05T00:00:00Z", {"a": 5})
    lines = feed(spark, [
        ("2024-03-05.jsonl", 1, line("2024-03-05T01:00:00+01:00", {"a": 4, "b": [1, 2]})),  # in the log
        ("2024-03-05.jsonl", 2, line("2024-03-05T00:00:00Z", None)),  # in the log
        ("2024-03-05.jsonl", 3, line("2024-03-05T00:00:00Z", {"a": 4, "b": [2, 1]})),
        ("2024-03-05.jsonl", 7, late), ("2024-03-05.jsonl", 8, late), ("2024-03-04.jsonl", 5, late),
        ("2024-03-05.jsonl", 9, line("soon", {"a": 5})), ("2024-03-05.jsonl", 10, "{"),
        ("2024-03-11.jsonl", 1, line("2024-03-11T00:00:00Z", {"a": 6})),
        ("2024-02-30.jsonl", 1, late), ("notes.jsonl", 1, late), ("2024-03-05.jsonl.part", 1, late),
        ("2024-03-05.jsonl", 11, line("2024-03-05T00:00:00Z", {}, "paymentreceived")),
    ])
    assert J.ingest_new_events(wh, lines).kept_rows == 1
    added = sorted((r.event_id, r.event_type, r.payload) for r in J.recover_missed_events(wh, lines).collect())
    assert added == [
        (11, "PaymentReceived", '{"a":5}'), (12, "PaymentReceived", '{"a":4,"b":[2,1]}'),
        (13, "PaymentReceived", '{"a":5}'), (14, "PaymentReceived", '{"a":5}'), (15, "paymentreceived", "{}"),
    ]
    assert J.recover_missed_events(wh, lines).isEmpty() and wh.event_log().count() == 9


def test_record_without_type_fails_and_writes_nothing(spark):
    wh = warehouse(spark, [(1, "2024-03-10T00:00:00Z", "InvoiceCreated", "{}")])
    lines = feed(spark, [("2024-03-05.jsonl", 1, line("2024-03-05T00:00:00Z", {}, None)), ("2024-03-05.jsonl", 2, line("2024-03-05T00:00:00Z", {}))])
    with pytest.raises(Exception, match="without event_type"):
        J.recover_missed_events(wh, lines)
    assert wh.event_log().count() == 1
    assert J.recover_missed_events(wh, feed(spark, [])).isEmpty()
