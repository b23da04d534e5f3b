"""The streaming load: one file at a time, and complete after a stop. All events are invented."""

from __future__ import annotations

import json
import os

import pytest
from chainyard.session import fresh_folder
from chainyard.sources.warehouse import Warehouse
from chainyard.streaming.feed_stream import stream_events
from tests.helpers import uuid_of


def _order(n: int, when: str) -> str:
    return json.dumps({"timestamp": when, "event_type": "SalesOrderCreated", "payload": {"order_id": uuid_of(n)}})


def test_files_are_taken_by_name_not_by_time(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    for second, day in enumerate((3, 1, 2)):
        path = landing / f"2024-01-0{day}.jsonl"
        path.write_text(_order(day, f"2024-01-0{day}T05:00:00Z"))
        os.utime(path, (1_700_000_000 + second, 1_700_000_000 + second))
    wh = Warehouse(spark, fresh_folder(spark, "warehouse"))
    wh.create_tables()
    report = stream_events(wh, str(landing), str(tmp_path / "checkpoint"))
    assert report.files == ["2024-01-01.jsonl", "2024-01-02.jsonl", "2024-01-03.jsonl"] and report.appended == [1, 1, 1]
    assert [r.event_id for r in wh.event_log().orderBy("timestamp").collect()] == [1, 2, 3]
