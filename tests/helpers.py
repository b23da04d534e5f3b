"""Builders of small invented inputs for the tests."""

from __future__ import annotations

import datetime as dt
import json

from chainyard import schemas as S

UTC = dt.timezone.utc


def uuid_of(n: int, kind: int = 1) -> str:
    """A made-up UUID for tests: kind and number padded into 8-4-4-4-12 form."""
    return f"{kind:08d}-0000-4000-8000-{n:012d}"


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text.replace("Z", "+00:00")).astimezone(UTC).replace(tzinfo=None)


def log(spark, rows):
    """An event log from (event_id, iso time, event_type, payload dict or raw text or None)."""
    data = []
    for event_id, when, event_type, payload in rows:
        text = payload if (payload is None or isinstance(payload, str)) else json.dumps(payload)
        data.append((event_id, ts(when), event_type, text))
    return spark.createDataFrame(data, S.EVENT_LOG_SCHEMA)


def feed(spark, rows):
    """Feed lines from (file_name, line_no, line)."""
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
