"""Warehouse jobs: repeatable staging, idempotent ingest, all-or-nothing writes.

All events and feed lines below are invented for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest

from chainyard import schemas as S
from chainyard.operators import marts as M
from chainyard.plans import jobs as J
from chainyard.session import fresh_folder
from chainyard.sources.warehouse import Warehouse
from tests.helpers import feed, log, uuid_of


def _dims(spark):
    empty = {
        name: spark.createDataFrame([], S.dimension_schema(name)) for name in S.DIMENSIONS
    }
    empty["dim_customers"] = spark.createDataFrame(
        [("C-1",) + (None,) * 11], S.dimension_schema("dim_customers")
    )
    return empty.__getitem__


def _seeded(spark, rows):
    folder = fresh_folder(spark, "seed")
    log(spark, rows).write.parquet(folder)
    wh = Warehouse(spark, fresh_folder(spark, "warehouse"), seed_log=folder)
    wh.create_tables()
    return wh


def test_ingest_rerun_appends_nothing(spark):
    wh = _seeded(spark, [(5, "2024-01-02T00:00:00Z", "SalesOrderCreated", {"order_id": uuid_of(1)})])
    line = '{"timestamp": "2024-01-02T01:00:00Z", "event_type": "SalesOrderCreated", "payload": {}}'
    lines = feed(spark, [("2024-01-02.jsonl", 1, line), ("2024-01-02.jsonl", 2, line), ("2024-01-01.jsonl", 1, line)])
    first = J.ingest_new_events(wh, lines)
    assert sorted(r.event_id for r in first.appended.collect()) == [6, 7]
    again = J.ingest_new_events(wh, lines)
    assert again.kept_rows == 0 and again.appended.count() == 0
    assert wh.mark().max_event_id == 7 and wh.event_log().count() == 3


def test_backfill_refuses_non_empty_log(spark):
    wh = _seeded(spark, [(1, "2024-01-01T00:00:00Z", "SalesOrderCreated", {})])
    with pytest.raises(RuntimeError):
        J.backfill_events(wh, feed(spark, [("history.jsonl", 1, "{}")]))


def test_refresh_with_repeated_key_replaces_no_mart(spark):
    wh = _seeded(spark, [
        (1, "2024-01-01T00:00:00Z", "ProductionJobCreated", {"job_id": uuid_of(1, 6)}),
        (2, "2024-01-02T00:00:00Z", "ProductionStarted", {"job_id": uuid_of(1, 6)}),
        (3, "2024-01-03T00:00:00Z", "ProductionStarted", {"job_id": uuid_of(1, 6)}),
    ])
    dims = _dims(spark)
    J.stage_events(wh, dims)

    def get(name):
        return dims(name) if name in S.DIMENSIONS else wh.table(name)

    with pytest.raises(J.RefreshRejected):
        J.refresh_marts(wh, get)
    assert all(wh.current_version(m) is None for m in S.MART_NAMES)


def test_staging_with_nothing_pending_inserts_nothing(spark):
    wh = _seeded(spark, [(1, "2024-01-01T00:00:00Z", "SalesOrderCreated", {"order_id": uuid_of(1), "customer_id": "C-1"})])
    J.stage_events(wh, _dims(spark))
    again = J.stage_events(wh, _dims(spark)).collect()
    assert len(again) == len(S.STAGING) and not any(r.rows_inserted for r in again)


@pytest.mark.parametrize("payload", [{"payment_id": uuid_of(1)}, {"payment_id": uuid_of(1), "invoice_id": "not a uuid"}])
def test_faulty_payment_without_invoice_is_rejected(spark, payload):
    wh = _seeded(spark, [(1, "2024-01-01T00:00:00Z", "PaymentReceived", payload)])
    with pytest.raises(J.StagingRejected) as rejected:
        J.stage_events(wh, _dims(spark))
    assert {r["column_name"] for r in rejected.value.sample} >= {"invoice_id"}


def test_variance_out_of_range_fails_with_and_without_key_check(spark):
    forecasts = spark.createDataFrame(
        [("D-1", 1, dt.date(2024, 1, 1))], "product_id string, forecast_qty int, forecast_date date"
    )
    orders = spark.createDataFrame(
        [("D-1", 90000000, dt.datetime(2024, 1, 1), Decimal(1))],
        "product_id string, qty int, order_date timestamp, line_total decimal(14,2)",
    )
    for check_key in (True, False):
        mart = M.mart_forecast_vs_actual(forecasts, orders, _dims(spark)("dim_products"), check_key)
        with pytest.raises(Exception, match="variance_pct out of range"):
            mart.collect()


ORDER = {"order_id": uuid_of(1), "customer_id": "C-1"}


def test_versions_of_a_group_become_current_together(spark):
    wh = _seeded(spark, [(1, "2024-01-01T00:00:00Z", "SalesOrderCreated", ORDER)])
    dims = _dims(spark)
    for name in S.DIMENSIONS:
        wh.write_version(name, dims(name), 1)
        assert wh.current_version(name) is None and wh.table(name).isEmpty()
    wh.commit_version("dimensions", 1)
    assert {wh.current_version(name) for name in S.DIMENSIONS} == {1}
    assert wh.next_version() == 2 and wh.current_version("mart_logistics") is None
