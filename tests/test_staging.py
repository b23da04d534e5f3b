"""Payload unpacking rules: typing, rounding, defaults, lineage, filters and failures.

All events below are invented for the tests.
"""

from __future__ import annotations

import decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.utils import CapturedException
from chainyard.operators import staging as ST
from tests.helpers import log, ts, uuid_of

D = decimal.Decimal


def test_orders_round_half_away_and_lower_case_uuids(spark):
    events = log(spark, [
        (1, "2024-03-04T09:30:00Z", "SalesOrderCreated",
         {"order_id": uuid_of(42).upper(), "customer_id": "CUST-7", "product_id": "D-42",
          "qty": 2.5, "unit_price": 1.005, "line_total": 58.5, "promo_id": None,
          "order_date": "1999-01-01T00:00:00Z"}),
        (2, "2024-03-04T10:00:00Z", "salesordercreated", {"order_id": uuid_of(43)}),
    ])
    rows = ST.stg_orders(events).collect()
    assert len(rows) == 1
    r = rows[0]
    assert r.order_id == uuid_of(42)
    assert r.qty == 3 and r.unit_price == D("1.01") and r.line_total == D("58.50")
    assert r.promo_id is None
    assert r.order_date == ts("2024-03-04T09:30:00Z")
    assert r.source_event_id == 1


def test_invalid_uuid_fails_the_query(spark):
    events = log(spark, [(1, "2024-03-04T09:30:00Z", "SalesOrderCreated", {"order_id": "not-a-uuid"})])
    with pytest.raises((CapturedException, PySparkException)):
        ST.stg_orders(events).collect()


def test_missing_required_column_fails(spark):
    events = log(spark, [(1, "2024-03-04T09:30:00Z", "InvoiceCreated", {"order_id": uuid_of(1)})])
    with pytest.raises((CapturedException, PySparkException)):
        ST.stg_invoices(events).collect()


def test_delivery_kinds(spark):
    def ev(i, kind):
        return (i, "2024-01-01T00:00:00Z", "DeliveryEvent",
                {"event_id": uuid_of(i, 4), "load_id": uuid_of(1, 3), "event_type": kind,
                 "on_time_flag": True})
    ok = ST.stg_delivery_events(log(spark, [ev(1, "Pickup"), ev(2, "Delivery")])).collect()
    assert sorted(r.event_type for r in ok) == ["D", "P"]
    with pytest.raises((CapturedException, PySparkException)):
        ST.stg_delivery_events(log(spark, [ev(3, "Return")])).collect()


def test_receipt_defaults_apply_per_row(spark):
    base = {"purchase_order_id": uuid_of(7, 7), "part_id": "P-1", "qty_ordered": 10,
            "qty_received": 10, "supplier_id": "SUP-1", "new_qty_on_hand": 5,
            "actual_receipt_time": "2024-01-01 10:00:00"}
    rows = ST.stg_po_receipts(log(spark, [
        (1, "2024-01-02T00:00:00Z", "PurchaseOrderReceived", dict(base, qty_rejected=2, was_partial_shipment=True)),
        (2, "2024-01-03T00:00:00Z", "PurchaseOrderReceived", base),
        (3, "2024-01-04T00:00:00Z", "PurchaseOrderReceived", dict(base, qty_rejected=None)),
    ])).collect()
    by_id = {r.source_event_id: r for r in rows}
    assert (by_id[1].qty_rejected, by_id[1].was_partial_shipment) == (2, True)
    assert (by_id[2].qty_rejected, by_id[2].was_partial_shipment) == (0, False)
    assert by_id[3].qty_rejected == 0
    assert by_id[2].actual_receipt_time == ts("2024-01-01T10:00:00Z")
    assert by_id[2].received_timestamp == ts("2024-01-03T00:00:00Z")


def test_plans_for_parts_dropped_null_products_kept(spark):
    def ev(i, product):
        return (i, "2024-01-01T00:00:00Z", "SOPSnapshotCreated",
                {"plan_date": "2024-02-01", "scenario": "base", "product_id": product,
                 "demand_forecast_qty": 1.234})
    rows = ST.stg_sop_snapshots(log(spark, [ev(1, "P-1"), ev(2, "D-1"), ev(3, None), ev(4, "p-2")])).collect()
    assert sorted(r.source_event_id for r in rows) == [2, 3, 4]
    assert {r.demand_forecast_qty for r in rows} == {D("1.23")}


def test_payments_kept_only_with_staged_invoice(spark):
    events = log(spark, [
        (1, "2024-01-01T00:00:00Z", "InvoiceCreated",
         {"invoice_id": uuid_of(5, 5).upper(), "order_id": uuid_of(1), "timestamp": "x"}),
        (2, "2024-01-02T00:00:00Z", "PaymentReceived", {"invoice_id": uuid_of(5, 5), "amount": 10}),
        (3, "2024-01-02T00:00:00Z", "PaymentReceived", {"invoice_id": uuid_of(5, 5), "amount": 10}),
        (4, "2024-01-03T00:00:00Z", "PaymentReceived", {"invoice_id": uuid_of(6, 5), "amount": 3}),
    ])
    rows = ST.stg_payments(events).collect()
    assert sorted(r.source_event_id for r in rows) == [2, 3]


def test_loads_keep_order_ids_and_default_empty(spark):
    ids = [uuid_of(2).upper(), uuid_of(1), uuid_of(2)]
    rows = ST.stg_loads(log(spark, [
        (1, "2024-01-01T00:00:00Z", "LoadCreated", {"load_id": uuid_of(1, 3), "order_ids": ids,
                                                   "weight_lbs": 15.925, "scheduled_pickup": "2024-01-03T00:50:42+02:00"}),
        (2, "2024-01-01T00:00:00Z", "LoadCreated", {"load_id": uuid_of(2, 3)}),
    ])).collect()
    by_id = {r.source_event_id: r for r in rows}
    assert by_id[1].order_ids == [uuid_of(2), uuid_of(1), uuid_of(2)]
    assert by_id[2].order_ids == []
    assert by_id[1].weight_lbs == D("15.93")
    assert by_id[1].scheduled_pickup == ts("2024-01-02T22:50:42Z")


def test_requirements_kept_as_json_value(spark):
    req = [{"part_id": "P-1", "qty_required": 2}]
    rows = ST.stg_material_requirements(log(spark, [
        (1, "2024-01-01T00:00:00Z", "MaterialRequirementsCreated",
         {"order_id": uuid_of(1), "required_by_date": "2024-01-14", "requirements": req}),
    ])).collect()
    import json
    assert json.loads(rows[0].requirements) == req
