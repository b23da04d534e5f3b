"""Mart semantics on small invented staging rows.

All events and dimension rows below are invented for the tests.
"""

from __future__ import annotations

import decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.utils import CapturedException

from chainyard.operators import marts as M
from chainyard.operators import staging as ST
from tests.helpers import log, ts, uuid_of

D = decimal.Decimal


def _dims(spark):
    customers = spark.createDataFrame(
        [("C-1", "Acme", "Retail", "NA")], "customer_id string, company_name string, segment string, region string"
    )
    products = spark.createDataFrame([("D-1", "Drone", "Quad")], "product_id string, name string, type string")
    return customers, products


def test_sales_revenue_payment_summary(spark):
    customers, products = _dims(spark)
    events = log(spark, [
        (1, "2024-01-01T00:00:00Z", "SalesOrderCreated", {"order_id": uuid_of(1), "customer_id": "C-1", "product_id": "D-1", "unit_price": 10}),
        (2, "2024-01-01T00:00:00Z", "SalesOrderCreated", {"order_id": uuid_of(2), "customer_id": "C-1", "product_id": "D-1"}),
        (3, "2024-01-02T00:00:00Z", "InvoiceCreated", {"invoice_id": uuid_of(1, 5), "order_id": uuid_of(1), "customer_id": "C-1", "product_id": "D-1", "amount": 100}),
        (4, "2024-01-02T00:00:00Z", "InvoiceCreated", {"invoice_id": uuid_of(2, 5), "order_id": uuid_of(2), "customer_id": "C-9"}),
        (5, "2024-01-02T00:00:00Z", "InvoiceCreated", {"invoice_id": uuid_of(3, 5), "order_id": uuid_of(9)}),
        (6, "2024-01-03T00:00:00Z", "PaymentReceived", {"invoice_id": uuid_of(1, 5), "amount": 40, "on_time": True, "paid_at": "2024-01-03T00:00:00Z"}),
        (7, "2024-01-04T00:00:00Z", "PaymentReceived", {"invoice_id": uuid_of(1, 5), "amount": 60, "on_time": False, "paid_at": "2024-01-04T00:00:00Z"}),
    ])
    invoices = ST.stg_invoices(events)
    mart = M.mart_sales_revenue(invoices, ST.stg_orders(events), ST.stg_payments(events, invoices), customers, products)
    rows = {r.invoice_id: r for r in mart.collect()}
    assert set(rows) == {uuid_of(1, 5), uuid_of(2, 5)}
    paid = rows[uuid_of(1, 5)]
    assert paid.amount_paid == D("100.00") and paid.on_time_payment is False
    assert paid.paid_at == ts("2024-01-04T00:00:00Z") and paid.unit_price == D("10.00")
    assert paid.customer_name == "Acme" and paid.product_type == "Quad"
    unpaid = rows[uuid_of(2, 5)]
    assert unpaid.amount_paid == D("0.00") and unpaid.on_time_payment is None and unpaid.customer_name is None


def test_fulfillment_ignores_backorder_fulfillments(spark):
    customers, products = _dims(spark)
    events = log(spark, [
        (1, "2024-01-01T00:00:00Z", "SalesOrderCreated", {"order_id": uuid_of(1), "qty": 5}),
        (2, "2024-01-03T00:00:00Z", "ShipmentCreated", {"order_id": uuid_of(1), "qty": 2, "amount": 20}),
        (3, "2024-01-02T00:00:00Z", "ShipmentCreated", {"order_id": uuid_of(1), "qty": 3, "amount": 30}),
        (4, "2024-01-04T00:00:00Z", "BackorderFulfilled", {"order_id": uuid_of(1), "qty_shipped": 5}),
        (5, "2024-01-01T01:00:00Z", "BackorderCreated", {"order_id": uuid_of(1), "qty_backordered": 4}),
    ])
    mart = M.mart_orders_fulfillment(ST.stg_orders(events), ST.stg_backorders(events), ST.stg_shipments(events), customers, products)
    r = mart.collect()[0]
    assert (r.shipped_qty, r.fulfillment_amount, r.backorder_qty) == (5, D("50.00"), 4)
    assert r.ship_date == ts("2024-01-02T00:00:00Z")


def test_logistics_lowest_delivery_event_flag(spark):
    routes = spark.createDataFrame([("R-1", "F-1", "F-2")], "route_id string, origin_facility_id string, destination_facility_id string")
    _, products = _dims(spark)
    events = log(spark, [
        (1, "2024-01-01T00:00:00Z", "LoadCreated", {"load_id": uuid_of(1, 3), "route_id": "R-1"}),
        (2, "2024-01-01T00:00:00Z", "LoadCreated", {"load_id": uuid_of(2, 3)}),
        (3, "2024-01-02T00:00:00Z", "DeliveryEvent", {"event_id": uuid_of(1, 4), "load_id": uuid_of(1, 3), "event_type": "Delivery", "on_time_flag": False}),
        (4, "2024-01-02T00:00:00Z", "DeliveryEvent", {"event_id": uuid_of(2, 4), "load_id": uuid_of(1, 3), "event_type": "Delivery", "on_time_flag": True}),
        (5, "2024-01-02T00:00:00Z", "DeliveryEvent", {"event_id": uuid_of(3, 4), "load_id": uuid_of(2, 3), "event_type": "Pickup", "on_time_flag": True}),
    ])
    rows = {r.load_id: r for r in M.mart_logistics(ST.stg_loads(events), ST.stg_delivery_events(events), routes, products).collect()}
    assert rows[uuid_of(1, 3)].delivery_on_time is False
    assert rows[uuid_of(1, 3)].destination_facility_id == "F-2"
    assert rows[uuid_of(2, 3)].delivery_on_time is None


def test_production_two_starts_fail(spark):
    _, products = _dims(spark)
    events = log(spark, [
        (1, "2024-01-01T00:00:00Z", "ProductionJobCreated", {"job_id": uuid_of(1, 6), "status": "Planned"}),
        (2, "2024-01-02T00:00:00Z", "ProductionStarted", {"job_id": uuid_of(1, 6), "status": "In Progress"}),
        (3, "2024-01-02T01:00:00Z", "ProductionStarted", {"job_id": uuid_of(1, 6), "status": "In Progress"}),
    ])
    mart = M.mart_production(ST.stg_production_jobs(events), ST.stg_production_starts(events), ST.stg_production_completions(events), products)
    with pytest.raises((CapturedException, PySparkException)):
        mart.collect()


def test_customer_month_uses_utc(spark):
    customers, _ = _dims(spark)
    events = log(spark, [
        (1, "2024-03-01T01:00:00+02:00", "SalesOrderCreated", {"order_id": uuid_of(1), "customer_id": "C-1", "qty": 2, "line_total": 5}),
        (2, "2024-03-01T03:00:00+02:00", "SalesOrderCreated", {"order_id": uuid_of(2), "customer_id": "C-1"}),
    ])
    rows = sorted(M.mart_orders_by_customer_month(ST.stg_orders(events), customers).collect(), key=lambda r: r.month)
    assert [(r.year, r.month, r.order_count, r.total_qty, r.total_amount) for r in rows] == [
        (2024, 2, 1, 2, D("5.00")), (2024, 3, 1, 0, D("0.00"))]


def test_forecast_vs_actual_variance(spark):
    _, products = _dims(spark)
    events = log(spark, [
        (1, "2023-01-01T00:00:00Z", "DemandForecastCreated", {"snapshot_date": "2022-12-01", "forecast_date": "2023-01-04", "product_id": "D-1", "forecast_qty": 300}),
        (2, "2023-01-01T00:00:00Z", "DemandForecastCreated", {"snapshot_date": "2022-12-02", "forecast_date": "2023-01-05", "product_id": "D-1", "forecast_qty": 500}),
        (3, "2023-01-04T00:00:00Z", "SalesOrderCreated", {"order_id": uuid_of(1), "product_id": "D-1", "qty": 801, "line_total": 10}),
        (4, "2023-01-01T12:00:00Z", "SalesOrderCreated", {"order_id": uuid_of(2), "product_id": "D-2", "qty": 1}),
        (5, "2023-02-01T00:00:00Z", "DemandForecastCreated", {"snapshot_date": "2023-01-01", "forecast_date": "2023-02-01", "product_id": "D-1", "forecast_qty": 100}),
    ])
    mart = M.mart_forecast_vs_actual(ST.stg_demand_forecasts(events), ST.stg_orders(events), products)
    rows = {(r.product_id, r.period_type, str(r.period_start)): r for r in mart.collect()}
    week = rows[("D-1", "week", "2023-01-02")]
    assert (week.forecast_qty, week.actual_qty, week.variance_qty, week.variance_pct) == (D("800"), D("801"), D("1"), D("0.13"))
    sunday = rows[("D-2", "week", "2022-12-26")]
    assert sunday.variance_pct is None and sunday.actual_qty == D("1") and sunday.product_name is None
    assert ("D-2", "month", "2023-01-01") in rows
    assert rows[("D-1", "month", "2023-02-01")].variance_pct == D("-100.00")


def test_upsert_updates_only_payment_columns(spark):
    cols = M.MART_SALES_REVENUE_COLUMNS
    def row(inv, name, paid):
        values = {c: None for c in cols}
        values.update(invoice_id=inv, order_id="o", customer_name=name, amount_paid=D(paid) if paid else None)
        return tuple(values[c] for c in cols)
    schema = ", ".join(f"{c} {'decimal(12,2)' if c == 'amount_paid' else 'string'}" for c in cols)
    existing = spark.createDataFrame([row("a", "Old", "1"), row("b", "Keep", "2")], schema)
    fresh = spark.createDataFrame([row("a", "New", None), row("c", "Fresh", "3")], schema)
    out = {r.invoice_id: r for r in M.upsert_sales_revenue(existing, fresh).collect()}
    assert (out["a"].customer_name, out["a"].amount_paid) == ("Old", None)
    assert (out["b"].customer_name, out["b"].amount_paid) == ("Keep", D("2.00"))
    assert (out["c"].customer_name, out["c"].amount_paid) == ("Fresh", D("3.00"))
