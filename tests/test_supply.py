"""Stock, shortages, order timelines and backlog on small invented tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from chainyard.operators import supply
from tests.helpers import ts



def at(day, hour=0):
    return ts(f"2024-01-{day:02d}T{hour:02d}:00:00Z")


def day(n):
    return dt.date(2024, 1, n)


def stock(spark):
    parts = spark.createDataFrame([(f"P-{i}", "part", 50, 5) for i in range(1, 6)], "part_id string, name string, reorder_point int, safety_stock int")
    inventory = spark.createDataFrame([("P-1", 1), ("P-3", 9), ("D-1", 7)], "item_id string, qty_on_hand int")
    receipts = spark.createDataFrame(
        [("po1", "P-1", 4, 30, at(2), 7), ("po1", "P-1", 4, 40, at(2), 9), ("po2", "P-2", 99, 20, at(3), 3)],
        "purchase_order_id string, part_id string, qty_received int, new_qty_on_hand int, received_timestamp timestamp, source_event_id long",
    )
    reorders = spark.createDataFrame(
        [("P-1", 35, at(2), 8), ("P-5", -2, at(1), 1)], "part_id string, qty_on_hand int, event_timestamp timestamp, source_event_id long"
    )
    orders = spark.createDataFrame(
        [("po1", "P-1", 10, at(9)), ("po2", "P-2", 5, at(9)), ("po3", "P-1", None, at(9)), ("po4", "P-3", 30, at(4)), ("po5", "P-3", 1, None)],
        "purchase_order_id string, part_id string, qty int, eta timestamp",
    )
    found = supply.open_purchase_orders(orders, receipts)
    return supply.part_stock_position(parts, inventory, receipts, reorders, found), found


def test_latest_reading_and_open_orders(spark):
    rows = {r.part_id: r[4:] for r in stock(spark)[0].collect()}
    assert rows == {
        "P-1": (40, at(2), 2, 8), "P-2": (20, at(3), 0, 30), "P-3": (9, None, 31, 10), "P-4": (None, None, 0, None), "P-5": (-2, at(1), 0, 52),
    }


def test_shortage_is_the_first_day_below_zero(spark):
    lists = [
        (day(3), '[{"part_id":"P-3","qty_required":9.4},{"part_id":"P-3","qty_required":"5"},{"qty_required":5},7]'),
        (day(4), '[{"part_id":"P-3","qty_required":31}]'), (day(5), '[{"part_id":"P-3","qty_required":8}]'),
        (day(1), '[{"part_id":"P-3","qty_required":99}]'), (day(6), '[{"part_id":"P-1","qty_required":-3},{"part_id":"P-4","qty_required":2}]'),
        (None, "[]"), (day(6), '{"part_id":"P-1","qty_required":99}'), (day(6), None),
    ]
    needs = spark.createDataFrame(lists, "required_by_date date, requirements string")
    rows = {r.part_id: tuple(r)[1:] for r in supply.part_shortage_dates(*stock(spark), needs, F.lit(day(1))).collect()}
    assert rows == {
        "P-1": (40, 0, 2, 40, None), "P-2": (20, 0, 0, 20, None), "P-3": (9, 48, 30, -9, day(4)),
        "P-4": (None, 2, 0, None, None), "P-5": (-2, 0, 0, -2, day(1)),
    }


def orders(spark, rows):
    return spark.createDataFrame(rows, "order_id string, customer_id string, product_id string, order_date timestamp, qty int, unit_price decimal(10,2)")


def test_one_load_delivers_several_orders(spark):
    placed = orders(spark, [(o, "C", "D", at(1), 1, None) for o in "abc"])
    none = placed.limit(0)
    sent = spark.createDataFrame([("a", at(5)), ("a", at(3))], "order_id string, event_timestamp timestamp")
    loads = spark.createDataFrame([("l1", "a", ["a", "b"]), ("l2", None, ["b"]), ("l3", "c", None)], "load_id string, order_id string, order_ids array<string>")
    deliveries = spark.createDataFrame(
        [("l1", "D", at(6)), ("l1", "P", at(9)), ("l2", "D", at(7)), ("l2", "D", None)], "load_id string, event_type string, actual_datetime timestamp"
    )
    invoices = spark.createDataFrame([("a", "i1", at(8)), ("a", "i2", at(7))], "order_id string, invoice_id string, invoice_timestamp timestamp")
    payments = spark.createDataFrame([("i1", at(9)), ("i2", at(10)), ("i2", None)], "invoice_id string, paid_at timestamp")
    late = none.select("order_id", F.col("order_date").alias("backorder_timestamp"))
    rows = supply.order_to_cash_timeline(placed, late, sent, sent.limit(0), loads, deliveries, invoices, payments).collect()
    assert {r.order_id: tuple(r)[4:] for r in rows} == {
        "a": (None, at(3), at(6), at(7), at(10)), "b": (None, None, at(7), None, None), "c": (None,) * 5,
    }
    with pytest.raises(Exception, match="repeated key"):
        supply.order_to_cash_timeline(placed.union(placed), late, sent, sent, loads, deliveries, invoices, payments).collect()


def test_backlog_equals_a_count_of_every_day(spark):
    placed = [("a", "D-1", 2, 10, "1.50"), ("b", "D-1", 3, 4, None), ("c", None, 5, 2, "2"), ("d", "D-1", 4, None, "9"), ("e", "D-2", 6, 5, "1")]
    sent = [("a", 1, 3), ("a", 4, 3), ("a", 4, 2), ("a", 6, 9), ("b", 3, 4), ("c", 6, None), (None, 4, 1), ("x", 4, 1)]
    wanted = set()
    for product in ("D-1", None, "D-2"):
        mine = [o for o in placed if o[1] == product]
        for n in range(min(o[2] for o in mine), 8):
            left = [(max(0, (o[3] or 0) - sum(s[2] or 0 for s in sent if s[0] == o[0] and s[1] <= n)), Decimal(o[4] or 0)) for o in mine if o[2] <= n]
            wanted.add((product, day(n), sum(q > 0 for q, _ in left), sum(q for q, _ in left), sum(q * p for q, p in left)))
    table = orders(spark, [(o, "C", p, at(d, 23), q, None if price is None else Decimal(price)) for o, p, d, q, price in placed])
    shipments = spark.createDataFrame([(o, at(d, 1), q) for o, d, q in sent], "order_id string, event_timestamp timestamp, qty int")
    rows = supply.daily_order_backlog(table, shipments, F.lit(day(7))).collect()
    assert len(rows) == len(wanted) and {tuple(r) for r in rows} == wanted
