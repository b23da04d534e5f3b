"""Questions that join what the marts keep apart: stock and shortages of parts, the path and backlog of orders.

Every input is a staging table or dimension. Child rows are summed or
reduced to their latest before they are joined, so no join multiplies rows;
running balances are windows over one row per day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainyard.functions.guards import require_key
from chainyard.functions.payload import is_number, member

_MOST_INT = 2**31 - 1


def open_purchase_orders(purchase_orders: DataFrame, receipts: DataFrame) -> DataFrame:
    """Each purchase order with ``open_qty``: what was ordered and not yet received, at least 0."""
    received = receipts.groupBy("purchase_order_id").agg(F.sum("qty_received").alias("_received"))
    orders = require_key(purchase_orders.select("purchase_order_id", "part_id", "qty", "eta"), ["purchase_order_id"], "purchase orders")
    left = F.coalesce(F.col("qty"), F.lit(0)).cast("bigint") - F.coalesce(F.col("_received"), F.lit(0))
    return orders.join(received, "purchase_order_id", "left").select(
        "purchase_order_id", "part_id", "eta", F.greatest(left, F.lit(0)).cast("bigint").alias("open_qty")
    )


def part_stock_position(
    parts: DataFrame, inventory: DataFrame, receipts: DataFrame, reorders: DataFrame, open_orders: DataFrame
) -> DataFrame:
    """One row per part: stock on hand, quantity on order, and what is missing to the reorder point.

    Stock is the latest reading that a receipt or a reorder reports (the
    higher event id on equal times), else the inventory's figure, else NULL.
    """
    readings = receipts.select(
        "part_id", F.col("received_timestamp").alias("time"), "source_event_id", F.col("new_qty_on_hand").alias("qty")
    ).unionByName(reorders.select("part_id", F.col("event_timestamp").alias("time"), "source_event_id", F.col("qty_on_hand").alias("qty")))
    latest = readings.groupBy("part_id").agg(F.max(F.struct("time", "source_event_id", "qty")).alias("_latest"))
    counted = inventory.select(F.col("item_id").alias("part_id"), F.col("qty_on_hand").alias("_counted"))
    on_order = open_orders.groupBy("part_id").agg(F.sum("open_qty").alias("_on_order"))
    on_hand = F.when(F.col("_latest").isNotNull(), F.col("_latest.qty")).otherwise(F.col("_counted")).cast("int")
    known = (
        parts.join(latest, "part_id", "left").join(counted, "part_id", "left").join(on_order, "part_id", "left")
        .select(
            "part_id", "name", "reorder_point", "safety_stock", on_hand.alias("qty_on_hand"), F.col("_latest.time").alias("reading_time"),
            F.coalesce(F.col("_on_order"), F.lit(0)).cast("bigint").alias("on_order_qty"),
        )
    )
    missing = F.col("reorder_point").cast("bigint") - F.col("qty_on_hand") - F.col("on_order_qty")
    return known.withColumn("shortfall_qty", F.when(missing.isNotNull(), F.greatest(missing, F.lit(0))).cast("bigint"))


def _needed_parts(requirements: DataFrame) -> DataFrame:
    """``part_id``, ``day`` and ``qty`` of every element of the requirement lists; what is no positive number is 0."""
    lists = F.try_variant_get(F.try_parse_json("requirements"), "$", "array<variant>")
    items = requirements.select(F.col("required_by_date").alias("day"), F.explode(lists).alias("_item"))
    items = items.select("day", member(F.col("_item"), "part_id").alias("_part"), member(F.col("_item"), "qty_required").alias("_qty"))
    number = F.when(is_number(F.schema_of_variant("_qty")), F.round(F.try_variant_get("_qty", "$", "decimal(38,18)"), 0))
    return items.where(F.schema_of_variant("_part") == "STRING").select(
        F.try_variant_get("_part", "$", "string").alias("part_id"), "day",
        F.when(number.between(0, _MOST_INT), number).otherwise(0).cast("bigint").alias("qty"),
    )


def part_shortage_dates(position: DataFrame, open_orders: DataFrame, requirements: DataFrame, today: Column) -> DataFrame:
    """Each part's stock carried forward from ``today``: its lowest point, and the first day below zero.

    Only needs and arrivals dated after ``today`` move the balance; overdue
    purchase orders and those without date aren't relied on.
    """
    none = F.lit(0).cast("bigint")
    needs = _needed_parts(requirements).select("part_id", "day", F.col("qty").alias("need"), none.alias("arrival"))
    arrivals = open_orders.select("part_id", F.to_date("eta").alias("day"), none.alias("need"), F.col("open_qty").alias("arrival"))
    moves = needs.unionByName(arrivals).where(F.col("day") > today)
    days = moves.groupBy("part_id", "day").agg(F.sum("need").alias("need"), F.sum("arrival").alias("arrival"))
    so_far = Window.partitionBy("part_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    stock = position.select("part_id", F.col("qty_on_hand").alias("opening_qty"))
    balance = F.col("opening_qty") + F.col("change")
    ahead = (
        days.withColumn("change", F.sum(F.col("arrival") - F.col("need")).over(so_far))
        .join(stock, "part_id")
        .groupBy("part_id")
        .agg(
            F.sum("need").alias("need"), F.sum("arrival").alias("arrival"), F.min(balance).alias("lowest"),
            F.min(F.when(balance < 0, F.col("day"))).alias("first"),
        )
    )
    return stock.join(ahead, "part_id", "left").select(
        "part_id", "opening_qty", F.coalesce("need", none).alias("required_qty"), F.coalesce("arrival", none).alias("arriving_qty"),
        F.when(F.col("opening_qty").isNotNull(), F.least(F.col("opening_qty").cast("bigint"), "lowest")).alias("lowest_qty"),
        F.when(F.col("opening_qty") < 0, today).otherwise(F.col("first")).alias("shortage_date"),
    )


def order_to_cash_timeline(
    orders: DataFrame, backorders: DataFrame, shipments: DataFrame, fulfillments: DataFrame, loads: DataFrame,
    deliveries: DataFrame, invoices: DataFrame, payments: DataFrame,
) -> DataFrame:
    """One row per order with the time of each step from backorder to last payment, NULL for steps without time.

    A load belongs to every order that it names, alone or in its list, so one
    delivery may complete several orders.
    """
    sent = shipments.select("order_id", "event_timestamp").unionByName(fulfillments.select("order_id", "event_timestamp"))
    arrived = deliveries.where("event_type = 'D'").groupBy("load_id").agg(F.max("actual_datetime").alias("time"))
    named = F.array_distinct(F.concat(F.coalesce("order_ids", F.array().cast("array<string>")), F.array("order_id")))
    carried = loads.select("load_id", F.explode(named).alias("order_id")).join(arrived, "load_id")
    paid = payments.groupBy("invoice_id").agg(F.max("paid_at").alias("paid"))
    billed = invoices.select("order_id", "invoice_id", "invoice_timestamp").join(paid, "invoice_id", "left")
    steps = [
        backorders.groupBy("order_id").agg(F.min("backorder_timestamp").alias("backordered_at")),
        sent.groupBy("order_id").agg(F.min("event_timestamp").alias("first_shipped_at")),
        carried.groupBy("order_id").agg(F.max("time").alias("delivered_at")),
        billed.groupBy("order_id").agg(F.min("invoice_timestamp").alias("invoiced_at"), F.max("paid").alias("last_paid_at")),
    ]
    timeline = require_key(orders.select("order_id", "customer_id", "product_id", "order_date"), ["order_id"], "orders")
    for step in steps:
        timeline = timeline.join(step, "order_id", "left")
    return timeline


def daily_order_backlog(orders: DataFrame, shipments: DataFrame, last_day: Column) -> DataFrame:
    """Open orders, units and their worth per product at the end of every day up to ``last_day``.

    An order adds to its product's backlog on its own day and takes from it
    with each day's shipments; those sums of changes, one row per product and
    day, are what is carried forward.
    """
    placed = require_key(
        orders.select(
            "order_id", "product_id", F.to_date("order_date").alias("placed"), F.coalesce("qty", F.lit(0)).cast("bigint").alias("qty"),
            F.coalesce("unit_price", F.lit(0)).alias("price"),
        ),
        ["order_id"], "orders",
    )
    sent = shipments.select("order_id", F.to_date("event_timestamp").alias("sent"), F.coalesce("qty", F.lit(0)).cast("bigint").alias("n"))
    # A shipment before its order counts on the order's day, which each order has even without shipments.
    daily = sent.groupBy("order_id", "sent").agg(F.sum("n").alias("n"))
    moves = placed.join(daily, "order_id", "left").withColumn("day", F.greatest("placed", "sent"))
    starts = placed.withColumns({"day": F.col("placed"), "n": F.lit(0).cast("bigint")})
    moves = moves.drop("sent").where("n IS NOT NULL").unionByName(starts)
    moves = moves.groupBy("order_id", "product_id", "qty", "price", "day").agg(F.sum("n").alias("n"))
    by_order = Window.partitionBy("order_id").orderBy("day")
    is_open = F.greatest(F.col("qty") - F.sum("n").over(by_order.rowsBetween(Window.unboundedPreceding, 0)), F.lit(0))
    moves = moves.withColumn("open", is_open).withColumn("before", F.coalesce(F.lag("open").over(by_order), F.lit(0)))
    change = F.col("open") - F.col("before")
    changes = moves.groupBy("product_id", "day").agg(
        F.sum((F.col("open") > 0).cast("bigint") - (F.col("before") > 0).cast("bigint")).alias("orders"),
        F.sum(change).alias("units"), F.sum((change * F.col("price")).cast("decimal(38,2)")).alias("amount"),
    )
    every_day = changes.groupBy("product_id").agg(F.min("day").alias("first")).select(
        "product_id", F.explode(F.sequence("first", last_day)).alias("day"), F.lit(0).cast("bigint").alias("orders"),
        F.lit(0).cast("bigint").alias("units"), F.lit(0).cast("decimal(38,2)").alias("amount"),
    )
    days = changes.unionByName(every_day).groupBy("product_id", "day").agg(*[F.sum(c).alias(c) for c in ("orders", "units", "amount")])
    so_far = Window.partitionBy("product_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return days.select(
        "product_id", "day", F.sum("orders").over(so_far).alias("open_orders"), F.sum("units").over(so_far).alias("open_qty"),
        F.sum("amount").over(so_far).cast("decimal(14,2)").alias("open_amount"),
    )
