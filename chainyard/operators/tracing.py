"""Tracing delivered units to the production jobs that made them, first in, first out."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainyard.functions.guards import require_key
from chainyard.session import written


def _numbered(moves: DataFrame) -> DataFrame:
    """``moves`` with ``first`` and ``end``: the units of its product that each brings or takes.

    Units are numbered as they enter stock, and always leave in that order.
    What all deliveries so far have taken is what they asked for, less what
    stock lacked, which is how far the balance of stock and demand ever fell
    below zero. Both are running values within a product's day, added to
    those of the days before, so one product with very many moves is spread
    over its days.
    """
    day = Window.partitionBy("product_id", "day").orderBy("event_timestamp", "is_delivery", "source_event_id")
    so_far, earlier = day.rowsBetween(Window.unboundedPreceding, 0), day.rowsBetween(Window.unboundedPreceding, -1)
    brought = F.when(F.col("is_delivery"), F.lit(0)).otherwise(F.col("qty"))
    change = F.when(F.col("is_delivery"), -F.col("qty")).otherwise(F.col("qty"))
    moves = moves.withColumn("made", F.sum(brought).over(so_far)).withColumn("balance", F.sum(change).over(so_far))
    moves = written(moves.withColumn("low", F.min("balance").over(so_far)).withColumn("low_before", F.min("balance").over(earlier)), "moves")

    days = moves.groupBy("product_id", "day").agg(
        F.max("made").alias("day_made"), F.sum(change).alias("day_change"), F.min("low").alias("day_low")
    )
    before = Window.partitionBy("product_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("made_0", F.coalesce(F.sum("day_made").over(before), F.lit(0))).withColumn(
        "balance_0", F.coalesce(F.sum("day_change").over(before), F.lit(0))
    )
    low_0 = F.least(F.min(F.col("balance_0") + F.col("day_low")).over(before), F.lit(0))
    days = days.select("product_id", "day", "made_0", "balance_0", low_0.alias("low_0"))

    made = F.col("made_0") + F.col("made")
    asked = made - F.col("balance_0") - F.col("balance")
    lacked, lacked_before = (F.least("low_0", F.col("balance_0") + F.col(low)) for low in ("low", "low_before"))
    taken = F.col("qty") + lacked - lacked_before
    return (
        moves.join(days, ["product_id", "day"])
        .withColumn("end", F.when(F.col("is_delivery"), asked + lacked).otherwise(made))
        .withColumn("first", F.col("end") - F.when(F.col("is_delivery"), taken).otherwise(F.col("qty")))
        .select("product_id", "is_delivery", "source_event_id", "order_id", "job_id", "qty", "first", "end")
    )


def _overlaps(units: DataFrame) -> DataFrame:
    """Units of each delivery that a job's units meet, both being gapless runs of a product's unit numbers.

    Runs are cut at multiples of the average job, so pieces are at most a few
    times the rows; within a cut, one pass in order of unit numbers knows the
    job and the delivery of every piece.
    """
    held = units.where("end > first")
    usual = held.where("NOT is_delivery").groupBy("product_id").agg(F.ceil(F.avg(F.col("end") - F.col("first"))).alias("width"))
    cut = F.explode(F.sequence(F.floor(F.col("first") / F.col("width")), F.floor((F.col("end") - 1) / F.col("width"))))
    pieces = (
        held.join(usual, "product_id")
        .withColumn("cut", cut)
        .withColumn("first", F.greatest("first", F.col("cut") * F.col("width")))
        .withColumn("end", F.least("end", (F.col("cut") + 1) * F.col("width")))
    )
    order = Window.partitionBy("product_id", "cut").orderBy("first", "is_delivery")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    job = F.last(F.when(~F.col("is_delivery"), F.struct("job_id", "end")), ignorenulls=True).over(so_far)
    delivery = F.last(F.when(F.col("is_delivery"), F.struct("source_event_id", "order_id", "end")), ignorenulls=True).over(so_far)
    met = pieces.select("product_id", "first", F.lead("first").over(order).alias("next"), job.alias("job"), delivery.alias("delivery"))
    shared = F.least("next", "job.end", "delivery.end") - F.col("first")
    return (
        met.where("job IS NOT NULL AND delivery IS NOT NULL")
        .select("delivery.source_event_id", "job.job_id", "delivery.order_id", "product_id", shared.alias("qty"))
        .where("qty > 0")
        .groupBy("source_event_id", "job_id", "order_id", "product_id")
        .agg(F.sum("qty").alias("qty"))
    )


def trace_production_to_orders(shipments: DataFrame, fulfillments: DataFrame, completions: DataFrame) -> DataFrame:
    """One row per delivery and production job that its units come from; ``qty`` adds up to the delivery's quantity.

    A delivery that names its job comes wholly from it (``recorded``). The
    others take the oldest units of their product that are in stock at their
    time; units that stock lacks then have a NULL job. Stock is what completed
    jobs made beyond the deliveries that name them; at equal times it comes
    in first. Fails if a job is completed twice.
    """
    columns = ["source_event_id", "order_id", "product_id", "event_timestamp", F.col("allocated_from_production_job_id").alias("job_id")]
    delivered = (
        shipments.select(*columns, F.col("qty").cast("bigint").alias("qty"))
        .unionByName(fulfillments.select(*columns, F.col("qty_shipped").cast("bigint").alias("qty")))
        .where("qty > 0")
    )
    delivered = written(delivered, "deliveries")
    recorded, others = delivered.where("job_id IS NOT NULL"), delivered.where("job_id IS NULL")
    made = require_key(completions.where("job_id IS NOT NULL"), ["job_id"], "production completions")
    named = recorded.groupBy("job_id").agg(F.sum("qty").alias("named"))
    left = F.coalesce(F.col("qty_produced").cast("bigint"), F.lit(0)) - F.coalesce("named", F.lit(0))
    stock = made.join(named, "job_id", "left").select(
        "source_event_id", F.lit(None).cast("string").alias("order_id"), "product_id", "event_timestamp", "job_id",
        F.greatest(left, F.lit(0)).alias("qty"),
    )
    moves = stock.withColumn("is_delivery", F.lit(False)).unionByName(others.withColumn("is_delivery", F.lit(True)))
    moves = moves.where("qty > 0 AND product_id IS NOT NULL").withColumn("day", F.to_date("event_timestamp"))
    units = written(_numbered(moves), "units")

    result = ["source_event_id", "job_id", "order_id", "product_id", "qty"]
    lacking = units.where("is_delivery").withColumn("qty", F.col("qty") - F.col("end") + F.col("first")).where("qty > 0")
    unknown = others.where("product_id IS NULL")
    from_stock = _overlaps(units).select(*result).unionByName(lacking.select(*result)).unionByName(unknown.select(*result))
    return recorded.select(*result, F.lit(True).alias("recorded")).unionByName(from_stock.withColumn("recorded", F.lit(False)))
