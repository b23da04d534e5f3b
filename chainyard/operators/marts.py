"""The nine reporting marts and the sales-revenue merge.

Each mart is a pure function of staging tables and dimensions. Child tables
are aggregated to the parent's grain before the join, so every left join
keeps one row per parent. Dimension lookups are plain equi-joins: Spark
broadcasts the small ones by size and adaptive execution splits skewed keys
of the large ones (one customer may hold many orders).
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainyard.functions.guards import fail_when, require_key

MART_SALES_REVENUE_COLUMNS = (
    "invoice_id", "order_id", "customer_id", "customer_name", "customer_segment",
    "customer_region", "product_id", "product_name", "product_type", "order_date",
    "invoice_date", "due_date", "paid_at", "qty", "unit_price", "amount", "amount_paid",
    "currency", "on_time_payment", "source_event_id",
)
PAYMENT_COLUMNS = ("amount_paid", "paid_at", "on_time_payment")


def _customers(dim_customers: DataFrame, *fields: tuple[str, str]) -> DataFrame:
    return dim_customers.select("customer_id", *[F.col(a).alias(b) for a, b in fields])


def _products(dim_products: DataFrame, *fields: tuple[str, str]) -> DataFrame:
    return dim_products.select("product_id", *[F.col(a).alias(b) for a, b in fields])


def mart_sales_revenue(
    invoices: DataFrame,
    orders: DataFrame,
    payments: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    check_key: bool = True,
) -> DataFrame:
    """One row per invoice whose order is staged, with its payment summary.

    amount_paid sums non-NULL payment amounts (0 if none), paid_at is the
    latest payment, on_time_payment is false if any payment was late, true if
    any was on time, else NULL.
    """
    paid = payments.groupBy("invoice_id").agg(
        F.sum("amount").alias("_paid"),
        F.max("paid_at").alias("paid_at"),
        F.bool_and("on_time").alias("on_time_payment"),
    )
    order_side = orders.select(
        "order_id", F.col("order_date"), F.col("unit_price")
    )
    df = (
        invoices.join(order_side, "order_id", "inner")
        .join(_customers(customers, ("company_name", "customer_name"), ("segment", "customer_segment"),
                         ("region", "customer_region")), "customer_id", "left")
        .join(_products(products, ("name", "product_name"), ("type", "product_type")), "product_id", "left")
        .join(paid, "invoice_id", "left")
        .select(
            "invoice_id", "order_id", "customer_id", "customer_name", "customer_segment",
            "customer_region", "product_id", "product_name", "product_type", "order_date",
            F.col("invoice_timestamp").alias("invoice_date"), "due_date", "paid_at", "qty",
            "unit_price", "amount",
            F.coalesce(F.col("_paid"), F.lit(0)).cast("decimal(12,2)").alias("amount_paid"),
            "currency", "on_time_payment", "source_event_id",
        )
    )
    return require_key(df, ["invoice_id"], "mart_sales_revenue") if check_key else df


def mart_orders_fulfillment(
    orders: DataFrame,
    backorders: DataFrame,
    shipments: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    check_key: bool = True,
) -> DataFrame:
    """One row per order with its backorder and summed shipments.

    Backorder fulfillments do not count; each shipment event counts, repeats
    included; ship_date is the earliest shipment.
    """
    shipped = shipments.groupBy("order_id").agg(
        F.sum("qty").alias("_shipped"),
        F.min("event_timestamp").alias("ship_date"),
        F.sum("amount").alias("_amount"),
    )
    back = backorders.select(
        "order_id",
        F.col("qty_backordered").alias("backorder_qty"),
        "backorder_timestamp",
    )
    df = (
        orders.join(_customers(customers, ("company_name", "customer_name"), ("region", "customer_region")),
                    "customer_id", "left")
        .join(_products(products, ("name", "product_name")), "product_id", "left")
        .join(back, "order_id", "left")
        .join(shipped, "order_id", "left")
        .select(
            "order_id", "customer_id", "customer_name", "customer_region", "product_id",
            "product_name", "order_date", F.col("qty").alias("order_qty"), "unit_price",
            "line_total", "backorder_qty", "backorder_timestamp",
            F.coalesce(F.col("_shipped"), F.lit(0)).cast("int").alias("shipped_qty"),
            "ship_date",
            F.coalesce(F.col("_amount"), F.lit(0)).cast("decimal(12,2)").alias("fulfillment_amount"),
        )
    )
    return require_key(df, ["order_id"], "mart_orders_fulfillment") if check_key else df


def mart_logistics(
    loads: DataFrame,
    delivery_events: DataFrame,
    routes: DataFrame,
    products: DataFrame,
    check_key: bool = True,
) -> DataFrame:
    """One row per load with route end facilities and the delivery's on-time flag.

    delivery_on_time is the flag of the load's delivery ('D') event with the
    lowest source_event_id; a NULL flag stays NULL.
    """
    delivered = (
        delivery_events.filter(F.col("event_type") == "D")
        .groupBy("load_id")
        .agg(F.min_by("on_time_flag", "source_event_id").alias("delivery_on_time"))
    )
    ends = routes.select("route_id", "origin_facility_id", "destination_facility_id")
    df = (
        loads.join(ends, "route_id", "left")
        .join(_products(products, ("name", "product_name")), "product_id", "left")
        .join(delivered, "load_id", "left")
        .select(
            "load_id", "order_id", "route_id", "origin_facility_id", "destination_facility_id",
            "customer_id", "product_id", "product_name", "qty", "distance_miles", "load_status",
            "scheduled_pickup", "scheduled_delivery", "actual_delivery", "delivery_on_time",
            "created_at",
        )
    )
    return require_key(df, ["load_id"], "mart_logistics") if check_key else df


def mart_procurement(
    purchase_orders: DataFrame,
    receipts: DataFrame,
    parts: DataFrame,
    suppliers: DataFrame,
    check_key: bool = True,
) -> DataFrame:
    """One row per purchase order with part, supplier and summed receipts.

    actual_receipt_time is the latest receipt event time, not the payload's
    own receipt time; supplier_country falls back to the supplier's country.
    """
    received = receipts.groupBy("purchase_order_id").agg(
        F.sum("qty_received").alias("_received"),
        F.sum("qty_rejected").alias("_rejected"),
        F.max("received_timestamp").alias("actual_receipt_time"),
    )
    sup = suppliers.select(
        "supplier_id", F.col("name").alias("supplier_name"), F.col("country").alias("_supplier_country")
    )
    df = (
        purchase_orders.join(parts.select("part_id", F.col("name").alias("part_name")), "part_id", "left")
        .join(sup, "supplier_id", "left")
        .join(received, "purchase_order_id", "left")
        .select(
            "purchase_order_id", "part_id", "part_name", "supplier_id", "supplier_name",
            F.coalesce(F.col("supplier_country"), F.col("_supplier_country")).alias("supplier_country"),
            F.col("event_timestamp").alias("order_date"), "qty", "unit_cost", "total_cost",
            "lead_time_hours", "eta", "is_reorder",
            F.coalesce(F.col("_received"), F.lit(0)).cast("int").alias("qty_received"),
            F.coalesce(F.col("_rejected"), F.lit(0)).cast("int").alias("qty_rejected"),
            "actual_receipt_time",
        )
    )
    return require_key(df, ["purchase_order_id"], "mart_procurement") if check_key else df


def mart_production(
    jobs: DataFrame,
    starts: DataFrame,
    completions: DataFrame,
    products: DataFrame,
    check_key: bool = True,
) -> DataFrame:
    """One row per production job with its start, completion and latest status.

    A job with two starts or completions repeats its job_id and fails the
    key check rather than being deduplicated.
    """
    s = starts.select(
        "job_id", F.col("status").alias("_start_status"), F.col("event_timestamp").alias("start_timestamp")
    )
    c = completions.select(
        "job_id",
        F.col("status").alias("_done_status"),
        F.col("event_timestamp").alias("completion_timestamp"),
        "qty_produced",
        "new_qty_on_hand",
    )
    df = (
        jobs.join(_products(products, ("name", "product_name")), "product_id", "left")
        .join(s, "job_id", "left")
        .join(c, "job_id", "left")
        .select(
            "job_id", "product_id", "product_name",
            F.coalesce("_done_status", "_start_status", "status").alias("status"),
            "qty_per_job", "qty_produced", "start_timestamp", "completion_timestamp",
            "production_duration_hours", "new_qty_on_hand",
        )
    )
    return require_key(df, ["job_id"], "mart_production") if check_key else df


def mart_demand_forecasts(forecasts: DataFrame, products: DataFrame) -> DataFrame:
    """Every forecast snapshot with its product name."""
    return forecasts.join(_products(products, ("name", "product_name")), "product_id", "left").select(
        "source_event_id", "product_id", "product_name", "snapshot_date", "forecast_date",
        "horizon_days", "forecast_qty", "event_timestamp",
    )


def mart_sop_snapshots(snapshots: DataFrame, products: DataFrame) -> DataFrame:
    """Every sales and operations plan row with its product name."""
    return snapshots.join(_products(products, ("name", "product_name")), "product_id", "left").select(
        "source_event_id", "plan_date", "scenario", "product_id", "product_name",
        "demand_forecast_qty", "supply_plan_qty", "inventory_plan_qty", "event_timestamp",
    )


def mart_orders_by_customer_month(
    orders: DataFrame, customers: DataFrame, check_key: bool = True
) -> DataFrame:
    """Order count, quantity and amount per customer and UTC calendar month.

    Aggregation runs before the customer lookup, so the join sees one row per
    customer and month and a customer with many orders adds no skew to it.
    """
    dated = orders.filter(F.col("order_date").isNotNull())
    if check_key:
        dated = fail_when(
            dated,
            F.col("customer_id").isNull(),
            F.concat(F.lit("mart_orders_by_customer_month: NULL customer_id on order "),
                     F.col("order_id")),
        )
    monthly = dated.groupBy(
        "customer_id", F.trunc(F.to_date("order_date"), "month").alias("month_start")
    ).agg(
        F.count(F.lit(1)).cast("int").alias("order_count"),
        F.coalesce(F.sum("qty"), F.lit(0)).cast("int").alias("total_qty"),
        F.coalesce(F.sum("line_total"), F.lit(0)).cast("decimal(14,2)").alias("total_amount"),
    )
    return monthly.join(
        _customers(customers, ("company_name", "customer_name"), ("region", "customer_region")),
        "customer_id",
        "left",
    ).select(
        "customer_id", "customer_name", "customer_region",
        F.year("month_start").alias("year"), F.month("month_start").alias("month"),
        "month_start", "order_count", "total_qty", "total_amount",
    )


def _periods(date_col: str) -> list:
    """(period_type, period_start) for both grains of a date, as an array to explode."""
    d = F.col(date_col)
    return F.array(
        F.struct(F.lit("week").alias("period_type"), F.trunc(d, "week").alias("period_start")),
        F.struct(F.lit("month").alias("period_type"), F.trunc(d, "month").alias("period_start")),
    )


def of_keys(rows: DataFrame, keys: DataFrame, **values: Column) -> DataFrame:
    """The ``rows`` whose key is in ``keys``; NULL parts match, and ``values`` gives parts that are no column."""
    named = keys.select(*[F.col(c).alias(f"_{c}") for c in keys.columns])
    same = [F.col(f"_{c}").eqNullSafe(values.get(c, F.col(c))) for c in keys.columns]
    return rows.join(named, functools.reduce(Column.__and__, same), "left_semi")


def periods_of(rows: DataFrame, date: str, *columns: str) -> DataFrame:
    """``columns`` of every row with a ``date``, once for its week and once for its month."""
    dated = rows.where(F.col(date).isNotNull()).withColumn("_day", F.to_date(date))
    return dated.select(*columns, F.inline(_periods("_day")))


def mart_forecast_vs_actual(
    forecasts: DataFrame, orders: DataFrame, products: DataFrame, check_key: bool = True, only: DataFrame | None = None
) -> DataFrame:
    """Forecast against ordered quantity and amount per product, week and month.

    Every forecast snapshot for a period is added. Each input row is read
    once and exploded into its Monday-based week and its month. The two
    sides meet in a full outer join; a missing side counts 0. variance_pct is
    the variance as a percentage of forecast, rounded half away from zero to
    two places, NULL for a zero forecast. ``only`` names the products and
    periods to build, if not all.
    """
    planned = periods_of(forecasts, "forecast_date", "product_id", "forecast_qty")
    ordered = periods_of(orders, "order_date", "product_id", "qty", "line_total")
    if only is not None:
        planned, ordered = of_keys(planned, only), of_keys(ordered, only)
    fc = planned.groupBy("product_id", "period_type", "period_start").agg(F.sum("forecast_qty").alias("_fq"))
    act = ordered.groupBy("product_id", "period_type", "period_start").agg(
        F.sum("qty").alias("_aq"), F.sum("line_total").alias("_aa")
    )
    both = fc.join(act, ["product_id", "period_type", "period_start"], "full")
    zero = F.lit(0).cast("decimal(14,2)")
    fq = F.coalesce(F.col("_fq").cast("decimal(14,2)"), zero)
    aq = F.coalesce(F.col("_aq").cast("decimal(14,2)"), zero)
    aa = F.coalesce(F.col("_aa").cast("decimal(14,2)"), zero)
    df = both.select(
        "product_id", "period_type", "period_start",
        fq.alias("forecast_qty"), aq.alias("actual_qty"),
        (aq - fq).cast("decimal(14,2)").alias("variance_qty"),
        F.when(fq != 0, F.round((aq - fq) * 100 / fq, 2)).alias("_pct"),
        aa.alias("actual_amount"),
    )
    if check_key:
        df = fail_when(df, F.col("product_id").isNull(),
                       "mart_forecast_vs_actual: NULL product_id")
    df = fail_when(
        df,
        F.abs(F.col("_pct")) >= 1000000,
        F.concat(F.lit("mart_forecast_vs_actual: variance_pct out of range for "),
                 F.coalesce("product_id", F.lit("no product"))),
    )
    pct = F.col("_pct").cast("decimal(8,2)")
    return df.join(_products(products, ("name", "product_name")), "product_id", "left").select(
        "product_id", "product_name", "period_type", "period_start", "forecast_qty",
        "actual_qty", "variance_qty", pct.alias("variance_pct"), "actual_amount",
    )


def upsert_sales_revenue(existing: DataFrame, fresh: DataFrame) -> DataFrame:
    """Merge a fresh sales-revenue mart into an existing one.

    New invoices are inserted; for known ones only the payment columns take
    the fresh values, even NULL; invoices missing from ``fresh`` stay as
    they are. One full outer join on the key, with presence flags.
    """
    old = existing.select(
        *[F.col(c).alias(c if c == "invoice_id" else f"_old_{c}") for c in MART_SALES_REVENUE_COLUMNS]
    ).withColumn("_in_old", F.lit(True))
    new = fresh.select(
        *[F.col(c).alias(c if c == "invoice_id" else f"_new_{c}") for c in MART_SALES_REVENUE_COLUMNS]
    ).withColumn("_in_new", F.lit(True))
    merged = old.join(new, "invoice_id", "full")
    in_old = F.coalesce(F.col("_in_old"), F.lit(False))
    in_new = F.coalesce(F.col("_in_new"), F.lit(False))
    cols = []
    for c in MART_SALES_REVENUE_COLUMNS:
        if c == "invoice_id":
            cols.append(F.col(c))
        elif c in PAYMENT_COLUMNS:
            cols.append(F.when(in_new, F.col(f"_new_{c}")).otherwise(F.col(f"_old_{c}")).alias(c))
        else:
            cols.append(F.when(in_old, F.col(f"_old_{c}")).otherwise(F.col(f"_new_{c}")).alias(c))
    return merged.select(*cols)
