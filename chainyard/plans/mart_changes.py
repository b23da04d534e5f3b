"""Bringing the marts up to date by rebuilding only the keys that newly staged rows touch."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainyard import schemas as S
from chainyard.functions.guards import key_text
from chainyard.operators import marts as M
from chainyard.operators import quality as Q
from chainyard.operators.staging import union_all
from chainyard.plans.jobs import RefreshRejected, mart_key_violations
from chainyard.plans.model import TableGetter, build_mart
from chainyard.session import fresh_folder
from chainyard.sources.warehouse import MARTS, Warehouse

#: The staging tables whose rows name a key of the mart.
_NAMED_IN = {
    "mart_sales_revenue": ("stg_invoices", "stg_payments"),
    "mart_orders_fulfillment": ("stg_orders", "stg_backorders", "stg_shipments"),
    "mart_logistics": ("stg_loads", "stg_delivery_events"),
    "mart_procurement": ("stg_purchase_orders", "stg_po_receipts"),
    "mart_production": ("stg_production_jobs", "stg_production_starts", "stg_production_completions"),
    "mart_demand_forecasts": ("stg_demand_forecasts",),
    "mart_sop_snapshots": ("stg_sop_snapshots",),
}
_CHANGES = "mart_name string, key_value string, change string"


def touched_keys(mart: str, new: TableGetter, get: TableGetter) -> DataFrame:
    """The keys of ``mart`` whose row may differ because of the rows that ``new`` gives for each staging table."""
    if mart == "mart_orders_by_customer_month":
        dated = new("stg_orders").where("order_date IS NOT NULL")
        return dated.select("customer_id", F.year("order_date").alias("year"), F.month("order_date").alias("month")).distinct()
    if mart == "mart_forecast_vs_actual":
        planned = M.periods_of(new("stg_demand_forecasts"), "forecast_date", "product_id")
        return planned.unionByName(M.periods_of(new("stg_orders"), "order_date", "product_id")).distinct()
    found = [new(table).select(*S.MART_KEYS[mart]) for table in _NAMED_IN[mart]]
    if mart == "mart_sales_revenue":
        # An invoice has no row before its order is staged.
        found.append(get("stg_invoices").join(new("stg_orders").select("order_id"), "order_id", "left_semi").select("invoice_id"))
    return union_all(found).distinct()


def mart_rows(mart: str, keys: DataFrame, get: TableGetter) -> DataFrame:
    """The rows of ``mart`` with one of ``keys``, built from the staging rows that belong to them."""
    if mart == "mart_forecast_vs_actual":
        return M.mart_forecast_vs_actual(get("stg_demand_forecasts"), get("stg_orders"), get("dim_products"), False, keys)
    parts = {}
    if mart == "mart_orders_by_customer_month":
        parts = {"year": F.year("order_date"), "month": F.month("order_date")}

    def belonging(table: str) -> DataFrame:
        rows = get(table)
        named = table in S.STAGING_BY_NAME and set(keys.columns) <= {*rows.columns, *parts}
        return M.of_keys(rows, keys, **parts) if named else rows

    return build_mart(mart, belonging, check_key=False)


def changes(mart: str, old: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Each rebuilt row that ``old`` lacks ('inserted') or holds with other values ('updated')."""
    keys = list(S.MART_KEYS[mart])
    before = old.select(*keys, F.struct(*rebuilt.columns).alias("_before"))
    after = rebuilt.select(*keys, F.struct(*rebuilt.columns).alias("_after"))
    change = F.when(F.col("_before").isNull(), "inserted").when(~F.col("_before").eqNullSafe(F.col("_after")), "updated")
    found = after.join(before, keys, "left").select(F.lit(mart).alias("mart_name"), key_text(keys).alias("key_value"), change.alias("change"))
    return found.where("change IS NOT NULL")


def refresh_changed_marts(wh: Warehouse) -> DataFrame:
    """Update all nine marts for what was staged since their last refresh, and list the rows that changed.

    Only keys named by newly staged rows are rebuilt; the other rows are
    copied from the current version. If a rebuilt key repeats or is NULL the
    job fails and no mart changes. Without newly staged rows nothing is
    written. After a load of master data every key counts as touched, as
    names may have changed anywhere.
    """
    since, run = wh.refreshed_run(), wh.staged_mark()[1]
    if wh.staged_after(since, S.STAGING_BY_NAME) is None:
        return wh.spark.createDataFrame([], _CHANGES)
    scratch, version = fresh_folder(wh.spark, "changed-marts"), wh.next_version()
    old = {mart: wh.read_replace(mart) for mart in S.MART_NAMES}

    def rebuild(mart: str) -> DataFrame:
        keys = touched_keys(mart, lambda table: wh.read_append(table, since), wh.table)
        keys.write.parquet(f"{scratch}/{mart}-keys")
        keys = wh.spark.read.schema(keys.schema).parquet(f"{scratch}/{mart}-keys")
        rows = mart_rows(mart, keys, wh.table)
        rows.write.parquet(f"{scratch}/{mart}")
        return wh.spark.read.schema(rows.schema).parquet(f"{scratch}/{mart}")

    def write(mart: str) -> None:
        others = old[mart].join(rebuilt[mart].select(*S.MART_KEYS[mart]), list(S.MART_KEYS[mart]), "left_anti")
        wh.write_version(mart, others.select(*old[mart].columns).unionByName(rebuilt[mart]), version)

    with ThreadPoolExecutor(Q.AT_ONCE) as pool:
        rebuilt = dict(zip(S.MART_NAMES, pool.map(rebuild, S.MART_NAMES)))
        bad = mart_key_violations(rebuilt)
        if not bad.isEmpty():
            raise RefreshRejected(bad)
        list(pool.map(write, S.MART_NAMES))
    wh.commit_version(MARTS, version, run)
    return union_all([changes(mart, old[mart], rebuilt[mart]) for mart in S.MART_NAMES])
