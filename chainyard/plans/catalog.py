"""Named queries over an input folder of Parquet tables.

Each function takes a session and the folder holding the master tables, the
event log and the feed lines (see :mod:`chainyard.sources.tables`), and
returns a DataFrame. Only scalars (the log's mark, the set of event types
present) and small job reports reach the driver. Queries that write run
against a fresh warehouse under the session's checkpoint folder.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainyard import schemas as S
from chainyard.operators import events as E
from chainyard.operators import profiles
from chainyard.operators import quality as Q
from chainyard.operators import staging as ST
from chainyard.operators import supply, tracing
from chainyard.plans import adhoc as A
from chainyard.plans import jobs as J
from chainyard.plans import mart_changes, quarantine
from chainyard.plans.model import LazyWarehouse
from chainyard.session import fresh_folder, scratch_root, written
from chainyard.sources.tables import InputFolder
from chainyard.sources.warehouse import Warehouse


def lazy_warehouse(spark: SparkSession, data_dir: str) -> LazyWarehouse:
    inputs = InputFolder(spark, data_dir)
    return LazyWarehouse(inputs.table, inputs.event_log())


# Dimensions.
def dim_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return lazy_warehouse(spark, data_dir).get("dim_suppliers")


def dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return lazy_warehouse(spark, data_dir).get("dim_customers")


def dim_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    return lazy_warehouse(spark, data_dir).get("dim_parts")


def dim_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    return lazy_warehouse(spark, data_dir).get("dim_facilities")


def dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return lazy_warehouse(spark, data_dir).get("dim_products")


def dim_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return lazy_warehouse(spark, data_dir).get("dim_routes")


# Staging tables over the whole stored log.
def stg_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return lazy_warehouse(spark, data_dir).get("stg_orders")


def stg_backorders(spark: SparkSession, data_dir: str) -> DataFrame:
    return lazy_warehouse(spark, data_dir).get("stg_backorders")


def stg_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    return lazy_warehouse(spark, data_dir).get("stg_loads")


def stg_delivery_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return lazy_warehouse(spark, data_dir).get("stg_delivery_events")


def stg_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    return lazy_warehouse(spark, data_dir).get("stg_invoices")


def stg_demand_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return lazy_warehouse(spark, data_dir).get("stg_demand_forecasts")


def stg_production_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    return lazy_warehouse(spark, data_dir).get("stg_production_jobs")


def stg_purchase_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return lazy_warehouse(spark, data_dir).get("stg_purchase_orders")


def stg_po_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    return lazy_warehouse(spark, data_dir).get("stg_po_receipts")


def stg_backorder_fulfillments(spark: SparkSession, data_dir: str) -> DataFrame:
    return lazy_warehouse(spark, data_dir).get("stg_backorder_fulfillments")


def stg_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    return lazy_warehouse(spark, data_dir).get("stg_shipments")


def stg_material_requirements(spark: SparkSession, data_dir: str) -> DataFrame:
    return lazy_warehouse(spark, data_dir).get("stg_material_requirements")


def stg_production_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    return lazy_warehouse(spark, data_dir).get("stg_production_starts")


def stg_production_completions(spark: SparkSession, data_dir: str) -> DataFrame:
    return lazy_warehouse(spark, data_dir).get("stg_production_completions")


def stg_sop_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return lazy_warehouse(spark, data_dir).get("stg_sop_snapshots")


def stg_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return lazy_warehouse(spark, data_dir).get("stg_payments")


def stg_reorders(spark: SparkSession, data_dir: str) -> DataFrame:
    return lazy_warehouse(spark, data_dir).get("stg_reorders")


# Marts over staging of the whole log and dimensions of the master tables.
def mart_sales_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return lazy_warehouse(spark, data_dir).mart("mart_sales_revenue")


def mart_orders_fulfillment(spark: SparkSession, data_dir: str) -> DataFrame:
    return lazy_warehouse(spark, data_dir).mart("mart_orders_fulfillment")


def mart_logistics(spark: SparkSession, data_dir: str) -> DataFrame:
    return lazy_warehouse(spark, data_dir).mart("mart_logistics")


def mart_procurement(spark: SparkSession, data_dir: str) -> DataFrame:
    return lazy_warehouse(spark, data_dir).mart("mart_procurement")


def mart_production(spark: SparkSession, data_dir: str) -> DataFrame:
    return lazy_warehouse(spark, data_dir).mart("mart_production")


def mart_demand_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return lazy_warehouse(spark, data_dir).mart("mart_demand_forecasts")


def mart_sop_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return lazy_warehouse(spark, data_dir).mart("mart_sop_snapshots")


def mart_orders_by_customer_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return lazy_warehouse(spark, data_dir).mart("mart_orders_by_customer_month")


def mart_forecast_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    return lazy_warehouse(spark, data_dir).mart("mart_forecast_vs_actual")


# Stock of parts and the path of orders, over the same tables.
def part_stock_position(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stock_and_open_orders(lazy_warehouse(spark, data_dir))[0]


def _stock_and_open_orders(lazy: LazyWarehouse) -> tuple[DataFrame, DataFrame]:
    open_orders = supply.open_purchase_orders(lazy.get("stg_purchase_orders"), lazy.get("stg_po_receipts"))
    position = supply.part_stock_position(
        lazy.get("dim_parts"), lazy.master("inventory_master"), lazy.get("stg_po_receipts"), lazy.get("stg_reorders"), open_orders
    )
    return position, open_orders


def part_shortage_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each part runs out, looking ahead from the log's latest day."""
    lazy = lazy_warehouse(spark, data_dir)
    today = E.read_mark(lazy.log).date()
    return supply.part_shortage_dates(*_stock_and_open_orders(lazy), lazy.get("stg_material_requirements"), today)


def trace_production_to_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    get = lazy_warehouse(spark, data_dir).get
    return tracing.trace_production_to_orders(get("stg_shipments"), get("stg_backorder_fulfillments"), get("stg_production_completions"))


def payload_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every day of the log, keep those profiles, and merge them all."""
    daily = profiles.daily_profiles(InputFolder(spark, data_dir).event_log())
    return profiles.merged_profile(written(daily, "daily-profiles"))


def order_to_cash_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    get = lazy_warehouse(spark, data_dir).get
    return supply.order_to_cash_timeline(
        get("stg_orders"), get("stg_backorders"), get("stg_shipments"), get("stg_backorder_fulfillments"), get("stg_loads"),
        get("stg_delivery_events"), get("stg_invoices"), get("stg_payments"),
    )


def daily_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The backlog of every product up to the log's latest day."""
    lazy = lazy_warehouse(spark, data_dir)
    return supply.daily_order_backlog(lazy.get("stg_orders"), lazy.get("stg_shipments"), E.read_mark(lazy.log).date())


# Feed and log queries.
class FeedContext:
    """The feed of an input folder judged against the folder's stored log."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.inputs = InputFolder(spark, data_dir)
        self.log = self.inputs.event_log()
        self.feed = self.inputs.feed_lines()
        self.mark = E.read_mark(self.log)
        self.outcomes = E.line_outcomes(self.feed, self.mark)
        # Only lines of the files that the daily load reads; the others are skipped before the parse.
        self.selected = E.line_outcomes(self.feed.where(E.is_selected(self.mark)), self.mark)
        self._records: DataFrame | None = None
        self._lenient: Q.LenientBatch | None = None

    def new_records(self) -> DataFrame:
        """Rows the daily load would append, with their new ids and positions."""
        return E.new_log_records(E.kept_records(self.selected), self.mark.max_event_id)

    def records(self) -> DataFrame:
        """The new records, written once to the checkpoint folder.

        The checks read the batch many times (once per staging table); the
        checkpoint computes it once and keeps their plans small.
        """
        if self._records is None:
            scratch_root(self.inputs.spark)
            self._records = self.new_records().checkpoint(eager=True)
        return self._records

    def batch_events(self) -> DataFrame:
        """The new batch as log rows."""
        return self.records().select("event_id", "timestamp", "event_type", "payload")

    def stored(self):
        """Key columns of the stored staging tables (all the checks read of them)."""
        return ST.staged_keys(self.log)

    def batch(self) -> Q.LenientBatch:
        if self._lenient is None:
            events = self.batch_events()
            present = {r["event_type"] for r in events.select("event_type").distinct().collect()}
            names = [t.name for t in S.STAGING if t.event_type in present]
            self._lenient = Q.LenientBatch(events, fresh_folder(self.inputs.spark, "unpacked"), self.stored(), names)
        return self._lenient

    def dims(self):
        return LazyWarehouse(self.inputs.table, self.log).get


def parse_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.parse_feed_lines(InputFolder(spark, data_dir).feed_lines())


def select_daily_files(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = InputFolder(spark, data_dir)
    return E.select_daily_files(inputs.feed_lines().select("file_name"), E.read_mark(inputs.event_log()))


def high_water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.high_water_mark(InputFolder(spark, data_dir).event_log())


def assign_event_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return FeedContext(spark, data_dir).new_records().select("file_name", "line_no", "event_id")


def route_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return ST.route_events(InputFolder(spark, data_dir).event_log())


def feed_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.feed_quality_report(FeedContext(spark, data_dir).outcomes)


def rejected_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.rejected_feed_lines(FeedContext(spark, data_dir).selected)


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = FeedContext(spark, data_dir)
    return Q.check_primary_key(ctx.batch(), ctx.stored())


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = FeedContext(spark, data_dir)
    return Q.check_foreign_key(ctx.batch(), ctx.stored(), ctx.dims())


def check_required(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.check_required(FeedContext(spark, data_dir).batch())


def check_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.check_types(FeedContext(spark, data_dir).batch())


def check_payload_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.check_payload_keys(FeedContext(spark, data_dir).batch_events())


def feed_rejections_by_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every finding of the five checks with the feed line that caused it."""
    ctx = FeedContext(spark, data_dir)
    findings = Q.event_findings(ctx.batch(), ctx.dims(), fresh_folder(spark, "findings"))
    return Q.findings_by_line(findings, ctx.records(), ctx.feed.where(E.is_selected(ctx.mark)))


# Jobs, each run against a fresh warehouse under the session's scratch folder.
def _warehouse(spark: SparkSession, data_dir: str, seed: bool) -> tuple[Warehouse, InputFolder]:
    inputs = InputFolder(spark, data_dir)
    wh = Warehouse(
        spark,
        fresh_folder(spark, "warehouse"),
        seed_log=f"{inputs.folder}/event_log.parquet" if seed else None,
    )
    wh.create_tables()
    return wh, inputs


def loaded_warehouse(spark: SparkSession, data_dir: str) -> tuple[Warehouse, InputFolder]:
    """A fresh warehouse over the folder's stored log, its dimensions loaded from the master tables."""
    wh, inputs = _warehouse(spark, data_dir, seed=True)
    J.load_master_data(wh, inputs.table)
    return wh, inputs


def create_warehouse_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create every warehouse table twice over (the second run creates nothing) and list them."""
    wh, _ = _warehouse(spark, data_dir, seed=False)
    again = wh.create_tables()
    if again:
        raise RuntimeError(f"table creation is not repeatable: {again}")
    return J.table_listing(wh)


def load_master_data(spark: SparkSession, data_dir: str) -> DataFrame:
    wh, inputs = _warehouse(spark, data_dir, seed=False)
    return J.load_master_data(wh, inputs.table)


def backfill_events(spark: SparkSession, data_dir: str) -> DataFrame:
    wh, inputs = _warehouse(spark, data_dir, seed=False)
    return J.backfill_events(wh, inputs.feed_lines())


def ingest_new_events(spark: SparkSession, data_dir: str) -> DataFrame:
    wh, inputs = _warehouse(spark, data_dir, seed=True)
    return J.ingest_new_events(wh, inputs.feed_lines()).appended


def recover_missed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily load, then append what it lost because it came late."""
    wh, inputs = _warehouse(spark, data_dir, seed=True)
    J.ingest_new_events(wh, inputs.feed_lines())
    return J.recover_missed_events(wh, inputs.feed_lines())


def remove_repeated_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the warehouse without events that the log holds more than once, and list those."""
    wh, _ = loaded_warehouse(spark, data_dir)
    return J.remove_repeated_events(wh, fresh_folder(spark, "cleaned"))[1]


def stage_events(spark: SparkSession, data_dir: str) -> DataFrame:
    wh, _ = loaded_warehouse(spark, data_dir)
    return J.stage_events(wh)


def pending_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events left pending after staging the whole log (all staged types if staging fails)."""
    wh, _ = loaded_warehouse(spark, data_dir)
    J.try_staging(wh)
    return J.pending_events(wh)


def refresh_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    wh, _ = loaded_warehouse(spark, data_dir)
    J.stage_events(wh)
    return J.refresh_marts(wh)


def _stage_unchecked(wh: Warehouse, log: DataFrame, new: DataFrame, run: int) -> None:
    """Append what the staging queries give for the ``new`` events of ``log``, without checks of keys and references.

    Payments come last, also earlier ones that waited for a new invoice.
    """

    def append(name: str, rows: DataFrame) -> None:
        wh.publish(name, wh.write_hidden(name, rows)[0], run)

    with ThreadPoolExecutor(Q.AT_ONCE) as pool:
        list(pool.map(lambda t: append(t.name, ST.stage_table(new, t.name)), [t for t in S.STAGING if t.name != "stg_payments"]))
    paid = ST.stg_payments(log, wh.table("stg_invoices"))
    append("stg_payments", paid.join(wh.table("stg_payments").select("source_event_id"), "source_event_id", "left_anti"))
    wh.record_staged(wh.mark().max_event_id, run, log.limit(0))


def refresh_changed_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the marts from the events before December 2024, stage the others, and update what those change."""
    wh, _ = loaded_warehouse(spark, data_dir)
    log = wh.event_log()
    is_early = F.col("timestamp") < F.lit("2024-12-01 00:00:00").cast("timestamp")
    _stage_unchecked(wh, log.where(is_early), log.where(is_early), 1)
    J.refresh_marts(wh)
    _stage_unchecked(wh, log, log.where(~is_early), 2)
    return mart_changes.refresh_changed_marts(wh)


def daily_incremental_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the stored log first, then run one daily cycle over the feed."""
    wh, inputs = loaded_warehouse(spark, data_dir)
    J.stage_events(wh)
    return J.daily_incremental_run(wh, inputs.feed_lines())


def stage_events_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the stored log, append the feed's new records, and stage those with a count of each check's findings."""
    wh, inputs = loaded_warehouse(spark, data_dir)
    J.stage_events(wh)
    J.ingest_new_events(wh, inputs.feed_lines())
    return J.staging_report(wh.spark, J.try_staging(wh))


def stage_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the stored log, append the feed's new records, and stage the sound ones of those."""
    wh, inputs = loaded_warehouse(spark, data_dir)
    J.stage_events(wh)
    J.ingest_new_events(wh, inputs.feed_lines())
    return quarantine.stage_with_quarantine(wh)


def initial_build(spark: SparkSession, data_dir: str) -> DataFrame:
    wh, inputs = _warehouse(spark, data_dir, seed=False)
    return J.initial_build(wh, inputs.table, inputs.feed_lines())


def check_mart_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    lazy = lazy_warehouse(spark, data_dir)
    return J.mart_key_violations({m: lazy.mart(m, check_key=False) for m in S.MART_NAMES})


def upsert_sales_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the mart as of mid-2024 with the mart over the whole log, as a new version."""
    inputs = InputFolder(spark, data_dir)
    log = inputs.event_log()
    cutoff = F.lit("2024-07-01 00:00:00").cast("timestamp")
    existing = LazyWarehouse(inputs.table, log.filter(F.col("timestamp") < cutoff)).mart("mart_sales_revenue")
    fresh = LazyWarehouse(inputs.table, log).mart("mart_sales_revenue")
    wh = Warehouse(spark, fresh_folder(spark, "warehouse"))
    wh.create_tables()
    return J.upsert_sales_revenue(wh, existing, fresh)


# Ad hoc queries.
def filter_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders placed in March 2024 (UTC dates, both ends inclusive)."""
    orders = lazy_warehouse(spark, data_dir).get("stg_orders")
    return A.filter_date_range(orders, "order_date", "2024-03-01", "2024-03-31")


def run_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, payments and open balance per region and month of 2024, by SQL that may use every warehouse table."""
    lazy = lazy_warehouse(spark, data_dir)
    tables = {n: lazy.get(n) for n in [*S.DIMENSIONS, *(t.name for t in S.STAGING)]}
    tables |= {m: lazy.mart(m) for m in S.MART_NAMES} | {"event_log": lazy.log}
    return A.run_query(spark, A.REVENUE_BY_REGION_SQL, {"year": 2024}, tables)


def customer_month_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer-month mart for June 2024."""
    lazy = lazy_warehouse(spark, data_dir)
    return A.run_query(
        spark, A.CUSTOMER_MONTH_SQL, {"year": 2024, "month": 6},
        {"mart_orders_by_customer_month": lazy.mart("mart_orders_by_customer_month")},
    )


def forecast_period_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly forecast against actual from January to June 2024."""
    lazy = lazy_warehouse(spark, data_dir)
    return A.run_query(
        spark,
        A.FORECAST_PERIOD_SQL,
        {"period_type": "month", "period_from": dt.date(2024, 1, 1), "period_to": dt.date(2024, 6, 30)},
        {"mart_forecast_vs_actual": lazy.mart("mart_forecast_vs_actual")},
    )
