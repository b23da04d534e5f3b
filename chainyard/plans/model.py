"""Wiring of dimensions, staging tables and marts over a table accessor.

``get(name)`` returns the DataFrame of a dimension or staging table, either
computed lazily from inputs (:class:`LazyWarehouse`) or read from stored
tables (:class:`chainyard.sources.warehouse.Warehouse`). Marts are built the
same way over either.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from chainyard import schemas as S
from chainyard.operators import dimensions as D
from chainyard.operators import marts as M
from chainyard.operators import staging as ST

TableGetter = Callable[[str], DataFrame]


def build_dimension(name: str, master: TableGetter) -> DataFrame:
    """Dimension ``name`` from the master tables."""
    if name == "dim_suppliers":
        return D.dim_suppliers(master("supplier_master"))
    if name == "dim_customers":
        return D.dim_customers(master("customer_master"))
    if name == "dim_parts":
        return D.dim_parts(master("part_master"), master("inventory_master"))
    if name == "dim_facilities":
        return D.dim_facilities(master("facility_master"))
    if name == "dim_products":
        return D.dim_products(master("product_master"))
    if name == "dim_routes":
        return D.dim_routes(master("route_master"), master("facility_master"))
    raise KeyError(name)


def build_mart(name: str, get: TableGetter, check_key: bool = True) -> DataFrame:
    """Mart ``name`` from staging tables and dimensions; no mart reads another."""
    if name == "mart_sales_revenue":
        return M.mart_sales_revenue(
            get("stg_invoices"), get("stg_orders"), get("stg_payments"),
            get("dim_customers"), get("dim_products"), check_key,
        )
    if name == "mart_orders_fulfillment":
        return M.mart_orders_fulfillment(
            get("stg_orders"), get("stg_backorders"), get("stg_shipments"),
            get("dim_customers"), get("dim_products"), check_key,
        )
    if name == "mart_logistics":
        return M.mart_logistics(
            get("stg_loads"), get("stg_delivery_events"), get("dim_routes"),
            get("dim_products"), check_key,
        )
    if name == "mart_procurement":
        return M.mart_procurement(
            get("stg_purchase_orders"), get("stg_po_receipts"), get("dim_parts"),
            get("dim_suppliers"), check_key,
        )
    if name == "mart_production":
        return M.mart_production(
            get("stg_production_jobs"), get("stg_production_starts"),
            get("stg_production_completions"), get("dim_products"), check_key,
        )
    if name == "mart_demand_forecasts":
        return M.mart_demand_forecasts(get("stg_demand_forecasts"), get("dim_products"))
    if name == "mart_sop_snapshots":
        return M.mart_sop_snapshots(get("stg_sop_snapshots"), get("dim_products"))
    if name == "mart_orders_by_customer_month":
        return M.mart_orders_by_customer_month(get("stg_orders"), get("dim_customers"), check_key)
    if name == "mart_forecast_vs_actual":
        return M.mart_forecast_vs_actual(
            get("stg_demand_forecasts"), get("stg_orders"), get("dim_products"), check_key
        )
    raise KeyError(name)


class LazyWarehouse:
    """Dimensions and staging computed on demand from master tables and a log."""

    def __init__(self, master: TableGetter, log: DataFrame):
        self.master = master
        self.log = log
        self._cache: dict[str, DataFrame] = {}

    def get(self, name: str) -> DataFrame:
        if name not in self._cache:
            if name in S.DIMENSIONS:
                df = build_dimension(name, self.master)
            elif name == "stg_payments":
                df = ST.stg_payments(self.log, self.get("stg_invoices"))
            elif name in S.STAGING_BY_NAME:
                df = ST.stage_table(self.log, name)
            else:
                raise KeyError(name)
            self._cache[name] = df
        return self._cache[name]

    def mart(self, name: str, check_key: bool = True) -> DataFrame:
        return build_mart(name, self.get, check_key)
