"""Reference SQL for DuckDB that states what some queries return.

Each file under ``operators/reference_sql`` computes one query's result
straight from the input tables (registered as views under their names), as
an independent check of the Spark implementation.
"""

from __future__ import annotations

from importlib import resources

# Query name and the file of DuckDB SQL that computes its result.
REFERENCE_FILES = {
    "dim_suppliers": "supplier_dimension.sql",
    "dim_customers": "customer_dimension.sql",
    "dim_parts": "part_dimension.sql",
    "dim_facilities": "facility_dimension.sql",
    "dim_products": "product_dimension.sql",
    "dim_routes": "route_dimension.sql",
    "high_water_mark": "log_high_water_mark.sql",
    "route_events": "event_routing.sql",
    "select_daily_files": "daily_file_selection.sql",
    "stg_invoices": "invoices.sql",
    "stg_payments": "payments_with_staged_invoice.sql",
    "stg_demand_forecasts": "demand_forecast_snapshots.sql",
    "stg_purchase_orders": "purchase_orders.sql",
    "stg_production_jobs": "production_jobs.sql",
    "stg_reorders": "reorders.sql",
    "stg_backorders": "backorders.sql",
    "stg_po_receipts": "purchase_order_receipts.sql",
    "stg_backorder_fulfillments": "backorder_fulfillments.sql",
    "stg_production_starts": "production_starts.sql",
    "stg_production_completions": "production_completions.sql",
    "stg_sop_snapshots": "sop_snapshot_plans.sql",
    "stg_delivery_events": "delivery_events.sql",
    "stg_loads": "loads.sql",
    "stg_material_requirements": "material_requirements.sql",
    "filter_date_range": "orders_march_2024.sql",
    "customer_month_slice": "customer_month_june_2024.sql",
    "mart_demand_forecasts": "demand_forecasts_with_names.sql",
    "mart_sop_snapshots": "sop_snapshots_with_names.sql",
    "mart_sales_revenue": "sales_revenue_per_invoice.sql",
    "mart_orders_fulfillment": "order_fulfillment.sql",
    "mart_forecast_vs_actual": "forecast_against_orders.sql",
    "mart_logistics": "load_logistics.sql",
    "mart_procurement": "purchase_order_procurement.sql",
    "mart_production": "production_job_status.sql",
    "part_stock_position": "part_stock.sql",
    "order_to_cash_timeline": "order_timeline.sql",
    "daily_order_backlog": "order_backlog_by_day.sql",
}


def reference_sql(name: str) -> str:
    files = resources.files("chainyard.operators") / "reference_sql"
    return (files / REFERENCE_FILES[name]).read_text()


def all_sql() -> dict[str, str]:
    return {name: reference_sql(name) for name in REFERENCE_FILES}
