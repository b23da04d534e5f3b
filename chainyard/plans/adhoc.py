"""Ad hoc access: parameterised Spark SQL over the warehouse tables, and date ranges.

Results stay distributed DataFrames; parameters are bound by Spark
(``spark.sql(sql, args=...)``), never pasted into the SQL text.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def run_query(
    spark: SparkSession,
    sql: str,
    params: Mapping[str, object] | None = None,
    tables: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Run user SQL with ``:name`` parameters over the given tables (as temporary views)."""
    for name, df in (tables or {}).items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql, args=dict(params or {}))


def date_bounds(start: str | dt.date, end: str | dt.date | None = None) -> tuple[Column, Column]:
    """Inclusive UTC date bounds; a missing end is today, an empty end is an error."""
    if end is not None and str(end).strip() == "":
        raise ValueError("end date is empty; omit it to mean today")
    lo = F.to_date(F.lit(str(start)))
    hi = F.current_date() if end is None else F.to_date(F.lit(str(end)))
    return lo, hi


def filter_date_range(
    df: DataFrame, column: str, start: str | dt.date, end: str | dt.date | None = None
) -> DataFrame:
    """Rows whose ``column``, taken as a UTC date, lies from ``start`` to ``end`` inclusive.

    The column is compared with constants, so over a stored table the filter
    reaches the Parquet scan; NULL dates never match.
    """
    lo, hi = date_bounds(start, end)
    return df.filter((F.col(column) >= lo) & (F.col(column) < F.date_add(hi, 1)))


# Lookup of the customer-month mart by year and month.
CUSTOMER_MONTH_SQL = """
SELECT customer_id, customer_name, customer_region, year, month, month_start,
       order_count, total_qty, total_amount
FROM mart_orders_by_customer_month
WHERE year = :year AND month = :month
"""

# Lookup of forecast against actual for one period type and an inclusive date range.
FORECAST_PERIOD_SQL = """
SELECT product_id, product_name, period_type, period_start, forecast_qty, actual_qty,
       variance_qty, variance_pct, actual_amount
FROM mart_forecast_vs_actual
WHERE period_type = :period_type
  AND period_start BETWEEN :period_from AND :period_to
"""

# Revenue, payments received and open balance per customer region and month
# of a year, from the sales-revenue mart.
REVENUE_BY_REGION_SQL = """
SELECT customer_region,
       date_trunc('MONTH', invoice_date) AS month_start,
       count(*) AS invoices,
       sum(amount) AS invoiced,
       sum(amount_paid) AS paid,
       sum(amount) - sum(amount_paid) AS open_balance
FROM mart_sales_revenue
WHERE year(invoice_date) = :year
GROUP BY customer_region, date_trunc('MONTH', invoice_date)
"""
