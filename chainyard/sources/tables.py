"""Parquet inputs of the warehouse, read from one folder.

The folder holds the master tables as their JSON files lay them out
(``supplier_master``, ``customer_master``, ``part_master``,
``inventory_master``, ``facility_master``, ``product_master``,
``route_master``), the stored event log (``event_log``) and the raw feed
lines (``feed_lines``), one ``<name>.parquet`` each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chainyard.session import configure_session

MASTER_TABLES = (
    "supplier_master",
    "customer_master",
    "part_master",
    "inventory_master",
    "facility_master",
    "product_master",
    "route_master",
)


class InputFolder:
    """Lazy readers for the named Parquet tables of one input folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = configure_session(spark)
        self.folder = folder.rstrip("/")
        self._frames: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = self.spark.read.parquet(f"{self.folder}/{name}.parquet")
        return self._frames[name]

    def event_log(self) -> DataFrame:
        return self.table("event_log").select("event_id", "timestamp", "event_type", "payload")

    def feed_lines(self) -> DataFrame:
        return self.table("feed_lines").select("file_name", "line_no", "line")
