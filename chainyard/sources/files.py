"""Readers for the raw inputs as delivered: JSON master-data files and JSON Lines feeds.

Each returns the same layout as the Parquet input tables, so the operators
work on either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_json_array(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """One row per element of a file holding a top-level JSON array of objects."""
    return spark.read.schema(schema).option("multiLine", True).json(path)


def read_keyed_json(
    spark: SparkSession, path: str, key_name: str, value_schema: T.StructType
) -> DataFrame:
    """Rows of a file holding one JSON object keyed by id: ``{id: {...}, ...}``.

    The object key becomes column ``key_name``; one row per key.
    """
    text = spark.read.text(path, wholetext=True)
    entries = F.from_json(F.col("value"), T.MapType(T.StringType(), value_schema))
    return text.select(F.explode(entries).alias(key_name, "_entry")).select(
        key_name, *[F.col(f"_entry.{f.name}").alias(f.name) for f in value_schema.fields]
    )


def read_route_lists(spark: SparkSession, path: str, route_schema: T.StructType) -> DataFrame:
    """Rows of a route document ``{"inbound": [...], "outbound": [...]}``.

    Adds ``list_name`` (the list a route came from); a missing list gives
    no rows.
    """
    doc = T.StructType(
        [
            T.StructField("inbound", T.ArrayType(route_schema)),
            T.StructField("outbound", T.ArrayType(route_schema)),
        ]
    )
    raw = spark.read.schema(doc).option("multiLine", True).json(path)
    lists = [
        raw.select(F.lit(name).alias("list_name"), F.explode_outer(F.col(name)).alias("_r"))
        .where(F.col("_r").isNotNull())
        .select("list_name", "_r.*")
        for name in ("inbound", "outbound")
    ]
    return lists[0].unionByName(lists[1])


def lines_with_positions(raw: DataFrame) -> DataFrame:
    """Text rows (``value``, ``file_name``, ``file_block_start``) as feed rows.

    The result has the feed layout ``(file_name, line_no, line)``.
    ``line_no`` is the start offset of the row's file split plus its index
    within the split, so it rises with the position in the file (with gaps)
    whatever the partitioning. The window is partitioned by split, so no
    task holds more than one split.
    """
    rows = raw.select(
        "file_name",
        F.col("file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_seq"),
        F.col("value").alias("line"),
    )
    split = Window.partitionBy("file_name", "_block")
    return rows.select(
        "file_name",
        (F.col("_block") + F.col("_seq") - F.min("_seq").over(split)).alias("line_no"),
        "line",
    )


def read_feed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every ``*.jsonl`` file of a folder as feed rows ``(file_name, line_no, line)``.

    Lines split on newline only, so a carriage return inside a line is kept.
    """
    raw = (
        spark.read.option("pathGlobFilter", "*.jsonl")
        .option("lineSep", "\n")
        .text(folder)
        .select("value", "_metadata.file_name", "_metadata.file_block_start")
    )
    return lines_with_positions(raw)
