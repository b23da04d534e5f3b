"""Tables that several steps of one job read: written once to the shared scratch folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainyard.session import configure_session, fresh_folder


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` as a Parquet table under the session's checkpoint folder.

    Cuts the lineage: later steps, and retries after a lost executor, read
    the files and never repeat what made them.
    """
    path = fresh_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, folder: str, name: str, *columns: str) -> DataFrame:
    """The named columns of one input table."""
    configure_session(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet").select(*columns)


def whole_texts(docs: DataFrame) -> DataFrame:
    """``doc_id`` as a long and ``text`` with null read as empty; other columns go."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col("text"), F.lit("")).alias("text"),
    )
