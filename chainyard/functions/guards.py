"""Lazy validity guards: a query that breaks a rule fails when it runs.

Each guard is part of the query plan (``raise_error`` inside a filter), so it
costs no extra job and runs on the executors next to the data it checks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def fail_when(df: DataFrame, condition: Column, message: Column | str) -> DataFrame:
    """Keep every row, but fail the query on the first row where ``condition`` holds."""
    msg = F.lit(message) if isinstance(message, str) else message
    return df.filter(
        F.when(F.coalesce(condition, F.lit(False)), F.raise_error(msg)).otherwise(F.lit(True))
    )


def key_text(keys: Sequence[str]) -> Column:
    """Key parts joined with '|', NULL parts written as NULL."""
    return F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("NULL")) for k in keys])


def require_key(df: DataFrame, keys: Sequence[str], label: str) -> DataFrame:
    """Fail if any key part is NULL or a key value is held by more than one row.

    The count runs as a window partitioned by the key, so when the plan is
    already partitioned on the key (a join or aggregate on it) no extra
    shuffle is added.
    """
    keys = list(keys)
    null_part = F.lit(False)
    for k in keys:
        null_part = null_part | F.col(k).isNull()
    checked = fail_when(
        df, null_part, F.concat(F.lit(f"{label}: NULL key part in "), key_text(keys))
    )
    counted = checked.withColumn("_key_rows", F.count(F.lit(1)).over(Window.partitionBy(*keys)))
    counted = fail_when(
        counted,
        F.col("_key_rows") > 1,
        F.concat(F.lit(f"{label}: repeated key "), key_text(keys)),
    )
    return counted.drop("_key_rows")


def require_max_length(df: DataFrame, limits: dict[str, int], label: str) -> DataFrame:
    """Fail if a text column is longer than its declared number of characters."""
    for column, limit in limits.items():
        df = fail_when(
            df,
            F.char_length(F.col(column)) > limit,
            F.lit(f"{label}: {column} longer than {limit} characters"),
        )
    return df


def fence(df: DataFrame) -> DataFrame:
    """Evaluate the current projection once per row, whatever filters follow.

    Catalyst pushes filters below projections by inlining the projected
    expressions, so a guard or an inferred ``IS NOT NULL`` on a column
    derived from a parsed payload would parse and extract again inside the
    filter. Re-emitting the row through a one-element ``inline`` (a Generate
    node) keeps later filters above it: they read the computed columns.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))
