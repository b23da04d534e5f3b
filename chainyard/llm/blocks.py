"""Comparing all members of a group in tasks of bounded size, however large the group is."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def meetings(members: DataFrame, group: list[str], by: str, size: int) -> DataFrame:
    """``members`` of groups of two or more, with ``lo`` and ``hi``: the blocks that meet.

    A group is dealt into blocks of about ``size`` members by a hash of
    ``by``. Each member comes once for every block that its own one meets,
    so each pair of a group is together in at least one meeting.
    """
    crowd = members.groupBy(*group).agg(F.count("*").alias("n")).where("n > 1")
    return (
        members.join(crowd, group)
        .withColumn("blocks", F.ceil(F.col("n") / size).cast("int"))
        .withColumn("mine", F.pmod(F.xxhash64(by), "blocks").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(*members.columns, F.least("mine", "other").alias("lo"), F.greatest("mine", "other").alias("hi"))
    )
