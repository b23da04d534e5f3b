"""Profiles of payload fields per day that merge over any range of days without reading the events again."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainyard.functions.canonical_json import canonical_print
from chainyard.functions.guards import fence
from chainyard.functions.payload import is_number
from chainyard.functions.text import single_json_value

#: Sketch sizes: distinct counts are off by 0.8 % on average, ranks of medians by less than 0.5 %.
_DISTINCT_BITS, _RANK_ITEMS = 14, 800


def daily_profiles(log: DataFrame) -> DataFrame:
    """One row per event type, top-level payload key and UTC day, with mergeable sketches.

    The row with a NULL ``payload_key`` counts the type's events of that day,
    whichever keys they have. Payloads that are no JSON object are left out.
    """
    is_object = F.col("payload").rlike(r"^\s*\{") & single_json_value(F.col("payload"))
    members = F.try_variant_get(F.try_parse_json("payload"), "$", "map<string,variant>")
    parsed = fence(log.where(is_object).select("event_type", F.to_date("timestamp").alias("day"), members.alias("members")))
    keys = F.concat(F.map_keys("members"), F.array(F.lit(None).cast("string")))
    fields = parsed.where("members IS NOT NULL").select("event_type", "day", "members", F.explode(keys).alias("payload_key"))
    value = F.when(F.col("payload_key").isNotNull(), F.try_element_at("members", F.col("payload_key")))
    fields = fence(fields.select("event_type", "payload_key", "day", value.alias("value")))
    number = F.when(is_number(F.schema_of_variant("value")), F.try_variant_get("value", "$", "double"))
    fields = fence(fields.select("event_type", "payload_key", "day", F.to_json("value").alias("text"), number.alias("number")))
    fields = fence(fields.withColumn("text", canonical_print(F.col("text"))))
    return fields.groupBy("event_type", "payload_key", "day").agg(
        F.count("*").alias("event_count"),
        F.count("text").alias("filled_count"),
        F.hll_sketch_agg("text", F.lit(_DISTINCT_BITS)).alias("distinct_sketch"),
        F.min("number").alias("smallest_number"),
        F.max("number").alias("largest_number"),
        F.kll_sketch_agg_double("number", F.lit(_RANK_ITEMS)).alias("number_sketch"),
    )


def merged_profile(days: DataFrame) -> DataFrame:
    """One row per event type and payload key over all ``days``, any selection of daily profiles.

    Counts and extremes are exact. ``median_number`` is a number of the field
    with about half of them on either side.
    """
    merged = days.groupBy("event_type", "payload_key").agg(
        F.sum("event_count").alias("events"),
        F.sum("filled_count").alias("filled_count"),
        F.hll_sketch_estimate(F.hll_union_agg("distinct_sketch")).cast("double").alias("distinct_values"),
        F.min("smallest_number").alias("smallest_number"),
        F.max("largest_number").alias("largest_number"),
        F.kll_merge_agg_double("number_sketch").alias("numbers"),
    )
    of_type = F.max(F.when(F.col("payload_key").isNull(), F.col("events"))).over(Window.partitionBy("event_type"))
    median = F.when(F.col("smallest_number").isNotNull(), F.kll_sketch_get_quantile_double("numbers", F.lit(0.5)))
    return (
        merged.withColumn("event_count", of_type)
        .where("payload_key IS NOT NULL")
        .select(
            "event_type", "payload_key", "event_count", "filled_count", "distinct_values",
            "smallest_number", median.alias("median_number"), "largest_number",
        )
    )
