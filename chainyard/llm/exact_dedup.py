"""Equal documents by sorting their content: range partitions, an external sort, neighbours compared.

Texts are equal if nothing but white space tells them apart. Each text is
stripped of its white space; splitters that Spark samples deal the stripped
texts into ranges, every range is sorted (on disk where it must be), which
places equal texts side by side, and each text is compared with its neighbour
as a whole. Built-in Spark functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainyard.llm.tables import stored, whole_texts

#: Bytes of equal text that one sorted run should hold; more are dealt into slices.
SLICE_BYTES = 32 << 20
#: Bound on the number of texts that are sliced, as their list is broadcast: slices grow where it is reached.
MOST_SLICED = 200_000
#: Leading characters that, with a hash of all, place a text in a range. Splitters stay short however long texts are.
HEAD = 32


def without_space(text: Column) -> Column:
    """``text`` without spaces and the control characters tab to carriage return."""
    return F.regexp_replace(text, r"[\x20\x09-\x0D]+", "")


def _large_groups(texts: DataFrame, slice_bytes: int) -> DataFrame:
    """``hash`` and ``slices`` of texts whose copies together exceed one slice.

    Sizes are summed before the shuffle, so a text with very many copies is
    one row of each task.
    """
    total = texts.agg(F.sum("bytes")).first()[0] or 0
    limit = max(slice_bytes, total // MOST_SLICED)
    return (
        texts.groupBy("hash")
        .agg(F.sum("bytes").alias("bytes"))
        .where(F.col("bytes") > limit)
        .select("hash", F.ceil(F.col("bytes") / limit).cast("int").alias("slices"))
    )


def equal_documents(docs: DataFrame, slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """Each document with the one of its equals that stays.

    Returns ``doc_id``, ``keep_id`` (the equal document with the most
    characters, white space included; of those the smallest id),
    ``group_size``, ``kept`` and ``text_sha256`` (of the text without white
    space) for every row of ``docs``.

    A null text counts as empty, and all empty texts are equal. A null id
    comes after all others. Of rows that repeat an id and a text exactly one
    is kept. An empty table gives an empty result; texts may be of any
    length, and other columns play no part.

    A text with so many copies that they would fill a task is dealt into
    slices by ``doc_id``. Slices are sorted and compared like texts of their
    own, then one row of each is compared again.
    """
    texts = whole_texts(docs).select(
        "doc_id", F.length("text").alias("n_chars"), without_space(F.col("text")).alias("content")
    )
    hashed = texts.withColumn("hash", F.xxhash64("content"))
    sizes = stored(hashed.select("hash", (F.octet_length("content") + 32).cast("long").alias("bytes")), "text-sizes")
    rows = (
        hashed.join(F.broadcast(_large_groups(sizes, slice_bytes)), "hash", "left")
        .withColumn("slice", F.coalesce(F.pmod(F.xxhash64("doc_id"), F.col("slices")), F.lit(0)).cast("int"))
        .withColumn("head", F.substring("content", 1, HEAD))
    )
    # The ranges already hold all rows of a window together, so the windows below sort them where they are.
    ranges = rows.repartitionByRange("head", "hash", "slice")
    equals = Window.partitionBy("head", "hash", "slice", "content")
    best_first = equals.orderBy(F.desc("n_chars"), F.col("doc_id").asc_nulls_last())
    compared = ranges.select(
        "doc_id", "n_chars", "slice", "slices", "content",
        F.row_number().over(best_first).alias("place"),
        F.first("doc_id").over(best_first).alias("slice_keep"),
        F.count("*").over(equals).alias("slice_size"),
    )
    found = stored(
        compared.select(
            "doc_id", "n_chars", "slice", "place", "slice_keep", "slice_size",
            F.sha2("content", 256).alias("text_sha256"),
            F.col("slices").isNotNull().alias("sliced"),
            F.when(F.col("slices").isNotNull() & (F.col("place") == 1), F.col("content")).alias("content"),
        ),
        "equal-texts",
    )
    order = F.struct((-F.col("n_chars")).alias("n"), F.col("doc_id").isNull().alias("no_id"), "doc_id", "slice")
    merged = (
        found.where("sliced AND place = 1")
        .groupBy("content", "text_sha256")
        .agg(F.min(order).alias("best"), F.sum("slice_size").alias("size"))
        .select("text_sha256", "best", "size")
    )
    joined = found.where("sliced").join(merged, "text_sha256")
    columns = ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    whole = found.where("NOT sliced").select(
        "doc_id", F.col("slice_keep").alias("keep_id"), F.col("slice_size").alias("group_size"),
        (F.col("place") == 1).alias("kept"), "text_sha256",
    )
    parts = joined.select(
        "doc_id", F.col("best.doc_id").alias("keep_id"), F.col("size").alias("group_size"),
        ((F.col("place") == 1) & (F.col("slice") == F.col("best.slice"))).alias("kept"), "text_sha256",
    )
    return whole.unionByName(parts).select(*columns)
