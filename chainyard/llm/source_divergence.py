"""How far the sources of a language differ in their words, from count-level bitmaps.

The terms of a language get ids, and each source keeps one bitmap of ids per
count: the terms it has exactly that often. The AND of two sources' bitmaps
and its population count say how many terms have any given pair of counts,
so a divergence over all terms is a sum over pairs of counts. Terms that a
source lacks are the complement of its bitmaps, counted as zero.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainyard.llm.tables import stored

#: Shares are whole parts of this number.
SCALE = 1_000_000_000
#: Terms that one task numbers at most, about.
NUMBERED_TOGETHER = 1 << 16
#: Different terms that a task counts before it passes its counts on.
MOST_COUNTED = 1 << 19

_COUNTS = pa.schema([("lang", pa.string()), ("source", pa.string()), ("term", pa.string()), ("n", pa.int64()), ("docs", pa.int64())])
# Each byte as a term has it: letters lower-cased, bytes of other scripts as they are, the rest a space.
_TERM_BYTES = bytes(b if b >= 128 else b | 32 if chr(b).isalpha() else 32 for b in range(256))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each term and the texts that have it, per language and source."""

    def drain() -> Iterator[pa.RecordBatch]:
        for (lang, source), seen in counts.items():
            docs = texts[lang, source]
            yield pa.RecordBatch.from_pydict({
                "lang": [lang] * len(seen), "source": [source] * len(seen), "term": [t.decode() for t in seen],
                "n": list(seen.values()), "docs": [docs[t] for t in seen],
            }, _COUNTS)
        counts.clear()
        texts.clear()

    counts, texts, unchecked = defaultdict(Counter), defaultdict(Counter), 0
    for batch in batches:
        for row in zip(batch["lang"], batch["source"], batch["text"]):
            lang, source, text = (value.as_py() for value in row)
            terms = text.encode("utf-8", "replace").translate(_TERM_BYTES).split()
            counts[lang, source].update(terms)
            texts[lang, source].update(set(terms))
            unchecked += len(terms)
            if unchecked > MOST_COUNTED:
                unchecked = 0
                if sum(map(len, counts.values())) > MOST_COUNTED:
                    yield from drain()
    yield from drain()


def _share(count: str, total: str, terms: str) -> Column:
    """The share of a term with ``count`` of ``total`` occurrences over ``terms`` terms, two added to each."""
    wide = F.expr(f"{SCALE} * cast({count} + 2 as decimal(28, 0))")
    return (F.lit(1) + F.floor(wide / F.expr(f"cast({total} + 2 * {terms} as decimal(28, 0))"))).cast("long")


def _divergence(p: str, q: str) -> Column:
    return F.expr(f"(({p} - {q}) * ({p} - {q})) div ({p} + {q})")


def _numbered(terms: DataFrame) -> DataFrame:
    """Each term with ``bucket``, ``block`` and ``bit``: its place in the bitmaps of its language.

    Terms are dealt into buckets by hash and numbered there from the most
    frequent down, so the terms of a block have few different counts.
    """
    bucket = F.pmod(F.xxhash64("term"), F.ceil(F.col("terms") / NUMBERED_TOGETHER)).cast("int")
    place = F.row_number().over(Window.partitionBy("lang", "bucket").orderBy(F.desc("total"), "term")) - 1
    return (
        terms.withColumn("bucket", bucket)
        .repartition("lang", "bucket")
        .withColumn("place", place)
        .withColumns({"block": F.shiftright("place", 6), "bit": F.expr("shiftleft(1L, place % 64)")})
        .drop("place")
    )


def source_divergence(docs: DataFrame, min_docs: int = 10, top_terms: int = 10) -> DataFrame:
    """Divergence of every source of a language from each other one, and the terms that mark it.

    Terms are runs of ASCII letters and characters beyond ASCII, only A-Z
    lower-cased; a language keeps those in ``min_docs`` of its documents or
    more. Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and
    ``rank`` (from 1, by falling value, then item):

    * part ``pair``: ``item`` is another source of the language, ``value``
      their divergence over all kept terms (0 without any);
    * part ``term``: ``item`` is one of the ``top_terms`` kept terms that the
      source uses more than its language does, ``value`` the term's part.

    Null ``text``, ``lang`` or ``source`` count as empty text. Every row
    counts, repeated ones too. Other columns play no part; an empty table
    gives an empty result. A text is counted whole, however long.
    """
    rows = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counted = rows.mapInArrow(_count_terms, "lang string, source string, term string, n long, docs long")
    counts = stored(
        counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")), "term-counts"
    )
    groups = stored(rows.select("lang", "source").distinct(), "sources")

    by_lang = counts.groupBy("lang", "term").agg(F.sum("n").alias("total"), F.sum("docs").alias("docs"))
    kept = stored(by_lang.where(F.col("docs") >= min_docs).drop("docs"), "kept-terms")
    langs = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("total").alias("lang_total"))
    terms = stored(
        _numbered(kept.join(langs, "lang")).withColumn("lang_share", _share("total", "lang_total", "terms")), "numbered-terms"
    )
    used = stored(
        counts.drop("docs").join(terms.drop("total", "lang_total"), ["lang", "term"]), "used-terms"
    )
    sizes = (
        groups.join(langs.select("lang", "terms"), "lang")
        .join(used.groupBy("lang", "source").agg(F.sum("n").alias("source_total")), ["lang", "source"], "left")
        .fillna(0, ["source_total"])
    )
    columns = ["lang", "source", "part", "item", "value", "rank"]
    pairs = _pairs(groups, terms, used, sizes)
    marks = _marking_terms(used, sizes)
    ranked = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return (
        pairs.withColumns({"part": F.lit("pair"), "rank": F.row_number().over(ranked)}).select(*columns)
        .unionByName(
            marks.withColumns({"part": F.lit("term"), "rank": F.row_number().over(ranked)})
            .where(F.col("rank") <= top_terms).select(*columns)
        )
    )


def _marking_terms(used: DataFrame, sizes: DataFrame) -> DataFrame:
    """Terms that a source has a larger share of than its language."""
    shares = used.drop("terms").join(sizes, ["lang", "source"]).withColumn("p", _share("n", "source_total", "terms"))
    return shares.where("p > lang_share").select(
        "lang", "source", F.col("term").alias("item"), _divergence("p", "lang_share").alias("value")
    )


def _pairs(groups: DataFrame, terms: DataFrame, used: DataFrame, sizes: DataFrame) -> DataFrame:
    """The divergence of every two sources of a language, in both directions."""
    place = ["lang", "bucket", "block"]
    levels = used.groupBy(*place, "source", "n").agg(F.bit_or("bit").alias("bits"))
    present = levels.groupBy(*place, "source").agg(F.bit_or("bits").alias("any"))
    blocks = terms.groupBy(*place).agg(F.bit_or("bit").alias("all"))
    absent = (
        blocks.join(groups, "lang")
        .join(present, [*place, "source"], "left")
        .select(*place, "source", F.lit(0).cast("long").alias("n"), F.expr("all & ~coalesce(any, 0L)").alias("bits"))
        .where("bits <> 0")
    )
    bitmaps = stored(
        levels.unionByName(absent).join(sizes, ["lang", "source"])
        .select(*place, "source", "bits", _share("n", "source_total", "terms").alias("p")),
        "count-levels",
    )
    other = bitmaps.select(*place, F.col("source").alias("item"), F.col("bits").alias("other_bits"), F.col("p").alias("q"))
    cells = bitmaps.join(other, place).where("source < item AND bits & other_bits <> 0")
    sums = cells.groupBy("lang", "source", "item").agg(
        F.sum(F.bit_count(F.expr("bits & other_bits")) * _divergence("p", "q")).alias("value")
    )
    both = groups.join(groups.select("lang", F.col("source").alias("item")), "lang").where("source < item")
    found = both.join(sums, ["lang", "source", "item"], "left").fillna(0, ["value"])
    return found.unionByName(found.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value"))
