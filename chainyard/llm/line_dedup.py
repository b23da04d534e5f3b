"""Removing repeated runs of lines: a suffix array over line numbers, by prefix doubling."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainyard.llm.tables import stored

#: Lines that the shortest run has which is removed where it comes again.
MIN_LINES = 3
#: Words from which on a shorter run is removed too.
MIN_WORDS = 50

#: What tells documents apart: rows equal in both are one document.
_DOC = ["doc_id", "row"]


def _keyed(docs: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), F.xxhash64("doc_id", text).alias("row")
    )


def _ranked(suffixes: DataFrame, *prefix: str) -> DataFrame:
    """``suffixes`` whose ``prefix`` columns occur more than once, with ``rank`` in their order.

    Ranks are the row numbers of the sorted distinct prefixes, with gaps.
    Prefixes are counted before the shuffle, so a very frequent one is a few
    rows there, and one row in the join.
    """
    shared = suffixes.groupBy(*prefix).agg(F.count("*").alias("n")).where("n > 1").orderBy(*prefix)
    ranks = stored(shared.select(*prefix, F.monotonically_increasing_id().alias("rank")), "ranks")
    return suffixes.join(ranks, [*prefix]).select(*_DOC, "line", "rank", "own", "words")


def shared_suffixes(docs: DataFrame, depth: int) -> list[DataFrame]:
    """For 1 to ``depth`` lines, the part of the suffix array whose first so many lines occur more than once.

    A suffix is a document from some line on: ``doc_id``, ``row`` (a hash of
    the document), ``line``, ``rank``, its place in the order of suffixes by
    their first lines, ``own``, the words of its first line, and ``words``,
    those of all the lines ranked. Suffixes of equal rank form an interval
    with a common prefix. Prefix doubling ranks by one line, then by up to
    twice as many as an earlier ranking. A suffix whose prefix occurs once
    shares no longer one either and drops out, so the work shrinks to the
    text that does repeat.
    """
    lines = _keyed(docs).distinct().select(*_DOC, F.posexplode(F.split("text", "\n")).alias("line", "content"))
    # Two hashes with different seeds stand for a line: 128 bits.
    seeds = (F.xxhash64("content").alias("h1"), F.xxhash64(F.lit(1), "content").alias("h2"))
    own = F.regexp_count("content", F.lit(r"\S+")).alias("own")
    counted = lines.select(*_DOC, "line", *seeds, own).withColumn("words", F.col("own"))
    ranked = [_ranked(stored(counted, "lines"), "h1", "h2")]
    for known in range(2, depth + 1):
        # Two prefixes of half the length make one; if it is odd they share a line.
        suffixes, step = ranked[(known + 1) // 2 - 1], known // 2
        # All suffixes between two of a longer shared run are shared too, so
        # the one ``step`` lines on is ``step`` rows on.
        ahead = Window.partitionBy(*_DOC).orderBy("line")
        further = F.lead("words", step).over(ahead) - (F.lead("own", step).over(ahead) if known % 2 else 0)
        pairs = (
            suffixes.withColumn("next", F.lead("rank", step).over(ahead))
            .withColumn("at", F.lead("line", step).over(ahead))
            .withColumn("words", F.col("words") + further)
            .where(F.col("at") == F.col("line") + step)
            .select(*_DOC, "line", F.col("rank").alias("head"), "next", "own", "words")
        )
        ranked.append(_ranked(stored(pairs, "suffixes"), "head", "next"))
    return ranked


def repeated_lines(docs: DataFrame, min_lines: int = MIN_LINES) -> DataFrame:
    """The lines of each document that lie in a later copy of a long run.

    A run is long if it has ``min_lines`` lines or ``MIN_WORDS`` words.
    Returns ``doc_id``, ``row`` and ``lines`` (their numbers from 0) for
    documents that have any. The first copy in order of ``doc_id`` and line
    stays. A maximal repeated run is covered by its parts of ``min_lines``
    lines, so the intervals up to that depth tell all lines to remove.
    """
    here = F.struct(*_DOC, "line")
    covered = []
    for length, suffixes in enumerate(shared_suffixes(docs, min_lines), 1):
        long = stored(suffixes if length == min_lines else suffixes.where(F.col("words") >= MIN_WORDS), "shared")
        first = long.groupBy("rank").agg(F.min(here).alias("first"))
        later = long.join(first, "rank").where(~here.eqNullSafe(F.col("first")))
        covered.append(later.select(*_DOC, F.explode(F.sequence("line", F.col("line") + length - 1)).alias("line")))
    return functools.reduce(DataFrame.union, covered).groupBy(*_DOC).agg(F.collect_set("line").alias("lines"))


def without_repeated_lines(docs: DataFrame, min_lines: int = MIN_LINES) -> DataFrame:
    """``docs`` without the runs of ``min_lines`` lines or ``MIN_WORDS`` words that an earlier place already has.

    Replaces ``text`` and adds ``n_lines`` (before) and ``n_removed``, one row
    for each input row. Lines end at line feeds and are compared exactly.
    Null text is empty, which is one empty line. Of a run that repeats
    within itself, such as one line many times, the first turn stays. Rows
    equal in ``doc_id`` and text are one document and change alike; rows with
    a null ``doc_id`` come first in order.
    """
    gone = repeated_lines(docs, min_lines).select(F.col("row").alias("_row"), F.col("lines").alias("_lines"))
    text = F.coalesce("text", F.lit(""))
    keyed = docs.withColumns({"text": text, "_row": F.xxhash64("doc_id", text)})
    kept = lambda lines: F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("_lines"))
    # The one-element array splits the text once, not for each line kept.
    shorter = F.transform(
        F.array(F.split("text", "\n")),
        lambda lines: F.array_join(F.transform(kept(lines), lambda i: F.get(lines, i)), "\n"),
    )[0]
    return (
        keyed.join(gone, "_row", "left")
        .withColumns(
            {
                "text": F.when(F.col("_lines").isNull(), F.col("text")).otherwise(shorter),
                "n_lines": F.length("text") - F.length(F.translate("text", "\n", "")) + 1,
                "n_removed": F.coalesce(F.size("_lines"), F.lit(0)),
            }
        )
        .drop("_row", "_lines")
    )
