"""Passages that documents share: paragraphs compared by MinHash bands, copies removed by component."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainyard.llm.blocks import meetings
from chainyard.llm.components import connected_components
from chainyard.llm.tables import stored, whole_texts
from chainyard.llm.words import Scan, mixed, steps

#: Words of a shingle, and the least Jaccard similarity of linked paragraphs.
SHINGLE_WORDS, LEAST_SIMILARITY = 5, 0.8
#: One minimum makes a band: of paragraphs alike by 0.8, 99 in 100 share one of three.
BANDS = 3
#: A paragraph ends within so many words; so a passage of twice as many has a whole one.
WINDOW = 24
#: Words of the shortest paragraph compared and of the shortest passage reported,
#: and most words between two paragraphs of one passage.
LEAST_PARAGRAPH, LEAST_PASSAGE, GAP = 8, 20, 10
#: Different paragraphs of one band that are compared at once, on average.
BLOCK = 512

_ROW = "doc_id long, start int, end int, first int, last int, paragraph long, minima array<long>, shingles array<int>"


def paragraph_starts(hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Where paragraphs start: the word with the smallest hash in each window of ``WINDOW`` words.

    The words alone decide, not line breaks or what comes before, so a
    passage has the same paragraphs wherever it is pasted. Each text starts one too.
    """
    if not len(hashes):
        return np.zeros(0, int)
    pairs = mixed(hashes + mixed(np.append(hashes[1:], np.uint64(0))))
    windows = np.lib.stride_tricks.sliding_window_view(pairs, min(WINDOW, len(pairs)))
    least = np.concatenate([windows[at : at + 100_000].argmin(axis=1) + np.arange(at, min(at + 100_000, len(windows))) for at in range(0, len(windows), 100_000)])
    return np.unique(np.concatenate([least, np.flatnonzero(np.diff(text, prepend=-1))]))


def paragraphs(docs: DataFrame) -> DataFrame:
    """Every paragraph: its place in characters and words, a hash of its words, minima and shingles."""

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in steps(batches):
            scan = Scan(part["text"])
            h = scan.hashes()
            begin = paragraph_starts(h, scan.text)
            size = np.diff(np.append(begin, len(h)))
            begin, size = begin[size >= LEAST_PARAGRAPH], size[size >= LEAST_PARAGRAPH]
            if not len(begin):
                continue
            # A shingle for each word of a paragraph but its last four.
            count = size - SHINGLE_WORDS + 1
            edge = np.cumsum(count) - count
            at = np.arange(count.sum()) - np.repeat(edge - begin, count)
            shingle = np.zeros(len(at), np.uint64)
            for k in range(SHINGLE_WORDS):
                shingle = mixed(shingle * np.uint64(0x100000001B3) + h[at + k])
            minima = np.stack([np.minimum.reduceat(mixed(shingle + np.uint64(b)), edge) + np.uint64(b) for b in range(1, BANDS + 1)])
            whole = np.add.reduceat(mixed(shingle + np.arange(len(at), dtype=np.uint64) - np.repeat(edge, count).astype(np.uint64)), edge)
            text, last = scan.text[begin], begin + size
            characters = np.append(0, np.cumsum((scan.bytes & 0xC0) != 0x80))
            # Texts follow one another with a line feed between them.
            origin = np.append(0, np.cumsum(part["text"].str.len().to_numpy() + 1))[text]
            yield pd.DataFrame(
                {
                    "doc_id": part["doc_id"].to_numpy()[text],
                    "start": characters[scan.start[begin]] - origin,
                    "end": characters[scan.end[last - 1]] - origin,
                    "first": begin - scan.first[text],
                    "last": last - scan.first[text],
                    "paragraph": whole.view(np.int64),
                    "minima": list(minima.T.astype(np.uint64).view(np.int64)),
                    "shingles": np.split((shingle >> np.uint64(32)).astype(np.uint32).view(np.int32), edge[1:]),
                }
            )

    return whole_texts(docs).where("doc_id IS NOT NULL").mapInPandas(run, _ROW)


def alike(sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links that join all sets of at least the least similarity, as many as it takes and no more."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    kinds, which = np.unique(np.concatenate(sets), return_inverse=True)
    has = np.zeros((len(sets), len(kinds)), np.float32)
    has[owner, which] = 1
    both = has @ has.T
    each = np.diag(both)
    near = both >= LEAST_SIMILARITY * (each[:, None] + each - both)
    links, open_ = [], set(range(len(sets)))
    while open_:
        wave = [open_.pop()]
        while wave:
            i = wave.pop()
            new = [j for j in np.flatnonzero(near[i]).tolist() if j in open_]
            links += [(i, j) for j in new]
            open_.difference_update(new)
            wave += new
    return links


def paragraph_links(found: DataFrame) -> DataFrame:
    """Links ``a``-``b`` between different paragraphs that share a band and are alike."""
    banded = found.select("paragraph", F.explode("minima").alias("band"))
    varied = banded.groupBy("band").agg(F.min("paragraph").alias("a"), F.max("paragraph").alias("b")).where("a <> b").select("band")
    members = stored(banded.join(varied, "band").distinct(), "bands")
    sets = found.join(members.select("paragraph").distinct(), "paragraph", "left_semi").select("paragraph", "shingles").dropDuplicates(["paragraph"])
    groups = (
        meetings(members, ["band"], "paragraph", BLOCK)
        .join(sets, "paragraph")
        .groupBy("band", "lo", "hi")
        .agg(F.collect_list(F.struct("paragraph", "shingles")).alias("members"))
        .select("members")
    )

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            pairs = [
                (members[i]["paragraph"], members[j]["paragraph"])
                for members in b["members"]
                for i, j in alike([np.asarray(m["shingles"]) for m in members])
            ]
            yield pd.DataFrame(pairs, columns=["a", "b"], dtype="int64")

    return groups.mapInPandas(run, "a long, b long")


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Passages that an earlier document has too, in order of ``doc_id``.

    Returns ``doc_id``, ``start`` and ``end`` (characters, the end exclusive),
    ``n_words`` and ``copied_from`` (the first documents that have its
    paragraphs), a row for each passage of ``LEAST_PASSAGE`` words or more.
    The first document of a passage keeps it and has no row for it.

    Paragraphs are linked if they share a MinHash band and their sets of
    five-word shingles are alike by 0.8 or more; linked ones are one class.
    Repeated paragraphs of a document that lie close together are one
    passage. Null text is empty. Rows with a null ``doc_id`` take no part,
    rows of one ``doc_id`` are one document.
    """
    found = stored(paragraphs(docs), "paragraphs")
    classes = connected_components(paragraph_links(found)).withColumnRenamed("node", "paragraph")
    placed = found.select("doc_id", "start", "end", "first", "last", "paragraph")
    classed = placed.join(classes, "paragraph", "left").withColumn("paragraph", F.coalesce("component", "paragraph")).drop("component")
    owners = classed.groupBy("paragraph").agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("other")).where("owner <> other")
    copies = classed.join(owners.drop("other"), "paragraph").where("doc_id <> owner")
    before = Window.partitionBy("doc_id").orderBy("first", "last")
    reached = F.max("last").over(before.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("first") > reached + GAP, F.lit(True)).cast("int")
    return (
        copies.withColumn("begins", begins)
        .withColumn("passage", F.sum("begins").over(before.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("doc_id", "passage")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            (F.max("last") - F.min("first")).alias("n_words"),
            F.sort_array(F.collect_set("owner")).alias("copied_from"),
        )
        .where(F.col("n_words") >= LEAST_PASSAGE)
        .drop("passage")
    )
