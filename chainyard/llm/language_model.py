"""A language model whose n-gram counts live in a Bloom filter of logarithmic frequencies."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainyard.llm.tables import stored, whole_texts
from chainyard.llm.words import Scan, mixed, steps

#: The ratio of one quantised count to the next, and the observations that a
#: word's own frequency is worth beside those after the word before it.
RATIO, PRIOR = 1.3, 50.0
#: Filter bits for each entry, however many there are.
BITS_PER_ENTRY = 12
#: 64-bit words of the filter that tasks hold at once (64 MB), and tokens for each of its parts, about.
SHARD_WORDS, PART_TOKENS = 1 << 23, 1 << 18
#: Bytes of text that a task scores at once: its arrays take many times as much, beside the filter.
SCORED_BYTES = 1 << 20
#: Most frequent words whose counts every task holds; other words meet theirs in a join.
COMMON_WORDS = 1 << 17
#: Added to every count by the plain unigram model.
ADDED = 0.1

_STRIDE = np.uint64(0x9E3779B97F4A7C15)
#: Stands for the start and end of a text among the hashes of words.
_EDGE = np.uint64(0x5851F42D4C957F2D)
#: The bits of an n-gram's key that choose its part of the filter come from these.
_PART_BITS = 20


def quantised(counts: np.ndarray) -> np.ndarray:
    """Counts from 1 on as levels from 1 on, each ``RATIO`` times the one before."""
    return 1 + np.floor(np.log(np.maximum(counts, 1)) / np.log(RATIO) + 1e-9).astype(np.int64)


def count_of(levels: np.ndarray) -> np.ndarray:
    """The middle of the counts that share a level; 0 for level 0."""
    low = RATIO ** (levels - 1.0)
    return np.where(levels > 0, np.maximum(1, (low + low * RATIO) / 2 - 0.25 * (levels == 1)), 0)


def places(keys: np.ndarray, level: np.ndarray, words: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
    """The word of an entry in a part of so many ``words``, and the four of its bits that are set."""
    h = mixed(keys + level.astype(np.uint64) * _STRIDE)
    bits = np.zeros(len(h), np.uint64)
    for k in range(4):
        bits |= np.uint64(1) << ((h >> np.uint64(6 * k)) & np.uint64(63))
    return ((h >> np.uint64(32)) * np.asarray(words, np.uint64) >> np.uint64(32)).astype(np.int64), bits


@dataclass
class Shard:
    """Neighbouring parts of the filter: those from ``first`` on, of ``2 ** depth`` in all."""

    depth: int
    first: int
    edges: np.ndarray
    bits: np.ndarray

    def holds(self, keys: np.ndarray) -> np.ndarray:
        part = self._part(keys)
        return (part >= 0) & (part < len(self.edges) - 1)

    def _part(self, keys: np.ndarray) -> np.ndarray:
        return (keys >> np.uint64(64 - self.depth)).astype(np.int64) - self.first

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """The level that each n-gram was stored under, by membership probes alone.

        An n-gram is stored under its own level and all below. Levels are
        tried from the lowest up, so a chance hit rarely adds more than one.
        """
        part = self._part(keys)
        begin, words = self.edges[part], np.diff(self.edges)[part]
        out, left = np.zeros(len(keys), np.int64), np.arange(len(keys))
        while len(left):
            at, wanted = places(keys[left], out[left] + 1, words[left])
            left = left[self.bits[begin[left] + at] & wanted == wanted]
            out[left] += 1
        return out


def filter_parts(grams: DataFrame, depth: int) -> DataFrame:
    """A filter of every n-gram's quantised count, as ``2 ** depth`` parts: ``part`` and ``bits``.

    ``grams`` has ``gram`` and ``n``, which are added up. The first bits of
    ``gram`` choose its part, and each part has ``BITS_PER_ENTRY`` for each of
    its entries, so counts are read equally well from a corpus of any size.
    """

    def build(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        keys, which = np.unique(rows["gram"].to_numpy().view(np.uint64), return_inverse=True)
        level = quantised(np.bincount(which, rows["n"].to_numpy(float)))
        own = np.arange(level.sum()) - np.repeat(np.cumsum(level) - level, level) + 1
        bits = np.zeros(-(-len(own) * BITS_PER_ENTRY // 64) + 1, np.uint64)
        at, wanted = places(np.repeat(keys, level), own, len(bits))
        np.bitwise_or.at(bits, at, wanted)
        return pd.DataFrame({"part": [key[0]], "words": len(bits), "bits": [bits.tobytes()]})

    # Dealt by part first: the sums and then the parts are made where the rows lie.
    dealt = grams.withColumn("part", F.shiftrightunsigned("gram", 64 - depth)).repartition("part")
    sums = dealt.groupBy("part", "gram").agg(F.sum("n").alias("n"))
    return sums.groupBy("part").applyInPandas(build, "part long, words long, bits binary")


def shards(parts: DataFrame, depth: int) -> Iterator[Shard]:
    """The filter in pieces of about ``SHARD_WORDS``; one at a time is on the driver."""
    sizes = parts.select("part", "words").toArrow()
    words = np.ones(1 << depth, np.int64)
    words[sizes["part"].to_numpy()] = sizes["words"].to_numpy()
    shard = (np.cumsum(words) - 1) // SHARD_WORDS
    for k in np.unique(shard):
        first, end = np.searchsorted(shard, [k, k + 1]).tolist()
        edges = np.append(0, np.cumsum(words[first:end]))
        bits = np.zeros(edges[-1], np.uint64)
        rows = parts.where(F.col("part").between(first, end - 1)).select("part", "bits").toArrow()
        for part, data in zip(rows["part"].to_pylist(), rows["bits"]):
            bits[edges[part - first] : edges[part - first + 1]] = np.frombuffer(data.as_buffer(), np.uint64)
        yield Shard(depth, first, edges, bits)


class Lookup:
    """Some words' hashes in order, to find the places of others among them."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = hashes

    def places(self, h: np.ndarray) -> np.ndarray:
        """The place of each hash, or -1."""
        if not len(self.hashes):
            return np.full(len(h), -1)
        at = np.minimum(np.searchsorted(self.hashes, h), len(self.hashes) - 1)
        return np.where(self.hashes[at] == h, at, -1)


def word_counts(docs: DataFrame) -> DataFrame:
    """``hash`` and ``n`` (occurrences where ``learn``) of every word of all documents.

    A 64-bit hash stands for a word. Words are added up before the shuffle.
    """

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in steps(batches):
            scan = Scan(part["text"])
            h, which = np.unique(scan.hashes().view(np.int64), return_inverse=True)
            n = np.bincount(which, part["learn"].to_numpy(float)[scan.text], len(h))
            yield pd.DataFrame({"hash": h, "n": n.astype(np.int64)})

    return docs.mapInPandas(run, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n"))


def neighbours(scan: Scan, h: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The word before each token, the token, and its text; each text's end is the last token."""
    texts = len(scan.first) - 1
    own = np.full(len(h) + texts, _EDGE)
    own[np.arange(len(h)) + scan.text] = h
    return np.concatenate([[_EDGE], own[:-1]])[: len(own)], own, np.repeat(np.arange(texts), np.diff(scan.first) + 1)


def pair_keys(before: np.ndarray, own: np.ndarray, common: np.ndarray) -> np.ndarray:
    """A key for each two neighbours.

    Pairs that end in a rare word are in the filter's part where the word's
    own count is, under its hash. Those of ``common`` words are spread over all.
    """
    keys = mixed(mixed(before) + own * _STRIDE)
    low = np.uint64((1 << (64 - _PART_BITS)) - 1)
    return np.where(common, keys, (own & ~low) | (keys & low))


def gram_counts(docs: DataFrame, common: np.ndarray) -> DataFrame:
    """``gram`` and ``n`` of all neighbours in ``text``, and of the words that aren't ``common``."""
    shared = docs.sparkSession.sparkContext.broadcast(common)

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = Lookup(shared.value)
        for part in steps(batches):
            scan = Scan(part["text"])
            before, own, _ = neighbours(scan, scan.hashes())
            often = known.places(own.view(np.int64)) >= 0
            grams, n = np.unique(np.concatenate([pair_keys(before, own, often), own[~often]]), return_counts=True)
            yield pd.DataFrame({"gram": grams.view(np.int64), "n": n.astype(np.int32)})

    return docs.mapInPandas(run, "gram long, n int")


@dataclass
class Frequencies:
    """How likely words are by their own counts: ``kinds`` different ones, ``tokens`` in all."""

    tokens: int
    kinds: int
    discount: float

    def base(self, n: np.ndarray) -> np.ndarray:
        """The log10 probability with ``ADDED`` on every count."""
        return np.log10((n + ADDED) / (self.tokens + ADDED * (self.kinds + 1)))

    def share(self, n: np.ndarray) -> np.ndarray:
        """The discounted probability; all unseen words together have what discounting leaves."""
        unseen = max(self.discount * self.kinds, ADDED)
        return np.where(n > 0, np.maximum(n - self.discount, ADDED), unseen) / (self.tokens - self.discount * self.kinds + unseen)

    def apart(self, n: np.ndarray) -> np.ndarray:
        """What a word adds to the score if no pair with it was learnt: as a token, and as the one before the next."""
        return np.log10(PRIOR * self.share(n)) - np.log10(n + PRIOR)

    def together(self, seen: np.ndarray, n: np.ndarray) -> np.ndarray:
        """What a token learnt ``n`` times adds to that for the ``seen`` times it came after the word before it."""
        return np.log10(1 + np.minimum(seen, n) / (PRIOR * self.share(n)))


def pair_scores(scan: Scan, h: np.ndarray, shard: Shard, known: Lookup, counts: np.ndarray, words: Frequencies) -> np.ndarray:
    """What the pairs of one shard add to the score of each text."""
    before, own, text = neighbours(scan, h)
    at = known.places(own.view(np.int64))
    keys = pair_keys(before, own, at >= 0)
    mine = np.flatnonzero(shard.holds(keys))
    level = shard.levels(keys[mine])
    mine, level = mine[level > 0], level[level > 0]
    n, rare = counts[at[mine]], at[mine] < 0
    n[rare] = count_of(shard.levels(own[mine[rare]]))
    return np.bincount(text[mine], words.together(count_of(level), n), len(scan.first) - 1)


def scored_documents(docs: DataFrame, held_out: str) -> DataFrame:
    """Every document's log10 probability under a model learnt from those not ``held_out``.

    ``held_out`` is an SQL condition on ``doc_id``; where it is null the
    document is learnt. Words are lower-cased in A-Z; after the last comes an
    end, which counts as a token. The model is a bigram model of all words:
    how often a token came after the one before it, smoothed with its own
    frequency. All unseen words together have the part that discounting
    leaves. Counts of pairs come from a filter that grows with the corpus.
    Tasks hold one shard of it at a time, and each shard has its own pass
    over the texts.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens that
    were learnt), ``train_tokens``, ``base_score`` (a unigram model with
    ``ADDED`` on every count) and ``score``, one row for each input row. Null
    text is empty: an end alone.
    """
    context = docs.sparkSession.sparkContext
    rows = whole_texts(docs).withColumn("held_out", F.coalesce(F.expr(held_out), F.lit(False)))
    counted = stored(word_counts(rows.select("text", (~F.col("held_out")).alias("learn"))), "words")
    learnt = counted.where("n > 0")
    texts = rows.where("NOT held_out").count()
    of = lambda n: F.sum((F.col("n") == n).cast("long"))
    words, distinct, once, twice = (int(x or 0) for x in learnt.agg(F.sum("n"), F.count("*"), of(1), of(2)).first())
    tokens = words + texts

    common = learnt.orderBy(F.desc("n"), "hash").limit(COMMON_WORDS).select("hash", "n").toArrow().to_pandas()
    if texts:
        common.loc[len(common)] = [_EDGE.astype(np.int64), texts]
    common = common.sort_values("hash")
    hashes, counts = common["hash"].to_numpy(np.int64), common["n"].to_numpy(float)
    discount = once / (once + 2 * twice) if once else 0.5
    frequencies = Frequencies(tokens, distinct + (texts > 0), discount)
    depth = min(_PART_BITS, max(1, (tokens // PART_TOKENS).bit_length()))
    parts = stored(filter_parts(gram_counts(rows.where("NOT held_out").select("text"), hashes), depth), "filter")
    rows = rows.withColumn("row", F.xxhash64("doc_id", "text"))
    shared = context.broadcast((hashes, counts))
    pieces = shards(parts, depth)
    model = context.broadcast(next(pieces))

    def look_up(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes, counts = shared.value
        known = Lookup(hashes)
        for part in steps(batches, size=SCORED_BYTES):
            scan = Scan(part["text"])
            h = scan.hashes()
            pairs = pair_scores(scan, h, model.value, known, counts, frequencies)
            h = h.view(np.int64)
            at = known.places(h)
            hit = at >= 0
            sums = lambda which, values: np.bincount(scan.text[which], values, len(part))
            rest, times = np.unique(np.stack([scan.text[~hit], h[~hit]]), axis=1, return_counts=True)
            cuts = np.searchsorted(rest[0], np.arange(1, len(part)))
            yield pd.DataFrame(
                {
                    "doc_id": part["doc_id"].astype("Int64"),
                    "held_out": part["held_out"],
                    "row": part["row"],
                    "n_tokens": np.diff(scan.first) + 1,
                    "n_known": sums(hit, None) + (texts > 0),
                    "base": sums(hit, frequencies.base(counts[at[hit]])) + frequencies.base(texts),
                    "score": pairs + sums(hit, frequencies.apart(counts[at[hit]])) + frequencies.apart(texts),
                    "rare": np.split(rest[1], cuts),
                    "times": np.split(times, cuts),
                }
            )

    looked_up = stored(
        rows.mapInPandas(
            look_up,
            "doc_id long, held_out boolean, row long, n_tokens long, n_known long, base double, score double, "
            "rare array<long>, times array<long>",
        ),
        "looked-up",
    )
    model.destroy()

    def pass_over(piece: Shard) -> DataFrame:
        """What the pairs of a further shard add to each text."""
        held = context.broadcast(piece)

        def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            hashes, counts = shared.value
            for part in steps(batches, size=SCORED_BYTES):
                scan = Scan(part["text"])
                pairs = pair_scores(scan, scan.hashes(), held.value, Lookup(hashes), counts, frequencies)
                yield pd.DataFrame({"row": part["row"], "more_score": pairs})

        found = stored(rows.select("row", "text").mapInPandas(run, "row long, more_score double"), "pairs")
        held.destroy()
        return found.dropDuplicates(["row"]).selectExpr("row", "0L AS more_known", "0D AS more_base", "more_score")

    def score_rare(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            n = b["n"].to_numpy(float)
            yield b.assign(base=frequencies.base(n), score=frequencies.apart(n))

    scored = counted.mapInPandas(score_rare, "hash long, n long, base double, score double")
    rare = looked_up.dropDuplicates(["row"]).select("row", F.inline(F.arrays_zip("rare", "times"))).toDF("row", "hash", "times")
    more = rare.join(scored, "hash").select(
        "row",
        F.when(F.col("n") > 0, F.col("times")).otherwise(0).alias("more_known"),
        (F.col("base") * F.col("times")).alias("more_base"),
        (F.col("score") * F.col("times")).alias("more_score"),
    )
    for piece in pieces:
        more = more.unionByName(pass_over(piece))
    more = more.groupBy("row").agg(*(F.sum(c).alias(c) for c in ("more_known", "more_base", "more_score")))
    also = lambda column: F.coalesce(column, F.lit(0))
    return (
        looked_up.drop("rare", "times")
        .join(more, "row", "left")
        .select(
            "doc_id",
            "held_out",
            "n_tokens",
            (F.col("n_known") + also("more_known")).alias("n_known"),
            F.lit(tokens).cast("long").alias("train_tokens"),
            (F.col("base") + also("more_base")).alias("base_score"),
            (F.col("score") + also("more_score")).alias("score"),
        )
    )
