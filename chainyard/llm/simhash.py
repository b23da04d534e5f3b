"""Near-duplicate documents by SimHash fingerprints, compared bit plane by bit plane."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainyard.llm.blocks import meetings
from chainyard.llm.components import connected_components
from chainyard.llm.tables import stored, whole_texts
from chainyard.llm.words import LOWER

#: Words of a shingle, and most differing bits of linked fingerprints.
SHINGLE_WORDS, MAX_BITS = 3, 2
#: Fingerprints that one comparison holds, on average, on either side.
BLOCK = 2048

_TEXT_BLOCK = 1 << 20
_PLANES_PER_LOOK = 8


def _word_runs(data: bytes, overlap: int) -> Iterator[list[bytes]]:
    """The words of ``data`` in lists that share ``overlap`` words with the list before."""
    at, carried = 0, []
    while at < len(data):
        end = at + _TEXT_BLOCK
        while end < len(data) and not data[end : end + 1].isspace():
            end += 1
        words = carried + data[at:end].split()
        yield words
        at, carried = end, words[len(words) - overlap :] if overlap and len(words) > overlap else words if overlap else []


def fingerprint(text: str, width: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text: each bit is 1 if over half its shingle hashes have it.

    Words are lower-cased in A-Z only. Shingles count as often as they
    occur; a text of fewer than ``width`` words has its whole word sequence
    as one shingle, and a text without words has fingerprint zero.
    """
    total, ones, words = 0, np.zeros(64, np.int64), []
    for words in _word_runs(text.encode("utf-8", "replace").translate(LOWER), width - 1):
        digests = [xxhash.xxh64_digest(b" ".join(s), 42) for s in zip(*(words[k:] for k in range(width)))]
        if digests:
            bits = np.unpackbits(np.frombuffer(b"".join(digests), np.uint8).reshape(-1, 8), axis=1)
            total, ones = total + len(digests), ones + bits.sum(axis=0, dtype=np.int64)
    if not total and words:
        return fingerprint_of_hash(xxhash.xxh64_digest(b" ".join(words), 42))
    return fingerprint_of_hash(np.packbits(2 * ones > total).tobytes())


def fingerprint_of_hash(digest: bytes) -> int:
    """Eight big-endian bytes as a signed 64-bit integer, as Spark's long holds them."""
    return int.from_bytes(digest, "big", signed=True)


def fingerprints(docs: DataFrame, width: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``bits`` (the fingerprint as a signed long) of every document."""

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame({"doc_id": b["doc_id"], "bits": np.array([fingerprint(t, width) for t in b["text"]], np.int64)})

    return whole_texts(docs).mapInPandas(run, "doc_id long, bits long")


def near_pairs(groups: list[np.ndarray], max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions (over all groups, concatenated) of pairs within ``max_bits`` in one group.

    Up to 64 fingerprints form a block, held as 64 bit planes: word ``i`` has
    bit ``i`` of each. One fingerprint is compared with a whole block by
    adding the differing bits of plane after plane into carry-save counters,
    so each machine word counts 64 distances at once. A comparison whose
    distances have all passed the radius is abandoned.
    """
    values = np.concatenate(groups).view(np.uint64)
    sizes = np.array([len(g) for g in groups])
    begins = np.cumsum(sizes) - sizes
    n_blocks = -(-sizes // 64)
    block_group = np.repeat(np.arange(len(groups)), n_blocks)
    inner = np.arange(len(block_group)) - (np.cumsum(n_blocks) - n_blocks)[block_group]
    block_at = begins[block_group] + 64 * inner
    filled = np.minimum(64, sizes[block_group] - 64 * inner)

    lanes = np.zeros((len(block_at), 64), np.uint64)
    seat = np.arange(64)
    used = seat < filled[:, None]
    lanes[used] = values[(block_at[:, None] + seat)[used]]
    weight = np.uint64(1) << np.arange(64, dtype=np.uint64)
    # Neighbouring planes come from different quarters of the fingerprint: those
    # that the candidates share by construction don't come first.
    order = np.arange(64).reshape(4, 16).T.ravel()
    planes = np.stack([(((lanes >> np.uint64(k)) & np.uint64(1)) * weight).sum(axis=1, dtype=np.uint64) for k in order])
    valid = (used * weight).sum(axis=1, dtype=np.uint64)

    # Each block meets the fingerprints of its group up to its own last one.
    asks = np.minimum(64 * (inner + 1), sizes[block_group])
    left, right = [], []
    levels = max(1, int(max_bits).bit_length())
    for lo in range(0, len(asks), 4096):
        n = asks[lo : lo + 4096]
        block = np.repeat(np.arange(lo, lo + len(n)), n)
        query = np.arange(len(block)) - (np.cumsum(n) - n)[block - lo] + begins[block_group[block]]
        # Lanes at or before the query itself don't count: each pair comes once.
        ahead = np.clip(query - block_at[block] + 1, 0, 64)
        open_ = valid[block] & np.where(ahead >= 64, np.uint64(0), ~np.uint64(0) << np.minimum(ahead, 63).astype(np.uint64))
        keep = open_ != 0
        block, query, open_ = block[keep], query[keep], open_[keep]
        counter = np.zeros((levels, len(block)), np.uint64)
        for p, k in enumerate(order):
            asked = np.uint64(0) - ((values[query] >> np.uint64(k)) & np.uint64(1))
            carry = planes[p, block] ^ asked
            for level in range(levels):
                counter[level], carry = counter[level] ^ carry, counter[level] & carry
            open_ &= ~carry
            if p % _PLANES_PER_LOOK == _PLANES_PER_LOOK - 1:
                near = open_ & ~_above(counter, max_bits)
                keep = near != 0
                block, query, open_, counter = block[keep], query[keep], near[keep], counter[:, keep]
        hit, lane = ((open_[:, None] >> seat.astype(np.uint64)) & np.uint64(1)).nonzero()
        left.append(query[hit])
        right.append(block_at[block[hit]] + lane)
    return np.concatenate(left or [np.zeros(0, int)]), np.concatenate(right or [np.zeros(0, int)])


def _above(counter: np.ndarray, limit: int) -> np.ndarray:
    """Lanes whose count, held as one word for each binary digit, is over ``limit``."""
    over, same = np.zeros_like(counter[0]), ~np.zeros_like(counter[0])
    for level in reversed(range(len(counter))):
        if limit >> level & 1:
            same &= counter[level]
        else:
            over |= same & counter[level]
            same &= ~counter[level]
    return over


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a``-``b`` between nodes whose ``bits`` differ in ``max_bits`` places or fewer.

    ``prints`` has one row for each distinct ``bits``, with its ``node``.
    Cut into ``max_bits + 2`` ranges, two near fingerprints agree on at least
    two whole ranges, so only those that share a pair of ranges are compared.
    A pair of ranges that very many share is compared in blocks of bounded
    size, each block with each other one, so no task grows with it.
    """
    cuts = np.linspace(0, 64, max_bits + 3).astype(int)
    masks = [((1 << int(b - a)) - 1) << int(a) for a, b in zip(cuts, cuts[1:])]
    signed = lambda m: m - (1 << 64) if m >> 63 else m
    keys = F.array(*(F.col("bits").bitwiseAND(F.lit(signed(a | b))) for a, b in combinations(masks, 2)))
    cells = prints.select("bits", "node", F.posexplode(keys).alias("part", "key"))
    pairs = (
        meetings(cells, ["part", "key"], "bits", BLOCK)
        .groupBy("part", "key", "lo", "hi")
        .agg(F.collect_list("bits").alias("bits"), F.collect_list("node").alias("nodes"))
        .where(F.size("bits") > 1)
        .select("bits", "nodes")
    )

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            size = b["bits"].str.len().cumsum() // (16 * BLOCK)
            for _, part in b.groupby(size.to_numpy()):
                nodes = np.concatenate(part["nodes"].to_list())
                i, j = near_pairs(part["bits"].to_list(), max_bits)
                yield pd.DataFrame({"a": nodes[i], "b": nodes[j]})

    return pairs.mapInPandas(run, "a long, b long").distinct()


def simhash_components(docs: DataFrame, width: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Every document with its fingerprint and the near-duplicate component it is in.

    Returns ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``
    (the smallest ``doc_id`` that links reach, its own included), one row for
    each input row. Equal fingerprints are one node, so copies cost no
    comparison. Null text is empty; texts without words share fingerprint
    zero and link like any others. A row with a null ``doc_id`` joins its
    component but never names it.
    """
    prints = stored(fingerprints(docs, width), "fingerprints")
    nodes = prints.groupBy("bits").agg(F.min("doc_id").alias("node"))
    linked = connected_components(near_links(nodes.where("node IS NOT NULL"), max_bits))
    named = nodes.join(linked, "node", "left").select("bits", F.coalesce("component", "node").alias("component_id"))
    return prints.join(named, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_of_each(docs: DataFrame, width: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` without near duplicates: the row that names its component stays.

    Rows with a null ``doc_id`` can't be told apart and stay. Of repeated
    rows with one ``doc_id`` all stay or all go.
    """
    groups = simhash_components(docs, width, max_bits)
    gone = groups.where("component_id <> doc_id").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)
