"""Packing documents into token sequences: length patterns fitted by non-negative least squares."""

from __future__ import annotations

import functools
import json
import zlib
from collections.abc import Iterable, Iterator
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainyard.llm.tables import stored, whole_texts

#: Tokens of a sequence, and the id that ends a document.
CAPACITY, END_ID = 2048, 0
#: Length classes that the patterns are made of, and most documents in one.
CLASSES, MOST_IN_PATTERN = 64, 3
#: Rows of one length that are numbered together, about.
NUMBERED_TOGETHER = 50_000

#: How byte-level tokenizer files split text into words.
_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_of_letter() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves, the rest as letters from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


@functools.lru_cache(maxsize=2)
def byte_tokenizer(file_text: str) -> tiktoken.Encoding:
    """An encoder with the ids of a byte-level BPE file of the tokenizers library.

    It merges by rank, which gives the file's own ids if each merge's result
    has the next id; a file of another kind is refused. The file's added
    tokens have their own ids wherever they stand in a text.
    """
    spec = json.loads(file_text)
    model, split = spec["model"], spec["pre_tokenizer"]
    vocabulary, letters = model["vocab"], _byte_of_letter()
    merged = [vocabulary["".join(m) if isinstance(m, list) else m.replace(" ", "")] for m in model["merges"]]
    plain = model["type"] == "BPE" and split["type"] == "ByteLevel" and not split["add_prefix_space"]
    added = {t["content"]: t["id"] for t in spec.get("added_tokens") or []}
    plain = plain and not any(t[k] for t in spec.get("added_tokens") or [] for k in ("single_word", "lstrip", "rstrip"))
    if not plain or spec["normalizer"] or not split.get("use_regex", True) or merged != sorted(merged):
        raise ValueError("the tokenizer file isn't byte-level BPE with merges in order of their ids and plain added tokens")
    ranks = {bytes(letters[c] for c in token): i for token, i in vocabulary.items() if token not in added and set(token) <= letters.keys()}
    return tiktoken.Encoding("byte-level", pat_str=_WORDS, mergeable_ranks=ranks, special_tokens=added)


def token_ids(encoder: tiktoken.Encoding, text: str) -> np.ndarray:
    """A document's ids, with the one that ends it."""
    return np.append(encoder.encode_to_numpy(text, allowed_special="all"), END_ID).astype("<u4")


def pieces_of(ids: np.ndarray, capacity: int) -> list[tuple[int, np.ndarray]]:
    """Where each piece starts, and its ids; all but the first are full."""
    cuts = [0, *range(len(ids) % capacity or capacity, len(ids), capacity)]
    return [(a, ids[a:b]) for a, b in zip(cuts, [*cuts[1:], len(ids)])]


def document_pieces(docs: DataFrame, tokenizer_file: str, capacity: int, with_ids: bool = False) -> DataFrame:
    """``doc_id``, ``piece``, ``start``, ``length`` and ``ids_crc32`` of every piece; ``ids`` on request."""
    file_text = open(tokenizer_file, encoding="utf-8").read()
    shared = docs.sparkSession.sparkContext.broadcast(file_text)

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = byte_tokenizer(shared.value)
        names = ["doc_id", "piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids
        for b in batches:
            rows = []
            for doc_id, text in zip(b["doc_id"].astype("Int64"), b["text"]):
                for k, (start, ids) in enumerate(pieces_of(token_ids(encoder, text), capacity)):
                    rows.append((doc_id, k, start, len(ids), zlib.crc32(ids.tobytes()), ids)[: len(names)])
            yield pd.DataFrame(rows, columns=names).astype({"doc_id": "Int64"})

    return whole_texts(docs).mapInPandas(
        run, "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<long>" * with_ids
    )


def non_negative_fit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The ``x >= 0`` with the least ``|a x - b|`` (active sets, after Lawson and Hanson)."""
    x, free = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    for _ in range(3 * a.shape[1]):
        gain = a.T @ (b - a @ x)
        gain[free] = 0
        if gain.max(initial=0) <= 1e-9 * max(1.0, np.abs(b).max(initial=0)):
            break
        free[gain.argmax()] = True
        while True:
            best = np.zeros_like(x)
            best[free] = np.linalg.lstsq(a[:, free], b, rcond=None)[0]
            low = free & (best <= 0)
            if not low.any():
                break
            x += np.min(x[low] / np.maximum(x[low] - best[low], 1e-300)) * (best - x)
            free &= x > 1e-12
            x[~free] = 0
        x = best
    return x


def patterns(capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sets of few length classes that fill a sequence, and how often each has each class."""
    width = -(-capacity // CLASSES)
    middle = (np.arange(CLASSES) + 0.5) * width
    sets = [
        s
        for n in range(1, MOST_IN_PATTERN + 1)
        for s in combinations_with_replacement(range(CLASSES), n)
        if abs(middle[list(s)].sum() - capacity) <= width / 2
    ]
    counts = np.zeros((CLASSES, len(sets)))
    for j, s in enumerate(sets):
        np.add.at(counts[:, j], list(s), 1)
    return np.array([s + (-1,) * (MOST_IN_PATTERN - len(s)) for s in sets]), counts


def packing_plan(histogram: dict[int, int], capacity: int = CAPACITY) -> pd.DataFrame:
    """Which documents of each length go to which sequences, from the count of each length.

    How often each pattern of length classes is used comes from a
    non-negative least-squares fit to the histogram, rounded down. A pattern
    is filled with the longest lengths left in its classes, and its last
    place with the length that fits best. What remains is packed longest
    first, each sequence filled by best fit. Equal sequences are planned at
    once, so the work depends on the number of lengths, not of documents.

    A row says: of the documents of ``length``, numbered from 0, those from
    ``low`` on go to sequences from ``sequence`` on, ``each`` to a sequence,
    the first at ``offset``.
    """
    left = np.zeros(capacity + 1, np.int64)
    for length, n in histogram.items():
        left[length] = n
    used, plan, sequence = np.zeros_like(left), [], 0

    def fits(most: int, least: int = 1) -> int:
        """The longest length left between two bounds, or 0."""
        found = np.flatnonzero(left[least : most + 1])
        return least + int(found[-1]) if len(found) else 0

    def fill(chosen: list[int], most: int) -> int:
        """Plan up to ``most`` sequences that begin with the chosen lengths and are filled by best fit."""
        nonlocal sequence
        taken, room = {}, capacity
        for length in chosen:
            taken[length] = taken.get(length, 0) + 1
            room -= length
        while room > 0:
            length = fits(room)
            while length and taken.get(length, 0) >= left[length]:
                length = fits(length - 1)
            if not length:
                break
            free = int(left[length]) - taken.get(length, 0)
            # One of a kind at a time where more would leave few equal sequences.
            taken[length] = taken.get(length, 0) + min(room // length, max(1, free // most))
            room = capacity - sum(k * n for k, n in taken.items())
        n = min(most, *(int(left[k]) // each for k, each in taken.items()))
        offset = 0
        for length, each in sorted(taken.items(), reverse=True):
            plan.append((length, int(used[length]), sequence, each, offset))
            used[length] += n * each
            left[length] -= n * each
            offset += length * each
        sequence += n
        return n

    if left[capacity]:
        fill([capacity], int(left[capacity]))
    width = -(-capacity // CLASSES)
    classes = np.bincount((np.arange(1, capacity + 1) - 1) // width, left[1:], CLASSES)
    sets, counts = patterns(capacity)
    repeats = np.floor(non_negative_fit(counts, classes)).astype(int)
    for j in np.argsort(-sets.max(axis=1), kind="stable"):
        wanted = repeats[j]
        while wanted > 0:
            chosen = []
            for c in sorted((c for c in sets[j] if c >= 0), reverse=True)[: max(1, (sets[j] >= 0).sum() - 1)]:
                length = fits(min((c + 1) * width, capacity - sum(chosen)), c * width + 1)
                if not length or left[length] <= chosen.count(length):
                    break
                chosen.append(length)
            else:
                wanted -= fill(chosen, wanted)
                continue
            break
    while longest := fits(capacity):
        fill([longest], int(left[longest]))
    return pd.DataFrame(plan, columns=["length", "low", "sequence", "each", "offset"]).astype("int64")


def numbered(pieces: DataFrame, histogram: dict[int, int]) -> DataFrame:
    """``pieces`` with ``number``: 0, 1, 2 … among those of equal length.

    Each length is numbered in shares of bounded size, by hash, and each
    share starts where the ones before it end.
    """
    shares = max(1, -(-max(histogram.values(), default=0) // NUMBERED_TOGETHER))
    dealt = pieces.withColumn("share", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(shares)))
    before = Window.partitionBy("length").orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        dealt.groupBy("length", "share")
        .agg(F.count("*").alias("n"))
        .select("length", "share", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    )
    inside = Window.partitionBy("length", "share").orderBy("doc_id", "piece", "ids_crc32")
    return (
        dealt.withColumn("inside", F.row_number().over(inside))
        .join(starts, ["length", "share"])
        .select(*pieces.columns, (F.col("first") + F.col("inside") - 1).alias("number"))
    )


def packed_documents(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY) -> DataFrame:
    """The place of every document in token sequences of at most ``capacity`` tokens.

    A document is its tokens and id 0 (null text is empty: id 0 alone). Only
    longer documents are cut, into full pieces but for the first. Returns a
    row for each piece: ``doc_id``, ``piece`` (from 0), ``start`` (tokens
    before it), ``length``, ``ids_crc32`` (of its little-endian 32-bit ids),
    ``sequence_id`` and ``offset``; the pieces of a sequence leave no gap.
    Repeated rows are packed as often as they occur. Only the number of
    pieces of each length passes through the driver.
    """
    pieces = stored(document_pieces(docs, tokenizer_file, capacity), "pieces")
    histogram = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    plan = packing_plan(histogram, capacity).sort_values(["length", "low"]).reset_index(drop=True)
    # A length and a number as one integer, for a binary search.
    key = lambda length, number: (length << 48) + number
    starts = key(plan["length"].to_numpy(), plan["low"].to_numpy())
    columns = {c: plan[c].to_numpy() for c in plan}

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            length, number = b["length"].to_numpy(), b.pop("number").to_numpy()
            at = np.searchsorted(starts, key(length, number), "right") - 1
            turn, seat = np.divmod(number - columns["low"][at], columns["each"][at])
            yield b.assign(
                doc_id=b["doc_id"].astype("Int64"),
                sequence_id=columns["sequence"][at] + turn,
                offset=columns["offset"][at] + seat * length,
            )

    return numbered(pieces, histogram).mapInPandas(
        run,
        "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long",
    )


def packed_sequences(docs: DataFrame, places: DataFrame, tokenizer_file: str, capacity: int = CAPACITY) -> DataFrame:
    """``sequence_id`` and ``ids`` of every packed sequence, for ``places`` from ``packed_documents``.

    Needs distinct ``doc_id`` values that aren't null.
    """
    tokens = document_pieces(docs, tokenizer_file, capacity, with_ids=True).select("doc_id", "piece", "ids")
    seats = places.select("doc_id", "piece", "sequence_id", "offset").join(tokens, ["doc_id", "piece"])
    in_order = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return seats.groupBy("sequence_id").agg(F.flatten(F.transform(in_order, lambda s: s["ids"])).alias("ids"))
