"""Document fingerprints: threshold-scaled sketches of shingle hashes."""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainyard.llm.tables import whole_texts
from chainyard.llm.words import Scan, shingles, steps

#: Words of a shingle, the part of all hashes that a sketch keeps, and the
#: fewest it keeps where a text has them.
SHINGLE_WORDS, KEPT_PART, LEAST_KEPT = 3, 1 / 16, 64
#: Documents in one range of consecutive ids, about.
RANGE_ROWS = 2000

_TOP, _BELOW = np.uint64(2**64 - 1), np.uint64(int(KEPT_PART * 2**64) - 1)
_NO_ID = -(2**63)


def sketch_of(hashes: np.ndarray) -> np.ndarray:
    """Every distinct hash below the fixed fraction, in order; the smallest ones if few are.

    The scaled threshold makes sketches of texts of any length comparable
    and mergeable. Below ``LEAST_KEPT`` hashes it says little, so a short
    text keeps its smallest hashes up to that number.
    """
    own = np.unique(hashes)
    return own[: max(int(np.searchsorted(own, _BELOW, "right")), LEAST_KEPT)]


def reach(sketch: np.ndarray) -> np.uint64:
    """The hash up to which a sketch holds every hash of its text."""
    return _TOP if len(sketch) < LEAST_KEPT else max(sketch[-1], _BELOW)


def shared(a: np.ndarray, b: np.ndarray) -> tuple[int, int, int]:
    """Hashes of two sketches, and of both, up to where both are complete."""
    end = min(reach(a), reach(b))
    a, b = a[: np.searchsorted(a, end, "right")], b[: np.searchsorted(b, end, "right")]
    return len(a), len(b), len(np.intersect1d(a, b, assume_unique=True))


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """The estimated Jaccard similarity of two shingle sets; 1 for two empty ones."""
    n, m, both = shared(a, b)
    return both / (n + m - both) if n + m else 1.0


def containment(a: np.ndarray, b: np.ndarray) -> float:
    """The estimated part of ``a``'s shingles that ``b`` has; 1 if ``a`` has none."""
    n, _, both = shared(a, b)
    return both / n if n else 1.0


def merged(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The sketch of two documents taken together, from their sketches alone."""
    both = np.union1d(a, b)
    return both[: np.searchsorted(both, min(reach(a), reach(b)), "right")]


def to_text(sketch: np.ndarray) -> str:
    return base64.b64encode(sketch.astype("<u8").tobytes()).decode()


def from_text(text: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(text), "<u8").astype(np.uint64)


def sketches_of(texts: list[str]) -> list[np.ndarray]:
    """The sketch of each text; a text without words has an empty one."""
    scan = Scan(texts)
    h, owner = shingles(scan, scan.hashes(), SHINGLE_WORDS)
    return [sketch_of(part) for part in np.split(h, np.searchsorted(owner, np.arange(1, len(texts))))]


def edited(text: str, following: str) -> str:
    """``text`` with its last quarter replaced by as much of the start of ``following``."""
    quarter = len(text) // 4
    return text[: len(text) - quarter] + following[:quarter]


def _places(starts: list[int]):
    """Twice the number of the range that an id is in, plus one if the id starts it."""
    cuts = np.array(starts, np.int64)

    @F.pandas_udf("long")
    def place(ids: pd.Series) -> pd.Series:
        at = np.searchsorted(cuts, ids.to_numpy(), "right") - 1
        return pd.Series(2 * at + (cuts[np.maximum(at, 0)] == ids.to_numpy()))

    return place


def in_ranges(docs: DataFrame, key: Column) -> DataFrame:
    """``docs`` dealt into ranges of ``key``, each with a copy of the row that follows it.

    Adds ``part`` (the range), ``key`` and ``borrowed`` (true for that copy).
    The last range is followed by the first row of all. Every row moves
    once, and the first of a range twice. Only one id for each
    ``RANGE_ROWS`` rows passes through the driver.
    """
    ids = docs.select(key.alias("key"))
    rows, least = ids.agg(F.count("*"), F.min("key")).first()
    n = max(1, rows // RANGE_ROWS)
    shares = [k / n for k in range(1, n)]
    guesses = ids.approxQuantile("key", shares, 0.1 / n) if shares else []
    guesses = sorted({least or 0, *(int(g) for g in guesses if g > (least or 0))})
    # Quantiles are rounded to doubles; the ranges start at ids that occur.
    found = ids.groupBy(_places(guesses)(F.col("key")).bitwiseAND(F.lit(-2))).agg(F.min("key").alias("start"))
    starts = sorted(r.start for r in found.collect())
    own, before = F.shiftright("place", 1), F.pmod(F.shiftright("place", 1) - 1, F.lit(max(1, len(starts))))
    copy = lambda part, borrowed: F.struct(part.cast("long").alias("part"), F.lit(borrowed).alias("borrowed"))
    return (
        docs.withColumn("key", key)
        .withColumn("place", _places(starts or [0])(F.col("key")))
        .withColumn(
            "to",
            F.explode(
                F.when(F.col("place") % 2 == 1, F.array(copy(own, False), copy(before, True))).otherwise(
                    F.array(copy(own, False))
                )
            ),
        )
        .select(*docs.columns, "key", "to.part", "to.borrowed")
    )


def document_fingerprints(docs: DataFrame) -> DataFrame:
    """Each document's sketch, and how it compares with an edited copy and the next document.

    The edited copy has the last quarter of its characters replaced by the
    start of the next document in order of ``doc_id`` (after the last comes
    the first). Returns ``doc_id``, ``n_chars``, ``edited_sha256``,
    ``fingerprint`` and ``edited_fingerprint`` (sketches in base64),
    ``near_edited`` and ``near_next`` (estimated Jaccard similarities), one
    row for each input row. Null text is empty; empty texts are alike. Rows
    with a null ``doc_id`` come first, rows of one ``doc_id`` in order of
    their text.
    """
    key = F.coalesce("doc_id", F.lit(_NO_ID))
    dealt = in_ranges(whole_texts(docs), key)
    # Columns before text decide first, so a range's borrowed row comes last.
    lined_up = dealt.repartition("part").sortWithinPartitions("part", "borrowed", "key", "text")

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = None
        for part in steps(batches):
            rows = part if last is None else pd.concat([last, part], ignore_index=True)
            last = rows.tail(1)
            texts = rows["text"].to_list()
            changed = [edited(a, b) for a, b in zip(texts, texts[1:])]
            own, other = sketches_of(texts), sketches_of(changed) if changed else []
            at = np.flatnonzero(~rows["borrowed"].to_numpy(bool)[:-1])
            yield pd.DataFrame(
                {
                    "doc_id": rows["doc_id"].astype("Int64").iloc[at].array,
                    "n_chars": [len(texts[i]) for i in at],
                    "edited_sha256": [hashlib.sha256(changed[i].encode("utf-8", "replace")).hexdigest() for i in at],
                    "fingerprint": [to_text(own[i]) for i in at],
                    "edited_fingerprint": [to_text(other[i]) for i in at],
                    "near_edited": [likeness(own[i], other[i]) for i in at],
                    "near_next": [likeness(own[i], own[i + 1]) for i in at],
                }
            )

    return lined_up.mapInPandas(
        run,
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double",
    )
