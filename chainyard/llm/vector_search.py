"""Nearest vectors by randomly rotated one-bit codes, reranked within error bounds."""

from __future__ import annotations

import functools

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Vectors that a block of the index holds, about; queries that one search of a
#: block takes; and the fewest blocks, for many tasks on small tables.
BLOCK, QUERY_BLOCK, LEAST_BLOCKS = 16384, 65536, 8
#: Width of the error bounds in standard deviations.
SIGMAS = 3.0
#: Bits of a quantised query component, and distances held at once.
QUERY_BITS, AT_ONCE = 4, 1 << 20


@functools.lru_cache(maxsize=4)
def rotation(dimensions: int) -> np.ndarray:
    """A random orthogonal matrix, the same on every worker."""
    q, r = np.linalg.qr(np.random.default_rng(dimensions).standard_normal((dimensions, dimensions)))
    return q * np.sign(np.diag(r))


def _packed(bits: np.ndarray) -> np.ndarray:
    """Rows of bits as rows of 64-bit words."""
    padded = np.pad(bits, ((0, 0), (0, -bits.shape[1] % 64)))
    return np.packbits(padded, axis=1).view(np.uint64)


class Codes:
    """One bit for each component of some vectors, with the scalars that correct estimates.

    A vector's offset from the centre is rotated and only its signs are
    kept; ``length`` is the offset's length and ``fit`` the cosine between
    the offset and its signs.
    """

    def __init__(self, vectors: np.ndarray):
        self.dimensions = vectors.shape[1]
        self.centre = vectors.mean(axis=0)
        turned = (vectors - self.centre) @ rotation(self.dimensions)
        self.length = np.linalg.norm(turned, axis=1)
        self.fit = np.abs(turned).sum(axis=1) / np.maximum(self.length * np.sqrt(self.dimensions), 1e-300)
        self.fit[self.length == 0] = 1
        self.words = _packed(turned > 0)
        self.ones = np.bitwise_count(self.words).sum(axis=1)

    def squared_distances(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Estimated squared distances of each query to each vector, and their error bounds.

        A query's components are rounded to a few bits, so its inner product
        with the signs is a sum of bit counts over packed words.
        """
        turned = (queries - self.centre) @ rotation(self.dimensions)
        far = np.linalg.norm(turned, axis=1)
        low = turned.min(axis=1)
        step = np.maximum(turned.max(axis=1) - low, 1e-300) / (2**QUERY_BITS - 1)
        rounded = np.rint((turned - low[:, None]) / step[:, None]).astype(np.uint8)
        inner = np.zeros((len(queries), len(self.words)))
        for k in range(QUERY_BITS):
            plane = _packed(rounded >> k & 1)
            for w in range(plane.shape[1]):
                inner += np.bitwise_count(plane[:, w, None] & self.words[None, :, w]) * float(1 << k)
        signed = 2 * (step[:, None] * inner + low[:, None] * self.ones) - turned.sum(axis=1)[:, None]
        root = np.sqrt(self.dimensions)
        cosine_part = signed / root / self.fit
        spread = far[:, None] * np.sqrt(np.maximum(1 - self.fit**2, 0) / max(1, self.dimensions - 1)) + step[:, None]
        squared = self.length**2 + far[:, None] ** 2 - 2 * self.length * cosine_part
        return squared, 2 * self.length * SIGMAS * spread / self.fit + 1e-9 * (self.length**2 + far[:, None] ** 2)


def nearest_in_block(ids: np.ndarray, vectors: np.ndarray, asked: np.ndarray, queries: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` nearest of some vectors to each query, by exact distance, then id.

    Only vectors whose lower bound isn't above the ``k``-th smallest upper
    bound are measured exactly.
    """
    codes, found = Codes(vectors), []
    each = max(1, AT_ONCE // len(ids))
    for at in range(0, len(asked), each):
        squared, error = codes.squared_distances(queries[at : at + each])
        own = asked[at : at + each, None] == ids
        upper = np.where(own, np.inf, squared + error)
        limit = np.partition(upper, min(k, len(ids)) - 1, axis=1)[:, min(k, len(ids)) - 1]
        row, column = np.nonzero((squared - error <= limit[:, None]) & ~own)
        for r, near in enumerate(np.split(column, np.searchsorted(row, np.arange(1, len(own))))):
            exact = np.sqrt(((vectors[near] - queries[at + r]) ** 2).sum(axis=1))
            best = np.lexsort((ids[near], exact))[:k]
            found.append(pd.DataFrame({"query_id": asked[at + r], "vec_id": ids[near][best], "score": exact[best]}))
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector`` of rows with an id and a finite vector that isn't zero."""
    whole = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"))
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return whole.where(
        F.col("vec_id").isNotNull() & F.forall("vector", finite) & F.exists("vector", lambda x: x != 0)
    )


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` nearest of ``vectors`` to each of ``queries``, by Euclidean distance.

    Both have ``vec_id`` and ``embedding``. Returns ``query_id``, ``rank``
    (from 1), ``vec_id`` and ``score`` (the exact distance in double
    precision), ties in order of ``vec_id``. Rows with a query's own id
    don't count, of repeated rows one does. Vectors that are null, zero, or
    hold a null or a value that isn't finite take no part; only vectors of
    equal length are compared.

    Vectors and queries are dealt into blocks of bounded size; every block of
    queries meets every block of vectors, and each meeting returns ``k`` rows
    for a query at most.
    """
    rows, asked = usable(vectors).dropDuplicates(["vec_id"]), usable(queries).dropDuplicates(["vec_id"])
    blocks = max(LEAST_BLOCKS, -(-rows.count() // BLOCK))
    query_blocks = max(1, -(-asked.count() // QUERY_BLOCK))
    own = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    keys = ["size", "block", "query_block"]
    left = rows.select("*", F.size("vector").alias("size"), own(blocks).alias("block"), every(query_blocks).alias("query_block"))
    right = asked.select("*", F.size("vector").alias("size"), own(query_blocks).alias("query_block"), every(blocks).alias("block"))

    def search(mine: pd.DataFrame, theirs: pd.DataFrame) -> pd.DataFrame:
        if mine.empty or theirs.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return nearest_in_block(
            mine["vec_id"].to_numpy(), np.stack(mine["vector"]), theirs["vec_id"].to_numpy(), np.stack(theirs["vector"]), k
        )

    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
