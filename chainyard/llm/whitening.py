"""Whitened principal components of vectors by a Jacobi-Davidson search.

The covariance matrix is never built. Each step sends a few directions to the
vectors, where every task multiplies its centred rows by them, and Spark adds
up the products. The driver keeps only a small subspace: it solves the
projected problem there (Rayleigh-Ritz), locks the pairs whose residual is
down to double precision, and widens the subspace by a correction for each
other pair, from an inner MINRES solve that uses the same products.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainyard.llm.tables import stored

#: Whole steps of an entry of 1.
STEPS = 256
#: A pair is locked once its residual is this small beside the largest eigenvalue.
PRECISION = 2.0**-46
#: From here on a residual that fresh products don't halve counts as rounding.
NEARLY = 2.0**-40
#: Corrections, and new starts from fresh products, before the search counts as failed.
ROUNDS = 1000
#: Inner steps of a correction at most, and how far they reduce the residual.
INNER_STEPS, INNER_GOAL = 20, 1e-3
#: Directions in the search space, about, before it starts anew from the best ones.
MOST = 200
_LONG = 2**63 - 1


@dataclass(frozen=True)
class Fit:
    """What the components are learnt from: distinct vectors, their number and sums, and the pairs found."""

    count: int
    sums: list[int]
    trace: float
    values: np.ndarray
    vectors: np.ndarray

    @property
    def mean(self) -> np.ndarray:
        return np.array([s / self.count for s in self.sums])


def _rows(batch: pa.RecordBatch, width: int) -> np.ndarray:
    return batch["x"].flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _add_up(vectors: DataFrame, width: int, shape: tuple[int, int], part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all vectors of ``part``, which turns some rows into a matrix of ``shape``."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            if batch.num_rows:
                total += part(_rows(batch, width))
        yield pa.RecordBatch.from_pydict({"cell": np.arange(total.size), "value": total.ravel()})

    cells = vectors.select("x").mapInArrow(task, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    out = np.zeros(shape[0] * shape[1])
    for row in cells.collect():
        out[row["cell"]] = row["value"]
    return out.reshape(shape)


def _exact_sums(vectors: DataFrame, width: int) -> tuple[int, list[int], list[int]]:
    """The number of vectors, and the exact sum and sum of squares of each dimension."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, sums, squares = 0, [0] * width, [0] * width
        for batch in batches:
            if batch.num_rows:
                x = _rows(batch, width)
                x = x if np.abs(x.astype(float)).max() < 2**20 else x.astype(object)
                rows += len(x)
                sums = [a + int(b) for a, b in zip(sums, x.sum(axis=0))]
                squares = [a + int(b) for a, b in zip(squares, (x * x).sum(axis=0))]
        yield pa.RecordBatch.from_pydict({
            "cell": [*range(width)], "n": [rows] * width, "s": [*map(str, sums)], "q": [*map(str, squares)],
        })

    parts = vectors.select("x").mapInArrow(task, "cell long, n long, s string, q string")
    wide = "decimal(38, 0)"
    found = parts.groupBy("cell").agg(F.sum("n").alias("n"), F.sum(F.col("s").cast(wide)).alias("s"), F.sum(F.col("q").cast(wide)).alias("q"))
    cells = sorted(found.collect(), key=lambda r: r["cell"])
    return cells[0]["n"], [int(r["s"]) for r in cells], [int(r["q"]) for r in cells]


def _without(basis: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """``columns`` less their part in the span of ``basis``; twice, for full precision."""
    for _ in range(2):
        columns = columns - basis @ (basis.T @ columns)
    return columns


def _widened(basis: np.ndarray, images: np.ndarray, columns: np.ndarray, theirs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``basis`` and its ``images`` with the unit directions that ``columns`` add, whose images are ``theirs``."""
    sizes = np.linalg.norm(columns, axis=0)
    columns, theirs = columns[:, sizes > 0] / sizes[sizes > 0], theirs[:, sizes > 0] / sizes[sizes > 0]
    for _ in range(2):
        part = basis.T @ columns
        columns, theirs = columns - basis @ part, theirs - images @ part
    _, strength, mix = np.linalg.svd(columns, full_matrices=False)
    # Directions that are nearly in the span already would only add rounding errors.
    mix = (mix[strength > 1e-3] / strength[strength > 1e-3, None]).T
    return np.hstack([basis, columns @ mix]), np.hstack([images, theirs @ mix])


def corrections(
    product: Callable, pairs: np.ndarray, values: np.ndarray, residuals: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Approximate solutions t of (A - value) t = -residual beside ``pairs``, the directions tried for them, and all images.

    MINRES for all equations at once, so that a step costs one product over
    the vectors however many pairs are open. The directions are returned too:
    their images are known, so they widen the search for nothing.
    """
    v = _without(pairs, -residuals)
    start = np.linalg.norm(v, axis=0)
    v = v / np.where(start, start, 1)
    tried, images, open_pairs = [], [], range(len(values))
    # Each equation, seen from its own directions, is tridiagonal.
    small = np.zeros((len(values), INNER_STEPS + 1, INNER_STEPS))
    for step in range(INNER_STEPS):
        tried.append(v)
        images.append(product(v))
        image = _without(pairs, images[-1] - v * values)
        small[:, step, step] = (v * image).sum(axis=0)
        image = image - small[:, step, step] * v
        if step:
            small[:, step - 1, step] = small[:, step, step - 1]
            image = image - small[:, step, step - 1] * tried[-2]
        norm = np.linalg.norm(image, axis=0)
        small[:, step + 1, step] = norm
        v = image / np.where(norm, norm, 1)
        wanted = np.zeros(step + 2)
        wanted[0] = 1
        weights = [np.linalg.lstsq(small[k, : step + 2, : step + 1], wanted, rcond=None)[0] for k in open_pairs]
        left = [np.linalg.norm(small[k, : step + 2, : step + 1] @ weights[k] - wanted) for k in open_pairs]
        if max(left) <= INNER_GOAL or not norm.any():
            break
    solved = [
        np.column_stack([sum(w * m[:, k] for w, m in zip(weights[k], parts)) for k in open_pairs]) for parts in (tried, images)
    ]
    return np.hstack([solved[0], *tried]), np.hstack([solved[1], *images])


def leading_pairs(product: Callable[[np.ndarray], np.ndarray], width: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues and their unit vectors of the matrix that ``product`` applies to columns.

    Images of the search space are carried along as it is turned and widened;
    pairs count as found only by the residuals of fresh products.
    """
    wanted = min(wanted, width)
    basis = np.linalg.qr(np.random.default_rng(0).normal(size=(width, min(width, 2 * wanted))))[0]
    images, fresh, before, best = product(basis), True, np.inf, np.inf
    for _ in range(ROUNDS):
        projected = basis.T @ images
        values, turned = np.linalg.eigh((projected + projected.T) / 2)
        values, turned = values[::-1], turned[:, ::-1]
        pairs = basis @ turned[:, :wanted]
        residuals = images @ turned[:, :wanted] - pairs * values[:wanted]
        sizes = np.linalg.norm(residuals, axis=0)
        is_open, worst = sizes > PRECISION * max(values[0], 0), sizes.max()
        if fresh:
            # All locked, or as near as the rounding of the products allows.
            if not is_open.any() or worst < NEARLY * values[0] and worst > best / 2:
                return values[:wanted], pairs
            best = worst
        elif not is_open.any() or worst > before / 2 or basis.shape[1] > MOST:
            basis = np.linalg.qr(basis @ turned[:, : 2 * wanted])[0]
            images, fresh, before = product(basis), True, np.inf
            continue
        before, fresh = worst, False
        basis, images = _widened(basis, images, *corrections(product, pairs, values[:wanted][is_open], residuals[:, is_open]))
    raise RuntimeError(f"the components did not settle in {ROUNDS} rounds")


def fit_components(vectors: DataFrame, width: int, components: int) -> Fit:
    """The leading components of distinct integer vectors ``x``, those without variance left out."""
    count, sums, squares = _exact_sums(vectors, width)
    mean = np.array([s / count for s in sums])
    trace = sum(count * q - s * s for s, q in zip(sums, squares)) / count**2

    def product(directions: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            return centred.T @ (centred @ directions)

        return _add_up(vectors, width, directions.shape, part) / count

    values, found = leading_pairs(product, width, components)
    real = values > width * np.finfo(float).eps * trace
    values, found = values[real], found[:, real]
    if found.shape[1]:
        found = found * np.sign(found[np.abs(found).argmax(axis=0), range(found.shape[1])])
    return Fit(count, sums, trace, values, found)


def _deviations(x: np.ndarray, count: int, sums: list[int]) -> list[int | None]:
    """For each row the exact sum of (count * x - sum) squared; None where a long can't hold it."""
    most = count * int(np.abs(x.astype(float)).max()) + max(map(abs, sums))
    exact = int if most * most * len(sums) < _LONG else object
    apart = x.astype(exact) * count - np.array(sums, exact)
    return [int(d) if d <= _LONG else None for d in (apart * apart).sum(axis=1)]


def whitened(vectors: DataFrame, components: int = 4) -> DataFrame:
    """Each vector of ``embedding`` on the leading components, scaled to unit variance.

    Entries become whole 256ths, rounded down, and the components are learnt
    from the distinct vectors. Returns a row for each ``vec_id`` and
    ``component`` (from 1, by falling variance): ``n`` (distinct vectors),
    ``deviation`` (sum over the dimensions of (n * x - sum of all x) squared,
    exact; null if a long can't hold it), ``whitened``, ``explained`` (the
    component's share of the variance) and ``identity_error`` (how far the
    covariance of ``whitened`` is from the identity at most, over the
    distinct vectors).

    Vectors that are null or empty, hold null or non-finite entries, or have
    another length than most (the longest on a tie) have no rows. Repeated
    rows have theirs each, a null ``vec_id`` too. Components without variance
    are left out, so equal vectors, one vector or an empty table give no
    rows. Other columns play no part.
    """
    entries = F.col("embedding").cast("array<double>")
    finite = F.forall(entries, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    usable = vectors.select("vec_id", F.when(finite & (F.size(entries) > 0), entries).alias("e")).where("e IS NOT NULL")
    rows = usable.select("vec_id", F.transform("e", lambda c: F.floor(c * STEPS).cast("long")).alias("x"))
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    common = rows.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    if common is None:
        return vectors.sparkSession.createDataFrame([], schema)
    width = common["width"]
    rows = rows.where(F.size("x") == width)
    distinct = stored(rows.select("x").distinct(), "distinct-vectors")
    fit = fit_components(distinct, width, components)
    found = len(fit.values)
    if not found:
        return vectors.sparkSession.createDataFrame([], schema)
    mean, scaled = fit.mean, fit.vectors / np.sqrt(fit.values)

    def moments(x: np.ndarray) -> np.ndarray:
        z = (x - mean) @ scaled
        return np.vstack([z.T @ z, z.sum(axis=0)])

    total = _add_up(distinct, width, (found + 1, found), moments) / fit.count
    error = float(np.abs(total[:-1] - np.outer(total[-1], total[-1]) - np.eye(found)).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _rows(batch, width)
                yield pa.RecordBatch.from_pydict({
                    "vec_id": batch["vec_id"].take(pa.array(np.repeat(np.arange(len(x)), found))),
                    "component": pa.array(np.tile(np.arange(1, found + 1, dtype=np.int32), len(x))),
                    "n": np.full(len(x) * found, fit.count),
                    "deviation": pa.array([d for d in _deviations(x, fit.count, fit.sums) for _ in range(found)], pa.int64()),
                    "whitened": ((x - mean) @ scaled).ravel(),
                    "explained": np.tile(fit.values / fit.trace, len(x)),
                    "identity_error": np.full(len(x) * found, error),
                })

    return rows.select(F.col("vec_id").cast("long").alias("vec_id"), "x").mapInArrow(project, schema)
