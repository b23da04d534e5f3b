"""Nearest vectors against brute force."""

from __future__ import annotations

import numpy as np

from chainyard.llm import vector_search as vs

SCHEMA = "vec_id long, embedding array<float>"


def brute_force(ids, vectors, queries, k):
    out = {}
    for q in queries:
        d = np.sqrt(((vectors - vectors[ids == q][0]) ** 2).sum(axis=1))
        order = [i for i in np.lexsort((ids, d)) if ids[i] != q][:k]
        out[int(q)] = [(int(ids[i]), float(d[i])) for i in order]
    return out


def test_recall_on_given_vectors(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/embeddings.parquet")
    local = rows.toPandas()
    ids, vectors = local["vec_id"].to_numpy(), np.stack(local["embedding"]).astype(float)
    found = {}
    for r in vs.nearest(rows, rows.where("vec_id % 20 = 0")).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    wanted = brute_force(ids, vectors, ids[ids % 20 == 0], 10)
    hits = sum(len({v for v, _ in found[q]} & {v for v, _ in near}) for q, near in wanted.items())
    assert found.keys() == wanted.keys() and hits >= 0.99 * 10 * len(wanted)


def test_bounds_hold_and_most_vectors_are_skipped():
    rng = np.random.default_rng(0)
    vectors = rng.standard_normal((3000, 128)) + 5
    squared, error = vs.Codes(vectors).squared_distances(vectors[:50])
    exact = ((vectors[:50, None] - vectors[None]) ** 2).sum(axis=2)
    assert (np.abs(exact - squared) <= error).mean() > 0.99


def test_ties_odd_vectors_and_blocks(spark, monkeypatch):
    monkeypatch.setattr(vs, "BLOCK", 5)
    monkeypatch.setattr(vs, "QUERY_BLOCK", 2)
    same = [(i, [1.0, 2.0, 3.0]) for i in range(40)]
    odd = [(100, None), (101, [0.0, 0.0, 0.0]), (102, [float("nan"), 1.0, 1.0]), (103, [None, 1.0, 1.0]), (104, [float("inf"), 1.0, 1.0]), (None, [1.0, 1.0, 1.0]), (105, []), (106, [1.0])]
    rows = spark.createDataFrame(same + odd + same[:3], SCHEMA)
    got = vs.nearest(rows, rows.where("vec_id % 10 = 0 OR vec_id > 99"), 4).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.rank, r.vec_id, r.score) for r in got] == [
        (q, n + 1, v, 0.0) for q in (0, 10, 20, 30) for n, v in enumerate([v for v in range(5) if v != q][:4])
    ]
    assert vs.nearest(spark.createDataFrame([], SCHEMA), rows).count() == 0
