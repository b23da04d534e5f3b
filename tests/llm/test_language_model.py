"""Language-model scores: exact unigram sums, held-out likelihood, and the filter's counts."""

from __future__ import annotations

import math
import zlib
from collections import Counter

import numpy as np

from chainyard.llm import language_model as lm

HELD_OUT = "crc32(string(doc_id)) % 10 = 0"


def plain_scores(rows):
    """Token counts and unigram scores in plain Python."""
    tokens = {i: (t or "").lower().split() + [None] for i, t in rows}
    learnt = Counter(w for i, ws in tokens.items() if zlib.crc32(str(i).encode()) % 10 for w in ws)
    total, distinct = sum(learnt.values()), len(learnt)
    return total, {
        i: (len(ws), sum(learnt[w] > 0 for w in ws), sum(math.log10((learnt[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in ws))
        for i, ws in tokens.items()
    }


def test_unigram_scores_are_exact_and_held_out_texts_likelier(spark, sf001, monkeypatch):
    monkeypatch.setattr(lm, "COMMON_WORDS", 300)
    monkeypatch.setattr(lm, "PART_TOKENS", 5000)
    monkeypatch.setattr(lm, "SHARD_WORDS", 4000)
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf001}/documents.parquet").limit(400).collect()]
    rows = [(i, t.encode("ascii", "ignore").decode()) for i, t in rows] + [(-1, None), (-2, ""), (-3, "zzzunseen")]
    docs = spark.createDataFrame([(*r, True, 1) for r in rows], "doc_id long, text string, held_out boolean, row int")
    got = {r.doc_id: r for r in lm.scored_documents(docs, HELD_OUT).collect()}
    total, wanted = plain_scores(rows)
    assert got.keys() == wanted.keys()
    for i, (n, known, base) in wanted.items():
        r = got[i]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (n, known, total)
        assert math.isclose(r.base_score, base, rel_tol=1e-9) and r.score < 0
        assert r.held_out == (zlib.crc32(str(i).encode()) % 10 == 0)
    out = [r for r in got.values() if r.held_out]
    assert sum(r.score for r in out) > 0.95 * sum(r.base_score for r in out)


def test_filter_returns_quantised_counts(spark, monkeypatch):
    monkeypatch.setattr(lm, "SHARD_WORDS", 30000)
    rng = np.random.default_rng(1)
    keys = rng.integers(-(2**62), 2**62, 20000)
    counts = np.maximum(1, (10 ** rng.uniform(0, 6, 20000)).astype(np.int64))
    grams = spark.createDataFrame(list(zip(keys.tolist(), counts.tolist())), "gram long, n long")
    pieces = list(lm.shards(lm.filter_parts(grams, 5).cache(), 5))
    assert len(pieces) > 1

    def levels(keys):
        return sum(np.bincount(at := np.flatnonzero(p.holds(keys)), p.levels(keys[at]), len(keys)) for p in pieces)

    found = levels(keys.view(np.uint64))
    assert (found >= lm.quantised(counts)).all() and (found == lm.quantised(counts)).mean() > 0.95
    strangers = levels(rng.integers(-(2**62), 2**62, 20000).view(np.uint64))
    assert (strangers == 0).mean() > 0.9


def test_chances_after_a_word_add_up(spark):
    rng = np.random.default_rng(2)
    kinds, n = 40, 50000
    chain = np.minimum(kinds - 1, rng.geometric(0.1, n))
    key = lambda before, own: lm.mixed((before * kinds + own + 1).astype(np.uint64))
    grams, times = np.unique(key(chain[:-1], chain[1:]), return_counts=True)
    table = spark.createDataFrame(list(zip(grams.view(np.int64).tolist(), times.tolist())), "gram long, n long")
    [shard] = lm.shards(lm.filter_parts(table, 1), 1)
    totals = np.bincount(chain, minlength=kinds).astype(float)
    words = lm.Frequencies(n, int((totals > 0).sum()), 0.5)
    for before in (1, 5, 20):
        seen = lm.count_of(shard.levels(key(np.full(kinds, before), np.arange(kinds))))
        share = lm.PRIOR * words.share(totals) / (totals[before] + lm.PRIOR)
        assert 0.9 < (share * 10 ** words.together(seen, totals))[totals > 0].sum() < 1.1


def test_rare_words_keep_their_contexts(spark, monkeypatch):
    monkeypatch.setattr(lm, "COMMON_WORDS", 50)
    # Made-up words: 6,000 pairs, each learnt three times, among them none of the most frequent words.
    texts = [f"first{k} second{k}" for k in range(6000) for _ in range(3)]
    asked = [f"first{k} second{k}" for k in range(100)] + [f"first{k} second{k + 1}" for k in range(100)]
    docs = spark.createDataFrame(list(enumerate(texts + asked)), "doc_id long, text string")
    got = {r.doc_id: r.score for r in lm.scored_documents(docs, f"doc_id >= {len(texts)}").collect()}
    known, new = np.array([got[len(texts) + k] for k in range(200)]).reshape(2, 100)
    assert np.median(known - new) > 1


def test_empty_table(spark):
    assert lm.scored_documents(spark.createDataFrame([], "doc_id long, text string"), HELD_OUT).count() == 0
