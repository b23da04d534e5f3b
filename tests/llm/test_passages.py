"""Shared passages: pasted text is found wherever it is, and plain texts are left alone."""

from __future__ import annotations

import itertools

import numpy as np
import pytest

from chainyard.llm import passages


@pytest.fixture(scope="module")
def case(spark):
    rng = np.random.default_rng(8)
    text = lambda n: [f"wörd{k}" for k in rng.integers(50000, size=n)]
    shared = [text(52 + 4 * k) for k in range(12)]
    rows, wanted = [], {}
    for i in range(200):
        words = text(int(rng.integers(20, 400)))
        if i >= 100 and i % 4 == 0:
            k, at = i % 12, int(rng.integers(len(words)))
            words[at:at] = shared[k]
            wanted[i] = (" ".join(shared[k]), k)
        rows.append((i, (" \n" if i % 3 else " ").join([" ".join(words[:15]), " ".join(words[15:])])))
    rows += [(900, None), (901, ""), (902, "short text"), (None, rows[4][1]), (903, rows[5][1]), (904, rows[5][1].upper())]
    docs = spark.createDataFrame([(*r, 1, 1) for r in rows], "doc_id long, text string, start int, paragraph int")
    return dict(rows), wanted, passages.repeated_passages(docs).collect()


def test_pasted_passages_are_found(case):
    texts, wanted, got = case
    firsts = {k: min(i for i, (_, other) in wanted.items() if other == k) for _, k in wanted.values()}
    later = {i for i, (_, k) in wanted.items() if i != firsts[k]}
    found = {r.doc_id: r for r in got}
    assert later <= found.keys() <= later | {903, 904}
    for i in later:
        assert found[i].copied_from == [firsts[wanted[i][1]]]
        piece = " ".join(texts[i][found[i].start : found[i].end].split())
        assert piece in wanted[i][0] and len(piece.split()) == found[i].n_words


def test_whole_copies_are_found(case):
    texts, _, got = case
    for r in got:
        if r.doc_id > 900:
            assert r.copied_from == [5] and r.end - r.start > 0.5 * len(texts[5])


def test_links_join_all_alike_sets():
    rng = np.random.default_rng(3)
    sets = [np.arange(k, k + 40, dtype=np.int32) for k in range(0, 60, 3)] + [rng.integers(1000, 2000, 40, dtype=np.int32)]
    parent = list(range(len(sets)))
    for i, j in passages.alike(sets):
        parent = [parent[i] if p == parent[j] else p for p in parent]
    for i, j in itertools.combinations(range(len(sets)), 2):
        a, b = set(sets[i].tolist()), set(sets[j].tolist())
        if len(a & b) >= 0.8 * len(a | b):
            assert parent[i] == parent[j]
    assert parent.count(parent[-1]) == 1


def test_empty_table(spark):
    assert passages.repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
