"""Document sketches against exact shingle sets, and the order of neighbours."""

from __future__ import annotations

import hashlib

import numpy as np

from chainyard.llm import sketches


def exact_likeness(a: str, b: str) -> float:
    sets = []
    for text in (a, b):
        w = text.lower().split()
        sets.append({tuple(w[i : i + 3]) for i in range(max(1, len(w) - 2))} if w else set())
    return len(sets[0] & sets[1]) / len(sets[0] | sets[1]) if sets[0] | sets[1] else 1.0


def made_up_texts(n: int, words: int):
    rng = np.random.default_rng(3)
    return [" ".join(f"w{k}" for k in rng.integers(3000, size=words)) for _ in range(n)]


def test_estimates_are_close_and_exact_for_short_texts():
    for words, most in ((30, 0.0), (400, 0.2), (8000, 0.1)):
        for text, other in zip(made_up_texts(6, words), made_up_texts(7, words)[1:]):
            changed = sketches.edited(text, other)
            a, b = sketches.sketches_of([text, changed])
            assert abs(sketches.likeness(a, b) - exact_likeness(text, changed)) <= most


def test_merging_and_containment_of_unequal_texts():
    long_text, short = made_up_texts(1, 20000)[0], " ".join(made_up_texts(1, 20000)[0].split()[300:1500])
    other = " ".join(made_up_texts(1, 900)[0].split()[::-1])
    a, b, c = sketches.sketches_of([long_text, short, other])
    assert sketches.containment(b, a) > 0.97 and sketches.containment(c, a) < 0.03
    both = sketches.merged(b, c)
    assert sketches.containment(b, both) == sketches.containment(c, both) == 1.0
    assert np.array_equal(sketches.from_text(sketches.to_text(a)), a)


def test_every_document_meets_the_next(spark, monkeypatch):
    monkeypatch.setattr(sketches, "RANGE_ROWS", 7)
    texts = [*made_up_texts(60, 40), None, "", "é" * 9, "one", "one"]
    big = 2**60  # ids that doubles can't tell apart
    rows = [(big + 3 * i, t, 1, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows[::-1], "doc_id long, text string, part int, key string").repartition(5)
    got = {r.doc_id: r for r in sketches.document_fingerprints(docs).collect()}
    assert len(got) == len(rows)
    for i, (doc_id, text, *_) in enumerate(rows):
        text, following = text or "", rows[(i + 1) % len(rows)][1] or ""
        quarter = len(text) // 4
        changed = text[: len(text) - quarter] + following[:quarter]
        row = got[doc_id]
        assert row.n_chars == len(text)
        assert row.edited_sha256 == hashlib.sha256(changed.encode()).hexdigest()
        assert row.near_edited == exact_likeness(text, changed)
        assert row.near_next == exact_likeness(text, following)


def test_odd_tables(spark):
    schema = "doc_id long, text string"
    assert sketches.document_fingerprints(spark.createDataFrame([], schema)).count() == 0
    one = sketches.document_fingerprints(spark.createDataFrame([(4, "a b c d e f g h")], schema)).collect()
    assert [(r.doc_id, r.near_next) for r in one] == [(4, 1.0)]
    twice = spark.createDataFrame([(1, "b"), (1, "b"), (None, "a"), (None, None), (2, "c")], schema)
    assert sorted(r.doc_id or 0 for r in sketches.document_fingerprints(twice).collect()) == [0, 0, 1, 1, 2]
