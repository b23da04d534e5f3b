"""Equal documents against plain Python over all texts."""

from __future__ import annotations

import hashlib

import pytest

from chainyard.llm import exact_dedup

SPACES = str.maketrans("", "", " \t\n\v\f\r")


def plain(rows):
    """The expected row of each (doc_id, text), as a multiset."""
    groups = {}
    for doc_id, text in rows:
        groups.setdefault((text or "").translate(SPACES), []).append((-len(text or ""), doc_id is None, doc_id or 0, doc_id))
    out = []
    for content, members in groups.items():
        members.sort(key=lambda m: m[:3])
        for place, member in enumerate(members):
            sha = hashlib.sha256(content.encode()).hexdigest()
            out.append((member[3], members[0][3], len(members), place == 0, sha))
    return sorted(out, key=str)


def made_up_documents():
    rows = [(i, f"text {i % 7}" + " " * (i % 3) + " é" * (i % 2)) for i in range(90)]
    rows += [(100 + i, "the same\nline " * 40 + "\t" * (i % 4)) for i in range(300)]
    rows += [(500, None), (501, ""), (502, " \n\v"), (None, "text1"), (None, "alone"), (7, "text 0"), (7, "text 0")]
    return [*rows, (600, "long " * 300_000), (601, "long" * 300_000), (602, "Text 1")]


@pytest.mark.parametrize("slice_bytes", [1, 2000, exact_dedup.SLICE_BYTES])
def test_matches_plain_comparison(spark, slice_bytes):
    rows = made_up_documents()
    docs = spark.createDataFrame([(a, b, "clash", 0) for a, b in rows], "doc_id long, text string, content string, slice int")
    got = exact_dedup.equal_documents(docs, slice_bytes)
    assert got.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    assert sorted(map(tuple, got.collect()), key=str) == plain(rows)


def test_empty_table(spark):
    assert exact_dedup.equal_documents(spark.createDataFrame([], "doc_id long, text string")).isEmpty()


def test_texts_are_shuffled_once_and_stay_in_the_engine(spark, monkeypatch):
    plans = []

    def keep_plan(df, label):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return stored(df, label)

    stored = exact_dedup.stored
    monkeypatch.setattr(exact_dedup, "stored", keep_plan)
    exact_dedup.equal_documents(spark.createDataFrame([(1, "a"), (2, "a")], "doc_id long, text string"))
    assert plans[1].count("Exchange rangepartitioning") == 1
    assert "Exchange hashpartitioning(head" not in plans[1] and "Python" not in "".join(plans)
