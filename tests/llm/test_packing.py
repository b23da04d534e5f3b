"""Packing against the tokenizers library, the lower bound, and an exact round trip."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from chainyard.llm import packing


@pytest.fixture(scope="module")
def file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.mark.parametrize("case", ["short", "long", "mixed", "one", "equal", "none"])
def test_plan_uses_each_document_once_and_few_sequences(case):
    rng = np.random.default_rng(2)
    lengths = {
        "short": rng.integers(1, 200, 5000),
        "long": rng.integers(600, 2049, 5000),
        "mixed": np.minimum(2048, rng.lognormal(6, 1.2, 60000).astype(int) + 1),
        "one": np.array([7]),
        "equal": np.full(1000, 700),
        "none": np.array([], int),
    }[case]
    histogram = dict(zip(*(x.tolist() for x in np.unique(lengths, return_counts=True))))
    plan = packing.packing_plan(histogram)
    seats = {}
    for length, rows in plan.groupby("length"):
        ends = [*rows["low"].iloc[1:], histogram[length]]
        for r, end in zip(rows.itertuples(), ends):
            for k in range(end - r.low):
                seats.setdefault(r.sequence + k // r.each, []).append((r.offset + k % r.each * length, length))
    for rows in seats.values():
        at = 0
        for offset, length in sorted(rows):
            assert offset == at
            at += length
        assert at <= 2048
    assert sum(map(len, seats.values())) == len(lengths)
    best = -(-int(lengths.sum()) // 2048)
    assert len(seats) <= {"equal": 500, "long": 1.2 * best}.get(case, 1.003 * best + 1)


def test_round_trip_and_ids(spark, file):
    rng = np.random.default_rng(4)
    texts = [" ".join(f"Wörd{k}" for k in rng.integers(900, size=n)) for n in rng.integers(1, 900, 60)]
    texts += [None, "", "a\n\n  b <|endoftext|> 12.5's", "x  <|endoftext|><|endoftext|>\n\ny<|endoftext|", "<|endoftext|>", "x " * 9000, "same", "same"]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, length int")
    places = packing.packed_documents(docs, file).cache()
    tokenizer = Tokenizer.from_file(file)
    wanted = {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [0] for i, t in enumerate(texts)}
    sequences = {r.sequence_id: list(r.ids) for r in packing.packed_sequences(docs, places, file).collect()}
    found, filled = {}, {}
    for r in sorted(places.collect(), key=lambda r: (r.doc_id, r.piece)):
        ids = sequences[r.sequence_id][r.offset : r.offset + r.length]
        assert r.start == len(found.setdefault(r.doc_id, [])) and (r.piece == 0 or r.length == 2048)
        assert zlib.crc32(np.array(ids, "<u4").tobytes()) == r.ids_crc32
        found[r.doc_id] += ids
        filled[r.sequence_id] = filled.get(r.sequence_id, 0) + r.length
    assert found == wanted
    assert filled == {k: len(v) for k, v in sequences.items()} and max(filled.values()) <= 2048


def test_repeated_rows_and_empty_table(spark, file):
    schema = "doc_id long, text string"
    assert packing.packed_documents(spark.createDataFrame([], schema), file).count() == 0
    rows = packing.packed_documents(spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a b")], schema), file).collect()
    assert sorted(r.offset for r in rows) == [0, 3, 6] and len({r.sequence_id for r in rows}) == 1
