"""SimHash fingerprints and components against plain Python over every pair."""

from __future__ import annotations

import numpy as np
import xxhash

from chainyard.llm import simhash


def plain_fingerprint(text: str, width: int = 3) -> int:
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\v\f\r":
        lowered = lowered.replace(c, " ")
    words = [w for w in lowered.split(" ") if w]
    parts = [" ".join(words[i : i + width]) for i in range(max(1, len(words) - width + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def plain_components(ids, prints, max_bits=2):
    names = list(range(len(ids)))
    for i in range(len(ids)):
        for j in range(i):
            if bin(prints[i] ^ prints[j]).count("1") <= max_bits:
                a, b = names[i], names[j]
                names = [min(a, b) if n in (a, b) else n for n in names]
    return {ids[i]: min(ids[j] for j in range(len(ids)) if names[j] == names[i]) for i in range(len(ids))}


def made_up_documents():
    rng = np.random.default_rng(5)
    words = [f"w{k}" for k in range(400)]
    texts = [" ".join(rng.choice(words, 120)) for _ in range(25)]
    for t in texts[:12]:
        parts = t.split()
        parts[int(rng.integers(len(parts)))] = "Changed"
        texts += [t, " ".join(parts)]
    return [*texts, None, "", " \n\t", "one", "ONE", "one two", "a b É", "x " * 5000]


def test_matches_every_pair_compared(spark):
    texts = made_up_documents()
    rows = [(3 * i + 1, t, "clash", "clash") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, bits string, node string")
    got = {r.doc_id: r for r in simhash.simhash_components(docs).collect()}
    prints = [plain_fingerprint(t) for t in texts]
    assert [got[r[0]].fingerprint for r in rows] == [f"{p:016x}" for p in prints]
    assert {k: r.component_id for k, r in got.items()} == plain_components([r[0] for r in rows], prints)


def test_bit_planes_find_each_near_pair_once():
    rng = np.random.default_rng(1)
    base = rng.integers(-(2**62), 2**62, 40)
    near = [b ^ (1 << int(rng.integers(62))) ^ (1 << int(rng.integers(62))) for b in base for _ in range(5)]
    groups = [np.array(near, np.int64), np.array(near[:3], np.int64), base[:1]]
    for limit in (0, 1, 2, 5):
        i, j = simhash.near_pairs(groups, limit)
        flat, owner = np.concatenate(groups).view(np.uint64), np.repeat([0, 1, 2], [len(g) for g in groups])
        wanted = {
            (a, b)
            for a in range(len(flat))
            for b in range(a + 1, len(flat))
            if owner[a] == owner[b] and bin(int(flat[a] ^ flat[b])).count("1") <= limit
        }
        assert sorted(zip(i.tolist(), j.tolist())) == sorted(wanted)


def test_crowded_cells_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 8)
    bits = [k | (k % 3) << 50 for k in range(200)]
    found = simhash.near_links(spark.createDataFrame([(b, i) for i, b in enumerate(bits)], "bits long, node long"))
    wanted = {(i, j) for i in range(200) for j in range(i) if bin(bits[i] ^ bits[j]).count("1") <= 2}
    assert {(max(r), min(r)) for r in found.collect()} == wanted


def test_one_row_of_each_component_stays(spark):
    rows = [(1, "a b c d e"), (2, "A b c d e"), (3, "other words in this one"), (None, "a b c d e"), (5, None), (6, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(r.doc_id or 0 for r in simhash.keep_one_of_each(docs).collect()) == [0, 1, 3, 5]


def test_empty_table(spark):
    assert simhash.simhash_components(spark.createDataFrame([], "doc_id long, text string")).count() == 0
