"""Restored words and held-out accuracy. The insults in these tests are made up or mild on purpose."""

from __future__ import annotations

import random

import pytest

from chainyard.llm import toxicity as tox

LEARN = "crc32(string(doc_id)) % 4 <> 2"


@pytest.fixture(scope="module")
def chain(spark, sf001):
    return tox.letter_chain(spark.read.parquet(f"{sf001}/documents.parquet").select("text"))


def test_disguised_words_are_restored(chain):
    pairs = {"1d10t": "idiot", "m0r0n": "moron", "tra$h": "trash", "s c u m": "scum", "c.l.o.w.n": "clown", "i-d-i-o-t": "idiot", "mooooron": "moron", "5tup1d": "stupid"}
    assert dict(zip(pairs, tox.restored(list(pairs), chain))) == pairs
    owner, words = tox.disguised(["plain words only, 3 of them.", "an 1d10t here", "", "a s c u m b", "so looong"])
    assert list(zip(owner.tolist(), words)) == [(1, "1d10t"), (4, "looong"), (3, "a s c u m b")]


def test_restored_words_are_the_best_of_all_readings(chain):
    """Every way to read each character of short words, made up at random, against the lattice."""
    letters, signs, spacers = "aeilost", "0134!$", "-."
    rng = random.Random(3)
    words = ["".join(rng.choice(letters + signs + spacers) for _ in range(rng.randint(1, 6))) for _ in range(300)]

    def best(word):
        found = {(): 0.0}
        for k, c in enumerate(word):
            drawn = word[k : k + 3] == 3 * c or word[max(0, k - 1) : k + 2] == 3 * c or (k > 1 and word[k - 2 : k + 1] == 3 * c)
            after = {}
            for read, chance in found.items():
                last = tox._ORDER[read[-1]] if read else -1
                means = [(c, tox._MEANT)] if c in tox._ORDER else [(x, tox._SWAPPED) for x in tox.SIGNS.get(c, "")]
                for letter, log in means:
                    after[(*read, letter)] = max(after.get((*read, letter), -1e18), chance + chain[last, tox._ORDER[letter]] + log)
                none = tox._SPACED if c in spacers else -1e9 if c in tox._ORDER else tox._STRAY
                if read and read[-1] in [x for x, _ in means]:
                    none = tox._REPEATED if drawn else tox._TWICE
                after[read] = max(after.get(read, -1e18), chance + none)
            found = after
        return found

    for word, got in zip(words, tox.restored(words, chain)):
        ways = best(word)
        assert ways[tuple(got)] >= max(ways.values()) - 1e-9, (word, got)


def test_words_disguised_at_their_end_are_restored(chain):
    # Disguised on purpose for this test.
    texts = ["so worthle$$, really", "an idi07", "you idio+!", "a cr€tin", "fine! really!! \"yes!\"", "well, 3 of them: 20%, 5€ or €5", ""]
    owner, words = tox.disguised(texts)
    assert list(zip(owner.tolist(), words)) == [(0, "worthle$$,"), (1, "idi07"), (2, "idio+!"), (3, "cr€tin")]
    assert [t.split()[-1] for t in tox.with_restored(texts[:2], chain, {})] == ["worthless", "idiot"]


def made_up_documents():
    random.seed(3)
    words = [a + b + c for a in "bdfgk" for b in ("al", "en", "or") for c in ("tin", "mo", "ser", "la")]
    rows, labels = [], []
    for i in range(1200):
        text = random.choices(words, k=random.randint(5, 60))
        bad = i % 9 == 0
        if bad:
            text[random.randrange(len(text))] = random.choice(["grobnik", "grobnaft", "Grobner!"]) if i % 4 else "gr0bn1k"
        rows.append((i, " ".join(text), 1, "x"))
        labels.append((i, 0, int(bad)))
    return rows, labels


def test_held_out_accuracy_and_odd_rows(spark):
    rows, labels = made_up_documents()
    odd = [(5000, None, 1, "x"), (5001, "", 1, "x"), (5002, "9" * 3000 + "a", 1, "x"), (None, "grobnik", 1, "x"), (3, "grobnik", 1, "x")]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, toxic int, held_out string")
    marks = spark.createDataFrame([*labels, (7, 0, None), (None, 0, 1)], "doc_id long, quality int, toxic int")
    got = tox.toxicity(docs, marks, LEARN).collect()
    assert len(got) == len(rows) + len(odd)
    truth = {i: t for i, _, t in labels}
    held = [r for r in got if r.held_out and r.doc_id in truth]
    assert len(held) > 200 and sum(r.predicted == truth[r.doc_id] for r in held) >= 0.99 * len(held)
    assert all(0 <= r.score <= 1 for r in got) and {r.predicted for r in got if (r.doc_id or 0) > 4999} == {0}


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert tox.toxicity(docs, labels, LEARN).count() == 0
    assert tox.toxicity(spark.createDataFrame([(1, "a")], docs.schema), labels, LEARN).count() == 1
