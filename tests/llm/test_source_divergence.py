"""Source divergence against plain Python that looks at every term of every pair."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np

from chainyard.llm import source_divergence as module
from chainyard.llm.source_divergence import source_divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def plain(rows, min_docs=10):
    counts, docs = {}, {}
    for lang, source, text in rows:
        lang, source = lang or "", source or ""
        terms = ["".join(c.lower() if "A" <= c <= "Z" else c for c in t) for t in TERM.findall(text or "")]
        counts.setdefault(lang, {}).setdefault(source, Counter()).update(terms)
        docs.setdefault(lang, Counter()).update(set(terms))
    out = []
    for lang, groups in counts.items():
        kept = [t for t, n in docs[lang].items() if n >= min_docs]

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 2) // (total + 2 * len(kept)) for t in kept}

        p = {source: shares(count) for source, count in groups.items()}
        whole = shares(sum(groups.values(), Counter()))
        for source, own in p.items():
            pair = [(sum((own[t] - q[t]) ** 2 // (own[t] + q[t]) for t in kept), o) for o, q in p.items() if o != source]
            term = [((own[t] - whole[t]) ** 2 // (own[t] + whole[t]), t) for t in kept if groups[source][t] and own[t] > whole[t]]
            for part, found in (("pair", pair), ("term", term)):
                ranked = sorted(found, key=lambda f: (-f[0], f[1].encode()))[: None if part == "pair" else 10]
                out += [(lang, source, part, item, value, k + 1) for k, (value, item) in enumerate(ranked)]
    return sorted(out)


def made_up_documents():
    rng = np.random.default_rng(3)
    words = [f"w{chr(97 + k % 26)}{chr(97 + k // 26)}" for k in range(300)] + ["É", "naïve", "日本", "Été", "UPPER"]
    rows = []
    for k in range(400):
        picked = rng.zipf(1.3, int(rng.integers(1, 60))) % len(words)
        rows.append((("en", "de")[k % 2], f"s{min(k % 7, int(rng.integers(5)))}", " ".join(words[i] for i in picked)))
    rows += [("en", "no words", "12 34 _ []"), ("en", None, None), (None, "a", "few"), (None, "b", "few terms"), (None, None, "")]
    return rows + [("en", "s1", "UPPER upper-Upper\x7fx " * 200_000)] + rows[:20]


def test_matches_plain_counts(spark, monkeypatch):
    monkeypatch.setattr(module, "NUMBERED_TOGETHER", 40)
    rows = made_up_documents()
    docs = spark.createDataFrame([(*r, 1, "clash") for r in rows], "lang string, source string, text string, n int, term string")
    assert sorted(map(tuple, source_divergence(docs).collect())) == plain(rows)


def test_empty_table(spark):
    assert source_divergence(spark.createDataFrame([], "lang string, source string, text string")).isEmpty()
