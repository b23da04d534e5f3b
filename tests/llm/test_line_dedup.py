"""Removal of repeated line runs against plain Python over every run."""

from __future__ import annotations

import numpy as np
import pytest

from chainyard.llm import line_dedup


def plain(rows, length):
    """Texts without lines in runs of ``length`` that began earlier too."""
    seen, out = set(), {}
    for doc_id, text in sorted(rows):
        lines = (text or "").split("\n")
        gone = set()
        for i in range(len(lines) - length + 1):
            run = tuple(lines[i : i + length])
            if run in seen:
                gone.update(range(i, i + length))
            seen.add(run)
        out[doc_id] = ("\n".join(x for i, x in enumerate(lines) if i not in gone), len(lines), len(gone))
    return out


@pytest.mark.parametrize("length", [1, 2, 3, 5])
def test_matches_every_run_compared(spark, length):
    rng = np.random.default_rng(length)
    texts = ["\n".join(f"line {k}" for k in rng.integers(30, size=n)) for n in rng.integers(1, 25, 40)]
    block = "\n".join(f"block {k}" for k in range(12))
    texts += [block, "a\n" + block + "\nb", block[20:], "same\n" * 9, "A\nB\n" * 6, "", None, "\n\n\n\n\n", *texts[:5]]
    rows = [(i, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([(*r, 0, 0) for r in rows], "doc_id long, text string, row int, line int")
    got = line_dedup.without_repeated_lines(docs, length).collect()
    assert {r.doc_id: (r.text, r.n_lines, r.n_removed) for r in got} == plain(rows, length)


def test_short_runs_of_many_words_go_too(spark):
    line = lambda name, n: " ".join(f"{name}{k}" for k in range(n))
    one, half, rest, brief = line("a", 50), line("b", 30), line("c", 20), line("d", 49)
    texts = [one, f"x\n{one}\ny", one, f"{half}\n{rest}", f"{half}\n{rest}\nz", half, brief, brief, f"{brief}\n", f"{brief}\n"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.text for r in line_dedup.without_repeated_lines(docs).collect()}
    assert got == dict(enumerate(texts)) | {1: "x\ny", 2: "", 4: "z"}
    five = {r.doc_id: r.text for r in line_dedup.without_repeated_lines(docs, 5).collect()}
    assert five == got


def test_repeated_rows_nulls_and_empty_table(spark):
    schema = "doc_id long, text string"
    assert line_dedup.without_repeated_lines(spark.createDataFrame([], schema)).count() == 0
    rows = [(None, "a\nb\nc\nd"), (1, "x\na\nb\nc"), (1, "x\na\nb\nc"), (2, "a\nb")]
    got = line_dedup.without_repeated_lines(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.doc_id or 0, r.text) for r in got) == [(0, "a\nb\nc\nd"), (1, "x"), (1, "x"), (2, "a\nb")]


def test_no_python_in_the_plan(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    plan = line_dedup.without_repeated_lines(docs)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Pandas" not in plan
