"""Identifier spans against the plain expressions, and discovery by context.

All addresses and numbers here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re

from chainyard.llm import personal_data as pd_

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        d = int(d) * (1 + i % 2)
        total += d // 10 + d % 10
    return total % 10 == 0


def plain_spans(text):
    found = []
    for k, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            good = {
                "email": True,
                "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else True,
                "card": 12 <= len(digits) <= 19 and luhn(digits),
                "phone": 9 <= len(digits) <= 15,
            }[kind]
            if good:
                found.append((m.start(), k, m.end()))
    return sorted(found)


def test_spans_equal_the_plain_expressions(spark, sf001):
    random.seed(1)
    pieces = ["@", ".", "a", "b.c", "1", "22", "4111 1111 1111 1111", "+", "-", " ", "(", ")", "256", "0.0.0.1", "é", "x_y@z.w", "+1 (644) 555-4442", "\n"]
    texts = ["".join(random.choices(pieces, k=random.randint(1, 30))) for _ in range(8000)]
    texts += [r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").select("text").collect()]
    for text in texts:
        assert pd_.known_spans(text) == plain_spans(text), text


def made_up_calls():
    rows = [(i, f"é call me on +1 (644) 555-{1000 + i} today") for i in range(30)]
    rows += [(i, f"the pump made {7000000 + 37 * i} turns so far") for i in range(50, 70)]
    return rows + [(100, "please call me on (644) 555-9876 today"), (101, None), (102, ""), (103, "the 1234567 turns")]


def test_contexts_name_unseen_identifiers(spark):
    docs = spark.createDataFrame([(*r, 1) for r in made_up_calls()], "doc_id long, text string, row int")
    got = {r.doc_id: r for r in pd_.personal_data(docs).collect()}
    assert len(got) == len(made_up_calls())
    assert got[100].spans == "phone:18:32" and got[100].n_phone == 0
    assert got[0].spans == "phone:13:30" and got[0].n_phone == 1
    assert got[0].base_sha256 == hashlib.sha256(b"phone:13:30").hexdigest()
    assert all(got[i].spans == "" for i in (*range(50, 70), 101, 102, 103))
    hidden = {r.doc_id: r for r in pd_.masked(docs).collect()}
    assert hidden[100].text == "please call me on <PHONE> today" and hidden[100].row == 1
    assert hidden[0].text == "é call me on <PHONE> today" and hidden[50].text == made_up_calls()[30][1]


def test_repeated_rows_nulls_and_empty_table(spark):
    schema = "doc_id long, text string"
    assert pd_.personal_data(spark.createDataFrame([], schema)).count() == 0
    rows = [(1, "a@b.cd"), (1, "a@b.cd"), (None, "a@b.cd"), (None, None)]
    got = pd_.personal_data(spark.createDataFrame(rows, schema)).collect()
    assert sorted(r.spans for r in got) == ["", "email:0:6", "email:0:6", "email:0:6"]
    assert pd_.masked(spark.createDataFrame(rows, schema)).count() == 4
