"""Personal data: identifiers of known form, and others found by the contexts they share."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainyard.llm.tables import stored

KINDS = ("email", "ip", "card", "phone")
#: Passes over the graph of patterns and instances; the confidence and the number
#: of different identifiers that a pattern needs to name new ones.
PASSES, MIN_CONFIDENCE, MIN_SUPPORT = 3, 0.8, 10

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]*+\Z")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# No match starts inside a row of digits: it would have started before.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# What may be an identifier in an unknown form: numbers in groups, and addresses with the sign spelled.
_NUMBER = re.compile(r"(?<![\w.+-])\(?[0-9](?:[() ./-]{0,2}[0-9]){6,}+(?!\w)")
_SPELLED = re.compile(r"\b[A-Za-z0-9._%+-]{1,64} ?[(\[]at[)\]] ?[A-Za-z0-9-]+(?:(?: ?[(\[]dot[)\]] ?|\.)[A-Za-z0-9-]+)+")
_WORD = re.compile(r"\w+")
#: Characters on either side in which context words are looked for.
_CONTEXT = 48
_NOT_LOCAL = re.compile(r"[^A-Za-z0-9._%+-]")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and not _NOT_LOCAL.match(text[start - 1]):
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            yield start, domain.end()
            done = domain.end()
        done = max(done, at + 1)
        at = text.find("@", done)


def passes_luhn(digits: str) -> bool:
    """Whether a number's last digit fits the others, as card numbers' do."""
    twice = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in twice)) % 10 == 0


def known_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of all identifiers of known form, in order; ``kind`` counts in ``KINDS``.

    Matches of a kind are leftmost and don't overlap. One that fails its
    check is dropped, without another try inside it.
    """
    spans = [(a, 0, b) for a, b in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split(".")):
            spans.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and passes_luhn(digits):
            spans.append((m.start(), 2, m.end()))
    for m in _PHONE.finditer(text) if "+" in text else ():
        if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
            spans.append((m.start(), 3, m.end()))
    return sorted(spans)


def possible_spans(text: str, known: list[tuple[int, int, int]]) -> list[tuple[int, int]]:
    """Spans in the form of an identifier that overlap none of known form."""
    found = [m.span() for m in _NUMBER.finditer(text)] + [m.span() for m in _SPELLED.finditer(text) if "at" in text]
    taken = sorted((a, b) for a, _, b in known)
    starts, ends = np.array([a for a, _ in taken] or [0]), np.maximum.accumulate([b for _, b in taken] or [0])
    free = lambda a, b: (k := int(np.searchsorted(starts, b))) == 0 or ends[k - 1] <= a
    return [(a, b) for a, b in found if free(a, b)]


def patterns_around(text: str, start: int, end: int) -> list[str]:
    """The contexts of a span: the word before, the two before, and the words on both sides."""
    before = [w.lower() for w in _WORD.findall(text[max(0, start - _CONTEXT) : start])[-2:]]
    after = [w.lower() for w in _WORD.findall(text[end : end + _CONTEXT])[:1]]
    lefts = [" ".join(before[-n:]) + " _" for n in (1, 2) if len(before) >= n]
    return lefts + [f"{before[-1]} _ {after[0]}" for _ in after if before]


def _instance(text: str, start: int, end: int) -> str:
    value = text[start:end].lower()
    return value if "@" in value or "at" in value else "".join(c for c in value if c.isdigit())


_SPANS = "array<struct<start: int, kind: int, end: int>>"
_SCANNED = (
    "row long, doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, "
    f"spans {_SPANS}, seen array<struct<instance: string, start: int, kind: int, end: int, patterns: array<string>>>"
)


def _keyed(docs: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    return docs.withColumns({"text": text, "row": F.xxhash64("doc_id", text)})


def _scan(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for b in batches:
        rows = []
        for row, doc_id, text in zip(b["row"], b["doc_id"].astype("Int64"), b["text"]):
            known = known_spans(text)
            written = ",".join(f"{KINDS[k]}:{a}:{e}" for a, k, e in known)
            seen = [
                (_instance(text, a, e), a, k, e, patterns_around(text, a, e))
                for a, k, e in known + [(a, None, e) for a, e in possible_spans(text, known)]
            ]
            counts = [sum(k == kind for _, k, _ in known) for kind in range(len(KINDS))]
            rows.append((row, doc_id, *counts, hashlib.sha256(written.encode()).hexdigest(), known, seen))
        yield pd.DataFrame(rows, columns=[f.split()[0] for f in re.split(r", (?=\w+ )(?![^<]*>)", _SCANNED)])


def confident_patterns(seen: DataFrame) -> DataFrame:
    """``pattern`` and the ``kind`` that it names, from all identifiers and the contexts they are in.

    ``seen`` has ``instance``, ``kind`` (null if unknown) and ``pattern``. A
    pattern is as sure of a kind as the share of its different instances that
    are of it; an unknown instance is as likely of a kind as its best
    pattern says. Each pass scores the patterns from the instances and the
    instances from the patterns.
    """
    edges = stored(seen.groupBy("instance", "pattern").agg(F.max("kind").alias("kind")), "contexts")
    scored = edges.select("pattern", "kind", F.when(F.col("kind").isNull(), 0.0).otherwise(1.0).alias("score"))
    for turn in range(PASSES):
        kinds = scored.groupBy("pattern", "kind").agg(F.sum("score").alias("mass"), F.count("*").alias("n"))
        patterns = (
            kinds.groupBy("pattern")
            .agg(F.max(F.struct("mass", "kind")).alias("best"), F.sum("n").alias("n"))
            .select("pattern", "best.kind", "best.mass", (F.col("best.mass") / (F.col("n") + 1)).alias("sure"))
        )
        if turn == PASSES - 1:
            break
        unknown = edges.where("kind IS NULL").select("instance", "pattern")
        guesses = (
            unknown.join(patterns, "pattern")
            .groupBy("instance")
            .agg(F.max(F.struct("sure", "kind")).alias("best"))
            .select("instance", "best.kind", F.col("best.sure").alias("score"))
        )
        known = edges.where("kind IS NOT NULL").select("pattern", "kind", F.lit(1.0).alias("score"))
        scored = known.unionByName(unknown.join(guesses, "instance").select("pattern", "kind", "score"))
    return patterns.where((F.col("sure") >= MIN_CONFIDENCE) & (F.col("mass") >= MIN_SUPPORT)).select("pattern", "kind")


def _found(docs: DataFrame) -> DataFrame:
    scanned = stored(_keyed(docs).select("row", "doc_id", "text").mapInPandas(_scan, _SCANNED), "identifiers")
    seen = scanned.select("row", F.explode("seen").alias("s")).select(
        "row", "s.instance", "s.start", "s.kind", "s.end", F.explode("s.patterns").alias("pattern")
    )
    sure = confident_patterns(seen.select("instance", "kind", "pattern"))
    added = (
        seen.where("kind IS NULL")
        .drop("kind")
        .join(sure, "pattern")
        .groupBy("row", "start", "end")
        .agg(F.min("kind").alias("kind"))
        .groupBy("row")
        .agg(F.collect_list(F.struct("start", "kind", "end")).alias("added"))
    )
    spans = F.array_sort(F.concat("spans", F.coalesce("added", F.expr("array()").cast(_SPANS))))
    return scanned.drop("seen").join(added, "row", "left").withColumn("spans", spans).drop("added")


def personal_data(docs: DataFrame) -> DataFrame:
    """The personal data in every document: of known form, and in contexts that such data share.

    Returns ``doc_id``, ``n_email``, ``n_ip``, ``n_card``, ``n_phone`` (those
    of known form), ``base_sha256`` (a digest of their spans) and ``spans``
    (all spans as ``kind:start:end`` in order, in characters, the end
    exclusive), one row for each input row. Null text is empty.

    Identifiers of known form are seeds. The words around them become
    patterns, which are scored together with everything that looks like an
    identifier; patterns that are nearly always around one kind then name
    unseen ones.
    """
    names = F.array(*map(F.lit, KINDS))
    written = F.transform("spans", lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"]))
    return _found(docs).select(
        "doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", F.array_join(written, ",").alias("spans")
    )


def masked(docs: DataFrame) -> DataFrame:
    """``docs`` with each span of personal data replaced by its kind, as ``<EMAIL>``.

    Overlapping spans are replaced together, by the kind of the first. Null
    text becomes empty; other columns stay as they are.
    """
    found = _found(docs).where(F.size("spans") > 0).dropDuplicates(["row"])
    text = F.coalesce("text", F.lit(""))
    keyed = docs.withColumns({"text": text, "_row": F.xxhash64("doc_id", text)})
    joined = keyed.join(found.select(F.col("row").alias("_row"), F.col("spans").alias("_spans")), "_row", "left")

    @F.pandas_udf("string")
    def mask(texts: pd.Series, spans: pd.Series) -> pd.Series:
        out = []
        for text, places in zip(texts, spans):
            parts, done = [], 0
            for s in places if places is not None else ():
                if s["start"] >= done:
                    parts += [text[done : s["start"]], f"<{KINDS[s['kind']].upper()}>"]
                done = max(done, s["end"])
            out.append("".join([*parts, text[done:]]))
        return pd.Series(out)

    return joined.withColumn("text", mask("text", "_spans")).select(*docs.columns)
