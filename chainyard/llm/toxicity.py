"""Toxic documents: disguised words restored by a noisy-channel model, then scored by their stems."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainyard.llm.tables import stored, whole_texts
from chainyard.llm.words import Scan, mixed, shingles, steps

#: Labelled documents that stems are learnt from, about, and most stems kept.
SAMPLE, MOST_STEMS = 20_000, 50_000
#: Bytes of the shortest and longest stem; a whole word counts too.
STEM_BYTES = (3, 8)
#: Documents' worth of the overall rate that each stem's own rate is mixed with.
PRIOR = 8.0
#: Restored words that a task remembers, about.
REMEMBERED = 200_000
#: From this score on a document is toxic.
THRESHOLD = 0.3

LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïñòóôõöøùúûüý"
#: Letters that a sign may stand for.
SIGNS = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "gb", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "il", "|": "il", "+": "t", "(": "c", "€": "e",
}
#: Signs put between letters.
SPACERS = " .-_*~/"

_S = len(LETTERS)
_ORDER = {c: i for i, c in enumerate(LETTERS)}
_NEVER, _MEANT, _SWAPPED, _SPACED, _REPEATED, _STRAY = -1e9, math.log(0.9), math.log(0.5), math.log(0.9), math.log(0.1), math.log(1e-4)
#: A character written twice mostly means two letters; from three on it is drawn out.
_TWICE = math.log(1e-3)
_SEEN = {c: i for i, c in enumerate(dict.fromkeys(LETTERS + "".join(SIGNS) + SPACERS))}

# All bytes that aren't letters end a word.
_ONLY_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))
_LETTER, _SIGN, _SPACER = (np.zeros(256, bool) for _ in range(3))
_LETTER[97:123] = _LETTER[128:] = True
_SIGN[[ord(c) for c in SIGNS if c < "\x80"]] = True
_SPACER[[ord(c) for c in SPACERS[1:]]] = True


def _channel() -> tuple[np.ndarray, np.ndarray]:
    """For each written character: how likely it writes each letter, and how likely it adds none after each."""
    writes, adds = np.full((len(_SEEN) + 1, _S), _NEVER), np.full((len(_SEEN) + 1, _S + 1), _STRAY)
    for c, i in _SEEN.items():
        if c in _ORDER:
            writes[i, _ORDER[c]] = _MEANT
            adds[i] = _NEVER
        for letter in SIGNS.get(c, ""):
            writes[i, _ORDER[letter]] = _SWAPPED
        if c in SPACERS:
            adds[i] = _SPACED
    for c, i in _SEEN.items():
        for letter in c if c in _ORDER else SIGNS.get(c, ""):
            adds[i, _ORDER[letter]] = _REPEATED
    return writes, adds


def letter_chain(docs: DataFrame) -> np.ndarray:
    """The log probability of each letter after another, over all texts; the last row is for a word's start."""
    table = np.full(256, _S)
    for c, i in _ORDER.items():
        table[c.encode("latin-1")[0]] = i

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros((_S + 1) ** 2, np.int64)
        for part in steps(batches):
            letters = table[np.frombuffer("\n".join(part["text"]).lower().encode("latin-1", "replace"), np.uint8)]
            counts += np.bincount(letters[:-1] * (_S + 1) + letters[1:], minlength=len(counts))
        yield pd.DataFrame({"pair": np.arange(len(counts)), "n": counts})

    counts = np.zeros((_S + 1) ** 2)
    for r in docs.select("text").mapInPandas(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).collect():
        counts[r["pair"]] = r["n"]
    counts = counts.reshape(_S + 1, _S + 1)[:, :_S] + 0.5
    return np.log(counts / counts.sum(axis=1, keepdims=True))


def restored(words: list[str], chain: np.ndarray) -> list[str]:
    """The most likely letters behind each disguised word.

    A path through a word's lattice reads each character as a letter it may
    stand for, or as none: a spacer, or a repetition of the letter before.
    The best path is found for many words of similar length at once.
    """
    writes, adds = _channel()
    # A character writes two letters at most, so a step only looks at ways to these.
    meant = np.argsort(-writes, axis=1, kind="stable")[:, :2]
    into = chain.T
    adds = np.stack([np.where(adds == _REPEATED, _TWICE, adds), adds])
    out = [""] * len(words)
    order = sorted(range(len(words)), key=lambda i: len(words[i]))
    at = 0
    while at < len(order):
        batch = order[at : at + max(1, min(1000, 500_000 // max(1, len(words[order[min(at + 999, len(order) - 1)]]))))]
        at += len(batch)
        sizes = np.array([len(words[i]) for i in batch])
        seen = np.full((len(batch), sizes.max(initial=0)), len(_SEEN))
        for row, i in enumerate(batch):
            seen[row, : sizes[row]] = [_SEEN.get(c, len(_SEEN)) for c in words[i]]
        same = np.pad(seen[:, 1:] == seen[:, :-1], ((0, 0), (2, 2)))
        drawn = (same[:, :-2] & same[:, 1:-1] | same[:, 1:-1] & same[:, 2:])[:, : seen.shape[1]].astype(int)
        best = np.full((len(batch), _S + 1), _NEVER)
        best[:, _S] = 0
        came = np.zeros((seen.shape[1], len(batch), _S + 1), np.int8)
        for t in range(seen.shape[1]):
            letters = meant[seen[:, t]]
            ways = best[:, None] + into[letters]
            source = ways.argmax(axis=2)
            new = np.full_like(best, 2 * _NEVER)
            written = np.take_along_axis(writes[seen[:, t]], letters, axis=1)
            np.put_along_axis(new, letters, np.take_along_axis(ways, source[:, :, None], axis=2)[:, :, 0] + written, axis=1)
            stay = best + adds[drawn[:, t], seen[:, t]]
            np.put_along_axis(came[t], letters, source.astype(np.int8), axis=1)
            came[t][stay >= new] = -1
            live = t < sizes
            best[live] = np.maximum(new, stay)[live]
            came[t, ~live] = -1
        state = best.argmax(axis=1)
        read: list[list[str]] = [[] for _ in batch]
        for t in range(seen.shape[1] - 1, -1, -1):
            before = came[t, np.arange(len(batch)), state]
            for row in np.flatnonzero(before >= 0):
                read[row].append(LETTERS[state[row]])
            state = np.where(before >= 0, before, state)
        for row, i in enumerate(batch):
            out[i] = "".join(reversed(read[row]))
    return out


def disguised(texts: list[str]) -> tuple[np.ndarray, list[str]]:
    """Words that may hide others, and the text of each: signs beside letters, letters thrice, spaced letters.

    An exclamation mark after a letter is plain punctuation, unless a letter
    or another sign follows.
    """
    scan = Scan(texts)
    b = np.append(scan.bytes, [32, 32, 32])
    letter = _LETTER[b]
    n = len(scan.bytes)
    # The euro sign has three bytes, which are no letters.
    euro = np.flatnonzero((b[:n] == 0xE2) & (b[1 : n + 1] == 0x82) & (b[2 : n + 2] == 0xAC))
    letter[euro[:, None] + np.arange(3)] = False
    sign = _SIGN[b]
    after = np.append(False, letter[: n - 1])
    closing = (b[:n] == ord("!")) & ~(sign[1 : n + 1] & (b[1 : n + 1] != ord("!")))
    signed = sign[:n] & (letter[1 : n + 1] | after & ~closing)
    signed[euro] = after[euro] | letter[euro + 3]
    thrice = letter[:n] & (b[:n] == b[1 : n + 1]) & (b[:n] == b[2 : n + 2]) & (b[:n] < 128)
    spaced = letter[:n] & _SPACER[b[1 : n + 1]] & letter[2 : n + 2] & _SPACER[b[3 : n + 3]]
    hits = np.unique(np.searchsorted(scan.start, np.flatnonzero(signed | thrice | spaced), "right") - 1)
    owners, words = [scan.text[hits]], [scan.word(i) for i in hits]
    # Four or more single characters in a row are one word with spaces in it.
    single = np.append((scan.end - scan.start == 1) & (letter | _SIGN[b])[scan.start], False)
    edge = np.flatnonzero(np.diff(single, prepend=False))
    for a, z in zip(edge[::2], edge[1::2]):
        if z - a >= 4 and scan.text[a] == scan.text[z - 1]:
            owners.append(scan.text[a : a + 1])
            words.append(" ".join(map(scan.word, range(a, z))))
    return np.concatenate(owners), words


def with_restored(texts: list[str], chain: np.ndarray, plain: dict[str, str]) -> list[str]:
    """Each text, followed by the words restored in it.

    ``plain`` remembers restored words between calls, up to ``REMEMBERED``.
    """
    owner, words = disguised(texts)
    if len(plain) > REMEMBERED:
        plain.clear()
    distinct = [w for w in dict.fromkeys(words) if w not in plain]
    plain.update(zip(distinct, restored(distinct, chain)))
    added: dict[int, list[str]] = {}
    for i, w in zip(owner.tolist(), words):
        added.setdefault(i, []).append(plain[w])
    return [f"{t} {' '.join(added[i])}" if i in added else t for i, t in enumerate(texts)]


def stems(texts: list[str]) -> tuple[np.ndarray, ...]:
    """Each text's distinct words as (text, word), and the stems of each distinct word as (word, stem, size).

    A stem is a hash of a word's first bytes, or of the whole word; ``size``
    orders them from vague to exact.
    """
    scan = Scan(texts, _ONLY_LETTERS)
    _, first, which = np.unique(scan.hashes(), return_index=True, return_inverse=True)
    pairs = np.unique(scan.text * (len(first) + 1) + which)
    short, long = STEM_BYTES
    owners, found, sizes, whole = [], [], [], np.zeros(len(first), np.uint64)
    for k, (live, h) in enumerate(scan.prefixes(first), 1):
        if short <= k <= long:
            owners.append(live)
            found.append(mixed(h + np.uint64(k)))
            sizes.append(np.full(len(live), k))
        whole[live] = h
    words = np.flatnonzero((scan.end - scan.start)[first] >= short)
    owners.append(words)
    found.append(mixed(whole[words]))
    sizes.append(np.full(len(words), long + 1))
    owner, stem, size = (np.concatenate(x) for x in (owners, found, sizes))
    return *np.divmod(pairs, len(first) + 1), owner, stem.view(np.int64), size


def stems_by_text(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct stems of each text, as (text, stem, size)."""
    text, word, owner, stem, size = stems(texts)
    order = np.argsort(owner, kind="stable")
    owner = owner[order]
    begin = np.searchsorted(owner, word)
    each = np.searchsorted(owner, word, "right") - begin
    at = order[np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each) + np.repeat(begin, each)]
    kinds, first, which = np.unique(stem[at], return_index=True, return_inverse=True)
    doc, kind = np.divmod(np.unique(np.repeat(text, each) * (len(kinds) + 1) + which), len(kinds) + 1)
    return doc, kinds[kind], size[at][first][kind]


def surprise(bad: np.ndarray, n: np.ndarray, rate: float) -> np.ndarray:
    """How much likelier ``bad`` toxic ones of ``n`` are at their own rate than at the overall one (log)."""
    own = np.clip(bad / np.maximum(n, 1), 1e-12, 1 - 1e-12)
    return np.where(own > rate, bad * np.log(own / rate) + (n - bad) * np.log((1 - own) / (1 - rate)), 0)


def telling(found: pd.DataFrame, rate: float, least: float) -> pd.DataFrame:
    """The stems that explain the toxic documents, the most surprising first, each document once.

    ``found`` has ``doc``, ``toxic``, ``stem`` and ``size``. A stem that only
    comes beside a stronger one, as in copies of one document, explains
    nothing more and isn't chosen. Of equal stems the most exact is.
    """
    kinds, stem = np.unique(found["stem"], return_inverse=True)
    size = np.zeros(len(kinds))
    size[stem] = found["size"]
    _, doc = np.unique(found["doc"], return_inverse=True)
    bad, chosen = found["toxic"].to_numpy() > 0, []
    clean, every = np.bincount(stem[~bad], minlength=len(kinds)), np.bincount(stem[bad], minlength=len(kinds))
    doc, stem = doc[bad], stem[bad]
    while len(stem):
        left = np.bincount(stem, minlength=len(kinds))
        gain = surprise(left, left + clean, rate)
        best = np.lexsort((size, np.round(gain, 9)))[-1]
        if gain[best] <= least:
            break
        chosen.append((kinds[best], (every[best] + PRIOR * rate) / (every[best] + clean[best] + PRIOR)))
        keep = ~np.isin(doc, doc[stem == best])
        doc, stem = doc[keep], stem[keep]
    return pd.DataFrame(chosen, columns=["stem", "share"]).astype({"stem": "int64", "share": float}).sort_values("stem")


def learnt_stems(examples: DataFrame, chain: np.ndarray) -> tuple[pd.DataFrame, float]:
    """``stem`` and ``share``: how toxic documents with it are; and the overall rate.

    ``examples`` has ``doc_id``, ``text`` and ``toxic``. Stems are candidates
    if their rate is too far above the overall one for chance, given how many
    there are; where the candidates are in the sample decides among them.
    """
    shared = examples.sparkSession.sparkContext.broadcast(chain)
    texts, toxic = examples.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    rate = min(0.5, (toxic + 0.5) / (texts + 5))

    def count(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        plain: dict[str, str] = {}
        for part in steps(batches):
            doc, stem, size = stems_by_text(with_restored(part["text"].to_list(), shared.value, plain))
            rows = pd.DataFrame({"stem": stem, "size": size, "bad": part["toxic"].to_numpy()[doc], "n": 1})
            yield rows.groupby("stem", as_index=False).agg({"size": "first", "bad": "sum", "n": "sum"})

    counts = examples.mapInPandas(count, "stem long, size int, bad long, n long").groupBy("stem").agg(
        F.sum("bad").alias("bad"), F.sum("n").alias("n")
    )
    counts = stored(counts.where("bad > 1"), "stems")
    least = math.log(20.0 * max(1, counts.count()))
    own, clean = F.col("bad") / F.col("n"), F.col("n") - F.col("bad")
    gain = F.col("bad") * F.log(own / rate) + F.when(clean > 0, clean * F.log((1 - own) / (1 - rate))).otherwise(0.0)
    likely = counts.select("stem", gain.alias("gain")).where((F.col("gain") > least) & (own > 0.5))
    candidates = np.sort(likely.orderBy(F.desc("gain"), "stem").limit(MOST_STEMS).toArrow()["stem"].to_numpy())

    def find(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        plain: dict[str, str] = {}
        for part in steps(batches):
            doc, stem, size = stems_by_text(with_restored(part["text"].to_list(), shared.value, plain))
            hit = np.isin(stem, candidates)
            doc = doc[hit]
            yield pd.DataFrame({"doc": part["doc_id"].to_numpy()[doc], "toxic": part["toxic"].to_numpy()[doc], "stem": stem[hit], "size": size[hit]})

    found = examples.mapInPandas(find, "doc long, toxic int, stem long, size int").toArrow().to_pandas()
    return telling(found, rate, least), rate


def labelled_sample(docs: DataFrame, labels: DataFrame, learn: str) -> DataFrame:
    """``doc_id``, ``text`` and ``toxic`` of about ``SAMPLE`` labelled documents where ``learn`` holds.

    Documents are chosen by a hash of their id. Of near copies, which share
    their runs of five words of the smallest and the largest hash, one counts.
    """
    known = labels.where(F.col("toxic").isin(0, 1) & F.expr(learn)).select("doc_id", "toxic").dropDuplicates(["doc_id"])
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(max(1, known.count()))) < SAMPLE)

    def mark(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in steps(batches):
            scan = Scan(part["text"])
            runs, text = shingles(scan, scan.hashes(), 5)
            ends = np.zeros((2, len(part)), np.uint64)
            ends[0] -= np.uint64(1)
            np.minimum.at(ends[0], text, runs)
            np.maximum.at(ends[1], text, runs)
            yield part.assign(least=ends[0].view(np.int64), most=ends[1].view(np.int64))

    examples = docs.join(chosen, "doc_id").dropDuplicates(["doc_id"]).select("doc_id", "text", F.col("toxic").cast("int"))
    marked = examples.mapInPandas(mark, "doc_id long, text string, toxic int, least long, most long")
    return marked.dropDuplicates(["least", "most", "toxic"]).select("doc_id", "text", "toxic")


def toxicity(docs: DataFrame, labels: DataFrame, learn: str) -> DataFrame:
    """Every document's toxicity from 0 to 1, learnt from labels where ``learn`` holds.

    ``learn`` is an SQL condition on ``doc_id``. Returns ``doc_id``,
    ``held_out`` (``learn`` is false), ``score`` and ``predicted`` (1 from
    ``THRESHOLD`` on), one row for each input row. Null text is empty. A text
    without a telling stem, an empty one too, scores a tenth of the overall
    rate; each telling word adds its stem's rate as an independent cause.
    """
    texts = whole_texts(docs)
    chain = letter_chain(texts)
    examples = stored(labelled_sample(texts, labels, learn), "labelled")
    stem_table, rate = learnt_stems(examples, chain)
    model = docs.sparkSession.sparkContext.broadcast((stem_table["stem"].to_numpy(), stem_table["share"].to_numpy(), chain))

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, shares, chain = model.value
        plain: dict[str, str] = {}
        for part in steps(batches):
            text, word, owner, stem, _ = stems(with_restored(part["text"].to_list(), chain, plain))
            weight = np.zeros(max(int(owner.max(initial=0)), int(word.max(initial=0))) + 1)
            if len(known):
                at = np.minimum(np.searchsorted(known, stem), len(known) - 1)
                hit = known[at] == stem
                np.maximum.at(weight, owner[hit], shares[at[hit]])
            clean = np.bincount(text, np.log1p(-weight[word]), len(part)) + math.log1p(-rate / 10)
            yield pd.DataFrame({"doc_id": part["doc_id"].astype("Int64"), "held_out": part["held_out"], "score": -np.expm1(clean)})

    scored = texts.withColumn("held_out", ~F.coalesce(F.expr(learn), F.lit(True))).mapInPandas(
        run, "doc_id long, held_out boolean, score double"
    )
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
