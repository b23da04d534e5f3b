"""SentencePiece encoding and decoding with the tokenizers library as its engine."""

from __future__ import annotations

import functools
import re
import struct
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from tokenizers import Tokenizer, models, normalizers

from chainyard.llm.tables import whole_texts

#: What a model file writes for a space.
SPACE = "▁"
#: Words whose ids a task remembers, texts that it splits into words at once, and
#: new words that it encodes at once.
REMEMBERED, AT_ONCE, LEARNED_AT_ONCE = 200_000, 500, 1000

# Appended to a model file: no space marker before the first word.
_NO_PREFIX = b"\x1a\x02\x18\x00"

_NORMAL, _UNKNOWN, _BYTE = 1, 2, 6
_UNIGRAM, _BPE = 1, 2


def _message(data: bytes) -> dict[int, list]:
    """The fields of a protobuf message by number: integers, floats or bytes, as they come."""
    at, fields = 0, {}

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        number, kind = divmod(varint(), 8)
        if kind == 0:
            value = varint()
        elif kind == 5:
            value, at = struct.unpack_from("<f", data, at)[0], at + 4
        else:
            size = varint() if kind == 2 else 8
            value, at = data[at : at + size], at + size
        fields.setdefault(number, []).append(value)
    return fields


class Codec:
    """A SentencePiece model rebuilt from its file, for many texts at once.

    Supports unigram and BPE models, precompiled character maps, the space
    marker before the first word, and bytes for characters without a piece.
    Every distinct word is also encoded by the original library; as no piece
    goes on past a space, equal words make equal texts.
    """

    def __init__(self, model: bytes):
        fields = _message(model)
        pieces = [_message(p) for p in fields[1]]
        trainer, rules = _message(fields[2][0]), _message(fields.get(3, [b""])[0])
        self.names = [p[1][0].decode() for p in pieces]
        self.kinds = np.array([p.get(3, [_NORMAL])[0] for p in pieces])
        scores = [p.get(2, [0.0])[0] for p in pieces]
        self.prefix, squeeze = rules.get(3, [1])[0], rules.get(4, [1])[0]
        if not rules.get(5, [1])[0] or trainer.get(24, [0])[0] or squeeze:
            raise ValueError("models that squeeze spaces, leave them unmarked or mark word ends aren't supported")
        if any(SPACE in n.lstrip(SPACE) for n in self.names):
            raise ValueError("a piece goes on past a space, so words can't be encoded one by one")
        ids, unknown = {n: i for i, n in enumerate(self.names)}, int(np.flatnonzero(self.kinds == _UNKNOWN)[0])
        by_bytes = bool(trainer.get(35, [0])[0])
        if trainer.get(3, [_UNIGRAM])[0] == _BPE:
            normal = {n: s for n, s, k in zip(self.names, scores, self.kinds) if k == _NORMAL}
            halves = [
                (-s, ids[n[:k]], ids[n[k:]], n[:k], n[k:])
                for n, s in normal.items()
                for k in range(1, len(n))
                if n[:k] in normal and n[k:] in normal
            ]
            core = models.BPE(
                ids, [h[3:] for h in sorted(halves)], unk_token=self.names[unknown], fuse_unk=True, byte_fallback=by_bytes
            )
        else:
            core = models.Unigram(list(zip(self.names, scores)), unk_id=unknown, byte_fallback=by_bytes)
        self.engine = Tokenizer(core)
        mapped = [normalizers.Precompiled(rules[2][0])] if rules.get(2, [b""])[0] else []
        self.engine.normalizer = normalizers.Sequence([*mapped, normalizers.Replace(" ", SPACE)])
        self.original = sentencepiece.SentencePieceProcessor(model_proto=model + _NO_PREFIX)
        self.known: dict[str, bytes] = {}
        byte = lambda i: bytes([int(self.names[i][3:5], 16)])
        written = {_NORMAL: lambda i: self.names[i].replace(SPACE, " ").encode(), _BYTE: byte}
        self.bytes = [written.get(k, lambda i: b"")(i) for i, k in enumerate(self.kinds)]
        self.bytes[unknown] = " ⁇ ".encode()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text. Every distinct word is encoded once, on all threads allowed."""
        words = [re.findall(" *[^ ]+| +", " " + t if self.prefix and t else t) for t in texts]
        if len(self.known) > REMEMBERED:
            self.known = {}
        new = list(set().union(*words).difference(self.known))
        for at in range(0, len(new), LEARNED_AT_ONCE):
            self._learn(new[at : at + LEARNED_AT_ONCE])
        return [np.frombuffer(b"".join(map(self.known.__getitem__, ws)), np.int32) for ws in words]

    def _learn(self, words: list[str]) -> None:
        ids = [e.ids for e in self.engine.encode_batch_fast(words, add_special_tokens=False)]
        expected = self.original.encode(words, num_threads=1)
        if ids != expected:
            word = next(w for w, i, e in zip(words, ids, expected) if i != e)
            raise ValueError(f"the word {word!r} has other ids in the original library")
        self.known.update(zip(words, [array("i", i).tobytes() for i in ids]))

    def decode(self, ids: np.ndarray) -> str:
        """The text of some ids; control pieces have none, bytes join to characters."""
        text = b"".join([self.bytes[i] for i in ids]).decode("utf-8", "replace")
        return text.removeprefix(" ") if self.prefix else text


@functools.lru_cache(maxsize=2)
def codec(model: bytes) -> Codec:
    return Codec(model)


def encoded_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """Every document's SentencePiece ids, and whether they decode to the same text.

    Returns ``doc_id``, ``n_tokens``, ``ids`` and ``round_trip``, one row for
    each input row; null text is empty and has no ids. A text that the
    model's character map changes doesn't decode to itself. A word with other
    ids in the original library stops the job, in whichever text it stands.
    """
    with open(model_file, "rb") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(shared.value)
        for b in batches:
            for at in range(0, b.num_rows, AT_ONCE):
                part = b.slice(at, AT_ONCE)
                texts = part.column("text").to_pylist()
                ids = own.encode(texts)
                same = [own.decode(i.tolist()) == t for i, t in zip(ids, texts)]
                sizes = np.array([len(i) for i in ids], np.int32)
                ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(sizes), lists, pa.array(same)],
                    ["doc_id", "n_tokens", "ids", "round_trip"],
                )

    return whole_texts(docs).mapInArrow(run, "doc_id long, n_tokens int, ids array<int>, round_trip boolean")
