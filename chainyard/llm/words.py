"""Vectorised word scanning over many texts at once, for use inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd

#: Maps A-Z to a-z and leaves every other byte.
LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
#: Bytes of text that one step of a task holds; a longer text is a step of its own.
STEP_BYTES = 4 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
_FNV_START, _FNV_PRIME = np.uint64(0xCBF29CE484222325), np.uint64(0x100000001B3)


def steps(batches: Iterable[pd.DataFrame], column: str = "text", size: int = STEP_BYTES) -> Iterator[pd.DataFrame]:
    """The rows of ``batches`` in slices of about ``size`` bytes of text, order kept."""
    for frame in batches:
        if len(frame):
            slices = frame[column].str.len().cumsum() // size
            for _, part in frame.groupby(slices.to_numpy(), sort=True):
                yield part.reset_index(drop=True)


def mixed(h: np.ndarray) -> np.ndarray:
    """64-bit hashes with every input bit spread over all bits (the splitmix64 finaliser)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class Scan:
    """The lower-cased words of some texts: where they start and end, and whose they are.

    A word is a run of bytes other than space and the control characters tab
    to carriage return. ``first[i]`` to ``first[i + 1]`` are the words of
    text ``i``. ``table`` says what becomes of each byte first.
    """

    def __init__(self, texts: Iterable[str], table: bytes = LOWER):
        data = [t.encode("utf-8", "replace").translate(table) for t in texts]
        self.bytes = np.frombuffer(b"\n".join(data) + b"\n", np.uint8)
        edge = np.diff(~_SPACE[self.bytes], prepend=False).nonzero()[0]
        self.start, self.end = edge[::2], edge[1::2]
        begins = np.cumsum([0, *(len(d) + 1 for d in data)])
        self.first = np.searchsorted(self.start, begins)
        self.text = np.repeat(np.arange(len(data)), np.diff(self.first))

    def word(self, i: int) -> str:
        return self.bytes[self.start[i] : self.end[i]].tobytes().decode("utf-8", "replace")

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word (FNV-1a over its bytes, then mixed)."""
        h = np.full(len(self.start), _FNV_START)
        for live, part in self.prefixes(np.arange(len(h))):
            h[live] = part
        return mixed(h)

    def prefixes(self, words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each length in bytes from 1 on, which of ``words`` are as long, and their starts' hashes."""
        h, length, k = np.full(len(words), _FNV_START), (self.end - self.start)[words], 0
        live = np.arange(len(words))
        while len(live):
            h = (h ^ self.bytes[self.start[words[live]] + k]) * _FNV_PRIME
            yield live, h
            k += 1
            longer = length[live] > k
            live, h = live[longer], h[longer]


def shingles(scan: Scan, hashes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``width`` words, and the text of each.

    A text of fewer words has one shingle, its whole word sequence; a text
    without words has none.
    """
    counts = np.diff(scan.first)
    position = np.arange(len(hashes)) - scan.first[scan.text]
    own = np.minimum(width, counts)[scan.text]
    begins = position + own <= counts[scan.text]
    at = begins.nonzero()[0]
    h = np.zeros(len(at), np.uint64)
    for k in range(width):
        more = own[at] > k
        h[more] = mixed(h[more] * _FNV_PRIME + hashes[at[more] + k])
    return h, scan.text[at]
