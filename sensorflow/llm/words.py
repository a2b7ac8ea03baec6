"""Words and word n-grams of many texts at once, as 64-bit hashes in numpy arrays.

A word is a maximal run of characters other than space and the controls 0x09 to 0x0D.  All of these
are single bytes in UTF-8, so a whole Arrow batch of texts is cut into words on its bytes, without a
Python loop.  Texts are handled in blocks of a few megabytes, so memory does not follow the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 2 << 20
_SPACES = np.zeros(256, bool)
_SPACES[[0x20, *range(0x09, 0x0E)]] = True
# With punctuation apart: 0 space, 1 letters, digits and all non-ASCII, 2 other ASCII characters.
_KINDS = np.where(_SPACES, 0, np.array([1 + (i < 128 and not chr(i).isalnum()) for i in range(256)])).astype(np.uint8)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_BYTE_VALUES = np.random.default_rng(20260302).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
# An odd base has an inverse modulo 2**64, so a word's hash can be taken from running sums.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_GRAM_BASE = 0xD6E8FEB86659FD93


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits (the splitmix64 finaliser)."""
    x = values.copy()
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@dataclass
class Words:
    """Words of the texts ``first`` to ``first + n_texts - 1`` of a batch."""

    first: int
    bounds: np.ndarray   # text i's words are hashes[bounds[i]:bounds[i + 1]]
    hashes: np.ndarray   # uint64 per word
    starts: np.ndarray   # byte positions in data
    ends: np.ndarray
    data: np.ndarray     # UTF-8 bytes of the block, as given (not lower-cased)

    @property
    def n_texts(self) -> int:
        return len(self.bounds) - 1

    def text_of(self) -> np.ndarray:
        """The text number, within this block, of each word."""
        return np.repeat(np.arange(self.n_texts), np.diff(self.bounds))

    def grams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all ``n``-word sequences within one text, and the position of their first word."""
        total = len(self.hashes) - n + 1
        if total <= 0:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        out = np.zeros(total, np.uint64)
        for power, k in zip(_powers(_GRAM_BASE, n), range(n)):
            out += self.hashes[k:k + total] * power
        last = np.repeat(self.bounds[1:], np.diff(self.bounds))[:total]
        at = np.flatnonzero(np.arange(total) + n <= last)
        return mix(out[at]), at


def text_blocks(texts: pa.Array, lower: bool = False, punctuation: bool = False,
                block_bytes: int = BLOCK_BYTES) -> Iterator[Words]:
    """Cut a string array (null: no words) into words, a block of texts at a time.

    ``lower`` hashes A-Z as a-z; ``punctuation`` makes each run of ASCII punctuation a word of its own.
    A text longer than a block gets a block of its own.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + block_bytes, "right")) - 1)
        yield _words(at, data[offsets[at]:offsets[end]], offsets[at:end + 1] - offsets[at], lower, punctuation)
        at = end


_CACHE: dict[str, np.ndarray] = {}


def _table(name: str, base: int, n: int) -> np.ndarray:
    if len(_CACHE.get(name, ())) < n:
        _CACHE[name] = _powers(base, max(n, BLOCK_BYTES + 1))
    return _CACHE[name]


def _words(first: int, data: np.ndarray, offsets: np.ndarray, lower: bool, punctuation: bool) -> Words:
    n = len(data)
    kinds = np.zeros(n + 2, np.uint8)
    kinds[1:-1] = _KINDS[data] if punctuation else ~_SPACES[data]
    edge = kinds[1:] != kinds[:-1]
    edge[offsets] = True
    starts = np.flatnonzero(edge & (kinds[1:] > 0))
    ends = np.flatnonzero(edge & (kinds[:-1] > 0))
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[_LOWER[data] if lower else data] * _table("powers", _BASE, n + 1)[:n], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * _table("inverses", _INVERSE, n + 1)[starts])
    return Words(first, np.searchsorted(starts, offsets), hashes, starts, ends, data)
