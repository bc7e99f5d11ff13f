"""Words of whole texts as 64-bit hashes, computed on Arrow buffers.

Separators are ASCII bytes, which never occur inside a multi-byte UTF-8
character, so words are found on the raw bytes.  A word's hash is a polynomial
in its bytes: with prefix sums over a block, every word costs one subtraction
and one multiplication, and no Python string is made.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Space and the ASCII control characters from tab to carriage return.
WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
#: Every ASCII character that is neither a digit nor a lower-case letter (after lower-casing).
NOT_ALPHANUMERIC = bytes([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])

BLOCK_BYTES = 1 << 20
SLICE_BYTES = 8 << 20
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20240607).integers(1, 1 << 63, 256, dtype=np.uint64)


@dataclass
class Words:
    """Hashes of all words of a slice of documents; document ``d`` owns words ``first[d]`` to ``first[d + 1]``.

    ``starts`` and ``ends`` are byte positions in ``data``.
    """

    hashes: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray

    def left(self) -> np.ndarray:
        """For each word, the number of words from it to the end of its document."""
        counts = np.diff(self.first)
        return np.repeat(self.first[1:], counts) - np.arange(len(self.hashes))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash for every ``size`` consecutive word hashes (document borders are not looked at)."""
    count = max(len(hashes) - size + 1, 0)
    total = np.zeros(count, dtype=np.uint64)
    for i in range(size):
        total = total * np.uint64(_BASE) + hashes[i:i + count]
    return mix(total + np.uint64(size))


def shingles_at(hashes: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """The hashes that ``shingles`` gives, only for the shingles beginning at ``starts``."""
    total = np.zeros(len(starts), dtype=np.uint64)
    for i in range(size):
        total = total * np.uint64(_BASE) + hashes[starts + i]
    return mix(total + np.uint64(size))


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


class WordSplitter:
    """Splits texts at ``separators`` and hashes the words, with A-Z lower-cased if ``lower``."""

    def __init__(self, separators: bytes = WHITE_SPACE, lower: bool = False):
        fold = np.arange(256)
        if lower:
            fold[ord("A"):ord("Z") + 1] += 32
        in_word = np.ones(256, dtype=bool)
        in_word[list(separators)] = False
        self.in_word = in_word[fold]
        self.values = _BYTE_VALUES[fold]
        self.powers = _powers(_BASE, BLOCK_BYTES)
        self.inverse = _powers(_INVERSE, BLOCK_BYTES)

    def beginnings(self, words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Which words have more than ``size`` bytes, and the hashes of their first ``size`` bytes."""
        longer = np.flatnonzero(words.ends - words.starts > size)
        return longer, self._hashes(words.data, words.starts[longer], words.starts[longer] + size)

    def __call__(self, texts: pa.Array) -> Words:
        """Words of every text of a string array; null counts as empty."""
        data, offsets = text_bytes(texts)
        inside = np.zeros(len(data) + 1, dtype=bool)
        inside[:-1] = self.in_word[data]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        begins[offsets] |= inside[offsets]
        starts = np.flatnonzero(begins)
        stops = inside[:-1] & ~inside[1:]
        borders = offsets[offsets > 0] - 1
        stops[borders] |= inside[borders]
        ends = np.flatnonzero(stops) + 1
        return Words(self._hashes(data, starts, ends), np.searchsorted(starts, offsets), starts, ends, data)

    def _hashes(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        hashes = np.empty(len(starts), dtype=np.uint64)
        at = 0
        while at < len(starts):
            upto = max(int(np.searchsorted(ends, starts[at] + BLOCK_BYTES, "right")), at + 1)
            hashes[at:upto] = self._hash(data, starts[at:upto], ends[at:upto])
            at = upto
        return hashes

    def _hash(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        low, high = int(starts[0]), int(ends[-1])
        powers, inverse = self.powers, self.inverse
        if high - low > len(powers):  # a single very long word
            powers, inverse = _powers(_BASE, high - low), _powers(_INVERSE, high - low)
        sums = np.zeros(high - low + 1, dtype=np.uint64)
        np.cumsum(self.values[data[low:high]] * powers[:high - low], out=sums[1:])
        return mix((sums[ends - low] - sums[starts - low]) * inverse[starts - low] + (ends - starts).astype(np.uint64))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array and where each text starts (with the end of the last)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    wide = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    if not len(texts):
        return np.zeros(0, dtype=np.uint8), np.zeros(1, dtype=np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=wide)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, dtype=np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``limit`` bytes of text (or one longer text)."""
    for batch in batches:
        _, offsets = text_bytes(batch.column(column))
        at = 0
        while at < batch.num_rows:
            upto = max(int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1, at + 1)
            yield batch.slice(at, upto - at)
            at = upto
