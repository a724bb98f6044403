"""Words and word hashes of many texts at once, as numpy arrays over their UTF-8 bytes.

Words are runs of bytes other than space and 0x09-0x0D, with A-Z lower-cased.
A NULL text counts as empty. Texts are taken in slices of bounded size, so a
task's memory follows the slice and the longest single text, not the partition.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 4 << 20

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: ASCII characters other than letters and digits; bytes of other characters count as letters.
NOT_LETTERS = np.array([x < 128 and not chr(x).isalnum() for x in range(256)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_CODES = np.random.default_rng(20_240_229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def of(base: int) -> np.ndarray:
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        return np.cumprod(steps, dtype=np.uint64)

    return of(_BASE), of(_BASE_INVERSE)


@dataclass
class Texts:
    """Texts as one byte array; text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


@dataclass
class Words:
    """Word ``j`` is ``data[start[j]:end[j]]``; the words of text ``i`` are ``first[i]`` to ``first[i + 1]``."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @cached_property
    def sums(self) -> np.ndarray:
        """Sums of the bytes' codes up to each place; only hashes need them."""
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(_CODES[self.data] * _powers(_room(len(self.data) + 1))[0][: len(self.data)], out=sums[1:])
        return sums

    def hashes(self, length: int | None = None) -> np.ndarray:
        """64-bit hash of each word, or of its first ``length`` bytes."""
        end = self.end if length is None else np.minimum(self.end, self.start + length)
        inverse = _powers(_room(len(self.data) + 1))[1]
        return mix((self.sums[end] - self.sums[self.start]) * inverse[self.start])


def _room(size: int) -> int:
    """Next power of two, so that slices of similar size share the tables of powers."""
    return 1 << max(16, int(size - 1).bit_length())


def flatten(column: pa.Array) -> Texts:
    """Bytes and offsets of a string column; NULL becomes an empty text."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return Texts(data[offsets[0] : offsets[-1]], offsets - offsets[0])


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Cut record batches into slices of about ``limit`` text bytes, one text at least."""
    for batch in batches:
        texts = flatten(batch.column(column))
        at = 0
        while at < len(texts):
            to = int(np.searchsorted(texts.offsets, texts.offsets[at] + limit, "right")) - 1
            to = min(max(to, at + 1), len(texts))
            low, high = texts.offsets[at], texts.offsets[to]
            yield batch.slice(at, to - at), Texts(texts.data[low:high], texts.offsets[at : to + 1] - low)
            at = to


def find_words(texts: Texts, breaks: np.ndarray = SPACE) -> Words:
    """Locate all words of the texts: runs of bytes that are not ``breaks``; none crosses into the next text."""
    data = LOWER[texts.data]
    solid = ~breaks[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[texts.offsets] = True
    before = np.concatenate([[False], solid[:-1]]) if len(solid) else solid
    after = np.concatenate([solid[1:], [False]]) if len(solid) else solid
    start = np.flatnonzero(solid & (edge[:-1] | ~before))
    end = np.flatnonzero(solid & (edge[1:] | ~after)) + 1
    return Words(data, start, end, np.searchsorted(start, texts.offsets))


_PLACES = mix(np.arange(1, 65, dtype=np.uint64)) | np.uint64(1)


def shingles(words: Words, size: int) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its ``size``-word shingles.

    A text of fewer words gives its whole word sequence as one shingle; a text
    without words gives none.
    """
    hashed = words.hashes()
    count = len(hashed) - size + 1
    if count > 0:
        whole = np.zeros(count, np.uint64)
        for j in range(size):
            whole += hashed[j : j + count] * _PLACES[j]
        whole = mix(whole)
    for low, high in zip(words.first[:-1], words.first[1:], strict=True):
        if high - low >= size:
            yield np.unique(whole[low : high - size + 1])
        elif high > low:
            yield mix((hashed[low:high] * _PLACES[: high - low]).sum(keepdims=True) + np.uint64(high - low))
        else:
            yield np.zeros(0, np.uint64)
