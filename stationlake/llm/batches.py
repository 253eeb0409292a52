"""Words of whole Arrow batches, found and hashed on the text buffers with numpy.

Texts stay in their UTF-8 buffers: a slice holds the bytes of consecutive rows and the
bounds of each row, so that no Python object is made for a word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)


def mixed(x: np.ndarray) -> np.ndarray:
    """64-bit numbers scrambled one to one, so that near values fall far apart."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE)) | np.uint64(1)
#: A-Z become a-z; every other byte stays.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False

#: ASCII letters and digits, and every byte of other characters.
LETTER_BYTES = np.zeros(256, dtype=bool)
LETTER_BYTES[48:58] = LETTER_BYTES[65:91] = LETTER_BYTES[97:123] = LETTER_BYTES[128:] = True


class TextSlice(NamedTuple):
    """Consecutive rows of a batch: the rows, their bytes, and where each row's bytes begin and end."""

    rows: pa.RecordBatch
    data: np.ndarray
    bounds: np.ndarray


class Words(NamedTuple):
    """Words of a slice: byte spans, and the index of the first word of each row (with the total at the end)."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text",
                slice_bytes: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Rows in slices of about `slice_bytes` of text, at least one row each; a null text is empty."""
    for batch in batches:
        text = pc.fill_null(batch.column(batch.schema.get_field_index(column)), "").cast(pa.large_string())
        if not len(text):
            continue
        _, offsets, data = text.buffers()
        offsets = np.frombuffer(offsets, np.int64)[text.offset:text.offset + len(text) + 1]
        data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
        row = 0
        while row < len(text):
            end = int(np.searchsorted(offsets, offsets[row] + slice_bytes, "right")) - 1
            end = min(max(end, row + 1), len(text))
            yield TextSlice(batch.slice(row, end - row), data[offsets[row]:offsets[end]],
                            offsets[row:end + 1] - offsets[row])
            row = end


def in_parts(batches: Iterable[pa.RecordBatch], column: str, part_bytes: int = 4 * SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Batches cut so that each holds a few megabytes of the column, one row at least."""
    for batch in batches:
        rows = max(1, int(len(batch) * part_bytes / max(batch.column(column).nbytes, 1)))
        for k in range(0, len(batch), rows):
            yield batch.slice(k, rows)


def find_words(data: np.ndarray, bounds: np.ndarray, word_bytes: np.ndarray, alone: np.ndarray | None = None) -> Words:
    """Longest runs of bytes marked in `word_bytes`; a row's end also ends a word.

    `alone` marks the first bytes of characters that are words by themselves.
    """
    if not len(data):
        none = np.empty(0, np.int64)
        return Words(none, none, np.zeros(len(bounds), np.int64))
    inside = word_bytes[data]
    breaks = bounds[(bounds > 0) & (bounds < len(data))]
    begins, closes = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    begins[breaks] = inside[breaks]
    closes[breaks - 1] = inside[breaks - 1]
    if alone is not None and alone.any():
        first = np.flatnonzero(alone)
        after = first + np.where(data[first] >= 0xF0, 4, 3)
        edges = np.concatenate((first, after[after < len(data)]))
        begins[edges] = inside[edges]
        edges = edges[edges > 0]
        closes[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(begins)
    return Words(starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, bounds))


@lru_cache(maxsize=2)
def _powers(base: int, size: int) -> np.ndarray:
    powers = np.full(size, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def word_hashes(data: np.ndarray, words: Words, block: int = SLICE_BYTES) -> np.ndarray:
    """A 64-bit hash of each word, from prefix sums of a polynomial over the bytes."""
    out = np.empty(len(words.starts), np.uint64)
    i = 0
    while i < len(out):
        j = max(i + 1, int(np.searchsorted(words.ends, words.starts[i] + block, "right")))
        low, high = words.starts[i], words.ends[j - 1]
        size = 1 << max(int(high - low), SLICE_BYTES).bit_length()
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(BYTE_VALUES[data[low:high]] * _powers(BASE, size)[:high - low], out=sums[1:])
        a, b = words.starts[i:j] - low, words.ends[i:j] - low
        out[i:j] = mixed((sums[b] - sums[a]) * _powers(BASE_INVERSE, size)[a])
        i = j
    return out


def hash_word(word: str) -> int:
    """The hash that `word_hashes` gives to one word."""
    data = np.frombuffer(word.encode(), np.uint8)
    ends = np.array([len(data)], np.int64)
    return int(word_hashes(data, Words(np.zeros(1, np.int64), ends, np.array([0, 1])))[0])


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash for each run of `length` consecutive words, in order; rows are not told apart."""
    count = max(len(hashes) - length + 1, 0)
    out = np.zeros(count, np.uint64)
    for k in range(length):
        out = mixed(out * np.uint64(BASE) + hashes[k:k + count])
    return out
