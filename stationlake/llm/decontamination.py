"""Benchmark passages in documents, found by spaced-seed hashes and checked word by word.

A spaced seed hashes some word positions of a window and ignores the others, so that a replaced
word spoils only the seeds that use it. Seeds of the benchmark are joined with those of every
window of every document. Each hit lines the two texts up, and the passage counts if enough words
of a stretch around the hit are equal. Items no longer than a window have seeds of their own length, one for
each word that may differ. A character of three bytes or more in UTF-8 is a word by itself, which also
covers the scripts that put no spaces between words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.llm.batches import BASE, LETTER_BYTES, LOWER, find_words, mixed, text_slices, word_hashes

#: 1: the word counts for the hash; 0: any word may stand there.
MASKS = ("1101011", "1011101", "1110011")
SPAN = len(MASKS[0])
#: Words of the stretch that must agree, and the share of them that must be equal.
STRETCH_WORDS = 13
LEAST_EQUAL = 0.8
BLOCK_BYTES = 16 << 20
FILTER_BITS = 24
#: Pairs of equal seeds, and compared words, that are held at once.
PAIRS_AT_ONCE = 1 << 20


class Seeds(NamedTuple):
    """Seeds of one mask over the words of a block, in their order, and sorted with the places they begin at."""

    mask: str
    ordered: np.ndarray
    sorted: np.ndarray
    places: np.ndarray


class Passages(NamedTuple):
    """A block of benchmark items: their word hashes end to end, their seeds by mask, and which seeds may occur."""

    item_ids: np.ndarray
    first: np.ndarray
    words: np.ndarray
    seeds: list[Seeds]
    filter: np.ndarray


def masks_of_length(words: int) -> tuple[str, ...]:
    """Masks for items of so many words."""
    if words > SPAN:
        return MASKS
    if words - 1 < LEAST_EQUAL * words:
        return ("1" * words,)
    return tuple("1" * k + "0" + "1" * (words - k - 1) for k in range(words))


def seed_hashes(words: np.ndarray, mask: str) -> np.ndarray:
    """Hash of the window that begins at each word, over the positions that the mask keeps."""
    count = max(len(words) - len(mask) + 1, 0)
    out = np.full(count, int(mask, 2), np.uint64)
    for k, kept in enumerate(mask):
        if kept == "1":
            out = mixed(out * np.uint64(BASE) + words[k:k + count])
    return out


def _hashed_words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    data = LOWER[data]
    words = find_words(data, bounds, LETTER_BYTES, alone=data >= 0xE0)
    return word_hashes(data, words), words.first


def _prefix(seeds: np.ndarray) -> np.ndarray:
    return (seeds >> np.uint64(64 - FILTER_BITS)).astype(np.int64)


def _passages(items: list[tuple[int, str]], least_words: int) -> Passages:
    texts = [text.encode() for _, text in items]
    bounds = np.concatenate(([0], np.cumsum([len(t) for t in texts]))).astype(np.int64)
    words, first = _hashed_words(np.frombuffer(b"".join(texts), np.uint8), bounds)
    item, sizes = np.repeat(np.arange(len(items)), np.diff(first)), np.diff(first)
    present = np.zeros(1 << FILTER_BITS, bool)
    seeds = []
    for mask in dict.fromkeys(mask for size in np.unique(sizes[sizes >= least_words]) for mask in masks_of_length(int(size)) if size):
        found = seed_hashes(words, mask)
        last = np.arange(len(found)) + len(mask) - 1
        wanted = (item[:len(found)] == item[last]) & (sizes[item[:len(found)]] >= least_words)
        wanted &= (sizes[item[:len(found)]] > SPAN) if mask in MASKS else (sizes[item[:len(found)]] == len(mask))
        places = np.flatnonzero(wanted)
        order = np.argsort(found[places], kind="stable")
        seeds.append(Seeds(mask, found, found[places][order], places[order]))
        present[_prefix(found[places])] = True
    return Passages(np.array([i for i, _ in items], np.int64), first, words, seeds, np.packbits(present))


def benchmark_blocks(benchmark: DataFrame, block_bytes: int = BLOCK_BYTES, least_words: int = 1) -> Iterator[Passages]:
    """The benchmark in blocks of at most `block_bytes` of text each, or one item if it is longer."""
    block, size = [], 0
    for row in benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("long"), "text").toLocalIterator():
        if block and size + len(row[1].encode()) > block_bytes:
            yield _passages(block, least_words)
            block, size = [], 0
        block.append((row[0], row[1]))
        size += len(row[1].encode())
    if block:
        yield _passages(block, least_words)


def _alignments(passages: Passages, words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Different (row, item, shift) that line up equal seeds; word k of the items is then at k + shift.

    Of equal seeds that follow each other in both texts only the first is taken, so repeated words cost no more than their alignments.
    """
    row_of = np.repeat(np.arange(len(first) - 1), np.diff(first))
    lines = [np.empty((0, 3), np.int64)]
    for mask, ordered, known, places in passages.seeds:
        seeds = seed_hashes(words, mask)
        prefix = _prefix(seeds)
        maybe = np.flatnonzero(passages.filter[prefix >> 3] >> (7 - (prefix & 7)).astype(np.uint8) & 1)
        maybe = maybe[row_of[maybe] == row_of[maybe + len(mask) - 1]]
        low = np.searchsorted(known, seeds[maybe], "left")
        counts = np.searchsorted(known, seeds[maybe], "right") - low
        maybe, low, counts = maybe[counts > 0], low[counts > 0], counts[counts > 0]
        ends = np.cumsum(counts)
        start = 0
        while start < len(maybe):
            done = ends[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(ends, done + PAIRS_AT_ONCE, "right")))
            some = counts[start:end]
            at = np.repeat(maybe[start:end], some)
            place = places[np.repeat(low[start:end] - (ends[start:end] - some - done), some) + np.arange(len(at))]
            item = np.searchsorted(passages.first, place, "right") - 1
            follows = (at > first[row_of[at]]) & (place > passages.first[item]) & (seeds[at - 1] == ordered[place - 1])
            lines.append(np.stack((row_of[at], item, at - place), 1)[~follows])
            start = end
    return np.unique(np.concatenate(lines), axis=0)


def _overlaps(passages: Passages, words: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
    """Row, item, equal words of the whole overlap and its first word in the row, for each verified alignment."""
    lines = _alignments(passages, words, first)
    lines = lines[np.argsort(lines[:, 1], kind="stable")]
    start = 0
    while start < len(lines):
        item = lines[start, 1]
        begin, size = passages.first[item], passages.first[item + 1] - passages.first[item]
        end = min(int(np.searchsorted(lines[:, 1], item, "right")), start + max(1, PAIRS_AT_ONCE // int(size)))
        row, shift = lines[start:end, 0], lines[start:end, 2]
        start = end
        # the overlap, in words of the item
        low, high = np.maximum(0, first[row] - shift - begin), np.minimum(size, first[row + 1] - shift - begin)
        at = np.arange(size)
        inside = (at >= low[:, None]) & (at < high[:, None])
        equal = inside & (words[np.clip(begin + shift[:, None] + at, 0, len(words) - 1)] == passages.words[begin:begin + size])
        length = min(STRETCH_WORDS, int(size))
        sums = np.pad(np.cumsum(equal, axis=1), ((0, 0), (1, 0)))
        whole = (at[:size - length + 1] >= low[:, None]) & (at[:size - length + 1] + length <= high[:, None])
        enough = (whole & (sums[:, length:] - sums[:, :-length] >= LEAST_EQUAL * length)).any(axis=1)
        for k in np.flatnonzero(enough).tolist():
            yield int(row[k]), int(item), int(sums[k, -1]), int(begin + low[k] + shift[k] - first[row[k]])


def find_leaks(docs: DataFrame, benchmark: DataFrame, block_bytes: int = BLOCK_BYTES, least_words: int = 1) -> DataFrame:
    """Documents that hold passages of benchmark items.

    `docs` needs doc_id and text, `benchmark` item_id and text; other columns are ignored. An item
    is found in a document if, in one alignment, at least LEAST_EQUAL of some STRETCH_WORDS consecutive words
    are equal (of the whole item if it is shorter). Case of A-Z and punctuation do not matter. Items of
    fewer than `least_words` words are left out; null texts hold nothing. Returns one row per document and item: doc_id, item_id, equal_words (most in one
    alignment) and first_word (where that alignment begins in the document).

    All documents are read once for each block of the benchmark; a block is what is copied to
    every task.
    """
    schema = "doc_id long, item_id long, equal_words long, first_word long"
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = None
    for passages in benchmark_blocks(benchmark, block_bytes, least_words):
        shared = docs.sparkSession.sparkContext.broadcast(passages)

        def of_batches(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for rows, data, bounds in text_slices(batches):
                words, first = _hashed_words(data, bounds)
                best: dict[tuple[int, int], tuple[int, int]] = {}
                for row, item, equal, begin in _overlaps(shared.value, words, first) if len(words) else ():
                    best[row, item] = max(best.get((row, item), (0, 0)), (equal, -begin))
                row = pa.array([k for k, _ in best], pa.int64())
                yield pa.RecordBatch.from_arrays([
                    rows.column("doc_id").take(row), pa.array(shared.value.item_ids[[k for _, k in best]] if best else [], pa.int64()),
                    pa.array([x for x, _ in best.values()], pa.int64()), pa.array([-x for _, x in best.values()], pa.int64()),
                ], ["doc_id", "item_id", "equal_words", "first_word"])

        part = source.mapInArrow(of_batches, schema)
        found = part if found is None else found.unionByName(part)
    return docs.sparkSession.createDataFrame([], schema) if found is None else found


def drop_leaking(docs: DataFrame, benchmark: DataFrame, least_words: int = 5) -> DataFrame:
    """Documents without benchmark passages, with all their columns; rows without a doc_id stay.

    Items of fewer than `least_words` words condemn no document, since clean texts hold such phrases too.
    """
    leaking = find_leaks(docs, benchmark, least_words=least_words).select(F.col("doc_id").alias("leaking_id")).distinct()
    return docs.join(leaking, docs["doc_id"].cast("long") == leaking["leaking_id"], "left_anti")
