"""Licence notices in documents, found through their rarest words.

Every notice is posted in an index under the words of its key phrase that are rarest in the corpus, with
their positions in the notice. A document's rarest licence words are looked up there, each posting gives the
place where the notice would begin, and where all postings of a notice agree, it counts if its key
phrase is there in full and most of the rest by weight.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.llm.batches import LOWER, find_words, hash_word, text_slices, word_hashes


class Notice(NamedTuple):
    """Wording of a licence notice, the phrase in it that must stand in full, and the label it earns."""

    label: str
    text: str
    key: str


#: Phrases that earn their label wherever their words stand side by side.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

NOTICES = (
    Notice("agpl", "gnu affero general public license", "affero general public license"),
    Notice("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2 0"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted "
                  "provided that the following conditions are met", "redistribution and use in source and binary forms"),
    Notice("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    Notice("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    Notice("cc0", "to the extent possible under law has waived all copyright and related or neighboring rights",
           "waived all copyright and related"),
    Notice("gpl-3.0", "licensed under the gnu general public license version 3", "general public license version 3"),
    Notice("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee "
                  "is hereby granted", "distribute this software for any purpose with or without fee"),
    Notice("lgpl", "gnu lesser general public license", "lesser general public license"),
    Notice("mit", "released under the mit license", "mit license"),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software",
           "permission is hereby granted free of charge"),
    Notice("mpl-2.0", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    Notice("unlicense", "this is free and unencumbered software released into the public domain",
           "free and unencumbered software"),
)

#: ASCII digits and letters, and every byte of other characters.
WORD_BYTES = np.zeros(256, dtype=bool)
WORD_BYTES[48:58] = WORD_BYTES[65:91] = WORD_BYTES[97:123] = WORD_BYTES[128:] = True

VOCABULARY = sorted({word for text in (*PHRASES, *(n.text for n in NOTICES)) for word in text.split()})
ANCHORS = 2
PLACES_AT_ONCE = 1 << 15
LEAST_SHARE = 0.5


@lru_cache(maxsize=1)
def _vocabulary_hashes() -> tuple[np.ndarray, np.ndarray]:
    """Hashes of VOCABULARY in ascending order, and the place of each in it."""
    hashes = np.array([hash_word(word) for word in VOCABULARY], np.uint64)
    order = np.argsort(hashes)
    return hashes[order], order


def _slice_words(data: np.ndarray, bounds: np.ndarray):
    """Words of a slice and, for each, its place in VOCABULARY, or -1."""
    data = LOWER[data]
    words = find_words(data, bounds, WORD_BYTES)
    hashes = word_hashes(data, words)
    known, order = _vocabulary_hashes()
    place = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    return words, np.where(known[place] == hashes, order[place], -1)


def word_weights(docs: DataFrame) -> dict[str, float]:
    """Inverse document frequency, over all documents, of every word that occurs in a notice."""
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, counts = 0, np.zeros(len(VOCABULARY), np.int64)
        for rows, data, bounds in text_slices(batches):
            words, ids = _slice_words(data, bounds)
            row = np.repeat(np.arange(len(rows)), np.diff(words.first))
            pairs = np.unique(row[ids >= 0] * len(VOCABULARY) + ids[ids >= 0])
            counts += np.bincount(pairs % len(VOCABULARY), minlength=len(VOCABULARY))
            total += len(rows)
        yield pa.RecordBatch.from_arrays([pa.array([*range(len(VOCABULARY)), -1]), pa.array([*counts.tolist(), total])], ["word", "docs"])

    counts = {row["word"]: row["n"] for row in docs.select("text").mapInArrow(of_batches, "word long, docs long")
              .groupBy("word").agg(F.sum("docs").alias("n")).collect()}
    total = counts.get(-1, 0)
    return {word: float(np.log((total + 1) / (counts.get(k, 0) + 1)) + 1) for k, word in enumerate(VOCABULARY)}


class PostingIndex(NamedTuple):
    """Phrases, then notices, as rows of word ids, and for each word the rows and places where it is posted.

    A template is posted under the ANCHORS rarest words of its key phrase. Postings are sorted by word; `first` holds
    each word's first one (with the total at the end).
    """

    words: np.ndarray
    weights: np.ndarray
    in_key: np.ndarray
    first: np.ndarray
    template: np.ndarray
    place: np.ndarray


def posting_index(weights: dict[str, float]) -> PostingIndex:
    """Index of PHRASES and NOTICES for given word weights."""
    templates = [(text.split(), text.split()) for text in PHRASES] + [(n.text.split(), n.key.split()) for n in NOTICES]
    shape = len(templates), max(len(words) for words, _ in templates)
    ids, weight, in_key, postings = np.full(shape, -1), np.zeros(shape), np.zeros(shape, bool), []
    for k, (words, key) in enumerate(templates):
        ids[k, :len(words)] = [VOCABULARY.index(word) for word in words]
        weight[k, :len(words)] = [weights[word] for word in words]
        begin = next(i for i in range(len(words)) if words[i:i + len(key)] == key)
        in_key[k, begin:begin + len(key)] = True
        rarest = sorted(range(begin, begin + len(key)), key=lambda i: (-weight[k, i], i))[:ANCHORS]
        postings += [(ids[k, i], k, i) for i in rarest]
    word, template, place = np.array(sorted(postings)).T
    return PostingIndex(ids, weight, in_key, np.searchsorted(word, np.arange(len(VOCABULARY) + 1)), template, place)


def _looked_up(ids: np.ndarray, first: np.ndarray, index: PostingIndex) -> tuple[np.ndarray, np.ndarray]:
    """Templates and word positions where one may begin: all its postings meet there.

    A file's words are looked up rarest first: only those under which a template is posted whose key phrase the file
    has all words of.
    """
    at = np.flatnonzero(ids >= 0)
    word, row = ids[at], np.searchsorted(first, at, "right") - 1
    held = np.zeros((len(first) - 1, len(VOCABULARY)), np.float32)
    held[row, word] = 1
    keys = np.zeros((len(VOCABULARY), len(index.words)), np.float32)
    for k, (words, in_key) in enumerate(zip(index.words, index.in_key)):
        keys[words[in_key], k] = 1
    possible = held @ keys == keys.sum(axis=0)
    posted = np.zeros((len(index.words), len(VOCABULARY)), np.float32)
    posted[index.template, np.repeat(np.arange(len(VOCABULARY)), np.diff(index.first))] = 1
    rare = (possible.astype(np.float32) @ posted > 0)[row, word]
    at, word, row = at[rare], word[rare], row[rare]
    count = index.first[word + 1] - index.first[word]
    posting = np.arange(count.sum()) + np.repeat(index.first[word] - np.cumsum(count) + count, count)
    wanted = possible[np.repeat(row, count), index.template[posting]]
    begins, template = (np.repeat(at, count) - index.place[posting])[wanted], index.template[posting][wanted]
    width = index.words.shape[1]
    met, times = np.unique(template * (len(ids) + width) + begins + width, return_counts=True)
    template, begins = met // (len(ids) + width), met % (len(ids) + width) - width
    whole = times == np.bincount(index.template)[template]
    return template[whole], begins[whole]


def find_templates(ids: np.ndarray, first: np.ndarray, index: PostingIndex,
                   least_share: float) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Template, first word, row and share of weight of every place where a key phrase stands in full and enough of the rest.

    `ids` are the places of a slice's words in VOCABULARY, or -1, and `first` is each row's first word. Places come in blocks.
    """
    templates, places = _looked_up(ids, first, index)
    for k in range(0, len(templates), PLACES_AT_ONCE):
        template, begins = templates[k:k + PLACES_AT_ONCE], places[k:k + PLACES_AT_ONCE]
        key_at = begins + index.in_key.argmax(axis=1)[template]
        row = np.searchsorted(first, np.maximum(key_at, 0), "right") - 1
        at = begins[:, None] + np.arange(index.words.shape[1])
        there = (at >= first[row][:, None]) & (at < first[row + 1][:, None])
        there &= ids[np.clip(at, 0, len(ids) - 1)] == index.words[template]
        there &= index.words[template] >= 0
        share = (there * index.weights[template]).sum(axis=1) / index.weights.sum(axis=1)[template]
        found = (there | ~index.in_key[template]).all(axis=1) & (share >= least_share)
        yield template[found], begins[found], row[found], share[found]


def scan_licenses(docs: DataFrame, weights: dict[str, float] | None = None, least_share: float = LEAST_SHARE) -> DataFrame:
    """Licence labels of every document.

    `docs` needs doc_id and text; other columns are ignored. `weights` come from `word_weights`, by
    default of these documents. Words are runs of ASCII letters and digits and of non-ASCII characters, with A-Z
    lower-cased. Returns doc_id, n_words, n_base (places of PHRASES), first_word and last_word (the
    smallest and largest word position, from 0, at which one begins, else null), base_labels
    (labels of PHRASES), labels (those of NOTICES too; both distinct, sorted, comma-joined, empty if there are none)
    and score, the largest share of a phrase's or notice's weight that was found (0 if none). A null text is empty.
    """
    index = posting_index(weights or word_weights(docs))
    labels = [*PHRASES.values(), *(notice.label for notice in NOTICES)]

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, bounds in text_slices(batches):
            words, ids = _slice_words(data, bounds)
            size = len(rows)
            n_base, score = np.zeros(size, np.int64), np.zeros(size)
            lowest, highest = np.full(size, np.iinfo(np.int64).max), np.full(size, -1)
            base = [set() for _ in range(size)]
            more = [set() for _ in range(size)]
            for template, begins, row, share in find_templates(ids, words.first, index, least_share):
                np.maximum.at(score, row, share)
                is_base = template < len(PHRASES)
                for k, t in np.unique(np.stack((row, template)), axis=1).T.tolist():
                    (base if t < len(PHRASES) else more)[k].add(labels[t])
                begins, row = begins[is_base], row[is_base]
                n_base += np.bincount(row, minlength=size)
                np.minimum.at(lowest, row, begins - words.first[row])
                np.maximum.at(highest, row, begins - words.first[row])
            none = n_base == 0
            yield pa.RecordBatch.from_arrays([
                rows.column("doc_id"), pa.array(np.diff(words.first).astype(np.int64)), pa.array(n_base),
                pa.array(lowest, mask=none), pa.array(highest, mask=none),
                pa.array([",".join(sorted(x)) for x in base]), pa.array([",".join(sorted(x | y)) for x, y in zip(base, more)]),
                pa.array(np.minimum(score, 1.0)),
            ], ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        of_batches, "doc_id long, n_words long, n_base long, first_word long, last_word long, "
                    "base_labels string, labels string, score double")
