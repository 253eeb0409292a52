"""Toxicity of texts, seen through spelling tricks.

Insults are disguised with digits and signs for letters, with gaps between letters and with drawn-out
letters. Such spots are read as a noisy copy of ordinary spelling: each sign offers
the letters it may stand for, and the likeliest path through them under a character model of the
whole corpus restores the word. The restored text is scored by the words in it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlake.llm.batches import LOWER, find_words, text_slices, word_hashes
from stationlake.llm.labelled import Calibration, calibrate, labelled_sample
from stationlake.session import cut_lineage

#: Letters that a digit or sign may stand for.
DISGUISES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t",
}
#: Log-probabilities of writing a letter in disguise, and of digits or signs around a word that stand for
#: themselves: as emphasis ('!' at the end, or any sign repeated) and otherwise.
DISGUISE_COST = -2.0
EMPHASIS_COST = -1.0
PLAIN_COST = -6.0
#: Log-probabilities that a gap between single letters parts two words: one as narrow as any there, and a wider one.
PARTING_COST = -8.0
WIDE_PARTING_COST = -3.0
#: Character classes of the model: 0 for what is no letter, a-z, U+00DF-U+00FF, and 59 for other letters.
CLASSES = 60

#: Bounds of what is learned from: rows of each label, and rows for the calibration.
ROWS_PER_CLASS = 3_000
CALIBRATION_ROWS = 8_000
#: A word weighs as much as its log-odds are at least, this many standard errors below the estimate (and at least LEAST_ODDS).
CAUTION = 1.0
LEAST_ODDS = 2.0

WORD_BYTES = np.zeros(256, dtype=bool)
WORD_BYTES[65:91] = WORD_BYTES[97:123] = WORD_BYTES[128:] = True
SIGNS = np.zeros(256, dtype=bool)
SIGNS[[ord(c) for c in DISGUISES]] = True
#: First bytes that only letters and digits have; other bytes above 127 may belong to punctuation.
SURE_LETTERS = np.zeros(256, dtype=bool)
SURE_LETTERS[48:58] = SURE_LETTERS[65:91] = SURE_LETTERS[97:123] = SURE_LETTERS[0xC4:0xCA] = SURE_LETTERS[0xD0:0xD2] = True
#: One letter or digit with the signs around it, or signs alone.
_SINGLE = r"(?:[^\W_][@$!|+]*|[@$!|+]+(?:[^\W_][@$!|+]*)?)"
#: Three or more singles with gaps between them, or a run of letters, digits and signs.
SPOT = re.compile(rf"(?<![^\W_])(?:{_SINGLE}[ .\-_*]+){{2,}}{_SINGLE}(?![^\W_]|[@$!|+])|(?:[^\W_]|[@$!|+])+")
TRICK = re.compile(r"[\d@$!|+]|([^\W\d_])\1\1|[ .\-_*]")
GAP = re.compile(r"[ .\-_*]+")
LETTER = re.compile(r"[^\W\d_]")


class ToxicityModel(NamedTuple):
    spelling: np.ndarray
    words: np.ndarray
    odds: np.ndarray
    calibration: Calibration


def _class(char: str) -> int:
    code = ord(char)
    if 97 <= code <= 122:
        return code - 96
    if 0xDF <= code <= 0xFF and code != 0xF7:
        return code - 0xDF + 27 - (code > 0xF7)
    return 59 if char.isalpha() else 0


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    return np.array([_class(chr(code)) for code in range(1 << 16)], np.int32)


def count_spellings(docs: DataFrame) -> np.ndarray:
    """Counts, over all documents, of every run of three character classes."""
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(CLASSES ** 3, np.int64)
        for _, data, _ in text_slices(batches):
            codes = np.frombuffer(data.tobytes().decode().lower().encode("utf-32-le"), np.uint32)
            x = np.concatenate(([0, 0], _classes()[np.minimum(codes, 0xFFFF)], [0]))
            counts += np.bincount((x[:-2] * CLASSES + x[1:-1]) * CLASSES + x[2:], minlength=CLASSES ** 3)
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[found])], ["run", "n"])

    out = np.zeros(CLASSES ** 3)
    for row in docs.select("text").mapInArrow(of_batches, "run long, n long").groupBy("run").agg(F.sum("n").alias("n")).collect():
        out[row["run"]] = row["n"]
    return out.reshape(CLASSES, CLASSES, CLASSES)


def spelling_model(counts: np.ndarray) -> np.ndarray:
    """Log-probability of a character class after two others, smoothed with shorter runs."""
    single = counts.sum((0, 1)) + 1
    single /= single.sum()
    pairs = counts.sum(0) + 5 * single
    pairs /= pairs.sum(-1, keepdims=True)
    runs = counts + 5 * pairs
    return np.log(runs / runs.sum(-1, keepdims=True))


def restore_word(word: str, spelling: np.ndarray) -> str:
    """Likeliest plain spelling of a disguised word. Digits and signs around it that stand for no letter stay."""
    word = word.lower()
    ending = len(word.rstrip("".join(DISGUISES)))
    narrowest = min(map(len, GAP.findall(word)), default=0)
    options = []  # for each part of the word: its possible spellings (one that is no letter parts words) and their costs
    for run in re.finditer(rf"{GAP.pattern}|(.)\1*", word, re.S):
        char, length = run[1], run.end() - run.start()
        if char is None:
            options.append([("", 0.0), (" ", PARTING_COST if length == narrowest else WIDE_PARTING_COST)])
            continue
        letters = DISGUISES.get(char, char if char.isalpha() else "")
        cost = DISGUISE_COST if char in DISGUISES else 0.0
        if length < 3:
            choices = [("".join(x), cost * length) for x in product(letters, repeat=length)]
        else:
            choices = [(letter * times, cost) for letter in letters for times in (1, 2)]
        if not letters:
            choices = [(run[0], 0.0)]
        elif run.start() >= ending:
            choices.append((run[0], EMPHASIS_COST if char == "!" or length > 2 else PLAIN_COST * length))
        elif char in DISGUISES and length > 1 and run.start() == 0:
            choices.append((run[0], EMPHASIS_COST))
        options.append(choices)
    paths = {(0, 0): (0.0, ())}
    for choices in [*options, [(" ", 0.0)]]:
        reached: dict[tuple[int, int], tuple[float, tuple]] = {}
        for (a, b), (score, path) in paths.items():
            for written, cost in choices:
                x, y, total = a, b, score + cost
                for c in map(_class, written):
                    if c:
                        total += spelling[x, y, c]
                        x, y = y, c
                    elif y:
                        total += spelling[x, y, 0]
                        x = y = 0
                if (x, y) not in reached or total > reached[x, y][0]:
                    reached[x, y] = total, (path, written)
        paths = reached
    path, _ = max(paths.values(), key=lambda scored: scored[0])[1]
    parts = []
    while path:
        path, written = path
        parts.append(written)
    return "".join(reversed(parts))


def restorer(spelling: np.ndarray):
    """Function that restores every disguised word of a text."""
    restored = lru_cache(maxsize=1 << 15)(lambda word: restore_word(word, spelling))

    def of_spot(spot: re.Match) -> str:
        word = spot[0]
        return restored(word) if TRICK.search(word) and LETTER.search(word) else word

    return lambda text: SPOT.sub(of_spot, text)


def _suspects(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Rows that may hold disguised words: a cheap test on bytes that misses none."""
    if len(data) < 3:
        return np.arange(len(bounds) - 1)
    data = LOWER[data]
    letter, sign = WORD_BYTES[data], SIGNS[data]
    spots = np.zeros(len(data), bool)
    spots[1:] = (sign[:-1] & letter[1:]) | (letter[:-1] & sign[1:])
    spots[2:] |= (data[2:] == data[1:-1]) & (data[1:-1] == data[:-2]) & letter[2:]
    wide = data >= 128
    spots[3:] |= wide[3:] & (data[3:] == data[1:-2]) & (data[2:-1] == data[:-3]) & wide[2:-1]
    runs = find_words(data, bounds, WORD_BYTES | SIGNS)
    sums = np.concatenate(([0], np.cumsum(SURE_LETTERS[data])))
    single = sums[runs.ends] - sums[runs.starts] < 2
    spots[runs.starts[2:][single[2:] & single[1:-1] & single[:-2]]] = True
    return np.unique(np.searchsorted(bounds, np.flatnonzero(spots), "right") - 1)


def plain_texts(texts: pa.Array, restore) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Lower-cased texts with disguised words restored, as bytes and row bounds of a slice at a time."""
    for rows, data, bounds in text_slices([pa.RecordBatch.from_arrays([texts], ["text"])]):
        suspects = _suspects(data, bounds).tolist()
        values = pc.utf8_lower(pc.fill_null(rows.column(0), "")).to_pylist()
        for k in suspects:
            values[k] = restore(values[k])
        plain = [value.encode() for value in values]
        yield np.frombuffer(b"".join(plain), np.uint8), np.concatenate(([0], np.cumsum([len(x) for x in plain])))


def _words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and row of each word."""
    words = find_words(data, bounds, WORD_BYTES)
    return word_hashes(data, words), np.repeat(np.arange(len(bounds) - 1), np.diff(words.first))


def _odds_features(texts: pa.Array, restore, words: np.ndarray, odds: np.ndarray) -> np.ndarray:
    """For each text, the log of one plus the summed odds of the different lexicon words in it."""
    out = [np.empty(0)]
    for data, bounds in plain_texts(texts, restore):
        hashes, row = _words(data, bounds)
        total = np.zeros(len(bounds) - 1)
        if len(words):
            place = np.minimum(np.searchsorted(words, hashes), len(words) - 1)
            hits = np.flatnonzero(words[place] == hashes)
            pairs = np.unique(row[hits] * len(words) + place[hits])
            total += np.bincount(pairs // len(words), odds[pairs % len(words)], len(total))
        out.append(np.log1p(total))
    return np.concatenate(out)[:, None]


def fit_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic") -> ToxicityModel:
    """Learn from the labelled rows of `labels` (doc_id and a column of 0 or 1) and their texts in `docs`.

    The character model counts all documents; the words are learned from a sample bounded by
    ROWS_PER_CLASS and CALIBRATION_ROWS. A word counts by the different words before it, not by how often it
    occurs, so that many copies of one text do not make its words look toxic. Without toxic
    rows, every text later scores near zero.
    """
    spelling = spelling_model(count_spellings(docs))
    sample = labelled_sample(docs, labels, label, ROWS_PER_CLASS, CALIBRATION_ROWS)

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restore = restorer(spelling)
        for batch in batches:
            labels = batch.column("label").to_numpy()
            done = 0
            for data, bounds in plain_texts(batch.column("text"), restore):
                words, row = _words(data, bounds)
                before = np.zeros_like(words)
                before[1:] = words[:-1]
                yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(before.view(np.int64)), pa.array(labels[done + row])],
                                                 ["word", "before", "label"])
                done += len(bounds) - 1

    seen = sample.where("learn").select("text", "label").mapInArrow(contexts, "word long, before long, label int").distinct()
    counts = cut_lineage(seen.groupBy("word").agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean")))
    toxic, clean = (x or 0 for x in counts.agg(F.sum("toxic"), F.sum("clean")).first())
    seen_toxic, seen_clean = F.col("toxic") + 0.5, F.col("clean") + 0.5
    odds = F.log(seen_toxic / seen_clean * F.lit((clean + 1) / (toxic + 1))) - CAUTION * F.sqrt(1 / seen_toxic + 1 / seen_clean)
    lexicon = counts.select("word", odds.alias("odds")).where(F.col("odds") >= LEAST_ODDS).collect()
    by_hash = sorted((row["word"] % (1 << 64), row["odds"]) for row in lexicon)
    words, weights = np.array([h for h, _ in by_hash], np.uint64), np.array([w for _, w in by_hash], float)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restore = restorer(spelling)
        for batch in batches:
            values = _odds_features(batch.column("text"), restore, words, weights)[:, 0]
            yield pa.RecordBatch.from_arrays([pa.array(values), batch.column("label")], ["feature", "label"])

    rows = sample.where("not learn").select("text", "label").mapInArrow(features, "feature double, label int").collect()
    return ToxicityModel(spelling, words, weights, calibrate(np.array([[row["feature"]] for row in rows]).reshape(-1, 1),
                                                             np.array([row["label"] for row in rows])))


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Probability, 0 to 1, that a text is toxic. A null text counts as an empty one."""
    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        restore = restorer(model.spelling)
        for texts in batches:
            yield pa.array(model.calibration.probability(_odds_features(texts, restore, model.words, model.odds)))

    return score(text)
