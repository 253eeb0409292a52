"""MinHash fingerprints of documents, and near duplicates found through them.

Word shingles are hashed, each of several universal hash functions permutes the hashes, and the
least value under each function makes up the signature. Two signatures agree in a lane with a
probability equal to the Jaccard similarity of the shingle sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stationlake.llm.batches import LOWER, NOT_SPACE, find_words, mixed, run_hashes, text_slices, word_hashes

SHINGLE_WORDS = 5
LANES = 64
#: A band is four lanes. Texts alike to 0.8 share one of 16 bands in all but 2 of 10,000 cases.
BANDS = LANES // 4
MULTIPLIERS = mixed(np.arange(1, LANES + 1, dtype=np.uint64)) | np.uint64(1)
ADDENDS = mixed(np.arange(1001, LANES + 1001, dtype=np.uint64))


def shingle_hashes(data: np.ndarray, bounds: np.ndarray, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the word shingles of each row, and the bounds of each row's hashes.

    A row of fewer words than a shingle has one shingle of all its words; one without words has none.
    """
    data = LOWER[data]
    words = find_words(data, bounds, NOT_SPACE)
    hashes = word_hashes(data, words)
    sizes = np.diff(words.first)
    counts = np.where(sizes >= shingle_words, sizes - shingle_words + 1, np.minimum(sizes, 1))
    first = np.concatenate(([0], np.cumsum(counts)))
    at = np.arange(first[-1]) - np.repeat(first[:-1] - words.first[:-1], counts)
    short = np.repeat(sizes < shingle_words, counts)
    out = np.empty(first[-1], np.uint64)
    out[~short] = run_hashes(hashes, shingle_words)[at[~short]]
    for k, row in zip(np.flatnonzero(short), np.flatnonzero((sizes > 0) & (sizes < shingle_words))):
        out[k] = run_hashes(hashes[words.first[row]:words.first[row + 1]], int(sizes[row]))[0]
    return out, first


def signatures(data: np.ndarray, bounds: np.ndarray, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """MinHash signature of each row: LANES numbers of 16 bits. A row without words has the highest numbers."""
    shingles, first = shingle_hashes(data, bounds, shingle_words)
    out = np.full((len(bounds) - 1, LANES), 0xFFFF, np.uint16)
    filled = np.flatnonzero(np.diff(first))
    if len(filled):
        for lane in range(LANES):
            permuted = shingles * MULTIPLIERS[lane] + ADDENDS[lane]
            least = np.minimum.reduceat(permuted, first[filled])
            out[filled, lane] = mixed(least) >> np.uint64(48)
    return out


def add_fingerprints(frame: DataFrame, columns: dict[str, str], alike: dict[str, tuple[str, str]] | None = None,
                     shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """`frame` with the fingerprints of its text columns in place of the texts.

    `columns` maps each text column to the name of its fingerprint, a string of hexadecimal digits,
    four for each lane. `alike` maps the name of a further column to two text columns: it holds the share of lanes
    in which their fingerprints agree, an estimate of the Jaccard similarity from 0 to 1. All other
    columns stay. Equal texts have equal fingerprints; a null text is empty.
    """
    alike = alike or {}
    kept = [name for name in frame.columns if name not in columns]
    schema = T.StructType([*(frame.schema[name] for name in kept), *(T.StructField(name, T.StringType()) for name in columns.values()),
                           *(T.StructField(name, T.DoubleType()) for name in alike)])

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = {name: np.concatenate([signatures(data, bounds, shingle_words) for _, data, bounds in text_slices([batch], name)]
                                          or [np.empty((0, LANES), np.uint16)]) for name in columns}
            out = [batch.column(name) for name in kept]
            out += [pa.array([row.tobytes().hex() for row in found[name].astype(">u2")], pa.string()) for name in columns]
            out += [pa.array((found[a] == found[b]).mean(axis=1), pa.float64()) for a, b in alike.values()]
            yield pa.RecordBatch.from_arrays(out, schema.names)

    return frame.mapInArrow(of_batches, schema)


def band_keys(data: np.ndarray, bounds: np.ndarray, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """One key for each band of each row's signature, and the bounds of each row's keys; none for a row without words."""
    found = signatures(data, bounds, shingle_words)
    filled = (found != 0xFFFF).any(axis=1)
    keys = mixed(found[filled].view(np.uint64) + ADDENDS[:BANDS])
    return keys.ravel(), np.concatenate(([0], np.cumsum(filled * BANDS)))


def different_shingles(data: np.ndarray, bounds: np.ndarray, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each row's different shingles, and their bounds."""
    hashes, first = shingle_hashes(data, bounds, shingle_words)
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(first))
    order = np.lexsort((hashes, row))
    hashes, row = hashes[order], row[order]
    new = np.ones(len(row), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])
    return hashes[new], np.concatenate(([0], np.cumsum(np.bincount(row[new], minlength=len(bounds) - 1))))


def _numbers_of_texts(docs: DataFrame, names: tuple[str, str], numbers: Callable, shingle_words: int) -> DataFrame:
    """The id of each text and the list of numbers that a function finds in it, under the given names."""
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, bounds in text_slices(batches):
            values, first = numbers(data, bounds, shingle_words)
            lists = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(values.view(np.int64)))
            yield pa.RecordBatch.from_arrays([rows.column(0), lists], list(names))

    return docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long"), "text").mapInArrow(
        of_batches, f"{names[0]} long, {names[1]} array<long>")


def find_similar(queries: DataFrame, docs: DataFrame, least: float = 0.8, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """For each text of `queries`, the texts of `docs` that are nearly the same.

    Both need doc_id and text; other columns are ignored. Texts that share a band of their signatures are candidates;
    the Jaccard similarity of their shingle sets is then computed exactly. Returns query_id, doc_id and similarity, from
    `least` to 1, once for each pair; a text is not its own match. Rows without doc_id and texts without words match nothing.
    If a doc_id repeats, its most similar text counts.

    The work grows with the matches of the queries, so `queries` should be a chosen set, not a whole corpus.
    """
    asked = _numbers_of_texts(queries, ("query_id", "keys"), band_keys, shingle_words).select("query_id", F.explode("keys").alias("key"))
    held = _numbers_of_texts(docs, ("doc_id", "keys"), band_keys, shingle_words).select("doc_id", F.explode("keys").alias("key"))
    pairs = asked.join(held, "key").where("query_id != doc_id").select("query_id", "doc_id").distinct()
    verified = (pairs.join(_numbers_of_texts(docs, ("doc_id", "shingles"), different_shingles, shingle_words), "doc_id")
                .join(_numbers_of_texts(queries, ("query_id", "asked"), different_shingles, shingle_words), "query_id")
                .withColumn("shared", F.size(F.array_intersect("asked", "shingles"))))
    similarity = F.col("shared") / (F.size("asked") + F.size("shingles") - F.col("shared"))
    return verified.groupBy("query_id", "doc_id").agg(F.max(similarity).alias("similarity")).where(F.col("similarity") >= least)
