"""Byte-level BPE encoding and decoding of whole texts by tree reduction.

A text is halved until its parts are short, the parts are encoded, and neighbours are joined on
the way up. Joining re-encodes only a window around the seam. The window grows until both of its
edges lie where white space follows another character: no match of the split pattern
contains such a place, so it parts two matches whatever surrounds it, and the tokens outside the
window are those of the whole text. Decoding joins the bytes of halves in the same way.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Splits a text into the matches that are encoded one by one.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_50k.tiktoken"
LEAF_CHARS = 1 << 14
LEAF_TOKENS = 1 << 14
FIRST_WINDOW = 32
SEAM = re.compile(r"(?<=\S)[ \t\n\r]")
ROWS_BYTES = 4 << 20


def ranks_path(tokenizer_dir: str | None = None) -> str:
    """The rank file in `tokenizer_dir`, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE)


@lru_cache(maxsize=2)
def load_encoding(path: str) -> tiktoken.Encoding:
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


@lru_cache(maxsize=2)
def token_table(path: str) -> list[bytes]:
    """Bytes of each token, by id."""
    encoding = load_encoding(path)
    return [encoding.decode_single_token_bytes(i) for i in range(encoding.n_vocab)]


def _encode_leaf(text: str, encoding: tiktoken.Encoding) -> np.ndarray:
    return np.array(encoding.encode_ordinary(text), np.uint32)


def _last_seam(text: str, low: int, high: int) -> int:
    """Last seam strictly inside text[low:high], found in a growing window, else `low`."""
    window = FIRST_WINDOW
    while True:
        start = max(low, high - window)
        found = [m.start() for m in SEAM.finditer(text, start, high) if m.start() > low]
        if found:
            return found[-1]
        if start == low:
            return low
        window *= 2


def _first_seam(text: str, low: int, high: int) -> int:
    """First seam strictly inside text[low:high], else `high`."""
    found = SEAM.search(text, low + 1, high)
    return found.start() if found else high


def encode(text: str, encoding: tiktoken.Encoding, leaf: int = LEAF_CHARS) -> np.ndarray:
    """Token ids of a text, as encoding it in one piece gives them."""
    def reduce(low: int, high: int) -> np.ndarray:
        if high - low <= leaf:
            return _encode_leaf(text[low:high], encoding)
        middle = (low + high) // 2
        left, right = reduce(low, middle), reduce(middle, high)
        a, b = _last_seam(text, low, middle), _first_seam(text, middle, high)
        before = len(left) - len(_encode_leaf(text[a:middle], encoding))
        after = len(_encode_leaf(text[middle:b], encoding))
        return np.concatenate((left[:before], _encode_leaf(text[a:b], encoding), right[after:]))

    return reduce(0, len(text))


def decode(ids: np.ndarray, table: list[bytes], leaf: int = LEAF_TOKENS) -> bytes:
    """Bytes that token ids stand for."""
    if len(ids) <= leaf:
        return b"".join(map(table.__getitem__, ids.tolist()))
    middle = len(ids) // 2
    return decode(ids[:middle], table, leaf) + decode(ids[middle:], table, leaf)


def _in_parts(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """Batches cut so that each holds a few megabytes of the column, one row at least."""
    for batch in batches:
        rows = max(1, int(len(batch) * ROWS_BYTES / max(batch.column(column).nbytes, 1)))
        for k in range(0, len(batch), rows):
            yield batch.slice(k, rows)


def encode_documents(docs: DataFrame, path: str) -> DataFrame:
    """Token ids of every document.

    `docs` needs doc_id and text; other columns are ignored. Returns doc_id, n_tokens and ids, the
    ids as little-endian unsigned 32-bit integers. A null or empty text has no tokens.
    """
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(path)
        for batch in _in_parts(batches, "text"):
            ids = [encode(text.as_py() or "", encoding).astype("<u4") for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(map(len, ids), pa.int64()), pa.array((x.tobytes() for x in ids), pa.binary())],
                ["doc_id", "n_tokens", "ids"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        of_batches, "doc_id long, n_tokens long, ids binary")


def decode_documents(encoded: DataFrame, path: str) -> DataFrame:
    """The rows of `encoded` with a column `decoded`: the bytes that `ids` stand for.

    Null ids decode to no bytes. `encoded` must not have a column of that name yet.
    """
    schema = T.StructType([*encoded.schema.fields, T.StructField("decoded", T.BinaryType())])

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = token_table(path)
        for batch in _in_parts(batches, "ids"):
            texts = [decode(np.frombuffer(ids.as_py() or b"", "<u4"), table) for ids in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], [*batch.schema.names, "decoded"])

    return encoded.mapInArrow(of_batches, schema)
