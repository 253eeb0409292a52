"""Token counts of the parts of a document, from one encoding of the whole document.

Tokens depend on what surrounds them, so parts are not encoded one by one. The whole text is
encoded once, the tokens' byte lengths give their spans, and the spans are matched with those of
the parts. A token that crosses a border counts for one part only, by an explicit rule.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.llm.batches import text_slices
from stationlake.llm.byte_bpe import encode, load_encoding, token_table

#: What a token that crosses a border counts for: the part with its first byte, the part with its
#: last byte, or the part with most of its bytes (the earlier of equals).
RULES = ("first", "last", "most")


@lru_cache(maxsize=2)
def _token_lengths(path: str) -> np.ndarray:
    return np.array([len(token) for token in token_table(path)], np.int64)


def attribute(token_ends: np.ndarray, part_ends: np.ndarray, rule: str) -> np.ndarray:
    """Number of tokens of each part.

    Tokens and parts each cover the same bytes without gaps and are given by their ends.
    """
    token_starts = np.concatenate(([0], token_ends[:-1])) if len(token_ends) else token_ends
    part_of_first = np.searchsorted(part_ends, token_starts, "right")
    if rule == "first":
        part = part_of_first
    else:
        part = part_of_last = np.searchsorted(part_ends, token_ends - 1, "right")
        if rule == "most":
            part = part_of_first.copy()
            for k in np.flatnonzero(part_of_first != part_of_last):
                inner = np.arange(part_of_first[k], part_of_last[k] + 1)
                held = np.diff(np.concatenate(([token_starts[k]], part_ends[inner[:-1]], [token_ends[k]])))
                part[k] = inner[np.argmax(held)]
    return np.bincount(part, minlength=len(part_ends))


def line_token_counts(docs: DataFrame, path: str, rule: str = "most") -> DataFrame:
    """Tokens of every line of every document.

    `docs` needs doc_id and text; other columns are ignored. A line holds the line break that ends it.
    Returns doc_id, line (from 0), start and end (code points in the text) and n_tokens; the
    counts of a document add up to the tokens of its whole text. An empty or null text returns one empty line.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {', '.join(RULES)}")

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, lengths = load_encoding(path), _token_lengths(path)
        for rows, data, bounds in text_slices(batches):
            ids, lines, starts, ends, counts = [], [], [], [], []
            for k, doc_id in enumerate(rows.column("doc_id").to_pylist()):
                text = data[bounds[k]:bounds[k + 1]]
                tokens = encode(text.tobytes().decode(), encoding)
                part_ends = np.flatnonzero(text == 10) + 1
                if not len(part_ends) or part_ends[-1] != len(text):
                    part_ends = np.append(part_ends, len(text))
                chars = np.concatenate(([0], np.cumsum((text & 0xC0) != 0x80)))[np.concatenate(([0], part_ends))]
                ids.append(np.full(len(part_ends), -1 if doc_id is None else doc_id))
                lines.append(np.arange(len(part_ends)))
                starts.append(chars[:-1])
                ends.append(chars[1:])
                counts.append(attribute(np.cumsum(lengths[tokens]), part_ends, rule))
            missing = np.repeat(rows.column("doc_id").is_null().to_numpy(zero_copy_only=False), [len(x) for x in ids])
            columns = [pa.array(np.concatenate(ids).astype(np.int64), mask=missing)]
            columns += [pa.array(np.concatenate(x).astype(np.int64)) for x in (lines, starts, ends, counts)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "line", "start", "end", "n_tokens"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        of_batches, "doc_id long, line long, start long, end long, n_tokens long")
