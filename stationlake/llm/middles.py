"""Fill-in-the-middle training texts: a text's middle moved to its end, behind marks.

Cuts are made in UTF-8 bytes, but places in a text are counted in code points. An index that holds only
the characters of several bytes converts one into the other; texts in plain ASCII need no entry.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlake.llm.batches import NOT_SPACE, find_words, text_slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
FORMS = ("plain", "psm", "spm")
UNITS = ("tokens", "characters")


class WideCharacters:
    """Where the characters of several bytes are in some UTF-8 data, and how many bytes more than characters lie before each."""

    def __init__(self, data: np.ndarray):
        self.at = np.flatnonzero(data >= 0xC0)
        lead = data[self.at]
        self.excess = np.concatenate(([0], np.cumsum(1 + (lead >= 0xE0) + (lead >= 0xF0))))
        self.at_characters = self.at - self.excess[:-1]

    def characters(self, places: np.ndarray) -> np.ndarray:
        """Characters that lie before byte places; each place is the edge of a character."""
        return places - self.excess[np.searchsorted(self.at, places)]

    def bytes(self, places: np.ndarray) -> np.ndarray:
        """Bytes that lie before character places."""
        return places + self.excess[np.searchsorted(self.at_characters, places)]


def _draws(seed: int) -> list[Column]:
    """Four numbers below 2^32 from the SHA-256 of the seed and doc_id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")).cast("binary"), 256)
    return [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)]


def move_middles(docs: DataFrame, seed: int, moved_percent: int = 50, suffix_first_percent: int = 80, unit: str = "tokens") -> DataFrame:
    """Every document as a fill-in-the-middle text.

    `docs` needs doc_id and text; other columns are ignored. Two cuts, drawn from `seed` and doc_id, part a text into prefix, middle and
    suffix. They fall between tokens (a word with the white space before it, or white space at the end) or, with
    unit="characters", between any two code points. `moved_percent` of the texts are rearranged, of these `suffix_first_percent` as
    "spm" (suffix, prefix, middle), the others as "psm" (prefix, suffix, middle); each part follows its mark. Texts that are empty or
    hold a mark, and rows without a doc_id, stay "plain". A null text is empty.

    Returns doc_id, n (units in the text), form, prefix_chars and middle_chars (code points; null if plain) and output.
    """
    if unit not in UNITS:
        raise ValueError(f"unit is {unit!r}, not one of {UNITS}")
    first, second, moved, order = _draws(seed)
    form = F.when(moved % 100 >= moved_percent, 0).when(order % 100 < suffix_first_percent, 2).otherwise(1)
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", *(
        F.coalesce(value, F.lit(0)).alias(name) for name, value in
        (("first", first), ("second", second), ("form", F.when(moved.isNotNull(), form)))))
    marks = [mark.encode() for mark in (PREFIX, SUFFIX, MIDDLE)]

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, bounds in text_slices(batches):
            low, high = bounds[:-1], bounds[1:]
            wide = WideCharacters(data)
            words = find_words(data, bounds, NOT_SPACE)
            n_words = np.diff(words.first)
            if unit == "tokens":
                # white space after the last word, or a text of white space alone, is one more token
                last_end = np.where(n_words > 0, np.append(words.ends, 0)[words.first[1:] - 1], low)
                n = n_words + (last_end < high)
            else:
                n = wide.characters(high) - wide.characters(low)

            def place(cut: np.ndarray) -> np.ndarray:
                if unit == "characters":
                    return wide.bytes(wide.characters(low) + cut)
                inside = np.append(words.ends, 0)[np.minimum(words.first[:-1] + cut - 1, len(words.ends))]
                return np.where(cut == 0, low, np.where(cut > n_words, high, inside))

            drawn = [rows.column(name).to_numpy() % (n + 1) for name in ("first", "second")]
            start, end = place(np.minimum(*drawn)), place(np.maximum(*drawn))
            form = rows.column("form").to_numpy().copy()
            text, outputs = data.tobytes(), []
            for k, (a, b, c, d) in enumerate(zip(low.tolist(), start.tolist(), end.tolist(), high.tolist())):
                if a == d or any(text.find(mark, a, d) >= 0 for mark in marks):
                    form[k] = 0
                prefix, suffix = marks[0] + text[a:b], marks[1] + text[c:d]
                outputs.append(text[a:d] if form[k] == 0 else (prefix + suffix if form[k] == 1 else suffix + prefix) + marks[2] + text[b:c])
            plain = form == 0
            yield pa.RecordBatch.from_arrays([
                rows.column("doc_id"), pa.array(n, pa.int64()), pa.array(np.array(FORMS)[form], pa.string()),
                pa.array(wide.characters(start) - wide.characters(low), pa.int64(), mask=plain),
                pa.array(wide.characters(end) - wide.characters(start), pa.int64(), mask=plain),
                pa.array(outputs, pa.binary()).cast(pa.string()),
            ], ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    return source.mapInArrow(of_batches, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def restore_text(output: Column, form: Column) -> Column:
    """The text that an output was made from."""
    parts = F.split(output, "|".join((PREFIX, SUFFIX, MIDDLE)), -1)
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output))
