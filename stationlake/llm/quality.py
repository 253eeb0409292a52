"""Text quality by compression: does a text compress better with good or with bad text in mind?

Two zstandard dictionaries are built, one from well-rated and one from badly rated text. A text is
compressed with each, the difference of the two sizes is divided by their sum, and a logistic
curve turns it into a probability. The share of the text that compression leaves goes in too: the
difference means less the more a text repeats itself.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlake.llm.labelled import Calibration, calibrate, labelled_sample

DICTIONARY_BYTES = 112_640
LEVEL = 3
#: Bounds of what is learned from: rows of each label, characters of each (by default), and rows for the calibration.
ROWS_PER_CLASS = 2_500
PIECE_CHARS = 2_000
CALIBRATION_ROWS = 8_000


class QualityModel(NamedTuple):
    good: bytes
    bad: bytes
    calibration: Calibration | None


def _dictionary(pieces: list[bytes]) -> bytes:
    """Dictionary from sample texts: trained, or the texts themselves if they are too few to train on."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, pieces).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b"".join(pieces)[-DICTIONARY_BYTES:]


def _compressors(model: QualityModel) -> list[zstandard.ZstdCompressor]:
    out = []
    for content in (model.good, model.bad):
        dictionary = zstandard.ZstdCompressionDict(content)
        dictionary.precompute_compress(level=LEVEL)
        out.append(zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=False, write_content_size=False, write_dict_id=False))
    return out


def _features(texts: Iterable[str | None], compressors: list[zstandard.ZstdCompressor]) -> np.ndarray:
    rows = []
    for text in texts:
        data = (text or "").encode()
        good, bad = (len(c.compress(data)) for c in compressors)
        difference, left = (bad - good) / (bad + good), min(good, bad) / max(len(data), 1)
        rows.append((difference, left, difference * difference, left * left, difference * left))
    return np.array(rows, float).reshape(-1, 5)


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", piece_chars: int | None = PIECE_CHARS) -> QualityModel:
    """Learn from the labelled rows of `labels` (doc_id and a column of 0 or 1) and their texts in `docs`.

    The sample is bounded by ROWS_PER_CLASS and CALIBRATION_ROWS. The dictionaries learn from `piece_chars` consecutive characters
    of each text, begun anywhere in it, or from whole texts if that is None. If texts of one label are missing, every
    text later scores the share of good rows, or 1 without any rows.
    """
    sample = labelled_sample(docs, labels, label, ROWS_PER_CLASS, CALIBRATION_ROWS)
    piece = F.col("text")
    if piece_chars:
        begin = F.pmod(F.col("place"), F.greatest(F.length("text") - piece_chars, F.lit(1))).cast("int") + 1
        piece = F.substring("text", begin, F.lit(piece_chars))
    pieces = sample.where("learn and text != ''").select("label", piece.alias("piece"), "place")
    texts = {0: [], 1: []}
    for row in sorted(pieces.collect(), key=lambda row: row["place"]):
        texts[row["label"]].append(row["piece"].encode())
    if not texts[0] or not texts[1]:
        return QualityModel(b"", b"" if texts[0] and not texts[1] else b"good", None)
    model = QualityModel(_dictionary(texts[1]), _dictionary(texts[0]), None)

    def of_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        compressors = _compressors(model)
        for batch in batches:
            yield pd.DataFrame({"features": list(_features(batch["text"], compressors)), "label": batch["label"]})

    rows = sample.where("not learn").select("text", "label").mapInPandas(of_batches, "features array<double>, label int").collect()
    if len({row["label"] for row in rows}) < 2:
        features = np.vstack([_features([piece.decode() for piece in texts[k]], _compressors(model)) for k in (0, 1)])
        return model._replace(calibration=calibrate(features, np.repeat([0, 1], [len(texts[0]), len(texts[1])])))
    return model._replace(calibration=calibrate(np.array([row["features"] for row in rows]), np.array([row["label"] for row in rows])))


def quality_score(text: Column, model: QualityModel) -> Column:
    """Probability, 0 to 1, that a text is good. A null text counts as an empty one."""
    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compressors = _compressors(model) if model.calibration else []
        for texts in batches:
            if model.calibration:
                yield pa.array(model.calibration.probability(_features((text.as_py() for text in texts), compressors)))
            else:
                yield pa.array(np.full(len(texts), float(bool(model.bad))))

    return score(text)
