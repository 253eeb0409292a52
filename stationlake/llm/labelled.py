"""What the two text classifiers share: bounded samples of labelled rows, and calibration."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.session import cut_lineage


class Calibration(NamedTuple):
    """Logistic curve over standardized features."""

    center: list[float]
    scale: list[float]
    weights: list[float]

    def probability(self, features: np.ndarray) -> np.ndarray:
        x = (features - np.array(self.center)) / np.array(self.scale)
        return 1 / (1 + np.exp(-np.clip(self.weights[0] + x @ np.array(self.weights[1:]), -30, 30)))


def calibrate(features: np.ndarray, labels: np.ndarray, ridge: float = 1e-3, rounds: int = 30) -> Calibration:
    """Fit a logistic curve by Newton steps. With one label only, or no rows, it gives about that label's share."""
    center = features.mean(0) if len(labels) else np.zeros(features.shape[1])
    scale = features.std(0) + 1e-9 if len(labels) else np.ones(features.shape[1])
    x = np.hstack([np.ones((len(labels), 1)), (features - center) / scale])
    penalty = np.full(x.shape[1], ridge * len(labels) + 1e-3)
    penalty[0] = 1e-3
    weights = np.zeros(x.shape[1])
    for _ in range(rounds if len(labels) else 0):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - labels) + penalty * weights
        weights -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty), slope)
    return Calibration(center.tolist(), scale.tolist(), weights.tolist())


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows_per_class: int, calibration_rows: int) -> DataFrame:
    """Texts of a bounded sample of labelled documents, stored so that they are read once.

    Documents fall into two halves by a hash of doc_id. One half gives up to `rows_per_class` rows of
    each label (0 and 1) to learn from, the other up to `calibration_rows` rows as they come. Which rows
    are taken depends on that hash alone. Returns text, label and learn (boolean).
    """
    known = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long").alias("sample_id"), F.col(label).cast("int").alias("label"),
        F.xxhash64(F.col("doc_id").cast("long"), F.lit(label)).alias("place"))
    learn = F.pmod("place", F.lit(2)) == 0
    chosen = known.where(~learn).orderBy("place").limit(calibration_rows)
    for value in (0, 1):
        chosen = chosen.unionByName(known.where(learn & (F.col("label") == value)).orderBy("place").limit(rows_per_class))
    chosen = F.broadcast(chosen)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return cut_lineage(texts.join(chosen, F.col("doc_id") == F.col("sample_id"))
                       .select("text", "label", learn.alias("learn"), "place"))
