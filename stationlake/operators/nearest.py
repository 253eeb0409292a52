"""Exact k-nearest search between two point sets, without forming all pairs.

Points are embedded in a low-dimensional space where the search distance is Euclidean: (latitude, longitude)
for planar distance in degrees, the unit vector for great-circle distance (chord length is monotone in arc length).

A k-d tree over a bounded sample of the sites cuts the space into boxes, small where sites are dense, so that
no box holds many of them however they cluster. Of each box only its edges and its number of sites are known
everywhere. They are enough to tell, for a point, a distance within which k sites are sure to be found; the
point is then joined with the sites of just those boxes that come within it.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stationlake.functions.distance import great_circle_miles, planar_degrees, unit_vector

SPHERE = "sphere"
PLANAR = "planar"
#: Sites that the tree is made from, and its most levels (a box for each end, 4,096 at most).
SAMPLE_SITES, LEVELS = 1 << 16, 12
#: Distances between points and boxes that are held at once.
DISTANCES_AT_ONCE = 1 << 20
#: Margin that keeps floating-point noise from leaving out a box.
EPSILON = 1e-9


def _embedding(metric: str, lat: Column, lon: Column) -> list[Column]:
    if metric == SPHERE:
        return unit_vector(lat, lon)
    return [lat.cast("double"), lon.cast("double")]


def _distance(metric: str, plat, plon, slat, slon) -> Column:
    if metric == SPHERE:
        return great_circle_miles(plat, plon, slat, slon)
    return planar_degrees(plat, plon, slat, slon)


class Tree(NamedTuple):
    """Inner nodes of a complete binary tree, the root first: the axis that each one cuts, and where."""

    levels: int
    axis: np.ndarray
    cut: np.ndarray

    def boxes(self, vectors: np.ndarray) -> np.ndarray:
        """The box of each vector."""
        node = np.zeros(len(vectors), np.int64)
        for _ in range(self.levels):
            node = 2 * node + 1 + (vectors[np.arange(len(vectors)), self.axis[node]] >= self.cut[node])
        return node


class Boxes(NamedTuple):
    """Boxes that hold sites: their numbers, edges and numbers of sites."""

    number: np.ndarray
    low: np.ndarray
    high: np.ndarray
    sites: np.ndarray


def _tree(sample: np.ndarray, levels: int) -> Tree:
    """Cut each box at the median of its widest axis, or just above if half of the sites are at its lower end."""
    axis, cut = np.zeros(2 ** levels - 1, np.int64), np.zeros(2 ** levels - 1)
    held = [sample]
    for node in range(len(axis)):
        inside = held[node]
        if len(inside):
            axis[node] = np.argmax(np.ptp(inside, axis=0))
            places = inside[:, axis[node]]
            cut[node] = np.median(places)
            if cut[node] == places.min() < places.max():
                cut[node] = places[places > cut[node]].min()
        upper = inside[:, axis[node]] >= cut[node]
        held += [inside[~upper], inside[upper]]
        held[node] = sample[:0]
    return Tree(levels, axis, cut)


def _near_boxes(vectors: np.ndarray, boxes: Boxes, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a vector and a box that together hold the k nearest sites of every vector."""
    below, above = boxes.low - vectors[:, None], vectors[:, None] - boxes.high
    least = np.sqrt((np.maximum(np.maximum(below, above), 0) ** 2).sum(axis=2))
    most = np.sqrt((np.maximum(-below, -above) ** 2).sum(axis=2))
    if k < most.shape[1]:
        some = np.argpartition(most, k - 1, axis=1)[:, :k]
    else:
        some = np.broadcast_to(np.arange(most.shape[1]), most.shape)
    some = np.take_along_axis(some, np.argsort(np.take_along_axis(most, some, 1), axis=1), 1)
    enough = np.cumsum(boxes.sites[some], axis=1) >= k
    last = np.take_along_axis(most, np.take_along_axis(some, enough.argmax(axis=1)[:, None], 1), 1)
    within = np.where(enough.any(axis=1)[:, None], last * (1 + EPSILON) + EPSILON, np.inf)
    return np.nonzero(least <= within)


def _vectors(batch: pa.RecordBatch, names: list[str]) -> np.ndarray:
    return np.stack([batch.column(name).to_numpy(zero_copy_only=False) for name in names], axis=1)


def k_nearest(points: DataFrame, sites: DataFrame, k: int, *, point_key: list[str],
              metric: str = PLANAR, tie_break: list[str] | None = None, with_ties: bool = False) -> DataFrame:
    """For each point, its k nearest sites, or all if there are fewer.

    points: `point_key` columns plus `p_lat`, `p_lon` (non-null).
    sites: any columns plus `s_lat`, `s_lon` (non-null); column names must not clash.
    Sites are ordered by distance, then `tie_break`. With `with_ties`, every site tied
    with the k-th on (distance, tie_break) is kept as well.
    Returns point_key, site columns, `distance` and `rank` (1 for the nearest).
    """
    names = [f"v{i}" for i in range(3 if metric == SPHERE else 2)]
    pts = points.select(*point_key, "p_lat", "p_lon", *(v.alias(n) for n, v in zip(names, _embedding(metric, F.col("p_lat"), F.col("p_lon")))))
    sts = sites.select("*", *(v.alias(n) for n, v in zip(names, _embedding(metric, F.col("s_lat"), F.col("s_lon")))))
    n_sites = sts.count()
    sample = sts.select(*names).sample(min(1.0, SAMPLE_SITES / max(n_sites, 1)), seed=1).toPandas().to_numpy(float)
    tree = _tree(sample, min(LEVELS, max(0, int(np.log2(max(n_sites, 1) / k)))))

    def in_boxes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(tree.boxes(_vectors(batch, names)))], [*batch.schema.names, "box"])

    box = T.StructField("box", T.LongType())
    boxed = sts.mapInArrow(in_boxes, T.StructType([*sts.schema.fields, box]))
    known = boxed.groupBy("box").agg(*(F.min(n) for n in names), *(F.max(n) for n in names), F.count(F.lit(1))).toPandas().to_numpy(float)
    d = len(names)
    boxes = Boxes(known[:, 0].astype(np.int64), known[:, 1:d + 1], known[:, d + 1:2 * d + 1], known[:, -1].astype(np.int64))
    at_once = max(1, DISTANCES_AT_ONCE // max(len(known), 1))

    def to_boxes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch) if len(boxes.number) else 0, at_once):
                part = batch.slice(start, at_once)
                row, place = _near_boxes(_vectors(part, names), boxes, k)
                yield pa.RecordBatch.from_arrays([*part.take(pa.array(row)).columns, pa.array(boxes.number[place])], [*batch.schema.names, "box"])

    probes = pts.mapInArrow(to_boxes, T.StructType([*pts.schema.fields, box])).drop(*names)
    distance = _distance(metric, F.col("p_lat"), F.col("p_lon"), F.col("s_lat"), F.col("s_lon"))
    pairs = probes.join(boxed.drop(*names), "box").select(*point_key, *sites.columns, distance.alias("distance"))
    order = Window.partitionBy(*point_key).orderBy("distance", *(tie_break or []))
    return pairs.withColumn("rank", (F.rank() if with_ties else F.row_number()).over(order)).where(F.col("rank") <= k)
