"""City-level temperatures from nearby stations.

The central operator keeps, for every place and date, the k readings of that date
from the nearest reporting stations. Each place first gets its nearest station positions,
whatever their dates (an exact k-nearest search). Readings are then grouped by date, and a
place looks down its list for those that report that day. Only where the list ends before k
readings are found are distances to all of the day's readings measured.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationlake.operators.nearest import PLANAR, SPHERE, k_nearest
from stationlake.session import cut_lineage

PLACE_KEY = ["city", "latitude", "longitude"]
PLACES_AT_ONCE = 20_000
PAIRS_AT_ONCE = 1 << 20
NEAREST_SCHEMA = ("city string, latitude float, longitude float, date date, rank int, station_id string, "
                  "distance double, value float")


def nearest_city(stations: DataFrame, city_rows: DataFrame, swap_axes: bool = False) -> DataFrame:
    """`stations` (with a unique `line_no`) plus `city`: the nearest city by great-circle distance.

    Equal distances go to the smallest name; a station with a null coordinate, or no
    cities at all, gets null. With `swap_axes` every point's latitude is read as its
    longitude and the other way round, as the original service did.
    """
    lat, lon = ("longitude", "latitude") if swap_axes else ("latitude", "longitude")
    pts = stations.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        "line_no", F.col(lat).alias("p_lat"), F.col(lon).alias("p_lon"))
    sites = city_rows.select("city", F.col(lat).alias("s_lat"), F.col(lon).alias("s_lon")).distinct()
    best = k_nearest(pts, sites, 1, point_key=["line_no"], metric=SPHERE, tie_break=["city"])
    return stations.join(best.select("line_no", "city"), "line_no", "left")


class PlaceBlock(NamedTuple):
    """Places with their nearest positions, nearest first; `near` is filled up with -1.

    `tied` is, for each of them, the first one at the same distance.
    """

    pid: np.ndarray
    latitude: np.ndarray
    longitude: np.ndarray
    near: np.ndarray
    tied: np.ndarray


def _place_block(places: DataFrame, nearest: DataFrame) -> PlaceBlock:
    at = places.orderBy("pid").toPandas()
    rows = nearest.orderBy("pid", "distance", "site_id").toPandas()
    place = np.searchsorted(at["pid"], rows["pid"])
    slot = np.arange(len(rows)) - np.searchsorted(place, place)
    near = np.full((len(at), int(slot.max(initial=-1)) + 1), -1, np.int64)
    distance = np.full(near.shape, np.inf)
    near[place, slot], distance[place, slot] = rows["line_no"], rows["distance"]
    new = np.ones(near.shape, bool)
    new[:, 1:] = distance[:, 1:] != distance[:, :-1]
    tied = np.maximum.accumulate(np.where(new, np.arange(near.shape[1]), 0), axis=1)
    return PlaceBlock(at["pid"].to_numpy(), at["p_lat"].to_numpy(float), at["p_lon"].to_numpy(float), near, tied)


def _degrees(block: PlaceBlock, place: np.ndarray, latitude: np.ndarray, longitude: np.ndarray) -> np.ndarray:
    north, east = block.latitude[place] - latitude, block.longitude[place] - longitude
    return np.sqrt(north * north + east * east)


def _candidates(block: PlaceBlock, line_no: np.ndarray, latitude: np.ndarray, longitude: np.ndarray,
                k: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of place and reading that hold the k nearest readings of every place; `line_no` is sorted."""
    sites, first, counts = np.unique(line_no, return_index=True, return_counts=True)
    site = np.minimum(np.searchsorted(sites, block.near), len(sites) - 1)
    reported = np.where(sites[site] == block.near, counts[site], 0)
    nearer = np.take_along_axis(np.cumsum(reported, axis=1) - reported, block.tied, axis=1)
    settled = reported.sum(axis=1) >= min(k, len(line_no))
    place, slot = np.nonzero((reported > 0) & (nearer < k) & settled[:, None])
    times = reported[place, slot]
    reading = np.repeat(first[site[place, slot]] - np.cumsum(times) + times, times) + np.arange(times.sum())
    pairs = [(np.repeat(place, times), reading)]
    rest = np.flatnonzero(~settled)
    step = max(1, PAIRS_AT_ONCE // len(line_no))
    for i in range(0, len(rest), step):
        some = rest[i:i + step]
        distance = _degrees(block, some[:, None], latitude, longitude)
        last = np.partition(distance, min(k, len(line_no)) - 1, axis=1)[:, min(k, len(line_no)) - 1]
        place, reading = np.nonzero(distance <= last[:, None])
        pairs.append((some[place], reading))
    return tuple(np.concatenate(x) for x in zip(*pairs))


def _nearest_of_date(readings: pa.Table, block: PlaceBlock, k: int) -> pa.Table:
    """The k nearest readings of one date for every place of a block."""
    readings = readings.sort_by([("line_no", "ascending")])
    latitude, longitude = (readings[name].to_numpy().astype(float) for name in ("latitude", "longitude"))
    place, reading = _candidates(block, readings["line_no"].to_numpy(), latitude, longitude, k)
    distance = _degrees(block, place, latitude[reading], longitude[reading])
    # Position of each reading in the order of station id and value, nulls last.
    turn = np.empty(len(readings), np.int64)
    turn[pc.sort_indices(readings, [("station_id", "ascending"), ("value", "ascending")]).to_numpy()] = np.arange(len(readings))
    order = np.lexsort((turn[reading], distance, place))
    place, reading, distance = place[order], reading[order], distance[order]
    rank = np.arange(len(place)) - np.searchsorted(place, place) + 1
    kept = np.flatnonzero(rank <= k)
    of_kept = readings.select(["date", "station_id", "value"]).take(pa.array(reading[kept]))
    return pa.table({"pid": block.pid[place[kept]], "date": of_kept["date"], "rank": rank[kept].astype(np.int32),
                     "station_id": of_kept["station_id"], "distance": distance[kept], "value": of_kept["value"]})


def _for_dates(block: Broadcast, k: int) -> Callable[[pa.Table], pa.Table]:
    return lambda readings: _nearest_of_date(readings, block.value, k)


def nearest_readings_per_day(places: DataFrame, positions: DataFrame, readings: DataFrame,
                             k: int = 5, listed: int = 32, block: int = PLACES_AT_ONCE) -> DataFrame:
    """For each place and date, the k readings of that date nearest by planar distance.

    places: city, latitude, longitude (distinct). positions: line_no, station_id,
    latitude, longitude. readings: station_id, date, value. Readings are ordered by
    distance, then station_id, then value (nulls last); repeated readings take
    separate ranks. Returns city, latitude, longitude, date, rank, station_id,
    distance, value.

    `listed` nearest positions are looked up for each place. Places are copied to all tasks in
    blocks of `block`; a task holds the readings of one date, a few for each station.
    """
    spark = places.sparkSession
    at = cut_lineage(readings.select("station_id", "date", F.col("value").cast("float").alias("value")).join(
        positions.select("line_no", "station_id", "latitude", "longitude"), "station_id"))
    sites = positions.join(at.select("line_no").distinct(), "line_no", "left_semi").select(
        "line_no", F.col("station_id").alias("site_id"), F.col("latitude").alias("s_lat"), F.col("longitude").alias("s_lon"))
    numbered = cut_lineage(places.select(*PLACE_KEY).withColumn("id", F.monotonically_increasing_id()))
    # Numbers without gaps, so that a range of them is a block of known size.
    starts = Window.partitionBy(F.shiftright("id", 33)).orderBy("id")
    sizes = {r["part"]: r["count"] for r in numbered.groupBy(F.shiftright("id", 33).alias("part")).count().collect()}
    offsets, total = {}, 0
    for part in sorted(sizes):
        offsets[part], total = total, total + sizes[part]
    if not total:
        return spark.createDataFrame([], NEAREST_SCHEMA)
    offset = F.element_at(F.create_map(*(F.lit(x).cast("long") for pair in offsets.items() for x in pair)), F.shiftright("id", 33))
    ids = cut_lineage(numbered.withColumn("pid", F.row_number().over(starts) - 1 + offset).drop("id"))
    points = ids.select("pid", F.col("latitude").alias("p_lat"), F.col("longitude").alias("p_lon"))
    nearest = cut_lineage(k_nearest(points, sites, listed, point_key=["pid"], metric=PLANAR, tie_break=["site_id"], with_ties=True)
                          .select("pid", "line_no", "site_id", "distance"))
    out = None
    for low in range(0, total, block):
        here = (F.col("pid") >= low) & (F.col("pid") < low + block)
        found = at.groupBy("date").applyInArrow(
            _for_dates(spark.sparkContext.broadcast(_place_block(points.where(here), nearest.where(here))), k),
            "pid long, date date, rank int, station_id string, distance double, value float")
        named = found.join(F.broadcast(ids.where(here)), "pid").select(*PLACE_KEY, "date", "rank", "station_id", "distance", "value")
        out = named if out is None else out.unionByName(named)
    return out


def percent_rank_asc(df: DataFrame, value: str, out: str, partitions: int | None = None) -> DataFrame:
    """(r - 1) / (n - 1) over all rows, r the rank of `value` ascending with nulls last.

    Ties share the lowest rank; a single row gets 0. Computed without a global window:
    range partitioning keeps equal values in one partition, each partition ranks its
    own rows, and a tiny table of partition sizes supplies the offsets.
    """
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed = cut_lineage(
        df.repartitionByRange(n_parts, F.asc_nulls_last(value)).withColumn("_part", F.spark_partition_id())
    )
    sizes = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        F.coalesce(F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"),
    )
    total = placed.agg(F.count(F.lit(1))).scalar()
    local = Window.partitionBy("_part").orderBy(F.asc_nulls_last(value))
    ranked = placed.join(F.broadcast(offsets), "_part").withColumn(
        "_r", F.rank().over(local) + F.col("_offset"))
    pr = F.when(total <= 1, F.lit(0.0)).otherwise((F.col("_r") - 1) / (total - 1))
    return ranked.withColumn(out, pr.cast("double")).drop("_part", "_offset", "_r")


def city_report(places: DataFrame, kept: DataFrame) -> DataFrame:
    """Every place with the mean of its kept values and that mean's percent rank.

    Places without kept rows get nulls; the rank runs over the places with kept rows.
    """
    means = kept.groupBy(*PLACE_KEY).agg(F.avg(F.col("value").cast("double")).alias("avg_tmax"))
    ranked = percent_rank_asc(means, "avg_tmax", "percentile_count")
    return places.join(ranked, PLACE_KEY, "left").select(*PLACE_KEY, "avg_tmax", "percentile_count")


def fixed_neighbours(places: DataFrame, positions: DataFrame, readings: DataFrame, k: int = 5) -> DataFrame:
    """Each place's k nearest reporting positions, picked once (ties by id, then latitude)."""
    reporting = positions.join(readings.select("station_id").distinct(), "station_id", "left_semi")
    pts = places.select(*PLACE_KEY, F.col("latitude").alias("p_lat"), F.col("longitude").alias("p_lon"))
    sites = reporting.select("line_no", F.col("station_id").alias("site_id"),
                             F.col("latitude").alias("s_lat"), F.col("longitude").alias("s_lon"))
    picked = k_nearest(pts, sites, k, point_key=PLACE_KEY, metric=PLANAR, tie_break=["site_id", "s_lat"])
    return picked.select(*PLACE_KEY, "line_no", F.col("site_id").alias("station_id"))


def fixed_neighbour_report(places: DataFrame, positions: DataFrame, readings: DataFrame,
                           k: int = 5) -> DataFrame:
    """City report whose stations are picked once per place rather than per day.

    The mean pools all readings of the picked stations; each station's readings are
    first summed per station, so the join to places is over one row per station.
    """
    picked = fixed_neighbours(places, positions, readings, k)
    per_station = readings.groupBy("station_id").agg(
        F.sum(F.col("value").cast("double")).alias("s"), F.count("value").alias("n"))
    sums = picked.join(per_station, "station_id").groupBy(*PLACE_KEY).agg(
        (F.sum("s") / F.sum("n")).alias("avg_tmax"))
    ranked = percent_rank_asc(sums, "avg_tmax", "percentile_count")
    return places.join(ranked, PLACE_KEY, "left").select(*PLACE_KEY, "avg_tmax", "percentile_count")
