"""Values of the stations around a point, day by day.

Which stations report changes from day to day. Every point gets one list of its nearest stations,
whatever their dates; the values are then grouped by date, and a point looks down its list for
stations that report that day. Only where the list ends too early are distances to all of that day's
stations measured. A date holds one value for each station, so its size is bounded by the registry.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationlake.operators.nearest import PLANAR, k_nearest
from stationlake.session import cut_lineage

POINTS_AT_ONCE = 20_000
PAIRS_AT_ONCE = 1 << 20
NO_STATION = -1
FOUND_SCHEMA = "point long, date date, value double, near array<struct<distance: double, value: double>>"


class PointBlock(NamedTuple):
    """Points in the order of their numbers, and the spots where they lie, in the order of their points.

    `near` holds the numbers of each point's nearest stations, filled up with NO_STATION.
    """

    point: np.ndarray
    near: np.ndarray
    distance: np.ndarray
    spot_point: np.ndarray
    latitude: np.ndarray
    longitude: np.ndarray


def _nearest_stations(points: DataFrame, sites: DataFrame, listed: int) -> DataFrame:
    """The first stations of each point by distance and id, at most `listed`: point, station, distance, slot.

    A point with several spots has a list for each; what they say together is complete up to the
    nearest of their ends.
    """
    found = k_nearest(points.withColumns({"p_lat": F.col("latitude"), "p_lon": F.col("longitude")}), sites, listed,
                      point_key=["point", "latitude", "longitude"], metric=PLANAR, tie_break=["station_id"])
    place = F.struct("distance", "station_id")
    ends = (found.groupBy("point", "latitude", "longitude").agg(F.max(place).alias("end"))
            .groupBy("point").agg(F.min("end").alias("end")))
    slot = F.row_number().over(Window.partitionBy("point").orderBy("distance", "station_id")) - 1
    return (found.groupBy("point", "station", "station_id").agg(F.min("distance").alias("distance"))
            .join(ends, "point").where((place <= F.col("end")) & (F.col("station") != F.col("point")))
            .withColumn("slot", slot).where(F.col("slot") < listed).select("point", "station", "distance", "slot"))


def _point_block(points: DataFrame, nearest: DataFrame, listed: int) -> PointBlock:
    spots = points.orderBy("point").toPandas()
    rows = nearest.toPandas()
    point = np.unique(spots["point"].to_numpy(np.int64))
    near, distance = np.full((len(point), listed), NO_STATION, np.int64), np.full((len(point), listed), np.inf)
    at = np.searchsorted(point, rows["point"]), rows["slot"]
    near[at], distance[at] = rows["station"], rows["distance"]
    return PointBlock(point, near, distance, np.searchsorted(point, spots["point"]),
                      spots["latitude"].to_numpy(float), spots["longitude"].to_numpy(float))


def _first(k: int, point: np.ndarray, station: np.ndarray, distance: np.ndarray) -> tuple[np.ndarray, ...]:
    """The k nearest different stations of each point, from pairs that may repeat a station."""
    order = np.lexsort((distance, station, point))
    point, station, distance = point[order], station[order], distance[order]
    new = np.ones(len(point), bool)
    new[1:] = (point[1:] != point[:-1]) | (station[1:] != station[:-1])
    point, station, distance = point[new], station[new], distance[new]
    order = np.lexsort((station, distance, point))
    point = point[order]
    kept = np.arange(len(point)) - np.searchsorted(point, point) < k
    return point[kept], station[order][kept], distance[order][kept]


def _around_on_date(values: pa.Table, block: PointBlock, k: int, only_reporting: bool) -> pa.Table:
    """What the k nearest stations of each point report on one date; `values` has a row for each station position."""
    values = values.sort_by([("station_id", "ascending")])
    number, value, latitude, longitude = (values[name].to_numpy() for name in ("station", "value", "latitude", "longitude"))
    starts = np.flatnonzero(np.append(True, number[1:] != number[:-1]))
    # Stations of the date count from 0 in the order of their ids; `by_number` finds them by their numbers.
    by_number = np.argsort(number[starts])
    numbers = number[starts][by_number]

    def of_date(wanted: np.ndarray) -> np.ndarray:
        place = np.minimum(np.searchsorted(numbers, wanted), len(numbers) - 1)
        return np.where(numbers[place] == wanted, by_number[place], -1)

    own = of_date(block.point)
    asked = own >= 0 if only_reporting else np.ones(len(own), bool)
    station = of_date(block.near)
    reported = station >= 0
    settled = reported.sum(axis=1) >= np.minimum(k, len(starts) - (own >= 0))
    point, slot = np.nonzero(reported & (np.cumsum(reported, axis=1) <= k) & (asked & settled)[:, None])
    pairs = [(point, station[point, slot], block.distance[point, slot])]
    rest = np.flatnonzero((asked & ~settled)[block.spot_point])
    step = max(1, PAIRS_AT_ONCE // len(number))
    for i in range(0, len(rest), step):
        spot = rest[i:i + step]
        north = block.latitude[spot, None] - latitude
        east = block.longitude[spot, None] - longitude
        distance = np.minimum.reduceat(np.sqrt(north * north + east * east), starts, axis=1)
        here = own[block.spot_point[spot]]
        distance[np.flatnonzero(here >= 0), here[here >= 0]] = np.inf
        first = np.argsort(distance, axis=1, kind="stable")[:, :k]
        distance = np.take_along_axis(distance, first, axis=1)
        row, place = np.nonzero(np.isfinite(distance))
        pairs.append((block.spot_point[spot][row], first[row, place], distance[row, place]))
    point, station, distance = _first(k, *(np.concatenate(x) for x in zip(*pairs)))
    of_station = value[starts]
    out = np.flatnonzero(asked)
    near = pa.ListArray.from_arrays(
        pa.array(np.append(np.searchsorted(point, out), len(point)), pa.int32()),
        pa.StructArray.from_arrays([pa.array(distance), pa.array(of_station[station])], ["distance", "value"]))
    return pa.table({"point": block.point[out], "date": pa.repeat(values["date"][0], len(out)),
                     "value": pa.array(of_station[own[out]], mask=own[out] < 0), "near": near})


def _for_dates(block: Broadcast, k: int, only_reporting: bool) -> Callable[[pa.Table], pa.Table]:
    return lambda values: _around_on_date(values, block.value, k, only_reporting)


def numbered_stations(positions: DataFrame) -> DataFrame:
    """Different positions of each station: station (its smallest line number), station_id, latitude, longitude."""
    numbers = positions.groupBy("station_id").agg(F.min("line_no").alias("station"))
    return positions.select("station_id", "latitude", "longitude").distinct().join(numbers, "station_id").select(
        "station", "station_id", F.col("latitude").cast("double").alias("latitude"), F.col("longitude").cast("double").alias("longitude"))


def values_around(points: DataFrame | None, stations: DataFrame, values: DataFrame, k: int = 5,
                  listed: int = 32, block: int = POINTS_AT_ONCE) -> DataFrame:
    """For each point and date, distance and value of the k nearest stations with a value on that date.

    points: point (a negative number), latitude, longitude; None asks for the stations themselves, each on the dates
    when it has a value, and without itself among its neighbours. stations: see numbered_stations.
    values: station_id, date, value (not null), one row for each station and date.

    Distances are planar, in degrees, to a station's closest position; equal ones go by station_id. Returns point (the
    station's number for stations), date, value (its own, null for other points) and near, nearest first.
    Points are copied to all tasks in blocks of about `block`.
    """
    spark = stations.sparkSession
    at = cut_lineage(values.select("station_id", "date", F.col("value").cast("double").alias("value")).join(stations, "station_id"))
    reporting = cut_lineage(stations.join(at.select("station").distinct(), "station", "left_semi"))
    among_stations = points is None
    asked = reporting.select(F.col("station").alias("point"), "latitude", "longitude") if among_stations else cut_lineage(
        points.select("point", F.col("latitude").cast("double").alias("latitude"), F.col("longitude").cast("double").alias("longitude")))
    sites = reporting.select("station", "station_id", F.col("latitude").alias("s_lat"), F.col("longitude").alias("s_lon"))
    nearest = cut_lineage(_nearest_stations(asked, sites, listed))
    blocks = -(-asked.count() // block)
    out = spark.createDataFrame([], FOUND_SCHEMA)
    for number in range(blocks):
        here = F.pmod(F.xxhash64("point"), F.lit(blocks)) == number
        held = spark.sparkContext.broadcast(_point_block(asked.where(here), nearest.where(here), listed))
        found = at.groupBy("date").applyInArrow(_for_dates(held, k, among_stations), FOUND_SCHEMA)
        out = found if number == 0 else out.unionByName(found)
    return out


def compared_with_neighbours(stations: DataFrame, values: DataFrame, k: int = 5, tolerance: float = 200,
                             needed: int = 3) -> DataFrame:
    """Each station's value of a day beside the median of its k nearest reporting neighbours.

    A value further than `tolerance` from the median is suspect; with fewer than `needed` neighbours that stays open (null).
    """
    ordered = F.array_sort(F.transform("near", lambda x: x["value"]))
    n = F.size("near")
    middle = (F.get("ordered", F.floor((n - 1) / 2).cast("int")) + F.get("ordered", F.floor(n / 2).cast("int"))) / 2
    names = stations.select(F.col("station").alias("point"), "station_id").distinct()
    return (
        values_around(None, stations, values, k)
        .withColumn("ordered", ordered)
        .select("point", "date", F.col("value").cast("float").alias("value"), n.alias("n_neighbours"),
                F.when(n > 0, middle).alias("neighbour_median"))
        .join(names, "point")
        .select("station_id", "date", "value", "n_neighbours", "neighbour_median",
                F.when(F.col("n_neighbours") >= needed, F.abs(F.col("value") - F.col("neighbour_median")) > tolerance).alias("suspect"))
    )


def weighted_by_distance(near: str = "near"):
    """Mean of the values around a point, each weighted by the inverse square of its distance.

    Stations at the point itself outweigh all others. Rounding never takes the mean out of the values' range.
    """
    values = F.transform(near, lambda x: x["value"])
    at_point = F.transform(F.filter(near, lambda x: x["distance"] == 0), lambda x: x["value"])

    def total(of):
        return F.aggregate(near, F.lit(0.0), lambda acc, x: acc + of(x) / (x["distance"] * x["distance"]))

    mean = F.when(F.size(at_point) > 0, F.aggregate(at_point, F.lit(0.0), lambda acc, x: acc + x) / F.size(at_point)).otherwise(
        total(lambda x: x["value"]) / total(lambda x: F.lit(1.0)))
    return F.least(F.greatest(mean, F.array_min(values)), F.array_max(values))


def monthly_grid(grid: DataFrame, stations: DataFrame, readings: DataFrame, k: int = 5) -> DataFrame:
    """Mean value at each grid point (latitude, longitude) for every month, from the k nearest stations with a mean for it."""
    means = readings.groupBy("station_id", F.trunc("date", "month").alias("date")).agg(F.avg(F.col("value").cast("double")).alias("value"))
    points = cut_lineage(grid.select((-2 - F.monotonically_increasing_id()).alias("point"), "latitude", "longitude"))
    return values_around(points, stations, means, k).join(points, "point").select(
        "latitude", "longitude", F.year("date").alias("year"), F.month("date").alias("month"),
        weighted_by_distance().alias("tmax"), F.size("near").alias("n_stations"))
