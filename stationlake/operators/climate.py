"""Long records of stations: trends, rare temperatures, shifts against neighbours, and copied series.

All start from readings (station_id, date, value). Values are combined to days, months or years before
anything else, so that what is then gathered for a station is bounded by the length of the calendar.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationlake.operators.surroundings import values_around
from stationlake.session import cut_lineage

RETURN_YEARS = (10, 50, 100)
LEVELS_SCHEMA = "shape double, level_10 double, level_50 double, level_100 double"
#: Below this a shape can't be told from zero, where the distribution takes its limiting form.
LEAST_SHAPE = 1e-8
EULER = 0.5772156649015329


def monthly_means(readings: DataFrame) -> DataFrame:
    """Mean value of each station in each month: station_id, date (the month's first day), value."""
    return readings.groupBy("station_id", F.trunc("date", "month").alias("date")).agg(F.avg(F.col("value").cast("double")).alias("value"))


def _both_tails(z: pd.Series) -> pd.Series:
    """Probability that a standard normal value lies at least as far from zero as `z`."""
    return z.map(lambda x: math.erfc(x / math.sqrt(2)))


def station_trends(readings: DataFrame) -> DataFrame:
    """Warming of each station per decade (Theil-Sen slope) and its significance (seasonal Mann-Kendall test).

    Monthly means are compared only with those of the same month in other years. Returns station_id, trend (the median slope,
    times ten), s (rises less falls among the pairs), p_value and n_months. Stations without a pair are left out.
    """
    means = F.col("means")

    def slopes(first: Column, place: Column) -> Column:
        return F.transform(F.slice(means, place + 2, F.size(means)),
                           lambda later: (later["value"] - first["value"]) / (later["year"] - first["year"]))

    def ties(mean: Column) -> Column:
        equal = F.size(F.filter(means, lambda other: other["value"] == mean["value"]))
        return (equal - 1) * (2 * equal + 5)

    n, slope = F.size(means), F.col("slopes")
    spread = n * (n - 1) * (2 * n + 5) - F.aggregate(F.transform(means, ties), F.lit(0), lambda total, x: total + x)
    middle = (F.get(slope, F.floor((F.size(slope) - 1) / 2).cast("int")) + F.get(slope, F.floor(F.size(slope) / 2).cast("int"))) / 2
    signs = F.aggregate(slope, F.lit(0.0), lambda total, x: total + F.signum(x))
    return (
        # One shuffle by station serves both groupings, so the slopes never move.
        monthly_means(readings).repartition("station_id")
        .groupBy("station_id", F.month("date").alias("month"))
        .agg(F.sort_array(F.collect_list(F.struct(F.year("date").alias("year"), "value"))).alias("means"))
        .select("station_id", n.alias("n"), spread.alias("spread"), F.flatten(F.transform(means, slopes)).alias("slopes"))
        .groupBy("station_id")
        .agg(F.sum("n").alias("n_months"), (F.sum("spread") / 18).alias("variance"), F.sort_array(F.flatten(F.collect_list("slopes"))).alias("slopes"))
        .where(F.size(slope) > 0)
        .select("station_id", (10 * middle).alias("trend"), signs.cast("long").alias("s"), "variance", "n_months")
        .select("station_id", "trend", "s",
                F.pandas_udf(_both_tails, "double")(F.greatest(F.abs("s") - 1, F.lit(0)) / F.sqrt(F.greatest("variance", F.lit(1.0)))).alias("p_value"), "n_months")
    )


def extreme_values(maxima: np.ndarray, years: tuple[int, ...] = RETURN_YEARS) -> tuple[float | None, list[float]]:
    """Shape of the generalized extreme value distribution fitted to yearly maxima, and the values exceeded once in so many years.

    The fit is by unbiased L-moments; `maxima` are sorted and at least three. Equal maxima have no shape.
    """
    x, n = np.asarray(maxima, float), len(maxima)
    if x[0] == x[-1]:
        return None, [float(x[0])] * len(years)
    rank = np.arange(n)
    b0, b1 = x.mean(), (rank * x).sum() / (n * (n - 1))
    b2 = (rank * (rank - 1) * x).sum() / (n * (n - 1) * (n - 2))
    l2, l3 = 2 * b1 - b0, 6 * b2 - 6 * b1 + b0
    c = 2 / (3 + l3 / l2) - math.log(2) / math.log(3)
    shape = 7.8590 * c + 2.9554 * c * c
    rarity = [-math.log(1 - 1 / t) for t in years]
    if abs(shape) < LEAST_SHAPE:
        scale = l2 / math.log(2)
        return shape, [float(b0 - scale * (EULER + math.log(r))) for r in rarity]
    gamma = math.gamma(1 + shape)
    scale = l2 * shape / ((1 - 2 ** -shape) * gamma)
    return shape, [float(b0 + scale * (gamma - r ** shape) / shape) for r in rarity]


def _levels(maxima: pd.Series) -> pd.DataFrame:
    fits = [extreme_values(x) for x in maxima]
    return pd.DataFrame([(shape, *levels) for shape, levels in fits], columns=["shape", "level_10", "level_50", "level_100"], dtype=float)


def return_levels(readings: DataFrame, least_days: int = 300, least_years: int = 10) -> DataFrame:
    """The value that each station exceeds on average once in 10, 50 and 100 years.

    Only years with readings on at least `least_days` dates count, and only stations with at least `least_years` (three or
    more) of them. Returns station_id, n_years, shape (null if all maxima are equal), level_10, level_50 and level_100.
    """
    if least_years < 3:
        raise ValueError("three yearly maxima are the fewest that the distribution can be fitted to")
    return (
        readings.groupBy("station_id", "date").agg(F.max("value").alias("value"))
        .groupBy("station_id", F.year("date").alias("year")).agg(F.count(F.lit(1)).alias("days"), F.max("value").alias("value"))
        .where(F.col("days") >= least_days)
        .groupBy("station_id").agg(F.sort_array(F.collect_list(F.col("value").cast("double"))).alias("maxima"))
        .where(F.size("maxima") >= least_years)
        .select("station_id", F.size("maxima").cast("long").alias("n_years"), F.pandas_udf(_levels, LEVELS_SCHEMA)("maxima").alias("fit"))
        .select("station_id", "n_years", "fit.*")
    )


def steady_parts(series: np.ndarray, least: float = 15, margin: int = 12) -> list[tuple[int, int]]:
    """Begin and end of the parts of a series between shifts of its mean.

    A series is cut where the standardized means on both sides differ most, if the test value there exceeds
    `least`, and each part is then treated likewise. No part is shorter than `margin`.
    """
    found, open_parts = [], [(0, len(series))]
    while open_parts:
        begin, end = open_parts.pop()
        x, n = series[begin:end], end - begin
        spread = x.std()
        if n >= 2 * margin and spread > 0:
            k = np.arange(margin, n - margin + 1)
            z = (x - x.mean()) / spread
            sums = np.cumsum(z)
            test = sums[k - 1] ** 2 / k + (sums[-1] - sums[k - 1]) ** 2 / (n - k)
            best = int(test.argmax())
            if test[best] > least:
                cut = begin + int(k[best])
                open_parts += [(cut, end), (begin, cut)]
                continue
        found.append((begin, end))
    return found


def station_breakpoints(readings: DataFrame, stations: DataFrame, k: int = 5, least: float = 15, margin: int = 12) -> DataFrame:
    """Periods in which each station keeps a steady distance from its neighbours; a new one begins where it shifts.

    A month's anomaly is the station's mean less its average for that month of the year. From it goes the average anomaly of the
    `k` nearest other stations that have one; months without any are skipped. `stations`: see
    surroundings.numbered_stations. Returns station_id, first_month, last_month, n_months and level, the period's mean difference.
    """
    of_month = Window.partitionBy("station_id", F.month("date"))
    anomalies = monthly_means(readings).withColumn("value", F.col("value") - F.avg("value").over(of_month))
    around = F.aggregate("near", F.lit(0.0), lambda total, x: total + x["value"]) / F.size("near")
    differences = values_around(None, stations, anomalies, k).where(F.size("near") > 0).select("point", "date", (F.col("value") - around).alias("value"))

    def parts(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("date")
        values, dates = series["value"].to_numpy(), series["date"].to_numpy()
        return pd.DataFrame([(series["point"].iloc[0], dates[a], dates[b - 1], b - a, values[a:b].mean()) for a, b in steady_parts(values, least, margin)],
                            columns=["point", "first_month", "last_month", "n_months", "level"])

    names = stations.select(F.col("station").alias("point"), "station_id").distinct()
    return (differences.groupBy("point").applyInPandas(parts, "point long, first_month date, last_month date, n_months long, level double")
            .join(names, "point").select("station_id", "first_month", "last_month", "n_months", "level"))


def duplicate_series(readings: DataFrame, least_days: int = 20) -> DataFrame:
    """Pairs of stations that carry the same readings for at least one month.

    A station's value of a date is its largest. Months with values on fewer than `least_days` dates, or with equal values only,
    say nothing and are left out. A month's dates and values are hashed, and stations meet only where
    the hashes are equal. Returns station_a, station_b (the larger id), n_copied, n_both (months that both have), first_month and
    last_month (of those copied).
    """
    month = F.trunc("date", "month").alias("month")
    months = (
        readings.groupBy("station_id", "date").agg(F.max("value").alias("value"))
        .groupBy("station_id", month)
        .agg(F.sort_array(F.collect_list(F.struct(F.dayofmonth("date").alias("day"), (F.col("value") + F.lit(0.0)).alias("value")))).alias("days"),
             F.min("value").alias("lowest"), F.max("value").alias("highest"))
        .where((F.size("days") >= least_days) & (F.col("lowest") < F.col("highest")))
        .select("station_id", "month", F.sha2(F.to_json("days"), 256).alias("content"))
    )
    months = cut_lineage(months)
    shared = months.join(months.groupBy("month", "content").count().where("count > 1"), ["month", "content"], "left_semi")
    pairs = (shared.withColumnRenamed("station_id", "station_a").join(shared.withColumnRenamed("station_id", "station_b"), ["month", "content"])
             .where("station_a < station_b").groupBy("station_a", "station_b")
             .agg(F.count(F.lit(1)).alias("n_copied"), F.min("month").alias("first_month"), F.max("month").alias("last_month")))
    held = months.groupBy("station_id").agg(F.collect_list("month").alias("held"))
    return (pairs.join(held.select(F.col("station_id").alias("station_a"), F.col("held").alias("held_a")), "station_a")
            .join(held.select(F.col("station_id").alias("station_b"), F.col("held").alias("held_b")), "station_b")
            .select("station_a", "station_b", "n_copied", F.size(F.array_intersect("held_a", "held_b")).cast("long").alias("n_both"),
                    "first_month", "last_month"))
