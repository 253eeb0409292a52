"""Time-series statistics over readings (station_id, date, element, value).

Every statistic is a built-in aggregate or window. Where a per-station window would
put a whole station's history into one task (a single station may hold a large share
of all lines), the readings are first reduced to one row per station and day, which
bounds a window partition by the number of calendar days.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationlake.operators.readings import year_span


def of_element(readings: DataFrame, element: str) -> DataFrame:
    return readings.where(F.col("element") == element)


def monthly_mean(readings: DataFrame, start_year: int = 1990, end_year: int = 2000) -> DataFrame:
    """Mean value per station and month of the year, pooled over the years of the span."""
    return (
        readings.where(year_span("date", start_year, end_year))
        .groupBy("station_id", F.month("date").alias("month"))
        .agg(F.avg(F.col("value").cast("double")).alias("avg_temperature"))
    )


def yearly_max(readings: DataFrame) -> DataFrame:
    """Largest value per station and calendar year."""
    return readings.groupBy("station_id", F.year("date").alias("year")).agg(
        F.max("value").alias("max_temperature")
    )


def monthly_range(readings: DataFrame, start_year: int = 1990, end_year: int = 2000) -> DataFrame:
    """Largest minus smallest value per station and month of the year within the span."""
    return (
        readings.where(year_span("date", start_year, end_year))
        .groupBy("station_id", F.month("date").alias("month"))
        .agg((F.max("value").cast("double") - F.min("value").cast("double")).alias("temperature_variation"))
    )


def classify_vs_mean(tmax: DataFrame, start_year: int = 1990, end_year: int = 2000) -> DataFrame:
    """Label readings of the span against the mean of all values of all years.

    Equal to the mean is 'Above Average'; a null value, or no mean at all, is
    'Below Average'. The mean is a one-row scalar subquery, evaluated once.
    """
    threshold = tmax.agg(F.avg(F.col("value").cast("double"))).scalar()
    above = F.col("value").cast("double") >= threshold
    return tmax.where(year_span("date", start_year, end_year)).select(
        "station_id", "date",
        F.when(above, "Above Average").otherwise("Below Average").alias("temperature_category"),
    )


def classify_against_extremes(readings: DataFrame, label_years: tuple[int, int],
                              baseline_years: tuple[int, int]) -> DataFrame:
    """Label TMAX readings of the label years against the baseline's extremes.

    hi is the largest TMAX and lo the smallest TMIN dated in the baseline years. A value
    above hi is 'Above Normal', else below lo 'Below Normal', else 'Normal'; comparisons
    with a null are false. Both extremes are scalar subqueries.
    """
    base = readings.where(year_span("date", *baseline_years))
    hi = base.where(F.col("element") == "TMAX").agg(F.max("value")).scalar()
    lo = base.where(F.col("element") == "TMIN").agg(F.min("value")).scalar()
    v = F.col("value")
    label = (
        F.when(F.coalesce(v > hi, F.lit(False)), "Above Normal")
        .when(F.coalesce(v < lo, F.lit(False)), "Below Normal")
        .otherwise("Normal")
    )
    return (
        readings.where((F.col("element") == "TMAX") & year_span("date", *label_years))
        .select("station_id", "date", label.alias("temperature_pattern"))
    )


def running_mean(readings: DataFrame, start_year: int = 1990, end_year: int = 2000) -> DataFrame:
    """Cumulative mean per station through the span, one output row per reading.

    Rows of one station and date share a value. Readings are summed per station and
    day first; the cumulative window then runs over at most one row per calendar day,
    and the daily result is joined back to the readings on (station_id, date).
    """
    span = readings.where(year_span("date", start_year, end_year))
    daily = span.groupBy("station_id", "date").agg(
        F.sum(F.col("value").cast("double")).alias("s"), F.count("value").alias("n")
    )
    upto = Window.partitionBy("station_id").orderBy("date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    cumulative = daily.select(
        "station_id", "date",
        (F.sum("s").over(upto) / F.sum("n").over(upto)).alias("moving_avg_temperature"),
    )
    return span.select("station_id", "date").join(cumulative, ["station_id", "date"])


def daily_median(readings: DataFrame) -> DataFrame:
    """Exact median of each date's values; the mean of the two middle values for an even count.

    `percentile` keeps a count per distinct value and combines partially before the
    shuffle, so a date's memory is bounded by its distinct values, not its readings.
    """
    return readings.groupBy("date").agg(
        F.percentile(F.col("value").cast("double"), 0.5).alias("median_value")
    )


def hottest_days(readings: DataFrame, k: int = 10) -> DataFrame:
    """The k hottest days per station: day value = that day's largest value.

    Ranked by value descending, then date; the rank filter becomes a WindowGroupLimit,
    so only the top k per station survive before the final window.
    """
    days = readings.groupBy("station_id", "date").agg(F.max("value").alias("value"))
    order = Window.partitionBy("station_id").orderBy(F.desc("value"), F.asc("date"))
    return (
        days.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("station_id", "rank", "date", "value")
    )


def daily_extremes(readings: DataFrame) -> DataFrame:
    """Per station and date having both: largest TMAX and smallest TMIN, in one aggregate."""
    return (
        readings.where(F.col("element").isin("TMAX", "TMIN"))
        .groupBy("station_id", "date")
        .agg(
            F.max(F.when(F.col("element") == "TMAX", F.col("value"))).alias("tmax"),
            F.min(F.when(F.col("element") == "TMIN", F.col("value"))).alias("tmin"),
        )
        .where(F.col("tmax").isNotNull() & F.col("tmin").isNotNull())
    )


def daily_temperature_range(readings: DataFrame) -> DataFrame:
    return daily_extremes(readings).select(
        "station_id", "date", "tmax", "tmin",
        (F.col("tmax").cast("double") - F.col("tmin").cast("double")).alias("temperature_range"),
    )


def tmax_below_tmin(readings: DataFrame) -> DataFrame:
    return daily_extremes(readings).where(F.col("tmax") < F.col("tmin")).select(
        "station_id", "date", "tmax", "tmin"
    )


#: Numbers whose bits are the days of a year.
DAY_WORDS = [f"days{i}" for i in range(6)]
#: Tasks that the sketches of all elements and years are spread over.
SKETCH_TASKS = 128


def _day_bits() -> list[Column]:
    """The six numbers in which only the bit of column `day` is set; days count from 0."""
    bit = F.expr("shiftleft(1L, day % 64)")
    return [F.when(F.floor(F.col("day") / 64) == i, bit).otherwise(F.lit(0).cast("long")) for i in range(len(DAY_WORDS))]


def _yearly_days(readings: DataFrame) -> DataFrame:
    """Reported days, readings, first and last date per station, element and year.

    The days of a year are bits of six numbers, so that partial results combine to one row for each
    year before they are shuffled.
    """
    return (
        readings.select("station_id", "element", "date", F.year("date").alias("year"), (F.dayofyear("date") - 1).alias("day"))
        .groupBy("station_id", "element", "year")
        .agg(F.count(F.lit(1)).alias("n_readings"), F.min("date").alias("first_date"), F.max("date").alias("last_date"),
             *(F.bit_or(bits).alias(word) for bits, word in zip(_day_bits(), DAY_WORDS)))
    )


def _yearly_records(readings: DataFrame) -> DataFrame:
    """Number of reported days, readings, first and last date per station, element and year."""
    return _yearly_days(readings).withColumn("n_days", sum(F.bit_count(word) for word in DAY_WORDS).cast("long")).drop(*DAY_WORDS)


def coverage_by_year(readings: DataFrame) -> DataFrame:
    """Days reported and readings received per station, element and year."""
    return _yearly_records(readings).select("station_id", "element", "year", "n_days", "n_readings")


def period_of_record(readings: DataFrame) -> DataFrame:
    """First and last date, reported days and years per station and element."""
    return _yearly_records(readings).groupBy("station_id", "element").agg(
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.sum("n_days").alias("n_days"),
        F.count(F.lit(1)).alias("n_years"),
    )


def monthly_precip_total(readings: DataFrame) -> DataFrame:
    """Monthly total of daily amounts (a day's largest PRCP value) and days with a reading.

    The days of a month are columns of one row, so that a task holds months instead of days.
    """
    days = [f"day{i}" for i in range(1, 32)]
    months = (
        readings.select("station_id", F.year("date").alias("year"), F.month("date").alias("month"), F.day("date").alias("day"), "value")
        .groupBy("station_id", "year", "month")
        .agg(*(F.max(F.when(F.col("day") == i, F.col("value"))).alias(day) for i, day in enumerate(days, 1)))
    )
    amounts = months.select("station_id", "year", "month", F.array_compact(F.array(*(F.col(day).cast("double") for day in days))).alias("amounts"))
    return amounts.select(
        "station_id", "year", "month",
        F.aggregate("amounts", F.lit(0.0), lambda total, amount: total + amount).alias("total_prcp"),
        F.size("amounts").cast("long").alias("n_days"),
    )


def approx_daily_median(readings: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Median of each date's values within a rank error of 1/accuracy of its count."""
    return readings.groupBy("date").agg(
        F.percentile_approx(F.col("value").cast("double"), 0.5, accuracy).alias("median_value"),
        F.count(F.lit(1)).alias("n_readings"),
    )


def approx_monthly_quantiles(readings: DataFrame, start_year: int = 1990, end_year: int = 2000,
                             accuracy: int = 1000) -> DataFrame:
    """10th, 50th and 90th percentiles per station and month of the year, one sketch each."""
    q = F.percentile_approx(F.col("value").cast("double"), [0.1, 0.5, 0.9], accuracy)
    return (
        readings.where(year_span("date", start_year, end_year))
        .groupBy("station_id", F.month("date").alias("month"))
        .agg(q.alias("q"), F.count(F.lit(1)).alias("n_readings"))
        .select("station_id", "month", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"),
                F.col("q")[2].alias("p90"), "n_readings")
    )


def approx_distinct_stations(readings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ count of distinct reporting stations per date and element.

    A sketch takes kilobytes, so the days of each station and year are brought together by element and year
    before any is made: each date's sketch exists once, and none is shuffled.
    """
    calendar = readings.sparkSession.range(366).select(F.col("id").cast("int").alias("day")).select(
        "day", *(bits.alias(f"only_{word}") for bits, word in zip(_day_bits(), DAY_WORDS)))
    reported = reduce(or_, (F.col(word).bitwiseAND(F.col(f"only_{word}")) != 0 for word in DAY_WORDS))
    return (
        _yearly_days(readings).repartition(SKETCH_TASKS, "element", "year")
        .join(F.broadcast(calendar), reported)
        .groupBy("element", "year", "day").agg(F.approx_count_distinct("station_id", rsd).alias("n_stations"))
        .select(F.date_add(F.make_date("year", F.lit(1), F.lit(1)), F.col("day")).alias("date"), "element", "n_stations")
    )


def monthly_normals(readings: DataFrame, start_year: int = 1961, end_year: int = 1990) -> DataFrame:
    """Mean and spread per station and month of the year over a baseline period."""
    value = F.col("value").cast("double")
    return readings.where(year_span("date", start_year, end_year)).groupBy("station_id", F.month("date").alias("month")).agg(
        F.avg(value).alias("mean_tmax"), F.stddev_samp(value).alias("sd_tmax"), F.count(F.lit(1)).alias("n_readings"),
        F.count_distinct(F.year("date")).alias("n_years"))


def monthly_anomalies(readings: DataFrame, start_year: int = 1961, end_year: int = 1990) -> DataFrame:
    """How far each month of each year was from normal, averaged over stations that count once each.

    A station's normal is the mean of its values in that month of the year over the baseline period.
    Readings are summed per station and month first; the window holds one row for each year.
    """
    monthly = readings.groupBy("station_id", F.year("date").alias("year"), F.month("date").alias("month")).agg(
        F.sum(F.col("value").cast("double")).alias("total"), F.count(F.lit(1)).alias("n"))
    over_years = Window.partitionBy("station_id", "month")
    in_baseline = F.col("year").between(start_year, end_year)
    normal = F.sum(F.when(in_baseline, F.col("total"))).over(over_years) / F.sum(F.when(in_baseline, F.col("n"))).over(over_years)
    return (
        monthly.select("year", "month", (F.col("total") / F.col("n") - normal).alias("difference"))
        .where(F.col("difference").isNotNull())
        .groupBy("year", "month").agg(F.avg("difference").alias("anomaly"), F.count(F.lit(1)).alias("n_stations"))
    )


def temperature_spells(readings: DataFrame, hot_from: float = 300, ice_below: float = 0, min_days: int = 3) -> DataFrame:
    """Runs of at least `min_days` consecutive hot or ice days per station.

    A day counts by its largest value. Days of one run share the difference between date and position.
    """
    days = readings.groupBy("station_id", "date").agg(F.max("value").alias("value"))
    kind = F.when(F.col("value") >= hot_from, "hot").when(F.col("value") < ice_below, "ice")
    position = F.row_number().over(Window.partitionBy("station_id", "kind").orderBy("date"))
    return (
        days.withColumn("kind", kind).where(F.col("kind").isNotNull())
        .withColumn("run", F.date_sub("date", position))
        .groupBy("station_id", "kind", "run")
        .agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"), F.count(F.lit(1)).alias("n_days"),
             F.max("value").alias("highest"), F.min("value").alias("lowest"))
        .where(F.col("n_days") >= min_days)
        .select("station_id", "kind", "first_date", "last_date", "n_days",
                F.when(F.col("kind") == "hot", F.col("highest")).otherwise(F.col("lowest")).alias("peak_value"))
    )
