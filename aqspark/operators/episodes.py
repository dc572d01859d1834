"""Stretches of time: episodes of close rows, gaps between them, and runs of weeks.

One sensor or station may hold a large share of all rows, so its whole history
is never ordered in one task. Rows are first reduced within each UTC day, which
leaves at most a few rows a day; these are then joined across midnight.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aqspark.functions.aqi import classify_pm25, pm25_band_no
from aqspark.functions.time import MICROS_PER_DAY, MICROS_PER_HOUR, MICROS_PER_MINUTE, parse_timestamps, periods_since_epoch
from aqspark.operators.filters import positive_particulates
from aqspark.operators.quality import sensor_drift


def _micros_after(later: str, earlier: Column) -> Column:
    return F.unix_micros(F.col(later)) - F.unix_micros(earlier)


def _join_close(spans: DataFrame, keys: Sequence[str], gap_minutes: int, merge: Mapping[str, Callable]) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy("started_at", "ended_at")
    before = F.max("ended_at").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(_micros_after("started_at", before) > gap_minutes * MICROS_PER_MINUTE, F.lit(True))
    numbered = spans.withColumn("_opens", opens.cast("int")).withColumn("_number", F.sum("_opens").over(order))
    measures = [how(name).alias(name) for name, how in merge.items()]
    return numbered.groupBy(*keys, "_number").agg(F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), *measures).drop("_number")


def episodes(rows: DataFrame, keys: Sequence[str], gap_minutes: int, measures: Mapping[str, tuple[Column, Callable]] = {}) -> DataFrame:
    """Rows of one key that follow each other within ``gap_minutes``, as one row from first to last.

    ``measures`` maps names to a value per row and an aggregate that can be
    applied to its own results, such as a sum or a maximum. Rows need a
    ``recorded_at``.
    """
    day = periods_since_epoch(F.unix_micros("recorded_at"), MICROS_PER_DAY).alias("_day")
    time = F.col("recorded_at")
    spans = rows.select(*keys, day, time.alias("started_at"), time.alias("ended_at"), *(value.alias(name) for name, (value, _) in measures.items()))
    merge = {name: how for name, (_, how) in measures.items()}
    daily = _join_close(spans, [*keys, "_day"], gap_minutes, merge)
    return _join_close(daily.drop("_day"), keys, gap_minutes, merge)


def alert_episodes(kept: DataFrame, bands, severities: Sequence[str], gap_minutes: int = 60) -> DataFrame:
    """One row per pollution event of a sensor: its readings of the given severities, at most ``gap_minutes`` apart.

    ``kept`` are validated, deduplicated sensor readings with their time as
    sent. Those without a sensor or a readable time are left out. Milder
    readings in between and a change of city do not end an event.
    """
    severity = classify_pm25(F.col("pm25"), bands).getField("severity")
    timed = kept.where(F.col("sensor_id").isNotNull() & severity.isin(list(severities)))
    timed = timed.withColumn("recorded_at", parse_timestamps(F.col("recorded_at"))).where("recorded_at is not null")
    worst = F.struct(pm25_band_no(F.col("pm25"), bands).alias("band_no"), severity.alias("severity"))
    measures = {"readings": (F.lit(1).cast("long"), F.sum), "peak_pm25": (F.col("pm25"), F.max), "worst": (worst, F.max)}
    found = episodes(timed, ["sensor_id"], gap_minutes, measures)
    return found.select("sensor_id", "started_at", "ended_at", "readings", "peak_pm25", F.col("worst.severity").alias("worst_severity"))


def station_gaps(station_bronze: DataFrame, regular_minutes: int = 60) -> DataFrame:
    """Per station, how many usable times it has and the longest stretch between two that follow each other.

    A time is usable if it can be read and has a positive PM2.5 or PM10 value.
    Times up to ``regular_minutes`` apart are regular reporting; a longer gap
    counts in full. Of equally long gaps the earliest is shown. A station
    without a gap has NULL bounds and 0 hours, or NULL without usable times.
    """
    listed = station_bronze.where("location_id is not null").select("location_id").distinct()
    usable = positive_particulates(station_bronze).select("location_id", parse_timestamps(F.col("recorded_at")).alias("at"))
    times = usable.where("location_id is not null and at is not null").distinct()

    def gap(earlier: Column, later: str) -> Column:
        length = _micros_after(later, earlier)
        found = F.struct(length.alias("micros"), (-F.unix_micros(earlier)).alias("order"), earlier.alias("gap_start"), F.col(later).alias("gap_end"))
        return F.when(length > regular_minutes * MICROS_PER_MINUTE, found)

    day = periods_since_epoch(F.unix_micros("at"), MICROS_PER_DAY)
    within = Window.partitionBy("location_id", "day").orderBy("at")
    days = times.withColumn("day", day).withColumn("gap", gap(F.lag("at").over(within), "at")).groupBy("location_id", "day").agg(
        F.count("at").alias("times"), F.min("at").alias("first"), F.max("at").alias("last"), F.max("gap").alias("gap")
    )
    across = gap(F.lag("last").over(Window.partitionBy("location_id").orderBy("day")), "first")
    longest = days.withColumn("between", across).groupBy("location_id").agg(
        F.sum("times").alias("usable_times"), F.greatest(F.max("gap"), F.max("between")).alias("gap")
    )
    hours = F.when(F.col("usable_times") > 0, F.coalesce(F.col("gap.micros") / MICROS_PER_HOUR, F.lit(0.0)))
    return listed.join(longest, "location_id", "left").select(
        "location_id", F.coalesce("usable_times", F.lit(0)).cast("long").alias("usable_times"), "gap.gap_start", "gap.gap_end", hours.alias("gap_hours")
    )


def drifting_sensors(cleaned: DataFrame, factor: float = 2.0, min_weeks: int = 3) -> DataFrame:
    """Sensors whose weekly median PM2.5 stays far from their city's for ``min_weeks`` calendar weeks in a row or longer.

    A week is high if the sensor's median is at least ``factor`` times the
    city's, and low if it is at most the city's divided by it; the city's must
    be positive. A week without readings ends a run.
    """
    weeks = sensor_drift(cleaned).where((F.col("readings") > 0) & (F.col("city_median") > 0))
    sensor, city = F.col("sensor_median"), F.col("city_median")
    marked = weeks.withColumn("direction", F.when(sensor >= factor * city, "high").when(sensor <= city / factor, "low")).where("direction is not null")
    keys = ["sensor_id", "city", "direction"]
    # In an unbroken run, week number and place grow together.
    number = F.floor(F.unix_date("week_start") / 7)
    run = number - F.row_number().over(Window.partitionBy(*keys).orderBy("week_start"))
    runs = marked.withColumn("_run", run).groupBy(*keys, "_run").agg(
        F.min("week_start").alias("first_week"), F.max("week_start").alias("last_week"), F.count(F.lit(1)).alias("weeks")
    )
    return runs.where(F.col("weeks") >= min_weeks).drop("_run")
