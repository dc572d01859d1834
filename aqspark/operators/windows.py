"""Deduplication and per-sensor anomaly flags.

Deduplication keeps the top row per key with ``row_number() == 1``; Spark
plans that as a ``WindowGroupLimit`` on both sides of the shuffle, so repeated
deliveries are already thinned before they cross the network.

The anomaly baseline is a per-sensor aggregate joined back to the rows, never
a window over a sensor's whole history: one sensor may hold a third of all
readings, and an aggregate is combined map-side (the exact median's buffer is
a value -> count map, bounded by the sensor's distinct values, not its row
count). The joined side has one row per sensor; it is stored once, so that
Spark knows its size and broadcasts it while it is small. Beyond that the join
shuffles both sides.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aqspark.dimensions import stored_lookup
from aqspark.functions.aqi import nan_to_null
from aqspark.functions.time import parse_timestamps
from aqspark.operators.filters import drop_incomplete, validate_ranges

SENSOR_KEY = ("sensor_id", "recorded_at")

# Rank accuracy of the approximate median: the rank error is at most n / 10000.
APPROX_MEDIAN_ACCURACY = 10_000


def keep_top(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row of each key under ``order``; NULL keys count as equal."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def dedupe_keep_last(df: DataFrame) -> DataFrame:
    """Per (sensor_id, recorded_at text exactly as sent) keep the last delivery.

    Delivery order is ``reading_id``. The same instant written in two text
    forms is two keys. Validation must run first so an invalid correction
    never displaces a valid reading.
    """
    return keep_top(df, SENSOR_KEY, [F.col("reading_id").desc()])


def dedupe_latest_ingest(df: DataFrame, parsed_col: str = "recorded_ts") -> DataFrame:
    """Per (sensor_id, parsed instant) keep the newest ingest, then the highest id.

    All unparseable times of one sensor share the NULL instant and form one group.
    """
    with_ts = df if parsed_col in df.columns else df.withColumn(parsed_col, parse_timestamps(F.col("recorded_at")))
    return keep_top(
        with_ts,
        ("sensor_id", parsed_col),
        [F.col("ingested_at").desc_nulls_last(), F.col("reading_id").desc()],
    )


def valid_sensor_readings(bronze: DataFrame) -> DataFrame:
    """Sensor readings that pass both the completeness and the range checks."""
    return validate_ranges(drop_incomplete(bronze))


def sensor_medians(sensor_rows: DataFrame, exact: bool = True) -> DataFrame:
    """One row per sensor with its median PM2.5 (``median_pm25``).

    ``exact=False`` uses a mergeable quantile sketch instead of the exact
    value counts: the result is one of the sensor's values whose rank is
    within ``n / APPROX_MEDIAN_ACCURACY`` of the middle.
    """
    pm25 = nan_to_null(F.col("pm25"))
    if exact:
        agg = F.median(pm25)
    else:
        agg = F.percentile_approx(pm25, F.lit(0.5), F.lit(APPROX_MEDIAN_ACCURACY))
    return sensor_rows.groupBy("sensor_id").agg(agg.alias("median_pm25"))


def flag_anomalies(sensor_rows: DataFrame, exact: bool = True) -> DataFrame:
    """Add ``median_pm25`` and ``is_anomaly`` (PM2.5 at least twice a positive median).

    The median covers each sensor's whole history as given. ``is_anomaly``
    is never NULL: a NULL reading or median gives false.
    """
    medians = stored_lookup(sensor_medians(sensor_rows, exact), "sensor medians")
    flagged = sensor_rows.join(medians, on="sensor_id", how="left")
    med = F.col("median_pm25")
    spike = (med > F.lit(0.0)) & (nan_to_null(F.col("pm25")) >= F.lit(2.0) * med)
    return flagged.withColumn("is_anomaly", F.coalesce(spike, F.lit(False)))
