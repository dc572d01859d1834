"""Top-k reports and time cuts relative to the newest sensor reading.

Top-k uses ``orderBy(...).limit(k)``, which Spark runs as
``TakeOrderedAndProject``: each partition keeps its own best k and only those
reach the final merge. "Newest reading" cuts use a scalar subquery, computed
once as a partial/final aggregate and inlined as a literal, so there is no
join and no global window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aqspark.operators.aggregates import city_means

LATEST_COLUMNS = ["recorded_at", "city", "sensor_id", "source", "pm25", "aqi_value", "aqi_category", "health_risk"]


def worst_reading(cleaned: DataFrame) -> DataFrame:
    """The single highest-AQI row; ties to the earliest time, then city, sensor, source, id."""
    return (
        cleaned.where(F.col("aqi_value").isNotNull())
        .orderBy(
            F.col("aqi_value").desc(),
            F.col("recorded_at").asc_nulls_last(),
            F.col("city").asc_nulls_last(),
            F.col("sensor_id").asc_nulls_last(),
            F.col("source").asc_nulls_last(),
            F.col("clean_id").asc_nulls_last(),
        )
        .limit(1)
    )


def worst_city(daily: DataFrame) -> DataFrame:
    """The city with the highest unweighted mean of daily average AQI; ties by name."""
    means = city_means(daily).where(F.col("avg_aqi").isNotNull())
    return means.orderBy(F.col("avg_aqi").desc(), F.col("city").asc()).limit(1)


def latest_readings(cleaned: DataFrame, k: int = 25) -> DataFrame:
    """The ``k`` most recent rows, newest first, with a full tie-break."""
    order = [F.col("recorded_at").desc_nulls_last()]
    order += [F.col(c).asc_nulls_last() for c in LATEST_COLUMNS[1:]]
    order += [F.col("clean_id").asc_nulls_last()]
    return cleaned.orderBy(*order).limit(k).select("clean_id", *LATEST_COLUMNS)


def newest_time(rows: DataFrame):
    """Scalar subquery: the latest non-NULL ``recorded_at`` of ``rows``."""
    return rows.agg(F.max("recorded_at")).scalar()


def anomalies_last_hour(flagged: DataFrame, hours: int = 1) -> DataFrame:
    """Count flagged spikes in the ``hours`` up to the newest reading, cutoff included.

    With no timed rows the newest time and cutoff are NULL and the count is 0.
    """
    newest = newest_time(flagged)
    cutoff = newest - F.make_dt_interval(F.lit(0), F.lit(hours))
    ts = F.col("recorded_at")
    in_window = F.col("is_anomaly") & (ts >= cutoff) & (ts <= newest)
    return flagged.where(in_window).agg(F.count(F.lit(1)).alias("anomalies")).select(
        newest.alias("newest"), cutoff.alias("cutoff"), "anomalies"
    )


def sensor_trend(flagged: DataFrame, hours: int = 6) -> DataFrame:
    """Rows of the ``hours`` up to the newest reading, in time then sensor order."""
    newest = newest_time(flagged)
    ts = F.col("recorded_at")
    cutoff = newest - F.make_dt_interval(F.lit(0), F.lit(hours))
    return (
        flagged.where((ts >= cutoff) & (ts <= newest))
        .select("clean_id", "recorded_at", "sensor_id", "aqi_value", "is_anomaly")
        .orderBy("recorded_at", "sensor_id", "clean_id")
    )
