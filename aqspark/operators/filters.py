"""Row filters of the Bronze and cleaned layers.

All are plain predicates, so Catalyst pushes the comparisons on stored
columns down to the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aqspark.dimensions import SENSOR_SOURCE
from aqspark.functions.time import days_before

# Valid sensor ranges, bounds included: (column, low, high).
SENSOR_RANGES = (
    ("pm25", 0.0, 500.0),
    ("co2_ppm", 400.0, 2000.0),
    ("humidity_pct", 0.0, 100.0),
)

# Station pollutants kept at ingest, and those that reach the cleaned layer.
WANTED_POLLUTANTS = ("pm25", "pm10", "co2")
PARTICULATES = ("pm25", "pm10")


def _present(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c)


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop sensor readings without a PM2.5 value or an AQI value (NaN counts as missing)."""
    return df.where(_present(F.col("pm25")) & _present(F.col("aqi_value")))


def validate_ranges(df: DataFrame, ranges=SENSOR_RANGES) -> DataFrame:
    """Keep readings whose checked columns all lie in range; NULL or NaN fails."""
    cond = F.lit(True)
    for name, lo, hi in ranges:
        c = F.col(name)
        cond = cond & _present(c) & (c >= F.lit(lo)) & (c <= F.lit(hi))
    return df.where(cond)


def wanted_pollutants(df: DataFrame, wanted: Iterable[str] = WANTED_POLLUTANTS) -> DataFrame:
    """Keep station measurements of the wanted pollutants (exact, case-sensitive)."""
    return df.where(F.col("pollutant_type").isin(list(wanted)))


def positive_particulates(df: DataFrame) -> DataFrame:
    """Keep PM2.5 and PM10 measurements with a value strictly above zero."""
    v = F.col("pollutant_value")
    return df.where(F.col("pollutant_type").isin(list(PARTICULATES)) & _present(v) & (v > F.lit(0.0)))


def drop_unplaceable(df: DataFrame, columns: Iterable[str] = ("city", "recorded_at")) -> DataFrame:
    """Drop rows missing any of the columns needed to place them (only NULL drops)."""
    return df.dropna(subset=list(columns))


def recent_days(df: DataFrame, now: datetime | Column, days: int, ts_col: str = "recorded_at") -> DataFrame:
    """Keep rows at or after ``now`` minus ``days`` x 24 h; no upper bound.

    ``now`` is a parameter, so a rerun with the same clock keeps the same rows.
    """
    now_col = now if isinstance(now, Column) else F.lit(now).cast("timestamp")
    return df.where(F.col(ts_col) >= days_before(now_col, days))


def city_filter(df: DataFrame, cities: Iterable[str] | None) -> DataFrame:
    """Restrict to the chosen cities (exact text); an empty choice keeps every row."""
    chosen = list(cities or [])
    if not chosen:
        return df
    return df.where(F.col("city").isin(chosen))


def sensor_rows(df: DataFrame) -> DataFrame:
    """Cleaned rows from the sensor feed that carry a sensor id."""
    return df.where((F.col("source") == F.lit(SENSOR_SOURCE)) & F.col("sensor_id").isNotNull())
