"""Data-quality reports of the Bronze feeds.

Both are partial/final hash aggregations over the whole feed, so they scale
with the data like the cleaning jobs themselves and never hold a group's
rows in one task.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aqspark.dimensions import SENSOR_SOURCE
from aqspark.functions.aqi import nan_to_null
from aqspark.functions.time import parse_timestamps, utc_date
from aqspark.operators.filters import SENSOR_RANGES
from aqspark.operators.windows import SENSOR_KEY

# Stations send this when they have no measurement.
NO_VALUE = -999.0


def _present(c):
    return c.isNotNull() & ~F.isnan(c)


def sensor_rejections(bronze: DataFrame) -> DataFrame:
    """Per sensor: delivered readings and why each one did or did not reach the cleaned layer.

    Every reading lands in exactly one outcome, checked in pipeline order:
    ``incomplete`` (no PM2.5 or AQI), ``out_of_range`` (PM2.5, CO2 or
    humidity outside its range, or missing), ``superseded`` (a later delivery
    of the same sensor and sent time won), else ``accepted``.
    ``unparsed_times`` counts accepted readings whose time text does not
    parse (they are kept with a NULL time).

    Only counts are needed, so no window ranks the readings: a first hash
    aggregation counts readings per (sensor, sent time, validity) and a
    second one sums those per sensor. A key that holds a large share of all
    readings is combined map-side like any other.
    """
    complete = _present(F.col("pm25")) & _present(F.col("aqi_value"))
    in_range = F.lit(True)
    for name, lo, hi in SENSOR_RANGES:
        c = F.col(name)
        in_range = in_range & _present(c) & (c >= F.lit(lo)) & (c <= F.lit(hi))
    per_key = (
        bronze.select(*SENSOR_KEY, complete.alias("complete"), (complete & in_range).alias("valid"))
        .groupBy(*SENSOR_KEY, "complete", "valid")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    valid, n = F.col("valid"), F.col("n")
    unparsed = parse_timestamps(F.col("recorded_at")).isNull()
    return per_key.groupBy("sensor_id").agg(
        F.sum(n).alias("delivered"),
        F.coalesce(F.sum(F.when(~F.col("complete"), n)), F.lit(0)).alias("incomplete"),
        F.coalesce(F.sum(F.when(F.col("complete") & ~valid, n)), F.lit(0)).alias("out_of_range"),
        F.coalesce(F.sum(F.when(valid, n - F.lit(1))), F.lit(0)).alias("superseded"),
        F.count_if(valid).alias("accepted"),
        F.count_if(valid & unparsed).alias("unparsed_times"),
    )


def station_staleness(station_bronze: DataFrame, now: datetime, stale_days: int = 7) -> DataFrame:
    """Per station: how current its measurements are at ``now``.

    ``newest_reading`` is the latest parseable time of a measurement with a
    value (-999 stands for none),
    ``newest_ingest`` the latest arrival, ``lag_hours`` the hours from the
    newest reading to ``now`` (NULL without a parseable time), and ``stale``
    is true when there is no reading within ``stale_days`` before ``now``.
    Rows without a station id are not reported.
    """
    now_col = F.lit(now).cast("timestamp")
    value = nan_to_null(F.col("pollutant_value"))
    ts = F.when(value != F.lit(NO_VALUE), parse_timestamps(F.col("recorded_at")))
    per_station = station_bronze.where(F.col("location_id").isNotNull()).groupBy("location_id").agg(
        F.count(F.lit(1)).alias("measurements"),
        F.max(ts).alias("newest_reading"),
        F.max("ingested_at").alias("newest_ingest"),
    )
    lag = (F.unix_micros(now_col) - F.unix_micros(F.col("newest_reading"))) / F.lit(3_600_000_000.0)
    return per_station.select(
        "location_id",
        "measurements",
        "newest_reading",
        "newest_ingest",
        lag.alias("lag_hours"),
        F.coalesce(F.col("newest_reading") < now_col - F.make_dt_interval(F.lit(stale_days)), F.lit(True)).alias("stale"),
    )


def sensor_drift(cleaned: DataFrame) -> DataFrame:
    """Per sensor, city and UTC week: the sensor's median PM2.5 next to its city's.

    ``week_start`` is the Monday (UTC) of the reading's week. ``city_median``
    is the exact median over all sensor readings of that city and week, and
    ``ratio`` = sensor median / city median (NULL when the city median is 0
    or missing). A sensor reading consistently above or below its city shows
    a ratio far from 1 week after week.

    Both medians are aggregates whose buffers hold value counts, so a city
    holding a large share of all readings is combined map-side; the city
    medians (one row per city and week) are joined back on their key.
    """
    rows = cleaned.where(
        (F.col("source") == F.lit(SENSOR_SOURCE))
        & F.col("sensor_id").isNotNull()
        & F.col("city").isNotNull()
        & F.col("recorded_at").isNotNull()
    ).select(
        "sensor_id",
        "city",
        F.nanvl(F.col("pm25"), F.lit(None).cast("double")).alias("pm25"),
        utc_week_start(F.col("recorded_at")).alias("week_start"),
    )
    per_sensor = rows.groupBy("sensor_id", "city", "week_start").agg(
        F.median("pm25").alias("sensor_median"), F.count("pm25").alias("readings")
    )
    per_city = rows.groupBy("city", "week_start").agg(F.median("pm25").alias("city_median"))
    joined = per_sensor.join(per_city, on=["city", "week_start"], how="left")
    ratio = F.when(F.col("city_median") != F.lit(0.0), F.col("sensor_median") / F.col("city_median"))
    return joined.select("sensor_id", "city", "week_start", "readings", "sensor_median", "city_median", ratio.alias("ratio"))


def utc_week_start(ts):
    """Monday (UTC) of the week an instant falls in, independent of the session zone."""
    day = utc_date(ts)
    return F.date_sub(day, F.pmod(F.dayofweek(day) + F.lit(5), F.lit(7)).cast("int"))
