"""Aggregations: station pivots, the daily city layer and dashboard figures.

Every aggregate here is algebraic (sums, counts, min, max), so Spark combines
rows map-side before the shuffle and a hot city, station or day never lands
whole in one task. The dominant health risk is counted per (city, day,
label) in a first hash aggregation and chosen in a second, small one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aqspark.dimensions import SENSOR_SOURCE, STATION_SOURCE
from aqspark.functions.aqi import nan_to_null
from aqspark.functions.rounding import round_half_up, round_scaled
from aqspark.functions.time import utc_date
from aqspark.operators.filters import PARTICULATES

STATION_KEYS = ("location_id", "station_name", "city", "country_code", "latitude", "longitude", "recorded_at")

# Exact decimal type used to sum doubles: 20 integer and 18 fractional digits.
EXACT_SUM_TYPE = "decimal(38,18)"


def exact_avg(x: Column | str) -> Column:
    """Mean of a double column that does not depend on summation order.

    Each value is taken at its shortest decimal text (exact up to 18
    fractional digits), summed exactly as a decimal, divided, and converted
    back to the nearest double. A plain double ``avg`` can change its last
    bit with the partitioning, and a rounded daily value with it when the
    mean sits on a rounding tie. NaN and infinities count as missing.
    """
    c = F.col(x) if isinstance(x, str) else x
    return F.avg(c.try_cast(EXACT_SUM_TYPE)).cast("double")


def pivot_by_station(measurements: DataFrame) -> DataFrame:
    """Long -> wide: mean PM2.5 and PM10 per station and instant.

    ``measurements`` are positive particulates with ``recorded_at`` already
    parsed to a timestamp. A NULL in any key drops the row; NaN coordinates
    count as NULL. Both ``pm25`` and ``pm10`` always exist, NULL when the
    group has no value of that pollutant.
    """
    keyed = measurements.withColumn("latitude", nan_to_null(F.col("latitude"))).withColumn(
        "longitude", nan_to_null(F.col("longitude"))
    )
    return keyed.dropna(subset=list(STATION_KEYS)).groupBy(*STATION_KEYS).agg(*_pollutant_means())


def _pollutant_means() -> list[Column]:
    """One conditional mean per particulate: a pivot done in a single aggregation.

    ``groupBy().pivot()`` would plan two aggregations (per key and pollutant,
    then per key); conditional aggregates need one shuffle.
    """
    kind, value = F.col("pollutant_type"), F.col("pollutant_value")
    return [exact_avg(F.when(kind == F.lit(p), value)).alias(p) for p in PARTICULATES]


def pivot_by_city(measurements: DataFrame) -> DataFrame:
    """Long -> wide per raw city text and instant, merging stations.

    NULL city or time forms its own group. The coordinates are the smallest
    ``(latitude, longitude)`` pair among rows having both, so the result is
    repeatable. Groups without PM2.5 are dropped.

    Two steps: exact sums and counts per (city, instant, coordinate pair) in
    a code-generated hash aggregation, then means and the smallest pair per
    (city, instant). Only the second, much smaller step compares pairs.
    """
    lat, lon = nan_to_null(F.col("latitude")), nan_to_null(F.col("longitude"))
    kind, value = F.col("pollutant_type"), F.col("pollutant_value")
    sums = []
    for p in PARTICULATES:
        picked = F.when(kind == F.lit(p), value)
        sums += [F.sum(picked.try_cast(EXACT_SUM_TYPE)).alias(f"sum_{p}"), F.count(picked).alias(f"n_{p}")]
    per_pair = measurements.groupBy("city", "recorded_at", lat.alias("lat"), lon.alias("lon")).agg(*sums)
    pair = F.when(F.col("lat").isNotNull() & F.col("lon").isNotNull(), F.struct("lat", "lon"))
    wide = per_pair.groupBy("city", "recorded_at").agg(
        *[_mean(f"sum_{p}", f"n_{p}").alias(p) for p in PARTICULATES],
        F.min(pair).alias("_pair"),
    )
    return wide.where(F.col("pm25").isNotNull()).select(
        "city",
        "recorded_at",
        "pm25",
        "pm10",
        F.col("_pair.lat").alias("latitude"),
        F.col("_pair.lon").alias("longitude"),
    )


def _exact(name: str) -> Column:
    return F.col(name).try_cast(EXACT_SUM_TYPE)


def daily_partials(rows: DataFrame) -> DataFrame:
    """First step of the daily roll-up: partial sums per (city, UTC day, health risk).

    Only algebraic aggregates, so Spark runs it as a code-generated hash
    aggregation combined map-side; its output has at most one row per city,
    day and risk label, whatever the input size.
    """
    return rows.groupBy("city", utc_date(F.col("recorded_at")).alias("report_date"), "health_risk").agg(
        F.sum(_exact("aqi_value")).alias("sum_aqi"),
        F.count(_exact("aqi_value")).alias("n_aqi"),
        F.max(nan_to_null(F.col("aqi_value"))).alias("max_aqi"),
        F.min(nan_to_null(F.col("aqi_value"))).alias("min_aqi"),
        F.sum(_exact("pm25")).alias("sum_pm25"),
        F.count(_exact("pm25")).alias("n_pm25"),
        F.sum(_exact("co2_ppm")).alias("sum_co2"),
        F.count(_exact("co2_ppm")).alias("n_co2"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def _mean(total: str, n: str) -> Column:
    return F.try_divide(F.sum(total), F.sum(n)).cast("double")


def daily_from_partials(partials: DataFrame, count_rows: str = "all") -> DataFrame:
    """Second step: combine the per-risk partials into one row per city and day.

    Means are exact decimal sums over exact counts; ``dominant_risk`` is the
    label with the most rows, ties to the alphabetically first, NULL when no
    row has a label.
    """
    risk = F.col("health_risk")
    best = F.min(F.when(risk.isNotNull(), F.struct((-F.col("n_rows")).alias("neg_rows"), risk.alias("risk"))))
    count = F.sum("n_rows") if count_rows == "all" else F.sum("n_aqi")
    return partials.groupBy("city", "report_date").agg(
        _mean("sum_aqi", "n_aqi").alias("avg_aqi"),
        F.max("max_aqi").alias("max_aqi"),
        F.min("min_aqi").alias("min_aqi"),
        _mean("sum_pm25", "n_pm25").alias("avg_pm25"),
        _mean("sum_co2", "n_co2").alias("avg_co2"),
        best.getField("risk").alias("dominant_risk"),
        count.cast("long").alias("reading_count"),
    )


def round_daily(daily: DataFrame, rounding: str) -> DataFrame:
    """Apply one of the daily layer's rounding rules (see ``city_daily``)."""
    if rounding == "scaled":
        for name in ("avg_aqi", "max_aqi", "min_aqi", "avg_pm25", "avg_co2"):
            daily = daily.withColumn(name, round_scaled(F.col(name)))
    elif rounding == "sql":
        for name in ("avg_aqi", "avg_pm25", "avg_co2"):
            daily = daily.withColumn(name, round_half_up(F.col(name)))
    elif rounding != "none":
        raise ValueError(f"unknown rounding {rounding!r}")
    return daily


def city_daily(cleaned: DataFrame, rounding: str = "scaled", count_rows: str = "all", keep_null_keys: bool = False) -> DataFrame:
    """Roll the cleaned layer up to one row per city and UTC day.

    * ``rounding="scaled"``: all five measures rounded as pandas does (the
      pipeline's daily layer); ``"sql"``: only the three means, half away
      from zero (the SQL variant); ``"none"``: unrounded (the live view).
    * ``count_rows="all"`` counts every row of the group; ``"aqi"`` only rows
      carrying an AQI value.
    * ``keep_null_keys``: NULL city or day forms its own group (SQL variant);
      otherwise rows with NULL city or time are dropped first.

    ``dominant_risk`` is the most frequent non-NULL health risk, ties to the
    alphabetically first label, NULL when there is none. The roll-up runs in
    two steps (``daily_partials`` then ``daily_from_partials``): the large
    pass is a code-generated hash aggregation, and the label count needs no
    per-group map.
    """
    rows = cleaned if keep_null_keys else cleaned.where(F.col("city").isNotNull() & F.col("recorded_at").isNotNull())
    return round_daily(daily_from_partials(daily_partials(rows), count_rows), rounding)


def city_hourly_profile(cleaned: DataFrame) -> DataFrame:
    """Daily cycle per city: mean AQI and PM2.5 by UTC hour of day (0-23), with row counts.

    The hour is taken from the instant's microseconds, so it is the UTC hour
    whatever the session zone. Rows without a city or time are left out.
    """
    placed = cleaned.where(F.col("city").isNotNull() & F.col("recorded_at").isNotNull())
    micros = F.unix_micros(F.col("recorded_at"))
    hour = (F.pmod(micros, F.lit(86_400_000_000)) / F.lit(3_600_000_000)).cast("int")
    return placed.groupBy("city", hour.alias("hour_utc")).agg(
        exact_avg("aqi_value").alias("avg_aqi"),
        exact_avg("pm25").alias("avg_pm25"),
        F.count(F.lit(1)).alias("readings"),
    )


def dominant_risk_by_city(cleaned: DataFrame) -> DataFrame:
    """Per non-NULL city: the most frequent health risk and how often it occurs.

    Counted in two aggregation steps, per (city, risk) and then per city, so
    only a handful of rows per city reach the second shuffle.
    """
    counts = cleaned.where(F.col("city").isNotNull()).groupBy("city", "health_risk").agg(F.count(F.lit(1)).alias("n"))
    risk = F.col("health_risk")
    best = F.min(F.when(risk.isNotNull(), F.struct((-F.col("n")).alias("neg_n"), risk.alias("risk"))))
    return (
        counts.groupBy("city")
        .agg(best.alias("_best"))
        .select(
            "city",
            F.col("_best.risk").alias("dominant_risk"),
            F.coalesce(-F.col("_best.neg_n"), F.lit(0)).cast("long").alias("risk_rows"),
        )
    )


def source_counts(cleaned: DataFrame) -> DataFrame:
    """Cleaned rows per feed; an absent feed counts zero."""
    return cleaned.agg(
        F.count_if(F.col("source") == F.lit(SENSOR_SOURCE)).alias("sensor_rows"),
        F.count_if(F.col("source") == F.lit(STATION_SOURCE)).alias("station_rows"),
    )


def snapshot_kpis(cleaned: DataFrame) -> DataFrame:
    """Total readings and mean PM2.5 of the given rows."""
    return cleaned.agg(F.count(F.lit(1)).alias("total_readings"), exact_avg("pm25").alias("avg_pm25"))


def critical_share(cleaned: DataFrame) -> DataFrame:
    """Percentage of rows whose risk is CRITICAL; unlabelled rows count in the base."""
    crit = F.count_if(F.col("health_risk") == F.lit("CRITICAL"))
    return cleaned.agg(F.try_divide(crit * F.lit(100.0), F.count(F.lit(1))).alias("critical_pct"))


def station_map(cleaned: DataFrame) -> DataFrame:
    """One point per (city, latitude, longitude) with the mean AQI and row count."""
    return (
        cleaned.dropna(subset=["city", "latitude", "longitude"])
        .groupBy("city", "latitude", "longitude")
        .agg(exact_avg("aqi_value").alias("avg_aqi"), F.count(F.lit(1)).alias("readings"))
    )


def city_list(cleaned: DataFrame) -> DataFrame:
    """Distinct non-NULL cities in code-point order with their 1-based position.

    The window runs over the distinct city names only (a few per country),
    after the distinct has already been aggregated map-side.
    """
    cities = cleaned.where(F.col("city").isNotNull()).select("city").distinct()
    return cities.withColumn("position", F.row_number().over(Window.orderBy("city")).cast("int"))


def city_means(daily: DataFrame) -> DataFrame:
    """Unweighted mean of daily average AQI per city: every day weighs the same."""
    return daily.groupBy("city").agg(exact_avg("avg_aqi").alias("avg_aqi"))


def city_ranking(daily: DataFrame) -> DataFrame:
    """Cities from cleanest to most polluted, ties by name, NULL means last.

    The ranking window runs over the per-city means (one row per city).
    """
    means = city_means(daily)
    order = Window.orderBy(F.col("avg_aqi").asc_nulls_last(), F.col("city").asc_nulls_last())
    return means.withColumn("rank", F.row_number().over(order).cast("int"))


def layer_counts(sensor_bronze: DataFrame, station_bronze: DataFrame, cleaned: DataFrame, daily: DataFrame) -> DataFrame:
    """Row count of each of the four layers, one row per layer."""
    parts = [
        ("sensor_bronze", sensor_bronze),
        ("station_bronze", station_bronze),
        ("cleaned", cleaned),
        ("daily", daily),
    ]
    out = None
    for name, df in parts:
        counted = df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("layer"), "row_count")
        out = counted if out is None else out.unionByName(counted)
    return out
