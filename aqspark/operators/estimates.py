"""Figures estimated from other readings: current index, calibration, forecasts and expected values."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aqspark.dimensions import STATION_SOURCE, Band, stored_lookup
from aqspark.functions.aqi import aqi_line, classify_pm25, nan_to_null
from aqspark.functions.time import MICROS_PER_DAY, MICROS_PER_HOUR, periods_since_epoch, utc_date
from aqspark.operators.aggregates import exact_avg
from aqspark.operators.filters import sensor_rows


def nowcast(cleaned: DataFrame, bands: Sequence[Band], hours: int = 12) -> DataFrame:
    """Each sensor's current PM2.5 and index per UTC hour, from a weighted mean of the last ``hours`` hourly means.

    The steadier the means, the more the older ones weigh: an hour's weight is
    the ratio of the lowest to the highest mean, at least a half, to the power
    of its age. Hours without readings are skipped. Without a reading in the
    two hours before, all figures are NULL. Negative values count as 0.
    """
    hour = periods_since_epoch(F.unix_micros("recorded_at"), MICROS_PER_HOUR).alias("number")
    value = F.greatest(nan_to_null(F.col("pm25")), F.lit(0.0)).alias("value")
    rows = sensor_rows(cleaned).where(F.col("recorded_at").isNotNull() & nan_to_null(F.col("pm25")).isNotNull())
    hourly = rows.select("sensor_id", hour, value).groupBy("sensor_id", "number").agg(exact_avg("value").alias("mean"))
    window = Window.partitionBy("sensor_id").orderBy("number").rangeBetween(1 - hours, 0)
    past = hourly.withColumn("past", F.collect_list(F.struct("number", "mean")).over(window))
    low, high = F.array_min("past.mean"), F.array_max("past.mean")
    past = past.withColumn("w", F.when(high > 0, F.greatest(low / high, F.lit(0.5))).otherwise(1.0))
    weights = F.transform("past", lambda p: F.pow(F.col("w"), F.col("number") - p["number"]))
    total = lambda values: F.aggregate(values, F.lit(0.0), lambda a, b: a + b)
    weighted = total(F.zip_with(weights, F.col("past.mean"), lambda w, c: w * c)) / total(weights)
    recent = F.exists("past", lambda p: (F.col("number") - p["number"]).isin(1, 2))
    current = past.select("sensor_id", F.timestamp_micros(F.col("number") * MICROS_PER_HOUR).alias("hour"), F.when(recent, weighted).alias("nowcast_pm25"))
    pm25 = F.col("nowcast_pm25")
    return current.select("*", aqi_line(pm25, bands).alias("aqi_value"), classify_pm25(pm25, bands, gaps="next").getField("aqi_category").alias("aqi_category"))


def calibrate_sensors(cleaned: DataFrame, min_days: int = 10) -> DataFrame:
    """Sensor rows with PM2.5 corrected by a line fitted to the station rows of the sensor's city.

    The line is the least-squares fit of the city's daily station mean to the
    sensor's daily mean, over the days that have both. Without a fit (fewer
    than ``min_days`` days, equal sensor means, or a slope not above 0) the
    value stays as it is. Corrected values are at least 0.
    """
    pm25, day = nan_to_null(F.col("pm25")), utc_date(F.col("recorded_at")).alias("day")
    sensors = sensor_rows(cleaned)
    counted = (pm25.isNotNull()) & F.col("city").isNotNull() & F.col("recorded_at").isNotNull()
    x = sensors.where(counted).groupBy("sensor_id", "city", day).agg(exact_avg("pm25").alias("x"))
    y = cleaned.where((F.col("source") == STATION_SOURCE) & counted).groupBy("city", day).agg(exact_avg("pm25").alias("y"))
    fits = x.join(y, ["city", "day"]).groupBy("sensor_id", "city").agg(
        F.count(F.lit(1)).alias("paired_days"), F.regr_slope("y", "x").alias("a"), F.regr_intercept("y", "x").alias("b"), (F.min("x") < F.max("x")).alias("varies")
    )
    fitted = (F.col("paired_days") >= min_days) & F.col("varies") & (F.col("a") > 0)
    fits = stored_lookup(fits.select("sensor_id", "city", "paired_days", F.when(fitted, F.col("a")).alias("slope"), F.when(fitted, F.col("b")).alias("intercept")), "sensor fits")
    rows = sensors.select("clean_id", "sensor_id", "city", pm25.alias("pm25")).join(fits, ["sensor_id", "city"], "left")
    corrected = F.when(F.col("pm25").isNotNull(), F.greatest(F.col("slope") * F.col("pm25") + F.col("intercept"), F.lit(0.0)))
    return rows.select(
        "clean_id", "sensor_id", "city", "pm25", F.coalesce("paired_days", F.lit(0)).cast("long").alias("paired_days"), "slope", "intercept",
        F.when(F.col("slope").isNull(), F.col("pm25")).otherwise(corrected).alias("calibrated_pm25"),
    )


# How many known days a forecast may average: from the last one alone to a month.
FORECAST_SPANS = (1, 3, 7, 14, 30)


def forecast_daily(daily: DataFrame, first: date, last: date) -> DataFrame:
    """Each city's average index one day ahead, next to the true value and the last known one.

    ``daily`` has ``city``, ``report_date`` and ``avg_aqi``. The forecast is
    the mean of the city's last known days; over how many is decided anew for
    every date, by what would have been closest on all earlier dates of all
    cities. Only earlier days are ever used. Covers known days from ``first``
    to ``last`` that have an earlier known day.
    """
    known = daily.where("avg_aqi is not null").select("city", "report_date", F.col("avg_aqi").alias("actual_aqi"))
    order = Window.partitionBy("city").orderBy("report_date")
    means = F.array(*(F.struct(F.lit(n).alias("span"), F.avg("actual_aqi").over(order.rowsBetween(-n, -1)).alias("mean")) for n in FORECAST_SPANS))
    tried = known.select("*", F.lag("actual_aqi").over(order).alias("naive_aqi"), means.alias("means")).where("naive_aqi is not null")
    # One row per date and span: the totals of all earlier dates.
    errors = tried.select("report_date", "actual_aqi", F.inline("means")).groupBy("span", "report_date").agg(F.sum(F.abs(F.col("mean") - F.col("actual_aqi"))).alias("error"))
    before = F.sum("error").over(Window.partitionBy("span").orderBy("report_date").rowsBetween(Window.unboundedPreceding, -1))
    best = errors.withColumn("error", F.coalesce(before, F.lit(0.0))).groupBy("report_date").agg(F.min(F.struct("error", (-F.col("span")).alias("span"))).alias("best"))
    chosen = F.filter("means", lambda m: m["span"] == -F.col("best.span"))[0]["mean"]
    wanted = tried.where(F.col("report_date").between(F.lit(first), F.lit(last))).join(best, "report_date")
    return wanted.select("city", "report_date", F.greatest(F.lit(0.0), F.least(F.lit(500.0), chosen)).alias("forecast_aqi"), "actual_aqi", "naive_aqi")


def _conditions() -> dict[str, list[Column]]:
    """What a reading's PM2.5 may depend on, each as the columns whose values share an effect; missing values are one more."""
    step = lambda name, size: F.floor(nan_to_null(F.col(name)) / size)
    hour = F.floor(F.pmod(F.unix_micros("recorded_at"), F.lit(MICROS_PER_DAY)) / MICROS_PER_HOUR)
    return {
        "hour": [hour],
        "zone_hour": [F.col("zone_type"), hour],
        "wind": [step("wind_speed_kmh", 4)],
        "temperature": [step("temperature_c", 4)],
        "humidity": [step("humidity_pct", 10)],
        "sensor": [F.col("sensor_id")],
    }


def expected_pm25(readings: DataFrame, since: datetime) -> DataFrame:
    """What each reading from ``since`` on should show, given its zone, hour, weather and sensor in the time before.

    Starts from the zone's mean (``zone_pm25``; of all zones for a new one).
    Then each condition adds the mean of what the ones before left unexplained.
    An effect is shrunk by how much of it may be chance, so conditions that
    explain nothing add nothing. ``readings`` are cleaned, with a timestamp in
    ``recorded_at``; all estimates are NULL if none is earlier than ``since``.

    Earlier readings are read once, into counts and sums per combination of
    conditions; everything is learned from these.
    """
    start = F.lit(since).cast("timestamp")
    columns = ["reading_id", "sensor_id", "recorded_at", "pm25"]
    parts = {what: {f"{what}_{i}": part for i, part in enumerate(keys)} for what, keys in _conditions().items()}
    keys = {name: part for of in parts.values() for name, part in of.items()}
    rows = readings.select(*columns, F.col("zone_type").alias("zone"), *(part.alias(name) for name, part in keys.items()))
    past, new = rows.where(F.col("recorded_at") < start), rows.where(F.col("recorded_at") >= start)
    sums = [F.count(F.lit(1)).alias("n"), F.sum("pm25").alias("total"), F.sum(F.col("pm25") * F.col("pm25")).alias("squares")]
    cells = stored_lookup(past.groupBy("zone", *keys).agg(*sums), "past conditions")

    def with_effect(frame: DataFrame, effects: DataFrame, names: Sequence[str]) -> DataFrame:
        on = [F.col(name).eqNullSafe(F.col(f"{name}_of")) for name in names]
        return frame.join(effects.withColumnsRenamed({name: f"{name}_of" for name in names}), on, "left").drop(*(f"{name}_of" for name in names))

    zones = cells.groupBy("zone").agg((F.sum("total") / F.sum("n")).alias("zone_mean"))
    overall = F.lit(cells.agg(F.sum("total") / F.sum("n")).first()[0]).cast("double")
    begin = lambda frame: with_effect(frame, zones, ["zone"]).withColumn("zone_pm25", F.coalesce("zone_mean", overall)).withColumn("expected", F.col("zone_pm25"))
    cells, new = begin(cells), begin(new)
    for what, of in parts.items():
        n, expected = F.col("n"), F.col("expected")
        left = F.col("total") - n * expected
        left_squares = F.col("squares") - 2 * expected * F.col("total") + n * expected * expected
        effects = cells.groupBy(*of).agg(F.sum("n").alias("n"), (F.sum(left) / F.sum("n")).alias("mean"), F.sum(left_squares).alias("squares"))
        effects = stored_lookup(effects, f"effects of {what}")
        count, groups, explained, all_, sizes = effects.agg(
            F.sum("n"), F.count("n"), F.sum(n * F.col("mean") * F.col("mean")), F.sum("squares"), F.sum(n * n)
        ).first()
        # Group means differ by chance (noise / n) and by a true effect, which is what is left beyond chance.
        if not count or count <= groups or count * count <= sizes:
            continue
        noise = (all_ - explained) / (count - groups)
        effect = (explained - groups * noise) / (count - sizes / count)
        if effect > 0:
            shrunk = effects.select(*of, (F.col("mean") * n / (n + noise / effect)).alias("effect"))
            add = lambda frame: with_effect(frame, shrunk, list(of)).withColumn("expected", F.col("expected") + F.coalesce("effect", F.lit(0.0))).drop("effect")
            cells, new = add(cells), add(new)
    return new.select(*columns, "zone_pm25", F.when(F.col("expected") < 0, 0.0).otherwise(F.col("expected")).alias("expected_pm25"))
