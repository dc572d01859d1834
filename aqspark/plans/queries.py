"""Named queries over a data folder: each takes ``(spark, data_dir)``.

``data_dir`` holds the layer tables as ``<name>.parquet``. Every query reads
the whole tables it needs. The job-style queries (``silver_job``,
``gold_job``, ``bronze_to_gold``, ``run_metrics``) write their outputs first,
to a fresh folder under the session's shared checkpoint folder, and return what
they wrote; those that look rows up in a derived table, such as sensor medians,
store that table there first. All others are lazy.

Query parameters (the run clock, recency windows, the city choice) are
module constants here so every report of one run agrees on them.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from aqspark import schemas
from aqspark.dimensions import load_bands, load_centroids
from aqspark.functions import aqi as aqi_fn
from aqspark.functions.rounding import round_exact, round_half_up, round_scaled
from aqspark.functions.time import parse_timestamps, utc_date
from aqspark.operators import aggregates as agg
from aqspark.operators import filters, joins, quality, topk, windows
from aqspark.plans import dashboard, gold, silver, stations
from aqspark.sources.scratch import new_work_dir
from aqspark.sources.sinks import stamp
from aqspark.sources.tables import read_table

# Run clock of the reports: the end of the reading span, 2025-06-01 00:00 UTC.
RUN_CLOCK = datetime(2025, 6, 1, tzinfo=timezone.utc)
# Recency windows in days: the short one for run counts, the long one for the daily job.
RECENT_DAYS_SHORT = 7
RECENT_DAYS_GOLD = 30
# The city picker's sample selection (composed accent in the second name).
CITY_CHOICE = ("Aldermoor", "Lévanne")
# Cleaned rows processed at or after this instant arrive late in the merge report.
LATE_SINCE = datetime(2025, 5, 15, tzinfo=timezone.utc)


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def _bands(spark, data_dir):
    return load_bands(_t(spark, data_dir, "aqi_bands"))


def _centroid_list(spark, data_dir):
    return load_centroids(_t(spark, data_dir, "city_centroids"))


def _pm25(df: DataFrame) -> DataFrame:
    return df.withColumn("pm25", aqi_fn.nan_to_null(F.col("pm25")))


# ---------------------------------------------------------------- functions


def parse_timestamps_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sensor reading's sent time text next to its parsed UTC instant."""
    iot = _t(spark, data_dir, "iot_readings")
    return iot.select("reading_id", "recorded_at", parse_timestamps(F.col("recorded_at")).alias("parsed"))


def aqi_score_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sensor reading's PM2.5 scored on the index with the pipeline's rule."""
    bands = _bands(spark, data_dir)
    iot = _pm25(_t(spark, data_dir, "iot_readings"))
    return iot.select("reading_id", "pm25", aqi_fn.aqi_score(F.col("pm25"), bands).alias("aqi"))


def aqi_score_sql_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """PM2.5 scored with the SQL variant (upper bounds, no lower clamp, half-up)."""
    bands = _bands(spark, data_dir)
    iot = _pm25(_t(spark, data_dir, "iot_readings")).where(F.col("pm25").isNotNull())
    return iot.select("reading_id", "pm25", aqi_fn.aqi_score_sql(F.col("pm25"), bands).alias("aqi"))


def classify_pm25_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category, severity and risk of each reading's PM2.5 (holes fall to the top band)."""
    bands = _bands(spark, data_dir)
    iot = _pm25(_t(spark, data_dir, "iot_readings"))
    labels = aqi_fn.classify_pm25(F.col("pm25"), bands, gaps="top")
    return iot.select("reading_id", "pm25", labels.alias("l")).select("reading_id", "pm25", "l.*")


def classify_pm25_sql_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category and risk of each reading's PM2.5 by upper band bounds alone."""
    iot = _pm25(_t(spark, data_dir, "iot_readings")).where(F.col("pm25").isNotNull())
    labels = aqi_fn.classify_pm25(F.col("pm25"), gaps="next")
    return iot.select("reading_id", "pm25", labels.alias("l")).select(
        "reading_id", "pm25", "l.aqi_category", "l.health_risk"
    )


def classify_aqi_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category, severity and risk of each reading's incoming AQI value."""
    bands = _bands(spark, data_dir)
    iot = _t(spark, data_dir, "iot_readings").withColumn("aqi_value", aqi_fn.nan_to_null(F.col("aqi_value")))
    labels = aqi_fn.classify_aqi(F.col("aqi_value"), bands)
    return iot.select("reading_id", "aqi_value", labels.alias("l")).select("reading_id", "aqi_value", "l.*")


def aqi_display_band_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display bucket of every cleaned reading's AQI."""
    clean = _t(spark, data_dir, "aqi_clean")
    return clean.select("clean_id", "aqi_value", aqi_fn.display_band(F.col("aqi_value")).alias("display_band"))


def band_range_join_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Band of every reading by a range match against the band table."""
    bands = _bands(spark, data_dir)
    iot = _pm25(_t(spark, data_dir, "iot_readings")).select("reading_id", "pm25")
    return joins.band_range_join(iot, bands).select("reading_id", "pm25", "band_no")


def round_measures_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned PM2.5 rounded under each of the three rules, side by side."""
    clean = _t(spark, data_dir, "aqi_clean").where(F.col("pm25").isNotNull())
    p = F.col("pm25")
    return clean.select(
        "clean_id",
        "pm25",
        round_exact(p).alias("r_exact"),
        round_scaled(p).alias("r_scaled"),
        round_half_up(p).alias("r_half_up"),
    )


def report_date_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """UTC calendar date of every cleaned reading."""
    clean = _t(spark, data_dir, "aqi_clean")
    return clean.select("clean_id", "recorded_at", utc_date(F.col("recorded_at")).alias("report_date"))


def audit_timestamps_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sensor reading stamped with one load time (the run clock)."""
    iot = _t(spark, data_dir, "iot_readings").select("reading_id")
    return stamp(iot, "loaded_at", RUN_CLOCK)


# ---------------------------------------------------------------- filters


def drop_incomplete_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensor readings that carry both PM2.5 and an AQI value."""
    return filters.drop_incomplete(_t(spark, data_dir, "iot_readings")).select("reading_id", "pm25", "aqi_value")


def validate_ranges_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensor readings whose PM2.5, CO2 and humidity are in range."""
    return filters.validate_ranges(_t(spark, data_dir, "iot_readings")).select(
        "reading_id", "pm25", "co2_ppm", "humidity_pct"
    )


def positive_particulates_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station PM2.5 / PM10 measurements with a positive value."""
    return filters.positive_particulates(_t(spark, data_dir, "openaq_raw")).select(
        "raw_id", "pollutant_type", "pollutant_value"
    )


def wanted_pollutants_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station measurements of the pollutants kept at ingest."""
    return filters.wanted_pollutants(_t(spark, data_dir, "openaq_raw")).select(
        "raw_id", "location_id", "pollutant_type", "pollutant_value"
    )


def drop_unplaceable_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned rows that have both a city and a time."""
    return filters.drop_unplaceable(_t(spark, data_dir, "aqi_clean")).select("clean_id", "city", "recorded_at")


def recent_days_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned rows of the last week before the run clock."""
    clean = _t(spark, data_dir, "aqi_clean")
    return filters.recent_days(clean, RUN_CLOCK, RECENT_DAYS_SHORT).select("clean_id", "recorded_at")


def city_filter_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned rows of the sample city choice."""
    return filters.city_filter(_t(spark, data_dir, "aqi_clean"), CITY_CHOICE).select("clean_id", "city")


def sensor_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned rows from the sensor feed with a sensor id."""
    return filters.sensor_rows(_t(spark, data_dir, "aqi_clean")).select("clean_id", "sensor_id", "recorded_at")


# ---------------------------------------------------------------- dedupe, joins


def dedupe_keep_last_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The valid sensor readings that survive last-delivery deduplication."""
    iot = _t(spark, data_dir, "iot_readings")
    kept = windows.dedupe_keep_last(windows.valid_sensor_readings(iot))
    return kept.select("reading_id", "sensor_id", "recorded_at")


def dedupe_latest_ingest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The valid sensor readings that survive newest-ingest deduplication."""
    iot = _t(spark, data_dir, "iot_readings")
    kept = windows.dedupe_latest_ingest(windows.valid_sensor_readings(iot), "recorded_ts")
    return kept.select("reading_id", "sensor_id", F.col("recorded_ts").alias("recorded_at"), "ingested_at")


def city_centroid_join_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sensor reading with its city's centroid coordinates."""
    iot = _t(spark, data_dir, "iot_readings").select("reading_id", "city")
    joined = joins.city_centroid_join(iot, _t(spark, data_dir, "city_centroids"))
    return joined.select("reading_id", "city", "latitude", "longitude")


def nearest_city_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every station row's nearest centroid city."""
    raw = _t(spark, data_dir, "openaq_raw")
    city = joins.nearest_city(F.col("latitude"), F.col("longitude"), _centroid_list(spark, data_dir))
    return raw.select("raw_id", "latitude", "longitude", city.alias("city"))


def advisory_join_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cleaned reading with the advisory of its category."""
    clean = _t(spark, data_dir, "aqi_clean").select("clean_id", "aqi_category")
    joined = joins.advisory_join(clean, _t(spark, data_dir, "advisories"))
    return joined.select("clean_id", "aqi_category", "advisory")


# ---------------------------------------------------------------- station pivots


def _positive_parsed(spark, data_dir) -> DataFrame:
    raw = filters.positive_particulates(_t(spark, data_dir, "openaq_raw"))
    return raw.withColumn("recorded_at", parse_timestamps(F.col("recorded_at")))


def pivot_by_station_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean PM2.5 and PM10 per station and instant."""
    measured = _positive_parsed(spark, data_dir)
    return agg.pivot_by_station(measured).select(*agg.STATION_KEYS, "pm25", "pm10")


def pivot_by_city_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean PM2.5 and PM10 per raw city text and instant, stations merged."""
    return agg.pivot_by_city(_positive_parsed(spark, data_dir))


def conform_silver_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station Bronze rows projected onto the cleaned-layer columns."""
    raw = _t(spark, data_dir, "openaq_raw")
    parsed = raw.withColumn("recorded_at", parse_timestamps(F.col("recorded_at"))).select(
        "raw_id", "city", "latitude", "longitude", "recorded_at"
    )
    return silver.conform_silver(parsed, silver.STATION_SOURCE, keep=["raw_id"])


# ---------------------------------------------------------------- silver


def silver_sensors_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned sensor rows (pipeline rules)."""
    return silver.silver_sensors(
        _t(spark, data_dir, "iot_readings"), _t(spark, data_dir, "city_centroids"), _bands(spark, data_dir)
    )


def silver_stations_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned station rows (pipeline rules)."""
    return silver.silver_stations(
        _t(spark, data_dir, "openaq_raw"), _centroid_list(spark, data_dir), _bands(spark, data_dir)
    )


def silver_sensors_sql_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned sensor rows (SQL variant)."""
    return silver.silver_sensors_sql(_t(spark, data_dir, "iot_readings"))


def silver_stations_sql_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned station rows (SQL variant)."""
    return silver.silver_stations_sql(_t(spark, data_dir, "openaq_raw"))


def _silver_union(spark, data_dir) -> DataFrame:
    return silver.union_sources(silver_sensors_report(spark, data_dir), silver_stations_report(spark, data_dir))


def union_sources_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both cleaned feeds under one schema, nothing deduplicated."""
    return _silver_union(spark, data_dir)


def _write_silver(spark, data_dir, out_path) -> dict:
    stamped = stamp(_silver_union(spark, data_dir), "processed_at", RUN_CLOCK)
    return silver.run_silver_job(stamped, out_path)


def _read_silver(spark, path) -> DataFrame:
    return spark.read.schema(schemas.SILVER_FILES).parquet(path)


def silver_job_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Bronze -> Silver job into a fresh folder and return what it wrote."""
    out = new_work_dir(spark, "silver")
    _write_silver(spark, data_dir, out)
    return _read_silver(spark, out)


def bronze_to_gold_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Bronze -> Silver -> Gold, writing both layers; return the daily layer."""
    root = new_work_dir(spark, "bronze_to_gold")
    _write_silver(spark, data_dir, f"{root}/cleaned")
    cleaned = _read_silver(spark, f"{root}/cleaned")
    gold.run_gold_job(cleaned, f"{root}/daily")
    return gold.read_daily(spark, f"{root}/daily")


def run_metrics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the two jobs with the short recency cut and report their counts."""
    root = new_work_dir(spark, "run_metrics")
    counts = _write_silver(spark, data_dir, f"{root}/cleaned")
    cleaned = _read_silver(spark, f"{root}/cleaned")
    gold_counts = gold.run_gold_job(cleaned, f"{root}/daily", recent=RECENT_DAYS_SHORT, now=RUN_CLOCK)
    row = (
        counts["sensor_rows"],
        counts["station_rows"],
        counts["total_rows"],
        counts["bad_times"],
        gold_counts["kept_rows"],
        gold_counts["gold_rows"],
    )
    return spark.createDataFrame(
        [row],
        "sensor_rows long, station_rows long, total_rows long, bad_times long, recent_rows long, gold_rows long",
    )


# ---------------------------------------------------------------- gold


def city_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily layer over the whole cleaned layer."""
    return gold.build_gold(_t(spark, data_dir, "aqi_clean"))


def city_daily_sql_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SQL variant of the daily layer (NULL keys grouped, means rounded half-up)."""
    clean = _t(spark, data_dir, "aqi_clean")
    return agg.city_daily(clean, rounding="sql", count_rows="all", keep_null_keys=True).select(*schemas.DAILY_COLUMNS)


def city_daily_live_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard's live daily view: unrounded, counting rows with an AQI."""
    clean = _t(spark, data_dir, "aqi_clean")
    return agg.city_daily(clean, rounding="none", count_rows="aqi").select(*schemas.DAILY_COLUMNS)


def dominant_risk_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each city's most frequent health risk over all cleaned rows."""
    return agg.dominant_risk_by_city(_t(spark, data_dir, "aqi_clean"))


def gold_job_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job with the long recency cut and return the written layer."""
    out = new_work_dir(spark, "gold")
    gold.run_gold_job(_t(spark, data_dir, "aqi_clean"), out, recent=RECENT_DAYS_GOLD, now=RUN_CLOCK)
    return gold.read_daily(spark, out)


# ---------------------------------------------------------------- landed JSON


# ---------------------------------------------------------------- dashboard


def _flagged(spark, data_dir, exact=True) -> DataFrame:
    return windows.flag_anomalies(filters.sensor_rows(_t(spark, data_dir, "aqi_clean")), exact=exact)


def flag_anomalies_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensor rows flagged against each sensor's exact median PM2.5."""
    return _flagged(spark, data_dir).select("clean_id", "sensor_id", "pm25", "median_pm25", "is_anomaly")


def flag_anomalies_approx_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensor rows flagged against an approximate (sketch) median."""
    return _flagged(spark, data_dir, exact=False).select(
        "clean_id", "sensor_id", "pm25", F.col("median_pm25").alias("median_est"), "is_anomaly"
    )


def anomalies_last_hour_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged spikes in the hour up to the newest sensor reading."""
    return topk.anomalies_last_hour(_flagged(spark, data_dir))


def sensor_trend_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-sensor AQI series of the last six hours with spikes marked."""
    return topk.sensor_trend(_flagged(spark, data_dir))


def worst_reading_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The highest-AQI cleaned reading of all history with its advisory."""
    worst = topk.worst_reading(_t(spark, data_dir, "aqi_clean"))
    joined = joins.advisory_join(worst, _t(spark, data_dir, "advisories"))
    return joined.select("clean_id", "city", "aqi_value", "aqi_category", "health_risk", "recorded_at", "advisory")


def _live_daily(spark, data_dir) -> DataFrame:
    return city_daily_live_report(spark, data_dir)


def worst_city_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The city with the highest unweighted mean of daily average AQI."""
    return topk.worst_city(_live_daily(spark, data_dir))


def city_ranking_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cities ranked from cleanest to most polluted."""
    return agg.city_ranking(_live_daily(spark, data_dir))


def latest_readings_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 25 most recent cleaned readings."""
    return topk.latest_readings(_t(spark, data_dir, "aqi_clean"))


def layer_counts_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the four layers."""
    clean = _t(spark, data_dir, "aqi_clean")
    return agg.layer_counts(
        _t(spark, data_dir, "iot_readings"),
        _t(spark, data_dir, "openaq_raw"),
        clean,
        agg.city_daily(clean, rounding="none"),
    )


def source_counts_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned rows per feed."""
    return agg.source_counts(_t(spark, data_dir, "aqi_clean"))


def city_list_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct cities for the city picker."""
    return agg.city_list(_t(spark, data_dir, "aqi_clean"))


def snapshot_kpis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total readings and mean PM2.5 of the cleaned layer."""
    return agg.snapshot_kpis(_t(spark, data_dir, "aqi_clean"))


def critical_share_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of CRITICAL readings in the cleaned layer."""
    return agg.critical_share(_t(spark, data_dir, "aqi_clean"))


def city_hourly_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean AQI and PM2.5 per city and UTC hour of day."""
    return agg.city_hourly_profile(_t(spark, data_dir, "aqi_clean"))


def station_map_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map points with mean AQI."""
    return agg.station_map(_t(spark, data_dir, "aqi_clean"))


def dashboard_snapshot_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """A full dashboard refresh from the cleaned files, for the sample city choice."""
    daily, cleaned, origin = dashboard.load_layers(spark, f"{data_dir.rstrip('/')}/aqi_clean.parquet")
    panels = dashboard.snapshot(daily, cleaned, _t(spark, data_dir, "advisories"), CITY_CHOICE)
    return panels.withColumn("origin", F.lit(origin))


# ---------------------------------------------------------------- data quality


def rejection_report_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor: readings delivered and why each was accepted or dropped."""
    return quality.sensor_rejections(_t(spark, data_dir, "iot_readings"))


def station_staleness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station: newest measurement and arrival, lag and staleness at the run clock."""
    return quality.station_staleness(_t(spark, data_dir, "openaq_raw"), RUN_CLOCK, RECENT_DAYS_SHORT)


def sensor_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor and UTC week: the sensor's median PM2.5 against its city's."""
    return quality.sensor_drift(_t(spark, data_dir, "aqi_clean"))
