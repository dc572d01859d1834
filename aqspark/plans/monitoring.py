"""Named monitoring reports over a data folder: alerts, estimates, sensor and station upkeep.

Like those in ``queries``, each takes ``(spark, data_dir)``, reads whole tables
and returns a DataFrame. Reports that look up figures derived from the data
store these in the shared working folder first.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from aqspark.dimensions import load_bands
from aqspark.functions.time import parse_timestamps
from aqspark.operators import corroboration, episodes, estimates, spatial
from aqspark.operators.filters import sensor_rows
from aqspark.operators.windows import dedupe_keep_last, valid_sensor_readings
from aqspark.plans import repair
from aqspark.plans.queries import city_daily_live_report
from aqspark.sources.tables import read_table
from aqspark.streaming.ingest import ALERT_SEVERITIES

# Days that the forecast report covers, and where the past of expected values ends.
FORECAST_DAYS = (date(2025, 5, 18), date(2025, 5, 31))
EXPECTED_SINCE = datetime(2025, 5, 1, tzinfo=timezone.utc)


def alert_episodes_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per pollution event of a sensor, instead of one per dangerous reading."""
    kept = dedupe_keep_last(valid_sensor_readings(read_table(spark, data_dir, "iot_readings")))
    return episodes.alert_episodes(kept, load_bands(read_table(spark, data_dir, "aqi_bands")), ALERT_SEVERITIES)


def station_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station, the longest stretch without a usable measurement."""
    return episodes.station_gaps(read_table(spark, data_dir, "openaq_raw"))


def sensor_drift_flags_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensors due for recalibration: far from their city for three weeks or longer."""
    return episodes.drifting_sensors(read_table(spark, data_dir, "aqi_clean"))


def spike_corroboration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sensor spike with how many sensors around it spike too."""
    return corroboration.corroborate_spikes(sensor_rows(read_table(spark, data_dir, "aqi_clean")))


def pollution_surface_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily PM2.5 on a grid of tenths of a degree around the stations."""
    return spatial.pollution_surface(read_table(spark, data_dir, "aqi_clean"))


def nowcast_aqi_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sensor's current index per hour, from a weighted mean of twelve hours."""
    return estimates.nowcast(read_table(spark, data_dir, "aqi_clean"), load_bands(read_table(spark, data_dir, "aqi_bands")))


def sensor_calibration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensor PM2.5 corrected against the stations of the sensor's city."""
    return estimates.calibrate_sensors(read_table(spark, data_dir, "aqi_clean"))


def aqi_forecast_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each city's average index one day ahead, over two weeks."""
    return estimates.forecast_daily(city_daily_live_report(spark, data_dir), *FORECAST_DAYS)


def expected_pm25_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each recent sensor reading should show under its conditions."""
    kept = dedupe_keep_last(valid_sensor_readings(read_table(spark, data_dir, "iot_readings")))
    timed = kept.withColumn("recorded_at", parse_timestamps(kept["recorded_at"])).where("recorded_at is not null")
    return estimates.expected_pm25(timed, EXPECTED_SINCE)


def restated_days_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each city's daily sensor index as first published and as known now."""
    return repair.restated_days(read_table(spark, data_dir, "iot_readings"))


def station_history_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each station's details, from all landed lists."""
    return repair.station_history(read_table(spark, data_dir, "station_pages"))
