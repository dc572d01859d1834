"""Forecasts, expected values, station versions and layer repair: properties and small worked examples."""

from __future__ import annotations
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from aqspark import schemas
from aqspark.operators import estimates
from aqspark.plans import gold, monitoring, repair
from aqspark.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_forecasts_beat_the_last_known_value(spark, data_root, folder):
    rows = monitoring.aqi_forecast_report(spark, str(data_root / folder)).collect()
    assert len(rows) >= 50 and all(0 <= r.forecast_aqi <= 500 for r in rows)
    error = lambda name: sum(abs(r[name] - r.actual_aqi) for r in rows)
    assert error("forecast_aqi") <= error("naive_aqi")


def test_forecasts_use_earlier_days_only(spark):
    days = [(c, date(2025, 5, 1) + timedelta(days=d), float(50 + (7 * d + i * 13) % 40)) for i, c in enumerate("ABC") for d in range(20)]
    cut = date(2025, 5, 12)
    later = [(c, d, v if d < cut else 500.0 - v) for c, d, v in days]

    def forecasts(rows):
        daily = spark.createDataFrame(rows, "city string, report_date date, avg_aqi double")
        out = estimates.forecast_daily(daily, date(2025, 5, 2), cut).collect()
        return {(r.city, r.report_date): (r.forecast_aqi, r.naive_aqi) for r in out}

    assert forecasts(days) == forecasts(later)
    assert len(forecasts(days)) == 3 * 11


def test_expected_values_explain_more_than_the_zone(spark, data_root):
    rows = monitoring.expected_pm25_report(spark, str(data_root / "sf0.01")).collect()
    error = lambda name: sum((r[name] - r.pm25) ** 2 for r in rows)
    assert len(rows) > 500 and all(r.expected_pm25 >= 0 for r in rows)
    assert error("expected_pm25") <= 0.98 * error("zone_pm25")


def test_expected_values_without_a_past_or_for_a_new_zone(spark):
    schema = "reading_id long, sensor_id string, zone_type string, pm25 double, temperature_c double, humidity_pct double, wind_speed_kmh double, recorded_at timestamp"
    at = datetime(2025, 5, 1, tzinfo=timezone.utc)
    new = (9, "s", "park", 7.0, None, 50.0, float("nan"), at)
    out = estimates.expected_pm25(spark.createDataFrame([new], schema), at).first()
    assert out.zone_pm25 is None and out.expected_pm25 is None
    past = [(i, "s", None, float(i), 10.0, 50.0, 5.0, at - timedelta(hours=i)) for i in (1, 2, 3)]
    out = estimates.expected_pm25(spark.createDataFrame([new, *past], schema), at).first()
    assert out.zone_pm25 == 2.0 and out.expected_pm25 is not None


def test_repair_keeps_the_newest_version_and_is_stable(spark, tmp_path):
    at, run = datetime(2025, 5, 1, 12), datetime(2025, 5, 2)
    nan = float("nan")
    sensor = lambda i, pm25, hours: (i, "iot_simulator", "A", "s1", pm25, None, None, 40.0, "Good", "LOW", None, None, at, run + timedelta(hours=hours))
    station = lambda i, pm25, hours: (i, "openaq_v3", None, None, pm25, nan, None, None, None, None, 1.0, 2.0, at, run + timedelta(hours=hours))
    rows = [sensor(1, 5.0, 0), sensor(2, None, 2), sensor(3, 6.0, 1), station(4, nan, 0), station(5, nan, 0), station(6, None, 0), station(7, 3.0, 1)]
    names = ["clean_id", "source", "city", "sensor_id", "pm25", "pm10", "co2_ppm", "aqi_value", "aqi_category", "health_risk", "latitude", "longitude", "recorded_at", "processed_at"]
    types = {f.name: f.dataType.simpleString() for f in schemas.CLEANED_TABLE}
    layer, daily = str(tmp_path / "cleaned"), str(tmp_path / "daily")
    spark.createDataFrame(rows, ", ".join(f"{n} {types[n]}" for n in names)).write.parquet(layer)
    counts = repair.run_repair_job(spark, layer, daily)
    assert (counts["read_rows"], counts["kept_rows"], counts["removed_rows"]) == (7, 4, 3)
    assert sorted(r.clean_id for r in spark.read.parquet(layer).collect()) == [2, 5, 6, 7]
    assert repair.run_repair_job(spark, layer, daily)["removed_rows"] == 0
    kept = spark.read.parquet(layer)
    assert sorted(map(str, gold.read_daily(spark, daily).collect())) == sorted(map(str, gold.build_gold(kept).collect()))


def test_an_hour_apart_is_one_episode_also_across_midnight(spark, data_root):
    from aqspark.operators.episodes import episodes

    start = datetime(2025, 5, 1, 22, 30, tzinfo=timezone.utc)
    minutes = [0, 60, 120, 181, 181, 1700]
    rows = spark.createDataFrame([("s", start + timedelta(minutes=m)) for m in minutes], "sensor_id string, recorded_at timestamp")
    out = episodes(rows, ["sensor_id"], 60, {"n": (F.lit(1).cast("long"), F.sum)}).orderBy("started_at").collect()
    assert [r.n for r in out] == [3, 2, 1]
