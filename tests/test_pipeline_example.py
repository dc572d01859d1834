"""A hand-worked Bronze -> Silver -> Gold example, checked value by value.

All readings, stations and centroids below are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from aqspark import schemas
from aqspark.dimensions import DEFAULT_BANDS, load_centroids
from aqspark.operators import aggregates as agg
from aqspark.operators import topk
from aqspark.operators.filters import city_filter, sensor_rows
from aqspark.operators.windows import flag_anomalies
from aqspark.plans import gold, silver
from aqspark.sources.sinks import stamp

CENTROIDS = [("Saltmarsh", 0, 24.9, 67.0), ("Riverton", 1, 31.5, 74.4), ("Highgate", 2, 33.7, 73.0),
             ("Northfold", 3, 34.0, 71.5), ("Ashby", 4, 30.2, 71.5)]

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)

# (reading_id, sensor, city, pm25, co2, humidity, aqi, time text), in arrival order
SENSOR_ROWS = [
    (1, "A", "Riverton", 20.0, 450.0, 50.0, 67.6, "2024-01-01T10:00:00"),
    (2, "A", "Riverton", 40.0, 500.0, 50.0, 112.1, "2024-01-01T10:00:00"),
    (3, "A", "Riverton", 100.0, 399.9, 50.0, 174.0, "2024-01-01T10:00:00"),
    (4, "A", "Riverton", 100.0, 2000.0, 100.0, 174.0, "2024-01-01T11:00:00"),
    (5, "A", "Riverton", 300.0, 400.0, 0.0, 340.4, "2024-01-01T12:00:00"),
    (6, "B", "Dunmore", 6.0, 410.0, 50.0, 25.0, "2024-01-02T02:00:00+05:00"),
    (7, "B", "Dunmore", None, 410.0, 50.0, 25.0, "2024-01-01T13:00:00"),
    (8, "B", "Dunmore", 6.0, None, 50.0, 25.0, "2024-01-01T14:00:00"),
    (9, "B", "Dunmore", 6.0, 410.0, 50.0, 25.0, "junk"),
]

# (raw_id, location, latitude, longitude, pollutant, value, time text)
STATION_ROWS = [
    (1, 1, 31.5, 74.3, "pm25", 20.0, "2024-01-01T10:00:00Z"),
    (2, 1, 31.5, 74.3, "pm25", 40.0, "2024-01-01T10:00:00Z"),
    (3, 1, 31.5, 74.3, "pm10", 60.0, "2024-01-01T10:00:00Z"),
    (4, 1, 31.5, 74.3, "pm10", 80.0, "2024-01-01T11:00:00Z"),
    (5, 1, 31.5, 74.3, "co2", 420.0, "2024-01-01T11:00:00Z"),
    (6, 1, 31.5, 74.3, "pm25", 0.0, "2024-01-01T12:00:00Z"),
    (7, 2, None, 74.3, "pm25", 50.0, "2024-01-01T10:00:00Z"),
]


@pytest.fixture(scope="module")
def layers(spark):
    sensors = spark.createDataFrame(
        [(i, s, c, "park", p, 1.0, co2, 20.0, h, 5.0, a, "X", t, T0) for i, s, c, p, co2, h, a, t in SENSOR_ROWS],
        schemas.SENSOR_BRONZE,
    )
    stations = spark.createDataFrame(
        [(i, loc, f"station {loc}", "somewhere", "PK", lat, lon, kind, v, "ug/m3", t, T0)
         for i, loc, lat, lon, kind, v, t in STATION_ROWS],
        schemas.STATION_BRONZE,
    )
    centroids_df = spark.createDataFrame(CENTROIDS, schemas.CITY_CENTROIDS)
    cleaned = silver.build_silver(sensors, stations, centroids_df, DEFAULT_BANDS, load_centroids(centroids_df), T0)
    cleaned = cleaned.withColumn("clean_id", F.monotonically_increasing_id())
    return sensors, stations, cleaned


def test_silver_rows(layers):
    _, _, cleaned = layers
    rows = cleaned.select("source", "city", "sensor_id", "pm25", "pm10", "aqi_value", "health_risk", "latitude", "recorded_at").collect()
    sensor = sorted((r for r in rows if r.source == "iot_simulator"), key=lambda r: (r.sensor_id, str(r.recorded_at)))
    station = sorted((r for r in rows if r.source == "openaq_v3"), key=lambda r: str(r.recorded_at))
    assert len(sensor) == 5 and len(station) == 2
    assert [(r.pm25, r.health_risk) for r in sensor if r.sensor_id == "A"] == [(40.0, "MEDIUM"), (100.0, "HIGH"), (300.0, "CRITICAL")]
    dunmore = [r for r in sensor if r.sensor_id == "B"]
    assert all(r.latitude is None for r in dunmore)
    times = sorted((r.recorded_at.astimezone(dt.timezone.utc).replace(tzinfo=None) if r.recorded_at else None) is None for r in dunmore)
    assert times == [False, True]
    first, second = station
    assert (first.city, first.pm25, first.pm10, first.aqi_value, first.health_risk) == ("Riverton", 30.0, 60.0, 88.6, "LOW")
    assert (second.pm25, second.pm10, second.aqi_value, second.health_risk) == (None, 80.0, None, None)


def test_gold_rows(layers):
    _, _, cleaned = layers
    got = {r.city: r for r in gold.build_gold(cleaned).collect()}
    assert set(got) == {"Riverton", "Dunmore"}
    riverton, dunmore = got["Riverton"], got["Dunmore"]
    assert riverton.report_date == dt.date(2024, 1, 1) and dunmore.report_date == dt.date(2024, 1, 1)
    assert (riverton.avg_aqi, riverton.max_aqi, riverton.min_aqi, riverton.avg_pm25, riverton.avg_co2) == (178.8, 340.4, 88.6, 117.5, 966.7)
    assert (riverton.dominant_risk, riverton.reading_count) == ("CRITICAL", 5)
    assert (dunmore.avg_aqi, dunmore.avg_pm25, dunmore.avg_co2, dunmore.dominant_risk, dunmore.reading_count) == (25.0, 6.0, 410.0, "LOW", 1)


def test_live_view_counts_rows_with_an_index(layers):
    _, _, cleaned = layers
    live = {r.city: r.reading_count for r in agg.city_daily(cleaned, rounding="none", count_rows="aqi").collect()}
    assert live["Riverton"] == 4


def test_spikes(layers):
    _, _, cleaned = layers
    flagged = flag_anomalies(sensor_rows(cleaned))
    spikes = [(r.sensor_id, r.pm25) for r in flagged.where("is_anomaly").collect()]
    assert spikes == [("A", 300.0)]
    assert topk.anomalies_last_hour(flagged).first().anomalies == 0
    riverton = flag_anomalies(sensor_rows(city_filter(cleaned, ["Riverton"])))
    assert topk.anomalies_last_hour(riverton).first().anomalies == 1


def test_counts_add_up(layers):
    _, _, cleaned = layers
    placed = cleaned.where(F.col("city").isNotNull() & F.col("recorded_at").isNotNull()).count()
    total = gold.build_gold(cleaned).agg(F.sum("reading_count")).first()[0]
    assert total == placed


def test_stamp_uses_one_clock(layers):
    _, _, cleaned = layers
    assert cleaned.select("processed_at").distinct().count() == 1
    fresh = stamp(cleaned.drop("processed_at"), "processed_at")
    assert fresh.select("processed_at").distinct().count() == 1
