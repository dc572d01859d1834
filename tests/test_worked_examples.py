"""Small tables, made up for these tests, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from aqspark.operators import aggregates as agg
from aqspark.operators import topk, windows


def test_newest_ingest_wins_then_the_higher_id(spark):
    rows = [(1, "s1", "2025-03-01T10:00:00Z", 5), (2, "s1", "2025-03-01 12:00:00+02:00", 4), (3, "s1", "N/A", 1), (4, "s1", "", 1), (5, "s2", "N/A", 1)]
    df = spark.createDataFrame(rows, "reading_id long, sensor_id string, recorded_at string, hour int")
    df = df.withColumn("ingested_at", F.timestamp_seconds(F.col("hour") * 3600)).drop("hour")
    assert sorted(r.reading_id for r in windows.dedupe_latest_ingest(df).collect()) == [1, 4, 5]


def test_stations_of_a_city_merge_at_each_instant(spark):
    at = dt.datetime(2025, 3, 1, 10)
    rows = [
        ("Aldermoor", at, "pm25", 10.0, 2.0, 9.0),
        ("Aldermoor", at, "pm25", 20.0, 1.0, None),
        ("Aldermoor", at, "pm10", 7.0, 2.0, 8.0),
        (None, at, "pm25", 1.0, None, None),
        ("Brack", at, "pm10", 3.0, 1.0, 1.0),
    ]
    df = spark.createDataFrame(rows, "city string, recorded_at timestamp, pollutant_type string, pollutant_value double, latitude double, longitude double")
    got = {r.city: (r.pm25, r.pm10, r.latitude, r.longitude) for r in agg.pivot_by_city(df).collect()}
    assert got == {"Aldermoor": (15.0, 7.0, 2.0, 8.0), None: (1.0, None, None, None)}


def test_every_day_weighs_the_same_in_the_ranking(spark):
    rows = [("B", 10.0, 1), ("B", 30.0, 99), ("A", 20.0, 1), ("C", None, 5), ("D", 50.0, 1)]
    daily = spark.createDataFrame(rows, "city string, avg_aqi double, reading_count long")
    ranked = sorted((r["rank"], r.city, r.avg_aqi) for r in agg.city_ranking(daily).collect())
    assert ranked == [(1, "A", 20.0), (2, "B", 20.0), (3, "D", 50.0), (4, "C", None)]
    assert [(r.city, r.avg_aqi) for r in topk.worst_city(daily).collect()] == [("D", 50.0)]
