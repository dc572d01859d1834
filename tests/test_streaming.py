"""Streams end equal to their batch form, also across a stop and restart.

Readings below are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from aqspark import schemas
from aqspark.operators.aggregates import city_daily
from aqspark.plans.silver import silver_sensors
from aqspark.streaming import cleaned, ingest

UTC = dt.timezone.utc
T0 = dt.datetime(2025, 3, 1, tzinfo=UTC)
CENTROIDS = [("Aldermoor", 0, 41.2, 12.4), ("Brisca", 1, 42.9, 14.8)]


def _readings(spark, rows):
    return spark.createDataFrame(
        [(i, s, c, "park", p, 1.0, 500.0, 20.0, 50.0, 3.0, a, "X", t, T0) for i, s, c, p, a, t in rows],
        schemas.SENSOR_BRONZE,
    )


FIRST = [
    (1, "S1", "Aldermoor", 10.0, 41.7, "2025-03-01T10:00:00Z"),
    (2, "S1", "Aldermoor", 80.0, 163.5, "2025-03-01T11:00:00Z"),
    (3, "S2", "Brisca", 300.0, 350.0, "2025-03-01T10:00:00Z"),
    (4, "S2", "Brisca", float("nan"), 1.0, "2025-03-01T12:00:00Z"),
]
SECOND = [
    (5, "S1", "Aldermoor", 20.0, 67.6, "2025-03-01T10:00:00Z"),
    (6, "S3", "Nowhere", 40.0, 112.1, "junk"),
    (7, "S2", "Brisca", 600.0, 500.0, "2025-03-01T13:00:00Z"),
]


def _run_in_two_phases(spark, tmp_path, start):
    landing = str(tmp_path / "landing")
    for rows in (FIRST, SECOND):
        _readings(spark, rows).coalesce(1).write.mode("append").parquet(landing)
        queries = start(spark.readStream.schema(schemas.SENSOR_BRONZE).option("maxFilesPerTrigger", 1).parquet(landing))
        for q in queries if isinstance(queries, list) else [queries]:
            q.awaitTermination()


def test_ingest_and_alerts_after_restart(spark, tmp_path):
    root = str(tmp_path)
    _run_in_two_phases(spark, tmp_path, lambda s: ingest.start_ingest(s, f"{root}/bronze", f"{root}/ck", available_now=True))
    got = sorted((r.reading_id, r.aqi_value, r.severity) for r in spark.read.parquet(f"{root}/bronze").collect())
    batch = ingest.score_readings(_readings(spark, FIRST + SECOND))
    want = sorted((r.reading_id, r.aqi_value, r.severity) for r in batch.collect())
    assert got == want and len(got) == 7

    _run_in_two_phases(spark, tmp_path / "a", lambda s: ingest.start_alerts(s, f"{root}/alerts", f"{root}/ck_alerts", available_now=True))
    alerts = sorted(r.reading_id for r in spark.read.parquet(f"{root}/alerts").collect())
    assert alerts == [2, 3, 7]


def test_cleaned_sensor_upsert_keeps_the_last_delivery(spark, tmp_path):
    root = str(tmp_path)
    centroids = spark.createDataFrame(CENTROIDS, schemas.CITY_CENTROIDS)
    _run_in_two_phases(
        spark,
        tmp_path,
        lambda s: cleaned.start_cleaned_sensors(s, f"{root}/cleaned", f"{root}/ck", centroids, available_now=True),
    )
    got = sorted(tuple(r) for r in cleaned.read_cleaned_sensors(spark, f"{root}/cleaned").collect())
    want = sorted(tuple(r) for r in silver_sensors(_readings(spark, FIRST + SECOND), centroids).collect())
    assert got == want
    assert 1 not in {r[0] for r in got} and 5 in {r[0] for r in got}
    version = cleaned.compact_cleaned_sensors(spark, f"{root}/cleaned")
    assert version is not None
    assert cleaned.compact_cleaned_sensors(spark, f"{root}/cleaned") == version
    compacted = sorted(tuple(r) for r in cleaned.read_cleaned_sensors(spark, f"{root}/cleaned").collect())
    assert compacted == want


def test_later_batches_win_over_a_snapshot(spark, tmp_path):
    target = str(tmp_path / "cleaned")
    centroids = spark.createDataFrame(CENTROIDS, schemas.CITY_CENTROIDS)
    cleaned.write_delta(cleaned.cleaned_sensor_delta(_readings(spark, FIRST), centroids), target, 0)
    assert cleaned.compact_cleaned_sensors(spark, target) == 0
    cleaned.write_delta(cleaned.cleaned_sensor_delta(_readings(spark, SECOND), centroids), target, 1)
    cleaned.write_delta(cleaned.cleaned_sensor_delta(_readings(spark, SECOND), centroids), target, 1)
    got = sorted(tuple(r) for r in cleaned.read_cleaned_sensors(spark, target).collect())
    want = sorted(tuple(r) for r in silver_sensors(_readings(spark, FIRST + SECOND), centroids).collect())
    assert got == want


def test_live_daily_summary_after_restart(spark, tmp_path, data_root):
    clean = spark.read.parquet(str(data_root / "odd" / "aqi_clean.parquet"))
    landing, root = str(tmp_path / "landing"), str(tmp_path)
    mid = dt.datetime(2025, 5, 1, tzinfo=UTC)
    for part in (clean.where(F.col("processed_at") < F.lit(mid)), clean.where(F.col("processed_at") >= F.lit(mid))):
        part.write.mode("append").parquet(landing)
        stream = spark.readStream.schema(schemas.CLEANED_TABLE).option("maxFilesPerTrigger", 4).parquet(landing)
        cleaned.start_city_daily(stream, f"{root}/daily", f"{root}/ck", available_now=True).awaitTermination()
    got = sorted(map(tuple, spark.read.parquet(f"{root}/daily").collect()), key=str)
    want = sorted(map(tuple, city_daily(clean, rounding="none", count_rows="aqi").select(*schemas.DAILY_COLUMNS).collect()), key=str)
    assert len(got) == len(want)
    for a, b in zip(got, want):
        assert a[:2] == b[:2] and a[7:] == b[7:]
        assert all(x == pytest.approx(y, rel=1e-12) if x is not None else y is None for x, y in zip(a[2:7], b[2:7]))


def test_table_that_returns_gets_each_reading_once(spark, tmp_path):
    import uuid

    from pyspark.errors import StreamingQueryException

    from aqspark.sources.catalog import create_layers

    root, prefix = str(tmp_path), f"r{uuid.uuid4().hex[:6]}_"
    table = f"{prefix}raw.iot_readings"
    landing = f"{root}/landing"

    def start():
        stream = spark.readStream.schema(schemas.SENSOR_BRONZE).option("maxFilesPerTrigger", 1).parquet(landing)
        return ingest.start_ingest(stream, f"{root}/bronze", f"{root}/ck", table=table, available_now=True)

    _readings(spark, FIRST).coalesce(1).write.parquet(landing)
    files, loads = start()
    files.awaitTermination()
    with pytest.raises(StreamingQueryException):
        loads.awaitTermination()
    create_layers(spark, f"{root}/lake", prefix)
    _readings(spark, SECOND).coalesce(1).write.mode("append").parquet(landing)
    for query in start():
        query.awaitTermination()
    want = sorted(r.reading_id for r in _readings(spark, FIRST + SECOND).collect())
    assert sorted(r.reading_id for r in spark.read.parquet(f"{root}/bronze").collect()) == want
    assert sorted(r.reading_id for r in spark.table(table).collect()) == want


def test_batch_is_loaded_once_after_a_crash(spark, tmp_path):
    """The load is repeated as after a crash that left no sign of it."""
    from aqspark.sources.sinks import append_to_table, load_batch_once

    spark.createDataFrame([], "id long, v string").write.option("path", f"{tmp_path}/t").saveAsTable("loaded_once")
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "id long, v string")
    rows.write.parquet(f"{tmp_path}/batch/rows")
    append_to_table(rows, "loaded_once")
    assert load_batch_once(rows, "loaded_once", "id", f"{tmp_path}/batch") == 0
    assert load_batch_once(rows, "loaded_once", "id", f"{tmp_path}/batch") == 0
    assert load_batch_once(rows, "loaded_once", "id", f"{tmp_path}/next") == 2
    assert spark.table("loaded_once").count() == 4
    spark.sql("DROP TABLE loaded_once")


def test_stop_in_the_middle_then_restart(spark, tmp_path):
    import time

    root = str(tmp_path)
    landing = f"{root}/landing"
    rows = FIRST + SECOND
    for r in rows:
        _readings(spark, [r]).coalesce(1).write.mode("append").parquet(landing)
    stream = spark.readStream.schema(schemas.SENSOR_BRONZE).option("maxFilesPerTrigger", 1).parquet(landing)
    first = ingest.start_ingest(stream, f"{root}/bronze", f"{root}/ck", interval="1 second")[0]
    deadline = time.time() + 60
    while time.time() < deadline and not [p for p in first.recentProgress if p["numInputRows"] > 0]:
        time.sleep(0.2)
    first.stop()
    done_before = sum(p["numInputRows"] for p in first.recentProgress)
    assert 0 < done_before < len(rows)
    again = ingest.start_ingest(
        spark.readStream.schema(schemas.SENSOR_BRONZE).option("maxFilesPerTrigger", 1).parquet(landing),
        f"{root}/bronze",
        f"{root}/ck",
        available_now=True,
    )[0]
    again.awaitTermination()
    ids = sorted(r.reading_id for r in spark.read.parquet(f"{root}/bronze").select("reading_id").collect())
    assert ids == sorted(r[0] for r in rows)
