"""Sinks and scans: CSV round trips, table loads, rebuilds, ids, late-day merges."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from aqspark import schemas
from aqspark.functions.time import utc_date
from aqspark.plans import gold
from aqspark.sources import sinks, tables
from aqspark.sources.scratch import new_work_dir

UTC = dt.timezone.utc


def _clean(spark, data_root):
    return tables.read_table(spark, str(data_root / "odd"), "aqi_clean")


def test_csv_round_trip_keeps_text_and_microseconds(spark, tmp_path):
    rows = [
        (1, "S1", "Lévanne ", 1.5, 400.0, 0.0, 12.0, "2025-03-01T10:00:00.123456+00:00"),
        (2, "S, 2", "lévanne", float("nan"), 2000.0, 100.0, None, 'a "quoted" text'),
        (3, None, None, None, None, None, None, None),
    ]
    df = spark.createDataFrame(rows, "reading_id long, sensor_id string, city string, pm25 double, co2_ppm double, humidity_pct double, aqi_value double, recorded_at string")
    full = df.select(*[F.col(c) if c in df.columns else F.lit(None).cast(schemas.SENSOR_BRONZE[c].dataType).alias(c) for c in schemas.SENSOR_BRONZE.fieldNames()])
    full = full.withColumn("ingested_at", F.lit(dt.datetime(2025, 3, 1, 10, 0, 0, 123456, UTC)))
    path = str(tmp_path / "csv")
    assert sinks.write_csv(full, path) == 3
    back = {r.reading_id: r for r in tables.read_sensor_csv(spark, path).collect()}
    assert back[1].city == "Lévanne " and back[2].sensor_id == "S, 2" and back[2].recorded_at == 'a "quoted" text'
    assert back[1].ingested_at.astimezone(UTC) == dt.datetime(2025, 3, 1, 10, 0, 0, 123456, UTC)
    assert back[3].city is None


def test_missing_csv_path_is_an_empty_typed_table(spark, tmp_path):
    df = tables.read_sensor_csv(spark, str(tmp_path / "nowhere"))
    assert df.count() == 0 and df.schema == schemas.SENSOR_BRONZE


def test_csv_overwrite_replaces_and_append_adds(spark, tmp_path):
    path = str(tmp_path / "csv")
    a = spark.range(5).select(F.col("id").alias("reading_id"))
    b = spark.range(100, 103).select(F.col("id").alias("reading_id"))
    sinks.write_csv(a, path)
    sinks.write_csv(b, path, mode="overwrite")
    schema = "reading_id long"
    assert sorted(r[0] for r in tables.read_csv(spark, path, spark.createDataFrame([], schema).schema).collect()) == [100, 101, 102]
    sinks.append_csv(a, path)
    assert tables.read_csv(spark, path, spark.createDataFrame([], schema).schema).count() == 8


def _table(spark, schema, root):
    db = f"t_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{root}/wh'")
    name = f"{db}.t"
    spark.createDataFrame([], schema).write.format("parquet").option("path", f"{root}/t").saveAsTable(name)
    return name


def test_table_append_matches_columns_by_name(spark, tmp_path):
    name = _table(spark, "a long, b string", str(tmp_path))
    df = spark.createDataFrame([("x", 1), ("y", 2)], "b string, a long")
    assert sinks.append_to_table(df, name) == 2
    assert sorted(tuple(r) for r in spark.table(name).collect()) == [(1, "x"), (2, "y")]


def test_daily_rebuild_is_idempotent(spark, data_root, tmp_path):
    clean = _clean(spark, data_root)
    name = _table(spark, schemas.DAILY, str(tmp_path))
    sinks.append_to_table(gold.build_gold(clean), name)
    gold.rebuild_daily_table(clean, name)
    first = sorted(map(tuple, spark.table(name).collect()), key=str)
    gold.rebuild_daily_table(clean, name)
    second = sorted(map(tuple, spark.table(name).collect()), key=str)
    assert first == second


def test_surrogate_ids_are_unique_and_above_existing(spark, data_root):
    clean = _clean(spark, data_root)
    existing = clean.where("source = 'iot_simulator'")
    loaded = sinks.assign_surrogate_ids(clean.where("source = 'openaq_v3'"), existing, "clean_id", "new_id").checkpoint()
    top = existing.agg(F.max("clean_id")).first()[0]
    stats = loaded.agg(F.count("new_id"), F.countDistinct("new_id"), F.min("new_id")).first()
    assert stats[0] == stats[1] == loaded.count() and stats[2] > top


def test_loads_note_the_largest_id_and_others_remove_the_note(spark, tmp_path):
    spark.sql(f"CREATE TABLE noted_ids (id BIGINT, name STRING) USING parquet LOCATION '{tmp_path}/noted_ids'")
    names = spark.createDataFrame([("a",), ("b",)], "name string")
    stored = lambda: sinks.stored_ids(spark, "noted_ids", "id")
    load = lambda rows: sinks.append_to_table(sinks.assign_surrogate_ids(rows, stored(), "id", "id").checkpoint(), "noted_ids", "id")
    top = lambda: spark.table("noted_ids").agg(F.max("id")).first()[0]
    assert load(names) == 2 and [r.id for r in stored().collect()] == [top()]
    assert load(names.limit(0)) == 0 and [r.id for r in stored().collect()] == [top()]
    assert sinks.append_to_table(spark.createDataFrame([(10**12, "c")], "id long, name string"), "noted_ids") == 1
    assert stored().count() == 3
    assert load(names) == 2 and top() > 10**12 and [r.id for r in stored().collect()] == [top()]
    assert spark.table("noted_ids").select("id").distinct().count() == 5


def test_late_merge_equals_full_recompute_and_rewrites_nothing(spark, data_root):
    clean = _clean(spark, data_root)
    since = F.lit(dt.datetime(2025, 5, 15, tzinfo=UTC)).cast("timestamp")
    path = new_work_dir(spark, "merge_test")
    gold.write_daily(gold.build_gold(clean.where(F.col("processed_at") < since)), path)
    files = lambda: {f: os.path.getmtime(f) for f in (n.replace("file://", "") for n in sinks.files_in(spark, path))}
    before = files()
    late = clean.where(F.col("processed_at") >= since)
    touched = late.where("city is not null and recorded_at is not null").select("city", utc_date(F.col("recorded_at"))).distinct().count()
    assert 0 < gold.merge_late_days(clean, late, path)["written_rows"] <= touched
    merged = files()
    assert gold.merge_late_days(clean, late, path)["written_rows"] == 0
    assert before.items() < merged.items()
    assert spark.read.parquet(*(merged.keys() - before.keys())).count() <= touched
    got = sorted(map(tuple, gold.read_daily(spark, path).collect()), key=str)
    want = sorted(map(tuple, gold.build_gold(clean).collect()), key=str)
    assert got == want


def test_csv_keeps_line_breaks_and_columns_in_another_order(spark, tmp_path):
    path = str(tmp_path / "csv")
    schema = spark.createDataFrame([], "name string, pm25 double, pm10 double").schema
    sinks.append_csv(spark.createDataFrame([("two\nlines", 1.0, 2.0)], schema), path)
    sinks.append_csv(spark.createDataFrame([(4.0, "plain", 3.0)], "pm10 double, name string, pm25 double"), path)
    assert sorted(map(tuple, tables.read_csv(spark, path, schema).collect())) == [("plain", 3.0, 4.0), ("two\nlines", 1.0, 2.0)]


def test_csv_append_in_declared_order_reads_nothing(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "csv")
    schema = spark.createDataFrame([], "name string, pm25 double").schema
    monkeypatch.setattr(sinks, "path_exists", lambda *_: pytest.fail("the folder was listed"))
    sinks.append_csv(spark.createDataFrame([("a", 1.0)], schema), path, schema.names)
    sinks.append_csv(spark.createDataFrame([(2.0, "b")], "pm25 double, name string"), path, schema.names)
    assert sorted(map(tuple, tables.read_csv(spark, path, schema).collect())) == [("a", 1.0), ("b", 2.0)]
