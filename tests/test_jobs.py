"""Command-line jobs and catalog set-up, end to end on a small data folder."""

from __future__ import annotations

import uuid

from aqspark import schemas
from aqspark.__main__ import main
from aqspark.sources.catalog import create_layers


def test_layers_are_created_once(spark, tmp_path):
    prefix = f"t{uuid.uuid4().hex[:6]}_"
    first = create_layers(spark, str(tmp_path), prefix)
    again = create_layers(spark, str(tmp_path), prefix)
    assert first == again and len(first) == 4
    assert spark.table(f"{prefix}clean.aqi_clean").schema == schemas.CLEANED_TABLE


def test_silver_then_gold_jobs(spark, data_root, tmp_path):
    data = str(data_root / "sf0.001")
    prefix = f"j{uuid.uuid4().hex[:6]}_"
    create_layers(spark, str(tmp_path / "lake"), prefix)
    counts = main(["silver", "--data", data, "--out", str(tmp_path / "cleaned"), "--table", f"{prefix}clean.aqi_clean",
                   "--clock", "2025-06-01T00:00:00Z"])
    assert counts["total_rows"] == counts["sensor_rows"] + counts["station_rows"] == counts["table_rows"]
    ids = spark.table(f"{prefix}clean.aqi_clean").select("clean_id")
    assert ids.distinct().count() == counts["total_rows"]
    g1 = main(["gold", "--cleaned", str(tmp_path / "cleaned"), "--out", str(tmp_path / "daily"),
               "--table", f"{prefix}analytics.city_daily", "--table-mode", "rebuild"])
    g2 = main(["gold", "--cleaned", str(tmp_path / "cleaned"), "--out", str(tmp_path / "daily"),
               "--table", f"{prefix}analytics.city_daily", "--table-mode", "rebuild"])
    assert g1["gold_rows"] == g2["gold_rows"] == spark.table(f"{prefix}analytics.city_daily").count() > 0


def test_station_job_appends(spark, data_root, tmp_path):
    data = str(data_root / "sf0.001")
    out = str(tmp_path / "openaq_raw")
    first = main(["stations", "--data", data, "--out", out, "--clock", "2025-06-01T00:00:00Z"])
    second = main(["stations", "--data", data, "--out", out, "--clock", "2025-06-02T00:00:00Z"])
    back = spark.read.parquet(out)
    assert back.count() == first["rows"] + second["rows"]
    assert back.select("raw_id").distinct().count() == back.count()
    assert first["skipped_responses"] > 0


def test_report_job(data_root, tmp_path):
    result = main(["report", "city_list", "--data", str(data_root / "sf0.001"), "--out", str(tmp_path / "r")])
    assert result["rows"] > 0


def test_silver_job_rerun_with_overwrite_leaves_the_same_rows(spark, data_root, tmp_path):
    data = str(data_root / "sf0.001")
    out = str(tmp_path / "cleaned")
    first = main(["silver", "--data", data, "--out", out, "--clock", "2025-06-01T00:00:00Z"])
    rows1 = sorted(map(tuple, spark.read.parquet(out).collect()), key=str)
    second = main(["silver", "--data", data, "--out", out, "--clock", "2025-06-01T00:00:00Z"])
    rows2 = sorted(map(tuple, spark.read.parquet(out).collect()), key=str)
    assert first == second and rows1 == rows2 and len(rows1) == first["total_rows"]


def test_jobs_read_layer_tables(spark, data_root, tmp_path):
    data = str(data_root / "sf0.001")
    prefix = f"k{uuid.uuid4().hex[:6]}_"
    create_layers(spark, str(tmp_path / "lake"), prefix)
    from aqspark.sources.sinks import append_to_table
    from aqspark.sources.tables import read_table

    append_to_table(read_table(spark, data, "iot_readings"), f"{prefix}raw.iot_readings")
    append_to_table(read_table(spark, data, "openaq_raw"), f"{prefix}raw.openaq_raw")
    from_tables = main(["silver", "--data", data, "--bronze-db", f"{prefix}raw", "--out", str(tmp_path / "c1"),
                        "--table", f"{prefix}clean.aqi_clean"])
    from_files = main(["silver", "--data", data, "--out", str(tmp_path / "c2")])
    assert {k: from_tables[k] for k in from_files} == from_files
    daily = main(["gold", "--cleaned-table", f"{prefix}clean.aqi_clean", "--out", str(tmp_path / "d")])
    assert daily["gold_rows"] > 0


def test_station_job_counts_skipped_responses(spark, data_root, tmp_path):
    import duckdb

    data = str(data_root / "odd")
    counts = main(["stations", "--data", data, "--out", str(tmp_path / "raw")])
    con = duckdb.connect()
    failed = con.execute(f"SELECT count(*) FROM '{data}/latest_docs.parquet' WHERE http_status <> 200").fetchone()[0]
    malformed = con.execute(
        f"SELECT count(*) FROM (SELECT DISTINCT * FROM '{data}/latest_docs.parquet') WHERE http_status = 200 AND NOT json_valid(body)"
    ).fetchone()[0]
    assert counts["failed_responses"] == failed
    assert counts["malformed_responses"] == malformed
    assert counts["skipped_responses"] == failed + malformed


def test_compact_job(spark, tmp_path):
    from aqspark.streaming import cleaned

    target = str(tmp_path / "cs")
    assert main(["compact", "--target", target]) == {"snapshot_version": None}
    # one made-up cleaned sensor row
    row = (7, "iot_simulator", "Riverton", "S1", 10.0, 12.0, 500.0, 41.7, "Good", "LOW", 31.5, 74.4, None, "junk")
    cleaned.write_delta(spark.createDataFrame([row], cleaned.CLEANED_SENSOR_ROWS), target, 3)
    assert main(["compact", "--target", target]) == {"snapshot_version": 3}


def test_appending_twice_leaves_twice_the_rows(spark, data_root, tmp_path):
    data, out, prefix = str(data_root / "sf0.001"), str(tmp_path / "cleaned"), f"a{uuid.uuid4().hex[:6]}_"
    create_layers(spark, str(tmp_path / "lake"), prefix)
    job = ["silver", "--data", data, "--out", out, "--mode", "append", "--table", f"{prefix}clean.aqi_clean"]
    first, second = main(job), main(job)
    assert first == second and first["table_rows"] == first["total_rows"]
    assert spark.read.parquet(out).count() == spark.table(f"{prefix}clean.aqi_clean").count() == 2 * first["total_rows"]


def test_overwriting_the_daily_layer_leaves_nothing_old(spark, data_root, tmp_path):
    from pyspark.sql import functions as F

    from aqspark.plans import gold

    cleaned = spark.read.parquet(str(data_root / "sf0.001" / "aqi_clean.parquet"))
    for setting in ("static", "dynamic"):
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", setting)
        gold.run_gold_job(cleaned, str(tmp_path / setting))
        counts = gold.run_gold_job(cleaned.where(F.col("recorded_at") >= "2025-05-01"), str(tmp_path / setting))
        assert gold.read_daily(spark, str(tmp_path / setting)).count() == counts["gold_rows"]
    spark.conf.unset("spark.sql.sources.partitionOverwriteMode")


def test_appended_daily_rows_are_counted_alone(spark, data_root, tmp_path):
    from aqspark.plans import gold

    cleaned = spark.read.parquet(str(data_root / "sf0.001" / "aqi_clean.parquet"))
    first = gold.run_gold_job(cleaned, str(tmp_path / "daily"), mode="append")
    assert gold.run_gold_job(cleaned, str(tmp_path / "daily"), mode="append") == first
    assert gold.run_gold_job(cleaned.limit(0), str(tmp_path / "daily"), mode="append") == {"kept_rows": 0, "gold_rows": 0}
    assert gold.run_gold_job(cleaned.limit(0), str(tmp_path / "none")) == {"kept_rows": 0, "gold_rows": 0}


def test_replaced_layers_are_empty(spark, data_root, tmp_path):
    from aqspark.sources.sinks import append_to_table
    from aqspark.sources.tables import read_table

    prefix = f"e{uuid.uuid4().hex[:6]}_"
    create_layers(spark, str(tmp_path), prefix)
    append_to_table(read_table(spark, str(data_root / "sf0.001"), "aqi_clean"), f"{prefix}clean.aqi_clean")
    main(["layers", "--root", str(tmp_path), "--prefix", prefix, "--replace"])
    assert spark.table(f"{prefix}clean.aqi_clean").count() == 0


def test_stream_jobs(spark, data_root, tmp_path):
    data = str(data_root / "sf0.001")
    landing = {"daily": "aqi_clean", "stations": "latest_docs"}
    for name in ("ingest", "alerts", "cleaned", "daily", "stations"):
        source = str(tmp_path / f"landing-{name}")
        spark.read.parquet(f"{data}/{landing.get(name, 'iot_readings')}.parquet").write.parquet(source)
        result = main(["stream", name, "--landing", source, "--data", data, "--out", str(tmp_path / name),
                       "--checkpoint", str(tmp_path / f"progress-{name}"), "--once"])
        assert result["rows"] > 0
