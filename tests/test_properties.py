"""Properties: idempotent deduplication, partitioning independence, counts that add up."""

from __future__ import annotations

from pyspark.sql import functions as F

from aqspark.operators import windows
from aqspark.operators.aggregates import city_daily
from aqspark.plans import gold
from aqspark.sources.tables import read_table


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_dedupe_is_idempotent(spark, data_root):
    iot = read_table(spark, str(data_root / "odd"), "iot_readings")
    once = windows.dedupe_keep_last(windows.valid_sensor_readings(iot))
    twice = windows.dedupe_keep_last(once)
    assert _rows(once.select("reading_id")) == _rows(twice.select("reading_id"))


def test_daily_layer_does_not_depend_on_partitioning(spark, data_root):
    clean = read_table(spark, str(data_root / "odd"), "aqi_clean")
    one = gold.build_gold(clean.coalesce(1))
    many = gold.build_gold(clean.repartition(13, "clean_id"))
    assert _rows(one) == _rows(many)


def test_daily_counts_add_up(spark, data_root):
    clean = read_table(spark, str(data_root / "odd"), "aqi_clean")
    placed = clean.where(F.col("city").isNotNull() & F.col("recorded_at").isNotNull()).count()
    assert gold.build_gold(clean).agg(F.sum("reading_count")).first()[0] == placed
    live = city_daily(clean, rounding="none", count_rows="aqi").agg(F.sum("reading_count")).first()[0]
    assert live == clean.where(F.col("city").isNotNull() & F.col("recorded_at").isNotNull() & F.col("aqi_value").isNotNull()).count()


def test_cleaning_does_not_depend_on_partitioning(spark, data_root):
    from aqspark.dimensions import load_bands, load_centroids
    from aqspark.plans import silver

    folder = str(data_root / "odd")
    bands = load_bands(read_table(spark, folder, "aqi_bands"))
    centroids = read_table(spark, folder, "city_centroids")
    iot = read_table(spark, folder, "iot_readings")
    raw = read_table(spark, folder, "openaq_raw")
    results = []
    for layout in (lambda df: df.coalesce(1), lambda df: df.repartition(13)):
        sensors = _rows(silver.silver_sensors(layout(iot), centroids, bands))
        stations = _rows(silver.silver_stations(layout(raw), load_centroids(centroids), bands))
        results.append((sensors, stations))
    assert results[0] == results[1]
