"""Bronze -> Silver: clean both feeds into the shared cleaned-layer shape.

Sensor branch: completeness and range checks, keep the last delivery per
(sensor, sent time text), relabel from PM2.5, add the city's centroid, parse
the time. One shuffle (the deduplication window); the centroid join is a
broadcast of a size-checked dimension.

Station branch: keep positive particulates, parse the time, widen to one row
per station and instant (one aggregation shuffle, combined map-side), score
the mean PM2.5 and snap the station to its nearest city with a literal
expression.

The SQL variants apply the set-based rules of the SQL form of the cleaning:
newest ingest wins per parsed instant, labels by upper band bounds, stations
merged by raw city text.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from aqspark import schemas
from aqspark.dimensions import DEFAULT_BANDS, SENSOR_SOURCE, STATION_SOURCE, Band, Centroid
from aqspark.functions.aqi import aqi_score, aqi_score_sql, classify_aqi, classify_pm25
from aqspark.functions.time import parse_timestamps
from aqspark.operators.aggregates import pivot_by_city, pivot_by_station
from aqspark.operators.filters import positive_particulates
from aqspark.operators.joins import city_centroid_join, nearest_city
from aqspark.operators.windows import dedupe_keep_last, dedupe_latest_ingest, valid_sensor_readings
from aqspark.sources.sinks import append_to_table, assign_surrogate_ids, files_in, read_written, stamp, stored_ids


def _typed_null(name: str) -> F.Column:
    return F.lit(None).cast(schemas.SILVER[name].dataType).alias(name)


def conform_silver(df: DataFrame, source: str, keep: Sequence[str] = ()) -> DataFrame:
    """Project onto the twelve cleaned-layer columns, tag the source, NULL-fill the rest.

    ``keep`` lists extra leading columns to carry (such as an id).
    """
    cols = [F.col(k) for k in keep]
    for field in schemas.SILVER.fields:
        if field.name == "source":
            cols.append(F.lit(source).alias("source"))
        elif field.name in df.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(_typed_null(field.name))
    return df.select(*cols)


def silver_sensors(bronze: DataFrame, centroids: DataFrame, bands: Sequence[Band] = DEFAULT_BANDS) -> DataFrame:
    """Clean the sensor feed; keeps ``reading_id`` in front of the twelve columns.

    The incoming ``aqi_value`` is trusted and passed through; the labels are
    recomputed from PM2.5. A time that does not parse stays as NULL.
    """
    return label_sensor_rows(dedupe_keep_last(valid_sensor_readings(bronze)), centroids, bands)


def label_sensor_rows(
    kept: DataFrame, centroids: DataFrame, bands: Sequence[Band] = DEFAULT_BANDS, carry: Sequence[str] = ()
) -> DataFrame:
    """Shape validated, deduplicated sensor readings as cleaned rows.

    Labels come from PM2.5, coordinates from the city's centroid, the time is
    parsed from its text. ``carry`` lists extra input columns to keep.
    """
    labels = classify_pm25(F.col("pm25"), bands, gaps="top")
    labelled = (
        kept.withColumn("_labels", labels)
        .withColumn("aqi_category", F.col("_labels.aqi_category"))
        .withColumn("health_risk", F.col("_labels.health_risk"))
        .withColumn("recorded_at", parse_timestamps(F.col("recorded_at")))
    )
    placed = city_centroid_join(labelled, centroids)
    return conform_silver(placed, SENSOR_SOURCE, keep=["reading_id", *carry])


def silver_stations(bronze: DataFrame, centroids: Sequence[Centroid], bands: Sequence[Band] = DEFAULT_BANDS) -> DataFrame:
    """Clean the station feed: one scored row per station and instant.

    Groups with only PM10 stay, with NULL score and labels. The raw city text
    is replaced by the nearest centroid city.
    """
    measured = positive_particulates(bronze).withColumn("recorded_at", parse_timestamps(F.col("recorded_at")))
    wide = pivot_by_station(measured.where(F.col("recorded_at").isNotNull()))
    scored = wide.withColumn("aqi_value", aqi_score(F.col("pm25"), bands))
    labels = classify_aqi(F.col("aqi_value"), bands)
    labelled = (
        scored.withColumn("_labels", labels)
        .withColumn("aqi_category", F.col("_labels.aqi_category"))
        .withColumn("health_risk", F.col("_labels.health_risk"))
        .withColumn("city", nearest_city(F.col("latitude"), F.col("longitude"), centroids))
    )
    return conform_silver(labelled.where(F.col("city").isNotNull()), STATION_SOURCE)


def silver_sensors_sql(bronze: DataFrame) -> DataFrame:
    """SQL variant of sensor cleaning: newest ingest per (sensor, instant), no coordinates."""
    valid = valid_sensor_readings(bronze).withColumn("recorded_ts", parse_timestamps(F.col("recorded_at")))
    kept = dedupe_latest_ingest(valid, "recorded_ts")
    labels = classify_pm25(F.col("pm25"), DEFAULT_BANDS, gaps="next")
    labelled = (
        kept.withColumn("_labels", labels)
        .withColumn("aqi_category", F.col("_labels.aqi_category"))
        .withColumn("health_risk", F.col("_labels.health_risk"))
        .withColumn("recorded_at", F.col("recorded_ts"))
    )
    return conform_silver(labelled.drop("latitude", "longitude"), SENSOR_SOURCE, keep=["reading_id"])


def silver_stations_sql(bronze: DataFrame) -> DataFrame:
    """SQL variant of station cleaning: stations merged by raw city and instant."""
    measured = positive_particulates(bronze).withColumn("recorded_at", parse_timestamps(F.col("recorded_at")))
    wide = pivot_by_city(measured)
    labels = classify_pm25(F.col("pm25"), DEFAULT_BANDS, gaps="next")
    labelled = (
        wide.withColumn("aqi_value", aqi_score_sql(F.col("pm25"), DEFAULT_BANDS))
        .withColumn("_labels", labels)
        .withColumn("aqi_category", F.col("_labels.aqi_category"))
        .withColumn("health_risk", F.col("_labels.health_risk"))
    )
    return conform_silver(labelled, STATION_SOURCE)


def union_sources(sensors: DataFrame, stations: DataFrame) -> DataFrame:
    """Bag union of both cleaned feeds by column name; nothing is deduplicated."""
    cols = schemas.SILVER_COLUMNS
    return sensors.select(*cols).unionByName(stations.select(*cols))


def build_silver(
    sensor_bronze: DataFrame,
    station_bronze: DataFrame,
    centroids: DataFrame,
    bands: Sequence[Band],
    centroid_list: Sequence[Centroid],
    clock: datetime | None = None,
) -> DataFrame:
    """Both feeds cleaned, unioned and stamped with one ``processed_at``."""
    union = union_sources(
        silver_sensors(sensor_bronze, centroids, bands),
        silver_stations(station_bronze, centroid_list, bands),
    )
    return stamp(union, "processed_at", clock)


def run_silver_job(
    silver: DataFrame,
    out_path: str,
    mode: str = "overwrite",
    table: str | None = None,
) -> dict:
    """Write the cleaned layer as Parquet and optionally append it to a table.

    The default ``overwrite`` makes a rerun leave the same rows; ``append``
    adds them again. Only the rows of this run go to the table. The load gives rows surrogate ``clean_id`` values
    above any already stored. Returns the run counts (rows per feed, total,
    unparseable times), observed while the files are written.

    Each file is sorted by ``recorded_at``, so its row groups carry narrow
    time ranges and the time cuts readers apply (recent days, the last hours
    of the dashboard) skip most of them at the Parquet scan.
    """
    obs = Observation("silver_job")
    counted = silver.observe(
        obs,
        F.count_if(F.col("source") == F.lit(SENSOR_SOURCE)).alias("sensor_rows"),
        F.count_if(F.col("source") == F.lit(STATION_SOURCE)).alias("station_rows"),
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("recorded_at").isNull()).alias("bad_times"),
    )
    spark = silver.sparkSession
    earlier = files_in(spark, out_path) if table is not None and mode == "append" else set()
    counted.sortWithinPartitions("recorded_at").write.mode(mode).parquet(out_path)
    metrics = {k: int(v) for k, v in obs.get.items()}
    if table is not None:
        written = read_written(spark, out_path, silver.schema, earlier)
        with_ids = assign_surrogate_ids(written, stored_ids(spark, table, "clean_id"), "clean_id", "clean_id")
        metrics["table_rows"] = append_to_table(with_ids, table, "clean_id")
    return metrics
