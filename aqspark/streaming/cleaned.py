"""Streaming upkeep of the cleaned layer and the live daily summary.

Cleaned sensor rows are kept merge-on-read, since plain Parquet has no
row-level MERGE and rewriting stored rows on every micro-batch would cost the
whole table each time:

* each micro-batch is validated, reduced to its last delivery per (sensor,
  sent time text), labelled, and written to its own folder
  ``deltas/batch_id=N`` (overwritten if the batch is replayed, so a restart
  neither loses nor repeats rows) — work proportional to the batch;
* readers take the current snapshot plus the deltas written after it and
  keep the highest ``reading_id`` per key, wherever it arrived;
* ``compact_cleaned_sensors``, run now and then as a batch job, writes that
  resolved state as a new snapshot ``snapshot/v=N`` and then points a
  one-row manifest at it; readers switch only when the manifest changes, so
  a compaction that stops halfway changes nothing.

Live daily summary: a streaming aggregation of partial sums per (city, UTC
day, risk) with no watermark, since arbitrarily late readings must still
count; its state is a few rows per city and day. Each trigger combines the
partials and replaces the daily table with the complete result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from aqspark import schemas
from aqspark.dimensions import DEFAULT_BANDS, Band
from aqspark.operators.aggregates import daily_from_partials, daily_partials
from aqspark.operators.windows import dedupe_keep_last, keep_top, valid_sensor_readings
from aqspark.plans.silver import label_sensor_rows

# Stored cleaned sensor rows: reading id, the twelve cleaned columns, and the
# sent time text the deduplication key uses.
CLEANED_SENSOR_ROWS = T.StructType(
    [T.StructField("reading_id", T.LongType())]
    + list(schemas.SILVER.fields)
    + [T.StructField("key_time", T.StringType())]
)
_MANIFEST = "_current"


def cleaned_sensor_delta(batch: DataFrame, centroids: DataFrame, bands: Sequence[Band] = DEFAULT_BANDS) -> DataFrame:
    """One batch of sensor Bronze rows as cleaned rows: valid, last delivery per key, labelled."""
    winners = dedupe_keep_last(valid_sensor_readings(batch)).withColumn("key_time", F.col("recorded_at"))
    return label_sensor_rows(winners, centroids, bands, carry=("key_time",)).select(*CLEANED_SENSOR_ROWS.fieldNames())


def write_delta(delta: DataFrame, target: str, batch_id: int) -> None:
    """Write one micro-batch's cleaned rows to its own folder; a replay overwrites it."""
    delta.write.mode("overwrite").parquet(f"{target}/deltas/batch_id={batch_id}")


def _snapshot_version(spark: SparkSession, target: str) -> int | None:
    try:
        row = spark.read.schema("version long").parquet(f"{target}/{_MANIFEST}").first()
    except AnalysisException:
        return None
    return None if row is None else int(row.version)


_DELTA_SCHEMA = T.StructType(list(CLEANED_SENSOR_ROWS.fields) + [T.StructField("batch_id", T.LongType())])


def _deltas(spark: SparkSession, target: str) -> DataFrame | None:
    try:
        return spark.read.schema(_DELTA_SCHEMA).parquet(f"{target}/deltas")
    except AnalysisException:
        return None


def _stored_rows(spark: SparkSession, target: str, upto: int | None = None) -> DataFrame:
    """Snapshot rows plus the deltas written after it (up to ``upto``), not yet resolved."""
    version = _snapshot_version(spark, target)
    parts = []
    if version is not None:
        parts.append(spark.read.schema(CLEANED_SENSOR_ROWS).parquet(f"{target}/snapshot/v={version}"))
    deltas = _deltas(spark, target)
    if deltas is not None:
        if version is not None:
            deltas = deltas.where(F.col("batch_id") > F.lit(version))
        if upto is not None:
            deltas = deltas.where(F.col("batch_id") <= F.lit(upto))
        parts.append(deltas.drop("batch_id"))
    out = spark.createDataFrame([], CLEANED_SENSOR_ROWS)
    for part in parts:
        out = out.unionByName(part)
    return out


def resolve_cleaned_sensors(stored: DataFrame) -> DataFrame:
    """Keep the highest ``reading_id`` per (sensor, sent time text)."""
    return keep_top(stored, ["sensor_id", "key_time"], [F.col("reading_id").desc()])


def read_cleaned_sensors(spark: SparkSession, target: str) -> DataFrame:
    """The current cleaned sensor rows in cleaned-layer shape (with ``reading_id``)."""
    resolved = resolve_cleaned_sensors(_stored_rows(spark, target))
    return resolved.select("reading_id", *schemas.SILVER_COLUMNS)


def compact_cleaned_sensors(spark: SparkSession, target: str) -> int | None:
    """Write the resolved rows as a new snapshot and switch readers to it.

    The snapshot covers the deltas up to the newest batch present when the
    compaction starts; its version is that batch id, returned (None when
    nothing has been written yet). Batches written meanwhile stay deltas on
    top of it. Older snapshots and deltas stay in place; readers skip them
    once the manifest points past them.
    """
    current = _snapshot_version(spark, target)
    deltas = _deltas(spark, target)
    if deltas is None:
        return current
    latest = deltas.agg(F.max("batch_id")).first()[0]
    if latest is None or latest == current:
        return current
    resolved = resolve_cleaned_sensors(_stored_rows(spark, target, upto=latest))
    resolved.write.mode("overwrite").parquet(f"{target}/snapshot/v={latest}")
    manifest = spark.createDataFrame([(int(latest),)], "version long").coalesce(1)
    manifest.write.mode("overwrite").parquet(f"{target}/{_MANIFEST}")
    return int(latest)


def start_cleaned_sensors(
    readings: DataFrame,
    target: str,
    checkpoint: str,
    centroids: DataFrame,
    bands: Sequence[Band] = DEFAULT_BANDS,
    available_now: bool = False,
    interval: str = "30 seconds",
) -> StreamingQuery:
    """Keep the cleaned sensor rows current as Bronze readings stream in (merge-on-read)."""

    def step(batch: DataFrame, batch_id: int) -> None:
        write_delta(cleaned_sensor_delta(batch, centroids, bands), target, batch_id)

    writer = readings.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def start_city_daily(
    cleaned: DataFrame,
    daily_path: str,
    checkpoint: str,
    available_now: bool = False,
    interval: str = "30 seconds",
) -> StreamingQuery:
    """Maintain the live daily summary; each trigger replaces the daily files with the full result.

    The stream keeps the partial sums per (city, day, risk) as its state;
    each trigger combines the complete partials into daily rows (a small
    batch aggregation) and overwrites the daily files.
    """
    placed = cleaned.where(F.col("city").isNotNull() & F.col("recorded_at").isNotNull())
    partials = daily_partials(placed)

    def replace(batch: DataFrame, batch_id: int) -> None:
        daily = daily_from_partials(batch, count_rows="aqi")
        daily.select(*schemas.DAILY_COLUMNS).write.mode("overwrite").parquet(daily_path)

    writer = partials.writeStream.outputMode("complete").foreachBatch(replace).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()
