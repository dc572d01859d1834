"""Streaming station Bronze: landed latest-measurement responses as they arrive.

The station pages are static for the life of the query: they are read once
at start, materialised as a per-sensor dimension and joined to the stream
(broadcast while it is small). Identical landing rows are dropped
with streaming deduplication on the three small columns plus a body digest;
without a watermark (a repeat may land any time later) that state keeps one
small key per distinct landing. Output is appended to Parquet with the file
sink's exactly-once commit log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from aqspark.dimensions import stored_lookup
from aqspark.plans.stations import to_station_bronze
from aqspark.sources import landing
from aqspark.sources.sinks import load_batch_once, stored_ids


def bronze_rows_from_stream(docs: DataFrame, dimension: DataFrame) -> DataFrame:
    """Station Bronze rows of a (streaming) frame of landed responses."""
    measurements = landing.with_measurement_fallbacks(landing.latest_measurements(docs))
    return landing.as_station_bronze(measurements.join(dimension, on=["location_id", "sensor_id"], how="inner"))


def start_bronze_stations(
    docs: DataFrame,
    pages: DataFrame,
    out_path: str,
    checkpoint: str,
    available_now: bool = False,
    interval: str = "1 minute",
    table: str | None = None,
) -> StreamingQuery:
    """Append station Bronze rows as responses land; restarts resume from ``checkpoint``.

    Rows go to Parquet files at ``out_path``. With ``table``, each micro-batch
    is written to its own ``batch_id=`` folder under ``out_path`` (overwritten
    if the batch is replayed) and also appended to that station Bronze table
    with new ``raw_id`` values and the batch's load time as ``ingested_at``;
    a batch that is tried again is loaded with the same ids and only once.
    """
    dimension = stored_lookup(landing.station_dimension(pages), "station sensors")
    rows = bronze_rows_from_stream(docs, dimension)
    def step(batch: DataFrame, batch_id: int) -> None:
        path = f"{out_path}/batch_id={batch_id}"
        batch.write.mode("overwrite").parquet(path)
        written = batch.sparkSession.read.schema(batch.schema).parquet(path)
        shaped = to_station_bronze(written, stored_ids(batch.sparkSession, table, "raw_id"))
        load_batch_once(shaped, table, "raw_id", f"{checkpoint}/table_loads/{batch_id}", new_ids=True)

    if table is None:
        writer = rows.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
        return writer.start(out_path)
    writer = rows.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()
