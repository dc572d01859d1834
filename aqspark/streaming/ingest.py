"""Streaming sensor ingest: score arriving readings, land them, raise alerts.

Scoring is stateless (``aqspark.functions``), so the same transform serves a
batch and a stream. Each sink is its own streaming query with its own
checkpoint, so a failing optional table sink never stalls the file sink, and
a restart resumes every sink from its own saved progress.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aqspark.dimensions import DEFAULT_BANDS, Band
from aqspark.functions.aqi import aqi_score, classify_pm25, nan_to_null
from aqspark.sources.sinks import load_batch_once

log = logging.getLogger(__name__)

# Severities that raise an alert; the sensitive band deliberately does not.
ALERT_SEVERITIES = ("UNHEALTHY", "VERY UNHEALTHY", "HAZARDOUS")


def score_readings(readings: DataFrame, bands: Sequence[Band] = DEFAULT_BANDS) -> DataFrame:
    """Recompute ``aqi_value`` and ``severity`` from PM2.5 (NaN as NULL); rows pass unchanged otherwise."""
    pm25 = nan_to_null(F.col("pm25"))
    return (
        readings.withColumn("pm25", pm25)
        .withColumn("aqi_value", aqi_score(F.col("pm25"), bands))
        .withColumn("severity", classify_pm25(F.col("pm25"), bands, gaps="top").getField("severity"))
    )


def alerts(scored: DataFrame) -> DataFrame:
    """One alert per scored reading in an alerting severity (repeat deliveries alert again)."""
    return scored.where(F.col("severity").isin(list(ALERT_SEVERITIES))).select(
        "reading_id", "city", "sensor_id", "pm25", "aqi_value", "severity"
    )


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def start_ingest(
    readings: DataFrame,
    bronze_path: str,
    checkpoint_root: str,
    bands: Sequence[Band] = DEFAULT_BANDS,
    table: str | None = None,
    available_now: bool = False,
    interval: str = "10 seconds",
) -> list[StreamingQuery]:
    """Start the Bronze file sink and, optionally, the Bronze table sink.

    The file sink appends Parquet exactly once per micro-batch (the file
    sink's own commit log). The table sink appends each micro-batch through
    ``foreachBatch``. A failing load is logged and stops that query only;
    started again, it resumes with the same batch and loads each reading once.
    Per-batch row counts are in each query's ``recentProgress``.
    """
    scored = score_readings(readings, bands)
    files = _trigger(
        scored.writeStream.format("parquet")
        .option("checkpointLocation", f"{checkpoint_root}/bronze_files"),
        available_now,
        interval,
    ).start(bronze_path)
    queries = [files]
    if table is not None:
        loads = f"{checkpoint_root}/bronze_table_loads"

        def load(batch: DataFrame, batch_id: int) -> None:
            try:
                rows = load_batch_once(batch, table, "reading_id", f"{loads}/{batch_id}")
            except Exception:
                log.exception("ingest batch %s: load into %s failed; the table stream stops and can be started again", batch_id, table)
                raise
            log.info("ingest batch %s: %s rows appended to %s", batch_id, rows, table)

        queries.append(
            _trigger(
                scored.writeStream.foreachBatch(load).option("checkpointLocation", f"{checkpoint_root}/bronze_table"),
                available_now,
                interval,
            ).start()
        )
    return queries


def start_alerts(
    readings: DataFrame,
    alerts_path: str,
    checkpoint: str,
    bands: Sequence[Band] = DEFAULT_BANDS,
    available_now: bool = False,
    interval: str = "10 seconds",
) -> StreamingQuery:
    """Append alerts to Parquet files; the checkpoint makes a restart lose and repeat nothing."""
    out = alerts(score_readings(readings, bands))
    writer = out.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start(alerts_path)


def batch_row_counts(query: StreamingQuery) -> list[tuple[int, int]]:
    """``(batch_id, input rows)`` of the query's recent micro-batches."""
    return [(int(p["batchId"]), int(p["numInputRows"])) for p in query.recentProgress]
