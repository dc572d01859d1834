"""Landed station JSON -> station Bronze, as a batch job.

The row logic lives in ``aqspark.sources.landing``; this module adds the
load: surrogate ``raw_id`` values above those already stored and one
``ingested_at`` per load, appended to Parquet files or a catalog table.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from aqspark import schemas
from aqspark.sources.landing import bronze_station_rows
from aqspark.sources.sinks import append_to_table, assign_surrogate_ids, stamp, stored_ids


def to_station_bronze(rows: DataFrame, existing: DataFrame, clock: datetime | None = None) -> DataFrame:
    """Shape landed rows as station Bronze: ids above ``existing``, one load time.

    The sensor and the time of the request follow; tables without these columns leave them out.
    """
    with_ids = assign_surrogate_ids(rows, existing, "raw_id", "raw_id")
    return stamp(with_ids, "ingested_at", clock).select(*schemas.STATION_BRONZE.fieldNames(), "sensor_id", "fetched_at")


def run_bronze_stations_job(
    pages: DataFrame,
    docs: DataFrame,
    out_path: str | None = None,
    table: str | None = None,
    clock: datetime | None = None,
) -> dict:
    """Append station Bronze rows built from landed JSON; returns counts.

    ``failed_responses`` counts landed responses that were not successful,
    ``malformed_responses`` successful ones whose body could not be read, and
    ``skipped_responses`` both together; all are observed during the write.
    """
    spark = pages.sparkSession
    obs = Observation("landed_docs")
    parse_obs = Observation("parsed_docs")
    docs = docs.observe(
        obs,
        F.count(F.lit(1)).alias("responses"),
        F.count_if(F.col("http_status") != F.lit(200)).alias("failed_responses"),
    )
    rows = bronze_station_rows(pages, docs, observation=parse_obs)
    metrics: dict = {}
    if table is not None:
        shaped = to_station_bronze(rows, stored_ids(spark, table, "raw_id"), clock)
        metrics["rows"] = append_to_table(shaped, table, "raw_id")
    elif out_path is not None:
        try:
            existing = spark.read.schema(schemas.STATION_BRONZE).parquet(out_path)
        except AnalysisException:
            existing = spark.createDataFrame([], schemas.STATION_BRONZE)
        shaped = to_station_bronze(rows, existing, clock)
        write_obs = Observation("station_bronze_append")
        shaped.observe(write_obs, F.count(F.lit(1)).alias("rows")).write.mode("append").parquet(out_path)
        metrics["rows"] = int(write_obs.get.get("rows", 0))
    else:
        raise ValueError("give an output path or a table")
    metrics.update({k: int(v) for k, v in obs.get.items()})
    metrics.update({k: int(v) for k, v in parse_obs.get.items()})
    metrics["skipped_responses"] = metrics["failed_responses"] + metrics["malformed_responses"]
    return metrics
