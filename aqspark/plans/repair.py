"""Repairs of stored layers, and how late deliveries changed published figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aqspark import schemas
from aqspark.dimensions import SENSOR_SOURCE
from aqspark.functions.time import MICROS_PER_DAY, parse_timestamps, utc_date
from aqspark.operators.aggregates import exact_avg
from aqspark.operators.windows import keep_top, valid_sensor_readings
from aqspark.plans.gold import build_gold, write_daily
from aqspark.sources.landing import station_entries, with_station_fallbacks
from aqspark.sources.scratch import new_work_dir


def newest_versions(cleaned: DataFrame) -> DataFrame:
    """Of every reading in the cleaned layer, the version processed last (then the highest ``clean_id``).

    Sensor rows with a sensor and a time are versions of one reading if these
    two are equal. Other rows have no such key: they are versions only if all
    columns but ``clean_id`` and ``processed_at`` are equal, where NULL equals
    NULL and NaN equals NaN.
    """
    keyed = (F.col("source") == SENSOR_SOURCE) & F.col("sensor_id").isNotNull() & F.col("recorded_at").isNotNull()
    rest = [c for c in cleaned.columns if c not in ("clean_id", "processed_at", "source", "sensor_id", "recorded_at")]
    marked = cleaned.select("*", keyed.alias("_keyed"), F.when(~keyed, F.struct(*rest)).alias("_rest"))
    order = [F.col("processed_at").desc_nulls_last(), F.col("clean_id").desc()]
    return keep_top(marked, ["_keyed", "source", "sensor_id", "recorded_at", "_rest"], order).select(cleaned.columns)


def run_repair_job(spark: SparkSession, cleaned_path: str, daily_path: str) -> dict:
    """Replace the stored cleaned layer by its newest versions and rebuild the daily layer; returns rows read, kept and removed.

    A folder cannot be replaced while it is read, so the kept rows are written
    to the shared working folder first. If the job breaks off while the layer
    is being replaced, the complete copy is still there under ``copy``.
    """
    layer = spark.read.schema(schemas.CLEANED_TABLE).parquet(cleaned_path)
    copy = new_work_dir(spark, "repaired-layer")
    newest_versions(layer).write.parquet(copy)
    kept = spark.read.schema(schemas.CLEANED_TABLE).parquet(copy)
    read_rows, kept_rows = layer.count(), kept.count()
    if kept_rows < read_rows:
        kept.sortWithinPartitions("recorded_at").write.mode("overwrite").parquet(cleaned_path)
    write_daily(build_gold(kept), daily_path)
    return {"read_rows": read_rows, "kept_rows": kept_rows, "removed_rows": read_rows - kept_rows, "copy": copy}


def restated_days(bronze: DataFrame) -> DataFrame:
    """Per city and UTC day, the sensor readings and their mean index as known when the day ended, and as known now.

    Each state of knowledge is cleaned on its own: a reading corrected later
    still counts in the published state, with its old values. ``bronze`` are
    delivered readings; their time text decides the day.
    """
    day = utc_date(parse_timestamps(F.col("recorded_at")))
    valid = valid_sensor_readings(bronze).select("sensor_id", "recorded_at", "reading_id", "city", "aqi_value", "ingested_at", day.alias("report_date"))
    in_time = F.unix_micros("ingested_at") < (F.unix_date("report_date").cast("long") + 1) * MICROS_PER_DAY
    states = F.when(in_time, F.array(F.lit(True), F.lit(False))).otherwise(F.array(F.lit(False)))
    known = valid.where("report_date is not null").withColumn("published", F.explode(states))
    kept = keep_top(known, ["published", "sensor_id", "recorded_at"], [F.col("reading_id").desc()]).where("city is not null")
    published, current = F.col("published"), ~F.col("published")
    return kept.groupBy("city", "report_date").agg(
        F.count_if(published).alias("published_readings"),
        F.count_if(current).alias("current_readings"),
        exact_avg(F.when(published, F.col("aqi_value"))).alias("published_aqi"),
        exact_avg(F.when(current, F.col("aqi_value"))).alias("current_aqi"),
    )


def station_history(pages: DataFrame) -> DataFrame:
    """Every version of each station's name, place and coordinates, with the time from which and until which it was listed.

    Of several entries at one fetch the last one counts. A version ends when a
    later list shows other details; lists without the station change nothing.
    Malformed pages hold no entries.
    """
    details = ["station_name", "city", "country_code", "latitude", "longitude"]
    entries = with_station_fallbacks(station_entries(pages)).withColumn("country_code", F.col("country"))
    listed = keep_top(entries, ["location_id", "fetched_at"], [F.col("page_id").desc(), F.col("pos").desc()])
    order = "partition by location_id order by"
    now = F.struct(*details)
    listed = listed.select("location_id", "fetched_at", now.alias("now")).withColumn("before", F.expr(f"lag(now) over ({order} fetched_at)"))
    versions = listed.where(~F.col("now").eqNullSafe(F.col("before"))).withColumnRenamed("fetched_at", "valid_from")
    return versions.select("location_id", "valid_from", F.expr(f"lead(valid_from) over ({order} valid_from)").alias("valid_to"), "now.*")
