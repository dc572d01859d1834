"""Silver -> Gold: the daily city layer, its job, rebuild and late-day merge.

The daily layer is stored as Parquet partitioned by ``report_month`` (the
first day of the report date's month), one file per month: the layer holds
only a few rows per city and day, and stale stations spread it over years,
so per-date partitions would mean thousands of tiny files to write and to
list on every read. A late batch of cleaned rows only adds the city-days it
changes, under a higher version; stored files are never rewritten, and a
reader takes the highest version of each city-day.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aqspark import schemas
from aqspark.functions.time import utc_date
from aqspark.operators.aggregates import city_daily
from aqspark.operators.filters import drop_unplaceable, recent_days
from aqspark.sources.sinks import append_to_table, assign_surrogate_ids, files_in, read_written, rebuild_table, stamp, stored_ids


MONTH_COLUMN = "report_month"
VERSION_COLUMN = "version"
DAILY_STORED = T.StructType(
    list(schemas.DAILY.fields) + [T.StructField(VERSION_COLUMN, T.LongType()), T.StructField(MONTH_COLUMN, T.DateType())]
)


def _month(date_col: str = "report_date"):
    return F.trunc(F.col(date_col), "month")


def write_daily(daily: DataFrame, path: str, mode: str = "overwrite", version: int = 0) -> None:
    """Write daily rows partitioned by month, one file per month.

    An overwrite leaves nothing old, whatever the session's own setting.
    """
    stored = daily.select(*schemas.DAILY_COLUMNS, F.lit(version).cast("long").alias(VERSION_COLUMN), _month().alias(MONTH_COLUMN))
    writer = stored.repartition(MONTH_COLUMN).write.mode(mode).option("partitionOverwriteMode", "static")
    writer.partitionBy(MONTH_COLUMN).parquet(path)


def build_gold(cleaned: DataFrame, recent: int | None = None, now: datetime | None = None) -> DataFrame:
    """The daily layer: rows with a city and a time, optional recency cut, rounded measures."""
    placed = drop_unplaceable(cleaned)
    if recent is not None:
        if now is None:
            raise ValueError("a recency cut needs a clock value")
        placed = recent_days(placed, now, recent)
    return city_daily(placed, rounding="scaled", count_rows="all").select(*schemas.DAILY_COLUMNS)


def run_gold_job(
    cleaned: DataFrame,
    out_path: str,
    recent: int | None = None,
    now: datetime | None = None,
    mode: str = "overwrite",
    table: str | None = None,
    table_mode: str = "append",
) -> dict:
    """Build the daily layer, write it, and optionally load it into a table.

    Reports the cleaned rows kept by the recency cut and the daily rows
    written, both taken from the files of this run, so repeated tasks never
    count twice. Only these files are loaded. An empty result is not
    loaded into the table. The table load adds ``daily_id`` and
    ``created_at``; ``table_mode="rebuild"`` replaces the table's content so
    a rerun leaves the same rows, ``"append"`` adds them.
    """
    placed = drop_unplaceable(cleaned)
    if recent is not None:
        placed = recent_days(placed, now, recent)
    daily = city_daily(placed, rounding="scaled", count_rows="all").select(*schemas.DAILY_COLUMNS)
    spark = cleaned.sparkSession
    earlier = files_in(spark, out_path) if mode == "append" else set()
    write_daily(daily, out_path, mode)
    written = read_written(spark, out_path, schemas.DAILY, earlier).select(*schemas.DAILY_COLUMNS)
    counts = written.agg(F.coalesce(F.sum("reading_count"), F.lit(0)).alias("kept_rows"), F.count(F.lit(1)).alias("gold_rows")).first()
    metrics = {"kept_rows": int(counts.kept_rows), "gold_rows": int(counts.gold_rows)}
    if table is not None and metrics["gold_rows"] > 0:
        if table_mode == "rebuild":
            base = spark.createDataFrame([], "daily_id long")
            with_ids = assign_surrogate_ids(written, base, "daily_id", "daily_id")
            metrics["table_rows"] = rebuild_table(stamp(with_ids, "created_at", now), table)
        else:
            with_ids = assign_surrogate_ids(written, stored_ids(spark, table, "daily_id"), "daily_id", "daily_id")
            metrics["table_rows"] = append_to_table(stamp(with_ids, "created_at", now), table, "daily_id")
    return metrics


def read_daily(spark, path: str) -> DataFrame:
    """The current rows of a daily layer folder: those of each city-day's highest version."""
    stored = spark.read.schema(DAILY_STORED).parquet(path)
    newest = F.max(VERSION_COLUMN).over(Window.partitionBy("city", "report_date"))
    return stored.withColumn("newest", newest).where(F.col(VERSION_COLUMN).eqNullSafe(F.col("newest"))).select(*schemas.DAILY_COLUMNS)


def rebuild_daily_table(cleaned: DataFrame, table: str) -> int:
    """Empty the daily table and refill it with the SQL-variant roll-up; idempotent."""
    daily = city_daily(cleaned, rounding="sql", count_rows="all", keep_null_keys=True)
    return rebuild_table(daily.select(*schemas.DAILY_COLUMNS), table)


def merge_late_days(cleaned_all: DataFrame, late: DataFrame, daily_path: str) -> dict:
    """Fold late cleaned rows into a daily layer stored at ``daily_path``.

    Only the (city, day) groups the late rows touch are recomputed, from the
    cleaned layer's rows between the first and last of these days. Those that
    differ from the stored ones are added as a new version; no stored row is
    written again. Merging the same late rows once more adds nothing.
    """
    spark = cleaned_all.sparkSession
    late = drop_unplaceable(late)
    first, last = late.agg(F.min("recorded_at"), F.max("recorded_at")).first()
    if first is None:
        return {"written_rows": 0}
    keys = late.select("city", utc_date(F.col("recorded_at")).alias("_day")).distinct()
    # A day more on both sides covers whole days in every time zone.
    near = F.col("recorded_at").between(F.lit(first - timedelta(days=1)), F.lit(last + timedelta(days=1)))
    placed = drop_unplaceable(cleaned_all.where(near)).withColumn("_day", utc_date(F.col("recorded_at")))
    touched_rows = placed.join(keys, on=["city", "_day"], how="left_semi").drop("_day")
    recomputed = city_daily(touched_rows, rounding="scaled", count_rows="all").select(*schemas.DAILY_COLUMNS)
    changed = recomputed.subtract(read_daily(spark, daily_path))
    stored = lambda: spark.read.schema(DAILY_STORED).parquet(daily_path)
    version = (stored().agg(F.max(VERSION_COLUMN)).first()[0] or 0) + 1
    write_daily(changed, daily_path, mode="append", version=version)
    return {"written_rows": stored().where(F.col(VERSION_COLUMN) == version).count()}
