"""Sinks: CSV folders, catalog tables, surrogate ids and load-time stamps.

Row counts of a write are taken with ``DataFrame.observe`` while the write
runs, so counting never costs a second pass over the data.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aqspark.sources.tables import CSV_TIMESTAMP_FORMAT


# Texts may hold line breaks, so one task reads a whole file; this keeps files moderate.
CSV_ROWS_PER_FILE = 1_000_000


def _csv_writer(df: DataFrame, mode: str):
    return (
        df.write.mode(mode)
        .option("header", True)
        .option("timestampFormat", CSV_TIMESTAMP_FORMAT)
        .option("escapeQuotes", True)
        .option("maxRecordsPerFile", CSV_ROWS_PER_FILE)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> int:
    """Write ``df`` as a CSV folder with one header per part file; returns rows written.

    ``overwrite`` replaces everything in the folder; ``append`` adds new part
    files next to the existing ones, so reading back yields every batch.
    Timestamps are written with microseconds and an explicit UTC offset;
    text is written as is (Spark's writer would otherwise trim spaces).
    """
    obs = Observation("csv_write")
    _csv_writer(df.observe(obs, F.count(F.lit(1)).alias("rows")), mode).csv(path)
    return int(obs.get.get("rows", 0))


def append_csv(df: DataFrame, path: str, columns: Sequence[str] | None = None) -> int:
    """Append one batch to a CSV folder; never replaces earlier batches.

    ``columns`` is the folder's declared column order; nothing is read then,
    so an append costs the same however many batches the folder holds. Without
    it, the order is looked up in the folder, which lists all its files.
    """
    if columns is None and path_exists(df.sparkSession, path, "csv"):
        columns = df.sparkSession.read.option("header", True).csv(path).columns
    return write_csv(df.select(*columns) if columns else df, path, mode="append")


def path_exists(spark: SparkSession, path: str, kind: str = "parquet") -> bool:
    """Whether a folder holds finished files."""
    try:
        return bool(spark.read.format(kind).load(path).columns)
    except AnalysisException:
        return False


def files_in(spark: SparkSession, path: str) -> set[str]:
    """The Parquet files a folder holds, none if it does not exist."""
    return set(spark.read.parquet(path).inputFiles()) if path_exists(spark, path) else set()


def read_written(spark: SparkSession, path: str, schema: StructType, earlier: set[str]) -> DataFrame:
    """The rows of the files that a folder has gained since it held those in ``earlier``.

    Without earlier files, as after an overwrite, the folder is read as it is.
    """
    if not earlier:
        return spark.read.schema(schema).parquet(path)
    new = sorted(files_in(spark, path) - earlier)
    return spark.read.schema(schema).parquet(*new) if new else spark.createDataFrame([], schema)


def load_batch_once(rows: DataFrame, table: str, id_column: str, folder: str, new_ids: bool = False) -> int:
    """Append one batch of a stream to a table exactly once, however often it is tried; returns rows appended.

    The batch is first stored in ``folder``, so a repeat loads the same rows
    with the same ids. A repeat that finds no sign of a finished load leaves
    out the rows that the table already holds. ``new_ids`` tells that the ids
    lie above all stored ones, so that the largest can be noted.
    """
    spark = rows.sparkSession
    stored, done = f"{folder}/rows", f"{folder}/done"
    if path_exists(spark, done):
        return 0
    repeated = path_exists(spark, stored)
    if not repeated:
        rows.write.mode("overwrite").parquet(stored)
    batch = spark.read.schema(rows.schema).parquet(stored)
    if repeated:
        batch = batch.join(spark.table(table).select(id_column), id_column, "left_anti")
    loaded = append_to_table(batch, table, id_column if new_ids and not repeated else None)
    spark.createDataFrame([(loaded,)], "rows long").write.mode("overwrite").parquet(done)
    return loaded


# Table property that notes the largest value of an id column, whose name follows.
LARGEST_ID = "aqspark.largest."


def _noted_ids(spark: SparkSession, table: str) -> dict[str, int]:
    properties = spark.sql(f"SHOW TBLPROPERTIES {table}").collect()
    return {p.key.removeprefix(LARGEST_ID): int(p.value) for p in properties if p.key.startswith(LARGEST_ID)}


def _forget_ids(spark: SparkSession, table: str) -> dict[str, int]:
    """Remove the notes before a write, so that one that breaks off leaves none that is too low; returns them."""
    noted = _noted_ids(spark, table)
    if noted:
        spark.sql(f"ALTER TABLE {table} UNSET TBLPROPERTIES ({', '.join(repr(LARGEST_ID + c) for c in noted)})")
    return noted


def stored_ids(spark: SparkSession, table: str, id_column: str) -> DataFrame:
    """Ids that new ones must lie above: the largest alone where the last load noted it, else the table's column.

    Rows that other programs insert are not noted; after such a load, unset
    the table's ``aqspark.largest.*`` properties.
    """
    noted = _noted_ids(spark, table).get(id_column)
    return spark.table(table).select(id_column) if noted is None else spark.range(noted, noted + 1).toDF(id_column)


def append_to_table(df: DataFrame, table: str, new_ids: str | None = None) -> int:
    """Append ``df`` to an existing catalog table, matching columns by name.

    ``new_ids`` names a column of ids that lie above all stored ones; the
    largest is noted with the table, so that the next load need not look for
    it. Returns the number of rows written.
    """
    target_cols = df.sparkSession.table(table).columns
    by_lower = {c.lower(): c for c in df.columns}
    missing = [c for c in target_cols if c.lower() not in by_lower]
    if missing:
        raise ValueError(f"columns {missing} of {table} are missing from the frame")
    ordered = df.select(*[F.col(by_lower[c.lower()]).alias(c) for c in target_cols])
    obs = Observation("table_append")
    largest_of = F.col(new_ids) if new_ids else F.lit(None).cast("long")
    noted = _forget_ids(df.sparkSession, table)
    ordered.observe(obs, F.count(F.lit(1)).alias("rows"), F.max(largest_of).alias("largest")).write.insertInto(table)
    written = obs.get
    last = written.get("largest") if written.get("rows") else noted.get(new_ids)
    if new_ids and last is not None:
        df.sparkSession.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('{LARGEST_ID}{new_ids}' = '{last}')")
    return int(written.get("rows", 0))


def rebuild_table(df: DataFrame, table: str) -> int:
    """Replace the whole content of a catalog table; rerunning leaves the same rows."""
    target_cols = df.sparkSession.table(table).columns
    ordered = df.select(*target_cols)
    obs = Observation("table_rebuild")
    _forget_ids(df.sparkSession, table)
    ordered.observe(obs, F.count(F.lit(1)).alias("rows")).write.insertInto(table, overwrite=True)
    return int(obs.get.get("rows", 0))


def assign_surrogate_ids(rows: DataFrame, existing: DataFrame, id_col: str = "clean_id", new_col: str = "new_id") -> DataFrame:
    """Give each row a unique id above every id already in ``existing``.

    Ids are ``max(existing) + 1 + monotonically_increasing_id()``: unique for
    one load, not dense. The maximum is a scalar subquery; for a table, give
    ``stored_ids`` as ``existing``, which mostly spares the search. Persist the result
    (write it) before using the ids elsewhere, since a recomputation on a
    different partitioning would number rows differently.
    """
    base = existing.agg(F.coalesce(F.max(id_col), F.lit(0)).cast("long")).scalar()
    return rows.withColumn(new_col, base + F.lit(1) + F.monotonically_increasing_id())


def stamp(df: DataFrame, column: str, clock: datetime | None = None) -> DataFrame:
    """Stamp every row of one load with the same time: ``clock``, else the load's start."""
    value: Column = F.lit(clock).cast("timestamp") if clock is not None else F.current_timestamp()
    return df.withColumn(column, value)
