"""Catalog set-up: the three layer namespaces and their four tables.

Each layer is a database; each table is an external Parquet table at a path
under a shared root, so the data outlives the catalog and other engines can
read the files. Table columns are the layer schemas plus the stored-only
columns (surrogate id and load time).
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession
from pyspark.sql import types as T

from aqspark import schemas

# Layer namespaces and the tables they hold, by (database, table).
LAYER_TABLES: dict[tuple[str, str], T.StructType] = {
    ("raw", "iot_readings"): schemas.SENSOR_BRONZE,
    ("raw", "openaq_raw"): schemas.STATION_BRONZE,
    ("clean", "aqi_clean"): schemas.CLEANED_TABLE,
    ("analytics", "city_daily"): T.StructType(
        [T.StructField("daily_id", T.LongType())]
        + list(schemas.DAILY.fields)
        + [T.StructField("created_at", T.TimestampType())]
    ),
}


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def create_layers(spark: SparkSession, root: str, prefix: str = "", replace: bool = False) -> list[str]:
    """Create the layer databases if absent and their tables; returns the table names.

    ``prefix`` is prepended to the database names (for separate environments).
    With ``replace`` an existing table is dropped and an empty one created in a
    new folder; the old files are kept, since the tables are external.
    """
    created = []
    for db in sorted({db for db, _ in LAYER_TABLES}):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {prefix}{db} LOCATION '{root.rstrip('/')}/{prefix}{db}'")
    for (db, table), schema in LAYER_TABLES.items():
        name = f"{prefix}{db}.{table}"
        if replace:
            spark.sql(f"DROP TABLE IF EXISTS {name}")
        location = f"{root.rstrip('/')}/{prefix}{db}/{table}" + (f"-{uuid.uuid4().hex[:12]}" if replace else "")
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({_ddl(schema)}) USING parquet LOCATION '{location}'")
        created.append(name)
    return created
