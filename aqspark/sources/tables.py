"""Readers for the layer tables, as Parquet files, CSV folders or catalog tables.

Every reader declares its schema, so an input is never sampled for types and
Catalyst can prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from aqspark import schemas

# Schemas of the tables a data folder holds, by table name.
TABLE_SCHEMAS: dict[str, T.StructType] = {
    "iot_readings": schemas.SENSOR_BRONZE,
    "openaq_raw": schemas.STATION_BRONZE,
    "station_pages": schemas.STATION_PAGES,
    "latest_docs": schemas.LATEST_DOCS,
    "aqi_clean": schemas.CLEANED_TABLE,
    "city_centroids": schemas.CITY_CENTROIDS,
    "aqi_bands": schemas.AQI_BANDS,
    "advisories": schemas.ADVISORIES,
}

# CSV timestamps are written and read with microseconds and an explicit offset.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# NULL is written as an unquoted empty field and an empty string as "". On
# read, Spark turns any field equal to ``nullValue`` into NULL, so it is set
# to a control character that never occurs in the data: unquoted empty fields
# still read as NULL, while "" reads back as the empty string.
CSV_READ_NULL_MARKER = "\u0001"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of a data folder (``<data_dir>/<name>.parquet``)."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def empty_frame(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV folder with a header under ``schema``; a missing path is an empty table.

    The header of each part file must name the declared columns in their
    order, and nothing is inferred. Texts may hold line breaks.
    """
    try:
        return (
            spark.read.schema(schema)
            .option("header", True)
            .option("enforceSchema", False)
            .option("multiLine", True)
            .option("mode", "PERMISSIVE")
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("nullValue", CSV_READ_NULL_MARKER)
            .option("timestampFormat", CSV_TIMESTAMP_FORMAT)
            .csv(path)
        )
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return empty_frame(spark, schema)
        raise


def read_sensor_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a sensor Bronze CSV folder (``recorded_at`` stays text)."""
    return read_csv(spark, path, schemas.SENSOR_BRONZE)


def read_catalog_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a whole catalog table with its column names lower-cased."""
    df = spark.table(name)
    return df.toDF(*[c.lower() for c in df.columns])


def read_sql(spark: SparkSession, query: str) -> DataFrame:
    """Run a SQL query and lower-case the result's column names."""
    df = spark.sql(query)
    return df.toDF(*[c.lower() for c in df.columns])
