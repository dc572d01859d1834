"""The three small, fixed dimensions: AQI bands, city centroids, advisories.

Dimensions do not grow with the data. Bands and centroids are read once per job
and compiled into literal column expressions; other lookups are joined, and
Spark broadcasts them if their measured size allows it. A key that a lookup
holds twice fails the job rather than repeating or dropping rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aqspark import schemas


@dataclass(frozen=True)
class Band:
    """One PM2.5 band: closed concentration and index bounds plus labels."""

    band_no: int
    c_lo: float
    c_hi: float
    i_lo: float
    i_hi: float
    category: str
    severity: str
    health_risk: str


@dataclass(frozen=True)
class Centroid:
    """A city's centre; ``ordinal`` breaks distance ties (lowest wins)."""

    city: str
    ordinal: int
    latitude: float
    longitude: float


# US EPA PM2.5 breakpoints: (c_lo, c_hi, i_lo, i_hi, category, severity, risk).
# Severity is the category in upper case. Used when no band table is given.
DEFAULT_BANDS: tuple[Band, ...] = (
    Band(1, 0.0, 12.0, 0.0, 50.0, "Good", "GOOD", "LOW"),
    Band(2, 12.1, 35.4, 51.0, 100.0, "Moderate", "MODERATE", "LOW"),
    Band(3, 35.5, 55.4, 101.0, 150.0, "Unhealthy for Sensitive", "UNHEALTHY FOR SENSITIVE", "MEDIUM"),
    Band(4, 55.5, 150.4, 151.0, 200.0, "Unhealthy", "UNHEALTHY", "HIGH"),
    Band(5, 150.5, 250.4, 201.0, 300.0, "Very Unhealthy", "VERY UNHEALTHY", "HIGH"),
    Band(6, 250.5, 500.4, 301.0, 500.0, "Hazardous", "HAZARDOUS", "CRITICAL"),
)

# The sensor-feed and station-feed source tags of the cleaned layer.
SENSOR_SOURCE = "iot_simulator"
STATION_SOURCE = "openaq_v3"

# Placeholder advisory shown when a category has none (U+2014 EM DASH).
NO_ADVISORY = "—"


def load_bands(bands_df: DataFrame) -> tuple[Band, ...]:
    """Read an ``aqi_bands`` table into bands ordered by ``band_no``."""
    rows = bands_df.select(*schemas.AQI_BANDS.fieldNames()).collect()
    bands = tuple(
        Band(
            int(r.band_no),
            float(r.c_lo),
            float(r.c_hi),
            float(r.i_lo),
            float(r.i_hi),
            r.category,
            r.severity,
            r.health_risk,
        )
        for r in sorted(rows, key=lambda r: r.band_no)
    )
    if not bands:
        raise ValueError("aqi_bands is empty")
    return bands


def load_centroids(centroids_df: DataFrame) -> tuple[Centroid, ...]:
    """Read a ``city_centroids`` table into centroids ordered by ``ordinal``."""
    rows = centroids_df.select(*schemas.CITY_CENTROIDS.fieldNames()).collect()
    return tuple(
        Centroid(r.city, int(r.ordinal), float(r.latitude), float(r.longitude))
        for r in sorted(rows, key=lambda r: r.ordinal)
    )


def centroids_frame(spark: SparkSession, centroids: tuple[Centroid, ...]) -> DataFrame:
    """The centroids as a local relation (broadcast by any join that uses it)."""
    return spark.createDataFrame(
        [(c.city, c.ordinal, c.latitude, c.longitude) for c in centroids],
        schemas.CITY_CENTROIDS,
    )


def unique_lookup(df: DataFrame, what: str, key: str) -> DataFrame:
    """The lookup table ``df`` with one row per ``key``; using it fails if a key occurs twice."""
    values = [c for c in df.columns if c != key]
    repeated = F.raise_error(F.concat(F.lit(f"{what} holds a {key} more than once: "), F.coalesce(F.col(key).cast("string"), F.lit("NULL"))))
    row = F.when(F.count(F.lit(1)) == 1, F.first(F.struct(*values))).otherwise(repeated)
    return df.groupBy(key).agg(row.alias("_row")).select(key, *(F.col("_row")[c].alias(c) for c in values))


def stored_lookup(lookup: DataFrame, what: str) -> DataFrame:
    """Compute a lookup derived from the data once, into the shared working folder.

    Spark then knows its size in bytes: a small one is broadcast, so the large
    side of a join is never shuffled; with a large one the join shuffles both
    sides, and adaptive execution splits skewed partitions.
    """
    from aqspark.sources.scratch import new_work_dir

    path = new_work_dir(lookup.sparkSession, what.replace(" ", "-"))
    lookup.write.parquet(path)
    return lookup.sparkSession.read.schema(lookup.schema).parquet(path)
