"""Dimension lookups: city centroids, nearest city, band ranges, advisories.

Dimensions are small and fixed. The nearest city and the band range are found
with literal values; other lookups are joins whose small side Spark broadcasts
by its measured size, so the large side is not shuffled.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aqspark.dimensions import NO_ADVISORY, Band, Centroid, unique_lookup


def city_centroid_join(df: DataFrame, centroids: DataFrame) -> DataFrame:
    """Add ``latitude`` / ``longitude`` of the centroid whose city equals ``city`` exactly.

    Case, spaces and Unicode form matter; NULL or unknown cities get NULLs.
    Rows are never dropped or repeated; a city listed twice fails the query.
    """
    dim = unique_lookup(centroids.select("city", "latitude", "longitude"), "city_centroids", key="city")
    return df.join(dim, on="city", how="left")


def nearest_city(lat: Column, lon: Column, centroids: Sequence[Centroid]) -> Column:
    """Name of the centroid nearest to a point, by squared distance in degrees.

    There is no maximum radius; an exact tie goes to the lowest ordinal. A
    NULL or NaN coordinate gives NULL.
    """
    if not centroids:
        return F.lit(None).cast("string")
    listed = json.dumps([{"lat": c.latitude, "lon": c.longitude, "ordinal": c.ordinal, "city": c.city} for c in centroids])
    places = F.from_json(F.lit(listed), "array<struct<lat:double,lon:double,ordinal:bigint,city:string>>")

    def distance(place: Column) -> Column:
        dlat, dlon = lat - place["lat"], lon - place["lon"]
        return F.struct((dlat * dlat + dlon * dlon).alias("squared"), place["ordinal"].alias("ordinal"), place["city"].alias("city"))

    unusable = lat.isNull() | lon.isNull() | F.isnan(lat) | F.isnan(lon)
    return F.when(~unusable, F.array_min(F.transform(places, distance))["city"])


def band_ranges(bands: Sequence[Band]) -> list[tuple[int, float | None, float | None]]:
    """Disjoint ranges ``(band_no, above, up_to)`` covering the whole real line.

    Band *k* holds values above band *k-1*'s ``c_hi`` and up to its own, so a
    value in a hole belongs to the next band up; the first band is open
    below and the last open above.
    """
    out = []
    prev_hi = None
    for i, b in enumerate(bands):
        up_to = None if i == len(bands) - 1 else b.c_hi
        out.append((b.band_no, prev_hi, up_to))
        prev_hi = b.c_hi
    return out


def band_range_join(df: DataFrame, bands: Sequence[Band], value_col: str = "pm25") -> DataFrame:
    """Attach ``band_no`` by a range match of ``value_col`` against the band table.

    The ranges are disjoint, so each row matches at most one band and the
    left join neither drops nor repeats rows. The six-row range table is a
    broadcast local relation.
    """
    spark = df.sparkSession
    ranges = spark.createDataFrame(
        band_ranges(bands), "band_no long, band_above double, band_up_to double"
    )
    v = F.col(value_col)
    cond = (F.col("band_above").isNull() | (v > F.col("band_above"))) & (
        F.col("band_up_to").isNull() | (v <= F.col("band_up_to"))
    )
    return df.join(F.broadcast(ranges), cond & v.isNotNull(), "left").drop("band_above", "band_up_to")


def advisory_join(df: DataFrame, advisories: DataFrame) -> DataFrame:
    """Add the ``advisory`` of each row's ``aqi_category`` (exact match), else an em dash."""
    dim = unique_lookup(advisories.select("aqi_category", "advisory"), "advisories", key="aqi_category")
    dim = dim.withColumnRenamed("advisory", "_advisory")
    return (
        df.join(dim, on="aqi_category", how="left")
        .withColumn("advisory", F.coalesce(F.col("_advisory"), F.lit(NO_ADVISORY)))
        .drop("_advisory")
    )
