"""PM2.5 between monitoring stations, estimated on a regular grid."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aqspark.dimensions import STATION_SOURCE
from aqspark.functions.aqi import nan_to_null
from aqspark.functions.time import utc_date
from aqspark.operators.aggregates import exact_avg

# Grid points per degree.
PER_DEGREE = 10

# A site this close to a grid point, in degrees, lies on it.
ON_POINT = 1e-6


def pollution_surface(cleaned: DataFrame, reach: float = 0.5) -> DataFrame:
    """Daily PM2.5 at every grid point with a station within ``reach`` degrees.

    Stations weigh by the inverse square of their distance; one that lies on
    the point gives its own value. Station rows without coordinates, time or
    value are left out. Each site's daily mean is dealt to the grid points in
    its reach, a fixed number, and these are added up per point, so no site is
    compared with another.
    """
    latitude, longitude, pm25 = (nan_to_null(F.col(name)) for name in ("latitude", "longitude", "pm25"))
    rows = cleaned.where(F.col("source") == STATION_SOURCE).select(
        latitude.alias("latitude"), longitude.alias("longitude"), utc_date(F.col("recorded_at")).alias("report_date"), pm25.alias("pm25")
    )
    sites = rows.dropna().groupBy("latitude", "longitude", "report_date").agg(exact_avg("pm25").alias("value"))

    def near(position: str) -> Column:
        low, high = F.floor((F.col(position) - reach) * PER_DEGREE), F.ceil((F.col(position) + reach) * PER_DEGREE)
        return F.explode(F.sequence(low, high))

    away = lambda position, tenths: F.pow(F.col(position) - F.col(tenths) / PER_DEGREE, F.lit(2.0))
    dealt = sites.where("value is not null").withColumn("lat_tenths", near("latitude")).withColumn("lon_tenths", near("longitude"))
    dealt = dealt.withColumn("distance", F.sqrt(away("latitude", "lat_tenths") + away("longitude", "lon_tenths"))).where(F.col("distance") <= reach)
    apart = F.col("distance") >= ON_POINT
    weight = F.when(apart, 1 / (F.col("distance") * F.col("distance")))
    points = dealt.groupBy("report_date", "lat_tenths", "lon_tenths").agg(
        F.min(F.when(~apart, F.struct("distance", "value"))).alias("here"),
        (F.sum(weight * F.col("value")) / F.sum(weight)).alias("between"),
        F.count(F.lit(1)).alias("sites"),
    )
    return points.select("report_date", "lat_tenths", "lon_tenths", F.coalesce("here.value", "between").alias("pm25"), "sites")
