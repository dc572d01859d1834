"""One dashboard refresh as a single tidy DataFrame.

Layers are served from catalog tables when they exist, else from the
cleaned-layer files with the daily layer derived live. The city choice then
applies to every panel except the feed counts, which describe the whole
cleaned layer. Each panel contributes rows of one long table::

    panel, item, city, label, value, at

so the result stays a distributed DataFrame however many map points or trend
rows there are; only bounded panels (KPIs, the top 25, the ranking) are small.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aqspark import schemas
from aqspark.operators import aggregates as agg
from aqspark.operators import topk
from aqspark.operators.filters import city_filter, sensor_rows
from aqspark.operators.joins import advisory_join
from aqspark.operators.windows import flag_anomalies
from aqspark.sources.tables import read_catalog_table

PANEL_SCHEMA = "panel string, item long, city string, label string, value double, at timestamp"


def load_layers(
    spark: SparkSession,
    cleaned_files: str,
    cleaned_table: str | None = None,
    daily_table: str | None = None,
) -> tuple[DataFrame, DataFrame, str]:
    """Return ``(daily, cleaned, origin)`` with ``origin`` 'tables' or 'files'."""
    if cleaned_table and daily_table and spark.catalog.tableExists(cleaned_table) and spark.catalog.tableExists(daily_table):
        return read_catalog_table(spark, daily_table).select(*schemas.DAILY_COLUMNS), read_catalog_table(spark, cleaned_table), "tables"
    cleaned = spark.read.schema(schemas.CLEANED_TABLE).parquet(cleaned_files)
    daily = agg.city_daily(cleaned, rounding="none", count_rows="aqi").select(*schemas.DAILY_COLUMNS)
    return daily, cleaned, "files"


def _figures(summary: DataFrame, *figures: tuple[str, str | None, str]) -> DataFrame:
    """One row per ``(panel, label, column)`` of a one-row summary, which is computed only once."""
    values = [F.struct(F.lit(p).alias("panel"), F.lit(label).cast("string").alias("label"), F.col(c).cast("double").alias("value")) for p, label, c in figures]
    return _rows(summary.select(F.inline(F.array(*values))), F.col("panel"), label="label", value="value")


def _rows(df: DataFrame, panel: str | Column, item=None, city=None, label=None, value=None, at=None) -> DataFrame:
    def col(x, kind):
        return F.lit(None).cast(kind) if x is None else (F.col(x) if isinstance(x, str) else x)

    return df.select(
        (F.lit(panel) if isinstance(panel, str) else panel).alias("panel"),
        col(item, "long").cast("long").alias("item"),
        col(city, "string").cast("string").alias("city"),
        col(label, "string").cast("string").alias("label"),
        col(value, "double").cast("double").alias("value"),
        col(at, "timestamp").cast("timestamp").alias("at"),
    )


def snapshot(daily: DataFrame, cleaned: DataFrame, advisories: DataFrame, cities: Iterable[str] | None = None) -> DataFrame:
    """Every panel's figures for one refresh, as rows of ``PANEL_SCHEMA``."""
    counts = agg.source_counts(cleaned)
    sil = city_filter(cleaned, cities)
    gld = city_filter(daily, cities)
    flagged = flag_anomalies(sensor_rows(sil))
    kpis = sil.agg(
        F.count(F.lit(1)).alias("total_readings"),
        agg.exact_avg("pm25").alias("avg_pm25"),
        F.try_divide(F.count_if(F.col("health_risk") == F.lit("CRITICAL")) * F.lit(100.0), F.count(F.lit(1))).alias("critical_pct"),
    )
    worst = advisory_join(topk.worst_reading(sil), advisories)
    ranking = agg.city_ranking(gld)
    best_city = topk.worst_city(gld)
    spikes = topk.anomalies_last_hour(flagged)
    points = agg.station_map(sil)
    latest = topk.latest_readings(sil)
    trend = topk.sensor_trend(flagged)
    trend_panels = F.when(F.col("is_anomaly"), F.array(F.lit("sensor_trend"), F.lit("trend_spikes"))).otherwise(F.array(F.lit("sensor_trend")))
    parts = [
        _figures(counts, ("feed_rows", "sensor", "sensor_rows"), ("feed_rows", "station", "station_rows")),
        _figures(kpis, *((name, None, name) for name in ("total_readings", "avg_pm25", "critical_pct"))),
        _rows(spikes, "anomalies_last_hour", value="anomalies", at="newest"),
        _rows(worst, "worst_reading", item="clean_id", city="city",
              label=F.concat_ws(" | ", "aqi_category", "health_risk", "advisory"), value="aqi_value", at="recorded_at"),
        _rows(best_city, "worst_city", city="city", value="avg_aqi"),
        _rows(ranking, "city_ranking", item="rank", city="city", value="avg_aqi"),
        _rows(points, "station_map", item="readings", city="city",
              label=F.format_string("%.4f,%.4f", "latitude", "longitude"), value="avg_aqi"),
        _rows(latest, "latest_readings", item="clean_id", city="city",
              label=F.concat_ws(" | ", "source", "sensor_id", "aqi_category", "health_risk"), value="aqi_value", at="recorded_at"),
        _rows(trend, F.explode(trend_panels), item="clean_id", label="sensor_id", value="aqi_value", at="recorded_at"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
