"""Sensor spikes checked against the other sensors of their city at the time.

Pairs of spikes and sensors are never built. Each sensor's rows become the
stretches of time in which they count as near, and the number of stretches
open at a spike comes from running totals: per city and hour, and within the
hour. A city with a large share of all rows is thus spread over its hours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aqspark.functions.aqi import nan_to_null
from aqspark.functions.time import MICROS_PER_HOUR, MICROS_PER_MINUTE, periods_since_epoch
from aqspark.operators.episodes import episodes
from aqspark.operators.windows import flag_anomalies

# Order of what happens at one instant: stretches include their ends.
OPENS, ASKS, CLOSES = 0, 1, 2


def _edges(rows: DataFrame, minutes: int, column: str) -> DataFrame:
    """When each sensor's stretches around its rows open and close, as +1 and -1 in ``column``."""
    near = episodes(rows, ["city", "sensor_id"], 2 * minutes)
    reach = minutes * MICROS_PER_MINUTE
    edge = lambda time, kind, step: F.struct(time.alias("at"), F.lit(kind).alias("kind"), F.lit(step).cast("long").alias(column))
    both = F.array(edge(F.unix_micros("started_at") - reach, OPENS, 1), edge(F.unix_micros("ended_at") + reach, CLOSES, -1))
    return near.select("city", F.inline(both))


def corroborate_spikes(sensor_rows: DataFrame, minutes: int = 30) -> DataFrame:
    """One row per spike: how many other sensors of its city have a row within ``minutes``, and how many of them a spike.

    ``confirmed`` says whether at least half of the others spike too; it is
    NULL if there are none. A spike is a row that ``flag_anomalies`` flags
    against its sensor's whole history. Rows without city, time or value count
    for that history only.
    """
    flagged = flag_anomalies(sensor_rows).withColumn("value", nan_to_null(F.col("pm25")))
    placed = flagged.where("city is not null and recorded_at is not null and value is not null")
    spikes = placed.where("is_anomaly")
    asked = spikes.select("city", F.unix_micros("recorded_at").alias("at"), F.lit(ASKS).alias("kind"), F.struct("clean_id", "sensor_id", "recorded_at", "pm25").alias("spike"))
    moments = _edges(placed, minutes, "near").unionByName(_edges(spikes, minutes, "spiking"), allowMissingColumns=True).unionByName(asked, allowMissingColumns=True)
    moments = moments.withColumn("hour", periods_since_epoch(F.col("at"), MICROS_PER_HOUR))
    earlier = Window.partitionBy("city").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    so_far = Window.partitionBy("city", "hour").orderBy("at", "kind").rowsBetween(Window.unboundedPreceding, 0)
    open_ = lambda name, window: F.coalesce(F.sum(name).over(window), F.lit(0))
    hours = moments.groupBy("city", "hour").agg(F.sum("near").alias("near"), F.sum("spiking").alias("spiking"))
    hours = hours.select("city", "hour", open_("near", earlier).alias("near_before"), open_("spiking", earlier).alias("spiking_before"))
    counted = moments.select("city", "hour", "spike", open_("near", so_far).alias("near_now"), open_("spiking", so_far).alias("spiking_now")).where("spike is not null")
    # The spike's own sensor is always among those counted.
    others, spiking = F.col("near_before") + F.col("near_now") - 1, F.col("spiking_before") + F.col("spiking_now") - 1
    out = counted.join(hours, ["city", "hour"]).select("spike.*", "city", others.alias("others"), spiking.alias("others_spiking"))
    confirmed = F.when(F.col("others") > 0, 2 * F.col("others_spiking") >= F.col("others"))
    return out.select("clean_id", "sensor_id", "city", "recorded_at", "pm25", "others", "others_spiking", confirmed.alias("confirmed"))
