"""Column expressions: AQI scoring and labels, rounding, reading times."""

from aqspark.functions.aqi import (
    aqi_band_no,
    aqi_score,
    aqi_score_sql,
    classify_aqi,
    classify_pm25,
    display_band,
    nan_to_null,
    pm25_band_no,
)
from aqspark.functions.rounding import round_exact, round_half_up, round_scaled
from aqspark.functions.time import days_before, parse_timestamps, utc_date

__all__ = [
    "aqi_band_no",
    "aqi_score",
    "aqi_score_sql",
    "classify_aqi",
    "classify_pm25",
    "days_before",
    "display_band",
    "nan_to_null",
    "parse_timestamps",
    "pm25_band_no",
    "round_exact",
    "round_half_up",
    "round_scaled",
    "utc_date",
]
