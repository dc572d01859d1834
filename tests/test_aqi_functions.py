"""Scalar expressions: index anchors, band holes, rounding rules, time parsing."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from aqspark.dimensions import DEFAULT_BANDS
from aqspark.functions import aqi, rounding
from aqspark.functions.time import parse_timestamps, utc_date


def _eval(spark, values, expr, kind="double"):
    df = spark.createDataFrame([(v,) for v in values], f"x {kind}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


ANCHORS = [(0.0, 0.0), (12.0, 50.0), (12.1, 51.0), (35.4, 100.0), (55.4, 150.0), (150.4, 200.0), (250.4, 300.0), (500.4, 500.0)]


def test_index_anchors_under_both_rules(spark):
    values = [c for c, _ in ANCHORS]
    assert _eval(spark, values, lambda x: aqi.aqi_score(x, DEFAULT_BANDS)) == [a for _, a in ANCHORS]
    assert _eval(spark, values, lambda x: aqi.aqi_score_sql(x, DEFAULT_BANDS)) == [a for _, a in ANCHORS]


def test_index_edges(spark):
    got = _eval(spark, [-5.0, 600.0, None, 0.3], lambda x: aqi.aqi_score(x))
    assert got == [0.0, 500.0, None, 1.2]
    assert _eval(spark, [0.3, 600.0, -5.0], lambda x: aqi.aqi_score_sql(x)) == [1.3, 500.0, -20.8]


HOLES = [
    # pm25, index (top rule), category (top rule), category of that index, index (next rule), category (next rule)
    (12.05, 111.1, "Hazardous", "Unhealthy for Sensitive", 50.9, "Moderate"),
    (35.45, 129.8, "Hazardous", "Unhealthy for Sensitive", 100.9, "Unhealthy for Sensitive"),
    (55.45, 145.7, "Hazardous", "Unhealthy for Sensitive", 151.0, "Unhealthy"),
    (150.45, 221.3, "Hazardous", "Very Unhealthy", 201.0, "Very Unhealthy"),
    (250.45, 301.0, "Hazardous", "Hazardous", 301.0, "Hazardous"),
]


@pytest.mark.parametrize("pm25,top_aqi,top_cat,aqi_cat,next_aqi,next_cat", HOLES)
def test_values_in_band_holes(spark, pm25, top_aqi, top_cat, aqi_cat, next_aqi, next_cat):
    df = spark.createDataFrame([(pm25,)], "x double")
    x = F.col("x")
    row = df.select(
        aqi.aqi_score(x).alias("a"),
        aqi.classify_pm25(x, gaps="top").getField("aqi_category").alias("c"),
        aqi.classify_aqi(aqi.aqi_score(x)).getField("aqi_category").alias("ac"),
        aqi.aqi_score_sql(x).alias("n"),
        aqi.classify_pm25(x, gaps="next").getField("aqi_category").alias("nc"),
    ).first()
    assert (row.a, row.c, row.ac, row.n, row.nc) == (top_aqi, top_cat, aqi_cat, next_aqi, next_cat)


def test_index_never_decreases_with_the_next_rule(spark):
    values = [i / 100 for i in range(0, 50100, 7)]
    got = _eval(spark, values, lambda x: aqi.aqi_score_sql(x))
    assert all(b >= a for a, b in zip(got, got[1:]))


def test_index_band_holes_fall_to_the_top(spark):
    got = _eval(spark, [50.0, 50.5, 51.0, 100.5, -1.0, 501.0, None], lambda x: aqi.classify_aqi(x).getField("health_risk"))
    assert got == ["LOW", "CRITICAL", "LOW", "CRITICAL", "CRITICAL", "CRITICAL", None]


def test_display_bands_have_no_holes(spark):
    got = _eval(spark, [None, float("nan"), 0.0, 50.0, 50.5, 100.0, 150.1, 200.0, 300.0, 300.1, 900.0], aqi.display_band)
    assert got == [0, 0, 1, 1, 2, 2, 4, 4, 5, 6, 6]


def test_three_rounding_rules(spark):
    values = [0.15, 0.25, 2.45, -0.15, -2.45]
    assert _eval(spark, values, rounding.round_exact) == [0.1, 0.2, 2.5, -0.1, -2.5]
    assert _eval(spark, values, rounding.round_scaled) == [0.2, 0.2, 2.4, -0.2, -2.4]
    assert _eval(spark, values, rounding.round_half_up) == [0.2, 0.3, 2.5, -0.2, -2.5]


def test_exact_rounding_matches_python(spark):
    values = [i / 100 for i in range(0, 50001, 3)] + [i / 1000 for i in range(0, 5000, 7)]
    got = _eval(spark, values, rounding.round_exact)
    assert got == [round(v, 1) for v in values]


def test_nan_becomes_null(spark):
    got = _eval(spark, [float("nan"), 1.0, None], aqi.nan_to_null)
    assert got[0] is None and got[1] == 1.0 and got[2] is None
    assert not any(isinstance(v, float) and math.isnan(v) for v in got)


UTC = dt.timezone.utc
PARSE_CASES = [
    ("2025-03-01T10:00:00.123456+00:00", dt.datetime(2025, 3, 1, 10, 0, 0, 123456, UTC)),
    ("2025-03-01T13:00:00+05:00", dt.datetime(2025, 3, 1, 8, 0, 0, tzinfo=UTC)),
    ("2025-03-01 10:00:00", dt.datetime(2025, 3, 1, 10, 0, 0, tzinfo=UTC)),
    ("2025-03-01T10:00:00Z", dt.datetime(2025, 3, 1, 10, 0, 0, tzinfo=UTC)),
    ("2025-03-01T10:00:00.5-01:30", dt.datetime(2025, 3, 1, 11, 30, 0, 500000, UTC)),
    ("2025-02-30T00:00:00Z", None),
    ("2025-13-01T00:00:00", None),
    ("2025-03-01T25:00:00", None),
    ("2025-03-01T10:00:00.1234567Z", None),
    ("2025-03-01  10:00:00", None),
    ("01/03/2025 10:00", None),
    ("N/A", None),
    ("yesterday", None),
    ("", None),
    (None, None),
]


def test_parse_reading_times(spark):
    texts = [t for t, _ in PARSE_CASES]
    got = _eval(spark, texts, parse_timestamps, kind="string")
    want = [w.replace(tzinfo=None) if w else None for _, w in PARSE_CASES]
    got_utc = [g.astimezone(UTC).replace(tzinfo=None) if g else None for g in got]
    assert got_utc == want


def test_utc_date_ignores_session_zone(spark):
    df = spark.createDataFrame([("2025-03-01T23:59:59.999999Z",), ("2025-03-02T00:00:00Z",), ("1969-12-31T23:00:00Z",)], "s string")
    got = [r[0] for r in df.select(utc_date(parse_timestamps(F.col("s")))).collect()]
    assert got == [dt.date(2025, 3, 1), dt.date(2025, 3, 2), dt.date(1969, 12, 31)]
