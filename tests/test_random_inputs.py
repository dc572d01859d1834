"""Random inputs: the time parser and AQI scoring against plain Python statements of the rules."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
import pytest
from pyspark.sql import functions as F

from aqspark.dimensions import DEFAULT_BANDS
from aqspark.functions.aqi import aqi_score, classify_pm25
from aqspark.functions.time import parse_timestamps

UTC = dt.timezone.utc
LAYOUT = re.compile(r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$")


def python_parse(text):
    """The accepted layout, parsed with the standard library; anything else is None."""
    if text is None:
        return None
    m = LAYOUT.match(text)
    if not m:
        return None
    date, time, frac, zone = m.groups()
    try:
        base = dt.datetime.fromisoformat(f"{date}T{time}")
    except ValueError:
        return None
    micros = int((frac or ".0")[1:].ljust(6, "0"))
    offset = dt.timedelta(0)
    if zone and zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        hh, mm = int(zone[1:3]), int(zone[4:6])
        if hh > 18 or mm > 59:
            return None
        offset = sign * dt.timedelta(hours=hh, minutes=mm)
    return (base.replace(microsecond=micros) - offset).replace(tzinfo=None)


texts = st.one_of(
    st.builds(
        lambda y, mo, d, h, mi, s, frac, sep, zone: f"{y:04d}-{mo:02d}-{d:02d}{sep}{h:02d}:{mi:02d}:{s:02d}{frac}{zone}",
        st.integers(1970, 2099), st.integers(0, 13), st.integers(0, 32), st.integers(0, 25), st.integers(0, 60),
        st.integers(0, 60), st.sampled_from(["", ".1", ".123456", ".1234567", "."]), st.sampled_from(["T", " ", "  ", "t"]),
        st.sampled_from(["", "Z", "+05:00", "-01:30", "+14:00", "+05", "z"]),
    ),
    st.sampled_from(["", "N/A", "yesterday", "01/03/2025 10:00", None]),
)


@settings(max_examples=30, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(texts, min_size=1, max_size=40))
def test_parser_matches_the_layout_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(parse_timestamps(F.col("s"))).collect()]
    got = [g.astimezone(UTC).replace(tzinfo=None) if g else None for g in got]
    assert got == [python_parse(v) for v in values]


def python_score(pm25):
    """Closed bands after clamping at 0, holes and overflow to the top band, exact-binary rounding."""
    if pm25 is None:
        return None
    c = max(0.0, pm25)
    band = next((b for b in DEFAULT_BANDS if b.c_lo <= c <= b.c_hi), DEFAULT_BANDS[-1])
    c = min(c, band.c_hi)
    return round((band.i_hi - band.i_lo) / (band.c_hi - band.c_lo) * (c - band.c_lo) + band.i_lo, 1)


def python_category(pm25):
    if pm25 is None:
        return None
    c = max(0.0, pm25)
    return next((b for b in DEFAULT_BANDS if b.c_lo <= c <= b.c_hi), DEFAULT_BANDS[-1]).category


values = st.one_of(
    st.none(),
    st.floats(-50, 700, allow_nan=False),
    st.integers(-500, 7000).map(lambda i: i / 10),
    st.integers(-500, 70000).map(lambda i: i / 100),
)


@settings(max_examples=30, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(values, min_size=1, max_size=60))
def test_scoring_matches_the_band_rule(spark, pm):
    df = spark.createDataFrame([(v,) for v in pm], "x double")
    rows = df.select(aqi_score(F.col("x")), classify_pm25(F.col("x")).getField("aqi_category")).collect()
    assert [r[0] for r in rows] == [python_score(v) for v in pm]
    assert [r[1] for r in rows] == [python_category(v) for v in pm]


def test_lookups_of_two_thousand_cities(spark):
    """Cities and readings are made up; the last two cities lie equally far from the last reading."""
    from aqspark.dimensions import load_centroids
    from aqspark.operators.joins import city_centroid_join, nearest_city
    from pyspark.sql import functions as F

    cities = [(f"c{i}", i, float(i % 50), float(i // 50)) for i in range(1998)] + [("east", 5001, 200.0, 1.0), ("west", 5000, 200.0, -1.0)]
    centroids = spark.createDataFrame(cities, "city string, ordinal long, latitude double, longitude double")
    rows = spark.createDataFrame([("c7", 7.2, 0.1), ("c1997", 46.9, 39.2), ("nowhere", 300.0, 0.0), (None, None, 1.0)], "city string, lat double, lon double")
    near = rows.select("city", nearest_city(F.col("lat"), F.col("lon"), load_centroids(centroids)).alias("near")).collect()
    assert {r.city: r.near for r in near} == {"c7": "c7", "c1997": "c1997", "nowhere": "west", None: None}
    joined = city_centroid_join(rows, centroids).collect()
    assert {r.city: r.latitude for r in joined} == {"c7": 7.0, "c1997": 47.0, "nowhere": None, None: None}
    twice = centroids.union(centroids.limit(1))
    with pytest.raises(Exception, match="more than once"):
        city_centroid_join(rows, twice).collect()
