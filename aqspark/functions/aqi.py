"""AQI scoring and labelling as native column expressions.

The band table is compiled into ``CASE WHEN`` chains once per job, so scoring
a reading costs a handful of comparisons inside generated code, with no join
and no Python worker.

Two band-matching rules exist and both are offered through ``gaps``:

* ``"top"``: bands are closed intervals ``[c_lo, c_hi]`` after clamping the
  value at 0; a value in a hole between bands (12.05, 35.45, ...) or above
  the last band falls to the top band. This is the pipeline's scoring rule.
* ``"next"``: a band is chosen by its upper bound alone, so band *k* covers
  ``(c_hi[k-1], c_hi[k]]``; band 1 takes everything up to its ``c_hi``
  (negatives included) and the top band everything above. This is the SQL
  variant's rule.

The index formula is evaluated in double precision in the order
``(i_hi - i_lo) / (c_hi - c_lo) * (c - c_lo) + i_lo``; the first factor is a
per-band constant computed the same way.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from aqspark.dimensions import DEFAULT_BANDS, Band
from aqspark.functions.rounding import round_exact, round_half_up


def nan_to_null(x: Column) -> Column:
    """NaN becomes NULL; everything else passes through."""
    return F.nanvl(x, F.lit(None).cast("double"))


def _slope(b: Band) -> float:
    return (b.i_hi - b.i_lo) / (b.c_hi - b.c_lo)


def _formula(b: Band, c: Column) -> Column:
    return F.lit(_slope(b)) * (c - F.lit(b.c_lo)) + F.lit(b.i_lo)


def _pm25_conditions(pm25: Column, bands: Sequence[Band], gaps: str) -> list[Column]:
    """One condition per band (in band order) for the top-band or next-band rule."""
    if gaps == "top":
        c = F.greatest(F.lit(0.0), pm25)
        return [(c >= F.lit(b.c_lo)) & (c <= F.lit(b.c_hi)) for b in bands]
    if gaps == "next":
        return [pm25 <= F.lit(b.c_hi) for b in bands[:-1]]
    raise ValueError(f"gaps must be 'top' or 'next', not {gaps!r}")


def _aqi_conditions(aqi: Column, bands: Sequence[Band]) -> list[Column]:
    return [(aqi >= F.lit(b.i_lo)) & (aqi <= F.lit(b.i_hi)) for b in bands]


# Type of the label triple returned by the classifiers.
LABELS_TYPE = "struct<aqi_category:string,severity:string,health_risk:string>"


def _choose(value: Column, conditions: list[Column], bands: Sequence[Band], pick, null_type: str) -> Column:
    """``CASE WHEN cond_1 THEN pick(band_1) ... ELSE pick(top band)``, NULL for a NULL value.

    One chain, each branch a constant, so the conditions are evaluated once
    per row and the generated code stays small.
    """
    expr = F.when(value.isNull(), F.lit(None).cast(null_type))
    for cond, b in zip(conditions, bands):
        expr = expr.when(cond, pick(b))
    return expr.otherwise(pick(bands[-1]))


def _labels(b: Band) -> Column:
    return F.struct(
        F.lit(b.category).alias("aqi_category"),
        F.lit(b.severity).alias("severity"),
        F.lit(b.health_risk).alias("health_risk"),
    )


def _number(b: Band) -> Column:
    return F.lit(b.band_no)


def pm25_band_no(pm25: Column, bands: Sequence[Band] = DEFAULT_BANDS, gaps: str = "top") -> Column:
    """Band number of a concentration; NULL for NULL (NaN must already be NULL)."""
    return _choose(pm25, _pm25_conditions(pm25, bands, gaps), bands, _number, "long")


def aqi_score(pm25: Column, bands: Sequence[Band] = DEFAULT_BANDS) -> Column:
    """Index of a PM2.5 concentration, rounded on the exact binary value.

    Negative concentrations score as 0, values in a band hole are scored on
    the top band's line, values above the top band are capped at its upper
    bound (500.4 gives 500). NULL gives NULL.
    """
    c = F.greatest(F.lit(0.0), pm25)
    top = bands[-1]
    expr = F.when(pm25.isNull(), F.lit(None).cast("double"))
    for b in bands:
        expr = expr.when((c >= F.lit(b.c_lo)) & (c <= F.lit(b.c_hi)), _formula(b, c))
    expr = expr.otherwise(_formula(top, F.least(c, F.lit(top.c_hi))))
    return round_exact(expr)


def aqi_line(pm25: Column, bands: Sequence[Band] = DEFAULT_BANDS) -> Column:
    """Unrounded index of a concentration, its band chosen by upper bound alone, with no lower clamp.

    Above the top band the concentration is replaced by the top ``c_hi``.
    """
    top = bands[-1]
    expr = F.when(pm25.isNull(), F.lit(None).cast("double"))
    for b in bands[:-1]:
        expr = expr.when(pm25 <= F.lit(b.c_hi), _formula(b, pm25))
    return expr.otherwise(_formula(top, F.least(pm25, F.lit(top.c_hi))))


def aqi_score_sql(pm25: Column, bands: Sequence[Band] = DEFAULT_BANDS) -> Column:
    """The SQL variant: ``aqi_line``, rounded half up."""
    return round_half_up(aqi_line(pm25, bands))


def classify_pm25(pm25: Column, bands: Sequence[Band] = DEFAULT_BANDS, gaps: str = "top") -> Column:
    """``struct(aqi_category, severity, health_risk)`` of a concentration."""
    return _choose(pm25, _pm25_conditions(pm25, bands, gaps), bands, _labels, LABELS_TYPE)


def aqi_band_no(aqi: Column, bands: Sequence[Band] = DEFAULT_BANDS) -> Column:
    """Band of an index value: closed ``[i_lo, i_hi]``, anything unmatched to the top band."""
    return _choose(aqi, _aqi_conditions(aqi, bands), bands, _number, "long")


def classify_aqi(aqi: Column, bands: Sequence[Band] = DEFAULT_BANDS) -> Column:
    """``struct(aqi_category, severity, health_risk)`` of an index value.

    Index bands leave holes too (50.5, 100.5, negatives); those fall to the
    top band, as the pipeline does.
    """
    return _choose(aqi, _aqi_conditions(aqi, bands), bands, _labels, LABELS_TYPE)


# Upper index bounds of the dashboard's six display bands (gap-free).
DISPLAY_BAND_UPPER = (50.0, 100.0, 150.0, 200.0, 300.0)


def display_band(aqi: Column) -> Column:
    """Display bucket 1-6 of an index value; NULL or NaN gives 0."""
    expr = F.when(aqi.isNull() | F.isnan(aqi), F.lit(0))
    for i, upper in enumerate(DISPLAY_BAND_UPPER, start=1):
        expr = expr.when(aqi <= F.lit(upper), F.lit(i))
    return expr.otherwise(F.lit(6))
