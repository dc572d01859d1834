"""One-decimal rounding under the three rules the pipeline uses.

* ``round_exact``: the one-decimal number nearest the exact binary value of
  the double, exact ties to even (what Python's ``round(x, 1)`` does).
  ``format_number`` with a ``0.0`` pattern rounds the exact binary value
  half-even, so it matches.
* ``round_scaled``: ``x * 10`` in double, rounded to an integer with ties to
  even, divided by 10 (what pandas' ``Series.round(1)`` does).
* ``round_half_up``: the shortest decimal text of the double rounded half
  away from zero (SQL ``ROUND``); Spark's ``round`` works on that text.

All three are built-in expressions and stay inside generated code.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


# Below this magnitude ``x * 10`` is within 1e-6 of its exact value, so a
# product farther than that from a half is rounded the same way as ``x``.
_ARITHMETIC_LIMIT = 1e9
_TIE_MARGIN = 1e-6


def round_exact(x: Column) -> Column:
    """Round on the exact binary value, ties to even (Python's ``round(x, 1)``).

    ``rint(x * 10) / 10`` gives the same result except when ``x * 10`` lies
    near a half, where the rounding of the product itself can decide; only
    those rows (and huge magnitudes) take the exact ``format_number`` path,
    so nearly every row stays in plain arithmetic.
    """
    scaled = x * F.lit(10.0)
    frac = scaled - F.floor(scaled)
    near_tie = (F.abs(frac - F.lit(0.5)) < F.lit(_TIE_MARGIN)) | (F.abs(x) >= F.lit(_ARITHMETIC_LIMIT))
    exact = F.call_function("format_number", x, F.lit("0.0")).cast("double")
    return F.when(near_tie, exact).otherwise(F.rint(scaled) / F.lit(10.0))


def round_scaled(x: Column) -> Column:
    return F.rint(x * F.lit(10.0)) / F.lit(10.0)


def round_half_up(x: Column) -> Column:
    return F.round(x, 1)
