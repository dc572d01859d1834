"""Reading times: parse sent ISO-8601 text and derive UTC calendar dates.

Both work the same whatever ``spark.sql.session.timeZone`` is: text without
an offset is read as UTC, and dates are taken from the instant's microseconds
since the epoch rather than from a session-zone conversion.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted layout: date, 'T' or one space, time with an optional 1-6 digit
# fraction, then optionally 'Z' or an offset +hh:mm / -hh:mm.
ISO_READING_TIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$"

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def parse_timestamps(text: Column) -> Column:
    """Parse reading-time text to a UTC ``TIMESTAMP``; anything else is NULL.

    Each row is parsed on its own. The layout is checked with one regular
    expression; in text that passes it, a zone is present exactly when the
    text ends in ``Z`` or its sixth character from the end is a sign. The
    cast then rejects impossible dates and times (month 13, February 30,
    hour 25) by returning NULL instead of failing.
    """
    has_zone = text.endswith("Z") | F.substring(text, -6, 1).isin("+", "-")
    zoned = F.when(has_zone, text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(ISO_READING_TIME), zoned.try_cast("timestamp"))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant, independent of the session zone."""
    return F.date_from_unix_date(periods_since_epoch(F.unix_micros(ts), MICROS_PER_DAY).cast("int"))


def periods_since_epoch(micros: Column, size: int) -> Column:
    """How many whole periods of ``size`` microseconds lie before an instant, given in microseconds since the epoch."""
    return ((micros - F.pmod(micros, F.lit(size))) / F.lit(size)).cast("long")


def days_before(now: Column, days: int) -> Column:
    """``now`` minus ``days`` whole 24-hour days."""
    return now - F.make_dt_interval(F.lit(days))
