"""UTC calendar parts of timestamps, independent of the session time zone.

``to_date`` and ``date_trunc`` follow ``spark.sql.session.timeZone``; the lake's day and hour
buckets are defined in UTC, so these helpers work on epoch microseconds instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600 * 1_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts) -> Column:
    """The UTC calendar day of a timestamp, as a ``date``."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / MICROS_PER_DAY).cast("int"))


def utc_date_text(ts) -> Column:
    """The UTC calendar day of a timestamp as ``YYYY-MM-DD`` text."""
    return F.date_format(utc_date(ts), "yyyy-MM-dd")


def utc_hour(ts) -> Column:
    """A timestamp truncated to the start of its UTC hour."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


def seconds_between(start, end) -> Column:
    """``end - start`` in seconds as a double, microseconds kept."""
    return (F.unix_micros(_col(end)) - F.unix_micros(_col(start))) / F.lit(1_000_000.0)
