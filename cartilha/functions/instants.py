"""UTC timestamp arithmetic, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400


def utc_date(timestamp_col: str) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp_col) / SECONDS_PER_DAY).cast("int")
    )


def seconds_between(start: str, end: str) -> Column:
    """Return fractional seconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_SECOND
