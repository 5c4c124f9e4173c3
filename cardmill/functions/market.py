"""Money and time expressions for marketplace data."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(12,2)"
OFFSET_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ssXX"
LOCAL_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def cents(col) -> Column:
    """Euro amount as DECIMAL(12,2); the cast rounds half-up; NULL stays NULL."""
    return _c(col).cast(MONEY)


def offset_timestamp(col) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss+HHMM`` to an instant; NULL if it does not parse."""
    return F.try_to_timestamp(_c(col), F.lit(OFFSET_TIMESTAMP))


def local_timestamp(col) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` (no zone) to TIMESTAMP_NTZ; NULL if invalid."""
    c = _c(col)
    return F.when(c.rlike(LOCAL_TIMESTAMP), c.try_cast("timestamp_ntz"))


def utc_date(ts) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_c(ts)) / F.lit(86_400_000_000)).cast("int"))
