"""Helpers for timezone-naive timestamps, independent of the session time zone and DST."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallywatch.functions import ColumnOrName, as_column

MICROSECOND = timedelta(microseconds=1)
UNDATED = "undated"

_DATE = r"(?!0000)\d\d\d\d-\d\d-\d\d"
_DATE_PATTERN = rf"\A{_DATE}\z"
_TIME_PATTERN = rf"\A{_DATE}T\d\d:\d\d:\d\d(?:\.\d{{1,6}}+)?+\z"
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND_INTERVAL = "INTERVAL '0.000001' SECOND"


def parse_time(text: ColumnOrName) -> Column:
    """Parse `YYYY-MM-DDTHH:MM:SS[.ffffff]`. Return null for other formats or invalid timestamps."""
    text = as_column(text)
    return F.when(text.rlike(_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def parse_date(text: ColumnOrName) -> Column:
    """Parse `YYYY-MM-DD`. Return null for other formats or invalid dates."""
    text = as_column(text)
    return F.when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def timestamp_literal(text: str) -> Column:
    """Convert an ISO date or timestamp setting to a `timestamp_ntz` literal."""
    return F.lit(text).cast("timestamp_ntz")


def month_label(text: ColumnOrName) -> Column:
    """Return `YYYY-MM` for a timestamp string, or "undated" if it is invalid."""
    month = F.when(parse_time(text).isNotNull(), F.substring_index(text, "-", 2))
    return F.coalesce(month, F.lit(UNDATED))


def to_micros(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return F.call_function(
        "div", as_column(timestamp) - F.expr(_EPOCH), F.expr(_MICROSECOND_INTERVAL)
    )


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed time from `start` to `end` in fractional seconds."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)").cast("double")


def to_utc_ntz(instant: ColumnOrName) -> Column:
    """Convert an instant to a `timestamp_ntz` in UTC."""
    return F.expr(_EPOCH) + F.expr(_MICROSECOND_INTERVAL) * F.unix_micros(instant)
