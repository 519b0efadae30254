"""Helpers for timezone-naive timestamps.

Monitors write wall-clock time without a time zone. Jobs work in whole seconds since
1970-01-01 00:00:00 on that clock, so results do not depend on the session time zone or its
DST gaps, as they would with ``date_trunc`` or ``date_format``.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    expr,
    floor,
    lit,
    pmod,
    unix_timestamp,
    when,
)

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY
YEAR = 365 * DAY

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def parse_timestamp_seconds(timestamp_str: Column) -> Column:
    """Parse a timestamp string to epoch seconds, or null unless it is a valid date and time in ASCII digits."""
    return when(
        ~timestamp_str.startswith("0000"),
        unix_timestamp(timestamp_str.try_cast("timestamp_ntz")),
    )


def to_decimal_seconds(timestamp: Column) -> Column:
    """Convert a TIMESTAMP_NTZ to decimal epoch seconds, preserving fractional seconds."""
    return (timestamp - expr(_EPOCH)).cast("decimal(18,6)")


def to_epoch_seconds(timestamp: Column) -> Column:
    """Convert a TIMESTAMP_NTZ to whole epoch seconds, rounding down."""
    return floor(to_decimal_seconds(timestamp)).cast("long")


def floor_to(seconds: Column, interval: int | Column) -> Column:
    """Round epoch seconds down to the start of the enclosing minute, hour, day or other interval."""
    return seconds - pmod(seconds, lit(interval))


def to_timestamp(seconds: Column) -> Column:
    """Convert epoch seconds to a TIMESTAMP_NTZ."""
    return expr(_EPOCH) + seconds * expr("INTERVAL 1 SECOND")


def to_date(seconds: Column) -> Column:
    """Convert epoch seconds to a date."""
    return date_from_unix_date(floor(seconds / DAY).cast("int"))


def format_timestamp(seconds: Column) -> Column:
    """Format epoch seconds as 'YYYY-MM-DD HH:MM:SS'."""
    return to_timestamp(seconds).cast("string")
