"""Column expressions for formatting report lines and computing their percentages."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    create_map,
    floor,
    format_number,
    format_string,
    greatest,
    left,
    length,
    lit,
    try_divide,
    when,
)

from probelake.functions.clock import DAY, HOUR, MINUTE

UNKNOWN = "unknown"

# Length of the timestamp prefix that identifies a period, by granularity.
PERIOD_LENGTHS = {"hour": len("YYYY-MM-DD HH"), "day": len("YYYY-MM-DD")}


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is 0.

    Divide before multiplying: the reverse order rounds differently and can change a printed digit.
    """
    return try_divide(part.cast("double"), total.cast("double")) * 100.0


def availability(ok: Column, lost: Column) -> Column:
    """Return replies as a percentage of replies plus losses."""
    return percent(ok, ok + lost)


def period_of(timestamp_str: Column, granularity: Column) -> Column:
    """Truncate a timestamp string to its hour or day without validating it. Return 'unknown' for null."""
    lengths = create_map(
        *[lit(part) for pair in PERIOD_LENGTHS.items() for part in pair]
    )
    return coalesce(left(timestamp_str, lengths[granularity]), lit(UNKNOWN))


def hour_availability(period: Column, lost: Column) -> Column:
    """Return an hour's uptime percentage, assuming one probe per second and clamped at 0; null for other periods."""
    return when(
        length(period) == PERIOD_LENGTHS["hour"],
        percent(greatest(HOUR - lost, lit(0)), lit(HOUR)),
    )


def duration_text(seconds: Column) -> Column:
    """Format seconds as a duration, such as '0:00:06', '1 day, 1:01:01' or '2 days, 0:00:00'."""
    days = floor(seconds / DAY)
    time_of_day = format_string(
        "%d:%02d:%02d",
        floor(seconds % DAY / HOUR),
        floor(seconds % HOUR / MINUTE),
        seconds % MINUTE,
    )
    return concat_ws(", ", when(days > 0, _pluralize(days, "day")), time_of_day)


def format_outage(start: Column, end: Column, lost: Column) -> Column:
    """Format an outage line. An outage with no end timestamp is reported as still down."""
    start = coalesce(start, lit("None"))
    ongoing_text = _text(start, " -> (still down, ", lost, " packets lost)")
    return when(end.isNull(), ongoing_text).otherwise(
        _text(start, " -> ", end, " (", lost, " packets lost)")
    )


def format_period(period: Column, outage_count: Column, lost: Column) -> Column:
    """Format the outage summary for an hour or day. Only hours include an uptime percentage."""
    summary = _text(
        period, ": ", _pluralize(outage_count, "outage"), ", ", lost, " packets lost"
    )
    return concat_ws(", ", summary, _format_uptime(hour_availability(period, lost)))


def format_totals(ok: Column, lost: Column) -> Column:
    """Format the totals line that ends a summary. Each lost packet counts as one second of downtime."""
    uptime_text = _format_uptime(availability(ok, lost))
    return _text(
        "Total: ",
        uptime_text,
        " (",
        ok,
        " ok, ",
        lost,
        " lost), ",
        duration_text(lost),
        " down",
    )


def _format_uptime(uptime_pct: Column) -> Column:
    # format_number rounds the exact binary value half to even; format_string does not.
    return _text(format_number(uptime_pct, 1), "% up")


def _pluralize(count: Column, noun: str) -> Column:
    return _text(count, when(count == 1, f" {noun}").otherwise(f" {noun}s"))


def _text(*parts: Column | str) -> Column:
    return concat(*[lit(part).cast("string") for part in parts])
