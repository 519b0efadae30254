"""Streaks: a run-length encoding of a log, used by every job that depends on line order.

A log is a DataFrame of ``(target, seq, line)``. A monitor prints one line per second, and most
lines repeat the previous status. A streak encodes up to 60 lines with consecutive ``seq`` values
and the same status, whose timestamps either increase by one second within a single minute or are
all the same after forward-filling. A line that cannot be merged with a neighbour forms its own
streak, so only the raw text is discarded::

    7  [2025-06-02 10:00:41] 64 bytes from ...    seq 7, lines 2, 'ok', stamp 10:00:41, step 1
    8  [2025-06-02 10:00:42] 64 bytes from ...
    9  [2025-06-02 10:00:43] no answer yet        seq 9, lines 1, 'fail', stamp 10:00:43, step 1
    10 no answer yet                              seq 10, lines 2, 'fail', stamp 10:00:43, step 0
    11 no answer yet

Streaks are built with a plain group-by, so Spark applies partial aggregation during the scan. If
the log is stored roughly in order, about one row in fifteen reaches the shuffle. Any other order
gives the same result, only more slowly.

In addition to the log's key columns, a streak has:

- ``seq``, ``last_seq``, ``lines``: its first and last sequence numbers and its line count;
- ``status``, ``ok``, ``lost``: its status and its counts of reply lines and loss lines;
- ``stamp``, ``last_stamp``: the forward-filled timestamps of its first and last line, null before
  the log's first timestamp;
- ``is_stamped``: whether those timestamps come from the lines themselves;
- ``time``: ``stamp`` in seconds, null unless it is a valid timestamp;
- ``step``: the seconds between consecutive lines' timestamps, 1 or 0;
- ``previous_status``, ``previous_reply``: the status of the preceding probe and the ``seq``
  of the preceding reply, null if there is none.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    get,
    greatest,
    isnotnull,
    lit,
    lpad,
    overlay,
    sequence,
    sort_array,
    struct,
    substring,
    when,
)

from probelake.functions import lines as parse
from probelake.functions.clock import MINUTE, parse_timestamp_seconds
from probelake.operators.ordering import Order, previous

BY_TARGET = Order(("target",), "seq")
BY_FILE = Order(("file_path",), "seq")

MAX_STREAK_LENGTH = MINUTE

# Output schema of `compact_log` with no extra grouping expressions.
COMPACT_SCHEMA = (
    "target string, seq bigint, last_seq bigint, lines bigint, status string, ok bigint, lost bigint,"
    " stamp string, last_stamp string, step int"
)


def is_loss() -> Column:
    """Return whether a row's ``status`` is 'fail'."""
    return expr("status = 'fail'")


def is_reply() -> Column:
    """Return whether a row's ``status`` is 'ok'."""
    return expr("status = 'ok'")


def is_probe() -> Column:
    """Return whether a row's ``status`` is 'fail' or 'ok'."""
    return expr("status != 'other'")


def find_streaks(
    log: DataFrame,
    order: Order = BY_TARGET,
    samples: bool = False,
    **group_exprs: Column,
) -> DataFrame:
    """Encode a log as streaks, partitioned into the chunks of ``order``.

    ``group_exprs`` are extra expressions over the log that are constant within a streak and become
    output columns. With ``samples``, a column of that name lists the round-trip times of a streak of
    latency samples, and is empty for any other streak.
    """
    return order_streaks(compact_log(log, order.keys, samples, **group_exprs), order)


def timed_probes(streaks: DataFrame) -> DataFrame:
    """Filter to probe streaks with a valid forward-filled timestamp. Each falls within one clock minute."""
    return streaks.filter(is_probe() & col("time").isNotNull())


def compact_log(
    log: DataFrame,
    keys: Sequence[str] = BY_TARGET.keys,
    samples: bool = False,
    **group_exprs: Column,
) -> DataFrame:
    """Run-length encode a log as streaks. Use `order_streaks` to forward-fill timestamps and add lag columns."""
    # A streak is a run of set bits in the slots bitmask, starting where the next lower bit is clear.
    # Adding 1 there flips all of its bits plus one more, which gives its length. When step is 1, the
    # slot index is also the seconds field of the timestamp.
    return (
        _group_lines(log, keys, samples, group_exprs)
        .selectExpr("*", f"explode(sequence(0, {MAX_STREAK_LENGTH - 1})) AS slot")
        .filter("bit_get(slots & ~(slots << 1), slot) = 1")
        .selectExpr(
            "*", "bit_count((slots >> slot) ^ ((slots >> slot) + 1)) - 1L AS lines"
        )
        .selectExpr(
            *keys,
            "base + slot AS seq",
            "base + (slot + lines - 1) AS last_seq",
            "lines",
            "status",
            "if(is_success, lines, 0) AS ok",
            "if(is_failure, lines, 0) AS lost",
            "if(step = 0, stamp, overlay(stamp, lpad(slot, 2, '0'), 18)) AS stamp",
            "if(step = 0, stamp, overlay(stamp, lpad(slot + lines - 1, 2, '0'), 18)) AS last_stamp",
            "step",
            *group_exprs,
            *(
                [
                    "slice(samples, bit_count(slots) - bit_count(slots >> slot) + 1, lines) AS samples"
                ]
                if samples
                else []
            ),
        )
    )


def order_streaks(streaks: DataFrame, order: Order = BY_TARGET) -> DataFrame:
    """Chunk the output of `compact_log`, forward-fill timestamps and add the previous status and reply."""
    chunked = order.split(streaks).selectExpr(
        "*",
        "nullif(status, 'other') AS probe",
        "if(status = 'ok', last_seq, NULL) AS reply",
    )
    with_previous = order.carry(
        chunked,
        inherited=previous("last_stamp"),
        previous_status=previous("probe"),
        previous_reply=previous("reply"),
    )
    filled_timestamps = {
        name: coalesce(name, "inherited") for name in ("stamp", "last_stamp")
    }
    time_cols = {
        "is_stamped": isnotnull("stamp"),
        "time": parse_timestamp_seconds(filled_timestamps["stamp"]),
    }
    return with_previous.withColumns({**filled_timestamps, **time_cols}).drop(
        "inherited", "probe", "reply"
    )


def explode_streaks(streaks: DataFrame) -> DataFrame:
    """Explode streaks into one row per line, with its ``offset`` in the streak.

    Where present, ``seq``, ``stamp`` and ``time`` are replaced with per-line values, and
    ``samples`` yields ``rtt_ms``, which is null unless the line is a latency sample.
    """
    offset = col("offset")
    line_cols = {
        name: value
        for name, value in _columns_at_offset(offset).items()
        if name in streaks.columns
    }
    if "samples" in streaks.columns:
        line_cols["rtt_ms"] = get("samples", offset)
    offsets = sequence(lit(0), col("lines").cast("int") - 1)
    return streaks.withColumn("offset", explode(offsets)).withColumns(line_cols)


def filter_after_seq(streaks: DataFrame, seq: Column) -> DataFrame:
    """Trim streaks from `compact_log` to the lines after ``seq``. Keep all lines where ``seq`` is null."""
    skipped = when(seq >= col("seq"), seq - col("seq") + 1).otherwise(0)
    counts = {
        name: greatest(col(name) - skipped, lit(0)) for name in ("lines", "ok", "lost")
    }
    start_cols = {
        name: value
        for name, value in _columns_at_offset(skipped).items()
        if name in streaks.columns
    }
    return streaks.filter(seq.isNull() | (col("last_seq") > seq)).withColumns(
        {**start_cols, **counts}
    )


def stamp_at(offset: Column) -> Column:
    """Return the timestamp string of the line at ``offset`` within a streak."""
    second = substring("stamp", 18, 2).cast("int") + offset
    return when(col("step") == 0, col("stamp")).otherwise(
        overlay("stamp", lpad(second, 2, "0"), 18)
    )


def time_at(offset: Column) -> Column:
    """Return the time, in seconds, of the line at ``offset`` within a streak."""
    return col("time") + col("step") * offset


def last_time() -> Column:
    """Return the time, in seconds, of a streak's last line."""
    return time_at(col("lines") - 1)


def count_lines_before(cutoff: Column) -> Column:
    """Count the lines earlier than ``cutoff`` in a streak with a valid timestamp."""
    return when(last_time() < cutoff, col("lines")).otherwise(
        greatest(cutoff - col("time"), lit(0))
    )


def _columns_at_offset(offset: Column) -> dict[str, Column]:
    return {
        "seq": col("seq") + offset,
        "stamp": stamp_at(offset),
        "time": time_at(offset),
    }


def _group_lines(
    log: DataFrame, keys: Sequence[str], samples: bool, group_exprs: dict[str, Column]
) -> DataFrame:
    """Group lines that can share a streak, setting one bit per line in the ``slots`` bitmask.

    ``ticks`` is true if a line has a seconds value where a timestamp would, and that value is its slot.
    Consecutive lines one second apart then share ``base`` (``seq`` minus the slot) and ``head`` (the
    prefix before the seconds), which is validated once per group instead of once per line. Other lines
    derive their slot from ``seq`` alone. ``stamp`` is the timestamp of slot 0.
    """
    line = col("line")
    has_second = col("ticks")
    prefix = col("head")
    attributes = {
        "is_failure": parse.is_failure(line),
        "is_success": parse.is_success(line),
        **group_exprs,
    }
    status = parse.status_from_flags(col("is_failure"), col("is_success"))
    lines = (
        log.withColumns({**attributes, "second": parse.extract_second(line)})
        .selectExpr("*", "try_subtract(seq, second) IS NOT NULL AS ticks")
        .withColumns(
            {
                "slot": expr("if(ticks, second, int(seq & 31))"),
                "head": when(has_second, parse.extract_minute_prefix(line)).otherwise(
                    parse.stamp(line)
                ),
            }
        )
    )
    group_keys = [*keys, expr("seq - slot AS base"), has_second, prefix, *attributes]
    aggregates = [expr("bit_or(1L << slot) AS slots")]
    if samples:
        lines = lines.withColumn("rtt_ms", parse.latency_sample_ms(line, status))
        is_sample = col("rtt_ms").isNotNull()
        sorted_samples = sort_array(
            collect_list(when(is_sample, struct("slot", "rtt_ms")))
        )
        group_keys.append(is_sample)
        aggregates.append(sorted_samples["rtt_ms"].alias("samples"))
    timestamp = when(has_second, parse.stamp(concat(prefix, lit("00]")))).otherwise(
        prefix
    )
    groups = (
        lines.groupBy(*group_keys)
        .agg(*aggregates)
        .withColumns({"stamp": timestamp, "status": status})
    )
    return groups.selectExpr("*", "int(ticks AND stamp IS NOT NULL) AS step")
