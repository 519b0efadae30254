"""Incremental processing of growing logs, without rereading lines that were already processed.

The only state is one cursor per target: its last line and timestamp, and any open loss run.
The cursor is prepended to the new streaks as a synthetic streak so that the batch operators can
be reused. A high-volume target's new lines are therefore never collected in a single task.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    expr,
    format_string,
    lit,
    raise_error,
    stack,
    struct,
    when,
)

from probelake.operators.ordering import Order, running_sum
from probelake.operators.outages import find_outages_in_streaks
from probelake.operators.streaks import order_streaks, is_loss, stamp_at
from probelake.sources.scratch import materialize

CURSOR_SCHEMA = "target string, last_seq bigint, last_ts string, fails bigint, start_seq bigint, start_ts string"

_MIN_SEQ = -(2**63)


class IncrementalResult(NamedTuple):
    """The affected outages (open or closed) and updated cursors for targets with new lines."""

    outages: DataFrame
    cursors: DataFrame


def resume_from_cursors(new_streaks: DataFrame, cursors: DataFrame) -> DataFrame:
    """Flag new streaks from `compact_log` as ``is_new`` and order them after their cursors."""
    cursor_streaks = cursors.fillna(0, ["fails"]).selectExpr(
        "target",
        "coalesce(start_seq, last_seq) AS seq",
        "last_seq",
        "fails AS lines",
        "if(fails > 0, 'fail', 'other') AS status",
        "0 AS ok",
        "fails AS lost",
        "start_ts AS stamp",
        "last_ts AS last_stamp",
        "0 AS step",
        "false AS is_new",
    )
    return order_streaks(
        new_streaks.withColumn("is_new", lit(True)).unionByName(cursor_streaks)
    )


def advance_cursors(
    streaks: DataFrame, min_fails: int, **aggregates: Column
) -> IncrementalResult:
    """Compute outages and updated cursors from the output of `resume_from_cursors`.

    ``aggregates`` are passed to `find_outages_in_streaks`. Fails if a new line is at or before its cursor.
    """
    runs = find_outages_in_streaks(
        streaks, min_fails=1, is_touched=bool_or("is_new"), **aggregates
    )
    is_outage = col("fails") >= min_fails
    positions = _get_latest_positions(streaks)
    # Materialize runs and positions together so that the new lines are scanned only once.
    combined = materialize(
        runs.filter(is_outage | col("is_open")).unionByName(
            positions, allowMissingColumns=True
        )
    )
    open_runs = combined.filter("is_open").select(
        "target", "fails", "start_seq", "start_ts"
    )
    cursors = (
        combined.select(*positions.columns)
        .dropna(subset="last_seq")
        .join(open_runs, "target", "left")
    )
    return IncrementalResult(
        combined.filter(is_outage & col("is_touched")).drop(
            "is_touched", "last_seq", "last_ts"
        ),
        cursors,
    )


def with_alarm(streaks: DataFrame, min_fails: int) -> DataFrame:
    """Add ``alarm``: the ``seq`` and ``stamp`` of the new loss at which a run reaches ``min_fails``."""
    # Streaks without losses do not affect the running sum, so they can all share the first run's ID.
    run_id = coalesce(when(is_loss(), col("previous_reply")), lit(_MIN_SEQ))
    running_totals = Order(("target", "run"), "seq").carry(
        streaks.withColumn("run", run_id), lost_before=running_sum("lost").before_row()
    )
    offset = min_fails - 1 - col("lost_before")
    alarm = struct((col("seq") + offset).alias("seq"), stamp_at(offset).alias("stamp"))
    return running_totals.withColumn(
        "alarm", when(col("is_new") & offset.between(0, col("lost") - 1), alarm)
    )


def alerts(outages: DataFrame, min_fails: int) -> DataFrame:
    """Emit a 'down' alert at each outage's ``alarm`` and an 'up' alert at its recovery, where present."""
    down_cols = ["alarm.seq", lit("down"), "alarm.stamp", lit(min_fails).cast("long")]
    up_cols = ["end_seq", lit("up"), "end_ts", "fails"]
    alert_rows = stack(lit(2), *down_cols, *up_cols).alias(
        "seq", "kind", "alert_ts", "fails"
    )
    return outages.select("target", "start_seq", alert_rows).dropna(subset="seq")


def _get_latest_positions(streaks: DataFrame) -> DataFrame:
    """Return ``last_seq`` and ``last_ts`` for each target with new lines."""
    positions = streaks.groupBy("target").agg(
        expr("min(seq) FILTER (WHERE is_new) AS first_new"),
        expr("max(last_seq) FILTER (WHERE NOT is_new) AS last_old"),
        expr("max(last_seq) AS last_seq"),
        expr("max_by(last_stamp, seq) AS last_ts"),
    )
    error_msg = format_string(
        "line %d of %s arrived after line %d", "first_new", "target", "last_old"
    )
    valid_seq = when(
        col("first_new") <= col("last_old"), raise_error(error_msg)
    ).otherwise(col("last_seq"))
    return positions.dropna(subset="first_new").select(
        "target", valid_seq.alias("last_seq"), "last_ts"
    )
