"""Detect sustained shifts in a target's baseline round-trip time.

Queueing only adds delay, so the baseline is the minimum smoothed latency over a window. Transient
congestion does not affect the baseline if the window is long enough. A change point is where the
baselines of the leading and trailing windows diverge.

Windows are measured in cumulative monitored seconds in log order, so monitoring gaps and clock
rollbacks have no effect. Windows are short, so a long log is processed in overlapping chunks.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    floor,
    greatest,
    lag,
    least,
    lit,
    percentile_approx,
    sequence,
    shiftright,
    sort_array,
    struct,
    when,
)

from probelake.functions.clock import MINUTE, floor_to, to_timestamp
from probelake.operators.latency import sample_streaks
from probelake.operators.ordering import CHUNK, running_sum
from probelake.operators.streaks import BY_TARGET, explode_streaks
from probelake.sources.scratch import materialize

LASTING = "lasting"
UNDECIDED = "undecided"
TOO_SHORT = "too_short"

_SLOT_SECONDS, _SMOOTHED_SLOTS = 20, 5
_CHUNK_STRETCHES = 100


def detect_latency_change_points(
    log: DataFrame,
    min_duration_minutes: int = 35,
    min_shift_ms: float = 2.0,
    min_shift_ratio: float = 0.15,
) -> DataFrame:
    """Return each target's latency change points, with the baselines before and after and a ``verdict``.

    An increase that reverts within ``min_duration_minutes`` of monitored time is ignored. A shift
    must meet both the absolute and relative thresholds and have a minute of data on each side. It
    is 'lasting' if the higher baseline was observed for at least the minimum duration. It is
    'undecided' if the log starts or ends too soon to rule out congestion. A target with under two
    minutes of data gets a single 'too_short' row with nulls in the remaining columns.
    """
    slots = materialize(_aggregate_by_slot(log))
    min_duration_seconds = min_duration_minutes * MINUTE
    before = col("before_ms")
    after = col("after_ms")
    shift_threshold = greatest(
        lit(min_shift_ms), min_shift_ratio * least(before, after)
    )
    # The baselines differ for a full window. The change point is the one slot adjacent to the lower level.
    step_size = when(after > before, after - col("previous_level")).otherwise(
        before - col("level")
    )
    candidates = (
        _with_baselines(slots, min_duration_seconds)
        .filter(
            (F.abs(after - before) >= shift_threshold)
            & (step_size >= shift_threshold / 2)
        )
        .filter(least("seconds_behind", "seconds_ahead") >= MINUTE)
        .withColumn("shift_ms", after - before)
    )
    # A slot that straddles a change can split it into two candidates, so keep only the local maximum.
    dedup_window = (
        Window.partitionBy("target", CHUNK)
        .orderBy("clock")
        .rangeBetween(-2 * MINUTE, 2 * MINUTE)
    )
    rank_key = struct(step_size.alias("edge"), "clock")
    elevated_seconds = when(after > before, col("seconds_ahead")).otherwise(
        col("seconds_behind")
    )
    change_points = (
        candidates.withColumn(
            "is_greatest", rank_key == F.max(rank_key).over(dedup_window)
        )
        .filter("is_greatest AND is_own")
        .select(
            "target",
            to_timestamp(col("time")).alias("changed_at"),
            before,
            after,
            "shift_ms",
            when(elevated_seconds >= min_duration_seconds, LASTING)
            .otherwise(UNDECIDED)
            .alias("verdict"),
        )
    )
    short_logs = (
        slots.groupBy("target")
        .agg(F.sum("seconds").alias("seconds"))
        .filter(col("seconds") < 2 * MINUTE)
    )
    return change_points.unionByName(
        short_logs.select("target", lit(TOO_SHORT).alias("verdict")),
        allowMissingColumns=True,
    )


def _aggregate_by_slot(log: DataFrame) -> DataFrame:
    """Group adjacent samples into time slots and compute the lower-quartile RTT, which is robust to spikes.

    ``clock`` is the cumulative sum of ``seconds`` over the target's preceding slots.
    """
    samples = explode_streaks(sample_streaks(log).dropna(subset="time"))
    slots = samples.groupBy(
        "target", CHUNK, floor_to(col("time"), _SLOT_SECONDS), shiftright("seq", 8)
    ).agg(
        F.min("seq").alias("seq"),
        F.min("time").alias("time"),
        (F.max("time") - F.min("time") + 1).alias("seconds"),
        percentile_approx("rtt_ms", 0.25, 100).alias("quartile"),
    )
    slot_stats = slots.select("target", CHUNK, "seq", "time", "seconds", "quartile")
    return BY_TARGET.carry(slot_stats, clock=running_sum("seconds").before_row()).drop(
        CHUNK
    )


def _with_baselines(slots: DataFrame, window_seconds: int) -> DataFrame:
    """Add each slot's smoothed ``level`` and the baseline and duration of its trailing and leading windows.

    The leading window includes the current slot. Slots near a chunk boundary are replicated into
    the adjacent chunk, where ``is_own`` is false.
    """
    clock = col("clock")
    chunk_seconds = _CHUNK_STRETCHES * window_seconds

    def get_chunk_id(elapsed_seconds: Column) -> Column:
        return floor(greatest(elapsed_seconds, lit(0)) / chunk_seconds)

    overlap = window_seconds + 5 * MINUTE
    replicated = slots.withColumn(
        CHUNK,
        explode(sequence(get_chunk_id(clock - overlap), get_chunk_id(clock + overlap))),
    )
    chunk_window = Window.partitionBy("target", CHUNK).orderBy("clock")
    trailing = chunk_window.rangeBetween(-window_seconds - _SLOT_SECONDS, -1)
    leading = chunk_window.rangeBetween(0, window_seconds)
    radius = _SMOOTHED_SLOTS // 2
    sorted_quartiles = sort_array(
        collect_list("quartile").over(chunk_window.rowsBetween(-radius, radius))
    )
    smoothed = replicated.withColumn("around", sorted_quartiles).withColumn(
        "level", expr("around[(size(around) - 1) div 2]")
    )
    return smoothed.withColumns(
        {
            "is_own": col(CHUNK) == get_chunk_id(clock),
            "previous_level": lag("level").over(chunk_window),
            "before_ms": F.min("level").over(trailing),
            "after_ms": F.min("level").over(leading),
            "seconds_behind": F.sum("seconds").over(trailing),
            "seconds_ahead": F.sum("seconds").over(leading),
        }
    )
