"""Outage detection: find runs of lost packets with no reply between them.

Only a reply ends a run. Non-probe lines, monitor restarts and gaps in time or in ``seq`` do
not. Timestamps are never used for ordering.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    least,
    lit,
    max_by,
    struct,
    when,
)

from probelake.functions import wording
from probelake.functions import lines as parse
from probelake.operators.ordering import Order, previous, running_sum
from probelake.operators.streaks import (
    BY_TARGET,
    compact_log,
    explode_streaks,
    find_streaks,
    is_loss,
    is_probe,
    is_reply,
)
from probelake.operators.stretches import find_segments, total

MIN_FAILS = 3
THRESHOLDS = (1, 2, 3, 5, 10, 30, 60)

OUTAGE_SCHEMA = "target string, start_seq bigint, start_ts string, end_seq bigint, end_ts string, fails bigint, is_open boolean"


def validate_min_fails(min_fails: int) -> int:
    """Validate that ``min_fails`` is at least 1, so that a healthy log has no outages."""
    if min_fails < 1:
        raise ValueError(f"min_fails must be at least 1, not {min_fails}")
    return min_fails


def validate_granularity(granularity: str) -> str:
    """Validate that ``granularity`` is 'hour' or 'day'."""
    if granularity not in wording.PERIOD_LENGTHS:
        raise ValueError(f"unknown granularity {granularity!r}: choose 'hour' or 'day'")
    return granularity


def find_outages_in_streaks(
    streaks: DataFrame,
    min_fails: int = MIN_FAILS,
    order: Order = BY_TARGET,
    **aggregates: Column,
) -> DataFrame:
    """Find outages in precomputed streaks. See `find_outages`.

    A run's losses and the reply that ends it share the same ``previous_reply``, which serves as the
    grouping key. ``aggregates`` are computed over each group and added as columns.
    """
    return (
        streaks.filter(
            "status = 'fail' OR (status = 'ok' AND previous_status = 'fail')"
        )
        .groupBy(*order.keys, "previous_reply")
        .agg(
            expr("min(seq) AS start_seq"),
            expr("min_by(stamp, seq) AS start_ts"),
            expr("max(seq) FILTER (WHERE status = 'ok') AS end_seq"),
            expr("max(stamp) FILTER (WHERE status = 'ok') AS end_ts"),
            expr("sum(lost) AS fails"),
            expr("every(status = 'fail') AS is_open"),
            *[aggregate.alias(name) for name, aggregate in aggregates.items()],
        )
        .filter(col("fails") >= validate_min_fails(min_fails))
        .drop("previous_reply")
    )


def find_outages(
    log: DataFrame, min_fails: int = MIN_FAILS, order: Order = BY_TARGET
) -> DataFrame:
    """Return one row per run of at least ``min_fails`` losses, with its first loss and its recovery."""
    return find_outages_in_streaks(find_streaks(log, order), min_fails, order)


def loss_runs(log: DataFrame, min_fails: int = MIN_FAILS) -> DataFrame:
    """Return all loss runs, flagging those with at least ``min_fails`` losses as ``is_outage``."""
    return find_outages(log, min_fails=1).withColumn(
        "is_outage", col("fails") >= validate_min_fails(min_fails)
    )


def open_outages(log: DataFrame, min_fails: int = MIN_FAILS) -> DataFrame:
    """Return the outages still open at the end of their log, with the log's last timestamp."""
    streaks = find_streaks(log)
    last_timestamps = streaks.groupBy("target").agg(
        max_by("last_stamp", "seq").alias("last_ts")
    )
    ongoing = find_outages_in_streaks(streaks, min_fails).filter("is_open")
    return ongoing.join(last_timestamps, "target").select(
        "target", "start_seq", "start_ts", "last_ts", "fails"
    )


def probe_segments(log: DataFrame) -> DataFrame:
    """Return alternating loss and reply segments, with their ``status`` and ``probes`` count."""
    segments = find_segments(
        find_streaks(log).filter(is_probe()),
        BY_TARGET,
        col("status"),
        probes=total("lines"),
    )
    return segments.withColumnRenamed("value", "status")


def status_segments(log: DataFrame) -> DataFrame:
    """Build an up/down timeline from which outages can be derived at any threshold."""
    return probe_segments(log).selectExpr(
        "target",
        "first_seq",
        "last_seq",
        "status",
        "probes",
        "first_ts AS from_ts",
        "next_ts AS to_ts",
        "next_seq IS NULL AS is_current",
    )


def failure_runs(log: DataFrame) -> DataFrame:
    """Tag each line with a run ID (the number of preceding replies) and the run's cumulative losses."""
    replies = when(is_reply(), col("lines")).alias("replies")
    running_totals = BY_TARGET.carry(
        BY_TARGET.split(
            compact_log(log).select("target", "seq", "lines", "status", "lost", replies)
        ),
        replies_before=running_sum("replies").before_row(),
        lost_before=running_sum("lost").before_row(),
    )
    with_baseline = running_totals.withColumn(
        "settled", when(is_reply(), col("lost_before"))
    )
    offset = col("offset")
    prior_fails = col("lost_before") - coalesce("settled", lit(0))
    fails_so_far = (
        when(is_loss(), prior_fails + offset + 1)
        .when(is_reply() & (offset > 0), 0)
        .otherwise(prior_fails)
    )
    return explode_streaks(
        BY_TARGET.carry(with_baseline, settled=previous("settled"))
    ).select(
        "target",
        "seq",
        "status",
        (col("replies_before") + when(is_reply(), offset).otherwise(0)).alias("run_id"),
        fails_so_far.alias("fails_so_far"),
    )


def with_period(
    outages: DataFrame, granularity: str, output_col: str = "period"
) -> DataFrame:
    """Label outages with the hour or day in which they began, or 'unknown'."""
    return outages.withColumn(
        output_col,
        wording.period_of(col("start_ts"), lit(validate_granularity(granularity))),
    )


def summarize_periods(outages: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count outages and their losses per key and ``period``, with ``first_seq`` as the sort key."""
    return outages.groupBy(*keys, "period").agg(
        F.min("start_seq").alias("first_seq"),
        count("*").alias("outages"),
        F.sum("fails").alias("total_fails"),
    )


def roll_up(outages: DataFrame, granularity: str) -> DataFrame:
    """Aggregate outages and losses by target and start hour or day. Outages are not split across periods."""
    return summarize_periods(with_period(outages, granularity), ["target"])


def hourly_rollup(outages: DataFrame) -> DataFrame:
    """Apply `roll_up` by hour and add the availability percentage, assuming one probe per second."""
    availability = wording.hour_availability(col("period"), col("total_fails"))
    return roll_up(outages, "hour").withColumn("availability_pct", availability)


def threshold_sweep(
    log: DataFrame, thresholds: Sequence[int] = THRESHOLDS
) -> DataFrame:
    """Compute the outage count and the percentage of losses covered, per target and threshold."""
    run_sizes = (
        find_outages(log, min_fails=1)
        .groupBy("target", "fails")
        .agg(count("*").alias("runs"))
    )
    all_targets = (
        log.select("target").distinct().withColumns({"fails": lit(0), "runs": lit(0)})
    )
    outages = when(col("fails") >= col("min_fails"), col("runs")).otherwise(0)
    total_fails = F.sum(outages * col("fails"))
    return (
        run_sizes.unionByName(all_targets)
        .withColumn(
            "min_fails",
            explode(lit([validate_min_fails(threshold) for threshold in thresholds])),
        )
        .groupBy("target", "min_fails")
        .agg(
            F.sum(outages).alias("outages"),
            total_fails.alias("total_fails"),
            wording.percent(total_fails, F.sum(col("runs") * col("fails"))).alias(
                "covered_pct"
            ),
        )
    )


def outage_reasons(log: DataFrame, min_fails: int = MIN_FAILS) -> DataFrame:
    """Count each outage's losses by reason. ``main_reason`` is the most frequent; ties go to the earliest."""
    aggregates, candidates = {}, []
    for reason in parse.LOSS_PHRASES:
        matches = col("reason") == reason
        aggregates[reason] = F.sum(when(matches, col("lines")).otherwise(0))
        sort_keys = [
            (-aggregates[reason]).alias("rarity"),
            F.min(when(matches, col("seq"))).alias("first"),
        ]
        candidates.append(struct(*sort_keys, lit(reason).alias("reason")))
    streaks = find_streaks(log, reason=parse.loss_reason(col("line")))
    outages = find_outages_in_streaks(
        streaks, min_fails, **aggregates, main_reason=least(*candidates)["reason"]
    )
    return outages.select("target", "start_seq", "fails", *aggregates, "main_reason")
