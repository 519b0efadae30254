"""Time-based outage metrics: durations, flapping episodes and hourly downtime."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from probelake.functions.clock import HOUR, parse_timestamp_seconds, to_timestamp
from probelake.operators.ordering import Order, last_seen, previous
from probelake.operators.spans import concurrency_timeline, explode_steps, span_edges

_OUTAGE_ORDER = Order(("target",), "start_seq")


def with_times(outages: DataFrame) -> DataFrame:
    """Add ``start`` and ``end`` in epoch seconds, null where the timestamp is missing or invalid."""
    return outages.withColumns(
        {
            "start": parse_timestamp_seconds(col("start_ts")),
            "end": parse_timestamp_seconds(col("end_ts")),
        }
    )


def outage_spans(outages: DataFrame) -> DataFrame:
    """Return outages with a positive duration, excluding those that are open or lack valid timestamps."""
    return with_times(outages).filter(col("end") > col("start"))


def outage_durations(outages: DataFrame) -> DataFrame:
    """Compute each outage's duration and the target's uptime since its previous outage."""
    elapsed = col("end") - col("start")
    return _with_uptime(outages).select(
        "target",
        "start_seq",
        "fails",
        to_timestamp(col("start")).alias("started_at"),
        to_timestamp(col("end")).alias("ended_at"),
        elapsed.alias("elapsed_seconds"),
        "up_seconds",
        coalesce(elapsed > 0, lit(False)).alias("has_span"),
    )


def flapping_episodes(
    outages: DataFrame, max_up_seconds: int = 60, min_outages: int = 3
) -> DataFrame:
    """Sessionize outages into episodes in which each starts at most ``max_up_seconds`` after the previous ends."""
    continues_episode = col("up_seconds").between(0, max_up_seconds).eqNullSafe(True)
    marked = _with_uptime(outages).withColumn(
        "episode", when(~continues_episode, col("start_seq"))
    )
    return (
        _OUTAGE_ORDER.carry(marked, episode=last_seen("episode"))
        .groupBy("target", "episode")
        .agg(
            min_by("start_ts", "start_seq").alias("start_ts"),
            max_by("end_ts", "start_seq").alias("end_ts"),
            F.max("is_open").alias("is_open"),
            count("*").alias("outages"),
            F.sum("fails").alias("total_fails"),
        )
        .filter(col("outages") >= min_outages)
        .withColumnRenamed("episode", "start_seq")
    )


def downtime_by_hour(outages: DataFrame) -> DataFrame:
    """Compute downtime in seconds and the number of active outages per target and clock hour."""
    keys = ["target"]
    down_intervals = concurrency_timeline(
        span_edges(outage_spans(outages), keys), keys
    ).filter(col("depth") > 0)
    hour = col("hour")
    # Count the outages active at the start of the hour, plus those that start later in the hour.
    outage_count = when(col("start") <= hour, col("depth")).otherwise(col("opened"))
    return (
        explode_steps(down_intervals, keys, HOUR, "hour")
        .groupBy("target", to_timestamp(hour).alias("hour_start"))
        .agg(
            F.sum(least("end", hour + HOUR) - greatest("start", hour)).alias(
                "down_seconds"
            ),
            F.sum(outage_count).alias("outages"),
        )
    )


def _with_uptime(outages: DataFrame) -> DataFrame:
    # Wrap the end time in a struct so that a null is not skipped in favour of an earlier value.
    chunked = _OUTAGE_ORDER.split(with_times(outages)).withColumn(
        "earlier", struct("end")
    )
    with_previous = _OUTAGE_ORDER.carry(chunked, earlier=previous("earlier"))
    return with_previous.withColumn(
        "up_seconds", col("start") - col("earlier.end")
    ).drop("earlier")
