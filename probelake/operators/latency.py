"""Round-trip time (RTT) metrics. A sample is a reply that has an RTT and is neither a loss nor a duplicate.

Exact percentiles are computed by merging counts of distinct RTTs. ping prints about three
significant digits, so there are only a few thousand distinct values regardless of the sample count.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_size,
    avg,
    coalesce,
    col,
    count,
    element_at,
    explode,
    get,
    greatest,
    lit,
    regr_slope,
    sequence,
    size,
    try_divide,
    when,
)

from probelake.functions import clock
from probelake.functions import lines as parse
from probelake.functions.aggregates import nearest_rank_percentiles
from probelake.operators.ordering import Order, previous, running_sum
from probelake.operators.outages import find_outages_in_streaks
from probelake.operators.streaks import (
    BY_TARGET,
    MAX_STREAK_LENGTH,
    explode_streaks,
    find_streaks,
)
from probelake.operators.stretches import Measure, find_segments, total


def sample_streaks(log: DataFrame, **attributes: Column) -> DataFrame:
    """Return the streaks that consist of latency samples."""
    return find_streaks(log, samples=True, **attributes).filter(size("samples") > 0)


def total_ms(samples_col: str = "samples") -> Column:
    """Sum an array column of round-trip times."""
    return aggregate(samples_col, lit(0.0), lambda acc, rtt: acc + rtt)


def latency_hourly(log: DataFrame) -> DataFrame:
    """Compute exact RTT percentiles and jitter per target and hour.

    Jitter is the mean absolute difference between consecutive samples.
    """
    hour = clock.to_timestamp(clock.floor_to(col("time"), clock.HOUR))
    timed = sample_streaks(log).dropna(subset="time")
    streaks = Order(("target", "hour_start"), "seq").carry(
        timed.withColumns({"hour_start": hour, "last_ms": element_at("samples", -1)}),
        before_ms=previous("last_ms"),
    )
    prev_rtt = coalesce(get("samples", col("offset") - 1), "before_ms")
    percentiles = nearest_rank_percentiles("rtt_ms", 0.5, 0.95)
    return (
        explode_streaks(streaks)
        .withColumn("step_ms", F.abs(col("rtt_ms") - prev_rtt))
        .groupBy("target", "hour_start")
        .agg(
            count("*").alias("samples"),
            F.min("rtt_ms").alias("min_ms"),
            avg("rtt_ms").alias("mean_ms"),
            percentiles[0].alias("p50_ms"),
            percentiles[1].alias("p95_ms"),
            F.max("rtt_ms").alias("max_ms"),
            avg("step_ms").alias("jitter_ms"),
        )
    )


def slow_periods(
    log: DataFrame, factor: float = 2.0, min_samples: int = 3
) -> DataFrame:
    """Find segments of consecutive samples whose RTT exceeds ``factor`` times the target's median."""
    streaks = sample_streaks(log)
    medians = (
        explode_streaks(streaks)
        .groupBy("target")
        .agg(nearest_rank_percentiles("rtt_ms", 0.5)[0].alias("median_ms"))
    )
    threshold = factor * col("median_ms")
    # If a streak has no slow samples, exploding just one is enough to end a slow segment.
    explode_count = when(array_max("samples") > threshold, col("lines")).otherwise(1)
    samples = explode_streaks(
        BY_TARGET.attach(streaks, medians).withColumn("lines", explode_count)
    )
    segments = find_segments(
        samples.withColumn("last_seq", col("seq")),
        BY_TARGET,
        col("rtt_ms") > threshold,
        samples=Measure(F.sum, lit(1)),
        peak_ms=Measure(F.max, col("rtt_ms")),
        median_ms=Measure(F.max, col("median_ms")),
    )
    slow_segments = segments.filter(col("value") & (col("samples") >= min_samples))
    return slow_segments.select(
        "target", "first_seq", "last_seq", "first_ts", "samples", "peak_ms", "median_ms"
    )


def route_history(log: DataFrame) -> DataFrame:
    """Find segments of consecutive samples with the same TTL. A TTL change indicates a route change."""
    streaks = sample_streaks(log, ttl=parse.ttl(col("line"))).dropna(subset="ttl")
    measures = {"samples": total("lines"), "total_ms": Measure(F.sum, total_ms())}
    return find_segments(streaks, BY_TARGET, col("ttl"), **measures).selectExpr(
        "target",
        "first_seq",
        "value AS ttl",
        "previous_value AS previous_ttl",
        "first_ts AS valid_from",
        "next_ts AS valid_to",
        "next_seq IS NULL AS is_current",
        "samples",
        "total_ms / samples AS mean_ms",
    )


def latency_around_outages(log: DataFrame, window_size: int = 30) -> DataFrame:
    """Compute the mean RTT of the ``window_size`` samples before each outage and from its recovery onward.

    Samples are indexed per target. An outage contains no samples, so both windows are ranges on
    either side of one pivot index. Outages are matched to the streaks covering those ranges by a
    range join bucketed on blocks of indexes.
    """
    index, pivot = col("number"), col("middle")
    with_sizes = find_streaks(log, samples=True).withColumn("size", size("samples"))
    streaks = BY_TARGET.carry(with_sizes, number=running_sum("size").before_row())
    outages = find_outages_in_streaks(streaks, middle=F.min(index))
    block = clock.floor_to(index, MAX_STREAK_LENGTH).alias("block")
    first_block = clock.floor_to(
        pivot - window_size - MAX_STREAK_LENGTH + 1, MAX_STREAK_LENGTH
    )
    sample_windows = {
        "before": _slice_samples(pivot - window_size, pivot),
        "after": _slice_samples(pivot, pivot + window_size),
    }
    agg_exprs = []
    for side in sample_windows:
        sample_count = coalesce(F.sum(array_size(side)), lit(0))
        mean = try_divide(F.sum(total_ms(side)), sample_count)
        agg_exprs += [
            sample_count.alias(f"samples_{side}"),
            mean.alias(f"mean_{side}_ms"),
        ]
    return (
        outages.withColumn(
            "block",
            explode(
                sequence(first_block, pivot + window_size - 1, lit(MAX_STREAK_LENGTH))
            ),
        )
        .join(
            streaks.filter(col("size") > 0).select("target", block, index, "samples"),
            ["target", "block"],
            "left",
        )
        .withColumns(sample_windows)
        .groupBy("target", "start_seq", "end_seq", "fails")
        .agg(*agg_exprs)
    )


def latency_trend(log: DataFrame) -> DataFrame:
    """Compute the least-squares slope of each target's round-trip times, in milliseconds per day."""
    rtt, time = col("rtt_ms"), col("time")
    streaks = sample_streaks(log).dropna(subset="time")
    # Use relative times for numerical stability: a short log's epoch seconds differ only in their last digits.
    origins = streaks.groupBy("target").agg(F.min(time).alias("origin"))
    slope = regr_slope(rtt, time - col("origin")) * clock.DAY
    return (
        explode_streaks(BY_TARGET.attach(streaks, origins))
        .groupBy("target")
        .agg(
            count("*").alias("samples"),
            avg(rtt).alias("mean_ms"),
            clock.to_timestamp(F.min(time)).alias("first_at"),
            clock.to_timestamp(F.max(time)).alias("last_at"),
            when(F.min(time) < F.max(time), slope).alias("slope_ms_per_day"),
        )
    )


def _slice_samples(start: Column, end: Column) -> Column:
    """Slice a streak's samples to the index range ``[start, end)``, where its first sample has index ``number``."""
    start_offset, end_offset = (
        greatest(bound - col("number"), lit(0)) for bound in (start, end)
    )
    return F.slice("samples", start_offset + 1, end_offset - start_offset)
