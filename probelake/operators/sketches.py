"""Approximate aggregations using bounded-size sketches, built per task and merged by Spark."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    sequence,
    when,
    xxhash64,
)

from probelake.functions import lines as parse
from probelake.functions.clock import to_date
from probelake.functions.wording import UNKNOWN
from probelake.operators.latency import sample_streaks
from probelake.operators.streaks import (
    BY_TARGET,
    explode_streaks,
    find_streaks,
    is_loss,
    timed_probes,
)

# 2 ** 15 registers give a standard error of 0.6% and use at most 32 KB per day.
_HLL_BITS = 15


def latency_quantiles(
    log: DataFrame, targets: DataFrame, accuracy: int = 2000
) -> DataFrame:
    """Estimate RTT percentiles per provider and day, with a rank error of at most 1/``accuracy``."""
    streaks = BY_TARGET.attach(
        sample_streaks(log).dropna(subset="time"), targets.select("target", "provider")
    )
    percentiles = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
    estimates = percentile_approx("rtt_ms", list(percentiles.values()), accuracy)
    return (
        explode_streaks(streaks.fillna(UNKNOWN, ["provider"]))
        .groupBy("provider", to_date(col("time")).alias("day"))
        .agg(
            count("*").alias("samples"),
            *[estimates[index].alias(name) for index, name in enumerate(percentiles)]
        )
    )


def daily_loss_summaries(log: DataFrame) -> DataFrame:
    """Compute the ``lost`` packet count and a HyperLogLog ``sketch`` of affected targets per ``day``."""
    # Hash target names first because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("target"), _HLL_BITS)
    losses = timed_probes(find_streaks(log)).filter(is_loss())
    return losses.groupBy(to_date(col("time")).alias("day")).agg(
        F.sum("lost").alias("lost"), sketch.alias("sketch")
    )


def affected_targets(summaries: DataFrame) -> DataFrame:
    """Estimate distinct targets with losses per day and trailing week, using only `daily_loss_summaries`."""
    is_same_day = col("age") == 0
    return (
        summaries.withColumn("age", explode(sequence(lit(0), lit(6))))
        .groupBy(date_add("day", "age").alias("day"))
        .agg(
            F.max(when(is_same_day, col("lost"))).alias("lost"),
            F.max(when(is_same_day, hll_sketch_estimate("sketch"))).alias("targets_1d"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("targets_7d"),
        )
        .dropna(subset="lost")
    )


def frequent_messages(log: DataFrame, min_support: float = 0.01) -> DataFrame:
    """Find the message templates that make up at least ``min_support`` of the lines other than plain replies.

    Templates below half of ``min_support`` are never returned. The sketch tracks enough templates to
    keep its error well within the margin of ``min_support`` / 4 on either side of the cutoff.
    """
    line, k = col("line"), int(2 / min_support)
    templates = log.filter(parse.status(line) != parse.OK).select(
        parse.shape(line, col("target")).alias("shape")
    )
    top_k = call_function("approx_top_k", col("shape"), lit(k), lit(25 * k))
    return (
        templates.agg(top_k.alias("top"), count("*").alias("total_lines"))
        .select(inline("top").alias("shape", "approx_lines"), "total_lines")
        .filter(col("approx_lines") >= 0.75 * min_support * col("total_lines"))
    )
