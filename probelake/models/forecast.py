"""Forecast each target's outage count for the latest week from the preceding weeks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, when

from probelake.functions.aggregates import sum_columns
from probelake.functions.clock import WEEK
from probelake.operators.incidents import outage_starts
from probelake.operators.streaks import (
    find_streaks,
    last_time,
    count_lines_before,
    timed_probes,
)
from probelake.sources.scratch import materialize, materialize_with_metric


def forecast_outages(
    log: DataFrame, targets: DataFrame, prior_outages: float = 2.0
) -> DataFrame:
    """Return each target's ``probes``, ``outages`` and ``predicted_outages`` for the last week.

    The outage rate per probe is a hierarchical gamma-Poisson estimate: the fleet rate is the prior
    for each site, and the site rate is the prior for each target. The prior has the weight of
    ``prior_outages`` observed outages, so a long history dominates it while a new target falls
    back to its site's rate.
    """
    counts = materialize(
        _split_at_last_week(log).join(
            targets.select("target", "site"), "target", "left"
        )
    )
    fleet_rate = (
        counts.select(try_divide(F.sum("past_outages"), F.sum("past_probes"))).first()[
            0
        ]
        or 0.0
    )
    history_columns = ["past_outages", "past_probes"]
    forecast = counts.filter(col("probes") > 0).withColumn("rate", lit(fleet_rate))
    for level in ("site", "target"):
        history = counts.groupBy(level).agg(*sum_columns(*history_columns))
        forecast = (
            forecast.drop(*history_columns)
            .join(history, level, "left")
            .withColumn("rate", _posterior_rate(prior_outages))
        )
    return forecast.select(
        "target",
        "probes",
        "outages",
        (col("rate") * col("probes")).alias("predicted_outages"),
    )


def _split_at_last_week(log: DataFrame) -> DataFrame:
    """Count each target's timestamped probes and outage starts, separately for the last week and earlier history."""
    streaks = find_streaks(log)
    probe_events = timed_probes(streaks).selectExpr(
        "target", "'probes' AS kind", "time", "lines", "step"
    )
    outage_events = outage_starts(streaks).selectExpr(
        "target", "'outages' AS kind", "time", "1 AS lines", "0 AS step"
    )
    events, max_time = materialize_with_metric(
        probe_events.unionByName(outage_events), F.max(last_time())
    )
    lines_before_cutoff = count_lines_before(lit(max_time).cast("long") - WEEK + 1)
    aggregations = [
        F.sum(when(col("kind") == kind, line_count).otherwise(0)).alias(prefix + kind)
        for kind in ("probes", "outages")
        for prefix, line_count in (
            ("past_", lines_before_cutoff),
            ("", col("lines") - lines_before_cutoff),
        )
    ]
    return events.groupBy("target").agg(*aggregations)


def _posterior_rate(prior_outages: float) -> Column:
    prior_rate = col("rate")
    rate_ratio = (col("past_outages") + prior_outages) / (
        prior_rate * col("past_probes") + prior_outages
    )
    return prior_rate * coalesce(rate_ratio, lit(1.0))
