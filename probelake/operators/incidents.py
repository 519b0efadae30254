"""Correlate outages across a site, a provider, or multiple logs of the same target."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    struct,
    weekday,
    when,
)

from probelake.functions import clock
from probelake.functions.aggregates import sum_columns
from probelake.functions.files import target_of
from probelake.functions.wording import percent
from probelake.operators.bodies import explode_lines
from probelake.operators.durations import outage_spans
from probelake.operators.inventory import with_inventory_columns
from probelake.operators.ordering import Order
from probelake.operators.outages import find_outages_in_streaks
from probelake.operators.spans import concurrency_timeline, label_overlaps, span_edges
from probelake.operators.streaks import (
    BY_FILE,
    BY_TARGET,
    find_streaks,
    is_loss,
    timed_probes,
)
from probelake.sources.scratch import materialize


def outage_starts(streaks: DataFrame, order: Order = BY_TARGET) -> DataFrame:
    """Return ``start_seq`` and ``time`` for each outage whose first loss has a valid timestamp."""
    time = clock.parse_timestamp_seconds(col("start_ts")).alias("time")
    return (
        find_outages_in_streaks(streaks, order=order)
        .select(*order.keys, "start_seq", time)
        .dropna(subset="time")
    )


def loss_heatmap(log: DataFrame, targets: DataFrame) -> DataFrame:
    """Aggregate losses and outage starts by provider, weekday (Monday is 1) and hour of day."""
    hour = clock.to_timestamp(col("time"))
    return (
        with_inventory_columns(
            _aggregate_activity(log, clock.HOUR), targets, "provider"
        )
        .groupBy(
            "provider",
            (weekday(hour) + 1).alias("weekday"),
            F.hour(hour).alias("hour_of_day"),
        )
        .agg(
            *sum_columns("probes", "lost"),
            percent(F.sum("lost"), F.sum("probes")).alias("loss_pct"),
            F.sum("outages").alias("outage_starts"),
        )
    )


def provider_wide_outages(
    log: DataFrame, targets: DataFrame, min_sites: int = 3
) -> DataFrame:
    """Count affected and monitored sites for each provider and minute in which an outage started."""
    site_outages = (
        _aggregate_activity(log, clock.MINUTE)
        .join(targets.select("target", "site", "provider").dropna(), "target")
        .groupBy("provider", "time", "site")
        .agg(F.sum("outages").alias("outages"))
    )
    sites_hit = col("sites_hit")
    return (
        site_outages.groupBy(
            "provider", clock.to_timestamp(col("time")).alias("minute_start")
        )
        .agg(
            count("*").alias("sites_watched"),
            count_if(col("outages") > 0).alias("sites_hit"),
            F.sum("outages").alias("outages"),
        )
        .filter(sites_hit > 0)
        .withColumn(
            "is_widespread",
            (sites_hit >= min_sites) & (sites_hit * 2 >= col("sites_watched")),
        )
    )


def site_incidents(outages: DataFrame, targets: DataFrame) -> DataFrame:
    """Transitively merge overlapping or adjacent outages at each site into incidents."""
    site_outages = outage_spans(outages).join(
        targets.select("target", "site").dropna(), "target"
    )
    spans = materialize(site_outages.select("site", "target", "start", "end", "fails"))
    labels = label_overlaps(spans, ["site"]).drop("end")
    return (
        spans.join(labels, ["site", "start"])
        .groupBy("site", clock.to_timestamp(col("merged_start")).alias("started_at"))
        .agg(
            clock.to_timestamp(F.max("end")).alias("ended_at"),
            count("*").alias("outages"),
            count_distinct("target").alias("targets"),
            F.sum("fails").alias("total_fails"),
            F.min(struct("start", "target"))["target"].alias("first_target"),
        )
    )


def concurrent_outages(outages: DataFrame, targets: DataFrame) -> DataFrame:
    """Return a timeline of how many targets are down per provider, with one row per change."""
    timelines = concurrency_timeline(
        span_edges(outage_spans(outages), ["target"]), ["target"]
    )
    down_intervals = with_inventory_columns(
        timelines.filter(col("depth") > 0), targets, "provider"
    )
    changes = (
        span_edges(down_intervals, ["provider"])
        .filter(col("change") != 0)
        .drop("opened")
    )
    return concurrency_timeline(changes, ["provider"]).select(
        "provider",
        clock.to_timestamp(col("start")).alias("changed_at"),
        col("depth").alias("targets_down"),
        clock.to_timestamp(col("end")).alias("next_change_at"),
    )


def classify_outage_scope(log_files: DataFrame) -> DataFrame:
    """Classify each outage as 'target', 'local' or 'unwitnessed' using the target's other logs for that minute."""
    target = target_of(col("file_path"))
    minute = clock.floor_to(col("time"), clock.MINUTE).alias("minute")
    streaks = find_streaks(explode_lines(log_files.filter(target.isNotNull())), BY_FILE)
    witness_counts = (
        timed_probes(streaks)
        .groupBy("file_path", minute)
        .agg(F.max(is_loss()).alias("is_down"))
        .groupBy(target.alias("target"), "minute")
        # The outage's own file is always present and down, so subtracting 1 excludes it without a self-join.
        .agg(
            (count("*") - 1).alias("witnesses"),
            (count_if("is_down") - 1).alias("witnesses_down"),
        )
    )
    witnesses = col("witnesses")
    witnesses_down = col("witnesses_down")
    verdict = (
        when(witnesses == 0, "unwitnessed")
        .when(witnesses_down * 2 > witnesses, "target")
        .otherwise("local")
    )
    started_at = clock.to_timestamp(col("time")).alias("started_at")
    return (
        outage_starts(streaks, BY_FILE)
        .select("file_path", "start_seq", target.alias("target"), minute, started_at)
        .join(witness_counts, ["target", "minute"])
        .select(
            "file_path",
            "start_seq",
            "target",
            "started_at",
            witnesses,
            witnesses_down,
            verdict.alias("verdict"),
        )
    )


def _aggregate_activity(log: DataFrame, bucket_seconds: int) -> DataFrame:
    """Count ``probes``, ``lost`` probes and new ``outages`` per target and time bucket starting at ``time``."""
    streaks = find_streaks(log)
    probes = timed_probes(streaks).selectExpr(
        "target", "time", "lines AS probes", "lost", "0 AS outages"
    )
    starts = outage_starts(streaks).selectExpr(
        "target", "time", "0 AS probes", "0 AS lost", "1 AS outages"
    )
    bucket_start = clock.floor_to(col("time"), bucket_seconds).alias("time")
    return (
        probes.unionByName(starts)
        .groupBy("target", bucket_start)
        .agg(*sum_columns("probes", "lost", "outages"))
    )
