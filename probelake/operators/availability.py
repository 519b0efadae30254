"""Availability metrics: overall, per calendar period and against SLA tiers.

Every reply and loss line is counted, whether or not it is part of an outage. Window functions run
over each target's daily aggregates, so their size is bounded by the number of days, not log volume.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    desc,
    explode,
    grouping,
    least,
    lit,
    row_number,
    sequence,
    unix_date,
    when,
    year,
)

from probelake.functions import clock
from probelake.functions.aggregates import packet_counts, sum_columns
from probelake.functions.frames import up_to
from probelake.functions.wording import availability, percent
from probelake.operators.inventory import with_inventory_columns
from probelake.operators.logs import with_flags
from probelake.operators.ordering import CHUNK
from probelake.operators.outages import find_outages_in_streaks
from probelake.operators.spans import explode_steps, merge_spans
from probelake.operators.streaks import (
    BY_TARGET,
    find_streaks,
    is_probe,
    count_lines_before,
    timed_probes,
)
from probelake.partitioning import enable_shuffle_reuse

# Standard SLA uptime tiers, in percent.
TIERS = (
    Decimal("99"),
    Decimal("99.9"),
    Decimal("99.95"),
    Decimal("99.99"),
    Decimal("99.999"),
)


def packet_totals(log: DataFrame) -> DataFrame:
    """Count reply and loss lines per target. Also supports streaming DataFrames."""
    return with_flags(log).groupBy("target").agg(*packet_counts())


def with_availability(totals: DataFrame) -> DataFrame:
    """Filter to rows with at least one probe and add ``availability_pct``."""
    ok, lost = col("ok"), col("lost")
    return totals.filter(ok + lost > 0).withColumn(
        "availability_pct", availability(ok, lost)
    )


def overall_availability(log: DataFrame) -> DataFrame:
    """Compute each target's availability and downtime, counting one second per loss line."""
    return with_availability(packet_totals(log)).withColumn(
        "downtime_seconds", col("lost")
    )


def uptime_tiers(log: DataFrame, tiers: Sequence[Decimal] = TIERS) -> DataFrame:
    """Compare the yearly error budget with downtime projected from the observed loss rate, per target and tier."""
    ok, lost = col("ok"), col("lost")
    exploded_tiers = explode(lit(list(tiers)).cast("array<decimal(5,3)>"))
    return (
        overall_availability(log)
        .withColumn("tier", exploded_tiers)
        .select(
            "target",
            "tier",
            _yearly_error_budget().alias("budget_seconds"),
            (lost / (ok + lost) * clock.YEAR).alias("projected_seconds"),
            _meets_tier().alias("is_met"),
        )
    )


def fleet_availability(log: DataFrame, targets: DataFrame) -> DataFrame:
    """Roll up packet counts, outages and targets still down by site, by provider and fleet-wide."""
    streaks = find_streaks(log)
    outage_counts = (
        find_outages_in_streaks(streaks)
        .groupBy("target")
        .agg(count("*"), count_if("is_open"))
    )
    target_totals = (
        streaks.filter(is_probe())
        .groupBy("target")
        .agg(*sum_columns("ok", "lost"))
        .join(outage_counts.toDF("target", "outages", "targets_down"), "target", "left")
        .fillna(0)
    )
    count_columns = ["ok", "lost", "outages", "targets_down"]
    level = (
        when(grouping("provider") == 1, "fleet")
        .when(grouping("site") == 1, "provider")
        .otherwise("site")
    )
    rollup_totals = (
        with_inventory_columns(target_totals, targets, "provider", "site")
        .rollup("provider", "site")
        .agg(
            level.alias("level"),
            count("*").alias("targets"),
            *sum_columns(*count_columns),
        )
        .fillna("all", ["provider", "site"])
    )
    return with_availability(
        rollup_totals.select("level", "provider", "site", "targets", *count_columns)
    )


def hourly_coverage(log: DataFrame) -> DataFrame:
    """Compute hourly coverage from each target's first timestamped probe to its last, including empty hours."""
    hour = clock.floor_to(col("time"), clock.HOUR).alias("hour")
    by_hour = timed_probes(find_streaks(log)).groupBy("target", hour)
    hourly_counts = enable_shuffle_reuse(
        by_hour.agg(F.sum("lines").alias("probes"), *sum_columns("ok", "lost"))
    )
    time_ranges = hourly_counts.groupBy("target").agg(
        F.min("hour").alias("start"), (F.max("hour") + 1).alias("end")
    )
    return (
        explode_steps(time_ranges, ["target"], clock.HOUR, "hour")
        .join(hourly_counts, ["target", "hour"], "left")
        .fillna(0, ["probes", "ok", "lost"])
        .select(
            "target",
            clock.to_timestamp(col("hour")).alias("hour_start"),
            "probes",
            "ok",
            "lost",
            least(percent(col("probes"), lit(clock.HOUR)), lit(100.0)).alias(
                "coverage_pct"
            ),
            availability(col("ok"), col("lost")).alias("availability_pct"),
        )
    )


def daily_packets(log: DataFrame) -> DataFrame:
    """Sum ``ok`` and ``lost`` for each target and ``day`` with a timestamped probe."""
    day = clock.to_date(col("time")).alias("day")
    return (
        timed_probes(find_streaks(log))
        .groupBy("target", day)
        .agg(*sum_columns("ok", "lost"))
    )


def rolling_availability(daily_counts: DataFrame) -> DataFrame:
    """Compute availability over the trailing 7 days and the 7 days before that, from `daily_packets` output."""
    day_window = Window.partitionBy("target").orderBy(unix_date("day"))
    ok, lost = (
        F.sum(name).over(day_window.rangeBetween(-6, 0)) for name in ("ok", "lost")
    )
    previous_ok, previous_lost = (
        F.sum(name).over(day_window.rangeBetween(-13, -7)) for name in ("ok", "lost")
    )
    return daily_counts.select(
        "target",
        "day",
        ok.alias("ok_7d"),
        lost.alias("lost_7d"),
        availability(ok, lost).alias("availability_pct"),
        availability(previous_ok, previous_lost).alias("previous_pct"),
    )


def worst_targets(daily_counts: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's ``top_n`` targets by loss count and their share of its losses, from `daily_packets` output."""
    lossy_targets = enable_shuffle_reuse(daily_counts.filter(col("lost") > 0))
    # When the rank is the only expression over its window, Spark applies the top-N limit before shuffling by day.
    rank = row_number().over(Window.partitionBy("day").orderBy(desc("lost"), "target"))
    top_targets = lossy_targets.withColumn("position", rank).filter(
        col("position") <= top_n
    )
    day_totals = lossy_targets.groupBy("day").agg(F.sum("lost").alias("day_lost"))
    share_pct = percent(col("lost"), col("day_lost"))
    return top_targets.join(day_totals, "day").select(
        "day", "position", "target", "ok", "lost", share_pct.alias("share_pct")
    )


def error_budget_burn(daily_counts: DataFrame, targets: DataFrame) -> DataFrame:
    """Compute each target's year-to-date consumption of its tier's error budget by day, from `daily_packets` output."""
    ytd_window = up_to(Window.partitionBy("target", year("day")).orderBy("day"))
    used = col("used_seconds")
    budget = col("budget_seconds")
    return (
        daily_counts.join(targets.select("target", "tier").dropna(), "target")
        .select(
            "target",
            "day",
            "lost",
            F.sum("lost").over(ytd_window).alias("used_seconds"),
            _yearly_error_budget().alias("budget_seconds"),
        )
        .withColumns({"used_pct": percent(used, budget), "is_exhausted": used > budget})
    )


def availability_outside_maintenance(
    log: DataFrame, targets: DataFrame, windows: DataFrame
) -> DataFrame:
    """Evaluate each target against its SLA tier, excluding probes within its site's maintenance windows."""
    probes = (
        find_streaks(log)
        .filter(is_probe())
        .select("target", CHUNK, "lines", "ok", "lost", "time", "step")
    )
    maintenance_counts = _count_maintenance_packets(
        BY_TARGET.attach(probes, targets.select("target", "site")), windows
    )
    availability_pct = availability(col("ok"), col("lost"))
    return (
        probes.groupBy("target")
        .agg(*sum_columns("ok", "lost"))
        .join(maintenance_counts, "target", "left")
        .fillna(0, ["excused_ok", "excused_lost"])
        .withColumns(
            {name: col(name) - col(f"excused_{name}") for name in ("ok", "lost")}
        )
        .join(targets.select("target", "tier"), "target", "left")
        .withColumns(
            {
                "availability_pct": availability_pct,
                "is_met": when(availability_pct.isNotNull(), _meets_tier()),
            }
        )
        .drop("tier")
    )


def _count_maintenance_packets(streaks: DataFrame, windows: DataFrame) -> DataFrame:
    """Count each target's reply and loss lines that fall within a maintenance window for the streak's ``site``."""
    lines_in_window = count_lines_before(col("end")) - count_lines_before(col("start"))
    return (
        streaks.withColumn("width", explode(lit([clock.HOUR, clock.YEAR])))
        .withColumn("bucket", clock.floor_to(col("time"), col("width")))
        .join(_maintenance_buckets(windows), ["site", "width", "bucket"])
        .groupBy("target")
        .agg(
            *[
                F.sum(least(name, lines_in_window)).alias(f"excused_{name}")
                for name in ("ok", "lost")
            ]
        )
    )


def _maintenance_buckets(windows: DataFrame) -> DataFrame:
    """Merge each site's overlapping maintenance windows and explode them into one row per hourly bucket.

    Intervals longer than a month, such as a notice that ends in 9999, use yearly buckets instead.
    """
    # Log timestamps are whole seconds, so rounding both bounds up does not affect comparisons.
    start, end = (
        ceil(clock.to_decimal_seconds(col(name))).cast("long")
        for name in ("starts_at", "ends_at")
    )
    valid_windows = windows.select(
        "site", start.alias("start"), end.alias("end")
    ).filter("site IS NOT NULL AND end > start")
    width = when(col("end") - col("start") > 31 * clock.DAY, clock.YEAR).otherwise(
        clock.HOUR
    )
    buckets = sequence(clock.floor_to(col("start"), width), col("end") - 1, width)
    return merge_spans(valid_windows, ["site"]).select(
        "*", width.alias("width"), explode(buckets).alias("bucket")
    )


def _yearly_error_budget() -> Column:
    return ((100 - col("tier")) * (clock.YEAR // 100)).cast("decimal(12,3)")


def _meets_tier() -> Column:
    """Check whether availability meets the SLA tier, using decimals so floating-point error cannot cause a false pass."""
    return col("ok") * 100 >= col("tier") * (col("ok") + col("lost"))
