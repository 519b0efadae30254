"""Find targets at the same site whose outages repeatedly co-occur.

Outage starts are joined on site and second, so only co-occurring outages are paired and a large
site is partitioned by time. A single power cut at such a site would still pair all of its targets,
even though one co-occurrence is not significant. To avoid this join explosion, each target holds
out one outage, from its busiest time bucket, and two held-out outages are never joined. Targets
that co-occur twice still match on another outage, and held-out outages are compared only for
those pairs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    max_by,
    sequence,
)

from probelake.functions.clock import floor_to
from probelake.operators.durations import with_times
from probelake.partitioning import spread
from probelake.sources.scratch import materialize


def co_outage_pairs(
    outages: DataFrame, targets: DataFrame, tolerance: int = 5, min_together: int = 2
) -> DataFrame:
    """Return target pairs whose outages started within ``tolerance`` seconds at least ``min_together`` times."""
    if min_together < 2:
        raise ValueError(f"min_together must be at least 2, not {min_together}")
    site_targets = targets.filter(col("site").isNotNull()).select(
        "target", "site", "upstream"
    )
    start_counts = (
        with_times(outages).dropna(subset="start").groupBy("target", "start").count()
    )
    starts = materialize(start_counts.join(site_targets, "target"))
    profiles = materialize(_build_target_profiles(starts, tolerance))
    held_starts_match = F.abs(col("held_start_a") - col("held_start_b")) <= tolerance
    is_declared = col("upstream_a").eqNullSafe(col("target_b")) | col(
        "upstream_b"
    ).eqNullSafe(col("target_a"))
    return (
        _count_co_occurrences(
            starts.join(profiles.select("target", "held_start"), "target"), tolerance
        )
        .join(profiles.toDF(*[f"{name}_a" for name in profiles.columns]), "target_a")
        .join(profiles.toDF(*[f"{name}_b" for name in profiles.columns]), "target_b")
        .withColumn("together", col("together") + held_starts_match.cast("int"))
        .filter(col("together") >= min_together)
        .select(
            "target_a",
            "target_b",
            "site",
            "together",
            "outages_a",
            "outages_b",
            is_declared.alias("is_declared"),
        )
    )


def _build_target_profiles(starts: DataFrame, tolerance: int) -> DataFrame:
    """Return each target's ``upstream``, ``outages`` count and held-out outage start (``held_start``)."""
    bucketed = starts.withColumn("moment", floor_to(col("start"), 2 * tolerance + 1))
    bucket_counts = bucketed.groupBy("site", "moment").agg(count("*").alias("crowd"))
    return (
        bucketed.join(bucket_counts, ["site", "moment"])
        .groupBy("target", "upstream")
        .agg(
            F.sum("count").alias("outages"),
            max_by("start", "crowd").alias("held_start"),
        )
    )


def _count_co_occurrences(starts: DataFrame, tolerance: int) -> DataFrame:
    """Count co-occurring outage pairs per target pair, excluding those where both outages are held out."""
    start_counts = starts.selectExpr(
        "site", "start", "target", "count", "int(start = held_start) AS held"
    )
    nearby_seconds = explode(
        sequence(col("start") - tolerance, col("start") + tolerance)
    )
    non_held = spread(
        start_counts.filter("count > held").withColumn("start", nearby_seconds),
        "site",
        "start",
    )
    # Two non-held outages match in both directions, so count them only from the target that sorts first.
    match_count_sql = "if(own.target < other.target, other.count, other.held)"
    return (
        non_held.alias("own")
        .join(start_counts.alias("other"), ["site", "start"])
        .filter(f"own.target != other.target AND {match_count_sql} > 0")
        .groupBy(
            least("own.target", "other.target").alias("target_a"),
            greatest("own.target", "other.target").alias("target_b"),
            "site",
        )
        .agg(expr(f"sum((own.count - own.held) * {match_count_sql}) AS together"))
    )
