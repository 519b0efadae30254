"""Enrich results from the manually maintained target inventory and reconcile it with the data."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit, when

from probelake.functions.files import target_of
from probelake.functions.wording import UNKNOWN


def with_inventory_columns(
    df: DataFrame, targets: DataFrame, *columns: str
) -> DataFrame:
    """Left-join inventory columns on exact target name, filling null or unmatched values with 'unknown'.

    The inventory grows with the fleet, so broadcasting is left to Spark's auto-broadcast threshold.
    """
    return df.join(targets.select("target", *columns), "target", "left").fillna(
        UNKNOWN, list(columns)
    )


def target_coverage(
    targets: DataFrame, log: DataFrame, feed: DataFrame, log_files: DataFrame
) -> DataFrame:
    """Classify every target found in any source as 'unlisted', 'unmonitored', 'silent' or 'live'."""
    file_targets = log_files.select(
        target_of(col("file_path")).alias("target")
    ).dropna()
    source_counts = [
        targets.select("target", lit(1).alias("listings")),
        log.groupBy("target").agg(count("*").alias("stored_lines")),
        feed.groupBy("target").agg(count_distinct("seq").alias("feed_messages")),
        file_targets.groupBy("target").agg(count("*").alias("files")),
    ]
    agg_exprs = [
        coalesce(F.sum(name), lit(0)).alias(name)
        for name in ("stored_lines", "feed_messages", "files")
    ]
    state = (
        when(~col("is_listed"), "unlisted")
        .when(col("feed_messages") > 0, "live")
        .when(col("stored_lines") + col("files") > 0, "silent")
        .otherwise("unmonitored")
    )
    return (
        reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            source_counts,
        )
        .groupBy("target")
        .agg((count("listings") > 0).alias("is_listed"), *agg_exprs)
        .withColumn("state", state)
    )
