"""Partitioning, shuffle and join helpers for cases where Spark's default plan is expensive."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit

BROADCAST_BYTES = 48 << 20

# Estimated size of a row with a few numeric columns in a broadcast hash table.
_ROW_BYTES = 64


def enable_shuffle_reuse(rows: DataFrame) -> DataFrame:
    """Add a pushdown barrier right after a shuffle so that branches of one plan share its shuffle files.

    Spark only reuses an exchange across branches whose subplans below it are identical. Column
    pruning and predicate pushdown make them differ, so the input is scanned and parsed once per
    branch. This always-true filter references every column and cannot be moved by the optimizer,
    so nothing is pushed below it. Unlike ``persist``, it needs no cleanup.
    """
    return rows.filter("spark_partition_id() >= 0 OR hash(*) = 0")


def task_count(spark: SparkSession) -> int:
    """Return the number of tasks needed to fully utilize the cluster."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small but compute-heavy DataFrame that Spark would otherwise process in one task."""
    return rows.repartition(task_count(rows.sparkSession), *keys)


def prepare_for_skew_join(aggregated_df: DataFrame) -> DataFrame:
    """Rebalance per-group aggregates before joining them back to the detail rows.

    Adaptive query execution only splits a skewed join key if both sides come directly from a
    shuffle. Without this hint, the join would run in the aggregation stage, with each key confined
    to a single task.
    """
    return aggregated_df.hint("rebalance")


def broadcast_if_small(
    materialized_df: DataFrame, text_bytes: Column | int = 0
) -> DataFrame:
    """Broadcast a materialized DataFrame if its estimated size is at most `BROADCAST_BYTES`.

    Larger inputs are returned unchanged for a shuffle join. ``text_bytes`` is the per-row size of
    any data beyond a few numeric columns.
    """
    estimated_bytes = materialized_df.select(
        F.sum(lit(_ROW_BYTES) + text_bytes)
    ).first()[0]
    return (
        broadcast(materialized_df)
        if (estimated_bytes or 0) <= BROADCAST_BYTES
        else materialized_df
    )
