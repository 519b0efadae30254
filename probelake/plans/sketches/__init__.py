"""Approximate queries backed by bounded-memory sketches."""

from pyspark.sql import DataFrame, SparkSession

from probelake.operators import sketches
from probelake.sources.scratch import materialize
from probelake.sources.tables import read_table, read_tables


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate round-trip time percentiles per provider and day."""
    log, targets = read_tables(spark, data_dir, "probe_log", "probe_targets")
    return sketches.latency_quantiles(log, targets)


def approx_affected_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct targets with packet loss per day and week from materialized daily summaries."""
    summaries = materialize(
        sketches.daily_loss_summaries(read_table(spark, data_dir, "probe_log"))
    )
    return sketches.affected_targets(summaries)


def frequent_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent message templates, excluding normal replies."""
    return sketches.frequent_messages(read_table(spark, data_dir, "probe_log"))
