"""Queries for round-trip latency."""

from pyspark.sql import DataFrame, SparkSession

from probelake.operators import latency
from probelake.sources.tables import read_table


def latency_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact round-trip time percentiles and jitter per target and hour."""
    return latency.latency_hourly(read_table(spark, data_dir, "probe_log"))


def slow_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods when a target was reachable but its latency was more than twice its baseline."""
    return latency.slow_periods(read_table(spark, data_dir, "probe_log"))


def latency_around_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure latency just before and after each outage to distinguish gradual degradation from sudden failure."""
    return latency.latency_around_outages(read_table(spark, data_dir, "probe_log"))


def route_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each target's route history from reply TTLs, with the latency of each route."""
    return latency.route_history(read_table(spark, data_dir, "probe_log"))


def latency_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to each target's round-trip times to detect gradually degrading links."""
    return latency.latency_trend(read_table(spark, data_dir, "probe_log"))
