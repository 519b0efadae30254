"""Queries that parse and classify individual log lines and feed messages."""

from pyspark.sql import DataFrame, SparkSession

from probelake.operators import feed, logs, outages
from probelake.sources.tables import read_table


def classify_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each log line as a loss, a reply or other."""
    return logs.classify_lines(read_table(spark, data_dir, "probe_log"))


def extract_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each line's raw and parsed timestamp, independently of other lines."""
    return logs.extract_timestamps(read_table(spark, data_dir, "probe_log"))


def fill_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill timestamps onto lines that have none."""
    return logs.fill_timestamps(read_table(spark, data_dir, "probe_log"))


def failure_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return packet loss lines with their failure type."""
    return logs.failure_lines(read_table(spark, data_dir, "probe_log"))


def success_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reply lines with packet sequence number, TTL and round-trip time as typed columns."""
    return logs.success_lines(read_table(spark, data_dir, "probe_log"))


def failure_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annotate each line with its run and running loss count, for drill-down from an outage to its lines."""
    return outages.failure_runs(read_table(spark, data_dir, "probe_log"))


def stamp_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run ingestion, returning each message's log line or rejection reason."""
    messages = feed.timestamp_messages(
        feed.deduplicate_messages(read_table(spark, data_dir, "probe_feed"))
    )
    return messages.select("target", "seq", "line", "reason")
