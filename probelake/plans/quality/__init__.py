"""Data quality checks for the logs, files, feed and inventory."""

from pyspark.sql import DataFrame, SparkSession

from probelake.operators import inventory, monitoring, quality
from probelake.sources.tables import read_table, read_tables


def log_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the data quality issues in each target's log."""
    return quality.log_quality(read_table(spark, data_dir, "probe_log"))


def unknown_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unrecognized lines that the reports ignore, grouped by message template."""
    return quality.unknown_messages(read_table(spark, data_dir, "probe_log"))


def log_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each collected file for encoding, empty content, truncation and usable lines."""
    return quality.audit_files(read_table(spark, data_dir, "log_files"))


def feed_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure delivery completeness and timeliness for each target's collector."""
    return quality.audit_deliveries(read_table(spark, data_dir, "probe_feed"))


def target_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the inventory with the logs, feed and files to find unlisted, unmonitored or stale targets."""
    tables = read_tables(
        spark, data_dir, "probe_targets", "probe_log", "probe_feed", "log_files"
    )
    return inventory.target_coverage(*tables)


def monitor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the log into monitoring sessions delimited by restarts."""
    return monitoring.monitor_sessions(read_table(spark, data_dir, "probe_log"))


def monitoring_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find backward clock jumps and monitoring gaps longer than a minute."""
    return monitoring.monitoring_gaps(read_table(spark, data_dir, "probe_log"))


def packet_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Separate actual packet loss from late replies and duplicate reports."""
    return monitoring.packet_reconciliation(read_table(spark, data_dir, "probe_log"))
