"""Queries for target availability and SLA compliance."""

from pyspark.sql import DataFrame, SparkSession

from probelake.operators import availability
from probelake.sources.tables import read_table, read_tables


def packet_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reply and loss lines per target, including targets whose log contains neither."""
    return availability.packet_totals(read_table(spark, data_dir, "probe_log"))


def overall_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute packet totals, uptime percentage and downtime over each target's entire log."""
    return availability.overall_availability(read_table(spark, data_dir, "probe_log"))


def uptime_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allowed annual downtime and each target's compliance for five standard uptime tiers."""
    return availability.uptime_tiers(read_table(spark, data_dir, "probe_log"))


def fleet_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute availability and outage counts per site, per provider and fleet-wide."""
    log, targets = read_tables(spark, data_dir, "probe_log", "probe_targets")
    return availability.fleet_availability(log, targets)


def hourly_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled hourly series that distinguishes healthy hours from hours with no measurements."""
    return availability.hourly_coverage(read_table(spark, data_dir, "probe_log"))


def rolling_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each target's availability over the trailing seven-day window and the preceding one."""
    return availability.rolling_availability(
        availability.daily_packets(read_table(spark, data_dir, "probe_log"))
    )


def worst_targets_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten targets by lost packets for each day."""
    return availability.worst_targets(
        availability.daily_packets(read_table(spark, data_dir, "probe_log"))
    )


def error_budget_burn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each target's annual error budget consumption by day."""
    log, targets = read_tables(spark, data_dir, "probe_log", "probe_targets")
    return availability.error_budget_burn(availability.daily_packets(log), targets)


def availability_outside_maintenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each target's availability with its SLA tier, excluding its site's maintenance windows."""
    log, targets, windows = read_tables(
        spark, data_dir, "probe_log", "probe_targets", "maintenance_windows"
    )
    return availability.availability_outside_maintenance(log, targets, windows)
