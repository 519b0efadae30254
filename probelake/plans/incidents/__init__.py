"""Queries for incidents that affect multiple targets."""

from pyspark.sql import DataFrame, SparkSession

from probelake.operators import coincidence, incidents
from probelake.operators.outages import find_outages
from probelake.sources.tables import read_table, read_tables


def site_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge overlapping outages at each site into incidents."""
    log, targets = read_tables(spark, data_dir, "probe_log", "probe_targets")
    return incidents.site_incidents(find_outages(log), targets)


def concurrent_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a timeline of the number of targets down concurrently per provider."""
    log, targets = read_tables(spark, data_dir, "probe_log", "probe_targets")
    return incidents.concurrent_outages(find_outages(log), targets)


def provider_wide_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sites with a new outage per provider and minute, to separate provider faults from local ones."""
    log, targets = read_tables(spark, data_dir, "probe_log", "probe_targets")
    return incidents.provider_wide_outages(log, targets)


def loss_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate losses and outage starts by provider, weekday and hour to expose peak-hour problems."""
    log, targets = read_tables(spark, data_dir, "probe_log", "probe_targets")
    return incidents.loss_heatmap(log, targets)


def co_outage_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of targets at a site whose outages repeatedly co-occur, suggesting a shared dependency."""
    log, targets = read_tables(spark, data_dir, "probe_log", "probe_targets")
    return coincidence.co_outage_pairs(find_outages(log), targets)


def outage_witnesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the scope of each outage in a file using other machines' logs for the same target."""
    return incidents.classify_outage_scope(read_table(spark, data_dir, "log_files"))
