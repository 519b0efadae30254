"""Queries over the target dependency graph."""

from pyspark.sql import DataFrame, SparkSession

from probelake.operators import topology
from probelake.operators.coincidence import co_outage_pairs
from probelake.operators.outages import find_outages
from probelake.sources.tables import read_table, read_tables


def dependency_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each target's root gateway, flagging cycles and dangling references in the inventory."""
    return topology.dependency_roots(read_table(spark, data_dir, "probe_targets"))


def blast_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the downstream targets, sites and lost packets for each target."""
    log, targets = read_tables(spark, data_dir, "probe_log", "probe_targets")
    return topology.blast_radius(targets, log)


def outage_root_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each outage to the furthest upstream outage that started with it, to suppress cascading alerts."""
    log, targets = read_tables(spark, data_dir, "probe_log", "probe_targets")
    return topology.outage_root_causes(find_outages(log), targets)


def shared_fate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group targets into failure domains, linked directly or transitively by co-occurring outages."""
    log, targets = read_tables(spark, data_dir, "probe_log", "probe_targets")
    return topology.shared_fate_groups(log, co_outage_pairs(find_outages(log), targets))
