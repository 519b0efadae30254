"""Queries for log import, log export and incremental table maintenance."""

from pyspark.sql import DataFrame, SparkSession

from probelake.jobs import transfer
from probelake.jobs.daily_counts import DailyCounts
from probelake.jobs.log_store import LogStore
from probelake.jobs.outage_table import OutageTable
from probelake.jobs.reporting import requested_targets
from probelake.jobs.resync import LineTable
from probelake.operators.feed import (
    filter_accepted,
    assign_sequence_numbers,
    deduplicate_messages,
    timestamp_messages,
)
from probelake.sources.changes import diff_snapshots
from probelake.sources.folders import unpack_files
from probelake.sources.scratch import materialize, scratch_folder
from probelake.sources.tables import read_table, read_tables


def log_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the log files from a directory tree into a table of numbered lines."""
    scratch_dir = scratch_folder(spark, "import")
    logs = unpack_files(read_table(spark, data_dir, "log_files"), f"{scratch_dir}/logs")
    transfer.import_logs(logs, f"{scratch_dir}/imported")
    return transfer.read_import(spark, f"{scratch_dir}/imported")


def log_by_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lines for targets named in report requests from a log store organized by target."""
    log, requests = read_tables(spark, data_dir, "probe_log", "report_requests")
    store = LogStore(spark, scratch_folder(spark, "log"))
    store.load(log)
    return store.read(requested_targets(requests))


def log_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored log as one text log per target, and read it back."""
    destination = f"{scratch_folder(spark, 'export')}/logs"
    transfer.export_log(read_table(spark, data_dir, "probe_log"), destination)
    return transfer.read_export(spark, destination)


def log_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the timestamped feed to the stored log, continuing each target's sequence numbers."""
    log, feed = read_tables(spark, data_dir, "probe_log", "probe_feed")
    store = LogStore(spark, scratch_folder(spark, "log"))
    store.load(log)
    store.append(feed)
    return store.read_numbered()


def log_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive lines older than two weeks without splitting an outage, and account for every line."""
    store = LogStore(spark, scratch_folder(spark, "log"))
    store.load(read_table(spark, data_dir, "probe_log"))
    return store.archive_old_lines()


def log_resync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge newer copies of the log files into the line table and return the snapshot diff."""
    log_files, copies = read_tables(spark, data_dir, "log_files", "log_copies")
    table = LineTable(spark, scratch_folder(spark, "lines"))
    table.load(log_files)
    previous_snapshot = table.read()
    table.merge(copies)
    return diff_snapshots(previous_snapshot, table.read(), ["file_path", "seq"])


def outage_table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert outages from the appended feed into the outage table and return the snapshot diff."""
    log, feed = read_tables(spark, data_dir, "probe_log", "probe_feed")
    table = OutageTable(spark, scratch_folder(spark, "outages"))
    table.update(log)
    previous_snapshot = table.outages.read()
    new_lines = filter_accepted(
        timestamp_messages(deduplicate_messages(feed))
    ).selectExpr("target", "seq AS feed_seq", "line")
    table.update(materialize(assign_sequence_numbers(new_lines, table.cursors.read())))
    return diff_snapshots(previous_snapshot, table.outages.read(), table.outages.key)


def late_data_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed into daily packet counts one day at a time, merging late-arriving data into earlier days."""
    daily_counts = DailyCounts(spark, scratch_folder(spark, "counts"))
    daily_counts.load_all(read_table(spark, data_dir, "probe_feed"))
    return daily_counts.counts.read()
