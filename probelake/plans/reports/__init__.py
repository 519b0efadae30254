"""Queries that generate text reports from log files or the stored log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from probelake.jobs import reporting
from probelake.jobs.log_store import LogStore
from probelake.operators import reports
from probelake.operators.availability import overall_availability
from probelake.operators.outages import find_outages
from probelake.sources.folders import unpack_files
from probelake.sources.scratch import scratch_folder
from probelake.sources.tables import read_table, read_tables


def detail_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each log file's list of outages."""
    return _publish_file_reports(spark, data_dir, coarse=None)


def coarse_report_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each log file's hourly outage summary and totals."""
    return _publish_file_reports(spark, data_dir, coarse="hour")


def coarse_report_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each log file's daily outage summary and totals."""
    return _publish_file_reports(spark, data_dir, coarse="day")


def run_report_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every recorded invocation of the report command."""
    requests, log_files = read_tables(spark, data_dir, "report_requests", "log_files")
    return reporting.run_requests(requests, log_files)


def stored_target_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the recorded requests that specify a target but no file against the log store."""
    log, requests = read_tables(spark, data_dir, "probe_log", "report_requests")
    store = LogStore(spark, scratch_folder(spark, "log"))
    store.load(log)
    return reporting.run_stored_requests(requests, store)


def requested_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the logs requested by target or file name, to identify those that are not being collected."""
    requests, log_files = read_tables(spark, data_dir, "report_requests", "log_files")
    return reporting.requested_logs(requests, log_files)


def report_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each stored target's outages, numbered in log order."""
    return reports.report_lines(read_table(spark, data_dir, "probe_log"))


def period_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each stored target's daily outage summary as text, with days in order of first appearance."""
    outages = find_outages(read_table(spark, data_dir, "probe_log"))
    return reports.number_summary_lines(
        reports.period_entries(outages, ["target"], lit("day")), ["target"]
    )


def total_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each stored target's totals line, which does not require sorting its log."""
    totals = overall_availability(read_table(spark, data_dir, "probe_log"))
    return reports.with_totals_text(totals).select("target", "text")


def coarse_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored target's hourly summary and totals."""
    return reports.report_lines(read_table(spark, data_dir, "probe_log"), coarse="hour")


def report_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each stored target's daily summary as text, and read the files back."""
    destination = f"{scratch_folder(spark, 'reports')}/published"
    reporting.publish_target_reports(
        read_table(spark, data_dir, "probe_log"), destination, coarse="day"
    )
    return reporting.read_target_reports(spark, destination)


def _publish_file_reports(
    spark: SparkSession, data_dir: str, coarse: str | None
) -> DataFrame:
    scratch_dir = scratch_folder(spark, "reports")
    logs = unpack_files(read_table(spark, data_dir, "log_files"), f"{scratch_dir}/logs")
    return reporting.publish_file_reports(
        logs, f"{scratch_dir}/published", coarse=coarse
    )
