"""Queries that replay stored tables through the streaming jobs in batches, restarting after each batch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from probelake.functions.clock import DAY, to_decimal_seconds
from probelake.jobs.log_store import LogStore
from probelake.jobs.reporting import publish_target_reports, read_target_reports
from probelake.jobs.transfer import export_log, read_export
from probelake.sources.scratch import scratch_folder
from probelake.sources.tables import read_table, read_tables
from probelake.streaming.feed_jobs import (
    FeedOutages,
    LateReplies,
    LossWindows,
    MonitorActivity,
    StatusBoard,
)
from probelake.streaming.file_reports import FileReports
from probelake.streaming.job import StreamingJob
from probelake.streaming.log_jobs import ClosedOutages, DownAlerts, Rollups, Totals
from probelake.streaming.monitor import Monitor, TextMonitor
from probelake.streaming.replay import replay


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Timestamp the live feed and write the same lines to the log and to a second sink."""
    scratch_dir = scratch_folder(spark, "monitor")
    return _replay(
        Monitor(spark, scratch_dir, LogStore(spark, f"{scratch_dir}/log")),
        data_dir,
        "probe_feed",
    )


def monitor_to_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume ingestion into the stored log, then publish each target's daily report from it."""
    scratch_dir = scratch_folder(spark, "monitor")
    store = LogStore(spark, f"{scratch_dir}/log")
    store.load(read_table(spark, data_dir, "probe_log"))
    _replay(Monitor(spark, scratch_dir, store), data_dir, "probe_feed")
    return publish_target_reports(store.read(), f"{scratch_dir}/reports", coarse="day")


def log_store_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's storage location after a three-day backfill, overlapping ingestion, archiving and a restart."""
    log, feed = read_tables(spark, data_dir, "probe_log", "probe_feed")
    scratch_dir = scratch_folder(spark, "monitor")
    store = LogStore(spark, f"{scratch_dir}/log")
    store.load(log)
    received_seconds = to_decimal_seconds(col("received_at"))
    store.append(
        feed.filter(
            received_seconds < feed.select(F.min(received_seconds) + 3 * DAY).scalar()
        )
    )
    replay(
        Monitor(spark, scratch_dir, store),
        feed,
        "probe_feed",
        in_between=store.archive_old_lines,
    )
    return store.whereabouts()


def monitor_text_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the feed to exported text logs, publish their outage reports, and read back logs, echo output and reports."""
    scratch_dir = scratch_folder(spark, "monitor")
    export_log(read_table(spark, data_dir, "probe_log"), f"{scratch_dir}/logs")
    monitor = TextMonitor(spark, scratch_dir)
    logs = _replay(monitor, data_dir, "probe_feed")
    publish_target_reports(
        logs.withColumnRenamed("line_no", "seq"), f"{scratch_dir}/reports"
    )
    reports = read_target_reports(spark, f"{scratch_dir}/reports")
    return (
        logs.selectExpr("target", "'log' AS output", "line_no", "line AS text")
        .union(
            read_export(spark, monitor.echo).selectExpr(
                "target", "'echo'", "line_no", "line"
            )
        )
        .union(reports.selectExpr("target", "'report'", "line_no", "text"))
    )


def stream_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each outage from the log stream as soon as its recovery arrives."""
    return _replay(
        ClosedOutages(spark, scratch_folder(spark, "outages")), data_dir, "probe_log"
    )


def stream_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the hourly and daily outage rollups from the log stream."""
    return _replay(
        Rollups(spark, scratch_folder(spark, "rollups")), data_dir, "probe_log"
    )


def stream_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each target's counts, availability and totals line from the log stream."""
    return _replay(
        Totals(spark, scratch_folder(spark, "totals")), data_dir, "probe_log"
    )


def stream_down_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on a target's third consecutive loss, and again when it recovers."""
    return _replay(
        DownAlerts(spark, scratch_folder(spark, "alerts")), data_dir, "probe_log"
    )


def stream_feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain an outage table directly from the raw feed, correcting it for late-arriving messages."""
    return _replay(
        FeedOutages(spark, scratch_folder(spark, "outages")), data_dir, "probe_feed"
    )


def stream_target_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each target's current status (up, degraded or down) and last reply time."""
    return _replay(
        StatusBoard(spark, scratch_folder(spark, "status")), data_dir, "probe_feed"
    )


def stream_loss_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute live packet loss per provider over sliding five-minute windows."""
    targets = read_table(spark, data_dir, "probe_targets")
    return _replay(
        LossWindows(spark, scratch_folder(spark, "windows"), targets),
        data_dir,
        "probe_feed",
    )


def stream_monitor_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track when each monitor was running, so that missing data is not mistaken for uptime."""
    return _replay(
        MonitorActivity(spark, scratch_folder(spark, "activity")),
        data_dir,
        "probe_feed",
    )


def stream_late_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match 'no answer yet' messages to their late replies to find delayed packets counted as lost."""
    return _replay(
        LateReplies(spark, scratch_folder(spark, "replies")), data_dir, "probe_feed"
    )


def stream_file_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a file's daily report whenever a newer copy of it arrives."""
    return _replay(
        FileReports(spark, scratch_folder(spark, "reports")), data_dir, "log_copies"
    )


def _replay(job: StreamingJob, data_dir: str, table_name: str) -> DataFrame:
    return replay(job, read_table(job.spark, data_dir, table_name), table_name)
