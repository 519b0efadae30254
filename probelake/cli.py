"""Outage and availability reports from network probe logs."""

import os
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from probelake.functions.wording import PERIOD_LENGTHS
from probelake.jobs import reporting, transfer
from probelake.jobs.log_store import LogStore
from probelake.operators.outages import MIN_FAILS
from probelake.plans.catalog import all_queries
from probelake.session import start_session
from probelake.sources.folders import TextFolder
from probelake.streaming.job import StreamingJob
from probelake.streaming.monitor import Monitor, TextMonitor
from probelake.streaming.replay import read_landing


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Print an error and return exit status 1 for an invalid argument or unusable file."""
    options = _build_parser().parse_args(argv)
    try:
        options.run(start_session(options.master), options)
    except (ValueError, LookupError, FileNotFoundError, FileExistsError) as error:
        print(f"probelake: {type(error).__name__}: {error}", file=sys.stderr)
        return 1
    return 0


def _run_report(spark: SparkSession, options: Namespace) -> None:
    """Print the report of one target, from its text log or from a log store."""
    report_kwargs = {
        "target": options.target,
        "min_fails": options.min_fails,
        "coarse": options.coarse,
    }
    if options.store:
        lines = reporting.report_from_store(
            LogStore(spark, options.store), **report_kwargs
        )
    else:
        lines = reporting.report(
            spark, logfile=options.logfile, work_dir=options.logs, **report_kwargs
        )
    for line in lines.toLocalIterator():
        print(line.text)


def _run_report_folder(spark: SparkSession, options: Namespace) -> None:
    """Publish a report for every log file in a folder tree."""
    logs = TextFolder.open(spark, options.logs)
    reporting.publish_file_reports(
        logs, options.destination, options.min_fails, options.coarse
    )


def _run_report_store(spark: SparkSession, options: Namespace) -> None:
    """Publish a report for all or some targets of a log store."""
    log = LogStore(spark, options.store).read(options.targets)
    reporting.publish_target_reports(
        log, options.destination, options.min_fails, options.coarse
    )


def _run_monitor(spark: SparkSession, options: Namespace) -> None:
    """Stamp the probe output that arrives in a landing folder, and append it to a log store."""
    _run_streaming_job(
        Monitor(spark, f"{options.store}/monitor", LogStore(spark, options.store)),
        options,
    )


def _run_monitor_text(spark: SparkSession, options: Namespace) -> None:
    """Stamp the probe output that arrives in a landing folder, and append it to the text logs in FOLDER/logs."""
    _run_streaming_job(TextMonitor(spark, options.folder), options)


def _run_streaming_job(job: StreamingJob, options: Namespace) -> None:
    query = job.start(
        read_landing(job.spark, options.landing, "probe_feed"), options.interval
    )
    try:
        query.awaitTermination()
    except KeyboardInterrupt:
        query.stop()


def _run_import(spark: SparkSession, options: Namespace) -> None:
    """Import a folder tree of log files as a table of numbered lines."""
    transfer.import_logs(TextFolder.open(spark, options.logs), options.destination)


def _run_export(spark: SparkSession, options: Namespace) -> None:
    """Export all or some targets of a log store, each as a text log."""
    transfer.export_log(
        LogStore(spark, options.store).read(options.targets), options.destination
    )


def _run_query(spark: SparkSession, options: Namespace) -> None:
    """Run a ready-made query on a folder of tables, and write its result as Parquet."""
    all_queries()[options.name](spark, options.data_dir).write.parquet(
        options.destination
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="probelake", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler: Callable, *path_args: str) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for path_arg in path_args:
            subparser.add_argument(path_arg)
        return subparser

    min_fails_kwargs = {
        "type": int,
        "default": MIN_FAILS,
        "help": "losses in a row that make an outage (%(default)s)",
    }
    coarse_kwargs = {
        "choices": list(PERIOD_LENGTHS),
        "help": "summarize by period instead of listing every outage",
    }
    report = add_command("report", _run_report)
    report.add_argument(
        "target",
        nargs="?",
        default=reporting.DEFAULT_TARGET,
        help="whose log to read (%(default)s)",
    )
    report.add_argument("min_fails", nargs="?", **min_fails_kwargs)
    source_group = report.add_mutually_exclusive_group()
    source_group.add_argument(
        "--logfile", help="the file to read instead of ./ping-<target>.log"
    )
    source_group.add_argument(
        "--logs",
        default=os.getcwd(),
        help="the folder of text logs to look in, such as an export",
    )
    source_group.add_argument(
        "--store", help="the log store to read instead of a text log"
    )
    report.add_argument("--coarse", **coarse_kwargs)
    report_folder = add_command(
        "report-folder", _run_report_folder, "logs", "destination"
    )
    report_store = add_command(
        "report-store", _run_report_store, "store", "destination"
    )
    for command in (report_folder, report_store):
        command.add_argument("--min-fails", **min_fails_kwargs)
        command.add_argument("--coarse", **coarse_kwargs)
    monitor = add_command("monitor", _run_monitor, "landing", "store")
    for command in (
        monitor,
        add_command("monitor-text", _run_monitor_text, "landing", "folder"),
    ):
        command.add_argument(
            "--interval",
            help="keep running with a batch this often, such as '1 minute'",
        )
    for command in (
        report_store,
        add_command("export", _run_export, "store", "destination"),
    ):
        command.add_argument(
            "--target",
            action="append",
            dest="targets",
            help="only this target; may be repeated",
        )
    add_command("import", _run_import, "logs", "destination")
    query = add_command("query", _run_query)
    query.add_argument(
        "name",
        choices=sorted(all_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    query.add_argument("data_dir")
    query.add_argument("destination")
    return parser
