"""Report jobs for a single log file or stored target, for all logs, or for a table of requests."""

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    left,
    length,
    lit,
    nullif,
    pmod,
    when,
    xxhash64,
)

from probelake.functions.files import log_file_name
from probelake.functions.wording import PERIOD_LENGTHS
from probelake.jobs.log_store import LogStore
from probelake.operators.bodies import (
    extract_metadata_and_lines,
    with_unreadable_reason,
)
from probelake.operators.ordering import Order
from probelake.operators.outages import (
    MIN_FAILS,
    validate_granularity,
    validate_min_fails,
    find_outages_in_streaks,
)
from probelake.operators.reports import (
    concat_entries,
    outage_entries,
    period_entries,
    report_lines,
    totals_entries,
)
from probelake.operators.streaks import BY_FILE, BY_TARGET, find_streaks
from probelake.partitioning import enable_shuffle_reuse, spread, task_count
from probelake.sources.filesystem import publishing
from probelake.sources.folders import TextFolder, publish_texts
from probelake.sources.scratch import materialize

DEFAULT_TARGET = "8.8.8.8"

_REPORT_SUFFIX = ".txt"

# These options and the log key together identify a report variant. mode is 'detail', 'hour' or 'day'.
_OPTIONS = ["min_fails", "mode"]


def report(
    spark: SparkSession,
    target: str = DEFAULT_TARGET,
    min_fails: int = MIN_FAILS,
    logfile: str | None = None,
    coarse: str | None = None,
    work_dir: str = ".",
) -> DataFrame:
    """Return the report for one log as ordered ``line_no`` and ``text`` rows.

    Reads ``logfile`` if given, otherwise the target's log in ``work_dir``, which may hold collected
    logs, an export or a text monitor's output. Raises ValueError for an invalid argument or an
    unreadable log, and FileNotFoundError for a missing log.
    """
    _check_arguments(min_fails, coarse)
    folder, file_name = work_dir, f"ping-{target}.log"
    if logfile:
        folder, file_name = posixpath.split(
            posixpath.join("" if "://" in logfile else work_dir, logfile).rstrip("/")
        )
    log = TextFolder.open_file(spark, folder, file_name)
    if failure := log.unreadable().first():
        raise ValueError(f"cannot read {folder}/{file_name}: {failure.reason}")
    return (
        report_lines(log.lines(), min_fails, coarse, BY_FILE)
        .select("line_no", "text")
        .orderBy("line_no")
    )


def report_from_store(
    store: LogStore,
    target: str = DEFAULT_TARGET,
    min_fails: int = MIN_FAILS,
    coarse: str | None = None,
) -> DataFrame:
    """Return the `report` for one target in a log store, reading only that target's partition.

    Raises ValueError for an invalid argument, and LookupError if the target has no lines.
    """
    _check_arguments(min_fails, coarse)
    log = store.read([target])
    if log.isEmpty():
        raise LookupError(f"no line of {target!r} is stored")
    return (
        report_lines(log, min_fails, coarse)
        .select("line_no", "text")
        .orderBy("line_no")
    )


def publish_file_reports(
    logs: TextFolder,
    destination: str,
    min_fails: int = MIN_FAILS,
    coarse: str | None = None,
) -> DataFrame:
    """Write ``reports/<file_path>.txt`` for every readable log and return the report lines.

    Unreadable files are listed with their reason in the ``unreadable`` table next to the reports.
    The ``destination`` folder is published only after all writes have succeeded.
    """
    report_path = _report_file_name("file_path")
    report_files = logs.readable().withColumn("file_path", report_path)
    with publishing(report_files.sparkSession, destination) as staging_dir:
        lines = materialize(report_lines(logs.lines(), min_fails, coarse, BY_FILE))
        publish_texts(
            lines.withColumn("file_path", report_path),
            f"{staging_dir}/reports",
            report_files,
        )
        logs.unreadable().write.parquet(f"{staging_dir}/unreadable")
    return lines


def publish_target_reports(
    log: DataFrame,
    destination: str,
    min_fails: int = MIN_FAILS,
    coarse: str | None = None,
) -> DataFrame:
    """Write ``<target>.txt`` for every target in a stored log and return the report lines.

    The target list and the report lines share one plan and reuse the streak shuffle, so the log is scanned once.
    """
    # A line with a null seq belongs to no streak. Treating it as empty changes no report, but its target gets a file.
    log = log.selectExpr(
        "target", "coalesce(seq, 0) AS seq", "if(seq IS NULL, '', line) AS line"
    )
    targets = find_streaks(log).select("target").distinct()
    combined = materialize(
        report_lines(log, min_fails, coarse).unionByName(
            targets, allowMissingColumns=True
        )
    )
    lines = combined.filter("line_no IS NOT NULL")
    report_path = _report_file_name("target")
    report_files = combined.filter("line_no IS NULL").withColumn(
        "file_path", report_path
    )
    publish_texts(
        lines.withColumn("file_path", report_path),
        destination,
        report_files,
        nested=False,
    )
    return lines


def read_target_reports(spark: SparkSession, destination: str) -> DataFrame:
    """Read the output of `publish_target_reports` as ``target``, ``line_no`` and ``text``."""
    target = left("file_path", length("file_path") - len(_REPORT_SUFFIX))
    lines = TextFolder.open(spark, destination, escaped=True).lines(target=target)
    return lines.selectExpr("target", "seq AS line_no", "line AS text")


def run_requests(requests: DataFrame, log_files: DataFrame) -> DataFrame:
    """Run a batch of `report` requests, returning each one's ``status`` and, if 'done', its ``report``.

    Only files referenced by a valid request are parsed, once each, and identical requests share one report.
    The join is salted so that a heavily requested report is replicated across tasks to avoid skew.
    """
    variant_keys = ["file_path", *_OPTIONS]
    salt = pmod(xxhash64("request_id"), lit(task_count(requests.sparkSession)))
    salted = enable_shuffle_reuse(
        spread(
            _resolve_requests(requests).withColumn("salt", salt), *variant_keys, "salt"
        )
    )
    variant_salts = salted.filter("is_valid").select(*variant_keys, "salt").distinct()
    variants = enable_shuffle_reuse(variant_salts.drop("salt").distinct())
    metadata, lines = extract_metadata_and_lines(
        with_unreadable_reason(log_files.join(variants, "file_path", "left_semi")),
        "reason",
    )
    reports = concat_entries(
        _build_report_lines(variants, find_streaks(lines, BY_FILE), BY_FILE),
        variant_keys,
    )
    status = (
        when(~col("is_valid"), "bad_argument")
        .when(col("is_readable"), "done")
        .when(~col("is_readable"), "unreadable")
        .otherwise("missing")
    )
    report_text = when(status == "done", coalesce("report", lit("")))
    enriched = salted.join(
        metadata.selectExpr("file_path", "reason IS NULL AS is_readable"),
        "file_path",
        "left",
    )
    return (
        spread(enriched, *variant_keys, "salt")
        .join(
            spread(reports.join(variant_salts, variant_keys), *variant_keys, "salt"),
            [*variant_keys, "salt"],
            "left",
        )
        .select(
            "request_id",
            "file_path",
            status.alias("status"),
            report_text.alias("report"),
        )
    )


def run_stored_requests(requests: DataFrame, store: LogStore) -> DataFrame:
    """Run a batch of `report_from_store` requests, ignoring any that specify a log file.

    Requests with identical arguments are deduplicated under their lowest ``request_id``. Each result has one
    row per report line, or a single row with ``line_no`` 0 if the report is empty or ``status`` is not 'done'.
    """
    variant_keys = ["target", *_OPTIONS]
    grouped = (
        _resolve_requests(requests)
        .filter("NOT names_file")
        .groupBy(*variant_keys, "is_valid")
    )
    unique_requests = materialize(
        grouped.agg(
            F.min("request_id").alias("request_id"), count("*").alias("requests")
        )
    )
    variants = unique_requests.filter("is_valid").select(*variant_keys)
    streaks = find_streaks(store.read(variants))
    lines = Order(tuple(variant_keys), "position").numbered(
        _build_report_lines(variants, streaks, BY_TARGET), "line_no"
    )
    status = (
        when(~col("is_valid"), "bad_argument")
        .when(col("is_stored"), "done")
        .otherwise("missing")
    )
    return (
        unique_requests.join(
            streaks.selectExpr("target", "true AS is_stored").distinct(),
            "target",
            "left",
        )
        .join(
            lines.withColumn("is_valid", lit(True)), [*variant_keys, "is_valid"], "left"
        )
        .fillna(0, ["line_no"])
        .select(
            "request_id",
            "line_no",
            "target",
            "requests",
            status.alias("status"),
            "text",
        )
    )


def requested_targets(requests: DataFrame) -> DataFrame:
    """Return the ``target`` of each request that does not specify a log file."""
    return _resolve_requests(requests).filter("NOT names_file").select("target")


def requested_logs(requests: DataFrame, log_files: DataFrame) -> DataFrame:
    """Return each requested path with its ``by_target`` and ``by_logfile`` request counts and whether it exists."""
    counts = [
        count_if(~col("names_file")).alias("by_target"),
        count_if("names_file").alias("by_logfile"),
    ]
    collected = log_files.selectExpr("file_path", "true AS is_collected")
    return (
        _resolve_requests(requests)
        .groupBy("file_path")
        .agg(*counts)
        .join(collected, "file_path", "left")
        .fillna(False)
    )


def _build_report_lines(
    variants: DataFrame, streaks: DataFrame, order: Order
) -> DataFrame:
    """Build ``position`` and ``text`` rows for each report variant, reusing a log's outages across thresholds."""
    log_keys = list(order.keys)
    variant_keys = [*order.keys, *_OPTIONS]
    outages = (
        find_outages_in_streaks(streaks, 1, order)
        .join(variants, log_keys)
        .filter("fails >= min_fails")
    )
    is_detail = col("mode") == "detail"
    return (
        outage_entries(outages.filter(is_detail), variant_keys)
        .unionByName(
            period_entries(outages.filter(~is_detail), variant_keys, col("mode"))
        )
        .unionByName(
            totals_entries(streaks, log_keys).join(
                variants.filter(~is_detail), log_keys
            )
        )
    )


def _resolve_requests(requests: DataFrame) -> DataFrame:
    """Apply defaults to each request and validate its arguments."""
    coarse = col("coarse")
    min_fails = coalesce("min_fails", lit(MIN_FAILS))
    logfile = nullif("logfile", lit(""))
    target = coalesce("target", lit(DEFAULT_TARGET))
    return requests.select(
        "request_id",
        target.alias("target"),
        concat("work_dir", lit("/"), coalesce(logfile, log_file_name(target))).alias(
            "file_path"
        ),
        logfile.isNotNull().alias("names_file"),
        min_fails.alias("min_fails"),
        coalesce(coarse, lit("detail")).alias("mode"),
        ((min_fails >= 1) & (coarse.isNull() | coarse.isin(*PERIOD_LENGTHS))).alias(
            "is_valid"
        ),
    )


def _check_arguments(min_fails: int, coarse: str | None) -> None:
    validate_min_fails(min_fails)
    if coarse is not None:
        validate_granularity(coarse)


def _report_file_name(log_key: str) -> Column:
    return concat(log_key, lit(_REPORT_SUFFIX))
