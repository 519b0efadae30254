"""Data quality checks for log lines, collected files and message delivery."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lag,
    lead,
    length,
    lit,
    octet_length,
    struct,
    when,
)

from probelake.functions import clock, files
from probelake.functions import lines as parse
from probelake.functions.aggregates import sum_columns
from probelake.operators.bodies import (
    extract_metadata_and_lines,
    with_unreadable_reason,
)
from probelake.operators.feed import deduplicate_messages, timestamp_messages
from probelake.operators.logs import with_flags
from probelake.operators.ordering import CHUNK, Order, running_min
from probelake.operators.streaks import BY_TARGET, is_probe


def log_quality(log: DataFrame) -> DataFrame:
    """Count the lines with each data quality issue per target. A line may have several issues."""
    line = col("line")
    window = BY_TARGET.within_chunk
    checks = {
        "unstamped": col("stamp").isNull(),
        "bad_stamps": col("stamp").isNotNull()
        & clock.parse_timestamp_seconds(col("stamp")).isNull(),
        "blank": col("stamp").isNull() & line.rlike(r"^[ \t]*\z"),
        "repeated": col("is_repeat"),
        "ambiguous": col("is_failure") & col("is_success"),
        "unrecognized": ~is_probe(),
        "with_nul": line.contains("\0"),
    }
    flagged = BY_TARGET.split(log.select("target", "seq", "line")).withColumns(
        {
            "is_repeat": line == lag(line).over(window),
            "is_last": lead("seq").over(window).isNull(),
        }
    )
    # Keep each chunk's first and last line as separate rows to detect repeats across chunk boundaries.
    is_first = col("is_repeat").isNull()
    boundary = when(
        is_first | col("is_last"), struct("seq", "line", is_first.alias("is_first"))
    )
    partial_counts = (
        with_flags(flagged.withColumn("stamp", parse.stamp(line)))
        .groupBy("target", CHUNK, boundary.alias("edge"))
        .agg(
            count("*").alias("lines"),
            *[count_if(condition).alias(name) for name, condition in checks.items()],
            F.max(length(line)).alias("longest_line"),
        )
    )
    previous_line = lag("edge.line").over(
        Window.partitionBy("target").orderBy("edge.seq")
    )
    boundary_repeats = when(
        col("edge.is_first") & (col("edge.line") == previous_line), 1
    ).otherwise(0)
    return (
        partial_counts.withColumn("repeated", col("repeated") + boundary_repeats)
        .groupBy("target")
        .agg(
            *sum_columns("lines", *checks), F.max("longest_line").alias("longest_line")
        )
    )


def unknown_messages(log: DataFrame) -> DataFrame:
    """Count the lines that are neither losses nor replies by message template (``shape``)."""
    line = col("line")
    return (
        log.filter(parse.status(line) == parse.OTHER)
        .groupBy(parse.shape(line, col("target")).alias("shape"))
        .agg(count("*").alias("lines"), count_distinct("target").alias("targets"))
    )


def audit_files(log_files: DataFrame) -> DataFrame:
    """Report whether each collected file is readable and how many of its lines are usable."""
    line = col("line")
    text = col("body").cast("string")
    reason = col("reason")
    metrics = {
        "size_bytes": octet_length("body").cast("long"),
        "has_bom": when(reason.isNull(), text.startswith(files.BYTE_ORDER_MARK)),
        "ends_mid_line": when(reason.isNull(), files.ends_mid_line(text)),
    }
    metadata, lines = extract_metadata_and_lines(
        with_unreadable_reason(log_files).withColumns(metrics), "reason", *metrics
    )
    counts = lines.groupBy("file_path").agg(
        count("*").alias("lines"),
        count_if(parse.has_stamp(line)).alias("stamped_lines"),
        count_if(parse.status(line) != parse.OTHER).alias("probes"),
    )
    content_status = (
        when(col("size_bytes") == 0, "empty")
        .when(col("probes") > 0, "ok")
        .otherwise("no_probes")
    )
    return metadata.join(counts, "file_path", "left").select(
        "file_path",
        files.target_of(col("file_path")).alias("target"),
        coalesce(reason, content_status).alias("status"),
        "size_bytes",
        *[
            when(reason.isNull(), coalesce(name, lit(0))).alias(name)
            for name in counts.columns[1:]
        ],
        "has_bom",
        "ends_mid_line",
    )


def audit_deliveries(feed: DataFrame) -> DataFrame:
    """Summarize duplicate, missing, rejected, out-of-order and delayed messages per target."""
    received = clock.to_decimal_seconds(col("received_at"))
    flagged = timestamp_messages(feed).withColumn(
        "is_rejected", col("reason").isNotNull()
    )
    messages = deduplicate_messages(flagged).select(
        "target",
        "seq",
        bitwise_not("seq").alias("countdown"),
        "deliveries",
        "is_rejected",
        received.alias("received"),
        (received - clock.to_decimal_seconds(col("observed_at")))
        .cast("double")
        .alias("delay"),
    )
    windowed = Order(("target",), "countdown").running(
        messages, successor_received=running_min("received").before_row()
    )
    expected_count = F.max("seq").cast("decimal(20,0)") - F.min("seq") + 1
    return windowed.groupBy("target").agg(
        F.sum("deliveries").alias("deliveries"),
        count("*").alias("messages"),
        (expected_count - count("*")).cast("long").alias("missing"),
        count_if("is_rejected").alias("rejected"),
        count_if(col("delay").isNull()).alias("untimed"),
        count_if(col("successor_received") < col("received")).alias("out_of_order"),
        F.max("delay").alias("max_delay_seconds"),
    )
