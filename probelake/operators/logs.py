"""Line-level log parsing: status, timestamps and measurements."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from probelake.functions import clock
from probelake.functions import lines as parse
from probelake.operators.streaks import explode_streaks, find_streaks


def with_flags(lines: DataFrame) -> DataFrame:
    """Add ``is_failure``, ``is_success`` and ``status`` to any DataFrame with a ``line`` column."""
    line = col("line")
    flagged = lines.withColumns(
        {"is_failure": parse.is_failure(line), "is_success": parse.is_success(line)}
    )
    return flagged.withColumn(
        "status", parse.status_from_flags(col("is_failure"), col("is_success"))
    )


def classify_lines(log: DataFrame) -> DataFrame:
    """Label every line 'fail', 'ok' or 'other'. A line that is both a loss and a reply is labelled 'fail'."""
    return with_flags(log).select("target", "seq", "is_failure", "is_success", "status")


def extract_timestamps(log: DataFrame) -> DataFrame:
    """Extract each line's timestamp as raw text and, if valid, as a parsed timestamp."""
    timestamps = log.select("target", "seq", parse.stamp(col("line")).alias("ts_text"))
    return timestamps.withColumn(
        "stamped_at", clock.to_timestamp(clock.parse_timestamp_seconds(col("ts_text")))
    )


def fill_timestamps(log: DataFrame) -> DataFrame:
    """Forward-fill timestamps, so a line without one inherits the most recent preceding timestamp."""
    return explode_streaks(find_streaks(log)).select(
        "target",
        "seq",
        when(col("is_stamped"), col("stamp")).alias("ts_text"),
        col("stamp").alias("effective_ts"),
        clock.to_timestamp(col("time")).alias("line_time"),
    )


def failure_lines(log: DataFrame) -> DataFrame:
    """Return the loss lines with their reason and ICMP sequence number."""
    line = col("line")
    return log.filter(parse.is_failure(line)).select(
        "target",
        "seq",
        parse.loss_reason(line).alias("reason"),
        parse.icmp_seq(line).alias("icmp_seq"),
        "line",
    )


def success_lines(log: DataFrame) -> DataFrame:
    """Parse the reply lines into typed columns. ``is_sample`` flags valid latency samples."""
    line = col("line")
    replies = log.filter(parse.is_success(line)).withColumns(
        {
            "icmp_seq": parse.icmp_seq(line),
            "ttl": parse.ttl(line),
            "rtt_ms": parse.rtt_ms(line),
            "is_duplicate": parse.is_duplicate(line),
        }
    )
    is_sample = (
        col("rtt_ms").isNotNull() & ~col("is_duplicate") & ~parse.is_failure(line)
    )
    return replies.select(
        "target",
        "seq",
        "icmp_seq",
        "ttl",
        "rtt_ms",
        "is_duplicate",
        is_sample.alias("is_sample"),
    )
