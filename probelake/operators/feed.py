"""Convert raw deliveries of probe output into timestamped log lines.

A message is keyed by ``(target, seq)``. It may be delivered more than once, in which case only
the earliest delivery is kept.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, count, lit, min_by, rtrim, when

from probelake.functions import clock
from probelake.operators.ordering import Order

REJECTED_SCHEMA = "target string, seq bigint, message string, reason string"


def message_time() -> Column:
    """Return the event time in epoch seconds: the collector's ``observed_at``, falling back to ``received_at``."""
    return clock.to_epoch_seconds(coalesce("observed_at", "received_at"))


def deduplicate_messages(deliveries: DataFrame) -> DataFrame:
    """Keep the earliest delivery of each message and add a ``deliveries`` count."""
    first_values = [
        min_by(name, "received_at").alias(name)
        for name in deliveries.drop("target", "seq").columns
    ]
    return deliveries.groupBy("target", "seq").agg(
        *first_values, count("*").alias("deliveries")
    )


def timestamp_messages(messages: DataFrame) -> DataFrame:
    """Add ``time`` and either a formatted log ``line`` or a rejection ``reason`` to each message."""
    message = col("message")
    # Trimming scans the whole string, so apply it only to the few messages that need it.
    text = when(
        message.endswith("\n") | message.endswith("\r"), rtrim(message, lit("\r\n"))
    ).otherwise(message)
    reason = when(text.isNull(), "no_text").when(
        text.contains("\n") | text.contains("\r"), "line_break"
    )
    line = concat(lit("["), clock.format_timestamp(col("time")), lit("] "), text)
    validated = messages.withColumns({"time": message_time(), "reason": reason})
    return validated.withColumn("line", when(col("reason").isNull(), line))


def filter_accepted(messages: DataFrame) -> DataFrame:
    """Return valid timestamped messages with ``target``, ``seq``, ``received_at``, ``time`` and ``line``."""
    return messages.filter(col("reason").isNull()).select(
        "target", "seq", "received_at", "time", "line"
    )


def rejected(messages: DataFrame) -> DataFrame:
    """Return the timestamped messages that failed validation, in `REJECTED_SCHEMA`."""
    return messages.filter(col("reason").isNotNull()).select(
        "target", "seq", "message", "reason"
    )


def assign_sequence_numbers(lines: DataFrame, last_seqs: DataFrame) -> DataFrame:
    """Assign ``seq`` in ``feed_seq`` order, continuing after each target's ``last_seq`` or starting at 1."""
    return Order(("target",), "feed_seq").numbered(
        lines, "seq", after=last_seqs.selectExpr("target", "last_seq AS seq")
    )
