"""Tracking of processed feed messages for deduplication across batches.

Streaming ``dropDuplicates`` would keep an arbitrary duplicate within a batch and retain one state row
per message indefinitely, since late messages must not be dropped by a watermark. The ledger is a
persisted bitmap with one bit per message, in words of 64 consecutive sequence numbers. Keying by word
also distributes a hot target across tasks. A batch reads only the files containing the words it needs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_or, expr

from probelake.operators.feed import deduplicate_messages, timestamp_messages
from probelake.partitioning import enable_shuffle_reuse
from probelake.sources.store import KeyedTable

_WORD, _BIT = "seq >> 6", "1L << int(seq & 63)"


class DeduplicationLedger(KeyedTable):
    """A bitmap of the ``(target, seq)`` keys of all processed messages, whether accepted or rejected."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark, path, "target string, word bigint, bits bigint", ["target", "word"]
        )

    def new_messages(
        self, deliveries_df: DataFrame, before: str | None = None
    ) -> DataFrame:
        """Return the first delivery of each unprocessed message, timestamped by `timestamp_messages`."""
        messages_df = enable_shuffle_reuse(deduplicate_messages(deliveries_df))
        word_keys_df = messages_df.selectExpr("target", f"{_WORD} AS word").distinct()
        processed_df = self.read(before, word_keys_df).withColumnRenamed(
            "target", "taken_target"
        )
        is_processed = expr(
            f"target = taken_target AND {_WORD} = word AND ({_BIT}) & bits != 0"
        )
        return timestamp_messages(
            messages_df.join(processed_df, is_processed, "left_anti")
        )

    def record(self, messages_df: DataFrame, label: str = "") -> None:
        """Mark the messages with these ``(target, seq)`` keys as processed."""
        self.accumulate(
            messages_df.selectExpr("target", f"{_WORD} AS word", f"{_BIT} AS bits"),
            label,
            bits=bit_or,
        )
