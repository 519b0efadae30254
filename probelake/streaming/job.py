"""Base classes for streaming jobs with checkpointing and idempotent writes."""

from abc import ABC, abstractmethod
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from probelake.operators.feed import REJECTED_SCHEMA, filter_accepted, rejected
from probelake.sources.ledger import DeduplicationLedger
from probelake.sources.scratch import materialize, scratch_scope
from probelake.sources.store import Table


class Batch(NamedTuple):
    """A micro-batch. When replayed after a restart, it has the same rows, number and label."""

    rows: DataFrame
    number: int
    label: str


class StreamingJob(ABC):
    """Base class for jobs that store their checkpoint and tables in one folder.

    `apply` tags each write with the batch label and reads each table as it was before that
    label. If a batch fails at any point, replaying it performs only the missing writes.
    All state lives in those tables: a replay that skips every write would not commit Spark's state store.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def apply(self, batch: Batch) -> None:
        """Update the job's tables with one batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's current result from its tables."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Trigger a batch every ``interval``, such as '1 minute'. If omitted, process available data and stop."""
        writer = stream.writeStream.foreachBatch(self._run_batch)
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            writer.option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        with scratch_scope():
            self.apply(Batch(batch_df, batch_id, f"{query_id}-{batch_id}"))

    def side_by_side(self, *steps: Callable[[], object]) -> None:
        """Run independent steps concurrently, as a small write leaves most cores idle. Raise only after all finish."""
        inherit_properties = inheritable_thread_target(self.spark)
        with ThreadPoolExecutor(len(steps)) as pool:
            futures = [
                pool.submit(copy_context().run, inherit_properties(step))
                for step in steps
            ]
        for future in futures:
            future.result()


class FeedJob(StreamingJob):
    """Base class for raw feed jobs. Deduplicates messages and quarantines invalid ones in ``rejected``.

    Batches must arrive in ``received_at`` order; rows within a batch may be in any order.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.rejected = Table(spark, f"{folder}/rejected", REJECTED_SCHEMA)
        self._taken = DeduplicationLedger(spark, f"{folder}/taken")

    def apply(self, batch: Batch) -> None:
        messages = materialize(
            self._taken.new_messages(batch.rows, before=batch.label), self.spark
        )
        self.side_by_side(
            lambda: self._taken.record(messages, batch.label),
            lambda: self.rejected.append(rejected(messages), batch.label),
            lambda: self.update(batch._replace(rows=filter_accepted(messages))),
        )

    @abstractmethod
    def update(self, batch: Batch) -> None:
        """Process new accepted messages with columns ``target``, ``seq``, ``received_at``, ``time`` and ``line``."""
