"""Monitor jobs that ingest a live feed of probe output into a log store or plain text logs."""

from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, lit, struct

from probelake.functions.clock import to_epoch_seconds
from probelake.functions.files import log_file_name
from probelake.functions.frames import before
from probelake.jobs.log_store import LogStore
from probelake.jobs.transfer import read_export
from probelake.sources import folders
from probelake.sources.filesystem import Folder
from probelake.sources.store import Table
from probelake.streaming.job import Batch, FeedJob, StreamingJob


class Monitor(StreamingJob):
    """Timestamp each message and append it to a log store, and to ``echo`` as plain text for tailing.

    Messages that cannot form a single log line are quarantined in the store with a reason. The store
    deduplicates messages, so replayed batches and overlapping backfills add no duplicates.
    """

    def __init__(self, spark: SparkSession, folder: str, store: LogStore):
        super().__init__(spark, folder)
        self.store = store
        self.echo = Table(spark, f"{folder}/echo", "line string", "text")
        store.lines.folder.create(may_exist=True)

    def apply(self, batch: Batch) -> None:
        self.store.append_live(batch.rows, batch.label)
        # If the monitor stopped and lost its checkpoint, an earlier write may be missing from the echo table.
        pending_labels = takewhile(
            lambda label: not self.echo.has(label), self.store.live_writes()
        )
        for label in reversed(list(pending_labels)):
            self.echo.append(self.store.read_live(label), label)

    def result(self) -> DataFrame:
        return self.store.read_live()


class TextMonitor(FeedJob):
    """Append each message's line to its target's text log in both ``logs`` and ``echo``, in arrival order.

    Both folders use the export layout, and ``logs`` may be seeded from an export. Each batch adds part
    files to the affected logs, and replaying it produces identical files.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.logs = f"{folder}/logs"
        self.echo = f"{folder}/echo"
        for output_dir in (self.logs, self.echo):
            Folder(spark, output_dir).create(may_exist=True)

    def update(self, batch: Batch) -> None:
        lines = batch.rows.withColumn("second", to_epoch_seconds(col("received_at")))
        line_offset = F.sum("count").over(
            before(Window.partitionBy("target").orderBy("second"))
        )
        part = floor(coalesce(line_offset, lit(0)) / folders.PART_LINES)
        part_assignments = (
            lines.groupBy("target", "second").count().withColumn("part", part)
        )
        output_lines = lines.join(part_assignments, ["target", "second"]).select(
            log_file_name(col("target")).alias("file_path"),
            "part",
            struct("received_at", "seq").alias("position"),
            col("line").alias("text"),
        )
        self.side_by_side(
            lambda: folders.append_to_logs(output_lines, self.logs, batch.number + 1),
            lambda: folders.append_to_logs(output_lines, self.echo, batch.number + 1),
        )

    def result(self) -> DataFrame:
        return read_export(self.spark, self.logs)
