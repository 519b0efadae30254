"""Daily reports maintained from a stream of full log file copies."""

from pyspark.sql import DataFrame, SparkSession

from probelake.operators.bodies import (
    UNREADABLE_COPY_SCHEMA,
    explode_lines,
    get_newer_copies,
    with_unreadable_reason,
)
from probelake.operators.ordering import Order
from probelake.operators.reports import report_lines
from probelake.sources.scratch import materialize
from probelake.sources.store import KeyedTable, Table
from probelake.streaming.job import Batch, StreamingJob

_BY_COPY = Order(("copy_id",), "seq")


class FileReports(StreamingJob):
    """Build each file's daily report from its latest readable copy. Copies may arrive in any order.

    A report is fully written under its copy ID before the ``current`` table is updated to point
    to it, so it replaces the previous report atomically.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.unreadable = Table(spark, f"{folder}/unreadable", UNREADABLE_COPY_SCHEMA)
        self._reports = Table(
            spark, f"{folder}/reports", "copy_id bigint, line_no bigint, text string"
        )
        self._current = KeyedTable(
            spark,
            f"{folder}/current",
            "file_path string, copied_at timestamp_ntz, copy_id bigint",
            ["file_path"],
        )

    def apply(self, batch: Batch) -> None:
        copies = with_unreadable_reason(batch.rows)
        self.unreadable.append(copies.dropna(subset="reason"), batch.label)
        newer_copies = materialize(
            get_newer_copies(copies, self._current.read(before=batch.label))
        )
        lines = explode_lines(
            copies.join(newer_copies, "copy_id", "left_semi"), "copy_id"
        )
        self._reports.append(
            report_lines(lines, coarse="day", order=_BY_COPY), batch.label
        )
        self._current.merge(newer_copies, batch.label)

    def result(self) -> DataFrame:
        current_copies = self._current.read()
        return (
            self._reports.read()
            .join(current_copies, "copy_id")
            .select("file_path", "line_no", "copy_id", "text")
        )
