"""A persisted outage table, updated incrementally from appended log lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from probelake.operators.outages import MIN_FAILS, OUTAGE_SCHEMA, validate_min_fails
from probelake.operators.progress import (
    CURSOR_SCHEMA,
    advance_cursors,
    resume_from_cursors,
)
from probelake.operators.streaks import compact_log, filter_after_seq
from probelake.sources.scratch import scratch_scope
from probelake.sources.store import KeyedTable


class OutageTable:
    """A folder with the ``outages`` table and a ``cursors`` table that tracks each log's read position."""

    def __init__(self, spark: SparkSession, folder: str, min_fails: int = MIN_FAILS):
        self.min_fails = validate_min_fails(min_fails)
        self.outages = KeyedTable(
            spark, f"{folder}/outages", OUTAGE_SCHEMA, ["target", "start_seq"]
        )
        self.cursors = KeyedTable(spark, f"{folder}/cursors", CURSOR_SCHEMA, ["target"])

    def update(self, new_lines: DataFrame) -> None:
        """Upsert closed, extended and new outages from the given log lines, skipping lines already processed.

        Cursors are committed last, so an interrupted update is safe to retry.
        """
        cursors = self.cursors.read()
        streaks = compact_log(new_lines).join(
            cursors.selectExpr("target", "last_seq AS read_seq"), "target", "left"
        )
        unprocessed = filter_after_seq(streaks, col("read_seq")).drop("read_seq")
        with scratch_scope():
            progress = advance_cursors(
                resume_from_cursors(unprocessed, cursors), self.min_fails
            )
            self.outages.merge(progress.outages)
            self.cursors.merge(progress.cursors)
