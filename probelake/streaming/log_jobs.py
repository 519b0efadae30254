"""Streaming jobs on an append-only log of ``(target, seq, line)`` rows."""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit

from probelake.functions.wording import PERIOD_LENGTHS, period_of
from probelake.operators.availability import packet_totals, with_availability
from probelake.operators.outages import MIN_FAILS, validate_min_fails
from probelake.operators.progress import (
    CURSOR_SCHEMA,
    IncrementalResult,
    advance_cursors,
    alerts,
    resume_from_cursors,
    with_alarm,
)
from probelake.operators.reports import with_totals_text
from probelake.operators.streaks import compact_log
from probelake.sources.store import KeyedTable, Table
from probelake.streaming.job import Batch, StreamingJob


class Totals(StreamingJob):
    """Maintain each target's packet counts, availability and totals line. Lines may arrive in any order."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.totals = KeyedTable(
            spark,
            f"{folder}/totals",
            "target string, ok bigint, lost bigint",
            ["target"],
        )

    def apply(self, batch: Batch) -> None:
        self.totals.accumulate(
            packet_totals(batch.rows), batch.label, ok=F.sum, lost=F.sum
        )

    def result(self) -> DataFrame:
        return with_totals_text(with_availability(self.totals.read()))


class LossTrackingJob(StreamingJob):
    """Base class for jobs that track loss runs. Fails unless each target's ``seq`` increases across batches."""

    def __init__(self, spark: SparkSession, folder: str, min_fails: int = MIN_FAILS):
        super().__init__(spark, folder)
        self.min_fails = validate_min_fails(min_fails)
        self.cursors = KeyedTable(spark, f"{folder}/cursors", CURSOR_SCHEMA, ["target"])

    def apply(self, batch: Batch) -> None:
        progress = self.detect(
            resume_from_cursors(
                compact_log(batch.rows), self.cursors.read(before=batch.label)
            )
        )
        self.side_by_side(
            lambda: self.emit(progress.outages, batch.label),
            lambda: self.cursors.merge(progress.cursors, batch.label),
        )

    def detect(self, streaks: DataFrame) -> IncrementalResult:
        """Find the outages in one batch's streaks."""
        return advance_cursors(streaks, self.min_fails)

    @abstractmethod
    def emit(self, outages: DataFrame, label: str) -> None:
        """Write the output for the outages that one batch opened, extended or closed."""


class ClosedOutages(LossTrackingJob):
    """Emit each outage exactly once, in the batch that contains its recovery."""

    def __init__(self, spark: SparkSession, folder: str, min_fails: int = MIN_FAILS):
        super().__init__(spark, folder, min_fails)
        schema = "target string, start_seq bigint, start_ts string, end_seq bigint, end_ts string, fails bigint"
        self.outages = Table(spark, f"{folder}/outages", schema)

    def emit(self, outages: DataFrame, label: str) -> None:
        self.outages.append(outages.filter("NOT is_open"), label)

    def result(self) -> DataFrame:
        return self.outages.read()


class DownAlerts(LossTrackingJob):
    """Emit an alert as soon as a loss run reaches the outage threshold, and another on recovery."""

    def __init__(self, spark: SparkSession, folder: str, min_fails: int = MIN_FAILS):
        super().__init__(spark, folder, min_fails)
        schema = "target string, seq bigint, kind string, alert_ts string, start_seq bigint, fails bigint"
        self.alerts = Table(spark, f"{folder}/alerts", schema)

    def detect(self, streaks: DataFrame) -> IncrementalResult:
        return advance_cursors(
            with_alarm(streaks, self.min_fails), self.min_fails, alarm=F.max("alarm")
        )

    def emit(self, outages: DataFrame, label: str) -> None:
        self.alerts.append(alerts(outages, self.min_fails), label)

    def result(self) -> DataFrame:
        return self.alerts.read()


class Rollups(LossTrackingJob):
    """Aggregate closed outages by start hour and start day. Periods are never finalized."""

    def __init__(self, spark: SparkSession, folder: str, min_fails: int = MIN_FAILS):
        super().__init__(spark, folder, min_fails)
        schema = "target string, granularity string, period string, first_seq bigint, outages bigint, total_fails bigint"
        self.periods = KeyedTable(
            spark, f"{folder}/periods", schema, ["target", "granularity", "period"]
        )

    def emit(self, outages: DataFrame, label: str) -> None:
        increments = (
            outages.filter("NOT is_open")
            .withColumn("granularity", explode(lit(list(PERIOD_LENGTHS))))
            .withColumn("period", period_of(col("start_ts"), col("granularity")))
            .selectExpr(
                *self.periods.key,
                "start_seq AS first_seq",
                "1L AS outages",
                "fails AS total_fails",
            )
        )
        self.periods.accumulate(
            increments, label, first_seq=F.min, outages=F.sum, total_fails=F.sum
        )

    def result(self) -> DataFrame:
        return self.periods.read()
