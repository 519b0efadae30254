"""Streaming jobs on the raw feed, where messages can be late, out of order or duplicated.

These jobs accept arbitrarily late data, so they use no watermark. State is persisted in tables
keyed by target and by sequence number or time. A batch reads only the files that its messages can
affect for each target, so one outlier target does not widen the scan range of the others.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    when,
    window,
)

from probelake.functions import clock
from probelake.functions import lines as parse
from probelake.functions.wording import percent
from probelake.operators.inventory import with_inventory_columns
from probelake.operators.logs import with_flags
from probelake.operators.outages import (
    MIN_FAILS,
    OUTAGE_SCHEMA,
    validate_min_fails,
    find_outages_in_streaks,
)
from probelake.operators.progress import resume_from_cursors
from probelake.operators.spans import merge_spans
from probelake.operators.streaks import (
    COMPACT_SCHEMA,
    compact_log,
    is_loss,
    is_probe,
    is_reply,
)
from probelake.partitioning import enable_shuffle_reuse
from probelake.sources.scratch import materialize
from probelake.sources.store import KeyedTable, Table
from probelake.streaming.job import Batch, FeedJob


class FeedOutages(FeedJob):
    """Maintain an outage table as late messages create, extend, split or close outages.

    Each batch recomputes a target's loss runs only from its first new probe onward. The only earlier
    state needed is the run in progress at that point, which is summarized by a count. A target
    that has been down for months therefore costs no more to process than a healthy one.
    """

    def __init__(self, spark: SparkSession, folder: str, min_fails: int = MIN_FAILS):
        super().__init__(spark, folder)
        self.min_fails = validate_min_fails(min_fails)
        self.outages = KeyedTable(
            spark, f"{folder}/outages", OUTAGE_SCHEMA, ["target", "start_seq"]
        )
        self._streaks = KeyedTable(
            spark, f"{folder}/streaks", COMPACT_SCHEMA, ["target", "seq"]
        )
        self._closed_runs = KeyedTable(
            spark, f"{folder}/closed_runs", OUTAGE_SCHEMA, ["target", "end_seq"]
        )
        self._open_runs = KeyedTable(
            spark, f"{folder}/open_runs", OUTAGE_SCHEMA, ["target"]
        )

    def update(self, batch: Batch) -> None:
        label = batch.label
        new_streaks = materialize(compact_log(batch.rows).filter(is_probe()))
        key_ranges = new_streaks.groupBy("target").agg(F.min("seq").alias("low"))
        later_streaks = self._streaks.read(label, key_ranges)
        old_runs = materialize(
            self._closed_runs.read(label, key_ranges).union(
                self._open_runs.read(label, key_ranges.drop("low"))
            )
        )
        runs = materialize(
            find_outages_in_streaks(
                resume_from_cursors(
                    new_streaks.unionByName(later_streaks),
                    self._rewound(old_runs, later_streaks),
                ),
                min_fails=1,
            )
        )
        is_open = col("is_open")
        is_outage = col("fails") >= self.min_fails
        self.side_by_side(
            lambda: self._streaks.merge(new_streaks, label),
            lambda: self._closed_runs.revise(
                old_runs.filter(~is_open), runs.filter(~is_open), label
            ),
            lambda: self._open_runs.revise(
                old_runs.filter(is_open), runs.filter(is_open), label
            ),
            lambda: self.outages.revise(
                old_runs.filter(is_outage), runs.filter(is_outage), label
            ),
        )

    def result(self) -> DataFrame:
        return self.outages.read()

    @staticmethod
    def _rewound(runs: DataFrame, later_streaks: DataFrame) -> DataFrame:
        """Return a cursor for each target's earliest run, after subtracting the losses in ``later_streaks``."""
        retractions = later_streaks.filter(is_loss()).selectExpr(
            "target", "-lines AS fails"
        )
        first_loss = min_by(struct("start_seq", "start_ts"), "start_seq").alias("run")
        by_target = runs.unionByName(retractions, allowMissingColumns=True).groupBy(
            "target"
        )
        partial_runs = by_target.agg(F.sum("fails").alias("fails"), first_loss)
        return partial_runs.filter("fails > 0").selectExpr(
            "target",
            "fails",
            "run.*",
            "run.start_seq AS last_seq",
            "run.start_ts AS last_ts",
        )


class StatusBoard(FeedJob):
    """Classify each target as 'up', 'wavering' or 'down' based on the losses since its latest reply.

    A late reply can fall between those losses, so the ``recent`` table retains a target's streaks
    from its latest reply onward, until a newer reply supersedes them.
    """

    def __init__(self, spark: SparkSession, folder: str, min_fails: int = MIN_FAILS):
        super().__init__(spark, folder)
        self.min_fails = validate_min_fails(min_fails)
        schema = (
            "target string, state string, fails bigint, last_seq bigint, last_probe_at timestamp_ntz,"
            " last_ok_at timestamp_ntz, recent_from bigint"
        )
        self.board = KeyedTable(spark, f"{folder}/board", schema, ["target"])
        self._recent = KeyedTable(
            spark, f"{folder}/recent", COMPACT_SCHEMA, ["target", "seq"]
        )

    def update(self, batch: Batch) -> None:
        new_streaks = enable_shuffle_reuse(compact_log(batch.rows).filter(is_probe()))
        key_ranges = self.board.read(before=batch.label).selectExpr(
            "target", "recent_from AS low"
        )
        old_streaks = self._recent.read(
            batch.label,
            new_streaks.select("target").distinct().join(key_ranges, "target", "left"),
        )
        streaks = new_streaks.withColumn("is_new", lit(True)).unionByName(
            old_streaks.withColumn("is_new", lit(False))
        )
        latest_replies = (
            streaks.filter(is_reply())
            .groupBy("target")
            .agg(F.max("seq").alias("newest_reply"))
        )
        is_new = col("is_new")
        is_superseded = col(KeyedTable.DELETED)
        flagged_streaks = materialize(
            streaks.join(latest_replies, "target", "left")
            .withColumn(
                KeyedTable.DELETED, (col("seq") < col("newest_reply")).eqNullSafe(True)
            )
            .filter(~(is_new & is_superseded))
        )
        self.side_by_side(
            lambda: self._recent.merge(
                flagged_streaks.filter(is_new | is_superseded), batch.label
            ),
            lambda: self.board.merge(
                self._states(flagged_streaks.filter(~is_superseded)), batch.label
            ),
        )

    def result(self) -> DataFrame:
        return self.board.read().drop("recent_from")

    def _states(self, recent_streaks: DataFrame) -> DataFrame:
        fails = F.sum("lost")
        probe_ts = clock.to_timestamp(clock.parse_timestamp_seconds(col("last_stamp")))
        return recent_streaks.groupBy("target").agg(
            when(fails == 0, "up")
            .when(fails < self.min_fails, "wavering")
            .otherwise("down")
            .alias("state"),
            fails.alias("fails"),
            F.max("last_seq").alias("last_seq"),
            max_by(probe_ts, "seq").alias("last_probe_at"),
            F.max(when(is_reply(), probe_ts)).alias("last_ok_at"),
            F.min("seq").alias("recent_from"),
        )


class LossWindows(FeedJob):
    """Aggregate packet loss per provider over sliding windows of ``minutes``, with a one-minute slide."""

    def __init__(
        self, spark: SparkSession, folder: str, targets: DataFrame, minutes: int = 5
    ):
        super().__init__(spark, folder)
        self.targets = targets
        self.minutes = minutes
        schema = (
            "provider string, window_start timestamp_ntz, probes bigint, lost bigint"
        )
        self.windows = KeyedTable(
            spark, f"{folder}/windows", schema, ["provider", "window_start"]
        )

    def update(self, batch: Batch) -> None:
        minute = clock.floor_to(col("time"), clock.MINUTE).alias("minute")
        counts = [count("*").alias("probes"), count_if(is_loss()).alias("lost")]
        per_target = (
            with_flags(batch.rows)
            .filter(is_probe())
            .groupBy("target", minute)
            .agg(*counts)
        )
        windows = window(
            clock.to_timestamp(col("minute")), f"{self.minutes} minutes", "1 minute"
        )
        increments = with_inventory_columns(
            per_target, self.targets, "provider"
        ).withColumn("window_start", windows["start"])
        self.windows.accumulate(increments, batch.label, probes=F.sum, lost=F.sum)

    def result(self) -> DataFrame:
        return self.windows.read().withColumn(
            "loss_pct", percent(col("lost"), col("probes"))
        )


class MonitorActivity(FeedJob):
    """Sessionize each monitor's messages, allowing gaps of at most ``max_gap`` seconds within a session."""

    def __init__(self, spark: SparkSession, folder: str, max_gap: int = 60):
        super().__init__(spark, folder)
        self.max_gap = max_gap
        schema = "target string, active_from timestamp_ntz, active_to timestamp_ntz, messages bigint"
        # Key by end time so the scan can skip sessions that ended before a batch's messages.
        self.stretches = KeyedTable(
            spark, f"{folder}/stretches", schema, ["target", "active_to"]
        )

    def update(self, batch: Batch) -> None:
        time = col("time")
        buckets = batch.rows.groupBy(
            "target", clock.floor_to(time, self.max_gap + 1).alias("slot")
        )
        new_spans = buckets.agg(
            F.min(time).alias("start"),
            F.max(time).alias("end"),
            count("*").alias("messages"),
        )
        new_spans = materialize(new_spans.drop("slot"))
        key_ranges = new_spans.groupBy("target").agg(
            clock.to_timestamp(F.min("start") - self.max_gap).alias("low")
        )
        old_sessions = self.stretches.read(keys=key_ranges)
        start, end = (
            clock.to_epoch_seconds(col(name)) for name in ("active_from", "active_to")
        )
        spans = new_spans.unionByName(
            old_sessions.select(
                "target", start.alias("start"), end.alias("end"), "messages"
            )
        )
        merged_sessions = merge_spans(
            materialize(spans), ["target"], self.max_gap, sums=["messages"]
        ).select(
            "target",
            clock.to_timestamp(col("start")).alias("active_from"),
            clock.to_timestamp(col("end")).alias("active_to"),
            "messages",
        )
        self.stretches.revise(old_sessions, merged_sessions, batch.label)

    def result(self) -> DataFrame:
        return self.stretches.read()


class LateReplies(FeedJob):
    """Join each 'no answer yet' message to replies for the same packet at most ``max_delay`` seconds later."""

    def __init__(self, spark: SparkSession, folder: str, max_delay: int = 10):
        super().__init__(spark, folder)
        self.max_delay = max_delay
        self.pairs = Table(
            spark,
            f"{folder}/pairs",
            "target string, loss_seq bigint, reply_seq bigint, icmp_seq int, delay_seconds bigint",
        )
        schema = (
            "target string, time bigint, seq bigint, icmp_seq int, is_waiting boolean"
        )
        self._packets = KeyedTable(
            spark, f"{folder}/packets", schema, ["target", "time", "seq"]
        )

    def update(self, batch: Batch) -> None:
        line, delay = col("line"), self.max_delay
        is_waiting = when(parse.status(line) == parse.OK, False).when(
            parse.loss_reason(line) == "no_answer", True
        )
        parsed_columns = [
            parse.icmp_seq(line).alias("icmp_seq"),
            is_waiting.alias("is_waiting"),
        ]
        new_packets = materialize(
            batch.rows.select("target", "time", "seq", *parsed_columns)
        ).dropna()
        key_ranges = new_packets.groupBy("target").agg(
            (F.min("time") - delay).alias("low"), (F.max("time") + delay).alias("high")
        )
        old_packets = self._packets.read(batch.label, key_ranges).withColumn(
            "is_new", lit(False)
        )
        pairs = self._new_pairs(
            old_packets.unionByName(new_packets.withColumn("is_new", lit(True)))
        )
        self.side_by_side(
            lambda: self.pairs.append(pairs, batch.label),
            lambda: self._packets.merge(new_packets, batch.label),
        )

    def result(self) -> DataFrame:
        return self.pairs.read()

    def _new_pairs(self, packets: DataFrame) -> DataFrame:
        """Return new loss/reply pairs. The join key includes a time bucket because ``icmp_seq`` resets on restart."""
        time = col("time")
        bucket_size = self.max_delay + 1
        buckets = sequence(
            clock.floor_to(time, bucket_size), time + self.max_delay, lit(bucket_size)
        )
        losses = (
            packets.filter("is_waiting")
            .withColumn("slot", explode(buckets))
            .alias("loss")
        )
        replies = (
            packets.filter(~col("is_waiting"))
            .withColumn("slot", clock.floor_to(time, bucket_size))
            .alias("reply")
        )
        return (
            losses.join(replies, ["target", "icmp_seq", "slot"])
            .filter("reply.seq > loss.seq AND (loss.is_new OR reply.is_new)")
            .withColumn("delay_seconds", col("reply.time") - col("loss.time"))
            .filter(col("delay_seconds").between(0, self.max_delay))
            .selectExpr(
                "target",
                "loss.seq AS loss_seq",
                "reply.seq AS reply_seq",
                "icmp_seq",
                "delay_seconds",
            )
        )
