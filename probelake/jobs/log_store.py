"""Log storage: append probe output, read it by target and archive old lines.

Each append step is a single write that also includes its rejected messages. The deduplication
ledger and the table of last sequence numbers are derived from those writes, and are brought up to
date at the start of the next step. An interrupted step can therefore be followed by any other
step, and appends never scan historical lines.
"""

from collections.abc import Iterator, Sequence
from itertools import count, filterfalse, islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, explode, lit, pmod, when, xxhash64

from probelake.functions.aggregates import packet_counts
from probelake.functions.clock import DAY, parse_timestamp_seconds
from probelake.operators import feed as feeds
from probelake.operators.logs import with_flags
from probelake.operators.streaks import (
    compact_log,
    is_reply,
    last_time,
    count_lines_before,
)
from probelake.sources.ledger import DeduplicationLedger
from probelake.sources.scratch import (
    materialize,
    materialize_with_metric,
    scratch_scope,
)
from probelake.sources.store import WRITE_COLUMN, KeyedTable, Table

# feed_seq is the source message's sequence number, null for lines from the initial load. seq is null
# for live lines, whose position is not final because earlier messages may still arrive. message and
# reason are set only for rejected messages.
_SCHEMA = "target string, seq bigint, feed_seq bigint, line string, message string, reason string, shelf string"

# Each write is partitioned by the shelf column. Numbered lines are hash-partitioned by target.
_LIVE = "live"
_REJECTED = "rejected"
_TARGET_SHELVES = 16

_INITIAL_LOAD_LABEL = "initial"


class LogStore:
    """A folder with the ``lines`` and ``archive`` tables, plus the derived ledger and last-sequence table."""

    def __init__(self, spark: SparkSession, folder: str):
        self.lines = Table(spark, f"{folder}/lines", _SCHEMA, partition="shelf")
        self.archive = Table(
            spark,
            f"{folder}/archive",
            "target string, seq bigint, feed_seq bigint, line string",
        )
        self._taken = DeduplicationLedger(spark, f"{folder}/taken")
        self._ends = KeyedTable(
            spark, f"{folder}/ends", "target string, last_seq bigint", ["target"]
        )

    def load(self, log: DataFrame) -> None:
        """Initialize the store from an existing log, before any appends. Subsequent calls are no-ops."""
        if not self.lines.has(_INITIAL_LOAD_LABEL) and self._catch_up():
            raise ValueError(
                "a log cannot be loaded into a store that has taken messages already"
            )
        self.lines.append(_partition_for_write(log), _INITIAL_LOAD_LABEL)

    def append(self, feed: DataFrame) -> None:
        """Timestamp and append a complete feed batch, continuing each target's sequence numbers.

        Messages already ingested by `append` or `append_live` are skipped.
        """
        label = _numbered_label(self._catch_up())
        with scratch_scope():
            columns = [
                "target",
                "seq AS feed_seq",
                "line",
                "if(reason IS NULL, NULL, message) AS message",
                "reason",
            ]
            messages = materialize(self._taken.new_messages(feed).selectExpr(*columns))
            valid = messages.filter("reason IS NULL").drop("message", "reason")
            rejected = messages.filter("reason IS NOT NULL")
            numbered = feeds.assign_sequence_numbers(valid, self._ends.read())
            self.lines.append(
                _partition_for_write(
                    numbered.unionByName(rejected, allowMissingColumns=True)
                ),
                label,
            )

    def append_live(self, feed: DataFrame, batch_id: str = "") -> None:
        """Like `append`, but for a feed that is still running. Lines keep the feed's ``seq`` until `settle` runs.

        If the latest live write has the same ``batch_id``, no data is read or written.
        """
        if any(
            batch_id in self.lines.notes(label)
            for label in islice(self.live_writes(), 1)
        ):
            return
        label = _live_label(self._catch_up())
        messages = self._taken.new_messages(feed).withColumnRenamed("seq", "feed_seq")
        self.lines.append(_partition_for_write(messages), label, note=batch_id)

    def settle(self) -> None:
        """Assign final sequence numbers to live lines so they can be archived. No other lines are rewritten."""
        label = _numbered_label(self._catch_up())
        live = self._rows().filter(col("shelf") == _LIVE)
        numbered = feeds.assign_sequence_numbers(
            live.select("target", "feed_seq", "line"), self._ends.read()
        )
        self.lines.append(
            _partition_for_write(numbered),
            label,
            note="\n".join(_collect_partition_paths(live)),
        )

    def read(self, targets: Sequence[str] | DataFrame | None = None) -> DataFrame:
        """Read the log, sequencing each target's live lines in feed order after its numbered lines.

        ``targets`` is a sequence of names or a DataFrame with a ``target`` column. Both prune partitions.
        Because partitions are sorted by target, passing names also skips the row groups of other targets.
        """
        df = self._rows(targets)
        numbered = df.filter(_is_numbered()).select("target", "seq", "line")
        live = df.filter(col("shelf") == _LIVE).select("target", "feed_seq", "line")
        if next(self.live_writes(), None) is None:
            return numbered
        last_seqs = (
            self._current_ends() if targets is None else _get_last_seqs(numbered)
        )
        return numbered.unionByName(
            feeds.assign_sequence_numbers(live, last_seqs).drop("feed_seq")
        )

    def read_numbered(self, *extra_columns: str) -> DataFrame:
        """Read the lines that have a final ``seq``; ``is_new`` flags those ingested from a feed.

        ``extra_columns`` lists additional stored columns to select, such as `WRITE_COLUMN`.
        """
        numbered = self._rows().filter(_is_numbered())
        return numbered.selectExpr(
            "target", "seq", "line", "feed_seq IS NOT NULL AS is_new", *extra_columns
        )

    def read_live(self, label: str | None = None) -> DataFrame:
        """Read live lines with the feed's ``seq``: all that are not yet finalized, or those from the given write."""
        df = self._rows() if label is None else self.lines.read(label)
        return df.filter(col("shelf") == _LIVE).selectExpr(
            "target", "feed_seq AS seq", "line"
        )

    def read_rejected(self) -> DataFrame:
        """Read rejected messages with their rejection reasons."""
        rejected = self._rows().filter(col("shelf") == _REJECTED)
        return rejected.selectExpr("target", "feed_seq AS seq", "message", "reason")

    def live_writes(self) -> Iterator[str]:
        """Return the labels of live writes, newest first."""
        return filter(
            self.lines.has, map(_live_label, range(self._taken.version(), -1, -1))
        )

    def whereabouts(self) -> DataFrame:
        """Return the lineage of all stored and archived lines: ``origin``, ``origin_seq`` and current ``place``."""
        stored = (
            self._rows()
            .filter(col("shelf") != _REJECTED)
            .select(*self.archive.types, lit("store"))
        )
        return (
            self.archive.read()
            .withColumn("place", lit("archive"))
            .union(stored)
            .selectExpr(
                "target",
                "if(feed_seq IS NULL, 'probe_log', 'probe_feed') AS origin",
                "coalesce(feed_seq, seq) AS origin_seq",
                "line",
                "place",
            )
        )

    def archive_old_lines(self, retention_days: int = 14) -> DataFrame:
        """Archive the lines before each target's cutoff, and return archived and retained line counts.

        The cutoff is the last timestamped reply more than ``retention_days`` before the latest timestamp
        among numbered lines, so the retained log starts with a timestamp and outside any outage. Live lines
        are always retained. The archive is written first, then exactly the archived lines are removed, by this
        run or, if it is interrupted, by the next. Only the affected partitions are rewritten.
        """
        unused_labels = filterfalse(
            self.lines.has, (f"retention-{run}" for run in count())
        )
        if self.archive.has(label := next(unused_labels)):
            self._resume_removal(label)
            label = next(unused_labels)
        by_write = materialize(
            _get_retention_cutoffs(self.read_numbered(WRITE_COLUMN), retention_days)
        )
        candidates = by_write.filter("cut_seq IS NOT NULL")
        cutoffs = materialize(
            candidates.groupBy("target").agg(F.max("cut_seq").alias("cut_seq"))
        )
        first_lines = by_write.select(
            "target",
            "seq",
            WRITE_COLUMN,
            _target_partition(col("target")).alias("shelf"),
        )
        if partition_paths := _collect_partition_paths(
            _filter_before_cutoff(first_lines, cutoffs)
        ):
            self.archive.append(
                _filter_before_cutoff(self.lines.scan(partition_paths), cutoffs), label
            )
            self._remove_archived(label, cutoffs, partition_paths)
        return self._account(cutoffs)

    def superseded(self) -> list[str]:
        """Return the paths of partitions superseded by later writes. The store's owner can safely delete them."""
        return [
            f"{self.lines.path}/{path}"
            for path in self._replaced_places()
            if self.lines.folder.holds(path)
        ]

    def _catch_up(self) -> int:
        """Apply the latest write to the ledger and the last-sequence table, and return the next step number."""
        step = self._taken.version()
        for label, last_seqs in self._pending_ends(step).items():
            self._ends.merge(last_seqs, label)
        for label in filter(self.lines.has, (_numbered_label(step), _live_label(step))):
            self._taken.record(
                self.lines.read(label).selectExpr("target", "feed_seq AS seq")
            )
        return self._taken.version()

    def _pending_ends(self, step: int) -> dict[str, DataFrame]:
        """Return ``last_seq`` per target for each write not yet merged into the last-sequence table, keyed by label."""
        labels = filterfalse(
            self._ends.has,
            filter(self.lines.has, (_INITIAL_LOAD_LABEL, _numbered_label(step))),
        )
        return {
            label: _get_last_seqs(self.lines.read(label).filter(_is_numbered()))
            for label in labels
        }

    def _current_ends(self) -> DataFrame:
        """Return each target's ``last_seq`` without scanning historical lines or writing anything."""
        pending = self._pending_ends(self._taken.version())
        last_seqs = self._ends.read()
        for updates in pending.values():
            last_seqs = (
                last_seqs.unionByName(updates)
                .groupBy("target")
                .agg(F.max("last_seq").alias("last_seq"))
            )
        return last_seqs

    def _replaced_places(self) -> list[str]:
        """Return the superseded partition paths recorded in the notes of `settle` and retention writes."""
        return [
            path
            for note in self.lines.notes("{*-numbered,retention-*}")
            for path in note.split()
        ]

    def _rows(self, targets: Sequence[str] | DataFrame | None = None) -> DataFrame:
        df = self.lines.scan().filter(~_partition_path().isin(self._replaced_places()))
        if targets is None:
            return df
        if isinstance(targets, DataFrame):
            partitions = explode(
                array(_target_partition(col("target")), lit(_LIVE))
            ).alias("shelf")
            requested = materialize(targets.select("target", partitions).distinct())
            partition_filter = col("shelf").isin(
                [row.shelf for row in requested.select("shelf").distinct().collect()]
            )
            return df.filter(partition_filter).join(requested, "target", "left_semi")
        partition_filter = col("shelf").isin(
            _LIVE, *(_target_partition(lit(target)) for target in targets)
        )
        return df.filter(partition_filter & col("target").isin(list(targets)))

    def _resume_removal(self, label: str) -> None:
        """Resume an interrupted retention run. Cutoffs come from the archive, as the store may have grown since."""
        cutoffs = materialize(
            _get_last_seqs(self.archive.read(label)).selectExpr(
                "target", "last_seq + 1 AS cut_seq"
            )
        )
        self._remove_archived(
            label,
            cutoffs,
            _collect_partition_paths(
                _filter_before_cutoff(self._rows().filter(_is_numbered()), cutoffs)
            ),
        )

    def _remove_archived(
        self, label: str, cutoffs: DataFrame, paths: list[str]
    ) -> None:
        retained = (
            self.lines.scan(paths)
            .join(cutoffs, "target", "left")
            .filter("cut_seq IS NULL OR seq >= cut_seq")
        )
        self.lines.append(_partition_for_write(retained), label, note="\n".join(paths))

    def _account(self, cutoffs: DataFrame) -> DataFrame:
        retained = (
            self._rows()
            .filter(col("shelf") != _REJECTED)
            .groupBy("target")
            .agg(F.count("*").alias("kept_lines"))
        )
        count_columns = ["archived_lines", "archived_ok", "archived_lost"]
        archived = with_flags(self.archive.read()).groupBy("target")
        return (
            retained.join(cutoffs, "target", "left")
            .join(
                archived.agg(F.count("*"), *packet_counts()).toDF(
                    "target", *count_columns
                ),
                "target",
                "left",
            )
            .fillna(0, count_columns)
            .select(
                "target",
                "cut_seq",
                "archived_lines",
                "kept_lines",
                "archived_ok",
                "archived_lost",
            )
        )


def _numbered_label(step: int) -> str:
    return f"{step:010d}-numbered"


def _live_label(step: int) -> str:
    return f"{step:010d}-live"


def _target_partition(target: Column) -> Column:
    return pmod(xxhash64(target), lit(_TARGET_SHELVES)).cast("string")


def _is_numbered() -> Column:
    return ~col("shelf").isin(_LIVE, _REJECTED)


def _partition_for_write(df: DataFrame) -> DataFrame:
    """Conform, partition and sort rows for storage. Rebalancing splits skewed partitions into normal-sized files."""
    defaults = {
        name: lit(None)
        for name in ("seq", "feed_seq", "message", "reason")
        if name not in df.columns
    }
    is_rejected = col("reason").isNotNull()
    is_live = col("seq").isNull()
    partition = (
        when(is_rejected, _REJECTED)
        .when(is_live, _LIVE)
        .otherwise(_target_partition(col("target")))
    )
    output = df.withColumns(defaults).withColumns(
        {"shelf": partition, "message": when(is_rejected, col("message"))}
    )
    return output.hint("rebalance", "shelf").sortWithinPartitions(
        "shelf", "target", "seq", "feed_seq"
    )


def _partition_path() -> Column:
    """Return a stored row's partition path, relative to the table root."""
    return concat(lit(f"{WRITE_COLUMN}="), WRITE_COLUMN, lit("/shelf="), "shelf")


def _collect_partition_paths(df: DataFrame) -> list[str]:
    return [path for (path,) in df.select(_partition_path()).distinct().collect()]


def _get_last_seqs(lines: DataFrame) -> DataFrame:
    return lines.groupBy("target").agg(F.max("seq").alias("last_seq"))


def _filter_before_cutoff(lines: DataFrame, cutoffs: DataFrame) -> DataFrame:
    return lines.join(cutoffs, "target").filter("seq < cut_seq")


def _get_retention_cutoffs(log: DataFrame, retention_days: int) -> DataFrame:
    """Return the first ``seq`` and the last expired reply's ``cut_seq``, if any, for each target and write.

    A write has lines to archive exactly when a first ``seq`` precedes its target's cutoff, so no extra scan is needed.
    """
    keys = ["target", WRITE_COLUMN]
    event_time = parse_timestamp_seconds(col("stamp")).alias("time")
    timestamped = compact_log(log, keys).select(
        *keys, "seq", "lines", "status", "step", event_time
    )
    streaks, latest_time = materialize_with_metric(timestamped, F.max(last_time()))
    expired_count = count_lines_before(
        lit(latest_time).cast("long") - retention_days * DAY
    )
    last_expired_reply = F.max(
        when(is_reply() & (expired_count > 0), col("seq") + (expired_count - 1))
    )
    return streaks.groupBy(*keys).agg(
        F.min("seq").alias("seq"), last_expired_reply.alias("cut_seq")
    )
