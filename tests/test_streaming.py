"""Streaming jobs: what they write after each batch, and that no stop changes the outcome."""

from collections import Counter
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from probelake.functions.clock import DAY
from probelake.jobs.log_store import LogStore
from probelake.jobs.transfer import read_export
from probelake.plans import streams
from probelake.plans.sql import load_query_sql
from probelake.sources import store as tables
from probelake.sources.tables import read_table
from probelake.streaming.feed_jobs import (
    FeedOutages,
    LateReplies,
    LossWindows,
    MonitorActivity,
    StatusBoard,
)
from probelake.streaming.file_reports import FileReports
from probelake.streaming.job import Batch, StreamingJob
from probelake.streaming.log_jobs import ClosedOutages, DownAlerts, Rollups, Totals
from probelake.streaming.monitor import Monitor, TextMonitor
from probelake.streaming.replay import read_landing, replay
from tests.building import MESSAGES, at, frame, make_log, stamp
from tests.comparing import collect_rows
from tests.stopping import Stopped, retry, stop_once_per_write

BATCHES = 3

# Each job, with the table that it reads and the query that states its result.
JOBS = {
    FeedOutages: ("probe_feed", streams.stream_feed_outages),
    DownAlerts: ("probe_log", streams.stream_down_alerts),
    ClosedOutages: ("probe_log", streams.stream_outages),
    Rollups: ("probe_log", streams.stream_rollup),
    Totals: ("probe_log", streams.stream_totals),
    StatusBoard: ("probe_feed", streams.stream_target_status),
    Monitor: ("probe_feed", streams.stream_ingest),
    LossWindows: ("probe_feed", streams.stream_loss_windows),
    MonitorActivity: ("probe_feed", streams.stream_monitor_activity),
    LateReplies: ("probe_feed", streams.stream_late_replies),
    FileReports: ("log_copies", streams.stream_file_reports),
}


class Restarting:
    """A job that is started again whenever it is stopped. It also stops once after all writes of its last batch."""

    def __init__(self, job: StreamingJob):
        self.job = job
        self.spark = job.spark
        self.result = job.result
        self.stops = 0
        apply, applied = job.apply, Counter()

        def apply_and_stop(batch: Batch) -> None:
            apply(batch)
            applied[batch.number] += 1
            if applied[BATCHES - 1] == 1:
                raise Stopped(batch.label)

        job.apply = apply_and_stop

    def start(self, stream: DataFrame) -> SimpleNamespace:
        self.stops += retry(lambda: self.job.start(stream).awaitTermination())
        return SimpleNamespace(awaitTermination=lambda: None)


@pytest.fixture(scope="module")
def interrupted(spark, odd_dir, tmp_path_factory) -> Iterator[dict[type, Restarting]]:
    """Every job after three batches, in each of which it was stopped at every one of its writes."""
    jobs = {}
    for kind in [*JOBS, TextMonitor]:
        folder = str(tmp_path_factory.mktemp(kind.__name__))
        needs = {
            Monitor: [LogStore(spark, folder)],
            LossWindows: [read_table(spark, odd_dir, "probe_targets")],
        }
        jobs[kind] = Restarting(kind(spark, folder, *needs.get(kind, [])))

    def run(kind: type) -> None:
        table, _ = JOBS.get(kind, JOBS[Monitor])
        replay(jobs[kind], read_table(spark, odd_dir, table), table, deliveries=BATCHES)

    # The second write of a keyed table then absorbs the first, so the third batch reads through zones.
    with patch.object(tables, "FAN_IN", 2):
        with stop_once_per_write(), ThreadPoolExecutor(6) as pool:
            list(pool.map(run, jobs))
        yield jobs


def test_the_monitor_accounts_for_each_message_once_in_both_sinks(
    interrupted, spark, odd_dir
):
    monitor = interrupted[Monitor].job
    assert collect_rows(monitor.echo.read()) == collect_rows(monitor.result(), "line")
    handled = collect_rows(monitor.result(), "target", "seq") + collect_rows(
        monitor.store.read_rejected(), "target", "seq"
    )
    assert handled == Counter(
        set(collect_rows(read_table(spark, odd_dir, "probe_feed"), "target", "seq"))
    )


def test_text_logs_and_echoes_hold_each_line_once_after_stops(interrupted, spark):
    monitor = interrupted[TextMonitor].job
    assert collect_rows(read_export(spark, monitor.echo)) == collect_rows(
        monitor.result()
    )
    assert collect_rows(monitor.result(), "target", "line") == collect_rows(
        interrupted[Monitor].result(), "target", "line"
    )


def deliver_rows(job: StreamingJob, table: str, rows: DataFrame) -> DataFrame:
    rows.write.mode("append").parquet(f"{job.folder}/landing")
    retry(
        lambda: job.start(
            read_landing(job.spark, f"{job.folder}/landing", table)
        ).awaitTermination()
    )
    return job.result()


def test_an_empty_feed_leaves_an_empty_log(spark, tmp_path):
    monitor = Monitor(spark, str(tmp_path), LogStore(spark, str(tmp_path)))
    assert deliver_rows(monitor, "probe_feed", frame(spark, "probe_feed", [])).isEmpty()
    assert Path(monitor.store.lines.path).is_dir()


def test_an_alert_does_not_wait_for_recovery_and_is_not_repeated(spark, tmp_path):
    job = DownAlerts(spark, str(tmp_path))
    log = make_log(spark, {"a": "N1 N2 X3 N N5 S6"})
    down = ("a", 4, "down", stamp(3), 1, 3)
    up = ("a", 6, "up", stamp(6), 1, 4)
    for lines, alerts in [
        ("seq <= 3", []),
        ("seq = 4", [down]),
        ("seq > 4", [down, up]),
    ]:
        assert collect_rows(
            deliver_rows(job, "probe_log", log.filter(lines))
        ) == Counter(alerts)


@pytest.mark.parametrize("table", ["periods", "cursors"])
def test_an_outage_counts_once_whichever_of_two_simultaneous_writes_is_stopped(
    spark, tmp_path, table
):
    job = Rollups(spark, str(tmp_path))
    log = make_log(spark, {"a": "N1 N2 N3 S4"})
    job.apply(Batch(log.filter("seq <= 2"), 0, "first"))
    second = Batch(log.filter("seq > 2"), 1, "second")
    with patch.object(getattr(job, table), "merge", side_effect=Stopped), pytest.raises(
        Stopped
    ):
        job.apply(second)
    job.apply(second)
    assert collect_rows(
        job.result(), "granularity", "outages", "total_fails"
    ) == Counter([("hour", 1, 3), ("day", 1, 3)])
    assert collect_rows(job.cursors.read(), "target", "last_seq") == Counter([("a", 4)])


def test_a_line_that_comes_after_a_later_one_fails_the_job(spark, tmp_path):
    job = ClosedOutages(spark, str(tmp_path))
    log = make_log(spark, {"a": "S1 X2 X3"})
    deliver_rows(job, "probe_log", log.filter("seq != 2"))
    with pytest.raises(
        StreamingQueryException, match="line 2 of a arrived after line 3"
    ):
        deliver_rows(job, "probe_log", log.filter("seq = 2"))


def test_a_late_reply_takes_an_outage_back(spark, tmp_path):
    job = FeedOutages(spark, str(tmp_path))
    rows = [
        ("a", seq, at(seq), MESSAGES[symbol], at(seq))
        for seq, symbol in enumerate("NNSNNN")
    ]
    feed = frame(spark, "probe_feed", rows)
    assert collect_rows(
        deliver_rows(job, "probe_feed", feed.filter("seq != 2")), "start_seq", "fails"
    ) == Counter([(0, 5)])
    assert collect_rows(
        deliver_rows(job, "probe_feed", feed), "start_seq", "fails"
    ) == Counter([(3, 3)])


def test_every_line_is_in_one_place_through_backfill_monitoring_and_retention(
    spark, tmp_path
):
    store = LogStore(spark, str(tmp_path / "store"))
    monitor = Monitor(spark, str(tmp_path), store)
    seconds = [2, 3, 20 * DAY, 4, 5, 6]
    feed = frame(
        spark,
        "probe_feed",
        [
            ("a", seq, at(time), MESSAGES["S"], at(0))
            for seq, time in enumerate(seconds)
        ],
    )
    steps = [
        lambda: store.load(make_log(spark, {"a": "S0 S1"})),
        lambda: store.append(feed.filter("seq <= 2")),
        lambda: deliver_rows(monitor, "probe_feed", feed.filter("seq BETWEEN 1 AND 4")),
        store.archive_old_lines,
        lambda: deliver_rows(monitor, "probe_feed", feed),
        lambda: store.append(feed),
    ]
    with stop_once_per_write():
        for step in steps:
            retry(step)
    archived = [("probe_log", 1), ("probe_log", 2), ("probe_feed", 0)]
    expected = [(*line, "archive") for line in archived] + [
        ("probe_feed", seq, "store") for seq in range(1, 6)
    ]
    assert collect_rows(
        store.whereabouts(), "origin", "origin_seq", "place"
    ) == Counter(expected)
    assert collect_rows(
        store.archive_old_lines(), "archived_lines", "kept_lines"
    ) == Counter([(3, 5)])
    assert monitor.echo.read().count() == 3


@pytest.mark.parametrize("kind", [FeedOutages, LateReplies, MonitorActivity])
def test_a_dead_target_and_a_clock_set_back_do_not_make_old_files_of_others_read(
    spark, tmp_path, monkeypatch, kind
):
    monkeypatch.setattr(tables, "FAN_IN", 2)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxRecordsPerFile", "1")
    job = kind(session, str(tmp_path))

    def deliver_day(day: int, late_clock_day: int) -> DataFrame:
        scripts = [
            ("dead", "NNNN", day),
            ("set back", "NNNS", late_clock_day),
            ("usual", "NNNS", day),
        ]
        rows = [
            (
                target,
                100 * day + second,
                at(clock_day * DAY + second),
                MESSAGES[symbol],
                at(day * DAY),
            )
            for target, script, clock_day in scripts
            for second, symbol in enumerate(script)
        ]
        return deliver_rows(job, "probe_feed", frame(session, "probe_feed", rows))

    deliver_day(0, 0)
    per_day = deliver_day(20, 20).filter("target = 'usual'").count() / 2
    history = (
        path
        for path in tmp_path.glob("*/changes/*/part-*")
        if "open_runs" not in path.parts
    )
    old_files = {
        path: path.read_bytes()
        for path in history
        if b"set back" not in path.read_bytes()
    }
    for path in old_files:
        path.write_bytes(b"spoiled for the test, so that reading it would fail")
    deliver_day(40, 0)
    for path, content in old_files.items():
        path.write_bytes(content)
    assert (
        old_files and job.result().filter("target = 'usual'").count() == 3 * per_day > 0
    )
