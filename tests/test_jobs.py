"""Tests for batch jobs that maintain stored tables, including retries after a failure is injected at each write."""

from collections import Counter
from datetime import timedelta
from pathlib import Path
from unittest.mock import patch

import pytest

from probelake.functions.clock import DAY
from probelake.jobs.daily_counts import DailyCounts
from probelake.jobs.log_store import LogStore
from probelake.jobs.outage_table import OutageTable
from probelake.jobs.resync import LineTable
from tests.building import MESSAGES, at, frame, make_lines, make_log, stamp
from tests.comparing import collect_rows
from tests.stopping import Stopped, retry, stop_once_per_write


def test_append_continues_seq_numbering_and_deduplicates(spark, tmp_path):
    store = LogStore(spark, str(tmp_path))
    store.load(make_log(spark, {"a": "S1"}, first_seq=41))
    stored_files = set(store.lines.read().inputFiles())
    deliveries = [
        ("a", 900, at(1), "later\r\n", at(5)),
        ("a", 7, None, "", at(6.9)),
        ("a", 7, at(0), "a second copy", at(7)),
        ("a", 8, at(2), "two\nlines", at(5)),
        ("b", 5, at(3), None, at(5)),
        ("b", 6, at(4), "new", at(5)),
    ]
    feed_df = frame(spark, "probe_feed", deliveries)
    with stop_once_per_write():
        assert retry(lambda: store.append(feed_df)) == 2
    store.append(feed_df)
    assert collect_rows(store.read_numbered()) == Counter(
        [
            ("a", 41, make_lines("S1")[0], False),
            ("a", 42, f"[{stamp(6)}] ", True),
            ("a", 43, f"[{stamp(1)}] later", True),
            ("b", 1, f"[{stamp(4)}] new", True),
        ]
    )
    assert collect_rows(store.read_rejected(), "seq", "reason") == Counter(
        [(8, "line_break"), (5, "no_text")]
    )
    assert stored_files < set(store.lines.read().inputFiles())


def make_feed(spark, *seqs: int):
    """Build a single-target feed in which each message's text is its sequence number."""
    return frame(
        spark, "probe_feed", [("a", seq, at(0), str(seq), at(0)) for seq in seqs]
    )


def test_append_does_not_scan_historical_lines(spark, tmp_path):
    store = LogStore(spark, str(tmp_path))
    store.load(make_log(spark, {"a": "S1"}))
    store.append(make_feed(spark, 1))
    store.append(make_feed(spark, 2))
    old_files = {
        path: path.read_bytes()
        for path in tmp_path.glob("lines/*/*/part-*")
        if "1-numbered" not in str(path)
    }
    for path in old_files:
        path.write_bytes(b"spoiled for the test, so that reading it would fail")
    store.append(make_feed(spark, 1, 2, 3))
    for path, content in old_files.items():
        path.write_bytes(content)
    assert len(old_files) == 2 and collect_rows(store.read(), "seq") == Counter(
        zip([1, 2, 3, 4])
    )


def test_live_lines_follow_stored_lines_in_feed_order_until_finalized(spark, tmp_path):
    store = LogStore(spark, str(tmp_path))
    store.load(frame(spark, "probe_log", [("a", 100, "stored")]))
    store.append_live(make_feed(spark, 9))
    store.append_live(make_feed(spark, 5))
    with stop_once_per_write():
        retry(store.settle)
    store.append_live(make_feed(spark, 7, 9))
    expected_lines = ["stored", *(f"[{stamp(0)}] {seq}" for seq in (5, 9, 7))]
    assert collect_rows(store.read(["a"]), "seq", "line") == Counter(
        enumerate(expected_lines, 100)
    )
    assert [Path(folder).name for folder in store.superseded()] == ["shelf=live"] * 2


def test_live_lines_sort_after_later_append_and_read_writes_no_files(spark, tmp_path):
    store = LogStore(spark, str(tmp_path))
    store.load(make_log(spark, {"a": "S0 S1", "b": f"S{15 * DAY}"}))
    store.append_live(
        frame(spark, "probe_feed", [(target, 9, None, "9", at(0)) for target in "abc"])
    )
    store.append(make_feed(spark, 1, 2))
    store.archive_old_lines()
    files_before = set(tmp_path.rglob("*"))
    log_df = store.read()
    assert collect_rows(log_df, "target", "seq") == Counter(
        [*zip("aaaa", range(2, 6)), ("b", 1), ("b", 2), ("c", 1)]
    )
    assert ("a", 5, f"[{stamp(0)}] 9") in collect_rows(log_df) and set(
        tmp_path.rglob("*")
    ) == files_before


def test_initial_load_fails_after_append(spark, tmp_path):
    store = LogStore(spark, str(tmp_path))
    store.append(make_feed(spark, 1))
    with pytest.raises(ValueError, match="taken messages already"):
        store.load(make_log(spark, {"a": "S1"}))


def test_archiving_keeps_each_line_exactly_once_and_never_splits_outages(
    spark, tmp_path
):
    latest = 14 * DAY + 3
    scripts = {
        "down": f"S0 S1 N2 N3 N{latest - 1} N{latest}",
        "up": "S0 S1 S2 S3 S4",
        "unstamped": "X0 S S",
    }
    log_df = make_log(spark, scripts)
    store = LogStore(spark, str(tmp_path))
    store.load(log_df)
    with stop_once_per_write():
        assert retry(store.archive_old_lines) == 2
    summary = collect_rows(
        store.archive_old_lines(), "target", "cut_seq", "archived_lines", "kept_lines"
    )
    assert summary == Counter(
        [("down", 2, 1, 5), ("up", 3, 2, 3), ("unstamped", None, 0, 3)]
    )
    assert collect_rows(store.read()) + collect_rows(
        store.archive.read(), *log_df.columns
    ) == collect_rows(log_df)
    assert (
        0
        < len(store.superseded())
        < len(list(tmp_path.glob("lines/write=initial/shelf=*")))
    )


def test_archiving_rewrites_only_partitions_with_lines_before_cutoff(spark, tmp_path):
    store = LogStore(spark, str(tmp_path))
    store.load(make_log(spark, {"a": "X N1"}))
    for seq, second in enumerate([2, 15 * DAY]):
        store.append(
            frame(
                spark, "probe_feed", [("a", seq, at(second), MESSAGES["S"], at(second))]
            )
        )
    store.archive_old_lines()
    assert collect_rows(store.archive.read(), "seq") == Counter(zip([1, 2]))
    assert collect_rows(store.read(), "seq") == Counter(zip([3, 4]))
    assert [Path(folder).parent.name for folder in store.superseded()] == [
        "write=initial"
    ]


@pytest.mark.parametrize("is_stopped", [False, True])
def test_archiving_preserves_null_and_duplicate_rows(spark, tmp_path, is_stopped):
    # The malformed rows are synthetic.
    old, new = make_lines(f"S0 S{15 * DAY}")
    archived = [("a", -(2**63), None), ("a", 2, old), ("a", 2, old), ("b", 1, "")]
    retained = [
        ("a", 9, old),
        ("a", 9, old),
        ("a", 10, new),
        ("a", None, old),
        ("b", 2, old),
        ("c", 1, None),
    ]
    retained += [(None, 1, old), (None, 2, old)]
    store = LogStore(spark, str(tmp_path))
    assert store.archive_old_lines().isEmpty()
    store.load(frame(spark, "probe_log", archived + retained))
    if is_stopped:
        with patch.object(store.lines, "append", side_effect=Stopped), pytest.raises(
            Stopped
        ):
            store.archive_old_lines()
    store.archive_old_lines()
    expected = [(*row, "archive") for row in archived] + [
        (*row, "store") for row in retained
    ]
    assert collect_rows(
        store.whereabouts(), "target", "origin_seq", "line", "place"
    ) == Counter(expected)


def test_outage_table_updates_incrementally_with_overlapping_batches(spark, tmp_path):
    scripts = {
        "closes": "N1 N2 N3 N4 S5",
        "grows": "N1 N2 N3 N N",
        "begins": "S1 N2 N3 X4 N5",
        "rests": "N N N",
    }
    log_df = make_log(spark, scripts)
    table = OutageTable(spark, str(tmp_path))
    table.update(log_df.filter("seq <= 3"))
    with stop_once_per_write():
        # After the cursor write fails, the retry writes the outages again.
        assert retry(lambda: table.update(log_df.filter("seq >= 3"))) == 3
    assert collect_rows(
        table.outages.read(), "target", "start_ts", "end_ts", "fails", "is_open"
    ) == Counter(
        [
            ("closes", stamp(1), stamp(5), 4, False),
            ("grows", stamp(1), None, 5, True),
            ("begins", stamp(2), None, 3, True),
            ("rests", None, None, 3, True),
        ]
    )


def test_merge_never_overwrites_with_stale_or_unreadable_copy(spark, tmp_path):
    table = LineTable(spark, str(tmp_path))
    table.load(
        frame(spark, "log_files", [("a", b"1\n2\n3\n"), ("b", b"1\n"), ("c", b"1\n")])
    )
    newer_df = frame(
        spark,
        "log_copies",
        [(1, "a", at(9), b"1\nx\n"), (5, "b", at(9), b""), (6, "c", at(9), b"\xff")],
    )
    older_df = frame(
        spark, "log_copies", [(2, "a", at(8), b"old\n" * 5), (4, "b", at(9), b"old\n")]
    )
    with stop_once_per_write():
        retry(lambda: table.merge(newer_df))
    table.merge(older_df)
    assert collect_rows(table.read()) == Counter(
        [("a", 1, "1"), ("a", 2, "x"), ("c", 1, "1")]
    )
    assert collect_rows(table.unreadable.read()) == Counter([(6, "c", "bad_encoding")])


def test_daily_counts_include_late_messages_and_ignore_duplicates(spark, tmp_path):
    deliveries = [
        ("a", -1, at(0), MESSAGES["S"], at(1)),
        ("a", 63, at(0), None, at(1)),
        ("a", -1, at(0), MESSAGES["S"], at(DAY)),
        ("a", 63, at(0), MESSAGES["N"], at(DAY)),
        ("a", 64, at(2), MESSAGES["B"], at(DAY)),
    ]
    feed_df = frame(spark, "probe_feed", deliveries)
    daily = DailyCounts(spark, str(tmp_path))
    with stop_once_per_write():
        assert retry(lambda: daily.load_all(feed_df)) == 4
    daily.load_all(feed_df)
    day = at(0).date()
    assert collect_rows(daily.counts.read()) == Counter(
        [("a", day, 2, 1, 2, day + timedelta(days=1))]
    )
