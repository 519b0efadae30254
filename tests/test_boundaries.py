"""Boundary tests for catalog queries, using small synthetic inputs and hand-computed expected results."""

from collections import Counter
from collections.abc import Callable
from decimal import Decimal

import pytest

from probelake.plans.catalog import all_queries
from tests.building import MESSAGES, at, make_lines, stamp
from tests.comparing import collect_rows
from tests.odd_tables import write_table


@pytest.fixture
def run(spark, tmp_path) -> Callable[..., Counter]:
    def run_query(name: str, *columns: str, **tables: list[tuple]) -> Counter:
        for table, rows in tables.items():
            write_table(tmp_path, table, rows)
        return collect_rows(all_queries()[name](spark, str(tmp_path)), *columns)

    return run_query


def log(**logs: str | list[str]) -> list[tuple]:
    """Build probe log rows from each target's script or list of lines, numbered from 1."""
    lines_by_target = {
        target: make_lines(spec) if isinstance(spec, str) else spec
        for target, spec in logs.items()
    }
    return [
        (target, *line)
        for target, lines in lines_by_target.items()
        for line in enumerate(lines, 1)
    ]


def replies(first_second: int, *rtts: float) -> list[str]:
    return [
        f"[{stamp(second)}] 64 bytes from a: time={rtt} ms"
        for second, rtt in enumerate(rtts, first_second)
    ]


def test_uptime_tier_threshold_is_inclusive(run):
    logs = log(equal="S " * 99 + "N", less="S " * 98 + "N")
    actual = run(
        "uptime_tiers", "target", "tier", "budget_seconds", "is_met", probe_log=logs
    )
    assert [row for row in actual if row[-1]] == [
        ("equal", Decimal(99), Decimal(315360), True)
    ]
    assert (
        actual.total() == 10
        and ("less", Decimal("99.999"), Decimal("315.36"), False) in actual
    )


def test_failure_run_includes_closing_reply(run):
    actual = run(
        "failure_runs",
        "seq",
        "run_id",
        "fails_so_far",
        probe_log=log(a="X N X B S S N"),
    )
    assert actual == Counter(
        [(1, 0, 0), (2, 0, 1), (3, 0, 1), (4, 0, 2), (5, 0, 2), (6, 1, 0), (7, 2, 1)]
    )


def test_stream_rollup_attributes_closed_outages_to_start_period(run):
    script = "N N N S N3599 N3600 N3601 S N3602 N N S N0 N N N S N1 N N"
    assert run("stream_rollup", probe_log=log(a=script)) == Counter(
        [
            ("a", "hour", "unknown", 1, 1, 3),
            ("a", "hour", "2025-06-02 10", 5, 2, 7),
            ("a", "hour", "2025-06-02 11", 9, 1, 3),
            ("a", "day", "unknown", 1, 1, 3),
            ("a", "day", "2025-06-02", 5, 3, 10),
        ]
    )


def test_stream_totals_count_ambiguous_line_as_both_reply_and_loss(run):
    actual = run("stream_totals", probe_log=log(a="B N N X", silent="X"))
    assert actual == Counter(
        [("a", 1, 3, 25.0, "Total: 25.0% up (1 ok, 3 lost), 0:00:03 down")]
    )


def test_late_reply_matches_at_10_seconds_but_not_11(run):
    # (message symbol, observed time in seconds, received time in seconds)
    messages = [
        ("S", 20, 0),
        ("N", 20.9, 99),
        ("S", 20, 1),
        ("S", 30.9, 2),
        ("S", 31, 3),
        ("S", 19, 98),
    ]
    feed = [
        ("a", seq, at(observed), MESSAGES[symbol], at(received))
        for seq, (symbol, observed, received) in enumerate(messages, 1)
    ]
    assert run("stream_late_replies", probe_feed=feed) == Counter(
        [("a", 2, 3, 1, 0), ("a", 2, 4, 1, 10)]
    )


def test_third_consecutive_loss_marks_target_down_regardless_of_arrival_order(run):
    scripts = {"up": "NNNS", "wavering": "NSNN", "down": "SNNN", "never": "NX"}
    feed = [
        (name, seq, at(seq), MESSAGES[s], at(9 - seq))
        for name in scripts
        for seq, s in enumerate(scripts[name])
    ]
    assert run("stream_target_status", probe_feed=feed) == Counter(
        [
            ("up", "up", 0, 3, at(3), at(3)),
            ("wavering", "wavering", 2, 3, at(3), at(1)),
            ("down", "down", 3, 3, at(3), at(0)),
            ("never", "wavering", 1, 0, at(0), None),
        ]
    )


def test_ticket_matches_at_300_seconds_but_not_301(run):
    verdicts = {
        699.9: ("no_outage", None, None),
        700: ("near", 1, 300),
        1010.9: ("during", 1, 0),
        1060: ("near", 1, 50),
        1061: ("near", 5, 49),
        1420.9: ("near", 5, 300),
        1421: ("no_outage", None, None),
    }
    tickets = [
        (index, "a", at(second), None) for index, second in enumerate(verdicts)
    ] + [(9, None, at(0), None)]
    tables = {
        "trouble_tickets": tickets,
        "probe_log": log(a="N1000 N N S1010 N1110 N N S1120"),
    }
    expected = [
        (index, *verdict) for index, verdict in enumerate(verdicts.values())
    ] + [(9, "invalid", None, None)]
    actual = run(
        "ticket_matching",
        "ticket_id",
        "verdict",
        "start_seq",
        "distance_seconds",
        **tables,
    )
    assert actual == Counter(expected)


def test_span_ending_on_hour_boundary_adds_no_downtime_to_next_hour(run):
    logs = log(a="N3590 N N S3600 N3585 N N S3595", b="N3599 N N S7201 N7300 N N")
    assert run("downtime_by_hour", probe_log=logs) == Counter(
        [
            ("a", at(0), 15, 2),
            ("b", at(0), 1, 1),
            ("b", at(3600), 3600, 1),
            ("b", at(7200), 1, 1),
        ]
    )


def test_icmp_seq_drop_of_exactly_32768_is_not_wraparound(run):
    def build_lines(max_seq: int) -> list[str]:
        return [
            "no answer yet for icmp_seq=1",
            f"8 bytes from a: icmp_seq={max_seq}",
            "8 bytes from a: icmp_seq=1",
        ]

    actual = run(
        "packet_reconciliation",
        probe_log=log(
            same=build_lines(32769), new=[*build_lines(32770), MESSAGES["U"]]
        ),
    )
    assert actual == Counter([("same", 1, 0, 1, 0, 0, 0), ("new", 2, 1, 0, 0, 0, 1)])


def test_overlapping_packet_ranges_count_each_packet_once(run):
    # Synthetic probe output: 4090-4099 are lost, 4095-4104 and 4200 are answered, and both sets contain duplicates.
    lost = [
        f"no answer yet for icmp_seq={seq}"
        for seq in (*range(4090, 4100), 4094, 4095, 4096, 4096)
    ]
    answered = [
        f"8 bytes from a: icmp_seq={seq}"
        for seq in (*range(4095, 4105), 4099, 4100, 4200)
    ]
    unnumbered = [*[MESSAGES["U"]] * 3, "8 bytes from a"]
    actual = run(
        "packet_reconciliation",
        probe_log=log(a=[*lost, *unnumbered, *answered], b=unnumbered[-1:]),
    )
    assert actual == Counter([("a", 6, 5, 5, 4, 2, 3), ("b", 0, 0, 0, 0, 0, 0)])


def test_hourly_latency_uses_nearest_rank_percentiles_and_per_hour_jitter(run):
    logs = log(a=replies(3580, *range(20, 0, -1), 7), b=replies(0, *range(2, 44, 2)))
    assert run("latency_hourly", probe_log=logs) == Counter(
        [
            ("a", at(0), 20, 1, 10.5, 10, 19, 20, 1),
            ("a", at(3600), 1, 7, 7, 7, 7, 7, None),
            ("b", at(0), 21, 2, 22, 22, 40, 42, 2),
        ]
    )


def test_exactly_twice_the_median_is_not_slow(run):
    lines = [
        *replies(0, *[10] * 7, 21, 21, 20, 21, 30),
        MESSAGES["N"],
        *replies(99, 20.001),
    ]
    assert run("slow_periods", probe_log=log(a=lines)) == Counter(
        [("a", 11, 14, stamp(10), 3, 30, 10)]
    )


def test_site_incidents_merge_adjacent_spans_and_split_on_one_second_gap(run):
    logs = log(
        b="N0 N N S10",
        a="N0 N N S5 N10 N N N S20",
        c="N21 N N S30",
        unlisted="N0 N N S99",
    )
    targets = [(target, "north", None, None, None) for target in "abc"]
    assert run("site_incidents", probe_log=logs, probe_targets=targets) == Counter(
        [
            ("north", at(0), at(20), 3, 2, 10, "a"),
            ("north", at(21), at(30), 1, 1, 3, "c"),
        ]
    )


def test_simultaneous_start_and_end_leave_concurrent_outage_count_unchanged(run):
    logs = log(a="N0 N N S10 N2 N N S8", b="N10 N N S20", c="N15 N N S20")
    assert run("concurrent_outages", probe_log=logs, probe_targets=[]) == Counter(
        [
            ("unknown", at(0), 1, at(15)),
            ("unknown", at(15), 2, at(20)),
            ("unknown", at(20), 0, None),
        ]
    )


def test_maintenance_windows_are_half_open_and_overlaps_count_once(run):
    windows = [
        (1, "north", at(2), at(4)),
        (2, "north", at(2), at(3)),
        (3, "north", at(4), None),
    ]
    tables = {
        "probe_log": log(a="S S1 N2 B3 N4 N5", b="N2"),
        "probe_targets": [
            (target, "north", None, None, Decimal(50)) for target in "ab"
        ],
        "maintenance_windows": windows,
    }
    actual = run("availability_outside_maintenance", **tables)
    assert actual == Counter(
        [("a", 2, 2, 1, 2, 50.0, True), ("b", 0, 0, 0, 1, None, None)]
    )
