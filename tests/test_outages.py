"""Test outage detection and rollups on handwritten logs."""

from collections import Counter

import pytest

from probelake.operators.outages import (
    OUTAGE_SCHEMA,
    find_outages,
    hourly_rollup,
    open_outages,
    roll_up,
)
from tests.building import frame, make_log, stamp
from tests.comparing import collect_rows

# Each case has a log script and its expected outages as (first loss time, recovery time, loss count).
CASES = {
    "healthy": ("S1 S2", []),
    "below the threshold": ("S1 N2 N3 S4", []),
    "at the threshold": ("S1 N2 N3 N4 S5", [(2, 5, 3)]),
    "above the threshold": ("S1 N2 N3 N4 N5 S6", [(2, 6, 4)]),
    "still down": ("S1 N2 N3 N4", [(2, None, 3)]),
    "a short run at the end": ("S1 N2 N3", []),
    "two outages": ("S1 N2 N3 N4 S5 S61 U62 U63 U64 U65 S66", [(2, 5, 3), (62, 66, 4)]),
    "mixed wordings": ("S1 N2 H3 U4 S5", [(2, 5, 3)]),
    "short runs do not add up": ("N1 N2 S3 N4 N5 S6", []),
    "the clock goes back": ("N9 N2 N3 S4", [(9, 4, 3)]),
    "all in one second": ("N1 N1 N1 S1 N1", [(1, 1, 3)]),
    "a banner lends its stamp": ("S1 X7 N N N S", [(7, 7, 3)]),
    "a line that is both is a loss": ("N1 B2 N3 S4", [(1, 4, 3)]),
    "a restart splits nothing": ("N1 N2 X9000 N9001 S9002", [(1, 9002, 3)]),
    "the first loss has no stamp": ("N N2 N3 S4", [(None, 4, 3)]),
    "recovered before any stamp": ("N N N S", [(None, None, 3)]),
    "across the hour": ("N3599 N3600 N3601 S3602", [(3599, 3602, 3)]),
    "across many chunks": (
        "X1 " + "X " * 20 + "N X X X " * 10 + "X " * 20 + "S",
        [(1, 1, 10)],
    ),
}


@pytest.fixture(scope="module")
def log(strained_spark):
    return make_log(
        strained_spark,
        {case: script for case, (script, _) in CASES.items()},
        first_seq=-3,
    )


@pytest.fixture(scope="module")
def found(log):
    return find_outages(log).orderBy("start_seq").collect()


@pytest.mark.parametrize("case", CASES)
def test_finds_expected_outages(found, case):
    expected = [
        (stamp(start), stamp(end), fails) for start, end, fails in CASES[case][1]
    ]
    assert [
        (row.start_ts, row.end_ts, row.fails) for row in found if row.target == case
    ] == expected


def test_only_unrecovered_outages_are_open(log, found):
    assert [row.target for row in found if row.is_open] == ["still down"]
    assert collect_rows(open_outages(log)) == Counter(
        [("still down", -2, stamp(2), stamp(4), 3)]
    )


def test_min_fails_of_one_detects_single_loss(spark):
    outages = find_outages(make_log(spark, {"a": "S1 N2 S3"}), min_fails=1)
    assert collect_rows(outages) == Counter([("a", 2, stamp(2), 3, stamp(3), 1, False)])


@pytest.mark.parametrize("first_seq", [-(2**63), 2**63 - 4])
def test_handles_seq_at_int64_bounds(spark, first_seq):
    outages = find_outages(make_log(spark, {"a": "N30 N31 N S33"}, first_seq))
    assert collect_rows(outages) == Counter(
        [("a", first_seq, stamp(30), first_seq + 3, stamp(33), 3, False)]
    )


@pytest.mark.parametrize("min_fails", [0, -1])
def test_rejects_min_fails_below_one(log, min_fails):
    with pytest.raises(ValueError, match="min_fails"):
        find_outages(log, min_fails)


def test_rollup_attributes_entire_outage_to_start_period(spark):
    outage_specs = [(0, 3), (3600, 4000), (None, 5), (1800, 33), (86400, 7)]
    rows = [
        ("a", seq, stamp(start), None, None, fails, True)
        for seq, (start, fails) in enumerate(outage_specs)
    ]
    outages = frame(spark, OUTAGE_SCHEMA, rows)
    assert collect_rows(
        hourly_rollup(outages).drop("target").filter("first_seq < 4")
    ) == Counter(
        [
            ("2025-06-02 10", 0, 2, 36, 99.0),
            ("2025-06-02 11", 1, 1, 4000, 0.0),
            ("unknown", 2, 1, 5, None),
        ]
    )
    assert collect_rows(roll_up(outages, "day").drop("target")) == Counter(
        [("2025-06-02", 0, 3, 4036), ("unknown", 2, 1, 5), ("2025-06-03", 4, 1, 7)]
    )


def test_rollup_rejects_unsupported_granularity_on_empty_input(spark):
    with pytest.raises(ValueError, match="granularity"):
        roll_up(frame(spark, OUTAGE_SCHEMA, []), "minute")
