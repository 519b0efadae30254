"""Test sketch error bounds on synthetic logs large enough to force approximation."""

from datetime import timedelta

import numpy as np
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from probelake.operators.sketches import (
    affected_targets,
    daily_loss_summaries,
    frequent_messages,
    latency_quantiles,
)
from tests.building import at, frame, stamp


def test_quantiles_are_within_rank_error_bound(spark):
    rtts = np.round(np.random.default_rng(1).lognormal(3, 1, 40_000), 3)
    rows = [
        ("a", seq, f"[{stamp(seq)}] 64 bytes from a: time={rtt} ms")
        for seq, rtt in enumerate(rtts)
    ]
    rows += [
        ("a", -1, "64 bytes from a: time=1 ms"),
        ("a", 10**6, "64 bytes from a: time=1 ms (DUP!)"),
    ]
    rows += [("unlisted", 1, f"[{stamp(0)}] 64 bytes from b: time=7 ms")]
    targets = frame(spark, "probe_targets", [("a", None, "fastnet", None, None)])
    fastnet, unknown = (
        latency_quantiles(frame(spark, "probe_log", rows), targets)
        .orderBy("provider")
        .collect()
    )
    assert tuple(unknown) == ("unknown", at(0).date(), 1, 7.0, 7.0, 7.0)
    assert fastnet.samples == len(rtts)
    for quantile, estimate in [
        (0.5, fastnet.p50_ms),
        (0.95, fastnet.p95_ms),
        (0.99, fastnet.p99_ms),
    ]:
        assert (
            np.mean(rtts < estimate) <= quantile + 0.002
            and np.mean(rtts <= estimate) >= quantile - 0.002
        )


def test_rolling_distinct_counts_use_bounded_daily_sketches(spark):
    targets_by_day = {
        0: range(60_000),
        1: range(50_000, 70_000),
        7: range(69_990, 70_010),
        20: [""],
    }
    rows = [
        (str(target), day, f"[{stamp(day * 86400)}] no answer yet")
        for day in targets_by_day
        for target in targets_by_day[day]
    ]
    log = frame(
        spark,
        "probe_log",
        [*rows, ("", 21, "no answer yet"), ("untimed", 1, "no answer yet")],
    )
    summaries = spark.createDataFrame(daily_loss_summaries(log).toArrow())
    assert summaries.select(F.max(length("sketch"))).first()[0] < 40_000
    daily_counts = affected_targets(summaries).orderBy("day").collect()
    assert [row.day for row in daily_counts] == [
        at(0).date() + timedelta(days=day) for day in targets_by_day
    ]
    assert [row.lost for row in daily_counts] == [60_000, 20_000, 20, 2]
    np.testing.assert_allclose(
        [row.targets_1d for row in daily_counts], [60_000, 20_000, 20, 1], rtol=0.03
    )
    np.testing.assert_allclose(
        [row.targets_7d for row in daily_counts], [60_000, 70_000, 20_010, 1], rtol=0.03
    )


def test_frequent_messages_finds_heavy_hitters(spark):
    rare_lines = [
        str(number).translate(str.maketrans("0123456789", "bcdefghijk"))
        for number in range(38_000)
    ]
    line_counts = {
        "no answer yet 1": 1000,
        "": 401,
        "at a 12": 400,
        "too rare": 199,
        "64 bytes from a": 5000,
    }
    lines = rare_lines + [
        line for line, count in line_counts.items() for _ in range(count)
    ]
    np.random.default_rng(2).shuffle(lines)
    heavy_hitters = frequent_messages(
        frame(spark, "probe_log", [("a", *row) for row in enumerate(lines)])
    ).collect()
    exact_counts = {"no *nswer yet #": 1000, "": 401, "*t * #": 400}
    assert {row.shape for row in heavy_hitters} == set(exact_counts)
    assert all(
        row.total_lines == 40_000
        and abs(row.approx_lines - exact_counts[row.shape]) <= 200
        for row in heavy_hitters
    )
