"""Test models against reference implementations, synthetic patterns and held-out data."""

import re
from collections import Counter
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from probelake.functions.clock import WEEK
from probelake.models import change_points
from probelake.models.causes import predict_causes
from probelake.models.clusters import cluster_targets
from probelake.models.early_warning import predict_outage_risk
from probelake.models.forecast import forecast_outages
from probelake.models.link_state import INITIAL_MODEL, fit_link_model
from probelake.models.phrases import discover_phrases
from probelake.operators.latency import latency_trend
from probelake.plans import models
from probelake.plans.sql import with_definitions
from probelake.sources.tables import read_tables
from tests.building import at, frame, make_log, stamp
from tests.comparing import assert_same_rows, collect_rows, run_sql


def baum_welch(sequences: list[list[bool]], iterations: int) -> np.ndarray:
    """Fit a reference HMM using the standard forward-backward algorithm, one probe at a time."""
    start_probs, switch_probs, loss_probs = INITIAL_MODEL
    for _ in range(iterations):
        transitions = np.array(
            [
                [1 - switch_probs[0], switch_probs[0]],
                [switch_probs[1], 1 - switch_probs[1]],
            ]
        )
        starts = np.zeros(2)
        transition_counts = np.zeros((2, 2))
        visits = np.zeros(2)
        losses = np.zeros(2)
        for sequence in sequences:
            emissions = np.array(
                [loss_probs if lost else 1 - loss_probs for lost in sequence]
            )
            forward = np.ones_like(emissions)
            backward = np.ones_like(emissions)
            for index in range(len(sequence)):
                forward[index] = (
                    forward[index - 1] @ transitions if index else start_probs
                ) * emissions[index]
                forward[index] /= forward[index].sum()
            for index in range(len(sequence) - 1, 0, -1):
                xi = (
                    forward[index - 1, :, None]
                    * transitions
                    * emissions[index]
                    * backward[index]
                )
                transition_counts += xi / xi.sum()
                backward[index - 1] = (
                    transitions @ (emissions[index] * backward[index]) / xi.sum()
                )
            gamma = forward * backward / (forward * backward).sum(axis=1, keepdims=True)
            starts = starts + gamma[0]
            visits = visits + gamma.sum(axis=0)
            losses = losses + sequence @ gamma
        start_probs, loss_probs = starts / starts.sum(), losses / visits
        switch_probs = (
            np.fliplr(transition_counts).diagonal() / transition_counts.sum(axis=1)
            if transition_counts.any()
            else switch_probs
        )
    return np.array([start_probs, switch_probs, loss_probs]).T


def bursty_script(seed: int) -> str:
    rng = Random(seed)
    return "".join(
        rng.choice("SSNBX") * rng.choice([1, 1, 2, 5, 70]) for _ in range(60)
    )


@pytest.mark.parametrize(
    "scripts",
    [
        [*map(bursty_script, range(3)), "N", "X", "S" * 3000 + "N" * 3000],
        ["S", "N", "XS"],
    ],
    ids=["long logs", "single probes"],
)
def test_link_model_matches_reference_baum_welch(strained_spark, scripts):
    log = make_log(
        strained_spark, {str(index): script for index, script in enumerate(scripts)}
    )
    sequences = [
        [symbol != "S" for symbol in script if symbol != "X"]
        for script in scripts
        if script != "X"
    ]
    fitted = [row[1:] for row in fit_link_model(log).collect()]
    np.testing.assert_allclose(fitted, baum_welch(sequences, 5), rtol=1e-9)


def test_cause_classifier_beats_majority_baseline_on_held_out_week(spark, data_root):
    predictions = models.outage_cause_classifier(spark, f"{data_root}/sf0.1").toPandas()
    train = predictions[predictions.split == "train"]
    test = predictions[predictions.split == "test"]
    assert len(test) >= 200 and predictions.confidence.between(0, 1).all()
    assert (test.predicted_cause == test.cause).mean() >= (
        test.cause == train.cause.mode()[0]
    ).mean() + 0.15


def test_held_out_labels_do_not_leak_into_predictions(spark, odd_dir):
    tickets, log = read_tables(spark, odd_dir, "trouble_tickets", "probe_log")
    baseline = predict_causes(tickets, log).collect()
    assert len(baseline) == tickets.dropna(subset=["target", "noticed_at"]).count()
    assert {row.predicted_cause for row in baseline} <= {
        row.cause for row in baseline if row.split == "train"
    }
    is_test = col("ticket_id").isin(
        [row.ticket_id for row in baseline if row.split == "test"]
    )
    relabelled = tickets.withColumn(
        "cause", when(is_test, "solar flare").otherwise(col("cause"))
    )
    actual = collect_rows(
        predict_causes(relabelled.repartition(3), log),
        "ticket_id",
        "predicted_cause",
        "confidence",
    )
    assert actual == Counter(
        (row.ticket_id, row.predicted_cause, row.confidence) for row in baseline
    )


def test_cause_classifier_handles_single_class_and_empty_training_sets(spark):
    tickets = frame(
        spark,
        "trouble_tickets",
        [(1, "a", at(0.5), "uplink"), (2, "b", at(WEEK + 0.5), "routing")],
    )
    log = make_log(spark, {"a": "S0"})
    assert collect_rows(
        predict_causes(tickets, log), "split", "predicted_cause", "confidence"
    ) == Counter([("train", "uplink", 1.0), ("test", "uplink", 1.0)])
    recent_tickets = frame(
        spark,
        "trouble_tickets",
        [(1, "a", at(0.75), "uplink"), (2, "b", at(WEEK + 0.5), None)],
    )
    assert collect_rows(
        predict_causes(recent_tickets, log), "split", "predicted_cause", "confidence"
    ) == Counter([("test", None, None), ("unlabelled", None, None)])


def test_outage_risk_meets_auc_threshold_on_held_out_week(spark, data_root):
    predictions = models.outage_early_warning(spark, f"{data_root}/sf0.1").toPandas()
    test = predictions[predictions.split == "test"]
    n_pos = test.outage_next.sum()
    n_neg = (~test.outage_next).sum()
    assert min(n_pos, n_neg) >= 200 and predictions.risk.between(0, 1).all()
    assert (test.risk.rank()[test.outage_next].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * n_neg
    ) >= 0.72


def test_early_warning_labels_flag_outages_starting_in_next_minute(spark, odd_dir):
    statement = """
        SELECT target, minute AS minute_start,
               if(minute > max(minute) OVER () - INTERVAL 7 DAY, 'test', 'train') AS split,
               EXISTS (FROM outages o WHERE o.target = m.target
                       AND date_trunc('minute', started_at) = minute + INTERVAL 1 MINUTE) AS outage_next
        FROM (SELECT DISTINCT target, date_trunc('minute', line_time) AS minute FROM lines WHERE is_sample) m
        WHERE minute IS NOT NULL"""
    risks = models.outage_early_warning(spark, odd_dir).toArrow()
    assert risks["risk"].null_count == 0
    assert_same_rows(
        risks.drop_columns("risk"), run_sql(with_definitions(statement), odd_dir)
    )


def test_outage_risk_does_not_depend_on_future_lines(spark):
    history = " ".join(
        f"{'N' if second % 250 < 4 else 'S'}{second}"
        for second in [*range(3000), WEEK + 3001]
    )
    suffixes = [f"S{WEEK + 3060} S S S", f"N{WEEK + 3060} N N S"]
    risks = predict_outage_risk(
        make_log(spark, {suffix: f"{history} {suffix}" for suffix in suffixes})
    ).collect()
    cutoff_rows = [row for row in risks if row.minute_start == at(WEEK + 3000)]
    assert {row.outage_next for row in cutoff_rows} == {False, True} and cutoff_rows[
        0
    ].risk == cutoff_rows[1].risk


WEEKS_SQL = """
    SELECT target, line_time > (SELECT max(line_time) FROM probes) - INTERVAL 7 DAY AS is_test, count(*) AS probes,
           count(start_seq) AS outages
    FROM probes LEFT JOIN (SELECT target, start_seq, start_seq AS seq FROM outages) USING (target, seq)
    WHERE line_time IS NOT NULL
    GROUP BY ALL"""


def test_forecast_beats_fleet_rate_baseline(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    forecast = models.outage_rate_forecast(spark, data_dir).toPandas()
    history = run_sql(
        with_definitions(f"FROM ({WEEKS_SQL}) WHERE NOT is_test"), data_dir
    ).to_pandas()
    baseline = forecast.probes * history.outages.sum() / history.probes.sum()
    assert len(forecast) >= 300
    assert (forecast.predicted_outages - forecast.outages).abs().sum() <= 0.95 * (
        baseline - forecast.outages
    ).abs().sum()


def test_forecast_counts_match_sql_for_held_out_week(strained_spark, odd_dir):
    forecast = models.outage_rate_forecast(strained_spark, odd_dir).toArrow()
    statement = with_definitions(
        f"SELECT target, probes, outages FROM ({WEEKS_SQL}) WHERE is_test"
    )
    assert_same_rows(
        forecast.drop_columns("predicted_outages"), run_sql(statement, odd_dir)
    )
    assert all(
        0 <= value < np.inf for value in forecast["predicted_outages"].to_pylist()
    )


def test_held_out_outages_do_not_leak_into_forecast(spark):
    history = "N1 N2 N3 S4 S5 S6"
    log = make_log(
        spark,
        {"calm": f"{history} S{WEEK + 5} S S", "stormy": f"{history} N{WEEK + 5} N N"},
    )
    healthy, failing = (
        forecast_outages(log, frame(spark, "probe_targets", []))
        .orderBy("target")
        .collect()
    )
    assert (healthy.probes, healthy.outages, failing.probes, failing.outages) == (
        4,
        0,
        4,
        1,
    )
    assert healthy.predicted_outages == failing.predicted_outages


def test_clusters_have_low_within_cluster_variance(spark, data_root):
    clusters = models.target_clusters(spark, f"{data_root}/sf0.01").toPandas()
    log_features = np.log1p(clusters[["loss_pct", "outage_rate", "mean_ms"]])
    points = (
        (log_features - log_features.mean()) / log_features.std(ddof=0)
    ).to_numpy()
    centroids = pd.DataFrame(points).groupby(clusters.cluster).mean().to_numpy()
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert len(clusters) >= 50 and set(clusters.cluster) == {0, 1, 2, 3}
    assert (squared_distances.argmin(axis=1) == clusters.cluster).mean() >= 0.95
    assert (
        squared_distances[clusters.index, clusters.cluster].sum()
        <= 0.5 * (points**2).sum()
    )


def test_cluster_features_match_sql_on_edge_cases(strained_spark, odd_dir):
    statement = """
        SELECT target, avg(is_failure::INT) * 100 AS loss_pct,
               (SELECT count(*) FROM outages o WHERE o.target = p.target) / count(*) * 3600 AS outage_rate,
               avg(rtt_ms) FILTER (is_sample) AS mean_ms
        FROM probes p GROUP BY target HAVING bool_or(is_sample)"""
    features = models.target_clusters(strained_spark, odd_dir).drop("cluster").toArrow()
    assert_same_rows(features, run_sql(with_definitions(statement), odd_dir))


@pytest.mark.parametrize("distinct", [1, 3, 4])
def test_up_to_k_distinct_points_get_separate_clusters(spark, distinct):
    rows = [
        (str(index), 0.0, 1.0, float(min(index, distinct - 1))) for index in range(60)
    ]
    features = frame(
        spark,
        "target string, loss_pct double, outage_rate double, mean_ms double",
        rows,
    )
    assignments = collect_rows(cluster_targets(features), "mean_ms", "cluster")
    assert len(assignments) == len({cluster for _, cluster in assignments}) == distinct


def test_latency_trend_is_numerically_stable_for_large_timestamps(spark):
    rtts = [round(rtt, 1) for rtt in np.random.default_rng(3).uniform(10, 60, 100)]
    rows = [
        (
            str(offset),
            second,
            f"[{stamp(offset + second)}] 64 bytes from a: time={rtt} ms",
        )
        for offset in (0, 10**11)
        for second, rtt in enumerate(rtts)
    ]
    slopes = [
        row.slope_ms_per_day
        for row in latency_trend(frame(spark, "probe_log", rows)).collect()
    ]
    np.testing.assert_allclose(
        slopes, [np.polyfit(range(100), rtts, 1)[0] * 86400] * 2, rtol=1e-11
    )


def test_change_point_detection_ignores_transient_shifts(spark, monkeypatch):
    monkeypatch.setattr(change_points, "_CHUNK_STRETCHES", 1)
    rng = Random(1)
    # Monitoring segments per target: (start minute, duration in minutes, baseline RTT in ms).
    segments_by_target = {
        **{
            f"congested {n}": [(0, 40, 20), (40, n, 90), (40 + n, 50, 20)]
            for n in (5, 10, 30)
        },
        "steady": [(0, 120, 20)],
        "rerouted": [(0, 70.1, 20), (70.1, 10, 45), (80.1, 20, 120), (100.1, 20, 45)],
        "shortened": [(0, 60, 45), (60, 5, 20)],
        "moved in a pause": [(0, 20, 20), (600, 40, 45)],
        "clock set back": [(9000, 40, 20), (0, 40, 45)],
        "nine minutes": [(0, 4, 20), (4, 5, 80)],
        "one minute": [(0, 1, 20)],
    }
    rows = [("untimed", seq, f"64 bytes from a: time={seq} ms") for seq in range(100)]
    for target, segments in segments_by_target.items():
        samples = [
            (round(60 * start) + offset, base_rtt)
            for start, duration, base_rtt in segments
            for offset in range(round(60 * duration))
        ]
        for seq, (second, base_rtt) in enumerate(samples):
            rtt = base_rtt + rng.random() + 400 * (rng.random() < 0.2)
            rows.append(
                (target, seq, f"[{stamp(second)}] 64 bytes from a: time={rtt:.2f} ms")
            )
    detected = change_points.detect_latency_change_points(
        frame(spark, "probe_log", rows)
    )
    assert collect_rows(
        detected.selectExpr("target", "changed_at", "round(shift_ms)", "verdict")
    ) == Counter(
        [
            ("rerouted", at(70 * 60 + 20), 25, "lasting"),
            ("shortened", at(60 * 60), -25, "lasting"),
            ("moved in a pause", at(600 * 60), 25, "lasting"),
            ("clock set back", at(0), 25, "lasting"),
            ("nine minutes", at(4 * 60), 60, "undecided"),
            ("one minute", None, None, "too_short"),
        ]
    )


def test_unknown_phrases_are_classified_by_behaviour(spark):
    # These message templates are synthetic and do not come from a real probe tool.
    reply = "Antwort von a (Zeit={}ms)"
    loss = "Frist {} verstrichen"
    router_error = "Router {} sagt nein"
    messages = []
    for second in range(600):
        if second % 30 == 0:
            messages += [
                (second, "no answer yet"),
                (second, router_error.format(second)),
            ]
        else:
            messages.append(
                (second, (loss if second % 30 < 5 else reply).format(second))
            )
        if second % 30 == 9:
            messages += [(second, "note: kettle on"), (second, "")]
    lines = [
        f"[{stamp(second)}] {text}" for second, text in [*messages, (600, "only once")]
    ]
    phrases = discover_phrases(
        frame(spark, "probe_log", [("host", *row) for row in enumerate(lines)])
    ).collect()
    templates = [reply, loss, router_error, "note: kettle on", "only once"]
    labels = [
        [row.acts_as for row in phrases if re.search(row.pattern, template.format(77))]
        for template in templates
    ]
    assert labels == [["reply"], ["loss"], ["loss"], [], []]
