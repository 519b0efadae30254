"""Queries that fit statistical and machine learning models to the logs."""

from pyspark.sql import DataFrame, SparkSession

from probelake.models import (
    causes,
    change_points,
    clusters,
    early_warning,
    forecast,
    link_state,
    phrases,
)
from probelake.sources.tables import read_table, read_tables


def link_state_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the two-state (good/bad) packet loss model to probes from the entire fleet."""
    return link_state.fit_link_model(read_table(spark, data_dir, "probe_log"))


def outage_cause_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each ticket's cause with a classifier trained on technicians' labels."""
    tickets, log = read_tables(spark, data_dir, "trouble_tickets", "probe_log")
    return causes.predict_causes(tickets, log)


def outage_early_warning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each target's probability of an outage starting in the next minute."""
    return early_warning.predict_outage_risk(read_table(spark, data_dir, "probe_log"))


def outage_rate_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each target's forecast and actual outages for the latest week."""
    log, targets = read_tables(spark, data_dir, "probe_log", "probe_targets")
    return forecast.forecast_outages(log, targets)


def target_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group targets into four clusters by packet loss, outage rate and latency."""
    return clusters.cluster_targets(
        clusters.compute_target_features(read_table(spark, data_dir, "probe_log"))
    )


def latency_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect persistent shifts in each target's baseline round-trip time."""
    return change_points.detect_latency_change_points(
        read_table(spark, data_dir, "probe_log")
    )


def trunk_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect latency change points on long-haul trunk links.

    Their logs span hours, enough to distinguish a route change from transient congestion.
    """
    return change_points.detect_latency_change_points(
        read_table(spark, data_dir, "trunk_log")
    )


def loss_phrase_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unrecognized phrases that behave like losses or replies, and suggest a pattern for each."""
    return phrases.discover_phrases(read_table(spark, data_dir, "probe_log"))
