"""Queries for the timing, duration and causes of each target's outages."""

from pyspark.sql import DataFrame, SparkSession

from probelake.operators import durations, reliability, tickets
from probelake.operators import outages as detection
from probelake.sources.scratch import materialize
from probelake.sources.tables import read_table


def outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per run of at least three lost packets, with its first loss, recovery and loss count."""
    return detection.find_outages(read_table(spark, data_dir, "probe_log"))


def outage_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each loss run meets the outage threshold, to show what the reports exclude."""
    return detection.loss_runs(read_table(spark, data_dir, "probe_log"))


def open_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the targets that are still down at the end of their log."""
    return detection.open_outages(read_table(spark, data_dir, "probe_log"))


def outage_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each outage to an hour and a day, for drill-down from a rollup to its outages."""
    with_periods = detection.with_period(
        detection.with_period(outages(spark, data_dir), "hour", "hour"), "day", "day"
    )
    return with_periods.select("target", "start_seq", "fails", "hour", "day")


def hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate outages, lost packets and uptime percentage by target and start hour."""
    return detection.hourly_rollup(outages(spark, data_dir))


def hourly_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each target's uptime percentage for hours with outages, excluding unknown hours."""
    return (
        hourly_rollup(spark, data_dir)
        .select("target", "period", "availability_pct")
        .dropna()
    )


def daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate outages and lost packets by target and start day."""
    return detection.roll_up(outages(spark, data_dir), "day")


def outage_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare outages and the losses they account for across thresholds, for threshold tuning."""
    return detection.threshold_sweep(read_table(spark, data_dir, "probe_log"))


def outage_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each outage by failure type to distinguish link, host and routing failures."""
    return detection.outage_reasons(read_table(spark, data_dir, "probe_log"))


def status_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the log into a materialized timeline of up and down segments."""
    return materialize(
        detection.status_segments(read_table(spark, data_dir, "probe_log"))
    )


def outage_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each outage's wall-clock duration and the uptime that preceded it."""
    return durations.outage_durations(outages(spark, data_dir))


def flapping_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect link flapping: three or more outages, each within a minute of the previous one."""
    return durations.flapping_episodes(outages(spark, data_dir))


def downtime_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate downtime to the wall-clock hours that each outage spans."""
    return durations.downtime_by_hour(outages(spark, data_dir))


def reliability_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each target's MTTR, MTBF, and longest down and up periods."""
    return reliability.reliability_summary(read_table(spark, data_dir, "probe_log"))


def loss_burstiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each target's failure and recovery probabilities to distinguish bursty from random loss."""
    return reliability.loss_burstiness(read_table(spark, data_dir, "probe_log"))


def longest_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 largest outages in the fleet, with their site and provider."""
    return reliability.longest_outages(
        outages(spark, data_dir), read_table(spark, data_dir, "probe_targets")
    )


def outage_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the survival function of outage length per provider, treating open outages as censored."""
    return reliability.outage_survival(
        outages(spark, data_dir), read_table(spark, data_dir, "probe_targets")
    )


def ticket_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each trouble ticket to its corresponding outage, if any."""
    return tickets.match_tickets(
        read_table(spark, data_dir, "trouble_tickets"), outages(spark, data_dir)
    )
