"""Match trouble tickets to the outages detected in the log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    min_by,
    sequence,
    struct,
    when,
)

from probelake.functions.clock import floor_to, to_epoch_seconds
from probelake.operators.durations import outage_spans
from probelake.operators.spans import explode_cells, explode_enclosing_cells
from probelake.sources.scratch import materialize


def match_tickets(
    tickets: DataFrame, outages: DataFrame, tolerance: int = 300
) -> DataFrame:
    """Match each ticket to its target's nearest outage within ``tolerance`` seconds.

    Ties are broken by the lowest ``start_seq``. Outages are pre-aggregated to one per time cell or
    per second before the join, which bounds the candidates per ticket however many outages overlap.
    """
    spans = materialize(
        outage_spans(outages).select("target", "start", "end", "start_seq", "fails")
    )
    valid_tickets = tickets.select(
        "ticket_id", "target", to_epoch_seconds(col("noticed_at")).alias("time")
    ).dropna()
    candidates = _find_overlapping_outages(valid_tickets, spans).unionByName(
        _find_nearby_outages(valid_tickets, spans, tolerance)
    )
    best_matches = candidates.groupBy("ticket_id").agg(
        F.min(struct("distance_seconds", "start_seq", "fails")).alias("best")
    )
    distance = col("best.distance_seconds")
    verdict = (
        when(col("target").isNull() | col("noticed_at").isNull(), "invalid")
        .when(distance == 0, "during")
        .when(distance > 0, "near")
        .otherwise("no_outage")
    )
    matched = tickets.join(best_matches, "ticket_id", "left")
    return matched.select(
        "ticket_id", verdict.alias("verdict"), "best.start_seq", "best.fails", distance
    )


def _find_overlapping_outages(tickets: DataFrame, spans: DataFrame) -> DataFrame:
    """Return candidate outages that were in progress at each ticket's timestamp."""
    cells = (
        explode_cells(spans)
        .groupBy("target", "level", "cell")
        .agg(*_first_outage_aggregates())
    )
    overlapping = explode_enclosing_cells(tickets, "time").join(
        cells, ["target", "level", "cell"]
    )
    return overlapping.select(
        "ticket_id", lit(0).cast("long").alias("distance_seconds"), "start_seq", "fails"
    )


def _find_nearby_outages(
    tickets: DataFrame, spans: DataFrame, tolerance: int
) -> DataFrame:
    """Return candidate outages that started or ended within ``tolerance`` seconds of each ticket."""
    ticket_time = col("time")
    boundary = col("edge")
    bucket_width = tolerance + 1
    boundaries = (
        spans.withColumn("edge", explode(array("start", "end")))
        .groupBy("target", boundary)
        .agg(*_first_outage_aggregates())
    )
    buckets = sequence(
        floor_to(ticket_time - tolerance, bucket_width),
        ticket_time + tolerance,
        lit(bucket_width),
    )
    return (
        tickets.withColumn("bucket", explode(buckets))
        .join(
            boundaries.withColumn("bucket", floor_to(boundary, bucket_width)),
            ["target", "bucket"],
        )
        .select(
            "ticket_id",
            F.abs(ticket_time - boundary).alias("distance_seconds"),
            "start_seq",
            "fails",
        )
        .filter(col("distance_seconds") <= tolerance)
    )


def _first_outage_aggregates() -> list[Column]:
    return [
        F.min("start_seq").alias("start_seq"),
        min_by("fails", "start_seq").alias("fails"),
    ]
