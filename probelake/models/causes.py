"""Predict a ticket's root cause from its target's log around the time the issue was noticed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    arrays_zip,
    avg,
    col,
    count,
    count_if,
    explode,
    lit,
    map_keys,
    map_values,
    octet_length,
    sequence,
    try_divide,
    when,
)

from probelake.functions import lines as parse
from probelake.functions.clock import (
    to_decimal_seconds,
    floor_to,
    parse_timestamp_seconds,
)
from probelake.models.training import (
    feature_array,
    in_last_week,
    with_class_probabilities,
)
from probelake.partitioning import broadcast_if_small
from probelake.sources.scratch import materialize, materialize_with_metric

_SLOT_SECONDS = 10

# Feature windows, as inclusive ranges of slot offsets relative to the ticket's slot.
_FEATURE_WINDOWS = {
    "now": (-1, 0),
    "near": (-3, 1),
    "run_up": (-6, -2),
    "wide": (-18, 6),
}


def predict_causes(tickets: DataFrame, log: DataFrame) -> DataFrame:
    """Train on labelled tickets older than a week, then predict a cause and confidence for each ticket."""
    ticket_events = tickets.select(
        "ticket_id",
        "target",
        "cause",
        to_decimal_seconds(col("noticed_at")).alias("time"),
    )
    ticket_targets = broadcast_if_small(
        materialize(tickets.select("target").distinct()), octet_length("target")
    )
    start_offset, end_offset = _FEATURE_WINDOWS["wide"]
    ticket_features = (
        ticket_events.dropna(subset=["target", "time"])
        .withColumn("distance", explode(sequence(lit(start_offset), lit(end_offset))))
        .withColumn(
            "slot",
            floor_to(col("time"), _SLOT_SECONDS).cast("long")
            + col("distance") * _SLOT_SECONDS,
        )
        .join(
            _aggregate_by_slot(log.join(ticket_targets, "target", "left_semi")),
            ["target", "slot"],
            "left",
        )
        .groupBy("ticket_id", "cause", "time")
        .agg(feature_array(_build_features()).alias("features"))
    )
    dataset, max_time = materialize_with_metric(ticket_features, F.max("time"))
    split = when(col("cause").isNull(), "unlabelled").when(
        in_last_week(col("time"), max_time), "test"
    )
    split_dataset = dataset.withColumn("split", split.otherwise("train"))
    scored = with_class_probabilities(
        split_dataset, ["ticket_id"], "cause", trees=40, depth=7, min_leaf=2
    )
    top_class = array_max(
        arrays_zip(
            map_values("chances").alias("chance"), map_keys("chances").alias("cause")
        )
    )
    return scored.select(
        "ticket_id",
        "split",
        "cause",
        top_class["cause"].alias("predicted_cause"),
        top_class["chance"].alias("confidence"),
    )


def _aggregate_by_slot(log: DataFrame) -> DataFrame:
    """Aggregate timestamped lines per target and slot, so each ticket joins to a fixed number of rows."""
    line, status = col("line"), col("status")
    parsed_columns = {
        "slot": floor_to(parse_timestamp_seconds(parse.stamp(line)), _SLOT_SECONDS),
        "reason": when(status == parse.FAIL, parse.loss_reason(line)),
        "rtt_ms": parse.latency_sample_ms(line, status),
        "ttl": parse.ttl(line),
    }
    return (
        log.withColumn("status", parse.status(line))
        .withColumns(parsed_columns)
        .groupBy("target", "slot")
        .agg(
            count("*").alias("lines"),
            count_if(status == parse.OTHER).alias("unrecognized"),
            *[
                count_if(col("reason") == reason).alias(reason)
                for reason in parse.LOSS_PHRASES
            ],
            F.min("rtt_ms").alias("floor_ms"),
            avg("rtt_ms").alias("mean_ms"),
            F.min("ttl").alias("min_ttl"),
            F.max("ttl").alias("max_ttl"),
        )
    )


def _build_features() -> dict[str, Column]:
    """Build per-window features: failure rates, latency increase (congestion), jitter (wireless) and route changes."""
    features = {}
    for window_name, (start_offset, end_offset) in _FEATURE_WINDOWS.items():
        mask = when(col("distance").between(start_offset, end_offset), 1)
        for category in (*parse.LOSS_PHRASES, "unrecognized"):
            features[f"{window_name}_{category}"] = try_divide(
                F.sum(mask * col(category)), F.sum(mask * col("lines"))
            )
        features[f"{window_name}_rise"] = F.max(mask * col("floor_ms")) - F.min(
            "floor_ms"
        )
        features[f"{window_name}_scatter"] = avg(
            mask * (col("mean_ms") - col("floor_ms"))
        )
        features[f"{window_name}_ttl_range"] = F.max(mask * col("max_ttl")) - F.min(
            mask * col("min_ttl")
        )
    return features
