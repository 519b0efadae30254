"""Predict the risk of an outage starting in the next minute from a target's latency and loss history."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    pmod,
    try_divide,
    try_element_at,
    when,
)

from probelake.functions.clock import MINUTE, floor_to, to_timestamp
from probelake.functions.frames import up_to
from probelake.models.training import (
    feature_array,
    in_last_week,
    with_class_probabilities,
)
from probelake.operators.incidents import outage_starts
from probelake.operators.streaks import (
    explode_streaks,
    find_streaks,
    is_loss,
    timed_probes,
)
from probelake.sources.scratch import materialize_with_metric


def predict_outage_risk(log: DataFrame) -> DataFrame:
    """Predict ``risk`` for each target and minute with a latency sample, training on all but the last week."""
    minute_features = (
        _aggregate_by_minute(log)
        .withColumn("features", feature_array(_build_features()))
        .filter(col("samples") > 0)
    )
    model_input = minute_features.select("target", "minute", "outage_next", "features")
    dataset, max_minute = materialize_with_metric(model_input, F.max("minute"))
    split_dataset = dataset.withColumn(
        "split",
        when(in_last_week(col("minute"), max_minute), "test").otherwise("train"),
    )
    return with_class_probabilities(
        split_dataset,
        ["target", "minute"],
        "outage_next",
        trees=24,
        depth=7,
        min_leaf=10,
    ).select(
        "target",
        to_timestamp(col("minute")).alias("minute_start"),
        "split",
        "outage_next",
        coalesce(try_element_at("chances", lit("true")), lit(0.0)).alias("risk"),
    )


def _aggregate_by_minute(log: DataFrame) -> DataFrame:
    """Aggregate probes per target and minute, and label whether an outage starts in the next minute."""
    streaks = find_streaks(log, samples=True)
    rtt = col("rtt_ms")
    minute = floor_to(col("time"), MINUTE)
    second = pmod("time", lit(MINUTE))
    last_15s_rtt = when(second >= 45, rtt)
    outage_labels = outage_starts(streaks).select(
        "target", (minute - MINUTE).alias("minute"), lit(True).alias("outage_next")
    )
    return (
        explode_streaks(timed_probes(streaks))
        .groupBy("target", minute.alias("minute"))
        .agg(
            count("*").alias("probes"),
            count_if(is_loss()).alias("lost"),
            count(rtt).alias("samples"),
            F.max(second).alias("last_second"),
            F.max(when(is_loss(), second)).alias("last_loss_second"),
            F.min(rtt).alias("floor_ms"),
            avg(when(second.between(30, 44), rtt)).alias("middle_ms"),
            avg(last_15s_rtt).alias("closing_ms"),
            F.min(last_15s_rtt).alias("closing_floor_ms"),
            F.min(when(second >= 56, rtt)).alias("final_ms"),
        )
        .join(outage_labels.distinct(), ["target", "minute"], "left")
        .fillna(False, ["outage_next"])
    )


def _build_features() -> dict[str, Column]:
    """Build features with no lookahead past the current minute. The window has at most one row per calendar minute."""
    history_window = up_to(Window.partitionBy("target").orderBy("minute"))
    running_min_ms = F.min("floor_ms").over(history_window)
    last_15s_mean, last_15s_min, last_4s_min, minute_min = map(
        col, ("closing_ms", "closing_floor_ms", "final_ms", "floor_ms")
    )
    return {
        "last_second": col("last_second"),
        "last_loss_second": col("last_loss_second"),
        "probes": col("probes"),
        "lost": col("lost"),
        "loss_history": avg(
            (col("lost") >= 3).cast("int") * when(col("probes") > 0, 1)
        ).over(history_window),
        "final_rise": last_4s_min - minute_min,
        "final_ratio": try_divide(last_4s_min, minute_min),
        "final_slope": try_divide(last_4s_min, last_15s_mean),
        "closing_rise": last_15s_mean - running_min_ms,
        "closing_ratio": try_divide(last_15s_min, minute_min),
        "closing_slope": try_divide(last_15s_mean, col("middle_ms")),
        "closing_scatter": last_15s_mean - last_15s_min,
    }
