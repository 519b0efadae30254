"""Link reliability metrics: failure frequency and recovery time. Each probe counts as one second."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    desc,
    lit,
    product,
    row_number,
    try_divide,
    when,
)

from probelake.functions.frames import up_to
from probelake.functions.lines import FAIL, OK
from probelake.operators.inventory import with_inventory_columns
from probelake.operators.outages import MIN_FAILS, validate_min_fails, probe_segments
from probelake.operators.streaks import find_streaks, is_loss, is_probe, is_reply


def reliability_summary(log: DataFrame, min_fails: int = MIN_FAILS) -> DataFrame:
    """Compute MTTR, MTBF, the longest outage and the longest loss-free segment per target."""
    probes = col("probes")
    is_outage = is_loss() & (probes >= validate_min_fails(min_fails))
    outage_count = count_if(is_outage)
    return (
        probe_segments(log)
        .groupBy("target")
        .agg(
            outage_count.alias("outages"),
            avg(when(is_outage & col("next_seq").isNotNull(), probes)).alias(
                "mttr_seconds"
            ),
            try_divide(F.sum(_value_or_zero(~is_outage, probes)), outage_count).alias(
                "mtbf_seconds"
            ),
            F.max(_value_or_zero(is_outage, probes)).alias("longest_outage"),
            F.max(_value_or_zero(is_reply(), probes)).alias("longest_clean"),
        )
    )


def loss_burstiness(log: DataFrame) -> DataFrame:
    """Compute probe status transition counts and drop and recovery probabilities per target."""

    def count_transitions(from_status: str, to_status: str) -> Column:
        into_streak = _value_or_zero(col("previous_status") == from_status, lit(1))
        within_streak = col("lines") - 1 if from_status == to_status else 0
        return F.sum(
            _value_or_zero(col("status") == to_status, into_streak + within_streak)
        ).alias(f"{from_status}_{to_status}")

    return (
        find_streaks(log)
        .filter(is_probe())
        .groupBy("target")
        .agg(
            count_transitions(OK, OK),
            count_transitions(OK, FAIL),
            count_transitions(FAIL, OK),
            count_transitions(FAIL, FAIL),
        )
        .selectExpr(
            "*",
            "try_divide(ok_fail, ok_ok + ok_fail) AS drop_prob",
            "try_divide(fail_ok, fail_ok + fail_fail) AS recover_prob",
        )
    )


def longest_outages(
    outages: DataFrame, targets: DataFrame, top_n: int = 100
) -> DataFrame:
    """Return the ``top_n`` outages ranked by loss count, with their site and provider."""
    ranking = [desc("fails"), "target", "start_seq"]
    # Each task keeps only its own top rows, so the ranking window sees at most ``top_n`` rows.
    top = (
        outages.orderBy(*ranking)
        .limit(top_n)
        .withColumn("position", row_number().over(Window.orderBy(*ranking)))
    )
    return with_inventory_columns(top, targets, "site", "provider").select(
        "position",
        "target",
        "site",
        "provider",
        "start_seq",
        "start_ts",
        "end_ts",
        "fails",
        "is_open",
    )


def outage_survival(outages: DataFrame, targets: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier curve of outage length per provider, treating open outages as censored.

    The windows run over distinct outage lengths, so n losses produce at most sqrt(2n) rows.
    """
    per_target = outages.groupBy("target", "fails").agg(
        count_if(~col("is_open")).alias("recovered"),
        count_if("is_open").alias("still_open"),
    )
    length_counts = (
        with_inventory_columns(per_target, targets, "provider")
        .groupBy("provider", "fails")
        .agg(
            F.sum("recovered").alias("recovered"),
            F.sum("still_open").alias("still_open"),
        )
    )
    window = Window.partitionBy("provider")
    at_risk = F.sum(col("recovered") + col("still_open")).over(
        up_to(window.orderBy(desc("fails")))
    )
    conditional_survival = (col("at_risk") - col("recovered")) / col("at_risk")
    return length_counts.select(
        "provider", "fails", at_risk.alias("at_risk"), "recovered", "still_open"
    ).withColumn(
        "survival", product(conditional_survival).over(up_to(window.orderBy("fails")))
    )


def _value_or_zero(condition: Column, value: Column) -> Column:
    return when(condition, value).otherwise(0)
