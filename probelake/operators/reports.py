"""Text reports as ordered rows: either a list of outages or an hourly or daily summary."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    lit,
    row_number,
    sort_array,
    struct,
)

from probelake.functions import wording
from probelake.functions.aggregates import sum_columns
from probelake.operators.ordering import CHUNK, Order
from probelake.operators.outages import (
    MIN_FAILS,
    validate_granularity,
    find_outages_in_streaks,
    summarize_periods,
)
from probelake.operators.streaks import BY_TARGET, find_streaks, is_probe

_LAST_POSITION = 2**63 - 1


def report_lines(
    log: DataFrame,
    min_fails: int = MIN_FAILS,
    coarse: str | None = None,
    order: Order = BY_TARGET,
) -> DataFrame:
    """Build each log's report as rows with its key, a 1-based ``line_no`` and ``text``.

    Without ``coarse`` there is one line per outage. With 'hour' or 'day' there is one per period
    with outages, followed by the totals. Lines are in log order, not timestamp order.
    """
    streaks = find_streaks(log, order)
    outages = find_outages_in_streaks(streaks, min_fails, order)
    if coarse is None:
        numbered = Order(order.keys, "position").numbered(
            outage_entries(outages, order.keys), "line_no"
        )
        return numbered.select(*order.keys, "line_no", "text")
    periods = period_entries(outages, order.keys, lit(validate_granularity(coarse)))
    return number_summary_lines(
        periods.unionByName(totals_entries(streaks, order.keys)), order.keys
    )


def outage_entries(outages: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the report ``position`` and ``text`` for each outage."""
    text = wording.format_outage(col("start_ts"), col("end_ts"), col("fails"))
    return outages.select(*keys, col("start_seq").alias("position"), text.alias("text"))


def period_entries(
    outages: DataFrame, keys: Sequence[str], granularity: Column
) -> DataFrame:
    """Return the report ``position`` and ``text`` for each hour or day in which outages began."""
    periods = summarize_periods(
        outages.withColumn("period", wording.period_of(col("start_ts"), granularity)),
        keys,
    )
    text = wording.format_period(col("period"), col("outages"), col("total_fails"))
    return periods.select(*keys, col("first_seq").alias("position"), text.alias("text"))


def totals_entries(streaks: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``position`` and ``text`` of the totals line for each log with at least one probe."""
    totals = with_totals_text(
        streaks.filter(is_probe()).groupBy(*keys).agg(*sum_columns("ok", "lost"))
    )
    return totals.select(*keys, lit(_LAST_POSITION).alias("position"), "text")


def with_totals_text(totals: DataFrame) -> DataFrame:
    """Add the totals line as ``text`` to rows with ``ok`` and ``lost``."""
    return totals.withColumn("text", wording.format_totals(col("ok"), col("lost")))


def number_summary_lines(entries: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Number each summary's entries from 1. The window size is bounded by the number of calendar periods."""
    line_no = row_number().over(Window.partitionBy(*keys).orderBy("position"))
    return entries.select(*keys, line_no.cast("long").alias("line_no"), "text")


def concat_entries(entries: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Concatenate entries into one ``report`` string per key, first within and then across chunks."""

    def concat_sorted(sort_col: str, text: Column) -> Column:
        return array_join(
            sort_array(collect_list(struct(sort_col, text.alias("text"))))["text"], ""
        )

    chunks = Order(tuple(keys), "position").with_chunk(entries)
    parts = chunks.groupBy(*keys, CHUNK).agg(
        concat_sorted("position", concat("text", lit("\n"))).alias("part")
    )
    return parts.groupBy(*keys).agg(concat_sorted(CHUNK, col("part")).alias("report"))
