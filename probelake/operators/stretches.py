"""Segments: maximal runs of consecutive streaks that share a value (gaps and islands).

Up and down periods, slow periods, routes and monitor sessions are all segments. Adjacent rows are
merged in two passes: within each chunk, then across chunks. Only a chunk's first and last segments
can cross a chunk boundary, so only those are compared with segments from the log's other chunks.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    when,
)

from probelake.functions.frames import up_to
from probelake.operators.ordering import CHUNK, Order


class Measure(NamedTuple):
    """A per-segment metric. ``aggregate`` must be able to merge its own partial results, as sum does."""

    aggregate: Callable[[Column], Column]
    value: Column


def total(column: str) -> Measure:
    """Return a measure that sums ``column``."""
    return Measure(F.sum, col(column))


def find_segments(
    streaks: DataFrame,
    order: Order,
    value: Column,
    restart: Column | None = None,
    **measures: Measure
) -> DataFrame:
    """Return one row per segment of equal, non-null ``value`` in streaks already chunked by ``order``.

    A streak where ``restart`` is true always starts a new segment. In addition to the keys,
    ``value`` and the measures, each row has:

    - ``first_seq``, ``first_ts``, ``last_seq``, ``last_ts``: its first and last line, with their
      forward-filled timestamps;
    - ``next_seq``, ``next_ts``: the start of the next segment, null for the log's last segment;
    - ``previous_value``: the value of the previous segment, null for the log's first segment.
    """
    initial_segments = streaks.select(
        *order.keys,
        CHUNK,
        value.alias("value"),
        (lit(False) if restart is None else restart).alias("restart"),
        col("seq").alias("first_seq"),
        col("stamp").alias("first_ts"),
        "last_seq",
        col("last_stamp").alias("last_ts"),
        *[lit(None).alias(name) for name in ("previous_value", "next_seq", "next_ts")],
        *[measure.value.alias(name) for name, measure in measures.items()],
    )
    chunk_segments = _merge_adjacent_segments(
        initial_segments, [*order.keys, CHUNK], measures
    )
    is_complete = col("previous_value").isNotNull() & col("next_seq").isNotNull()
    regrouped = chunk_segments.withColumn(CHUNK, when(is_complete, col(CHUNK)))
    return _merge_adjacent_segments(regrouped, [*order.keys, CHUNK], measures).drop(
        CHUNK, "restart"
    )


def _merge_adjacent_segments(
    segments: DataFrame, group_keys: Sequence[str], measures: dict[str, Measure]
) -> DataFrame:
    """Within each group, fill in missing previous/next columns and merge adjacent segments of equal value."""
    window = Window.partitionBy(*group_keys).orderBy("first_seq")
    has_next = col("next_seq").isNotNull()
    linked = segments.withColumns(
        {
            "previous_value": coalesce("previous_value", lag("value").over(window)),
            "next_seq": coalesce("next_seq", lead("first_seq").over(window)),
            "next_ts": when(has_next, col("next_ts")).otherwise(
                lead("first_ts").over(window)
            ),
        }
    )
    is_segment_start = col("restart") | ~col("value").eqNullSafe(col("previous_value"))
    first_row_cols = ["value", "restart", "previous_value", "first_seq", "first_ts"]
    last_row_cols = ["last_seq", "last_ts", "next_seq", "next_ts"]
    return (
        linked.withColumn("stretch", count_if(is_segment_start).over(up_to(window)))
        .groupBy(*group_keys, "stretch")
        .agg(
            *[min_by(name, "first_seq").alias(name) for name in first_row_cols],
            *[max_by(name, "first_seq").alias(name) for name in last_row_cols],
            *[
                measure.aggregate(col(name)).alias(name)
                for name, measure in measures.items()
            ],
        )
        .drop("stretch")
    )
