"""Skew-resistant ranking, range partitioning and join helpers that stay parallel when one key holds most rows."""

from bisect import bisect_right
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    floor,
    lit,
    row_number,
    shiftrightunsigned,
    xxhash64,
)

from probelake.functions.frames import before
from probelake.partitioning import broadcast_if_small
from probelake.sources.scratch import materialize

_SAMPLES_PER_RANGE = 64


def join_side(rows: DataFrame, text_bytes: Column | int = 0) -> DataFrame:
    """Materialize ``rows`` for a join with a much larger table, and broadcast them only if they are small enough."""
    return broadcast_if_small(materialize(rows), text_bytes)


def with_group_rank(
    rows: DataFrame,
    group_col: str,
    tiebreakers: Sequence[Column | str],
    num_slices: int,
    counted: DataFrame | None = None,
) -> DataFrame:
    """Add each row's zero-based ``rank`` within its non-null ``group_col``, and the group size as ``out_of``.

    Rows are ordered by the ``fraction`` column, which is uniformly distributed from 0 to 1, and then
    by ``tiebreakers``. Each group is split into ``num_slices`` slices by fraction, so only the
    per-slice counts are shuffled to a single task. Ranks do not depend on the number of slices.
    ``counted`` optionally supplies a cheaper plan with the same groups and fractions for counting.
    """
    slice_id = floor(col("fraction") * num_slices).alias("slice")
    group_window = Window.partitionBy(group_col)
    rank_offset = coalesce(
        F.sum("count").over(before(group_window.orderBy("slice"))), lit(0)
    )
    counts_df = (
        (rows if counted is None else counted).groupBy(group_col, slice_id).count()
    )
    offsets_df = counts_df.select(
        group_col,
        "slice",
        rank_offset.alias("rank"),
        F.sum("count").over(group_window).alias("out_of"),
    )
    rank_in_slice = (
        row_number().over(
            Window.partitionBy(group_col, "slice").orderBy("fraction", *tiebreakers)
        )
        - 1
    )
    sliced_df = rows.select("*", slice_id).join(offsets_df, [group_col, "slice"])
    return sliced_df.withColumn("rank", col("rank") + rank_in_slice).drop("slice")


def hash_fraction(*keys: Column | str) -> Column:
    """Hash the keys to a pseudorandom value in [0, 1) that is deterministic across task retries."""
    return shiftrightunsigned(xxhash64(*keys), 11) / float(1 << 53)


class KeyRanges:
    """Range partitions of a string column with roughly equal row counts, numbered in key order.

    Unlike with ``repartitionByRange``, the boundaries are known, so other rows can be routed to
    the ranges they overlap. Boundaries are estimated from a sample of about 64 keys per range.
    """

    def __init__(self, rows: DataFrame, key: str, count: int):
        sample_fraction = min(_SAMPLES_PER_RANGE * count / max(rows.count(), 1), 1.0)
        sample = sorted(
            row[0] for row in rows.sample(sample_fraction, seed=0).select(key).collect()
        )
        boundaries = sorted(
            {sample[len(sample) * index // count] for index in range(1, count)}
            if sample
            else ()
        )
        self.count = len(boundaries) + 1
        self._limits = rows.sparkSession.sparkContext.broadcast(boundaries)

    def find(self, key: str) -> int:
        """Return the ID of the range that contains ``key``."""
        return bisect_right(self._limits.value, key)

    def of(self, key: Column) -> Column:
        """Return a column of range IDs by applying `find` to each key."""

        def find_range_ids(keys: pa.Array) -> pa.Array:
            return pa.array(map(self.find, keys.to_pylist()), pa.int32())

        return arrow_udf(find_range_ids, "int")(key)
