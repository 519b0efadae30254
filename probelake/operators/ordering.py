"""Running aggregates over sequences that are too large for a single task.

``Window.partitionBy("target").orderBy("seq")`` sends a target's whole log to one task. An
`Order` instead splits each sequence into chunks of consecutive positions. Window functions run
within each chunk, one summary row per chunk is used to compute the carry-in from preceding chunks,
and the carry-in is joined back on the chunk key. The input rows are shuffled only once.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    expr,
    greatest,
    last,
    least,
    lit,
    shiftright,
)

from probelake.functions.frames import before, up_to
from probelake.partitioning import enable_shuffle_reuse

CHUNK = "chunk"

# A chunk spans 2 ** bits positions. Increase this setting when positions are sparse,
# for example if seq is a byte offset. It does not affect results.
CHUNK_BITS_SETTING = "spark.probelake.chunkBits"
DEFAULT_CHUNK_BITS = 16


@dataclass(frozen=True)
class Running:
    """A running aggregate of a column over a sequence. Nulls are ignored.

    ``accumulate`` is the window function, ``summarize`` aggregates a chunk given the value and position
    column names, and ``combine`` merges a row's chunk-local result with the carry-in from preceding chunks.
    """

    column: str
    accumulate: Callable[[str], Column]
    summarize: Callable[[str, str], Column]
    combine: Callable[[Column, Column], Column]
    frame: Callable[[WindowSpec], WindowSpec] = up_to

    def before_row(self) -> "Running":
        """Return the same aggregate with a window frame that excludes the current row."""
        return replace(self, frame=before)


def running_sum(column: str) -> Running:
    """Return the cumulative sum, which is 0 before the first value."""
    return Running(
        column,
        F.sum,
        lambda value, _: F.sum(value),
        lambda local, carry_in: _coalesce_zero(local) + _coalesce_zero(carry_in),
    )


def running_min(column: str) -> Running:
    """Return the cumulative minimum."""
    return Running(column, F.min, lambda value, _: F.min(value), least)


def running_max(column: str) -> Running:
    """Return the cumulative maximum."""
    return Running(column, F.max, lambda value, _: F.max(value), greatest)


def last_seen(column: str) -> Running:
    """Return the last non-null value up to and including each row (forward fill)."""
    return Running(
        column, lambda value: last(value, ignorenulls=True), _last_by, coalesce
    )


def previous(column: str) -> Running:
    """Return the last non-null value before each row."""
    return last_seen(column).before_row()


@dataclass(frozen=True)
class Order:
    """An ordering with one sequence per value of ``keys``, sorted by the integer column ``position``.

    Keys and positions must be non-null. Positions must be unique within a sequence, which
    bounds the size of a chunk.
    """

    keys: tuple[str, ...]
    position: str

    @property
    def within_chunk(self) -> WindowSpec:
        """A window over the rows of one chunk."""
        return Window.partitionBy(*self.keys, CHUNK).orderBy(self.position)

    @property
    def across_chunks(self) -> WindowSpec:
        """A window over a sequence that has been aggregated to one row per chunk."""
        return Window.partitionBy(*self.keys).orderBy(asc_nulls_first(CHUNK))

    def with_chunk(self, df: DataFrame) -> DataFrame:
        """Add the `CHUNK` column."""
        bits = int(
            df.sparkSession.conf.get(CHUNK_BITS_SETTING, str(DEFAULT_CHUNK_BITS))
        )
        return df.withColumn(CHUNK, shiftright(col(self.position).cast("long"), bits))

    def split(self, df: DataFrame) -> DataFrame:
        """Repartition by keys and chunk, in a single shuffle that all downstream steps reuse."""
        return enable_shuffle_reuse(self.with_chunk(df).repartition(*self.keys, CHUNK))

    def carry(
        self,
        chunked: DataFrame,
        initial: DataFrame | None = None,
        **aggregates: Running,
    ) -> DataFrame:
        """Add running aggregates to rows partitioned by `split`, without reshuffling them.

        ``initial`` holds the starting values for each key.
        """
        chunk_keys = [*self.keys, CHUNK]
        summaries = chunked.groupBy(*chunk_keys).agg(
            *[
                agg.summarize(agg.column, self.position).alias(name)
                for name, agg in aggregates.items()
            ]
        )
        if initial is not None:
            summaries = summaries.unionByName(initial, allowMissingColumns=True)
        preceding_chunks = before(self.across_chunks)
        carry_in = summaries.select(
            *chunk_keys,
            *[
                agg.accumulate(name).over(preceding_chunks).alias(f"_{name}")
                for name, agg in aggregates.items()
            ],
        )
        window = self.within_chunk
        local_exprs = {
            name: agg.accumulate(agg.column).over(agg.frame(window))
            for name, agg in aggregates.items()
        }
        return (
            chunked.withColumns(local_exprs)
            .join(carry_in, chunk_keys, "left")
            .withColumns(
                {
                    name: agg.combine(col(name), col(f"_{name}"))
                    for name, agg in aggregates.items()
                }
            )
            .drop(*[f"_{name}" for name in aggregates])
        )

    def attach(self, chunked: DataFrame, lookup: DataFrame) -> DataFrame:
        """Left-join a lookup table with one row per sequence to rows partitioned by `split`.

        Lookup rows are replicated per chunk to avoid skew, so a long sequence stays distributed
        across tasks whether or not the lookup table is small enough to broadcast.
        """
        chunk_keys = [*self.keys, CHUNK]
        chunk_lookup = (
            chunked.select(*chunk_keys).distinct().join(lookup, list(self.keys))
        )
        return chunked.join(chunk_lookup, chunk_keys, "left")

    def running(self, df: DataFrame, **aggregates: Running) -> DataFrame:
        """Add running aggregates to a DataFrame with any partitioning."""
        return self.carry(self.split(df), **aggregates).drop(CHUNK)

    def numbered(
        self, df: DataFrame, output_col: str, after: DataFrame | None = None
    ) -> DataFrame:
        """Add row numbers per sequence, starting at 1 or continuing from its ``output_col`` value in ``after``."""
        ones = self.split(df).withColumn(output_col, lit(1))
        return self.carry(ones, after, **{output_col: running_sum(output_col)}).drop(
            CHUNK
        )


def _last_by(value: str, position: str) -> Column:
    return expr(f"max_by({value}, {position}) FILTER (WHERE {value} IS NOT NULL)")


def _coalesce_zero(value: Column) -> Column:
    return coalesce(value, lit(0))
