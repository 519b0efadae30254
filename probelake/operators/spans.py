"""Operations on spans: half-open integer intervals [``start``, ``end``), usually in seconds.

None of these operations compares a key's spans pairwise or collects them in a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    concat,
    count_if,
    explode,
    least,
    lit,
    sequence,
    shiftleft,
    stack,
    when,
)

from probelake.functions.clock import floor_to
from probelake.operators.ordering import (
    CHUNK,
    Order,
    last_seen,
    previous,
    running_max,
    running_sum,
)
from probelake.partitioning import spread

_STEPS_PER_TASK = 4096

# Cells are aligned ranges of width 1, 16, 256, ... In seconds, the widest covers over 2,000 years.
_CELL_BITS = 4
_CELL_LEVELS = 10


def label_overlaps(
    spans: DataFrame, keys: Sequence[str], *aggregates: Column, gap: int = 0
) -> DataFrame:
    """Return one row per key and ``start``, labelled with the ``merged_start`` of its overlap group.

    Spans are grouped transitively if they overlap or are at most ``gap`` apart.
    """
    order = Order(tuple(keys), "start")
    starts = spans.groupBy(*keys, "start").agg(F.max("end").alias("end"), *aggregates)
    with_max_end = order.carry(
        order.split(starts), reach=running_max("end").before_row()
    )
    is_group_start = col("reach").isNull() | (col("start") > col("reach") + gap)
    marked = with_max_end.withColumn(
        "merged_start", when(is_group_start, col("start"))
    ).drop("reach")
    return order.carry(marked, merged_start=last_seen("merged_start")).drop(CHUNK)


def merge_spans(
    spans: DataFrame, keys: Sequence[str], gap: int = 0, sums: Sequence[str] = ()
) -> DataFrame:
    """Merge spans that overlap or are at most ``gap`` apart, summing the columns in ``sums``."""
    totals = [F.sum(name).alias(name) for name in sums]
    labelled = label_overlaps(spans, keys, *totals, gap=gap)
    return labelled.groupBy(*keys, col("merged_start").alias("start")).agg(
        F.max("end").alias("end"), *totals
    )


def span_edges(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the spans ``opened`` and the net ``change`` in open spans per key and endpoint (``start``)."""
    edges = stack(lit(2), "start", lit(1), "end", lit(-1)).alias("start", "change")
    return (
        spans.select(*keys, edges)
        .groupBy(*keys, "start")
        .agg(
            count_if(col("change") > 0).alias("opened"), F.sum("change").alias("change")
        )
    )


def concurrency_timeline(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``end`` (the next edge) and ``depth`` (the number of spans open until then) to `span_edges` rows."""
    # All changes sum to 0, so a reverse scan finds both the next edge and the depth in one pass.
    windowed = Order(tuple(keys), "countdown").running(
        edges.withColumn("countdown", -col("start")),
        end=previous("start"),
        later=running_sum("change").before_row(),
    )
    return windowed.withColumn("depth", -col("later")).drop("countdown", "later")


def explode_steps(
    spans: DataFrame, keys: Sequence[str], step: int, output_col: str
) -> DataFrame:
    """Explode each span into the aligned ``step``-wide buckets it overlaps, with their start in ``output_col``.

    One bad timestamp can make a span last centuries, so long spans are split across tasks to avoid skew.
    """
    stride = step * _STEPS_PER_TASK
    last = col("end") - 1
    parts = spans.withColumn(
        "part", explode(sequence(floor_to(col("start"), step), last, lit(stride)))
    )
    steps = sequence("part", least(col("part") + stride - 1, last), lit(step))
    return (
        spread(parts, *keys, "part").withColumn(output_col, explode(steps)).drop("part")
    )


def explode_cells(spans: DataFrame) -> DataFrame:
    """Decompose each span into aligned cells: rows with ``level`` and ``cell``, at most 30 per level.

    A point is in a span if and only if one of its cells from `explode_enclosing_cells` matches one of
    the span's. This turns a range join into an equi-join whose inputs can be pre-aggregated by cell.
    """
    levels = spans.withColumn("level", _explode_levels())
    cell_start, cell_end = _contained_cell_range(col("level"))
    parent_start, parent_end = (
        shiftleft(bound, _CELL_BITS)
        for bound in _contained_cell_range(col("level") + 1)
    )
    has_parent_cells = (parent_start < parent_end) & (col("level") < _CELL_LEVELS - 1)
    boundary_cells = concat(
        _range_array(cell_start, parent_start), _range_array(parent_end, cell_end)
    )
    cells = when(has_parent_cells, boundary_cells).otherwise(
        _range_array(cell_start, cell_end)
    )
    return levels.filter(cell_start < cell_end).withColumn("cell", explode(cells))


def explode_enclosing_cells(points: DataFrame, point_col: str) -> DataFrame:
    """Explode each point into one row per ``level``, with the ``cell`` that contains it."""
    return points.withColumn("level", _explode_levels()).withColumn(
        "cell", _cell_index(col(point_col), col("level"))
    )


def _explode_levels() -> Column:
    return explode(lit(list(range(_CELL_LEVELS))))


def _cell_index(point: Column, level: Column) -> Column:
    return call_function("shiftright", point.cast("long"), level * _CELL_BITS)


def _contained_cell_range(level: Column) -> tuple[Column, Column]:
    """Return the half-open range of cells at ``level`` that are fully contained in the span."""
    return _cell_index(col("start") - 1, level) + 1, _cell_index(col("end"), level)


def _range_array(start: Column, end: Column) -> Column:
    return when(start < end, sequence(start, end - 1)).otherwise(array())
