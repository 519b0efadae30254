"""Sharding that preserves the corpus's source distribution, using proportional stratified interleaving.

The rows of each source are shuffled with a seed and ranked. A row with rank ``r`` out of ``n`` gets
the fractional rank ``(r + phase) / n``, which spreads every source evenly from 0 to 1. Any contiguous
range in that global order contains each source proportionally, and the shards are equal-sized ranges.
Each source has its own phase offset; otherwise all small sources would cluster in the middle shard.
Only built-in expressions are used, and no single task ranks an entire source or shard.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, struct, xxhash64

from probelake.llm.columns import column, columns_except
from probelake.llm.distribution import hash_fraction, with_group_rank
from probelake.partitioning import task_count

_SLICES_PER_TASK = 8


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    seed: int = 0,
    id_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot`` within it, both zero-based and contiguous.

    Shard row counts differ by at most one. The result depends on the rows and the seed, not on
    input order or partitioning. A null source is treated as a separate source. Duplicate rows each
    get a slot; rows with equal or null ids get adjacent ranks within their source. Existing
    ``shard`` and ``slot`` columns are replaced, and all others pass through unchanged, regardless
    of their values. Empty input produces empty output.
    """
    if num_shards < 1:
        raise ValueError(f"shards must be at least 1, got {num_shards}")
    num_slices = _SLICES_PER_TASK * task_count(docs.sparkSession)
    source = column(source_col)
    shuffled = docs.select(
        xxhash64(lit(seed), source.isNull(), source).alias("stratum"),
        hash_fraction(lit(seed), column(id_col)).alias("fraction"),
        struct(*columns_except(docs, ["shard", "slot"])).alias("row"),
    )
    ranked = _with_fractional_rank(
        shuffled, [xxhash64(col("row").cast("string"))], num_slices
    )
    ranks_only = _with_fractional_rank(shuffled.drop("row"), [], num_slices)
    return (
        with_group_rank(ranked, "corpus", ["stratum"], num_slices, counted=ranks_only)
        .withColumn("shard", expr(f"int(rank * {num_shards} div out_of)"))
        .select(
            "row.*",
            "shard",
            expr(f"rank - (shard * out_of + {num_shards - 1}) div {num_shards}").alias(
                "slot"
            ),
        )
    )


def write_shards(sharded_docs: DataFrame, destination: str) -> None:
    """Write the output of `assign_shards` to a new directory per shard, sorted by ``slot`` across files in name order."""
    sharded_docs.orderBy("shard", "slot").write.partitionBy("shard").parquet(
        destination
    )


def _with_fractional_rank(
    shuffled: DataFrame, tie_breakers: list[Column], num_slices: int
) -> DataFrame:
    fraction = (col("rank") + hash_fraction("stratum")) / col("out_of")
    ranked = with_group_rank(shuffled, "stratum", tie_breakers, num_slices).withColumns(
        {"fraction": fraction, "corpus": lit(True)}
    )
    return ranked.drop("rank", "out_of")
