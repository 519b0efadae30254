"""Approximate nearest neighbour search by cosine similarity, merging results from one HNSW graph per shard.

Every valid vector is indexed. Rows are hash-partitioned by id, so shards stay balanced however the
vectors cluster, and identical vectors in a shard share one node. Build time is linear in the row
count, and a query costs one graph traversal per shard: set ``shard_rows`` as high as task memory
allows, and increase the search ``beam`` accordingly.

Each search task loads a size-bounded partition of shards, identified by the ``rack`` column. It
streams all queries in blocks and merges its shards' results locally, so queries and matches are
shuffled per partition rather than per shard.

A vector is skipped if it is null, empty, all zero, has a null or non-finite component, or has a
null id. Vectors are only compared with others of the same dimension.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    ceil,
    col,
    collect_list,
    count,
    desc,
    greatest,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from probelake.llm.arrays import lengths_to_offsets, segment_ids, concat_ranges
from probelake.llm.columns import column
from probelake.llm.distribution import join_side
from probelake.llm.hnsw import WALKS, Graph
from probelake.partitioning import task_count
from probelake.sources.scratch import materialize

# Approximate number of vector components per search partition, unless a single shard has more. Each takes ~20 bytes.
RACK_VALUES = 1 << 23

_QUERY_BLOCK_ROWS = 1024

_INDEX_SCHEMA = pa.schema(
    {
        "dims": pa.int32(),
        "shard": pa.int32(),
        "degree": pa.int32(),
        "vectors": pa.list_(pa.float64()),
        "links": pa.list_(pa.int32()),
        # Node n maps to ids[id_bounds[n]:id_bounds[n + 1]], in ascending order.
        "ids": pa.list_(pa.int64()),
        "id_bounds": pa.list_(pa.int64()),
    }
)
_MATCH_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "id": pa.int64(), "score": pa.float64()}
)


def build_index(
    vectors: DataFrame,
    shard_rows: int = 8192,
    degree: int = 16,
    beam: int = 64,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Build an HNSW index with one row per shard of about ``shard_rows`` vectors.

    Graphs are stored as flat arrays, so the index can be written to Parquet. Ids are integers.
    Duplicate rows are indexed once, other columns are ignored, and empty input produces no shards.
    """
    if shard_rows < 1 or degree < 2 or beam < 1:
        raise ValueError(
            "shard_rows and beam must be at least 1, and degree at least 2"
        )
    rows = _assign_groups(
        _select_valid_vectors(vectors, id_col, vector_col), "shard", shard_rows
    )

    def build_shard(key: tuple, shard: pa.Table) -> pa.Table:
        return _index_shard(key[0].as_py(), key[1].as_py(), shard, degree, beam)

    shards = rows.repartitionById(task_count(vectors.sparkSession), "shard").groupBy(
        "dims", "shard"
    )
    return materialize(
        shards.applyInArrow(build_shard, from_arrow_schema(_INDEX_SCHEMA))
    )


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    beam: int = 160,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return up to ``k`` nearest neighbours per query as ``query_id``, 1-based ``rank``, the id column and ``score``.

    The score is the double-precision cosine similarity of the original vectors, with ties broken by
    ascending id. Rows with the query's own id are excluded. If a query id or indexed id is duplicated,
    the pair appears once, with its highest score. A wider ``beam`` improves recall.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")
    query_blocks = (
        _assign_groups(
            _select_valid_vectors(queries, id_col, vector_col),
            "block",
            _QUERY_BLOCK_ROWS,
        )
        .groupBy("dims", "block")
        .agg(collect_list(struct("id", "vector")).alias("rows"))
        .selectExpr(
            "dims",
            "rows.id AS ids",
            "CAST(flatten(rows.vector) AS array<double>) AS vectors",
        )
    )
    num_partitions = _search_partition_count(index)
    shards = index.withColumn("rack", col("shard") % num_partitions)
    replicated_queries = query_blocks.join(
        join_side(shards.select("dims", "rack").distinct()), "dims"
    )
    matches = (
        shards.unionByName(replicated_queries, allowMissingColumns=True)
        .repartitionById(num_partitions, "rack")
        .sortWithinPartitions("dims", "rack", col("degree").isNull())
        .mapInArrow(
            partial(_search_partitions, k=k, beam=max(beam, k + 1)),
            from_arrow_schema(_MATCH_SCHEMA),
        )
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "id")
    )
    top_k = matches.withColumn("rank", rank).where(col("rank") <= k)
    return top_k.select("query_id", "rank", col("id").alias(id_col), "score")


def _select_valid_vectors(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Select ``id``, ``vector`` and ``dims`` for valid rows. Upcasting float32 is deferred to halve shuffle size."""
    typed_df = rows.select(column(id_col).cast("long"), column(vector_col)).toDF(
        "id", "vector"
    )
    if dict(typed_df.dtypes)["vector"] != "array<float>":
        typed_df = typed_df.withColumn("vector", col("vector").cast("array<double>"))
    # The NaN check evaluates to null if a component is null, so those vectors are filtered out too.
    has_only_numbers = ~array_contains("vector", lit(float("nan")).cast("float"))
    max_abs = greatest(array_max("vector"), -array_min("vector"))
    valid_df = typed_df.where(
        col("id").isNotNull()
        & has_only_numbers
        & (max_abs > 0)
        & (max_abs < float("inf"))
    )
    return valid_df.withColumn("dims", F.size("vector"))


def _assign_groups(rows: DataFrame, name: str, size: int) -> DataFrame:
    """Deduplicate rows and hash them into groups of about ``size`` per dimension. Rows sharing an id stay together."""
    group_counts = join_side(
        rows.groupBy("dims").agg(ceil(count("*") / size).alias(name))
    )
    return (
        rows.distinct()
        .join(group_counts, "dims")
        .withColumn(name, pmod(xxhash64("id"), name).cast("int"))
    )


def _search_partition_count(index: DataFrame) -> int:
    """Return a partition count that respects `RACK_VALUES` and saturates the cluster, capped at the shard count."""
    num_shards, num_values = index.selectExpr(
        "count(*)", "sum(bigint(size(id_bounds)) * dims)"
    ).first()
    return (
        min(
            num_shards,
            max(task_count(index.sparkSession), -(-num_values // RACK_VALUES)),
        )
        if num_shards
        else 1
    )


def _index_shard(
    dims: int, number: int, shard: pa.Table, degree: int, beam: int
) -> pa.Table:
    ids = shard["id"].to_numpy()
    rows = shard["vector"].combine_chunks().flatten().to_numpy().reshape(-1, dims)
    unique_vectors, inverse = np.unique(rows, axis=0, return_inverse=True)
    permutation = np.random.default_rng(number).permutation(len(unique_vectors))
    vectors = unique_vectors[permutation].astype(np.float64)
    node_idx = np.argsort(permutation)[inverse.ravel()]
    arrays = {
        "vectors": vectors.ravel(),
        "links": Graph.build(_l2_normalize(vectors), degree, beam).links,
        "ids": ids[np.lexsort((ids, node_idx))],
        "id_bounds": lengths_to_offsets(np.bincount(node_idx)),
    }
    return pa.Table.from_pylist(
        [{"dims": dims, "shard": number, "degree": degree, **arrays}], _INDEX_SCHEMA
    )


def _search_partitions(
    batches: Iterator[pa.RecordBatch], k: int, beam: int
) -> Iterator[pa.RecordBatch]:
    """Search each partition's shards. Shard rows must precede their query blocks, which have a null ``degree``."""
    rows = (row for batch in batches for row in batch.to_struct_array())
    for (dims, _), partition_rows in groupby(
        rows, lambda row: (row["dims"].as_py(), row["rack"].as_py())
    ):
        shards = []
        for row in partition_rows:
            ids, vectors = row["ids"].values.to_numpy(), row[
                "vectors"
            ].values.to_numpy().reshape(-1, dims)
            if row["degree"].is_valid:
                # Copy the arrays, since a view would keep the whole batch in memory.
                ids, links, bounds = (
                    row[name].values.to_numpy().copy()
                    for name in ("ids", "links", "id_bounds")
                )
                shards.append(
                    _Shard(
                        Graph(_l2_normalize(vectors), row["degree"].as_py(), links),
                        vectors,
                        ids,
                        bounds,
                    )
                )
            else:
                chunks = [
                    slice(start, start + WALKS) for start in range(0, len(ids), WALKS)
                ]
                matches = [
                    shard.matches(ids[chunk], vectors[chunk], k, beam)
                    for shard in shards
                    for chunk in chunks
                ]
                yield pa.record_batch(
                    list(_Matches(*map(np.concatenate, zip(*matches))).best(k)),
                    _MATCH_SCHEMA,
                )


class _Matches(NamedTuple):
    """Search results, with one array per column of `_MATCH_SCHEMA`."""

    query_ids: np.ndarray
    ids: np.ndarray
    scores: np.ndarray

    def best(self, k: int) -> "_Matches":
        """Return the top ``k`` distinct ids per query, excluding self-matches."""
        order = np.lexsort((-self.scores, self.ids, self.query_ids))
        query_ids = self.query_ids[order]
        ids = self.ids[order]
        keep_mask = query_ids != ids
        keep_mask[1:] &= (query_ids[1:] != query_ids[:-1]) | (ids[1:] != ids[:-1])
        order = order[keep_mask]
        # The sort is stable, so tied scores stay ordered by id.
        order = order[np.lexsort((-self.scores[order], self.query_ids[order]))]
        order = order[
            concat_ranges(0, np.unique(self.query_ids[order], return_counts=True)[1])
            < k
        ]
        return _Matches(*(values[order] for values in self))


class _Shard:
    """A shard's HNSW graph, original vectors and node-to-id mapping."""

    def __init__(
        self, graph: Graph, vectors: np.ndarray, ids: np.ndarray, id_bounds: np.ndarray
    ):
        self._graph = graph
        self._vectors = _rescale(vectors)
        self._norms = np.linalg.norm(self._vectors, axis=1)
        self._ids = ids
        self._id_bounds = id_bounds

    def matches(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int, beam: int
    ) -> _Matches:
        """Return the top ``k`` ids per query, reranking all nodes in its beam by exact score."""
        candidates, queries = self._graph.search(
            _l2_normalize(queries), beam
        ).nodes, _rescale(queries)
        dot_products = np.stack(
            [(self._vectors[nodes] * queries).sum(axis=1) for nodes in candidates.T],
            axis=1,
        )
        scores = dot_products / (
            self._norms[candidates] * np.linalg.norm(queries, axis=1, keepdims=True)
        )
        query_idx, beam_idx = np.nonzero(candidates >= 0)
        nodes = candidates[query_idx, beam_idx]
        # A node's ids all have the same score, so take the k smallest, plus one in case of a self-match.
        counts = np.minimum(self._id_bounds[nodes + 1] - self._id_bounds[nodes], k + 1)
        ids = self._ids[concat_ranges(self._id_bounds[nodes], counts)]
        pair_idx = segment_ids(counts)
        return _Matches(
            query_ids[query_idx[pair_idx]], ids, scores[query_idx, beam_idx][pair_idx]
        ).best(k)


def _rescale(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector by a power of two to avoid overflow or underflow when squaring. Cosines are unchanged."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    vectors = _rescale(vectors)
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)
