"""Near-duplicate detection using HyperMinHash LSH, verified by exact Jaccard similarity of shingle sets.

Exact duplicates are collapsed first. The remaining texts become candidates if they share a band of
registers, are filtered by estimated similarity, and get an edge only if their exact similarity
meets the threshold.

LSH buckets are never exploded into pairs. The first pass compares each text with a single pivot,
which resolves most duplicate groups in linear time. The second pass compares the texts still
outside their bucket's largest group with the entire bucket. Both passes work in tiles of bounded
size, skip texts that are already connected, and emit only edges that merge two groups. A candidate
is skipped only if it cannot change the result.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    max_by,
    mode,
    nullif,
    pmod,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from probelake.llm import hyperminhash
from probelake.llm.arrays import lengths_to_offsets, segment_ids, concat_ranges
from probelake.llm.columns import (
    RUN_BYTES,
    column,
    limit_arrow_batch_size,
    unique_column_name,
    with_text_struct,
)
from probelake.llm.distribution import join_side
from probelake.llm.words import Shingles, Words
from probelake.operators.graph import label_non_root_nodes
from probelake.partitioning import broadcast_if_small, spread
from probelake.sources.scratch import materialize, scratch_folder, scratch_scope

# Approximate number of shingles per tile side. A minimum weight per text also bounds the number of short texts.
TILE_SHINGLES, _LEAST_WEIGHT = 1 << 17, 512

_TILE_KEYS = ["cell", "probe_block", "target_block"]
_SKETCH_SCHEMA = pa.schema(
    {"digest": pa.binary(), "size": pa.int64(), "bands": pa.list_(pa.int64())}
)


@dataclass(frozen=True)
class Likeness:
    """Shingle size and minimum Jaccard similarity for two texts to count as near duplicates.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer than
    ``shingle_words`` words is a single shingle, and a text with no words has none.
    """

    shingle_words: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                f"need at least one word per shingle and a threshold above 0 and up to 1, got {self}"
            )

    def shingles(self, texts: list[bytes]) -> Shingles:
        """Split the texts into word shingles."""
        return Shingles(Words(texts), self.shingle_words)

    def bands(self, sketches: hyperminhash.Sketches) -> np.ndarray:
        """Return the LSH band keys. Near duplicates are expected to share at least one."""
        return hyperminhash.band_keys(
            sketches.registers, hyperminhash.band_width(self.threshold)
        )

    def holds(
        self, intersection_sizes: np.ndarray, union_sizes: np.ndarray
    ) -> np.ndarray:
        """Return whether each Jaccard similarity meets the threshold, using integer arithmetic to avoid rounding."""
        threshold = Fraction(self.threshold).limit_denominator()
        return (
            intersection_sizes * threshold.denominator
            >= union_sizes * threshold.numerator
        )


def find_near_duplicates(
    docs: DataFrame,
    likeness: Likeness = Likeness(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the integer id, ``n_shingles``, ``component_id`` and ``kept`` flag for each row.

    ``component_id`` is the minimum id in the connected component, and that document is the one kept.
    Null or blank texts match nothing. Rows that share an id are treated as one document and get
    the same result. Rows with a null id are kept, with a null component. Other columns are ignored,
    and empty input produces empty output.
    """
    spark = docs.sparkSession
    texts = docs.select(
        column(id_col).cast("long").alias("id"), column(text_col).alias("text")
    )
    path = f"{scratch_folder(spark, 'duplicates')}/groups"
    with scratch_scope():
        sketched = with_text_struct(
            texts,
            "sketch",
            col("text"),
            partial(_compute_sketches, likeness=likeness),
            _SKETCH_SCHEMA,
        )
        sketches = materialize(sketched.select("id", "sketch.*"))
        valid_sketches = _with_canonical_ids(
            sketches.filter("id IS NOT NULL AND size > 0")
        )
        members = materialize(_bucket_members(valid_sketches.filter("id = original")))
        candidates = materialize(_choose_pivots(members))
        candidate_texts = texts.join(
            broadcast_if_small(candidates.select("id")), "id", "left_semi"
        ).distinct()
        find_edges = partial(
            _links, texts=materialize(candidate_texts), likeness=likeness
        )

        groups = label_non_root_nodes(find_edges(_build_pivot_cells(candidates))).toDF(
            "id", "group"
        )
        edges = groups.union(find_edges(_build_residual_cells(members, groups))).union(
            valid_sketches.select("id", "original")
        )
        components = broadcast_if_small(
            label_non_root_nodes(edges).toDF("id", "component")
        )
        result = sketches.join(components, "id", "left").selectExpr(
            "id",
            "size AS n_shingles",
            "coalesce(component, id) AS component_id",
            "nvl(component = id, true) AS kept",
        )
        result.write.parquet(path)
    return (
        spark.read.schema(result.schema).parquet(path).withColumnRenamed("id", id_col)
    )


def drop_near_duplicates(
    docs: DataFrame,
    likeness: Likeness = Likeness(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows kept by `find_near_duplicates` with all their columns, deduplicated by id and text."""
    join_key = unique_column_name(docs, "id")
    results = find_near_duplicates(docs, likeness, id_col, text_col).filter(
        column(id_col).isNotNull()
    )
    duplicate_counts = (
        results.groupBy(column(id_col).alias(join_key), "kept")
        .count()
        .filter("NOT kept OR count > 1")
    )
    duplicates = join_side(duplicate_counts.drop("count"))
    join_condition = column(id_col) == column(join_key)
    unique_docs = docs.join(duplicates.select(join_key), join_condition, "left_anti")
    repeated_ids = duplicates.filter("kept").select(join_key)
    if repeated_ids.isEmpty():
        return unique_docs
    return unique_docs.union(
        docs.join(repeated_ids, join_condition, "left_semi").dropDuplicates(
            [id_col, text_col]
        )
    )


def _compute_sketches(texts: list[bytes], likeness: Likeness) -> dict:
    sketches = hyperminhash.sketch(likeness.shingles(texts))
    digests = list(map(xxh3_128_digest, texts))
    return {
        "digest": digests,
        "size": sketches.sizes,
        "bands": list(likeness.bands(sketches)),
    }


def _with_canonical_ids(sketches: DataFrame) -> DataFrame:
    """Add ``original``, the minimum id among rows with identical text."""
    id_ranges = sketches.groupBy("digest").agg(
        F.min("id").alias("original"), F.max("id").alias("last")
    )
    duplicate_digests = join_side(
        id_ranges.filter("original < last").drop("last"), text_bytes=16
    )
    return sketches.join(duplicate_digests, "digest", "left").withColumn(
        "original", coalesce("original", "id")
    )


def _bucket_members(sketches: DataFrame) -> DataFrame:
    """Return ``band``, ``id`` and ``size`` for buckets with multiple texts, with the minimum id as ``pivot``."""
    entries = sketches.select("id", "size", explode("bands").alias("band"))
    buckets = entries.groupBy("band").agg(
        F.min("id").alias("pivot"), F.max("id").alias("last")
    )
    return entries.join(join_side(buckets.filter("pivot < last").drop("last")), "band")


def _choose_pivots(members: DataFrame) -> DataFrame:
    """Return each ``id`` with its ``size``, the ``pivot`` it shares the most bands with, and an ``is_pivot`` flag."""
    return members.groupBy("id").agg(
        F.max("size").alias("size"),
        mode(nullif("pivot", "id"), deterministic=True).alias("pivot"),
        bool_or(col("pivot") == col("id")).alias("is_pivot"),
    )


def _build_pivot_cells(candidates: DataFrame) -> DataFrame:
    """Build the first-pass cells, each comparing one pivot with the texts assigned to it."""
    cells = candidates.selectExpr(
        "explode(array(pivot, if(is_pivot, id, NULL))) AS cell", "id", "size"
    )
    return cells.filter("cell IS NOT NULL").selectExpr(
        "*", "id AS group", "id = cell AS probes"
    )


def _build_residual_cells(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Build cells for buckets that still contain multiple groups. Texts outside the largest group are the probes.

    Buckets with the same largest group share a cell, which avoids shuffling a text once per band.
    """
    labeled = members.join(broadcast_if_small(groups), "id", "left").withColumn(
        "group", coalesce("group", "id")
    )
    largest_group = max_by("group", struct("count", "group")).alias("cell")
    buckets = (
        labeled.groupBy("band", "group")
        .count()
        .groupBy("band")
        .agg(largest_group, count("*").alias("groups"))
    )
    entries = labeled.join(join_side(buckets.filter("groups > 1")), "band")
    return entries.selectExpr(
        "cell", "id", "size", "group", "group != cell AS probes"
    ).distinct()


def _links(entries: DataFrame, texts: DataFrame, likeness: Likeness) -> DataFrame:
    """Find edges between groups by comparing each entry flagged ``probes`` with all entries in its ``cell``.

    A cell's probes are split into probe blocks, and all of its entries into target blocks. A tile
    pairs one probe block with one target block.
    """
    entries = materialize(entries)
    weight = greatest("size", lit(_LEAST_WEIGHT))
    block_counts = entries.groupBy("cell").agg(
        ceil(F.sum(when(col("probes"), weight)) / TILE_SHINGLES).alias("probe_blocks"),
        ceil(F.sum(weight) / TILE_SHINGLES).alias("target_blocks"),
    )
    block_assignments = {
        "own_probe_block": when(col("probes"), pmod(xxhash64("id"), "probe_blocks")),
        "own_target_block": pmod(xxhash64("id"), "target_blocks"),
    }
    tile_expr = "named_struct('probe_block', {}, 'target_block', {})".format
    target_tiles = f"transform(sequence(0, probe_blocks - 1), block -> {tile_expr('block', 'own_target_block')})"
    probe_tiles = f"transform(sequence(0, target_blocks - 1), block -> {tile_expr('own_probe_block', 'block')})"
    tiles = (
        texts.join(broadcast_if_small(entries), "id")
        .join(join_side(block_counts.filter("target_blocks > 1")), "cell", "left")
        .fillna(1, ["probe_blocks", "target_blocks"])
        .withColumns(block_assignments)
        .selectExpr(
            "*",
            f"inline(if(probes, array_union({target_tiles}, {probe_tiles}), {target_tiles}))",
        )
        .selectExpr(
            *_TILE_KEYS,
            "group",
            "probe_block <=> own_probe_block AS is_probe",
            "target_block = own_target_block AS is_target",
            "binary(text) AS text",
        )
    )
    sorted_tiles = limit_arrow_batch_size(
        spread(tiles, *_TILE_KEYS).sortWithinPartitions(*_TILE_KEYS)
    )
    return sorted_tiles.mapInArrow(
        partial(_find_tile_edges, likeness=likeness), "group bigint, other bigint"
    )


def _find_tile_edges(
    batches: Iterator[pa.RecordBatch], likeness: Likeness
) -> Iterator[pa.RecordBatch]:
    """Find edges in batches of whole tiles, since most tiles have just two texts. Batching can only add valid edges."""
    rows = (
        row
        for batch in batches
        for i in range(0, len(batch), 256)
        for row in batch.slice(i, 256).to_pylist()
    )
    buffer, buffered_bytes = [], 0
    for _, tile in groupby(rows, itemgetter(*_TILE_KEYS)):
        for row in tile:
            buffer.append(row)
            buffered_bytes += max(len(row["text"]), _LEAST_WEIGHT)
        if buffered_bytes >= RUN_BYTES:
            yield _find_batch_edges(buffer, likeness)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield _find_batch_edges(buffer, likeness)


def _find_batch_edges(rows: list[dict], likeness: Likeness) -> pa.RecordBatch:
    shingles = likeness.shingles([row["text"] for row in rows])
    sketches = hyperminhash.sketch(shingles)
    shingle_sets = _ShingleSets(shingles)
    bands = likeness.bands(sketches)
    min_estimate = hyperminhash.min_jaccard_estimate(likeness.threshold)
    groups, is_probe, is_target = (
        np.array([row[name] for row in rows])
        for name in ("group", "is_probe", "is_target")
    )
    edges = {"group": [], "other": []}
    for probe in np.flatnonzero(is_probe):
        candidates = np.flatnonzero(
            is_target & (groups != groups[probe]) & (bands == bands[probe]).any(axis=1)
        )
        if len(candidates):
            candidates = candidates[
                hyperminhash.estimate_jaccard(sketches, probe, candidates)
                >= min_estimate
            ]
            matched_groups = np.unique(
                groups[
                    candidates[
                        likeness.holds(*shingle_sets.overlaps(probe, candidates))
                    ]
                ]
            )
            edges["group"] += [groups[probe]] * len(matched_groups)
            edges["other"] += list(matched_groups)
            groups[np.isin(groups, matched_groups)] = groups[probe]
    return pa.record_batch(
        {name: pa.array(endpoints, pa.int64()) for name, endpoints in edges.items()}
    )


class _ShingleSets:
    """The exact shingle set of each text. Shingles are compared by their words rather than by hash."""

    def __init__(self, shingles: Shingles):
        pairs = np.sort(segment_ids(shingles.counts) << 32 | shingles.codes())
        pairs = pairs[np.diff(pairs, prepend=-1) != 0]
        self._codes = pairs & 0xFFFFFFFF
        self._sizes = np.bincount(pairs >> 32, minlength=len(shingles.counts))
        self._starts = lengths_to_offsets(self._sizes)
        self._marks = np.zeros(len(pairs), bool)

    def overlaps(
        self, probe: int, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the intersection and union sizes of the probe's set with each candidate's set."""
        probe_codes = self._codes[self._starts[probe] : self._starts[probe + 1]]
        sizes = self._sizes[candidates]
        self._marks[probe_codes] = True
        is_shared = self._marks[
            self._codes[concat_ranges(self._starts[candidates], sizes)]
        ]
        self._marks[probe_codes] = False
        intersection_sizes = np.diff(
            lengths_to_offsets(is_shared)[lengths_to_offsets(sizes)]
        )
        return intersection_sizes, len(probe_codes) + sizes - intersection_sizes
