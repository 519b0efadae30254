"""Pack documents into training sequences using best-two-fit bin packing (Friesen and Langston, 1991).

Each sequence is filled greedily with the longest chunks that fit. Its shortest chunk is then
replaced by two unpacked chunks if that leaves less unused space.

Chunks of equal length are interchangeable, so a single packing plan is computed for the whole
corpus from a histogram of chunk lengths, which has at most ``capacity`` rows. Each chunk is then
assigned a position from its rank among chunks of the same length. No space is wasted at partition
boundaries, and the result is independent of partitioning.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from probelake.llm.arrays import lengths_to_offsets, segment_ids, concat_ranges
from probelake.llm.columns import (
    column,
    columns_except,
    limit_arrow_batch_size,
    iter_text_batches,
)
from probelake.llm.distribution import hash_fraction, with_group_rank
from probelake.llm.tokenizing import ID_TYPE, Encoder
from probelake.partitioning import task_count
from probelake.sources.scratch import materialize

_CHUNK_SCHEMA = "piece int, start bigint, length bigint, ids binary"
_PLAN_SCHEMA = pa.schema(
    dict.fromkeys(
        ["length", "first_rank", "end_rank", "copies", "sequence", "place"], pa.int64()
    )
)


def chunk_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it into chunks of ``capacity`` tokens if it is longer.

    Each row has the id column, the 0-based chunk index ``piece``, the token offset ``start`` within
    the document, ``length``, and the token ``ids`` as little-endian uint32. A null or empty text
    produces only ``end_id``. Every input row is chunked, even if its id is null or duplicated.
    Other columns are ignored.
    """
    _check_capacity(capacity)
    texts = limit_arrow_batch_size(docs.select(column(id_col), column(text_col)))
    chunk_batches = partial(
        _tokenize_and_chunk,
        encoder=Encoder(docs.sparkSession, tokenizer_path),
        capacity=capacity,
        end_id=end_id,
    )
    return texts.mapInArrow(
        chunk_batches, StructType([texts.schema[0], *StructType.fromDDL(_CHUNK_SCHEMA)])
    )


def pack_chunks(chunks: DataFrame, capacity: int, id_col: str = "doc_id") -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` within that sequence, both 0-based and contiguous.

    Requires the id column, ``piece`` and ``length``. Raises ValueError if a length is null or not
    between 1 and ``capacity``. Other columns pass through, except that existing ``sequence_id`` and
    ``offset`` columns are replaced. Duplicate rows are each packed. Ties are broken by hash, and
    empty input produces empty output.
    """
    _check_capacity(capacity)
    spark = chunks.sparkSession
    rows = materialize(
        chunks.select(
            "length",
            hash_fraction(column(id_col), "piece").alias("fraction"),
            struct(*columns_except(chunks, ["sequence_id", "offset"])).alias("row"),
        )
    )
    counts = dict(
        rows.groupBy(when(col("length").between(1, capacity), col("length")))
        .count()
        .collect()
    )
    if None in counts:
        raise ValueError(f"{counts[None]} pieces have no length from 1 to {capacity}")
    plan = spark.createDataFrame(
        pa.Table.from_pylist(list(_places(counts, capacity)), _PLAN_SCHEMA)
    )
    return (
        with_group_rank(
            rows, "length", [xxhash64(col("row").cast("string"))], task_count(spark)
        )
        .join(broadcast(plan), "length")
        .filter("rank >= first_rank AND rank < end_rank")
        .selectExpr(
            "row.*",
            "sequence + (rank - first_rank) div copies AS sequence_id",
            "place + (rank - first_rank) % copies * length AS offset",
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed chunks into one row per ``sequence_id``, with token ``ids`` and chunk start ``offsets``."""
    sorted_chunks = array_sort(collect_list(struct("offset", "ids")))
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, chunk: concat(acc, chunk))
    sequences = packed.groupBy("sequence_id").agg(sorted_chunks.alias("pieces"))
    return sequences.select(
        "sequence_id", token_ids.alias("ids"), col("pieces.offset").alias("offsets")
    )


def best_two_fit(
    counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Pack a histogram of chunk lengths, yielding each pattern of lengths and the number of sequences that use it.

    A pattern is repeated until too few chunks of one of its lengths remain, which leaves fewer than
    ``capacity`` of that length and at most half as many as before. The number of patterns is
    therefore bounded by the capacity alone, regardless of corpus size.
    """
    remaining = np.zeros(capacity + 1, np.int64)
    remaining[list(counts)] = list(counts.values())
    while remaining.any():
        pattern, gap = _fill_greedily(remaining, capacity)
        shortest = min(pattern)
        # Replacing a sequence's only chunk gains nothing, since that chunk would still need a sequence.
        if (
            gap
            and pattern.total() > 1
            and sum(pair := _find_best_fit_pair(remaining, gap + shortest)) > shortest
        ):
            pattern = pattern - Counter([shortest]) + Counter(pair)
            np.add.at(remaining, [shortest, *pair], [1, -1, -1])
        repeats = int(
            min(remaining[length] // copies for length, copies in pattern.items())
        )
        for length, copies in pattern.items():
            remaining[length] -= repeats * copies
        yield pattern, 1 + repeats


def _fill_greedily(remaining: np.ndarray, gap: int) -> tuple[Counter, int]:
    """Remove the longest chunks that fit from ``remaining`` in place. Return the pattern and the unused capacity."""
    pattern = Counter()
    lengths = np.flatnonzero(remaining)
    while num_fitting := np.searchsorted(lengths, gap, "right"):
        length = int(lengths[num_fitting - 1])
        lengths = lengths[: num_fitting - 1]
        pattern[length] = min(int(remaining[length]), gap // length)
        remaining[length] -= pattern[length]
        gap -= pattern[length] * length
    return pattern, gap


def _find_best_fit_pair(remaining: np.ndarray, gap: int) -> tuple[int, ...]:
    """Return the two unpacked lengths with the largest sum that fits in ``gap``, or an empty tuple if none fit.

    Ties go to the most balanced pair, which saves short chunks for later gaps.
    """
    lengths = np.repeat(np.arange(gap), np.minimum(remaining[:gap], 2))
    complement_idx = np.searchsorted(lengths, gap - lengths, "right") - 1
    shorter_idx = np.flatnonzero(complement_idx > np.arange(len(lengths)))[::-1]
    if not len(shorter_idx):
        return ()
    best_idx = shorter_idx[
        np.argmax(lengths[shorter_idx] + lengths[complement_idx[shorter_idx]])
    ]
    return int(lengths[best_idx]), int(lengths[complement_idx[best_idx]])


def _places(counts: Mapping[int, int], capacity: int) -> Iterator[dict]:
    """Yield the packing plan as `_PLAN_SCHEMA` rows.

    Each row assigns a rank range of one chunk length, ``copies`` at a time, to consecutive
    sequences starting at ``sequence``.
    """
    sequence_id, next_rank = 0, Counter()
    for pattern, num_sequences in best_two_fit(counts, capacity):
        offset = 0
        for length, copies in pattern.items():
            rank_range = next_rank[length], next_rank[length] + copies * num_sequences
            yield dict(
                zip(
                    _PLAN_SCHEMA.names,
                    (length, *rank_range, copies, sequence_id, offset),
                )
            )
            next_rank[length] += copies * num_sequences
            offset += copies * length
        sequence_id += num_sequences


def _tokenize_and_chunk(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, capacity: int, end_id: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row_offset = 0
        for texts in iter_text_batches(batch[1]):
            token_ids, bounds = encoder.encode(texts)
            token_ids = np.insert(token_ids, bounds[1:], end_id)
            doc_lengths = np.diff(bounds) + 1
            chunk_counts = -(-doc_lengths // capacity)
            doc_idx = segment_ids(chunk_counts)
            chunk_idx = concat_ranges(0, chunk_counts)
            lengths = np.minimum(doc_lengths[doc_idx] - chunk_idx * capacity, capacity)
            buffers = [
                None,
                pa.py_buffer(lengths_to_offsets(lengths) * ID_TYPE.itemsize),
                pa.py_buffer(token_ids),
            ]
            yield pa.record_batch(
                {
                    batch.schema.names[0]: batch[0].take(row_offset + doc_idx),
                    "piece": chunk_idx.astype(np.int32),
                    "start": chunk_idx * capacity,
                    "length": lengths,
                    "ids": pa.Array.from_buffers(
                        pa.large_binary(), len(lengths), buffers
                    ).cast(pa.binary()),
                }
            )
            row_offset += len(texts)


def _check_capacity(capacity: int) -> None:
    if capacity < 1:
        raise ValueError(f"capacity must be at least 1, got {capacity}")
