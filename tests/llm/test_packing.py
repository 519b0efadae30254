"""Tests for document chunking and sequence packing."""

from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from probelake.llm.packing import (
    assemble_sequences,
    best_two_fit,
    chunk_documents,
    pack_chunks,
)
from probelake.llm.tokenizing import ID_TYPE, resolve_tokenizer_path
from tests.building import frame
from tests.comparing import collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_clashing_columns,
)

TOKENIZER = "word_bpe_49k.json"
PIECE_SCHEMA = "doc_id bigint, piece int, length bigint"


def pack_lengths(lengths: list[int], capacity: int) -> list[list[int]]:
    plan = best_two_fit(Counter(lengths), capacity)
    return [
        sorted(pattern.elements())
        for pattern, num_sequences in plan
        for _ in range(num_sequences)
    ]


def reference_packing(lengths: list[int], capacity: int) -> list[list[int]]:
    """Run naive best-two-fit packing, filling each sequence one chunk at a time."""
    remaining, sequences = sorted(lengths, reverse=True), []
    while remaining:
        sequence = []
        for length in list(remaining):
            if sum(sequence) + length <= capacity:
                sequence.append(remaining.pop(remaining.index(length)))
        pairs = [
            pair
            for pair in combinations(remaining, 2)
            if sequence[-1] < sum(pair) <= capacity - sum(sequence[:-1])
        ]
        if pairs and len(sequence) > 1:
            remaining = sorted([*remaining, sequence.pop()], reverse=True)
            sequence += [
                remaining.pop(remaining.index(length))
                for length in max(pairs, key=lambda pair: (sum(pair), min(pair)))
            ]
        sequences.append(sorted(sequence))
    return sequences


def assert_contiguous(rows: list, capacity: int) -> None:
    sequence_lengths = Counter()
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert (
        sorted(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) <= capacity
    )


def test_pair_replacement_uses_fewer_sequences_than_greedy_packing():
    assert pack_lengths([5, 4, 4, 3, 2, 2], 10) == [[2, 3, 5], [2, 4, 4]]


@given(st.lists(st.integers(1, 24), max_size=60))
@settings(max_examples=300, deadline=None, database=None)
def test_histogram_packing_matches_reference(lengths):
    assert pack_lengths(lengths, 24) == reference_packing(lengths, 24)


def test_packing_plan_stays_small_for_large_corpus():
    counts = dict(
        enumerate(np.random.default_rng(0).integers(10**9, size=512).tolist(), start=1)
    )
    plan = list(best_two_fit(counts, 512))
    assert len(plan) < 2000
    assert sum(
        pattern.total() * num_sequences for pattern, num_sequences in plan
    ) == sum(counts.values())


def test_packed_sequences_preserve_all_document_tokens(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 63,
        "a " * 64,
        *(generate_prose(seed, seed) for seed in range(60)),
    ]
    docs = with_clashing_columns(documents(spark, texts), "length", "ids")
    packed = pack_chunks(
        chunk_documents(docs, resolve_tokenizer_path(TOKENIZER), 64, end_id=1), 64
    )
    rows = sorted(packed.collect())
    assert_contiguous(rows, 64)
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, ID_TYPE)
        for row in assemble_sequences(packed).collect()
    }
    reconstructed = [[] for _ in texts]
    for row in rows:
        assert row.start == 64 * row.piece == len(reconstructed[row.doc_id])
        reconstructed[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ].tolist()
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER))
    assert reconstructed == [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        for text in texts
    ]


def test_packs_duplicate_and_null_id_chunks_regardless_of_partitioning(strained_spark):
    rows = (
        [(7, 0, 3)] * 40
        + [(None, 0, 3), (None, None, 10)]
        + [(doc_id, 0, 1 + doc_id % 9) for doc_id in range(50)]
    )
    chunks = with_clashing_columns(
        frame(strained_spark, PIECE_SCHEMA, rows), "Offset", "copies"
    )
    packed = pack_chunks(chunks, 10)
    assert_contiguous(packed.collect(), 10)
    assert collect_rows(packed, "doc_id", "piece", "length", "rank") == Counter(
        (*row, "mine") for row in rows
    )
    assert collect_rows(packed) == collect_rows(pack_chunks(chunks.repartition(5), 10))


@pytest.mark.parametrize("length", [None, 0, 11])
def test_invalid_chunk_length_raises(spark, length):
    with pytest.raises(ValueError, match="1 pieces have no length"):
        pack_chunks(frame(spark, PIECE_SCHEMA, [(1, 0, length)]), 10)
