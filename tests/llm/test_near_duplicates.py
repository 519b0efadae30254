"""Tests for HyperMinHash sketches and near-duplicate grouping, checked against a brute-force pairwise comparison."""

from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from probelake import partitioning
from probelake.llm import hyperminhash, near_duplicates
from probelake.llm.near_duplicates import (
    Likeness,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.building import frame
from tests.comparing import collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    generate_prose,
    make_shingles,
    with_clashing_columns,
    words_of,
)


def make_number_text(start: int, end: int) -> str:
    return " ".join(map(str, range(start, end)))


def make_sketches(texts: list[str]) -> hyperminhash.Sketches:
    return hyperminhash.sketch(
        Likeness(shingle_words=1).shingles([text.encode() for text in texts])
    )


def brute_force_duplicate_groups(
    texts: list[str | None], likeness: Likeness
) -> Counter:
    shingle_sets = [
        make_shingles(words_of(text), likeness.shingle_words) for text in texts
    ]
    groups = list(range(len(texts)))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if left and Fraction(len(left & right), len(left | right)) >= Fraction(
            str(likeness.threshold)
        ):
            low, high = sorted([groups[i], groups[j]])
            groups = [low if group == high else group for group in groups]
    return Counter(
        (doc_id, len(shingle_sets[doc_id]), group, group == doc_id)
        for doc_id, group in enumerate(groups)
    )


@pytest.mark.parametrize("size", [20, 300, 20_000])
def test_jaccard_estimates_are_accurate_across_set_sizes(size):
    shifts = np.array([0, size // 10, size // 2, size])
    sketches = make_sketches(
        [make_number_text(shift, shift + size) for shift in shifts]
    )
    assert sketches.sizes.tolist() == [size] * 4
    estimates = hyperminhash.estimate_jaccard(sketches, 0, np.arange(4))
    np.testing.assert_allclose(estimates, (size - shifts) / (size + shifts), atol=0.1)


def test_expected_collisions_match_observed_mean_for_disjoint_sets():
    sketches = make_sketches(
        [make_number_text(3000 * index, 3000 * (index + 1)) for index in range(200)]
    )
    collisions = [
        np.count_nonzero(left == right)
        for left, right in combinations(sketches.registers, 2)
    ]
    assert hyperminhash.expected_collisions(3000, np.array([3000])) == pytest.approx(
        [np.mean(collisions)], rel=0.15
    )


@pytest.mark.parametrize("size", [20, 200, 1000])
def test_pairs_at_threshold_share_lsh_band_and_pass_estimate_filter(size):
    ranges = [
        (index * size, index * size + length)
        for index in range(300)
        for length in (size, size * 17 // 20)
    ]
    sketches = make_sketches([make_number_text(*bounds) for bounds in ranges])
    bands = Likeness(threshold=0.85).bands(sketches)
    assert (bands[::2] == bands[1::2]).any(axis=1).all()
    estimates = [
        hyperminhash.estimate_jaccard(sketches, i, np.array([i + 1]))
        for i in range(0, 600, 2)
    ]
    assert min(estimates) >= hyperminhash.min_jaccard_estimate(0.85)


@pytest.mark.parametrize("likeness", [Likeness(3, 0.85), Likeness(5, 0.8)])
def test_groups_match_brute_force_across_many_tiles(
    strained_spark, monkeypatch, likeness
):
    monkeypatch.setattr(near_duplicates, "TILE_SHINGLES", 6000)
    monkeypatch.setattr(near_duplicates, "RUN_BYTES", 1)
    monkeypatch.setattr(partitioning, "BROADCAST_BYTES", -1)
    dense_cluster = [
        replace_words(generate_prose("crowd", 120), 5 - seed % 6, seed)
        for seed in range(90)
    ]
    chain = [make_number_text(5 * step, 5 * step + 100) for step in range(12)]
    at_threshold = [
        make_number_text(1000, 1022),
        make_number_text(1000, 1019),
        make_number_text(2000, 2022),
        make_number_text(2000, 2018),
    ]
    with_shared_passage = [
        generate_prose("passage", 80) + " " + generate_prose(seed, 5 + seed)
        for seed in range(30)
    ]
    short_texts = [
        "One two",
        "one\ttwo ",
        "two one",
        "É",
        "é",
        "one two one two one two",
        "one two one two",
    ]
    texts = [
        *dense_cluster,
        *chain[::2],
        *chain[1::2],
        *at_threshold,
        *with_shared_passage,
        *short_texts,
        *EDGE_CASE_TEXTS * 2,
    ]
    assert collect_rows(
        find_near_duplicates(documents(strained_spark, texts), likeness)
    ) == brute_force_duplicate_groups(texts, likeness)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_prose(1, 200)
    other_text = generate_prose(2, 200)
    expected = [(1, text), (5, other_text), (6, None), (7, None), (None, text)]
    rows = [*expected, (1, text), (2, text), (2, text), (3, replace_words(text, 1, 0))]
    docs = with_clashing_columns(
        frame(spark, "doc_id bigint, text string", rows), "kept", "component_id"
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns and collect_rows(
        deduplicated, "doc_id", "text"
    ) == Counter(expected)


def test_similarity_config_rejects_invalid_threshold():
    with pytest.raises(ValueError, match="threshold"):
        Likeness(threshold=0)
