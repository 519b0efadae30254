"""Tests for approximate nearest neighbour search, checked against brute-force search."""

from collections import Counter
from math import inf, nan

import numpy as np
import pytest

from probelake.llm import neighbours
from probelake.llm.hnsw import Graph
from probelake.llm.neighbours import build_index, search_index
from tests.building import frame
from tests.comparing import collect_rows
from tests.llm.corpus import with_clashing_columns

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def test_recall_across_shards_with_dense_cluster(spark):
    vectors = np.random.default_rng(0).normal(size=(4500, 48))
    vectors[::3] = vectors[0] + 0.05 * vectors[::3]
    df = frame(spark, VECTOR_SCHEMA, enumerate(vectors.tolist()))
    index = build_index(df, shard_rows=1600)
    assert sorted(
        vec_id for row in index.select("ids").collect() for vec_id in row.ids
    ) == list(range(4500))
    results = search_index(index, df.filter("vec_id % 50 = 0"), k=5).collect()

    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    nearest = {
        (query_id, vec_id)
        for query_id in range(0, 4500, 50)
        for vec_id in np.argsort(-unit_vectors @ unit_vectors[query_id])[1:6]
    }
    assert index.count() == 3 and len(results) == len(nearest)
    assert len(nearest & {(row.query_id, row.vec_id) for row in results}) >= 0.97 * len(
        nearest
    )
    exact_scores = [
        unit_vectors[row.query_id] @ unit_vectors[row.vec_id] for row in results
    ]
    assert [row.score for row in results] == pytest.approx(exact_scores, abs=1e-12)


def test_graph_connects_distant_clusters():
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(30, 16))[
        rng.integers(30, size=3000)
    ] + 0.02 * rng.normal(size=(3000, 16))
    unit_vectors = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(
        np.float32
    )
    results = Graph.build(unit_vectors, degree=8, beam=48).search(
        unit_vectors[::10], beam=32
    )
    assert np.mean(results.nodes[:, 0] == np.arange(0, 3000, 10)) > 0.95


@pytest.mark.parametrize("count", [1, 2, 40])
def test_full_width_beam_returns_exact_ranking_on_repeated_searches(count):
    vectors = np.random.default_rng(0).normal(size=(count, 6))
    unit_vectors = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(
        np.float32
    )
    graph = Graph.build(unit_vectors, degree=4, beam=16)
    for _ in range(2):
        assert (
            graph.search(unit_vectors, beam=count).nodes.tolist()
            == np.argsort(-unit_vectors @ unit_vectors.T).tolist()
        )


def test_ties_between_duplicate_vectors_are_broken_by_lowest_id(spark):
    df = frame(
        spark,
        VECTOR_SCHEMA,
        [
            (vec_id, [1.0, 2.0] if vec_id < 900 else [2.0, -vec_id])
            for vec_id in range(1000)
        ],
    )
    results = search_index(
        build_index(df, shard_rows=400), df.filter("vec_id IN (1, 500)"), k=3
    )
    expected = [(1, 1, 0), (1, 2, 2), (1, 3, 3), (500, 1, 0), (500, 2, 1), (500, 3, 2)]
    assert collect_rows(results, "query_id", "rank", "vec_id") == Counter(expected)


def test_search_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(
    spark,
):
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [1.0, nan], [-inf, 1.0]]
    valid_rows = [
        *[(10, [2.0**999, 0.0])] * 2,
        (11, [-(0.5**999), 0.0]),
        (12, [3.0, 4.0]),
        (13, [1.0, 1.0, 1.0]),
    ]
    df = frame(
        spark,
        VECTOR_SCHEMA,
        [*enumerate(invalid_vectors), (None, [1.0, 0.0]), *valid_rows],
    )
    df = with_clashing_columns(df, "shard", "dims", "score")
    nearest = [(10, 1, 12, 0.6), (11, 1, 12, -0.6), (12, 1, 10, 0.6)]
    expected = [*nearest, (10, 2, 11, -1), (11, 2, 10, -1), (12, 2, 11, -0.6)]
    assert collect_rows(search_index(build_index(df), df, k=5)) == Counter(expected)


def test_results_are_independent_of_shard_grouping(spark, monkeypatch):
    vectors = np.random.default_rng(1).normal(size=(600, 8))
    df = frame(
        spark, "vec_id bigint, embedding array<float>", enumerate(vectors.tolist())
    )
    index = build_index(df, shard_rows=100)
    queries = df.filter("vec_id % 2 = 0")
    grouped_results = collect_rows(search_index(index, queries, k=4))
    monkeypatch.setattr(neighbours, "RACK_VALUES", 1)
    assert (
        collect_rows(search_index(index, queries, k=4)) == grouped_results
        and len(grouped_results) == 300 * 4
    )


def test_id_with_multiple_vectors_appears_once_in_top_k(spark):
    duplicate_id_rows = [(2, [1.0, step / 100]) for step in range(5)]
    other_rows = [
        (1, [1.0, 0.0]),
        (3, [3.0, 4.0]),
        (4, [0.0, 1.0]),
        (5, [1.0, None]),
        (6, [1.0, nan]),
        (7, [inf, 0.0]),
    ]
    df = frame(
        spark,
        "vec_id bigint, embedding array<float>",
        [*duplicate_id_rows, *other_rows],
    )
    results = search_index(build_index(df), df.filter("vec_id = 1"), k=4)
    assert collect_rows(results) == Counter(
        [(1, 1, 2, 1.0), (1, 2, 3, 0.6), (1, 3, 4, 0.0)]
    )
