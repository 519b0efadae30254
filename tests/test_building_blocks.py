"""Test streak, running aggregate, span and graph operators against plain Python reference results."""

from collections import Counter
from itertools import accumulate
from random import Random

import pytest
from pyspark.sql.functions import lit

from probelake import partitioning
from probelake.operators.graph import connected_components, find_loops, find_roots
from probelake.operators.ordering import Order, last_seen, previous, running_sum
from probelake.operators.spans import (
    explode_cells,
    explode_enclosing_cells,
    merge_spans,
)
from probelake.operators.streaks import (
    compact_log,
    filter_after_seq,
    explode_streaks,
    find_streaks,
)
from probelake.operators.topology import blast_radius
from tests.building import frame, make_log, stamp
from tests.comparing import collect_rows


def test_streak_ends_when_minute_status_or_timestamp_step_changes(spark):
    log_df = make_log(spark, {"a": "S57 S58 S59 S60 S61 N62 S63 S64 S64 S S"})
    assert collect_rows(
        find_streaks(log_df), "seq", "lines", "stamp", "last_stamp", "is_stamped"
    ) == Counter(
        [
            (1, 3, stamp(57), stamp(59), True),
            (4, 2, stamp(60), stamp(61), True),
            (6, 1, stamp(62), stamp(62), True),
            (7, 2, stamp(63), stamp(64), True),
            (9, 1, stamp(64), stamp(64), True),
            (10, 2, stamp(64), stamp(64), False),
        ]
    )


def test_full_minute_streaks_explode_to_original_lines_regardless_of_input_order(spark):
    lines = [
        ("a", second, f"[{stamp(second)}] 64 bytes from a: time={second}.5 ms")
        for second in range(180)
    ]
    streaks_df = find_streaks(
        frame(spark, "probe_log", Random(1).sample(lines, 180)), samples=True
    )
    actual = collect_rows(
        explode_streaks(streaks_df), "lines", "seq", "stamp", "rtt_ms"
    )
    assert actual == Counter(
        (60, second, stamp(second), second + 0.5) for second in range(180)
    )


def test_filter_after_seq_splits_streak(spark):
    filtered_df = filter_after_seq(
        compact_log(make_log(spark, {"a": "S1 N2 N3 N4 S5"})), lit(2)
    )
    assert collect_rows(filtered_df, "seq", "stamp", "ok", "lost") == Counter(
        [(3, stamp(3), 0, 2), (5, stamp(5), 1, 0)]
    )


def test_running_aggregates_carry_across_chunks(strained_spark):
    rng = Random(2)
    positions = sorted({-(2**63), 2**63 - 1, *rng.sample(range(-200, 200), 150)})
    values = [rng.choice([None, None, None, rng.randrange(100)]) for _ in positions]
    df = frame(
        strained_spark,
        "key string, at bigint, value bigint",
        [("k", *row) for row in zip(positions, values)],
    )
    result_df = Order(("key",), "at").running(
        df,
        total=running_sum("value"),
        last=last_seen("value"),
        before=previous("value"),
    )
    totals = accumulate(value or 0 for value in values)
    last_values = list(
        accumulate(values, lambda last, value: last if value is None else value)
    )
    assert collect_rows(result_df, "at", "total", "last", "before") == Counter(
        zip(positions, totals, last_values, [None, *last_values])
    )


def random_spans(seed: int, longest: int) -> list[tuple[int, int]]:
    rng = Random(seed)
    return [
        (start, start + rng.randint(1, longest))
        for start in rng.choices(range(-500, 500), k=80)
    ]


def test_merge_spans_combines_overlapping_and_adjacent_spans(strained_spark):
    spans = random_spans(3, longest=25)
    covered = {point for span in spans for point in range(*span)}
    starts = sorted(point for point in covered if point - 1 not in covered)
    ends = sorted(point + 1 for point in covered if point + 1 not in covered)
    df = frame(
        strained_spark,
        "key string, start bigint, end bigint",
        [("k", *span) for span in spans],
    )
    assert collect_rows(merge_spans(df, ["key"]), "start", "end") == Counter(
        zip(starts, ends)
    )


def test_range_join_on_cells_matches_each_span_point_pair_once(spark):
    spans = [*random_spans(4, longest=600), (-(10**11), 10**11)]
    cells_df = explode_cells(frame(spark, "start bigint, end bigint", spans))
    joined_df = explode_enclosing_cells(spark.range(-600, 1200, 7), "id").join(
        cells_df, ["level", "cell"]
    )
    expected = [
        (start, end, point)
        for start, end in spans
        for point in range(-600, 1200, 7)
        if start <= point < end
    ]
    assert collect_rows(joined_df, "start", "end", "id") == Counter(expected)


def walk_ancestors(parents: dict, node: object) -> list:
    """Return a node's distinct ancestors in traversal order."""
    visited = {}
    while node in parents and parents[node] not in visited:
        node = parents[node]
        visited[node] = True
    return list(visited)


def random_parent_graph(seed: int, size: int) -> dict[int, int]:
    """Generate a child-to-parent mapping with long branching chains, a few roots and a few cycles."""
    rng = Random(seed)
    parents = {
        node: rng.choices([node - 1, rng.randrange(size)], [12, 1])[0]
        for node in range(1, size)
    }
    return {node: parent for node, parent in parents.items() if node % 150} | {
        size: size,
        40: 45,
    }


def test_finds_roots_and_detects_cycles(spark):
    parents = random_parent_graph(5, 400)
    edges_df = frame(spark, "node bigint, parent bigint", parents.items())
    paths = {node: walk_ancestors(parents, node) for node in parents}
    roots = [
        (node, None, None) if path[-1] in parents else (node, path[-1], len(path))
        for node, path in paths.items()
    ]
    assert collect_rows(find_roots(edges_df)) == Counter(roots)
    assert collect_rows(find_loops(edges_df)) == Counter(
        (node, min(path)) for node, path in paths.items() if node in path
    )


def test_blast_radius_of_deep_chains(spark):
    parents = random_parent_graph(6, 400)
    nodes = range(401)
    site_by_node = {node: f"site {node % 37}" if node % 5 else None for node in nodes}
    inventory = [
        (str(node), site_by_node[node], None, str(parents.get(node)), None)
        for node in nodes
    ]
    log_df = make_log(spark, {str(node): "N" * (node % 3) for node in nodes})
    ancestors = {node: set(walk_ancestors(parents, node)) for node in nodes}
    expected = []
    for node in nodes:
        descendants = [
            other for other in nodes if other != node and node in ancestors[other]
        ]
        child_count = sum(parents[other] == node for other in descendants)
        sites = {site_by_node[other] for other in descendants} - {None}
        expected.append(
            (
                str(node),
                len(descendants),
                child_count,
                len(sites),
                sum(other % 3 for other in descendants),
            )
        )
    assert collect_rows(
        blast_radius(frame(spark, "probe_targets", inventory), log_df)
    ) == Counter(expected)


@pytest.mark.parametrize("broadcast_bytes", [-1, partitioning.BROADCAST_BYTES])
def test_connected_components_of_long_paths_and_stars(
    strained_spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(partitioning, "BROADCAST_BYTES", broadcast_bytes)
    nodes = Random(7).sample(range(300), 300)
    path = nodes[:200]
    star = nodes[200:298]
    pair = nodes[298:]
    edges = [
        *zip(path, path[1:]),
        *[(star[0], leaf) for leaf in star],
        tuple(pair),
        tuple(pair[::-1]),
    ]
    components_df = connected_components(
        frame(strained_spark, "a bigint, b bigint", edges)
    )
    assert collect_rows(components_df) == Counter(
        (node, min(group)) for group in (path, star, pair) for node in group
    )
