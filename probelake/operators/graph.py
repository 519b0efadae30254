"""Graph traversal using iterative joins.

``links`` has one ``(node, parent)`` row per node that has a parent. Each iteration self-joins the
current paths to multiply their length (pointer jumping) and is materialized to scratch space. A
chain of length n takes about log n iterations over n rows, and the transitive closure is never built.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    greatest,
    least,
    lit,
    octet_length,
    shiftright,
    stack,
    when,
)

from probelake.operators.ordering import Order, previous
from probelake.partitioning import broadcast_if_small
from probelake.sources.scratch import materialize, materialize_with_metric

# Number of paths concatenated in each iteration.
_HOPS_PER_PASS = 4


def find_roots(links: DataFrame) -> DataFrame:
    """Return each linked node's ``root`` and distance in ``hops``, both null if its path reaches a cycle."""
    active_metric = count_if(~col("ended"))
    initial_paths = links.selectExpr(
        "node", "parent AS root", "1L AS hops", "false AS ended"
    )
    paths, active_count = materialize_with_metric(initial_paths, active_metric)
    prev_active_count = None
    # If an iteration completes no path, all remaining paths lead into cycles.
    while active_count and active_count != prev_active_count:
        active_paths = paths.filter("NOT ended")
        extensions = paths.toDF("root", "leg_root", "leg_hops", "leg_ended")
        for _ in range(_HOPS_PER_PASS - 1):
            active_paths = active_paths.join(extensions, "root", "left").selectExpr(
                "node",
                "coalesce(leg_root, root) AS root",
                "hops + coalesce(leg_hops, 0) AS hops",
                "coalesce(leg_ended, true) AS ended",
            )
        prev_active_count = active_count
        paths, active_count = materialize_with_metric(
            active_paths.unionByName(paths.filter("ended")), active_metric
        )
    return paths.selectExpr(
        "node", "if(ended, root, NULL) AS root", "if(ended, hops, NULL) AS hops"
    )


def find_loops(links: DataFrame) -> DataFrame:
    """Return each ``node`` on a cycle, with the cycle's smallest node as its ``leader``."""
    paths, count = materialize_with_metric(
        links.selectExpr("node", "parent", "node AS leader"), F.count("*")
    )
    prev_count, distance = None, 1
    # Paths that pass a root are dropped. A path longer than the remaining row count ends on a cycle and covers it.
    while count and (count != prev_count or distance < count):
        extensions = paths.toDF("parent", "leg_parent", "leg_leader")
        for _ in range(_HOPS_PER_PASS - 1):
            joined = paths.join(extensions, "parent")
            paths = joined.selectExpr(
                "node", "leg_parent AS parent", "least(leader, leg_leader) AS leader"
            )
        prev_count = count
        distance = distance * _HOPS_PER_PASS
        paths, count = materialize_with_metric(paths, F.count("*"))
    return paths.join(paths.selectExpr("parent AS node"), "node", "left_semi").select(
        "node", "leader"
    )


def compute_euler_tour(links: DataFrame) -> DataFrame:
    """Compute a depth-first Euler tour of each tree, returning ``node``, ``root``, ``enter`` and ``leave``.

    A node's descendants are the nodes of its tree entered between its ``enter`` and ``leave``.
    Node IDs must be non-negative integers and the links must be acyclic. Isolated nodes are omitted.
    """
    node, parent = col("node"), col("parent")
    siblings = Order(("parent",), "node").running(links, next_sibling=previous("node"))
    first_children = links.groupBy(parent.alias("node")).agg(
        F.max("node").alias("first_child")
    )
    nodes = materialize(siblings.join(first_children, "node", "full"))
    # Step 2n enters node n and step 2n + 1 leaves it. Leaving the root is the last step.
    after_entering = coalesce(col("first_child") * 2, node * 2 + 1)
    after_leaving = coalesce(col("next_sibling") * 2, parent * 2 + 1)
    steps = nodes.select(
        stack(lit(2), node * 2, after_entering, node * 2 + 1, after_leaving).alias(
            "node", "parent"
        )
    )
    position = -col("hops")
    return (
        find_roots(steps.dropna())
        .groupBy(shiftright(node, 1).alias("node"), shiftright("root", 1).alias("root"))
        .agg(
            F.min(position).alias("enter"),
            F.sum(when(node % 2 == 1, position).otherwise(0)).alias("leave"),
        )
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` in a two-column edge list with the smallest node of its ``component``."""
    members = label_non_root_nodes(edges)
    return members.unionByName(
        members.selectExpr("component AS node", "component").distinct()
    )


def label_non_root_nodes(edges: DataFrame) -> DataFrame:
    """Return `connected_components` without each component's smallest node, materialized to scratch space.

    Each node points to its smallest candidate parent so far. In every iteration, an edge proposes
    the smaller of its endpoints' grandparents to both endpoints and their parents (Zhang, Azad and
    Hu, "FastSV", 2020). Candidates are aggregated map-side, so a huge component does not cause skew.
    """
    high = greatest(*edges.columns).alias("high")
    low = least(*edges.columns).alias("low")
    edges = materialize(edges.select(high, low).filter("high > low"))
    name_bytes = (
        octet_length(concat("node", "parent")) if edges.dtypes[0][1] == "string" else 0
    )
    candidates = edges.toDF("node", "parent")
    while True:
        parents = materialize(
            candidates.groupBy("node").agg(F.min("parent").alias("parent"))
        )
        proposals, count = materialize_with_metric(
            _propose_parents(edges, broadcast_if_small(parents, name_bytes)),
            F.count("*"),
        )
        if not count:
            return parents.toDF("node", "component")
        candidates = parents.union(proposals)


def _propose_parents(edges: DataFrame, parents: DataFrame) -> DataFrame:
    """Return candidate ``(node, parent)`` rows from edges whose endpoints do not yet point to the same root."""
    for endpoint in ("high", "low"):
        for child, name in (
            (endpoint, f"{endpoint}_parent"),
            (f"{endpoint}_parent", f"{endpoint}_grandparent"),
        ):
            edges = edges.join(parents.toDF(child, name), child, "left").withColumn(
                name, coalesce(name, child)
            )
    return (
        edges.withColumn("parent", least("high_grandparent", "low_grandparent"))
        .filter("greatest(high_parent, low_parent) > parent")
        .selectExpr(
            "explode(array(high, low, high_parent, low_parent)) AS node", "parent"
        )
        .filter("node > parent")
    )
