"""Analyze dependencies between targets, both declared in the inventory and inferred from the logs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftright,
    stack,
    struct,
    when,
)

from probelake.operators.availability import packet_totals
from probelake.operators.durations import with_times
from probelake.operators.graph import (
    connected_components,
    find_loops,
    find_roots,
    compute_euler_tour,
)
from probelake.operators.ordering import Order, previous, running_sum
from probelake.operators.spans import explode_cells, explode_enclosing_cells
from probelake.sources.scratch import materialize


def dependency_roots(targets: DataFrame) -> DataFrame:
    """Resolve each target's upstream chain to its root and depth.

    The state is 'rooted', 'dangling' (an upstream is missing from the inventory) or 'loop' (the
    chain reaches a cycle).
    """
    roots = find_roots(_get_upstream_edges(targets, "target"))
    is_own_root = col("node").isNull()
    target_roots = targets.join(roots, col("target") == col("node"), "left").select(
        "target",
        when(is_own_root, col("target")).otherwise(col("root")).alias("root"),
        when(is_own_root, 0).otherwise(col("hops")).alias("depth"),
    )
    state = (
        when(col("root").isNull(), "loop")
        .when(col("upstream").isNull(), "rooted")
        .otherwise("dangling")
    )
    with_upstream = target_roots.join(
        targets.selectExpr("target AS root", "upstream"), "root", "left"
    )
    return with_upstream.select("target", state.alias("state"), "root", "depth")


def blast_radius(targets: DataFrame, log: DataFrame) -> DataFrame:
    """Count the downstream targets, sites and lost packets for each target in the inventory.

    Each cycle is broken at one node to produce a forest, whose Euler tour maps every subtree to a
    contiguous range of steps. This keeps the cost near linear even for a single long chain.
    """
    losses = targets.join(packet_totals(log), "target", "left").select(
        "target", "site", "upstream", "lost"
    )
    nodes = materialize(
        losses.fillna(0).withColumn("node", monotonically_increasing_id())
    )
    edges = materialize(
        _get_upstream_edges(nodes, "node").filter(col("node") != col("parent"))
    )
    cycles = find_loops(edges)
    forest = edges.join(
        cycles.filter(col("node") == col("leader")), "node", "left_anti"
    )
    tour = materialize(
        compute_euler_tour(forest).join(forest, "node", "left").join(nodes, "node")
    )
    descendant_totals = (
        _aggregate_tree_descendants(tour)
        .join(cycles, "node", "left_anti")
        .unionByName(_aggregate_cycle_descendants(tour, cycles))
    )
    child_counts = edges.groupBy(col("parent").alias("node")).agg(
        count("*").alias("direct_dependents")
    )
    node_totals = nodes.join(descendant_totals, "node", "left").join(
        child_counts, "node", "left"
    )
    return node_totals.select(
        "target", "dependents", "direct_dependents", "dependent_sites", "dependent_lost"
    ).fillna(0)


def outage_root_causes(
    outages: DataFrame, targets: DataFrame, tolerance: int = 5
) -> DataFrame:
    """Trace each outage to its root cause via upstream outages, with starts at most ``tolerance`` seconds apart per hop."""
    starts = materialize(with_times(outages).select("target", "start_seq", "start"))
    first_per_second = (
        starts.dropna()
        .groupBy(col("target").alias("upstream"), col("start").alias("second"))
        .agg(F.min("start_seq").alias("parent_seq"))
    )
    outage_key = struct("target", "start_seq")
    start = col("start")
    edges = (
        starts.dropna()
        .join(
            targets.filter(col("upstream") != col("target")).select(
                "target", "upstream"
            ),
            "target",
        )
        .withColumn("second", explode(sequence(start - tolerance, start + tolerance)))
        .join(first_per_second, ["upstream", "second"])
        .groupBy("target", "start_seq", "upstream")
        .agg(
            F.min(struct(F.abs(col("second") - start), "parent_seq"))[
                "parent_seq"
            ].alias("parent_seq")
        )
        .select(
            outage_key.alias("node"),
            expr("struct(upstream AS target, parent_seq AS start_seq)").alias("parent"),
        )
    )
    is_own_root = col("node").isNull()
    root = when(is_own_root, outage_key).otherwise(col("root"))
    return starts.join(find_roots(edges), outage_key == col("node"), "left").select(
        "target",
        "start_seq",
        root["target"].alias("root_target"),
        root["start_seq"].alias("root_start_seq"),
        when(is_own_root, 0).otherwise(col("hops")).alias("hops"),
    )


def shared_fate_groups(log: DataFrame, pairs: DataFrame) -> DataFrame:
    """Group the log's targets into connected components of ``(target_a, target_b)`` pairs.

    The minimum target in each component is its ``group_id``.
    """
    edges = materialize(pairs.select("target_a", "target_b"))
    members = connected_components(edges).toDF("target", "group_id")
    group_sizes = members.groupBy("group_id").agg(count("*").alias("group_size"))
    endpoints = edges.select(explode(array("target_a", "target_b")).alias("target"))
    connected_targets = members.join(group_sizes, "group_id").join(
        endpoints.groupBy("target").agg(count("*").alias("links")), "target"
    )
    return (
        log.select("target")
        .distinct()
        .join(connected_targets, "target", "left")
        .withColumn("group_id", coalesce("group_id", "target"))
        .fillna({"group_size": 1, "links": 0})
    )


def _get_upstream_edges(targets: DataFrame, id_col: str) -> DataFrame:
    """Return ``(node, parent)`` edges for targets whose upstream is in the inventory."""
    parents = targets.select(
        col("target").alias("upstream"), col(id_col).alias("parent")
    )
    return targets.join(parents, "upstream").select(col(id_col).alias("node"), "parent")


def _aggregate_tree_descendants(tour: DataFrame) -> DataFrame:
    """Aggregate each node's descendants as the difference between prefix sums at its exit and entry steps."""
    entry_step = col("enter")
    exit_step = col("leave")
    entry_values = [
        entry_step,
        lit(-1),
        col("lost"),
        col("site").isNotNull().cast("long"),
    ]
    exit_values = [exit_step, lit(1), lit(0).cast("long"), -coalesce("repeats", lit(0))]
    steps = tour.join(_count_duplicate_sites(tour), ["root", "enter"], "left").select(
        "root",
        "node",
        stack(lit(2), *entry_values, *exit_values).alias(
            "step", "sign", "lost", "sites"
        ),
    )
    prefix_sums = Order(("root",), "step").running(
        steps, lost=running_sum("lost"), sites=running_sum("sites")
    )
    step_delta, sites_delta, lost_delta = (
        F.sum(col("sign") * col(name)) for name in ("step", "sites", "lost")
    )
    return prefix_sums.groupBy("node").agg(
        shiftright(step_delta, 1).alias("dependents"),
        sites_delta.alias("dependent_sites"),
        lost_delta.alias("dependent_lost"),
    )


def _count_duplicate_sites(tour: DataFrame) -> DataFrame:
    """Count the duplicate sites (``repeats``) to subtract at each node to get distinct site counts.

    Two nodes of the same site that are consecutive in tour order are double-counted from their
    lowest common ancestor upward. That ancestor is the earliest-entered parent of any node in the
    tour range between them.
    """
    parents = tour.selectExpr("node AS parent", "enter AS parent_enter")
    children = tour.join(parents, "parent").select(
        "root", "site", "enter", "parent_enter"
    )
    by_cell = explode_enclosing_cells(children, "enter").groupBy(
        "root", "level", "cell"
    )
    site_nodes = children.select("root", "site", "enter").dropna()
    consecutive_pairs = (
        Order(("root", "site"), "enter")
        .running(site_nodes, start=previous("enter"))
        .dropna()
    )
    return (
        explode_cells(
            consecutive_pairs.select("root", "start", (col("enter") + 1).alias("end"))
        )
        .join(
            by_cell.agg(F.min("parent_enter").alias("parent_enter")),
            ["root", "level", "cell"],
        )
        .groupBy("root", "start")
        .agg(F.min("parent_enter").alias("enter"))
        .groupBy("root", "enter")
        .agg(count("*").alias("repeats"))
    )


def _aggregate_cycle_descendants(tour: DataFrame, cycles: DataFrame) -> DataFrame:
    """Aggregate each cycle member's descendants, which are all the other nodes in its tree."""
    site_totals = tour.groupBy("root", "site").agg(
        count("*").alias("at_site"), F.sum("lost").alias("site_lost")
    )
    tree_totals = site_totals.groupBy("root").agg(
        F.sum("at_site").alias("nodes"),
        count("site").alias("sites"),
        F.sum("site_lost").alias("tree_lost"),
    )
    cycle_members = (
        tour.join(cycles, "node", "left_semi")
        .join(tree_totals, "root")
        .join(site_totals, ["root", "site"], "left")
    )
    return cycle_members.select(
        "node",
        (col("nodes") - 1).alias("dependents"),
        (col("sites") - col("at_site").eqNullSafe(1).cast("int")).alias(
            "dependent_sites"
        ),
        (col("tree_lost") - col("lost")).alias("dependent_lost"),
    )
