"""Iterative graph algorithms on edge tables.

Each iteration is an aggregation and a salted join, so a high-degree node is never processed by a
single task. Each result is materialized, so a lost executor costs at most one iteration.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
)

from nightledger.operators.rows import union_all
from nightledger.operators.skew import HotKeys, salted_join
from nightledger.runtime import map_concurrently, materialize

_STEPS_PER_CHECKPOINT = 5
_STEPS_BEFORE_SHORTCUTS = 10
_LEAF_PRUNING_HOPS = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Label nodes with the smallest node of their component, as ``node`` and ``root``.

    ``edges`` has the columns ``node`` and ``other``. Roots get no row. This alternates the
    large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014), so even a long chain takes only a logarithmic number of iterations.
    """
    directed_edges = edges.filter(col("node") != col("other")).select(
        greatest("node", "other").alias("node"), least("node", "other").alias("other")
    )
    while True:
        directed_edges = materialize(directed_edges.distinct(), "edges")
        reversed_edges = directed_edges.select(
            col("other").alias("node"), col("node").alias("other")
        )
        adjacency = directed_edges.unionByName(reversed_edges)
        min_neighbours = adjacency.groupBy("node").agg(
            least(F.min("other"), "node").alias("smallest"), count("*").alias("degree")
        )
        if min_neighbours.filter(
            (col("smallest") < col("node")) & (col("degree") > 1)
        ).isEmpty():
            return directed_edges.withColumnRenamed("other", "root")
        hot = HotKeys.find(adjacency, "node")
        large_star = _relink_to_min_neighbour(reversed_edges, min_neighbours, hot)
        min_neighbours = large_star.groupBy("node").agg(
            F.min("other").alias("smallest")
        )
        directed_edges = _relink_to_min_neighbour(
            large_star, min_neighbours, hot
        ).unionByName(min_neighbours.withColumnRenamed("smallest", "other"))


def _relink_to_min_neighbour(
    edges: DataFrame, min_neighbours: DataFrame, hot: HotKeys
) -> DataFrame:
    """Link each edge's ``other`` endpoint to the minimum neighbour of its ``node``."""
    joined_df = salted_join(edges, min_neighbours, "node", spread_by=["other"], hot=hot)
    relinked_edges = joined_df.select(
        col("other").alias("node"), col("smallest").alias("other")
    )
    return relinked_edges.filter(col("node") != col("other"))


def find_nearest_sources(memberships: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each reachable node's nearest ``source`` and ``hops``; ties go to the smallest source.

    ``memberships`` has distinct rows of ``node`` and ``group``, and nodes in the same group are one
    hop apart. The search traverses groups, which avoids pairing up their members. An iteration
    writes only the nodes whose path improves, and while those are few, it shuffles nothing else.
    Deep searches add shortcuts to cross long chains in a logarithmic number of iterations.
    """
    memberships = materialize(memberships, "memberships")
    hot_nodes, hot_groups = map_concurrently(
        memberships.sparkSession,
        ["node", "group"],
        lambda key: HotKeys.find(memberships, key),
    )
    initial_path = struct(lit(0).alias("hops"), col("node").alias("source")).alias(
        "way"
    )
    frontiers = [materialize(sources.select("node", initial_path), "frontier")]
    shortest_path = F.min("way").alias("way")
    shortcuts = None
    while not (frontier := frontiers[-1]).isEmpty():
        frontier_memberships = salted_join(
            memberships, frontier, "node", spread_by=["group"], hot=hot_nodes
        )
        groups = materialize(
            frontier_memberships.groupBy("group").agg(shortest_path), "entered-groups"
        )
        members = salted_join(
            memberships, groups, "group", spread_by=["node"], hot=hot_groups
        )
        candidates = members.select("node", _extend_path(lit(1)))
        if len(frontiers) == _STEPS_BEFORE_SHORTCUTS:
            shortcuts = _build_chain_shortcuts(_prune_leaves(memberships))
        if shortcuts is not None:
            shortcut_paths = shortcuts.join(frontier, "node")
            candidates = candidates.union(
                shortcut_paths.select("end", _extend_path(col("length")))
            )
        candidates = materialize(
            candidates.groupBy("node").agg(shortest_path), "offers"
        )
        frontiers.append(
            materialize(_improvements(candidates, union_all(frontiers)), "frontier")
        )
    best_paths = union_all(frontiers).groupBy("node").agg(shortest_path)
    return best_paths.select("node", "way.source", "way.hops")


def _improvements(offers: DataFrame, known: DataFrame) -> DataFrame:
    unimproved_nodes = known.join(
        offers.withColumnRenamed("way", "offer"), "node"
    ).filter("way <= offer")
    return offers.join(unimproved_nodes, "node", "left_anti")


def _prune_leaves(memberships: DataFrame) -> DataFrame:
    """Iteratively prune leaves, so that a chain with short branches reduces to a simple chain."""
    for key, other_key in [("node", "group"), ("group", "node")] * _LEAF_PRUNING_HOPS:
        non_leaf_keys = (
            memberships.groupBy(key).count().filter(col("count") > 1).select(key)
        )
        pruned_df = salted_join(
            memberships, non_leaf_keys, key, "left_semi", spread_by=[other_key]
        )
        memberships = materialize(pruned_df, "inner-memberships")
    return memberships


def _extend_path(hops: Column) -> Column:
    return struct((col("way.hops") + hops).alias("hops"), "way.source").alias("way")


def _build_chain_shortcuts(memberships: DataFrame) -> DataFrame:
    """Build walks of 1, 2, 4, ... hops from a ``node`` to an ``end`` along unbranched chains.

    Each such walk has only one continuation, so path doubling never increases the row count.
    """
    edges = (
        _build_symmetric_pairs(memberships, "group", "node").drop("group").distinct()
    )
    chain_nodes = _build_symmetric_pairs(edges.toDF("node", "other"), "node", "other")
    first_hops = chain_nodes.selectExpr(
        "node", "one AS second", "node AS last_but_one", "one AS end", "1 AS length"
    )
    levels = [materialize(first_hops, "walks")]
    # On a cycle, doubling would never terminate; no walk needs more hops than there are walks.
    while levels[-1].count() >= 2 ** len(levels):
        continuations = levels[-1].select(
            col("node").alias("end"), struct("*").alias("onward")
        )
        no_backtracking = col("onward.second") != col("last_but_one")
        joined_df = salted_join(
            levels[-1], continuations, "end", spread_by=["node"], where=no_backtracking
        )
        doubled_walks = joined_df.selectExpr(
            "node",
            "second",
            "onward.last_but_one",
            "onward.end",
            "2 * length AS length",
        )
        levels.append(materialize(doubled_walks, "walks"))
    return union_all(levels)


def _build_symmetric_pairs(df: DataFrame, key: str, value: str) -> DataFrame:
    """For each key with exactly two values, return both orderings as ``one`` and ``another``."""
    low, high = F.min(value), F.max(value)
    pairs = [
        struct(a.alias("one"), b.alias("another"))
        for a, b in ((low, high), (high, low))
    ]
    grouped_df = df.groupBy(key).agg(
        when(count("*") == 2, array(*pairs)).alias("orders")
    )
    return grouped_df.select(key, inline("orders"))


def diffuse(edges: DataFrame, num_steps: int, restart_weight: float) -> DataFrame:
    """Iteratively blend each node's base value with the mean ``value`` of its neighbours.

    ``edges`` holds each edge in both directions as ``node`` and ``other``, with the ``base`` of
    its ``node``. The base is weighted by ``restart_weight`` and is also the initial value.
    """
    edges = materialize(edges, "edges")
    hot = HotKeys.find(edges, "other")
    node_values = edges.groupBy("node").agg(F.max("base").alias("value"))
    updated_value = restart_weight * F.max("base") + (1 - restart_weight) * avg("value")
    for step in range(num_steps):
        if step and step % _STEPS_PER_CHECKPOINT == 0:
            node_values = materialize(node_values, "diffusion")
        neighbour_values = node_values.withColumnRenamed("node", "other")
        messages = salted_join(
            edges, neighbour_values, "other", spread_by=["node"], hot=hot
        )
        node_values = messages.groupBy("node").agg(updated_value.alias("value"))
    return node_values
