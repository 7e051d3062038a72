"""Compute the longest path from every node, across many directed graphs of any depth and size.

A level-by-level traversal would need one Spark job per level. Instead, a graph verified to have few
enough edges is solved within a single task. A larger one is first contracted using joins: each
iteration bypasses a subset of its nodes while preserving path lengths. Results for the bypassed
nodes are then computed from their parents, in reverse contraction order.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repotide.operators.grouping import union_all
from repotide.operators.lookup import lookup_join
from repotide.operators.small_groups import (
    MAX_ROWS_PER_TASK,
    dispatch_by_group_size,
    find_hot_keys,
    map_small_groups,
    index_nodes,
)
from repotide.plans.lineage import materialize
from repotide.plans.shipping import ships_with_tasks

_NODE_KEY = ["node", "graph"]
_PARENT_KEY = ["parent", "graph"]


def compute_longest_paths(
    edges: DataFrame, task_rows: int = MAX_ROWS_PER_TASK
) -> DataFrame:
    """Return the longest path `length` from each `node` per `graph`, or null if it reaches a cycle.

    `edges` has the string columns `graph`, `node` and `parent`, and should be cheap to read. Every
    parent must also appear as a node. A root has an edge to null, which counts towards the length.
    """
    edges = _replace_self_loops(edges.withColumn("length", F.lit(1.0)))
    solve_large = partial(_contract_and_solve, task_rows=task_rows)
    lengths = dispatch_by_group_size(
        edges, "graph", task_rows, _solve_in_tasks, solve_large
    )
    finite_length = F.when(F.col("length") < math.inf, F.col("length"))
    return lengths.select("graph", "node", finite_length.cast("long").alias("length"))


def _replace_self_loops(edges: DataFrame) -> DataFrame:
    """Replace each self-loop with an infinite-length edge to null."""
    is_self_loop = F.col("node") == F.col("parent")
    return edges.withColumns(
        {
            "parent": F.nullif("parent", "node"),
            "length": F.when(is_self_loop, math.inf).otherwise(F.col("length")),
        }
    )


def _contract_and_solve(edges: DataFrame, task_rows: int) -> DataFrame:
    edges = materialize(edges)
    layers: list[DataFrame] = []
    while find_hot_keys(edges, ["graph"], task_rows) is not None:
        retained = materialize(select_retained_nodes(edges, seed=len(layers)))
        layers.append(lookup_join(edges, retained, _NODE_KEY, "anti"))
        edges = materialize(
            _bypass_nodes(lookup_join(edges, retained, _NODE_KEY, "semi"), layers[-1])
        )

    results = [materialize(_solve_in_tasks(edges))]
    for layer in reversed(layers):
        joined = lookup_join(
            layer, union_all(results).toDF(*_PARENT_KEY, "onward"), _PARENT_KEY
        )
        path_length = F.col("length") + F.coalesce("onward", F.lit(0.0))
        results.append(
            materialize(
                joined.groupBy(*_NODE_KEY).agg(F.max(path_length).alias("length"))
            )
        )
    return union_all(results)


def select_retained_nodes(edges: DataFrame, seed: int) -> DataFrame:
    """Return nodes with a neighbour that is cheaper to contract. The rest form an independent set.

    Contracting a node replaces its edges with one shortcut edge per (child, parent) pair.
    """
    links = edges.dropna(subset="parent")
    endpoints = union_all(
        [
            edges.select(*_NODE_KEY, F.lit(1).alias("up")),
            links.select(
                "graph", F.col("parent").alias("node"), F.lit(1).alias("down")
            ),
        ]
    )
    out_degree = F.count("up")
    in_degree = F.count("down")
    cost = F.struct(
        (out_degree * in_degree - out_degree - in_degree).alias("growth"),
        F.xxhash64("node", F.lit(seed)).alias("lot"),
        "node",
    )
    costs = endpoints.groupBy(*_NODE_KEY).agg(cost.alias("cost"))
    endpoint_costs = lookup_join(
        lookup_join(links, costs, _NODE_KEY),
        costs.toDF(*_PARENT_KEY, "parent_cost"),
        _PARENT_KEY,
    )
    costlier_node = F.greatest("cost", "parent_cost")["node"]
    return endpoint_costs.select("graph", costlier_node.alias("node")).distinct()


def _bypass_nodes(retained_edges: DataFrame, removed_edges: DataFrame) -> DataFrame:
    """Redirect edges that point to a removed node to that node's parents."""
    next_hops = removed_edges.select(*_NODE_KEY, F.struct("parent", "length")).toDF(
        *_PARENT_KEY, "onward"
    )
    is_bypassed = F.col("onward").isNotNull()
    joined = retained_edges.join(next_hops, _PARENT_KEY, "left").select(
        *_NODE_KEY,
        F.when(is_bypassed, F.col("onward.parent"))
        .otherwise(F.col("parent"))
        .alias("parent"),
        (F.col("length") + F.coalesce("onward.length", F.lit(0.0))).alias("length"),
    )
    return (
        _replace_self_loops(joined)
        .groupBy(*_NODE_KEY, "parent")
        .agg(F.max("length").alias("length"))
    )


def _solve_in_tasks(edges: DataFrame) -> DataFrame:
    projected = edges.select("graph", "node", "parent", "length")
    return map_small_groups(
        projected, _solve, "node string, graph string, length double"
    )


@ships_with_tasks
def _solve(edges: pa.Table) -> list:
    """Compress single-parent chains by pointer jumping, then solve for the multi-parent nodes."""
    names, (nodes, parents) = index_nodes(edges, "node", "parent")
    lengths = edges["length"].to_numpy()
    sink = len(names)
    in_chain = np.bincount(nodes)[nodes] == 1
    ancestors = np.arange(sink + 1)
    distances = np.zeros(sink + 1)
    ancestors[nodes[in_chain]], distances[nodes[in_chain]] = (
        parents[in_chain],
        lengths[in_chain],
    )
    for _ in range(sink.bit_length()):
        ancestors, distances = ancestors[ancestors], distances + distances[ancestors]

    nodes = nodes[~in_chain]
    parents = parents[~in_chain]
    lengths = lengths[~in_chain]
    longest = _solve_in_topological_order(
        nodes, ancestors[parents], lengths + distances[parents], sink
    )
    return [names["node"], names["graph"], (distances + longest[ancestors])[:sink]]


def _solve_in_topological_order(
    nodes: np.ndarray, parents: np.ndarray, lengths: np.ndarray, sink: int
) -> np.ndarray:
    """Return each node's longest path length to `sink`, or infinity if it reaches a cycle."""
    order = np.argsort(parents)
    offsets = np.searchsorted(parents[order], np.arange(sink + 2))
    children = nodes[order].tolist()
    weights = lengths[order].tolist()
    out_degree = np.bincount(nodes).tolist()
    longest = {sink: 0.0}
    queue = [sink]
    for parent in queue:
        for edge in range(offsets[parent], offsets[parent + 1]):
            child = children[edge]
            longest[child] = max(
                longest.get(child, 0.0), longest[parent] + weights[edge]
            )
            out_degree[child] -= 1
            if not out_degree[child]:
                queue.append(child)
    result = np.full(sink + 1, math.inf)
    result[queue] = [longest[node] for node in queue]
    return result
