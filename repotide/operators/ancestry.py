"""Propagate values from nodes to all their ancestors, across many graphs of any depth and size.

As in `longest_paths`, a graph verified to be small is solved within a single task, while a larger
one is first contracted using joins. A contracted node passes its values to its parents, and its own
result is computed later from its children.
"""

from __future__ import annotations

import heapq
import operator
from collections.abc import Callable
from functools import partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repotide.operators.grouping import union_all
from repotide.operators.longest_paths import select_retained_nodes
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


class Combiner(NamedTuple):
    """Equivalent Spark and Python functions for merging the values that reach a node.

    `full` is the saturated value, which no further merge can change. Non-seed nodes with this value
    may be omitted from the result.
    """

    aggregate: Callable[[str], Column]
    pair: Callable[[int, int], int]
    full: int | None = None


MIN_COMBINER = Combiner(F.min, min)
# Given two seeds with bit flags 1 and 2, identifies ancestors reachable from only one of them.
BIT_OR_COMBINER = Combiner(F.bit_or, operator.or_, full=3)


def propagate_to_ancestors(
    edges: DataFrame,
    seeds: DataFrame,
    merge: Combiner,
    task_rows: int = MAX_ROWS_PER_TASK,
) -> DataFrame:
    """Merge the seed values of each `node` and its descendants, per `graph` and `label`.

    `edges` has the string columns `graph`, `node` and `parent`, and may contain cycles. `seeds` has
    `graph`, `node` and the numeric columns `label` and `value`.
    """
    df = materialize(union_all([edges.filter("node != parent"), seeds]))
    solve_large = partial(_contract_and_propagate, merge=merge, task_rows=task_rows)
    return dispatch_by_group_size(
        df, "graph", task_rows, partial(_propagate_in_tasks, merge=merge), solve_large
    )


def _contract_and_propagate(
    rows: DataFrame, merge: Combiner, task_rows: int
) -> DataFrame:
    def merge_into_parents(
        base: DataFrame, child_values: DataFrame, links: DataFrame
    ) -> DataFrame:
        propagated = (
            child_values.join(links, _NODE_KEY)
            .withColumn("node", F.col("parent"))
            .drop("parent")
        )
        grouped = base.unionByName(propagated).groupBy(*_NODE_KEY, "label")
        return grouped.agg(merge.aggregate("value").alias("value"))

    layers = []
    while find_hot_keys(rows := materialize(rows), ["graph"], task_rows) is not None:
        edges = rows.dropna(subset="parent").select(*_NODE_KEY, "parent")
        seeds = rows.dropna(subset="label").drop("parent")
        retained = materialize(select_retained_nodes(edges, seed=len(layers)))
        out_edges, removed_seeds = (
            lookup_join(df, retained, _NODE_KEY, "anti") for df in (edges, seeds)
        )
        in_edges = lookup_join(
            edges, retained.select(_NODE_KEY).toDF(*_PARENT_KEY), _PARENT_KEY, "anti"
        )
        layers.append((removed_seeds, in_edges))

        unchanged = edges.subtract(out_edges.union(in_edges))
        shortcuts = in_edges.join(out_edges.toDF(*_PARENT_KEY, "onward"), _PARENT_KEY)
        edges = (
            unchanged.union(shortcuts.select(*_NODE_KEY, "onward"))
            .filter("node != parent")
            .distinct()
        )
        seeds = merge_into_parents(
            lookup_join(seeds, retained, _NODE_KEY, "semi"), removed_seeds, out_edges
        )
        rows = union_all([edges, seeds])

    results = [materialize(_propagate_in_tasks(rows, merge._replace(full=None)))]
    for layer_seeds, child_edges in reversed(layers):
        results.append(
            materialize(
                merge_into_parents(layer_seeds, union_all(results), child_edges)
            )
        )
    return union_all(results)


def _propagate_in_tasks(rows: DataFrame, merge: Combiner) -> DataFrame:
    projected = rows.select("graph", "node", "parent", "label", "value")
    propagate = partial(_propagate, pair=merge.pair, full=merge.full)
    return map_small_groups(
        projected, propagate, "graph string, node string, label long, value long"
    )


@ships_with_tasks
def _propagate(
    rows: pa.Table, pair: Callable[[int, int], int], full: int | None
) -> list:
    """Propagate seed values to ancestors per graph and label, visiting children before parents."""
    names, (nodes, parents) = index_nodes(rows, "node", "parent")
    is_edge = parents < len(names)
    order = np.argsort(nodes[is_edge])
    offsets = np.searchsorted(nodes[is_edge][order], np.arange(len(names) + 1)).tolist()
    targets = parents[is_edge][order].tolist()
    ranks = _topological_ranks(offsets, targets)

    def visit_ancestors(values: dict[int, int]) -> dict[int, int]:
        heap = sorted((ranks[node], node) for node in values)
        queued = set(values)
        num_unsaturated = sum(value != full for value in values.values())
        # Nodes reachable from a cycle can be revisited, so early termination is unsafe for them.
        while heap and (num_unsaturated or heap[0][0] == len(ranks)):
            _, node = heapq.heappop(heap)
            queued.remove(node)
            num_unsaturated -= values[node] != full
            for parent in targets[offsets[node] : offsets[node + 1]]:
                old = values.get(parent)
                new = values[parent] = (
                    values[node] if old is None else pair(old, values[node])
                )
                if parent in queued:
                    num_unsaturated += (new != full) - (old != full)
                elif new != old:
                    queued.add(parent)
                    num_unsaturated += new != full
                    heapq.heappush(heap, (ranks[parent], parent))
        return values

    seeds = rows.append_column("number", pa.array(nodes)).filter(~is_edge)
    seeds = seeds.sort_by([("graph", "ascending"), ("label", "ascending")])
    result: list[list[int]] = [[], [], []]
    fields = (seeds[name].to_pylist() for name in ("graph", "label", "number", "value"))
    for (_, label), group in groupby(zip(*fields), lambda row: row[:2]):
        values: dict[int, int] = {}
        for _, _, node, value in group:
            values[node] = pair(values.get(node, value), value)
        visit_ancestors(values)
        for column, items in zip(
            result, (values, [label] * len(values), values.values())
        ):
            column.extend(items)
    return [*names.take(pa.array(result[0], pa.int64())).columns, *result[1:]]


def _topological_ranks(offsets: list[int], targets: list[int]) -> list[int]:
    """Rank nodes topologically, children first. Nodes reachable from a cycle tie for last."""
    num_nodes = len(offsets) - 1
    in_degree = np.bincount(np.array(targets, np.int64), minlength=num_nodes)
    queue = np.flatnonzero(in_degree == 0).tolist()
    in_degree = in_degree.tolist()
    ranks = [num_nodes] * num_nodes
    for rank, node in enumerate(queue):
        ranks[node] = rank
        for parent in targets[offsets[node] : offsets[node + 1]]:
            in_degree[parent] -= 1
            if not in_degree[parent]:
                queue.append(parent)
    return ranks
