"""Traverse single-parent chains in many graphs, handling any length and any cycles.

All walks advance together by pointer doubling, so even long ones take few iterations. Graphs known
to be small are processed as arrays inside a task; larger ones use joins.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repotide.operators.grouping import union_all
from repotide.operators.lookup import lookup_join
from repotide.operators.small_groups import (
    MAX_ROWS_PER_TASK,
    dispatch_by_group_size,
    map_small_groups,
    index_nodes,
)
from repotide.plans.lineage import materialize, materialize_with_counts
from repotide.plans.shipping import ships_with_tasks

_NODE_KEY = ["node", "graph"]
_PARENT_KEY = ["parent", "graph"]


def walk_parents(
    nodes: DataFrame, walks: DataFrame, task_rows: int = MAX_ROWS_PER_TASK
) -> DataFrame:
    """Return one row per `walk` and visited `node`, with the `steps` taken to reach it.

    `nodes` has one row with the `parent` of each `node` of a `graph`. `walks` has one row per
    `walk` id with its `graph` and start `node`. A walk ends before its `stop`, before an unknown
    or already visited node, or after `length` nodes. `length` must be at least 1.
    """
    rows = materialize(union_all([nodes, walks.dropna(subset=_NODE_KEY)]))
    return dispatch_by_group_size(
        rows, "graph", task_rows, _walk_in_tasks, _walk_by_doubling
    )


def _walk_in_tasks(rows: DataFrame) -> DataFrame:
    projected = rows.select("graph", "node", "parent", "walk", "stop", "length")
    return map_small_groups(projected, _walk, "walk bigint, node string, steps bigint")


@ships_with_tasks
def _walk(rows: pa.Table) -> list:
    """Run walks in memory, identified by row index. `max_lengths` caps the nodes each may visit."""
    node_table, (nodes, parents, stops) = index_nodes(rows, "node", "parent", "stop")
    is_node = rows["walk"].is_null().to_numpy()
    size = len(node_table) + 1
    is_known = np.zeros(size, bool)
    ancestors = np.full(size, size - 1)
    is_known[nodes[is_node]], ancestors[nodes[is_node]] = True, parents[is_node]
    max_lengths = rows["length"].fill_null(0).to_numpy().astype(np.int64)

    walk = np.flatnonzero(~is_node)
    visits = np.stack([walk, nodes[walk], np.zeros_like(walk)])
    finished, stride = [visits[:, :0]], 1
    while visits.size:
        walk, node, steps = visits
        is_revisit = np.ones(len(walk), bool)
        is_revisit[np.unique(walk * size + node, return_index=True)[1]] = False
        should_stop = is_revisit | ~is_known[node] | (node == stops[walk])
        np.minimum.at(max_lengths, walk[should_stop], steps[should_stop])
        is_active = max_lengths[walk] > stride
        finished.append(visits[:, ~is_active & (steps < max_lengths[walk])])
        walk, node, steps = visits = visits[:, is_active]
        visits = np.hstack([visits, [walk, ancestors[node], steps + stride]])
        ancestors = ancestors[ancestors]
        stride = 2 * stride
    walk, node, steps = np.hstack(finished)
    return [rows["walk"].take(walk), node_table["node"].take(node), steps]


def _walk_by_doubling(rows: DataFrame) -> DataFrame:
    nodes = rows.filter(F.col("walk").isNull()).select(*_NODE_KEY, "parent")
    visits = _expand_visits(
        nodes, rows.filter(F.col("walk").isNotNull()).drop("parent")
    )
    steps_to_stop = F.when(F.col("node") == F.col("stop"), F.col("steps"))
    max_lengths = visits.groupBy("walk").agg(
        F.min(F.least(steps_to_stop, "length")).alias("end")
    )
    first_visits = visits.groupBy("walk", "node").agg(F.min("steps").alias("steps"))
    return (
        lookup_join(first_visits, max_lengths, ["walk"])
        .filter(F.col("steps") < F.col("end"))
        .drop("end")
    )


def _expand_visits(nodes: DataFrame, walks: DataFrame) -> DataFrame:
    """Return each walk's visits, overshooting its end by at most the length of the walk.

    `ancestors` maps each node to its ancestor `stride` steps back. Joining it to the first `stride`
    visits of a walk gives the next `stride`, and a self-join doubles the stride.
    """
    known_nodes = nodes.select(*_NODE_KEY)
    ancestors = lookup_join(nodes, known_nodes.toDF(*_PARENT_KEY), _PARENT_KEY, "semi")
    visits = lookup_join(walks, known_nodes, _NODE_KEY, "semi").withColumn(
        "steps", F.lit(0).cast("long")
    )

    finished: list[DataFrame] = []
    stride = 1
    while True:
        ancestors = materialize(ancestors)
        next_visits = lookup_join(visits, ancestors, _NODE_KEY, "inner").withColumns(
            {"node": F.col("parent"), "steps": F.col("steps") + stride}
        )
        visits = visits.unionByName(next_visits.drop("parent"))
        stride *= 2
        has_full_stride = F.count_distinct(F.nullif("node", "stop")) == stride
        is_active = (has_full_stride & (F.max("length") > stride)).alias("goes_on")
        visits, (active_count,) = materialize_with_counts(
            lookup_join(visits, visits.groupBy("walk").agg(is_active), ["walk"]),
            F.col("goes_on"),
        )
        finished.append(visits.filter(~F.col("goes_on")))
        if not active_count:
            return union_all(finished)
        visits = visits.filter("goes_on").drop("goes_on")
        next_ancestors = lookup_join(
            ancestors, ancestors.toDF(*_PARENT_KEY, "further"), _PARENT_KEY, "inner"
        )
        ancestors = next_ancestors.select(*_NODE_KEY, F.col("further").alias("parent"))
