"""Find forest roots and connected components in a logarithmic number of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repotide.operators.grouping import union_all
from repotide.operators.lookup import lookup_join
from repotide.plans.lineage import materialize, materialize_with_counts


def find_forest_roots(edges: DataFrame) -> DataFrame:
    """Return the `root` and `depth` of each `node`, given one `parent` row per non-root node.

    Pointer jumping doubles the distance covered per iteration. Nodes that reach a cycle are omitted.
    """
    non_roots = edges.select(F.col("node").alias("root"), F.lit(False).alias("done"))
    parents = edges.select("node", "parent", F.lit(1).cast("long")).toDF(
        "node", "root", "depth"
    )
    paths = lookup_join(parents, non_roots, ["root"]).fillna({"done": True})
    resolved: list[DataFrame] = []
    while True:
        paths, (num_resolved, num_pending) = materialize_with_counts(
            paths, F.col("done"), ~F.col("done")
        )
        resolved.append(paths.filter("done"))
        # Each iteration resolves at least one node as long as any pending node can reach a root.
        if not num_resolved or not num_pending:
            return union_all(resolved).drop("done")
        pending = paths.filter(~F.col("done"))
        next_hops = union_all([pending, *resolved]).select(
            F.col("node").alias("root"),
            F.struct("root", "depth", "done").alias("ahead"),
        )
        paths = lookup_join(pending, next_hops, ["root"]).select(
            "node",
            "ahead.root",
            (F.col("depth") + F.col("ahead.depth")).alias("depth"),
            "ahead.done",
        )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` in the edges (`one`, `other`) to the minimum node of its `component`.

    The minimum nodes themselves are omitted. Each node is linked to its minimum neighbour and the
    resulting trees are contracted, which at least halves the node count every two iterations.
    """
    labels = edges.select("one", "other").toDF("node", "component").limit(0)
    while True:
        oriented = edges.filter(F.col("one") != F.col("other")).select(
            F.greatest("one", "other").alias("one"),
            F.least("one", "other").alias("other"),
        )
        edges, (num_edges,) = materialize_with_counts(oriented.distinct(), F.lit(True))
        if not num_edges:
            return labels
        parents = edges.groupBy(F.col("one").alias("node")).agg(
            F.min("other").alias("parent")
        )
        roots = find_forest_roots(parents).select("node", "root")
        labels = materialize(
            _replace_with_roots(labels, "component", roots).union(roots)
        )
        edges = _replace_with_roots(
            _replace_with_roots(edges, "one", roots), "other", roots
        )


def _replace_with_roots(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace each node in `column` with its root."""
    joined = lookup_join(df, roots.withColumnRenamed("node", column), [column])
    return joined.withColumn(column, F.coalesce("root", column)).drop("root")
