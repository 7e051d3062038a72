"""Fork networks: trees of repositories linked by direct and transitive forks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repotide.functions.events import EVENT_ORDER
from repotide.operators.forests import find_forest_roots
from repotide.operators.grouping import first_per_key, union_all
from repotide.operators.lookup import lookup_join
from repotide.plans.lineage import materialize


def find_fork_networks(forks: DataFrame) -> DataFrame:
    """Return each fork's and parent's root, depth and network size; null for cyclic ancestry."""
    events = forks.filter(F.col("forkee_id") != F.col("repo_id")).select(
        F.col("forkee_id").alias("node"), F.col("repo_id").alias("parent"), *EVENT_ORDER
    )
    edges = materialize(
        first_per_key(events, ["node"], EVENT_ORDER).select("node", "parent")
    )
    node_roots = find_forest_roots(edges)
    network_sizes = node_roots.groupBy("root").agg(
        (F.count("*") + 1).alias("network_size")
    )
    descendants = lookup_join(
        edges.join(node_roots, "node", "left"), network_sizes, ["root"]
    )
    roots = network_sizes.withColumns({"node": F.col("root"), "depth": F.lit(0)})
    return union_all([descendants, roots]).select(
        F.col("node").alias("repo_id"),
        F.col("parent").alias("parent_id"),
        F.col("root").alias("root_id"),
        F.col("depth").cast("int").alias("depth"),
        "network_size",
    )
