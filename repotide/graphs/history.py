"""Commit graph traversals. They ignore commit dates, so clock skew does not affect results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repotide.functions.counts import coalesce_zero
from repotide.functions.events import is_large_push, push_repo_key
from repotide.operators.deliveries import (
    COMMIT_KEY,
    deduplicate_commits,
    deduplicate_pushes,
)
from repotide.operators.longest_paths import compute_longest_paths
from repotide.operators.lookup import lookup_join
from repotide.operators.small_groups import MAX_ROWS_PER_TASK
from repotide.operators.walks import walk_parents
from repotide.plans.lineage import materialize


def compute_generation_numbers(
    commits: DataFrame, task_rows: int = MAX_ROWS_PER_TASK
) -> DataFrame:
    """Compute each commit's depth in its repository's mirrored history and count missing parents.

    A commit with no known parents has generation 1. Generation is null if its ancestry has a cycle.
    """
    parents = F.array_compact(F.array_distinct("parents.sha")).alias("parents")
    unique_commits = materialize(deduplicate_commits(commits, parents))
    parent_refs = unique_commits.select(
        *COMMIT_KEY, F.explode_outer("parents").alias("named")
    )
    known_commits = unique_commits.select(
        "repo_name", F.col("sha").alias("named"), F.col("sha").alias("parent")
    )
    edges = materialize(lookup_join(parent_refs, known_commits, ["named", "repo_name"]))

    graph_edges = edges.select("repo_name", "sha", "parent").toDF(
        "graph", "node", "parent"
    )
    generations = compute_longest_paths(graph_edges, task_rows).toDF(
        "repo_name", "sha", "generation"
    )
    missing_parent_counts = (
        edges.filter(F.col("named").isNotNull() & F.col("parent").isNull())
        .groupBy(*COMMIT_KEY)
        .count()
    )
    return generations.join(missing_parent_counts, list(COMMIT_KEY), "left").select(
        *generations.columns, coalesce_zero("count").alias("missing_parents")
    )


def find_large_push_commits(
    commits: DataFrame, pushes: DataFrame, task_rows: int = MAX_ROWS_PER_TASK
) -> DataFrame:
    """Recover each large push's truncated commit list by following first parents from its head.

    Traversal stops at the branch's previous head, at a missing or already visited commit, or when
    the number of visited commits reaches the push size.
    """
    unique_pushes = deduplicate_pushes(
        pushes,
        push_repo_key().alias("repo_name"),
        "payload.push_id",
        "payload.size",
        "payload.before",
        "payload.head",
        F.when(
            is_large_push(F.col("payload.size")), F.col("payload.commits.sha")
        ).alias("shas"),
    )
    large_pushes = materialize(unique_pushes.filter(is_large_push(F.col("size"))))
    first_parents = deduplicate_commits(
        commits, F.get("parents.sha", 0).alias("parent")
    )
    commit_graph = lookup_join(
        first_parents,
        large_pushes.select("repo_name").distinct(),
        ["repo_name"],
        "semi",
    )
    nodes = commit_graph.select("repo_name", "sha", "parent").toDF(
        "graph", "node", "parent"
    )
    walks = large_pushes.select("event_id", "repo_name", "head", "before", "size")
    visited = walk_parents(
        nodes, walks.toDF("walk", "graph", "node", "stop", "length"), task_rows
    )
    return lookup_join(
        visited.toDF("event_id", "sha", "steps"), large_pushes, ["event_id"]
    ).select(
        "event_id",
        F.col("steps").cast("int").alias("steps_back"),
        "repo_name",
        "push_id",
        "sha",
        F.array_contains("shas", F.col("sha")).eqNullSafe(True).alias("listed"),
    )
