"""Push classification and deployment attribution based on commit ancestry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repotide.activity.deployments import DEPLOYMENT_KEY, get_deployment_starts
from repotide.functions.events import MAX_LISTED_COMMITS, push_repo_key
from repotide.operators.ancestry import (
    BIT_OR_COMBINER,
    MIN_COMBINER,
    propagate_to_ancestors,
)
from repotide.operators.deliveries import deduplicate_commits, deduplicate_pushes
from repotide.operators.lookup import lookup_join
from repotide.operators.ordered import with_running_aggregates, total
from repotide.operators.small_groups import MAX_ROWS_PER_TASK
from repotide.operators.walks import walk_parents
from repotide.plans.lineage import materialize

NEW_BRANCH_SHA = "0" * 40

_NODE_KEY = ["node", "graph"]
_OF_HEAD, _OF_BEFORE = 1, 2


def classify_pushes(
    commits: DataFrame, pushes: DataFrame, task_rows: int = MAX_ROWS_PER_TASK
) -> DataFrame:
    """Classify each push as `new_branch`, `fast_forward`, `forced` or `undecided`.

    A push is forced if its head does not descend from the previous head and no missing commit could
    link the two. `dropped` then counts the commits reachable only from the previous head.
    """
    commit_graph = _build_commit_graph(commits)
    payload_columns = [f"payload.{name}" for name in ("ref", "before", "head", "size")]
    unique_pushes = materialize(
        deduplicate_pushes(pushes, push_repo_key().alias("graph"), *payload_columns)
    )
    is_incomplete = (
        F.col("graph").isNull() | F.col("before").isNull() | F.col("head").isNull()
    )
    branch_updates = unique_pushes.filter(
        ~is_incomplete & (F.col("before") != NEW_BRANCH_SHA)
    )

    fast_forwards = materialize(
        _find_simple_fast_forwards(commit_graph, branch_updates, task_rows)
    )
    unresolved = branch_updates.join(fast_forwards, "event_id", "anti")
    endpoints = F.stack(F.lit(2), "head", F.lit(_OF_HEAD), "before", F.lit(_OF_BEFORE))
    seeds = unresolved.select(
        "graph", F.col("event_id").alias("label"), endpoints.alias("node", "value")
    )
    reachable = propagate_to_ancestors(
        _get_parent_edges(commit_graph), seeds, BIT_OR_COMBINER, task_rows
    )
    reachable = lookup_join(
        reachable,
        commit_graph.select(*_NODE_KEY, F.lit(True).alias("known")),
        _NODE_KEY,
    )
    bitmask = F.col("value")
    ancestry_stats = (
        lookup_join(
            reachable,
            unresolved.select(F.col("event_id").alias("label"), "before"),
            ["label"],
        )
        .groupBy(F.col("label").alias("event_id"))
        .agg(
            F.bool_or(
                (F.col("node") == F.col("before")) & (bitmask != _OF_BEFORE)
            ).alias("descends"),
            F.bool_or(F.col("known").isNull() & (bitmask == _OF_HEAD)).alias(
                "may_descend"
            ),
            F.count_if(bitmask == _OF_BEFORE).alias("dropped"),
        )
    )
    verdict = (
        F.when(is_incomplete, "undecided")
        .when(F.col("before") == NEW_BRANCH_SHA, "new_branch")
        .when(F.coalesce("descends", F.lit(True)), "fast_forward")
        .when(F.col("may_descend"), "undecided")
        .otherwise("forced")
    )
    return unique_pushes.join(ancestry_stats, "event_id", "left").select(
        "event_id",
        F.col("graph").alias("repo_name"),
        "ref",
        verdict.alias("verdict"),
        F.when(verdict == "forced", F.col("dropped")).alias("dropped"),
    )


def find_first_deployments(
    commits: DataFrame, events: DataFrame, task_rows: int = MAX_ROWS_PER_TASK
) -> DataFrame:
    """Find the first successful deployment of each commit or a descendant, per environment."""
    commit_graph = _build_commit_graph(commits)
    is_success = (F.col("type") == "DeploymentStatusEvent") & (
        F.col("state") == "success"
    )
    success_times = (
        events.filter(is_success)
        .groupBy(DEPLOYMENT_KEY)
        .agg(F.min("created_at").alias("live_at"))
    )
    successful = (
        get_deployment_starts(events, "repo_name", "sha", "environment")
        .join(success_times, DEPLOYMENT_KEY)
        .dropna()
        .withColumnsRenamed({"repo_name": "graph", "sha": "node"})
    )
    env_key = ["graph", "environment"]
    ranked = with_running_aggregates(
        successful, env_key, ["live_at", DEPLOYMENT_KEY], {"value": total(F.lit(1))}
    )
    # Any of an environment's deployment IDs can serve as its numeric label.
    labels = ranked.groupBy(env_key).agg(F.min(DEPLOYMENT_KEY).alias("label"))
    ranked = materialize(lookup_join(ranked, labels, env_key))

    seeds = ranked.select(*_NODE_KEY, "label", "value")
    reachable = propagate_to_ancestors(
        _get_parent_edges(commit_graph), seeds, MIN_COMBINER, task_rows
    )
    deployments = ranked.withColumnRenamed("node", "deployed_sha")
    deployed_commits = reachable.join(commit_graph, _NODE_KEY, "semi")
    return lookup_join(
        deployed_commits, deployments, ["graph", "label", "value"]
    ).select(
        F.col("graph").alias("repo_name"),
        F.col("node").alias("sha"),
        "environment",
        DEPLOYMENT_KEY,
        "live_at",
        "deployed_sha",
    )


def _build_commit_graph(commits: DataFrame) -> DataFrame:
    unique_commits = deduplicate_commits(
        commits, F.array_compact("parents.sha").alias("parents")
    )
    return materialize(
        unique_commits.withColumnsRenamed({"repo_name": "graph", "sha": "node"})
    )


def _get_parent_edges(commit_graph: DataFrame) -> DataFrame:
    return commit_graph.select(
        *_NODE_KEY, F.explode(F.array_distinct("parents")).alias("parent")
    )


def _find_simple_fast_forwards(
    commit_graph: DataFrame, pushes: DataFrame, task_rows: int
) -> DataFrame:
    """Find pushes where a short first-parent walk reaches the previous head, as nearly all do."""
    nodes = commit_graph.select(*_NODE_KEY, F.get("parents", 0).alias("parent"))
    max_length = F.greatest("size", F.lit(MAX_LISTED_COMMITS))
    start_nodes = pushes.select("event_id", "graph", "head", "before", max_length)
    walks = start_nodes.toDF("walk", "graph", "node", "stop", "length")
    visited = walk_parents(nodes, walks, task_rows)
    end_nodes = visited.groupBy("walk").agg(F.max_by("node", "steps").alias("node"))
    last_commits = lookup_join(
        end_nodes.join(walks.drop("node"), "walk"), nodes, _NODE_KEY
    )
    return last_commits.filter("parent = stop").select(F.col("walk").alias("event_id"))
