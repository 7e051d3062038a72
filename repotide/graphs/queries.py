"""Named graph queries. Each takes a Spark session and the directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from repotide.activity.people import get_human_interactions
from repotide.enrichment.matching import (
    JoinWindow,
    match_commits,
    minimize_commit,
    minimize_push,
)
from repotide.enrichment.reports import compute_heuristic_accuracy
from repotide.graphs import communities, descent, forks, history, people
from repotide.plans.lineage import materialize
from repotide.sources.tables import read_table, read_tables


def large_push_ancestry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover the commits of pushes with truncated commit lists by following first parents.

    Returns one row per push and commit, with the commit's distance from the push head. Enrichment
    can only match commits that are not `listed` heuristically.
    """
    return history.find_large_push_commits(
        *read_tables(spark, data_dir, "commits", "push_events")
    )


def large_push_guess_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate enrichment's time-based large-push heuristic against commit ancestry.

    Returns one row per repository with heuristic matches. A match is confirmed if the commit is in
    the matched push's history, and contradicted if it appears only in another push's history.
    """
    commits, pushes = read_tables(spark, data_dir, "commits", "push_events")
    matches = match_commits(
        minimize_commit(commits), minimize_push(pushes), JoinWindow()
    )
    return compute_heuristic_accuracy(
        matches, materialize(history.find_large_push_commits(commits, pushes))
    )


def forced_push_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect force pushes and count the commits that each one dropped.

    Returns one row per push. A push is undecided if a commit missing from the mirror could link
    the new head to the previous head.
    """
    return descent.classify_pushes(
        *read_tables(spark, data_dir, "commits", "push_events")
    )


def commit_first_deployment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the first deployment that included each commit in each environment.

    Most commits are not deployed directly, but go live as ancestors of a deployed commit. Returns
    one row per commit and environment that it reached.
    """
    return descent.find_first_deployments(
        *read_tables(spark, data_dir, "commits", "deployment_events")
    )


def commit_generation_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each commit's depth in its repository's mirrored history.

    A commit's generation exceeds that of all its parents, giving a topological order independent
    of commit dates. Missing parents indicate gaps in the history.
    """
    return history.compute_generation_numbers(read_table(spark, data_dir, "commits"))


def fork_network_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the root repository of each fork network.

    Returns one row per fork or forked repository, with its parent, root, depth and network size.
    Group by the root to count each project once.
    """
    return forks.find_fork_networks(read_table(spark, data_dir, "fork_events"))


def author_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the email addresses that belong to the same commit author.

    Returns one row per address. Addresses linked directly or transitively by a login or full name
    share an `identity`: the smallest address in the cluster.
    """
    return people.cluster_identities(read_table(spark, data_dir, "commits"))


def developer_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank accounts by the comments their threads receive from highly ranked accounts.

    The score is the weighted PageRank on the directed graph from commenters to thread authors.
    Scores sum to 1.
    """
    return people.rank_accounts_by_pagerank(
        read_table(spark, data_dir, "comment_events")
    )


def repo_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group repositories into communities based on shared contributors.

    Returns one row per repository, with its community ID and community size. Low `cohesion` means
    that the repository's contributors mostly work in other communities.
    """
    event_tables = read_tables(
        spark, data_dir, "push_events", "pull_request_events", "issue_events"
    )
    return communities.describe_repo_communities(get_human_interactions(event_tables))
