"""Community detection for repositories and their contributors.

The algorithm runs directly on the bipartite contributor-repository graph, because projecting it
onto repositories would turn one highly active account into a clique. It optimizes bipartite
modularity (Barber, 2007): intra-community edge weight minus the weight expected by chance. That
penalty keeps a hub repository from pulling all others into a single community.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repotide.functions.counts import sums
from repotide.functions.times import utc_day
from repotide.operators.grouping import last_per_key, union_all
from repotide.operators.lookup import shuffle_lookup_join
from repotide.plans.lineage import materialize

PERSON, REPO = "actor_id", "repo_id"


class Communities(NamedTuple):
    """The `community` assignments for each `actor_id` and each `repo_id`."""

    people: DataFrame
    repos: DataFrame


def build_weighted_edges(interactions: DataFrame) -> DataFrame:
    """Build one edge per contributor and repository, with log-scaled active days as `weight`."""
    active_days = F.count_distinct(utc_day("created_at"))
    # Integer weights sum exactly, so the result does not depend on row order.
    weight = F.length(F.bin(active_days)).alias("weight")
    return materialize(interactions.groupBy(PERSON, REPO).agg(weight))


def find_communities(edges: DataFrame) -> Communities:
    """Merge communities while modularity improves, then reassign every node once.

    Each repository starts in its own community. Communities grow two- to threefold per iteration.
    """
    total_weight = float(edges.agg(F.sum("weight")).first()[0] or 1)
    repos = edges.select(REPO, F.col(REPO).alias("community")).distinct()
    best_modularity, people = -math.inf, None
    while True:
        communities = Communities(
            _assign_communities(edges, PERSON, repos, total_weight), repos
        )
        community_edges = _aggregate_community_edges(edges, communities)
        modularity = _compute_modularity(community_edges, total_weight)
        if modularity <= best_modularity:
            return Communities(
                people, _assign_communities(edges, REPO, people, total_weight)
            )
        best_modularity = modularity
        people = communities.people
        merged = shuffle_lookup_join(
            repos, _merge_communities(community_edges, total_weight), ["community"]
        )
        community = F.coalesce("merged", "community").alias("community")
        repos = materialize(merged.select(REPO, community))


def describe_repo_communities(interactions: DataFrame) -> DataFrame:
    """Return each repository's community, identified by the lowest repository ID in it.

    `people` is the repository's contributor count. `cohesion` is the fraction of its edge weight
    that comes from its own community, so repositories that bridge communities score low.
    """
    edges = build_weighted_edges(interactions)
    communities = find_communities(edges)
    is_internal = F.col("person_community") == F.col("community")
    repo_stats = (
        _with_communities(edges, communities)
        .groupBy(REPO, "community")
        .agg(
            F.count("*").alias("people"),
            (F.sum(is_internal.cast("int") * F.col("weight")) / F.sum("weight")).alias(
                "cohesion"
            ),
        )
    )
    community_stats = communities.repos.groupBy("community").agg(
        F.min(REPO).alias("community_id"), F.count("*").alias("community_size")
    )
    return shuffle_lookup_join(repo_stats, community_stats, ["community"]).select(
        REPO, "community_id", "community_size", "people", "cohesion"
    )


def _with_communities(edges: DataFrame, communities: Communities) -> DataFrame:
    """Add the repository's `community` and the contributor's `person_community` to each edge."""
    people = communities.people.toDF(PERSON, "person_community")
    return shuffle_lookup_join(
        shuffle_lookup_join(edges, people, [PERSON]), communities.repos, [REPO]
    )


def _assign_communities(
    edges: DataFrame, node_key: str, neighbors: DataFrame, total_weight: float
) -> DataFrame:
    """Assign each `node_key` node to the neighboring community with the highest modularity gain."""
    neighbor_key = REPO if node_key == PERSON else PERSON
    labeled_edges = shuffle_lookup_join(edges, neighbors, [neighbor_key])
    weights = labeled_edges.groupBy(node_key, "community").agg(*sums("weight"))
    degrees = edges.groupBy(node_key).agg(F.sum("weight").alias("degree"))
    volumes = weights.groupBy("community").agg(F.sum("weight").alias("volume"))
    candidates = shuffle_lookup_join(
        shuffle_lookup_join(weights, volumes, ["community"]), degrees, [node_key]
    )
    gain = F.col("weight") - F.col("degree") / total_weight * F.col("volume")
    return materialize(
        last_per_key(candidates, [node_key], [gain, "community"]).select(
            node_key, "community"
        )
    )


def _aggregate_community_edges(edges: DataFrame, communities: Communities) -> DataFrame:
    """Sum outgoing (`given`) and incoming (`taken`) edge weight per `community` and `partner`.

    Edges are directed from contributors to repositories.
    """
    pair_weights = materialize(
        _with_communities(edges, communities)
        .groupBy("person_community", "community")
        .agg(*sums("weight"))
    )
    outgoing = pair_weights.toDF("community", "partner", "given")
    incoming = pair_weights.toDF("partner", "community", "taken")
    return union_all([outgoing, incoming]).fillna(0)


def _compute_modularity(community_edges: DataFrame, total_weight: float) -> float:
    internal_weight = F.when(
        F.col("community") == F.col("partner"), F.col("given")
    ).otherwise(0)
    volumes = community_edges.groupBy("community").agg(
        F.sum(internal_weight).alias("inside"), *sums("given", "taken")
    )
    excess_weight = F.col("inside") - F.col("given") / total_weight * F.col("taken")
    # Round so that floating-point noise from summation order is not mistaken for an improvement.
    return round(
        (volumes.agg(F.sum(excess_weight)).first()[0] or 0.0) / total_weight, 12
    )


def _merge_communities(community_edges: DataFrame, total_weight: float) -> DataFrame:
    """Map each merging `community` to its `merged` community ID.

    Two communities merge if each is the other's highest-gain partner. Any community whose
    highest-gain partner is in such a pair merges with that pair too.
    """
    gains = _compute_merge_gains(community_edges, total_weight).filter(
        F.col("gain") > 0
    )
    best_pairs = materialize(
        last_per_key(gains, ["community"], ["gain", "partner"]).drop("gain")
    )
    reversed_pairs = best_pairs.toDF("partner", "community")
    mutual_pairs = best_pairs.join(
        reversed_pairs.hint("merge"), ["community", "partner"]
    )
    merge_targets = mutual_pairs.select(
        "partner", F.least("community", "partner").alias("merged")
    )
    return shuffle_lookup_join(best_pairs, merge_targets, ["partner"], "inner").select(
        "community", "merged"
    )


def _compute_merge_gains(community_edges: DataFrame, total_weight: float) -> DataFrame:
    """Compute the modularity `gain` from merging each `community` with each adjacent `partner`."""
    volumes = community_edges.groupBy("community").agg(
        F.struct(*sums("given", "taken")).alias("own")
    )
    pairs = (
        community_edges.filter(F.col("community") != F.col("partner"))
        .groupBy("community", "partner")
        .agg(F.sum(F.col("given") + F.col("taken")).alias("weight"))
    )
    pairs = shuffle_lookup_join(pairs, volumes, ["community"])
    pairs = shuffle_lookup_join(pairs, volumes.toDF("partner", "other"), ["partner"])
    own, other = F.col("own"), F.col("other")
    expected_weight = (
        own["given"] / total_weight * other["taken"]
        + other["given"] / total_weight * own["taken"]
    )
    return pairs.select(
        "community", "partner", (F.col("weight") - expected_weight).alias("gain")
    )
