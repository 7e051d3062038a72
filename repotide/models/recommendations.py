"""Repository recommendations based on community activity, with a global popularity fallback."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repotide.functions.counts import coalesce_zero, sums
from repotide.graphs.communities import (
    PERSON,
    REPO,
    find_communities,
    build_weighted_edges,
)
from repotide.operators.grouping import top_per_key, union_all
from repotide.operators.lookup import shuffle_lookup_join
from repotide.operators.ordered import with_running_aggregates, total
from repotide.session import get_shuffle_partitions

_RANKS_PER_LIST = 10_000


def recommend_repos(interactions: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` repositories each account has not interacted with, ranked by `position`.

    Repositories are ranked once per community and once globally. An account that has interacted
    with k repositories only needs the first k + `top_n` entries of each ranking, which keeps the
    work linear and avoids a cross join of accounts and repositories.
    """
    edges = build_weighted_edges(interactions)
    memberships = find_communities(edges).people
    popularity = edges.groupBy(REPO).agg(F.count("*").alias("people"))
    community_edges = shuffle_lookup_join(edges, memberships, [PERSON])
    community_weights = community_edges.groupBy("community", REPO).agg(*sums("weight"))
    by_popularity = [-F.col("people"), REPO]
    by_weight = [-coalesce_zero("weight"), *by_popularity]

    rank_limits = edges.groupBy(PERSON).agg((F.count("*") + top_n).alias("depth"))
    ranks = _explode_ranks(rank_limits.join(memberships.hint("merge"), PERSON))

    def get_candidates(
        repos: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
    ) -> DataFrame:
        # Every account joins to the top global ranks, so salt those keys to avoid skew.
        max_salts = 1 if keys else get_shuffle_partitions(edges.sparkSession)
        num_salts = F.ceil(max_salts * F.least(top_n / F.col("rank"), F.lit(1)))
        salted_ranks = ranks.withColumn("copy", F.pmod(F.xxhash64(PERSON), num_salts))
        ranking = with_running_aggregates(repos, keys, order, {"rank": total(F.lit(1))})
        replicated = ranking.withColumn(
            "copy", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        return shuffle_lookup_join(
            salted_ranks, replicated, [*keys, "rank", "copy"], "inner"
        )

    community_repos = shuffle_lookup_join(community_weights, popularity, [REPO])
    community_candidates = get_candidates(community_repos, ["community"], by_weight)
    candidates = (
        union_all([community_candidates, get_candidates(popularity, [], by_popularity)])
        .groupBy(PERSON, REPO)
        .agg(F.max("weight").alias("weight"), F.max("people").alias("people"))
        .join(edges.hint("merge"), [PERSON, REPO], "anti")
    )
    return top_per_key(candidates, [PERSON], by_weight, top_n).select(
        PERSON, "position", REPO
    )


def backtest_recommendations(interactions: DataFrame, cutoff: datetime) -> DataFrame:
    """Recommend from data before `cutoff` and flag matches with later interactions as a `hit`."""
    is_train = F.col("created_at") < cutoff
    holdout = (
        interactions.filter(~is_train)
        .select(PERSON, REPO, F.lit(True).alias("hit"))
        .distinct()
    )
    recommended = recommend_repos(interactions.filter(is_train))
    return shuffle_lookup_join(recommended, holdout, [PERSON, REPO]).fillna(
        {"hit": False}
    )


def _explode_ranks(accounts: DataFrame) -> DataFrame:
    """Generate one row per account and `rank` from 1 to `depth`, in chunks to bound array size."""
    chunk_starts = F.sequence(F.lit(1), "depth", F.lit(_RANKS_PER_LIST))
    ranks = F.sequence("first", F.least(F.col("first") + _RANKS_PER_LIST - 1, "depth"))
    chunks = accounts.withColumn("first", F.explode(chunk_starts))
    return chunks.withColumn("rank", F.explode(ranks)).drop("first", "depth")
