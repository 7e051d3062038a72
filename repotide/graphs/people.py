"""Identity resolution for commit authors and PageRank scoring for accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repotide.functions.commits import author_address, identity_key, null_if_empty
from repotide.functions.counts import coalesce_zero
from repotide.operators.deliveries import deduplicate_events
from repotide.operators.forests import connected_components
from repotide.operators.lookup import lookup_join, shuffle_lookup_join
from repotide.operators.pagerank import pagerank
from repotide.plans.lineage import materialize


def cluster_identities(commits: DataFrame) -> DataFrame:
    """Return each author email address with its cluster `identity`, cluster size and commit count.

    Addresses are linked by a shared login or multi-word name. Each links only to the smallest
    address in its group, so a common name adds just one edge per address. Commits are counted per
    address, not per cluster.
    """
    name = identity_key("commit.author.name")
    authors = commits.select(
        author_address().alias("address"),
        F.when(name.contains(" "), name).alias("name"),
        null_if_empty(F.col("author.login")).alias("login"),
        "sha",
    ).dropna(subset="address")
    match_keys = materialize(
        authors.unpivot("address", ["name", "login"], "kind", "clue")
        .dropna()
        .distinct()
    )
    min_addresses = match_keys.groupBy("kind", "clue").agg(
        F.min("address").alias("other")
    )
    edges = lookup_join(match_keys, min_addresses, ["kind", "clue"]).select(
        F.col("address").alias("one"), "other"
    )
    components = connected_components(edges).toDF("address", "identity")

    alias_counts = components.groupBy("identity").agg(
        F.count("*").alias("other_addresses")
    )
    addresses = (
        authors.groupBy("address")
        .agg(F.count_distinct("sha").alias("commits"))
        .join(components, "address", "left")
        .withColumn("identity", F.coalesce("identity", "address"))
    )
    return lookup_join(addresses, alias_counts, ["identity"]).select(
        "address",
        "identity",
        (coalesce_zero("other_addresses") + 1).alias("cluster_size"),
        "commits",
    )


def rank_accounts_by_pagerank(comments: DataFrame) -> DataFrame:
    """Compute account PageRank over commenter-to-thread-author edges, weighted by comment count."""
    replies = comments.filter(F.col("actor_id") != F.col("thread_author_id"))
    edges = materialize(
        deduplicate_events(replies, "actor_id", "thread_author_id")
        .groupBy("actor_id", "thread_author_id")
        .count()
        .toDF("source", "target", "weight")
    )
    comments_received = (
        edges.groupBy("target").sum("weight").toDF("account_id", "comments_received")
    )
    scores = pagerank(edges).withColumnRenamed("node", "account_id")
    return shuffle_lookup_join(scores, comments_received, ["account_id"]).fillna(
        {"comments_received": 0}
    )
