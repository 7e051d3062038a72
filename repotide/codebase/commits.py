"""Commit metrics: activity by weekday and hour, bus factor, and cross-repository duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repotide.functions.commits import (
    COMMITTER_DATE,
    SiteCommitter,
    author_address,
    pushed_from_site,
)
from repotide.functions.events import ARRIVAL_ORDER
from repotide.functions.times import hour_of_day, utc_day
from repotide.operators.deliveries import (
    COMMIT_KEY,
    get_commits_with_repo,
    deduplicate_commits,
)
from repotide.operators.grouping import first_per_key
from repotide.operators.lookup import lookup_join


def compute_punchcard(
    commits: DataFrame, site: SiteCommitter = SiteCommitter()
) -> DataFrame:
    """Compute each repository's commit count and share by weekday (1 is Monday) and hour."""
    commit_dates = deduplicate_commits(
        commits, COMMITTER_DATE, pushed_from_site(site).alias("on_site")
    )
    hourly_counts = (
        commit_dates.dropna(subset="date")
        .groupBy(
            "repo_name",
            (F.weekday(utc_day("date")) + 1).alias("weekday"),
            hour_of_day("date").alias("hour_of_day"),
        )
        .agg(F.count("*").alias("commits"), F.count_if("on_site").alias("site_commits"))
    )
    # Each window partition has at most 168 rows, one per hour of the week.
    repo_commits = F.sum("commits").over(Window.partitionBy("repo_name"))
    return hourly_counts.withColumn("share", F.col("commits") / repo_commits)


def bus_factor(commits: DataFrame) -> DataFrame:
    """Compute each repository's bus factor and top author.

    The bus factor is the smallest number of authors who made more than half of the commits.
    Authors are grouped into tiers by commit count. A repository with n commits has fewer than
    sqrt(2n) tiers, so window partitions stay small regardless of the number of authors.
    """
    tiers = (
        deduplicate_commits(commits, author_address().alias("author"))
        .dropna(subset="author")
        .groupBy("repo_name", "author")
        .agg(F.count("*").alias("each"))
        .groupBy("repo_name", "each")
        .agg(F.count("*").alias("authors"), F.min("author").alias("first_author"))
    )
    repo_window = Window.partitionBy("repo_name")
    commits_per_author = F.col("each")
    tier_commits = F.col("each") * F.col("authors")
    majority = F.floor(F.sum(tier_commits).over(repo_window) / 2) + 1
    higher_tier_commits = (
        F.sum(tier_commits).over(repo_window.orderBy(commits_per_author.desc()))
        - tier_commits
    )
    authors_needed = F.greatest(
        F.ceil((majority - higher_tier_commits) / commits_per_author), F.lit(0)
    )
    return (
        tiers.withColumn("needed", F.least(authors_needed, "authors"))
        .groupBy("repo_name")
        .agg(
            F.sum(tier_commits).alias("commits"),
            F.sum("authors").alias("authors"),
            F.max_by("first_author", commits_per_author).alias("top_author"),
            (F.max(commits_per_author) / F.sum(tier_commits)).alias("top_share"),
            F.sum("needed").alias("bus_factor"),
        )
    )


def find_shared_commits(commits: DataFrame) -> DataFrame:
    """Find SHAs that appear in multiple repositories.

    Returns one row per SHA and repository, with the repository where the SHA was first seen.
    """
    first_arrivals = first_per_key(
        get_commits_with_repo(commits, *ARRIVAL_ORDER), COMMIT_KEY, ARRIVAL_ORDER
    )
    shared_shas = (
        first_arrivals.groupBy("sha")
        .agg(
            F.count("*").alias("repo_count"),
            F.min_by("repo_name", F.struct(*ARRIVAL_ORDER)).alias("origin_repo"),
        )
        .filter(F.col("repo_count") > 1)
    )
    return lookup_join(first_arrivals, shared_shas, ["sha"], "inner").select(
        "sha",
        "repo_name",
        F.col("arrived_at").alias("first_arrived_at"),
        "repo_count",
        "origin_repo",
    )
