"""Data quality checks for invalid commit records and missing commits."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repotide.enrichment.listings import explode_push_commits
from repotide.functions.commits import COMMITTER_DATE, repo_key
from repotide.functions.counts import array_sum
from repotide.functions.events import ARRIVAL_ORDER
from repotide.functions.times import shift_timestamp
from repotide.operators.deliveries import COMMIT_KEY, get_commits_with_repo
from repotide.operators.lookup import lookup_join

# Tolerance for a committer's clock running ahead, and the cutoff for treating it as never set.
MAX_CLOCK_SKEW = timedelta(minutes=5)
UNSET_CLOCK_BEFORE = datetime(1971, 1, 1, tzinfo=UTC)


def audit_records(commits: DataFrame) -> DataFrame:
    """Return one row per commit record and problem that would break jobs or distort results."""
    committer_date = F.col(COMMITTER_DATE)
    additions_differ = F.col("stats.additions") != array_sum("files.additions")
    deletions_differ = F.col("stats.deletions") != array_sum("files.deletions")
    checks = {
        "no_repo": repo_key().isNull(),
        "no_date": committer_date.isNull(),
        "future_date": committer_date > shift_timestamp("arrived_at", MAX_CLOCK_SKEW),
        "epoch_date": committer_date < UNSET_CLOCK_BEFORE,
        "no_file_list": F.col("files.additions").isNull(),
        "totals_differ": additions_differ | deletions_differ,
    }
    problems = F.array_compact(
        F.array(*[F.when(failed, name) for name, failed in checks.items()])
    )
    invalid_records = commits.select(
        "record_id",
        F.explode(problems).alias("problem"),
        "sha",
        repo_key().alias("repo_name"),
    )
    return invalid_records.unionByName(
        _find_redeliveries(commits).withColumn("problem", F.lit("redelivered"))
    )


def _find_redeliveries(commits: DataFrame) -> DataFrame:
    deliveries = get_commits_with_repo(commits, *ARRIVAL_ORDER)
    duplicate_keys = (
        deliveries.groupBy(*COMMIT_KEY)
        .agg(
            F.min(F.struct(*ARRIVAL_ORDER)).alias("first"),
            F.count("*").alias("deliveries"),
        )
        .filter(F.col("deliveries") > 1)
    )
    return (
        lookup_join(deliveries, duplicate_keys, COMMIT_KEY, "inner")
        .filter(F.col("record_id") != F.col("first.record_id"))
        .select("record_id", *COMMIT_KEY)
    )


def find_missing_commits(commits: DataFrame, pushes: DataFrame) -> DataFrame:
    """Find pushed commits missing from their repository, flagging SHAs that exist elsewhere."""
    pushed_commits = (
        explode_push_commits(pushes, "event_id", "created_at")
        .groupBy(*COMMIT_KEY)
        .agg(
            F.count_distinct("event_id").alias("pushes"),
            F.min("created_at").alias("first_pushed_at"),
        )
    )
    missing = pushed_commits.join(
        get_commits_with_repo(commits).distinct(), list(COMMIT_KEY), "anti"
    )
    known_shas = (
        commits.select("sha").distinct().withColumn("known_elsewhere", F.lit(True))
    )
    backlog = lookup_join(missing, known_shas, ["sha"]).fillna(
        {"known_elsewhere": False}
    )
    return backlog.select(
        "repo_name", "sha", "pushes", "first_pushed_at", "known_elsewhere"
    )
