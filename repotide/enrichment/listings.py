"""Commit and push metrics derived from the commit lists in push events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repotide.enrichment.matching import explode_push_shas, push_by_arrival
from repotide.functions.commits import COMMITTER_DATE, repo_key
from repotide.functions.counts import array_length, coalesce_zero, array_sum
from repotide.functions.events import ARRIVAL_ORDER, push_repo_key
from repotide.functions.times import seconds_between
from repotide.operators.deliveries import (
    COMMIT_KEY,
    deduplicate_commits,
    deduplicate_pushes,
)
from repotide.operators.lookup import lookup_join
from repotide.operators.percentiles import exact_percentiles


def explode_push_commits(pushes: DataFrame, *columns: Column | str) -> DataFrame:
    """Return `repo_name`, `sha` and the push's `columns` for each commit listed in a push event."""
    shas = F.col("payload.commits.sha").alias("shas")
    valid_pushes = pushes.filter(push_repo_key().isNotNull())
    return explode_push_shas(
        valid_pushes.select(push_repo_key().alias("repo_name"), shas, *columns)
    )


def count_pushes_per_commit(commits: DataFrame, pushes: DataFrame) -> DataFrame:
    """Return each commit row's first push and the number of pushes and refs that list it."""
    push_commits = explode_push_commits(
        pushes,
        *ARRIVAL_ORDER,
        "event_id",
        "created_at",
        "payload.push_id",
        "payload.ref",
    )
    push_stats = push_commits.groupBy(*COMMIT_KEY).agg(
        F.min(push_by_arrival().withField("ref", F.col("ref"))).alias("first"),
        F.count_distinct("event_id").alias("pushes"),
        F.count_distinct("ref").alias("refs"),
    )
    commit_keys = commits.select("record_id", "sha", repo_key().alias("repo_name"))
    return lookup_join(commit_keys, push_stats, COMMIT_KEY).select(
        *commit_keys.columns,
        "first.push_id",
        F.col("first.created_at").alias("push_date"),
        "first.ref",
        coalesce_zero("pushes").alias("pushes"),
        coalesce_zero("refs").alias("refs"),
    )


def compute_change_totals(commits: DataFrame, pushes: DataFrame) -> DataFrame:
    """For each push, count the listed commits that were mirrored and aggregate their changes.

    Filenames are collected into one array per push. It covers only the commits listed in a single
    event, so it does not grow with table size or redeliveries.
    """
    commit_changes = deduplicate_commits(
        commits,
        F.array_compact(F.array_distinct("files.filename")).alias("filenames"),
        array_sum("files.additions").alias("additions"),
        array_sum("files.deletions").alias("deletions"),
    ).withColumn("found", F.lit(1))
    push_columns = ["repo_name", "push_id", "commit_size", "listed"]
    push_commits = (
        deduplicate_pushes(
            pushes,
            push_repo_key().alias("repo_name"),
            "payload.push_id",
            F.col("payload.size").alias("commit_size"),
            F.array_compact(F.array_distinct("payload.commits.sha")).alias("shas"),
        )
        .withColumn("listed", array_length("shas").cast("long"))
        .select(
            "event_id", *push_columns, F.posexplode_outer("shas").alias("index", "sha")
        )
        .select(
            "event_id",
            *push_columns,
            "sha",
            (coalesce_zero("index") == 0).alias("is_first"),
        )
    )
    metric_columns = ("found", "additions", "deletions")
    is_first = F.col("is_first")
    is_single_commit = F.col("listed") == 1
    # Push columns are needed only on the first row, and filenames only for multi-commit pushes.
    per_commit = lookup_join(push_commits, commit_changes, COMMIT_KEY).select(
        "event_id",
        *[F.when(is_first, F.col(name)).alias(name) for name in push_columns],
        *metric_columns,
        F.when(is_single_commit, array_length("filenames")).alias("file_count"),
        F.when(~is_single_commit, F.col("filenames")).alias("filenames"),
    )
    push_aggs = [F.max(name).alias(name) for name in push_columns]
    found, additions, deletions = (
        coalesce_zero(F.sum(name)).alias(name) for name in metric_columns
    )
    filenames = F.array_distinct(F.flatten(F.collect_list("filenames")))
    file_count = (
        F.coalesce(F.max("file_count"), array_length(filenames))
        .cast("long")
        .alias("distinct_files")
    )
    # The join spreads a push's commits across partitions, so map-side aggregation would merge
    # few rows.
    return (
        per_commit.repartition("event_id")
        .groupBy("event_id")
        .agg(*push_aggs, found, file_count, additions, deletions)
        .withColumn("complete", F.col("found").eqNullSafe(F.col("commit_size")))
    )


def compute_push_latency(commits: DataFrame, pushes: DataFrame) -> DataFrame:
    """Compute exact percentiles of the latency from commit to first push for each repository.

    Negative latencies come from clock skew; they are counted separately and otherwise excluded.
    """
    first_pushes = (
        explode_push_commits(pushes, "created_at")
        .groupBy(*COMMIT_KEY)
        .agg(F.min("created_at").alias("pushed_at"))
    )
    commit_dates = deduplicate_commits(commits, COMMITTER_DATE).dropna(subset="date")
    latency = seconds_between("date", "pushed_at")
    latencies = commit_dates.join(first_pushes, list(COMMIT_KEY)).select(
        "repo_name", F.when(latency >= 0, latency).alias("seconds")
    )
    percentiles = {"p50_seconds": 50, "p90_seconds": 90, "max_seconds": 100}
    counts = {
        "commits": F.count("seconds"),
        "negative": F.count_if(F.col("seconds").isNull()),
    }
    return exact_percentiles(latencies, ["repo_name"], "seconds", percentiles, **counts)
