"""Build and publish full commit records enriched with their push, for backfills and streaming."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repotide.enrichment.matching import (
    JoinWindow,
    match_commits,
    minimize_commit,
    minimize_push,
)
from repotide.functions.commits import SiteCommitter, repo_key
from repotide.operators.grouping import union_all
from repotide.plans.lineage import materialize
from repotide.sinks.counters import Counters
from repotide.sinks.dataset import Dataset, write_concurrently
from repotide.sources.schemas import COMMITS_SCHEMA, PUSH_EVENTS
from repotide.sources.tables import read_batch

WITH_PUSH = "commits_with_push"
WITHOUT_PUSH = "commits_without_push"

ENRICHED_COMMITS_SCHEMA = f"""
    {COMMITS_SCHEMA}, repo_name string, match_kind string,
    push struct<push_id: bigint, push_date: timestamp, from_site: boolean>
"""


def enriched_dataset(spark: SparkSession, output: str) -> Dataset:
    """Return the `OUTPUT/enriched` dataset."""
    return Dataset(spark, f"{output}/enriched", ENRICHED_COMMITS_SCHEMA)


def quarantine_dataset(spark: SparkSession, output: str) -> Dataset:
    """Return the `OUTPUT/quarantine` dataset of commits with no repository in their URL."""
    return Dataset(spark, f"{output}/quarantine", COMMITS_SCHEMA)


def enrich(
    commits: DataFrame,
    pushes: DataFrame,
    seen: JoinWindow,
    site: SiteCommitter = SiteCommitter(),
) -> DataFrame:
    """Match full commits to minimized `pushes`, returning rows in `ENRICHED_COMMITS_SCHEMA`."""
    minimal_commits = minimize_commit(commits, site)
    # When pushes have a TTL, matching reads the commits several times, so materialize them.
    matches = match_commits(
        minimal_commits if seen.before is None else materialize(minimal_commits),
        pushes,
        seen,
    )
    return with_matches(commits, matches.select("record_id", "match_kind", "push"))


def with_matches(commits: DataFrame, matches: DataFrame) -> DataFrame:
    """Add `repo_name` to full commits and left join the narrow `matches` on `record_id`.

    The matches are materialized so that Spark knows their size. If they are small enough to
    broadcast, as in a typical micro-batch, the wide commit rows are not shuffled; otherwise they
    are shuffled once, on a unique key.
    """
    with_repo_name = commits.withColumn("repo_name", repo_key())
    return with_repo_name.join(materialize(matches), "record_id", "left")


def publish_enriched(
    commits: DataFrame,
    without_repo: DataFrame | None,
    pushes: DataFrame,
    seen: JoinWindow,
    site: SiteCommitter,
    output: str,
    batch: str,
) -> None:
    """Enrich and write one batch of commits, then update the counters.

    `without_repo` must hold all rows of `commits` that have no repository; they are quarantined.
    If it is None, those commits are published with the rest.
    """
    spark = commits.sparkSession
    should_quarantine = without_repo is not None
    enriched = enriched_dataset(spark, output)
    quarantine = quarantine_dataset(spark, output)
    write_counts: list[dict[str, int]] = []

    def append_and_count(dataset: Dataset, df: DataFrame, has_push: Column) -> None:
        conditions = {WITH_PUSH: has_push, WITHOUT_PUSH: ~has_push}
        write_counts.append(dataset.append_counting(df, batch, conditions))

    def write_enriched() -> None:
        valid_commits = (
            commits.filter(repo_key().isNotNull()) if should_quarantine else commits
        )
        append_and_count(
            enriched,
            enrich(valid_commits, pushes, seen, site),
            F.col("push.from_site").isNotNull(),
        )

    quarantine_writes = (
        [partial(append_and_count, quarantine, without_repo, F.lit(False))]
        if should_quarantine
        else []
    )
    write_concurrently(spark, [write_enriched, *quarantine_writes])
    totals = {
        name: sum(counts[name] for counts in write_counts)
        for name in (WITH_PUSH, WITHOUT_PUSH)
    }
    Counters(spark, output).add("enriched", batch, totals)


def run_enrichment_backfill(
    spark: SparkSession,
    commits: str,
    pushes: str,
    output: str,
    batch: str,
    site: SiteCommitter = SiteCommitter(),
) -> None:
    """Enrich stored commits against all pushes, skipping the batch if it was already written."""
    stored_commits = read_batch(spark, commits, COMMITS_SCHEMA)
    has_repo = repo_key().isNotNull()
    minimal_pushes = minimize_push(read_batch(spark, pushes, PUSH_EVENTS))
    enriched = enrich(
        stored_commits.filter(has_repo), minimal_pushes, JoinWindow(), site
    )
    write_concurrently(
        spark,
        [
            partial(enriched_dataset(spark, output).append, enriched, batch),
            partial(
                quarantine_dataset(spark, output).append,
                stored_commits.filter(~has_repo),
                batch,
            ),
        ],
    )


def build_match_report(matches: DataFrame) -> DataFrame:
    """Flatten each matched or enriched commit into one report row."""
    return matches.select(
        "record_id",
        "sha",
        "repo_name",
        "match_kind",
        "push.push_id",
        "push.push_date",
        F.col("push.from_site").eqNullSafe(True).alias("from_site"),
    )


def read_published_matches(spark: SparkSession, output: str) -> DataFrame:
    """Return the match report for all enriched and quarantined commits under `output`."""
    enriched = enriched_dataset(spark, output)
    quarantine = quarantine_dataset(spark, output)
    quarantined = quarantine.read().withColumn("match_kind", F.lit("no_repo"))
    return build_match_report(union_all([enriched.read(), quarantined]))
