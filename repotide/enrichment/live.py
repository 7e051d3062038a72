"""Streaming jobs that join live commits to their pushes."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repotide.enrichment.enriched import publish_enriched, with_matches
from repotide.enrichment.matching import (
    PUSH_TTL,
    JoinWindow,
    minimize_commit,
    minimize_push,
    with_listing_push,
)
from repotide.enrichment.push_join import StepPolicy, PushJoin, StepBatch
from repotide.functions.commits import SiteCommitter
from repotide.functions.counts import sums
from repotide.functions.events import ARRIVAL_ORDER
from repotide.functions.times import HOUR, exact_seconds_between, period_start
from repotide.operators.deliveries import get_commits_with_repo
from repotide.plans.lineage import materialize
from repotide.sinks.counters import Counters
from repotide.sinks.dataset import Dataset
from repotide.sinks.keyed_table import KeyedTable
from repotide.sources.schemas import COMMITS_SCHEMA, PUSH_EVENTS
from repotide.sources.tables import read_stream
from repotide.stats.totals import TOTAL_COLUMNS, TOTALS_SCHEMA, explode_by_extension
from repotide.streaming.runner import RunOptions, run_job

AWAITED_COMMITS_SCHEMA = f"""
    {COMMITS_SCHEMA}, repo_name string, push_id bigint, push_date timestamp, waited_seconds double
"""

PUSH_HOUR_KEY = ("push_hour", "extension")
PUSH_HOUR_TOTALS_SCHEMA = (
    f"push_hour timestamp, extension string, commits bigint, {TOTALS_SCHEMA}"
)


def run_enrichment(
    spark: SparkSession,
    commits: str,
    pushes: str,
    output: str,
    checkpoint: str,
    options: RunOptions = RunOptions(),
    lifetime: timedelta = PUSH_TTL,
    site: SiteCommitter = SiteCommitter(),
    lag: timedelta = StepPolicy.lag,
) -> None:
    """Enrich each streaming commit with its matching push.

    Writes full commit records with their push to `OUTPUT/enriched`, commits whose URL has no
    repository to `OUTPUT/quarantine`, and match counts to `OUTPUT/counters`.
    """
    streams = _read_topics(spark, commits, pushes, options)
    join = stream_enrich(
        *streams, output, checkpoint, lifetime, site, StepPolicy(lag, options.step_rows)
    )
    run_job([join.intake], checkpoint, options, join.advance)


def stream_enrich(
    commits: DataFrame,
    pushes: DataFrame,
    output: str,
    checkpoint: str,
    lifetime: timedelta = PUSH_TTL,
    site: SiteCommitter = SiteCommitter(),
    policy: StepPolicy = StepPolicy(),
    quarantine: bool = True,
) -> PushJoin:
    """Build the join that matches commits to minimal `pushes`, then publishes and counts them."""
    window = JoinWindow.live(lifetime)
    counters = Counters(commits.sparkSession, output)

    def publish(step: StepBatch) -> None:
        quarantined = step.without_repo if quarantine else None
        publish_enriched(
            step.commits, quarantined, step.pushes, window, site, output, step.batch
        )

    return PushJoin(
        commits, pushes, window, publish, checkpoint, counters, policy, rare_apart=True
    )


def awaited_dataset(spark: SparkSession, output: str) -> Dataset:
    """Return the `OUTPUT/commits` dataset, with schema `AWAITED_COMMITS_SCHEMA`."""
    return Dataset(spark, f"{output}/commits", AWAITED_COMMITS_SCHEMA)


def run_waiting_enrichment(
    spark: SparkSession,
    commits: str,
    pushes: str,
    output: str,
    checkpoint: str,
    options: RunOptions = RunOptions(),
    lifetime: timedelta = PUSH_TTL,
    wait: timedelta = HOUR,
    lag: timedelta = StepPolicy.lag,
) -> None:
    """Join each streaming commit to the push that lists it, with a grace period for late pushes.

    Writes each commit once to `OUTPUT/commits`, as soon as a push lists it or `wait` elapses.
    """
    window = JoinWindow(lifetime, wait)
    dataset = awaited_dataset(spark, output)

    def publish(step: StepBatch) -> None:
        dataset.append(
            _with_awaited_push(step.commits, step.pushes, window), step.batch
        )

    streams = _read_topics(spark, commits, pushes, options)
    policy = StepPolicy(lag, options.step_rows)
    join = PushJoin(
        *streams, window, publish, checkpoint, Counters(spark, output), policy
    )
    run_job([join.intake], checkpoint, options, join.advance)


def push_hour_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the `OUTPUT/totals` table, with schema `PUSH_HOUR_TOTALS_SCHEMA`."""
    return KeyedTable(spark, f"{output}/totals", PUSH_HOUR_TOTALS_SCHEMA, PUSH_HOUR_KEY)


def run_push_hour_stats(
    spark: SparkSession,
    commits: str,
    pushes: str,
    output: str,
    checkpoint: str,
    options: RunOptions = RunOptions(),
    lifetime: timedelta = PUSH_TTL,
    lag: timedelta = StepPolicy.lag,
) -> None:
    """Aggregate totals per file extension by push hour rather than commit hour.

    Updates the `OUTPUT/totals` table. Commits with no SHA match in the join window are excluded.
    """
    commit_stream, push_stream = _read_topics(spark, commits, pushes, options)
    window = JoinWindow.live(lifetime)
    table = push_hour_table(spark, output)

    def publish(step: StepBatch) -> None:
        commits_with_repo = get_commits_with_repo(step.commits, *ARRIVAL_ORDER, "files")
        table.add(
            _aggregate_by_push_hour(commits_with_repo, step.pushes, window), step.batch
        )

    changes = commit_stream.select(*ARRIVAL_ORDER, "sha", "url", "files")
    counters = Counters(spark, output)
    policy = StepPolicy(lag, options.step_rows)
    join = PushJoin(changes, push_stream, window, publish, checkpoint, counters, policy)
    run_job([join.intake], checkpoint, options, join.advance)


def _read_topics(
    spark: SparkSession, commits: str, pushes: str, options: RunOptions
) -> tuple[DataFrame, DataFrame]:
    return (
        read_stream(spark, commits, COMMITS_SCHEMA, options.files_per_batch),
        minimize_push(read_stream(spark, pushes, PUSH_EVENTS, options.files_per_batch)),
    )


def _with_awaited_push(
    commits: DataFrame, pushes: DataFrame, window: JoinWindow
) -> DataFrame:
    delay = exact_seconds_between("arrived_at", "listing.arrived_at")
    matches = with_listing_push(
        materialize(minimize_commit(commits)), pushes, window
    ).select(
        "record_id",
        "listing.push_id",
        F.col("listing.created_at").alias("push_date"),
        F.when(delay < 0, 0.0).otherwise(delay).alias("waited_seconds"),
    )
    return with_matches(commits, matches)


def _aggregate_by_push_hour(
    commits: DataFrame, pushes: DataFrame, window: JoinWindow
) -> DataFrame:
    push_hours = (
        with_listing_push(materialize(commits.drop("files")), pushes, window)
        .filter(F.col("listing").isNotNull())
        .select(
            "record_id", period_start("listing.created_at", HOUR).alias("push_hour")
        )
    )
    return (
        explode_by_extension(commits.select("record_id", "files"))
        .dropna(subset="extension")
        .join(push_hours, "record_id")
        .groupBy(*PUSH_HOUR_KEY)
        .agg(F.count("*").alias("commits"), *sums(*TOTAL_COLUMNS))
    )
