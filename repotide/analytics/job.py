"""Analytics job that mirrors commits and pushes, then runs enrichment and hourly statistics."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repotide.enrichment.enriched import enriched_dataset
from repotide.enrichment.live import stream_enrich
from repotide.enrichment.matching import PUSH_TTL, minimize_push
from repotide.enrichment.push_join import StepPolicy
from repotide.feed.mirror import build_mirror_step
from repotide.feed.routing import (
    COMMIT_ROUTE,
    PUSH_ROUTE,
    read_event_feed,
    filter_by_routes,
)
from repotide.feed.topics import Topics
from repotide.functions.commits import SiteCommitter
from repotide.functions.counts import array_sum
from repotide.indexing.documents import document_index
from repotide.sinks.counters import Counters
from repotide.sources.schemas import COMMITS_SCHEMA
from repotide.stats.changelog import SNAPSHOT_INTERVAL
from repotide.stats.hourly import get_hourly_table
from repotide.stats.live import get_latest_documents, stream_hourly_stats
from repotide.stats.totals import select_commit_hours
from repotide.streaming.runner import RunMode, RunOptions, run_job


def run_analytics(
    spark: SparkSession,
    feed: str,
    output: str,
    checkpoint: str,
    options: RunOptions = RunOptions(),
    lifetime: timedelta = PUSH_TTL,
    site: SiteCommitter = SiteCommitter(),
    emit_every: timedelta = SNAPSHOT_INTERVAL,
) -> None:
    """Publish enriched commits and index hourly statistics from the raw feed.

    Mirrors the commit and push topics into `OUTPUT/topics`, and from those writes `OUTPUT/enriched`
    and `OUTPUT/index`. `OUTPUT/counters` counts the commits processed with and without a push.
    """
    topics = Topics(spark, output, [COMMIT_ROUTE, PUSH_ROUTE])
    counters = Counters(spark, output)

    records = filter_by_routes(
        read_event_feed(spark, feed, options.files_per_batch), topics.routes
    )
    commits = topics.dataset(COMMIT_ROUTE.topic).stream(
        COMMITS_SCHEMA, options.files_per_batch
    )
    pushes = minimize_push(
        topics.dataset(PUSH_ROUTE.topic).stream(None, options.files_per_batch)
    )
    hourly_table = get_hourly_table(spark, output)
    index = document_index(spark, output)
    stats_step = stream_hourly_stats(commits, hourly_table, emit_every, index, counters)
    # Both topics share one feed, so one can lag only while their queries run concurrently.
    lag = 3 * options.interval if options.mode == RunMode.CONTINUOUS else timedelta(0)
    step_policy = StepPolicy(lag, options.step_rows)
    push_join = stream_enrich(
        commits,
        pushes,
        output,
        checkpoint,
        lifetime,
        site,
        step_policy,
        quarantine=False,
    )
    stages = [
        [build_mirror_step(records, topics, counters)],
        [*push_join.intake, stats_step],
    ]
    run_job(stages, checkpoint, options, push_join.advance)


def build_hourly_summary(spark: SparkSession, output: str) -> DataFrame:
    """Join the indexed hourly totals with counts of enriched commits with and without a push."""
    totals = get_latest_documents(document_index(spark, output)).select(
        "hour_start",
        "total_commits",
        array_sum("files_edited.additions").alias("additions"),
        array_sum("files_edited.deletions").alias("deletions"),
    )
    match_counts = (
        select_commit_hours(enriched_dataset(spark, output).read(), "push")
        .groupBy("hour_start")
        .agg(
            F.count("push").alias("with_push"),
            F.count_if(F.col("push").isNull()).alias("without_push"),
        )
    )
    return totals.join(match_counts, "hour_start", "left").fillna(
        0, ["with_push", "without_push"]
    )
