"""How pull requests fare, and how forks lead to them."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repotide.activity.threads import (
    get_opened_threads,
    get_replies,
    get_events_since_opening,
)
from repotide.functions.events import EVENT_ORDER, is_merge
from repotide.functions.times import shift_timestamp
from repotide.operators.grouping import last_per_key
from repotide.operators.lookup import lookup_join
from repotide.operators.percentiles import exact_percentiles
from repotide.sinks.dataset import Dataset
from repotide.sinks.keyed_table import KeyedTable, partition_by_id_range
from repotide.sources.schemas import PULL_REQUEST_EVENTS
from repotide.sources.tables import read_stream
from repotide.streaming.deduplication import deduplicate_rows
from repotide.streaming.runner import RunOptions, publish_stream, run_job, upsert_stream

PULL_REQUEST_KEY = "pull_request_id"

PULL_REQUEST_STATE_SCHEMA = """
    pull_request_id bigint, repo_id bigint, state string, title string, additions int,
    deletions int, opened_at timestamp, updated_at timestamp, last_event_id bigint,
    event_count bigint
"""


def compute_review_times(pulls: DataFrame, comments: DataFrame) -> DataFrame:
    """Compute exact percentiles of seconds to first review and to merge, per repository."""
    opened_df = get_opened_threads(pulls, PULL_REQUEST_KEY)
    merge_events_df = (
        pulls.filter(is_merge()).select(PULL_REQUEST_KEY, "created_at").distinct()
    )
    merges_df = get_events_since_opening(merge_events_df, opened_df, PULL_REQUEST_KEY)
    reviews_df = get_replies(
        comments, "PullRequestReviewCommentEvent", opened_df, PULL_REQUEST_KEY
    )
    durations_df = (
        opened_df.join(
            merges_df.groupBy(PULL_REQUEST_KEY).agg(F.min("seconds").alias("merge")),
            PULL_REQUEST_KEY,
            "left",
        )
        .join(
            reviews_df.groupBy(PULL_REQUEST_KEY).agg(F.min("seconds").alias("review")),
            PULL_REQUEST_KEY,
            "left",
        )
        .unpivot("repo_id", ["merge", "review"], "milestone", "seconds")
    )

    def pivot_metric(milestone: str, column: str) -> Column:
        return F.max(F.when(F.col("milestone") == milestone, F.col(column)))

    percentiles = {"p50": 50, "p90": 90}
    count_aggs = {"pulls": F.count("*"), "timed": F.count("seconds")}
    return (
        exact_percentiles(
            durations_df, ["repo_id", "milestone"], "seconds", percentiles, **count_aggs
        )
        .groupBy("repo_id")
        .agg(
            F.max("pulls").alias("opened"),
            pivot_metric("merge", "timed").alias("merged"),
            pivot_metric("review", "timed").alias("reviewed"),
            pivot_metric("merge", "p50").alias("merge_p50"),
            pivot_metric("merge", "p90").alias("merge_p90"),
            pivot_metric("review", "p50").alias("review_p50"),
        )
    )


def compute_fork_funnel(
    forks: DataFrame,
    pulls: DataFrame,
    conversion_window: timedelta = timedelta(days=14),
) -> DataFrame:
    """Count the actors at each funnel stage per repository.

    The stages are forking, opening a pull request within `conversion_window`, and having it merged.
    """
    forker_keys = ["repo_id", "actor_id"]
    forkers_df = (
        forks.dropna(subset="actor_id")
        .groupBy(*forker_keys)
        .agg(F.min("created_at").alias("forked_at"))
    )
    opened_df = pulls.filter(F.col("action") == "opened").select(
        *forker_keys, PULL_REQUEST_KEY, "created_at"
    )
    eligible_pulls_df = lookup_join(
        opened_df.distinct(), forkers_df, forker_keys, "inner"
    ).filter(
        F.col("created_at").between(
            F.col("forked_at"), shift_timestamp("forked_at", conversion_window)
        )
    )
    merged_df = pulls.filter(is_merge()).select(PULL_REQUEST_KEY, "merged").distinct()
    authors_df = (
        lookup_join(eligible_pulls_df, merged_df, [PULL_REQUEST_KEY])
        .groupBy(*forker_keys)
        .agg(F.count("merged").alias("merges"))
    )
    return (
        forkers_df.join(authors_df, forker_keys, "left")
        .groupBy("repo_id")
        .agg(
            F.count("*").alias("forkers"),
            F.count("merges").alias("proposers"),
            F.count_if(F.col("merges") > 0).alias("accepted"),
        )
    )


def get_current_states(events: DataFrame) -> DataFrame:
    """Return each pull request's latest state, with the columns of `PULL_REQUEST_STATE_SCHEMA`.

    `events` can be batch or streaming and in any order, but must already be deduplicated.
    """
    action = F.col("action")
    latest_df = last_per_key(
        events,
        [PULL_REQUEST_KEY],
        EVENT_ORDER,
        F.min(F.when(action == "opened", F.col("created_at"))).alias("opened_at"),
        F.count("*").alias("event_count"),
    )
    state = (
        F.when(is_merge(), "merged")
        .when(action == "closed", "closed")
        .otherwise("open")
    )
    renamed_df = latest_df.withColumnsRenamed(
        {"created_at": "updated_at", "event_id": "last_event_id"}
    )
    return renamed_df.withColumn("state", state).drop("action", "merged")


def state_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the `OUTPUT/pull_requests` table, which uses `PULL_REQUEST_STATE_SCHEMA`."""
    return KeyedTable(
        spark,
        f"{output}/pull_requests",
        PULL_REQUEST_STATE_SCHEMA,
        [PULL_REQUEST_KEY],
        partition_by_id_range(PULL_REQUEST_KEY),
    )


def run_pull_request_state(
    spark: SparkSession,
    pulls: str,
    output: str,
    checkpoint: str,
    options: RunOptions = RunOptions(),
) -> None:
    """Maintain the current state of every pull request from events that may arrive out of order.

    Writes deduplicated events to `OUTPUT/events` and upserts states into `OUTPUT/pull_requests`.
    """
    stream = read_stream(
        spark, pulls, PULL_REQUEST_EVENTS, options.files_per_batch
    ).select(
        PULL_REQUEST_KEY,
        *EVENT_ORDER,
        "repo_id",
        "action",
        "merged",
        "title",
        "additions",
        "deletions",
    )
    event_log = Dataset(spark, f"{output}/events", stream.schema)
    stages = [
        [publish_stream("events", deduplicate_rows(stream), event_log)],
        [
            upsert_stream(
                "states",
                get_current_states(event_log.stream()),
                state_table(spark, output),
            )
        ],
    ]
    run_job(stages, checkpoint, options)
