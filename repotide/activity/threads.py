"""What issues and pull requests have in common: events that follow their opening."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repotide.functions.times import seconds_between
from repotide.operators.deliveries import get_opened_events, deduplicate_events
from repotide.operators.lookup import lookup_join


def get_opened_threads(events: DataFrame, thread_key: str) -> DataFrame:
    """Return `thread_key`, `opened_at`, `repo_id` and `opener` for threads with an `opened` event."""
    return get_opened_events(
        events, thread_key, "repo_id", F.col("actor_id").alias("opener")
    )


def get_events_since_opening(
    events: DataFrame, threads: DataFrame, thread_key: str
) -> DataFrame:
    """Return the `events` at or after their thread's `opened_at`, with the elapsed `seconds`."""
    return (
        lookup_join(
            events,
            threads.select(thread_key, "opened_at", "opener"),
            [thread_key],
            "inner",
        )
        .filter(F.col("created_at") >= F.col("opened_at"))
        .withColumn("seconds", seconds_between("opened_at", "created_at"))
    )


def get_replies(
    comments: DataFrame, event_type: str, threads: DataFrame, thread_key: str
) -> DataFrame:
    """Return deduplicated comments of `event_type` by non-null actors other than the thread author.

    `get_events_since_opening` drops comments that predate the thread and adds elapsed `seconds`.
    """
    filtered_df = comments.filter(
        (F.col("type") == event_type) & F.col("actor_id").isNotNull()
    )
    unique_comments_df = deduplicate_events(
        filtered_df, F.col("thread_id").alias(thread_key), "created_at", "actor_id"
    )
    is_author = F.col("actor_id").eqNullSafe(F.col("opener"))
    return get_events_since_opening(unique_comments_df, threads, thread_key).filter(
        ~is_author
    )
