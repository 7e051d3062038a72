"""Streaming sessionization of push events by actor.

Spark's session window requires a watermark, which would drop late pushes, and it processes all of
a high-volume actor's pushes in one task. Instead, each micro-batch is merged with stored sessions
within the inactivity gap of its time range, so a late push can extend a session or merge two.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repotide.functions.counts import coalesce_zero, sums
from repotide.functions.events import ARRIVAL_ORDER
from repotide.functions.times import WEEK, period_number, shift_timestamp
from repotide.operators.lookup import lookup_join
from repotide.plans.lineage import materialize
from repotide.sinks.keyed_table import KeyedTable
from repotide.sources.schemas import PUSH_EVENTS
from repotide.sources.tables import read_stream
from repotide.streaming.first_deliveries import FirstDeliveryDeduplicator
from repotide.streaming.runner import RunOptions, run_job

SESSION_GAP = timedelta(minutes=30)

# Store one partial session per repository so the distinct repository count stays mergeable.
PARTIAL_SESSIONS_SCHEMA = """
    actor_id bigint, session_start timestamp, session_end timestamp, repo_id bigint,
    pushes bigint, pushed_commits bigint
"""

_SESSION_KEY = ["actor_id", "session_start", "session_end"]


def merge_sessions(
    partial_sessions: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Merge each actor's partial sessions (`PARTIAL_SESSIONS_SCHEMA`) that are at most `gap` apart.

    Partial sessions that start in the same time bucket of length `gap` always merge, so only the
    buckets need sorting. The number of buckets per actor is bounded by the time range covered.
    """
    bucketed_df = partial_sessions.withColumn(
        "slot", period_number("session_start", gap)
    )
    bucket_bounds_df = bucketed_df.groupBy("actor_id", "slot").agg(
        F.min("session_start").alias("first"), F.max("session_end").alias("last")
    )
    actor_window = Window.partitionBy("actor_id").orderBy("slot")
    previous_max_end = F.max("last").over(
        actor_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_within_gap = F.col("first") <= shift_timestamp(previous_max_end, gap)
    session_window = Window.partitionBy("actor_id", "session_start")
    session_bounds_df = (
        bucket_bounds_df.withColumn(
            "opens_at", F.when(is_within_gap, None).otherwise(F.col("first"))
        )
        .withColumn("session_start", F.max("opens_at").over(actor_window))
        .withColumn("session_end", F.max("last").over(session_window))
        .select(*_SESSION_KEY, "slot")
    )
    return (
        lookup_join(
            bucketed_df.drop("session_start", "session_end"),
            session_bounds_df,
            ["actor_id", "slot"],
        )
        .groupBy(*_SESSION_KEY, "repo_id")
        .agg(*sums("pushes", "pushed_commits"))
    )


def session_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the `OUTPUT/sessions` table (`PARTIAL_SESSIONS_SCHEMA`), partitioned by end week."""
    keys = ["actor_id", "session_end", "repo_id"]
    partition_expr = period_number("session_end", WEEK)
    return KeyedTable(
        spark, f"{output}/sessions", PARTIAL_SESSIONS_SCHEMA, keys, partition_expr
    )


def aggregate_sessions(partial_sessions: DataFrame) -> DataFrame:
    """Aggregate to one row per session, with the distinct repository count in `repos`."""
    return partial_sessions.groupBy(*_SESSION_KEY).agg(
        *sums("pushes", "pushed_commits"), F.count("*").alias("repos")
    )


def run_push_sessions(
    spark: SparkSession,
    pushes: str,
    output: str,
    checkpoint: str,
    options: RunOptions = RunOptions(),
    gap: timedelta = SESSION_GAP,
) -> None:
    """Sessionize the push event stream by actor, ending each session after an inactivity gap.

    Maintains the `OUTPUT/sessions` table. Use `aggregate_sessions` to get one row per session.
    """
    stream = read_stream(spark, pushes, PUSH_EVENTS, options.files_per_batch).select(
        "event_id", *ARRIVAL_ORDER, "actor_id", "repo_id", "created_at", "payload.size"
    )
    target_table = session_table(spark, output)

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        new_sessions_df = materialize(_to_partial_sessions(batch_df))
        merge_bounds_df = new_sessions_df.groupBy("actor_id").agg(
            shift_timestamp(F.min("session_start"), -gap).alias("earliest"),
            shift_timestamp(F.max("session_end"), gap).alias("latest"),
        )
        first_week = merge_bounds_df.agg(
            F.min(period_number("earliest", WEEK))
        ).first()[0]
        if first_week is None:
            return
        overlapping_df = (
            lookup_join(
                target_table.read(lambda week: week >= first_week),
                merge_bounds_df,
                ["actor_id"],
                "inner",
            )
            .filter(F.col("session_end") >= F.col("earliest"))
            .filter(F.col("session_start") <= F.col("latest"))
            .select(*new_sessions_df.columns)
        )
        target_table.upsert(
            merge_sessions(new_sessions_df.unionByName(overlapping_df), gap),
            batch_id,
            delete=overlapping_df,
        )

    deduplicator = FirstDeliveryDeduplicator(
        stream, ["event_id"], write_batch, checkpoint
    )
    run_job([[deduplicator.intake]], checkpoint, options, deduplicator.advance)


def _to_partial_sessions(pushes: DataFrame) -> DataFrame:
    """Convert each push with a non-null `actor_id` into a single-push partial session."""
    return pushes.dropna(subset="actor_id").select(
        "actor_id",
        F.col("created_at").alias("session_start"),
        F.col("created_at").alias("session_end"),
        "repo_id",
        F.lit(1).cast("long").alias("pushes"),
        coalesce_zero("size").alias("pushed_commits"),
    )
