"""Contributor interactions, retention and membership periods per repository."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repotide.feed.routing import MEMBER_ROUTE, filter_by_routes
from repotide.functions.counts import coalesce_zero
from repotide.functions.events import ARRIVAL_ORDER, is_human_actor
from repotide.functions.json_values import with_json
from repotide.functions.times import utc_day, week_start
from repotide.operators.deliveries import deduplicate_pushes
from repotide.operators.grouping import first_per_key, union_all
from repotide.operators.ordered import with_running_aggregates, total, with_previous

_MEMBER_FIELDS = """
    id string, created_at timestamp, repo struct<id: bigint>,
    payload struct<action: string, member: struct<id: bigint>>
"""


def get_human_interactions(topics: Iterable[DataFrame]) -> DataFrame:
    """Return `actor_id`, `repo_id` and `created_at` for events in `topics` with a human actor."""
    return union_all(
        topic_df.filter(is_human_actor()).select("actor_id", "repo_id", "created_at")
        for topic_df in topics
    )


def compute_weekly_retention(pushes: DataFrame) -> DataFrame:
    """Compute weekly contributor retention per repository, with cohorts by week of first push."""
    unique_pushes_df = deduplicate_pushes(
        pushes, "repo_id", "actor_id", "actor_login", "created_at"
    )
    active_weeks_df = (
        unique_pushes_df.filter(is_human_actor())
        .select("repo_id", "actor_id", week_start(utc_day("created_at")).alias("week"))
        .distinct()
    )

    def get_week_offset(week: Column | str) -> Column:
        return (F.datediff(week, "cohort_week") / 7).cast("int")

    # Each window partition and each map holds at most one entry per calendar week.
    contributor_window = Window.partitionBy("repo_id", "actor_id")
    cohorts_df = (
        active_weeks_df.withColumn(
            "cohort_week", F.min("week").over(contributor_window)
        )
        .groupBy("repo_id", "cohort_week", get_week_offset("week").alias("week_offset"))
        .count()
        .groupBy("repo_id", "cohort_week")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("week_offset", "count"))).alias(
                "counts"
            )
        )
        .withColumn(
            "last_offset", get_week_offset(active_weeks_df.agg(F.max("week")).scalar())
        )
    )
    cohort_size = F.col("counts")[0]
    active_count = coalesce_zero(F.col("counts")[F.col("week_offset")])
    return cohorts_df.withColumn(
        "week_offset", F.explode(F.sequence(F.lit(0), "last_offset"))
    ).select(
        "repo_id",
        "cohort_week",
        "week_offset",
        cohort_size.alias("cohort_size"),
        active_count.alias("active"),
        (active_count / cohort_size).alias("retention"),
    )


def build_membership_periods(feed: DataFrame) -> DataFrame:
    """Build each member's write-access periods from the member events in the raw feed.

    Adding an existing member or removing a non-member is a no-op, so only events whose action
    differs from the previous event's are kept.
    """
    events_df = (
        with_json(filter_by_routes(feed, [MEMBER_ROUTE]), _MEMBER_FIELDS)
        .select(
            *ARRIVAL_ORDER,
            "json.id",
            F.col("json.repo.id").alias("repo_id"),
            F.col("json.payload.member.id").alias("member_id"),
            "json.payload.action",
            "json.created_at",
        )
        .filter(F.col("action").isin("added", "removed"))
        .dropna()
    )
    member_keys = ["repo_id", "member_id"]
    order_cols = ["created_at", *ARRIVAL_ORDER]
    changes_df = (
        with_previous(
            first_per_key(events_df, ["id"], ARRIVAL_ORDER),
            member_keys,
            order_cols,
            ["action"],
        )
        .filter(F.col("action") != F.coalesce("previous.action", F.lit("removed")))
        .select(*member_keys, *order_cols, (F.col("action") == "added").alias("opens"))
    )
    is_period_start = F.col("opens")
    return (
        with_running_aggregates(
            changes_df,
            member_keys,
            order_cols,
            {"period_no": total(is_period_start.cast("int"))},
        )
        .groupBy(*member_keys, F.col("period_no").cast("int").alias("period_no"))
        .agg(
            F.min("created_at").alias("valid_from"),
            F.max(F.when(~is_period_start, F.col("created_at"))).alias("valid_to"),
        )
    )
