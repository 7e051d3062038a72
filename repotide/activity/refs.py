"""Branch lifetimes and release cadence, with the push activity in each interval."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repotide.functions.counts import coalesce_zero
from repotide.functions.events import EVENT_ORDER
from repotide.functions.times import seconds_between
from repotide.operators.deliveries import deduplicate_events, deduplicate_pushes
from repotide.operators.grouping import first_per_key, union_all
from repotide.operators.ordered import highest, with_running_aggregates

BRANCH_PREFIX = "refs/heads/"


def compute_branch_lifetimes(refs: DataFrame, pushes: DataFrame) -> DataFrame:
    """Compute the end state, end time, lifetime and push count for each branch creation."""
    branch_keys = ["repo_id", "ref_name"]
    branch_refs_df = refs.filter(F.col("ref_type") == "branch").dropna(
        subset="ref_name"
    )
    lifecycle_events_df = branch_refs_df.filter(
        F.col("type").isin("CreateEvent", "DeleteEvent")
    )
    unique_events_df = deduplicate_events(
        lifecycle_events_df, *branch_keys, "created_at", "type"
    )
    ref = F.col("payload.ref")
    branch_pushes_df = deduplicate_events(
        pushes.filter(ref.startswith(BRANCH_PREFIX)),
        "repo_id",
        F.substr(ref, F.lit(len(BRANCH_PREFIX) + 1)).alias("ref_name"),
        "created_at",
    )
    lifetimes_df = (
        _build_timeline(
            unique_events_df, "type", branch_pushes_df, branch_keys, pushes_first=False
        )
        .filter(F.col("previous.type") == "CreateEvent")
        .groupBy(F.col("previous.event_id").alias("created_by"))
        .agg(
            F.max("marker").alias("end"),
            F.count_distinct(F.when(F.col("marker").isNull(), F.col("event_id"))).alias(
                "pushes"
            ),
        )
    )
    end_state = (
        F.when(F.col("end").isNull(), "open")
        .when(F.col("end.type") == "DeleteEvent", "deleted")
        .otherwise("recreated")
    )
    return (
        unique_events_df.filter(F.col("type") == "CreateEvent")
        .join(lifetimes_df, F.col("event_id") == F.col("created_by"), "left")
        .select(
            "event_id",
            *branch_keys,
            "created_at",
            end_state.alias("ending"),
            F.col("end.created_at").alias("ended_at"),
            seconds_between("created_at", "end.created_at").alias("lifetime_seconds"),
            coalesce_zero("pushes").alias("pushes"),
        )
    )


def release_cadence(refs: DataFrame, pushes: DataFrame) -> DataFrame:
    """Compute the elapsed time and push activity between each repository's full releases."""
    release_events_df = refs.filter(F.col("type") == "ReleaseEvent").dropna(
        subset="ref_name"
    )
    releases_df = first_per_key(
        release_events_df.select("repo_id", "ref_name", *EVENT_ORDER, "prerelease"),
        ["repo_id", "ref_name"],
        EVENT_ORDER,
    ).filter(~F.col("prerelease").eqNullSafe(True))
    unique_pushes_df = deduplicate_pushes(
        pushes, "repo_id", "created_at", "actor_id", "payload.size"
    )
    return (
        _build_timeline(
            releases_df, "ref_name", unique_pushes_df, ["repo_id"], pushes_first=True
        )
        .groupBy("repo_id", "previous")
        .agg(
            F.max("marker").alias("release"),
            F.count_if(F.col("marker").isNull()).alias("pushes"),
            coalesce_zero(F.sum("size")).alias("pushed_commits"),
            F.count_distinct("actor_id").alias("pushers"),
        )
        .filter(F.col("release").isNotNull())
        .select(
            "repo_id",
            F.col("release.ref_name").alias("tag"),
            F.col("release.created_at").alias("released_at"),
            F.col("previous.ref_name").alias("previous_tag"),
            seconds_between("previous.created_at", "release.created_at").alias(
                "gap_seconds"
            ),
            "pushes",
            "pushed_commits",
            "pushers",
        )
    )


def _build_timeline(
    ref_events: DataFrame,
    detail_col: str,
    pushes: DataFrame,
    keys: Sequence[str],
    pushes_first: bool,
) -> DataFrame:
    """Union ref events and pushes, adding the `previous` ref event with the same key to each row.

    Ref events carry their ordering columns and `detail_col` in a `marker` struct. Rows that share
    a `previous` value form one interval: the pushes after that event and the next ref event.
    `pushes_first` controls whether pushes sort before ref events when timestamps tie.
    """
    markers_df = ref_events.select(
        *keys, *EVENT_ORDER, F.struct(*EVENT_ORDER, detail_col).alias("marker")
    )
    tiebreaker = (
        F.col("marker").isNotNull() if pushes_first else F.col("marker").isNull()
    )
    return with_running_aggregates(
        union_all([markers_df, pushes]),
        keys,
        ["created_at", tiebreaker, "event_id"],
        {"previous": highest("marker")},
        include_current=False,
    )
