"""Detect repository renames and missing pushes from the sequence of push events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repotide.functions.events import EVENT_ORDER, push_repo_key
from repotide.functions.times import seconds_between
from repotide.operators.deliveries import deduplicate_pushes
from repotide.operators.ordered import with_running_aggregates, total, with_previous

# The `before` SHA of a push that creates a new branch.
NEW_BRANCH_SHA = "0" * 40


def build_name_history(pushes: DataFrame) -> DataFrame:
    """Return one SCD Type 2 row per run of a repository's consecutive pushes with the same name."""
    deduped = deduplicate_pushes(
        pushes, "repo_id", "created_at", push_repo_key().alias("repo_name")
    )
    named_pushes = deduped.dropna(subset="repo_name")
    lagged = with_previous(named_pushes, ["repo_id"], EVENT_ORDER, ["repo_name"])
    starts_run = ~F.col("repo_name").eqNullSafe(F.col("previous.repo_name"))
    flagged = lagged.withColumn("starts_run", starts_run.cast("int")).drop("previous")
    with_run_ids = with_running_aggregates(
        flagged, ["repo_id"], EVENT_ORDER, {"run": total("starts_run")}
    )

    # Also assign each run's first push to the previous version, to supply its `valid_to`.
    run, version = F.col("run"), F.col("version")
    versions = F.explode(F.sequence(run - F.col("starts_run"), run).cast("array<int>"))
    is_member = run == version
    return (
        with_run_ids.withColumn("version", versions)
        .filter(version > 0)
        .groupBy("repo_id", "version")
        .agg(
            F.min(F.when(is_member, F.col("repo_name"))).alias("repo_name"),
            F.min("created_at").alias("valid_from"),
            F.min(F.when(~is_member, F.col("created_at"))).alias("valid_to"),
            F.count_if(is_member).alias("pushes"),
        )
    )


def find_chain_breaks(pushes: DataFrame) -> DataFrame:
    """Find pushes whose `before` SHA differs from the `head` of the previous push to the branch."""
    branch_pushes = deduplicate_pushes(
        pushes, "repo_id", "created_at", "payload.ref", "payload.before", "payload.head"
    ).dropna(subset="ref")
    before = F.col("before")
    return (
        with_previous(branch_pushes, ["repo_id", "ref"], EVENT_ORDER, ["head"])
        .filter((before != F.col("previous.head")) & (before != NEW_BRANCH_SHA))
        .select(
            "event_id",
            "repo_id",
            "ref",
            F.col("previous.event_id").alias("previous_event_id"),
            F.col("previous.head").alias("expected_before"),
            before.alias("actual_before"),
            seconds_between("previous.created_at", "created_at").alias("gap_seconds"),
        )
    )
