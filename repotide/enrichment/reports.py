"""Reports on the match quality of live enrichment and its sensitivity to configuration."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repotide.enrichment.matching import (
    JoinWindow,
    filter_large_pushes,
    explode_push_shas,
    push_by_arrival,
    search_large_pushes,
)
from repotide.functions.events import ARRIVAL_ORDER
from repotide.functions.times import (
    HOUR,
    period_start,
    seconds_between,
    shift_timestamp,
)
from repotide.operators.deliveries import COMMIT_KEY
from repotide.operators.lookup import lookup_join
from repotide.operators.ordered import (
    as_of_join,
    highest,
    lowest,
    with_running_aggregates,
    total,
)
from repotide.plans.lineage import materialize

TTL_SWEEP_MINUTES = (5, 15, 60, 360, 1440)


def compute_hourly_counters(matches: DataFrame) -> DataFrame:
    """Count commits with and without a push per arrival hour, with running totals."""
    hourly = matches.groupBy(
        period_start("arrived_at", HOUR).alias("arrival_hour")
    ).agg(
        F.count("*").alias("processed"),
        F.count("push").alias("with_push"),
        F.count_if(F.col("push").isNull()).alias("without_push"),
    )
    running_totals = {
        f"total_{name}": total(name)
        for name in ("processed", "with_push", "without_push")
    }
    return with_running_aggregates(hourly, [], ["arrival_hour"], running_totals)


def sweep_push_ttls(
    commits: DataFrame,
    pushes: DataFrame,
    ttl_minutes: Sequence[int] = TTL_SWEEP_MINUTES,
) -> DataFrame:
    """Count the minimal commits each rule would match for each push TTL in `ttl_minutes`.

    A rule matches under a TTL if and only if its latest candidate push has not expired, so one
    lookup per rule covers all TTLs.
    """
    latest = {"listing": highest(push_by_arrival())}
    with_listing = as_of_join(
        commits,
        explode_push_shas(pushes),
        COMMIT_KEY,
        "arrived_at",
        "<=",
        "arrived_at",
        latest,
    )
    max_window = JoinWindow.live(timedelta(minutes=max(ttl_minutes)))
    is_always_matched = F.col("on_site") | (
        F.col("listing.arrived_at") > _ttl_cutoff(min(ttl_minutes))
    )
    open_since = F.when(is_always_matched, None).otherwise(F.col("committed_at"))
    with_listing = with_listing.withColumn("open_since", open_since)
    with_candidates = search_large_pushes(
        with_listing, pushes, max_window, last_arrived=True
    )

    def count_outcomes(ttl: int) -> Column:
        cutoff = _ttl_cutoff(ttl)
        outcome = (
            F.when(F.col("repo_name").isNull(), "no_repo")
            .when(F.col("listing.arrived_at") > cutoff, "by_sha")
            .when(F.col("on_site"), "by_site")
            .when(F.col("large.arrived_at") > cutoff, "by_large")
            .otherwise("unmatched")
        )
        outcome_names = ("no_repo", "by_sha", "by_site", "by_large", "unmatched")
        counts = [F.count_if(outcome == name).alias(name) for name in outcome_names]
        return F.struct(F.lit(ttl).alias("ttl_minutes"), *counts)

    sweep = F.array(*[count_outcomes(ttl) for ttl in ttl_minutes])
    return with_candidates.agg(sweep.alias("sweep")).select(F.inline("sweep"))


def _ttl_cutoff(minutes: int) -> Column:
    return shift_timestamp("arrived_at", -timedelta(minutes=minutes))


def compare_large_push_candidates(commits: DataFrame, pushes: DataFrame) -> DataFrame:
    """Find the first-arrived and the closest large push for minimal commits with no SHA match."""
    listed_keys = explode_push_shas(pushes).select(*COMMIT_KEY).distinct()
    unmatched = materialize(
        lookup_join(commits.dropna(subset="repo_name"), listed_keys, COMMIT_KEY, "anti")
    )
    aggregates = {
        "first": lowest(push_by_arrival()),
        "closest": lowest(F.struct("created_at", *ARRIVAL_ORDER, "push_id")),
    }
    return as_of_join(
        unmatched,
        filter_large_pushes(pushes),
        ["repo_name"],
        "created_at",
        ">",
        "committed_at",
        aggregates,
    ).select(
        "record_id",
        "sha",
        "repo_name",
        F.col("first.push_id").alias("first_push_id"),
        F.col("closest.push_id").alias("closest_push_id"),
        seconds_between("committed_at", "closest.created_at").alias(
            "closest_gap_seconds"
        ),
    )


def compute_heuristic_accuracy(matches: DataFrame, ancestry: DataFrame) -> DataFrame:
    """Validate time-based large-push matches against commit ancestry, per repository.

    `ancestry` has the `push_id` of every large push whose history contains a commit. A match is
    `confirmed` if its push is among those, `contradicted` if only others are, else `unsupported`.
    """
    heuristic_matches = matches.filter(F.col("match_kind") == "large").select(
        *COMMIT_KEY, "push.push_id"
    )
    for flag_name, join_keys in (
        ("in_own", [*COMMIT_KEY, "push_id"]),
        ("in_any", COMMIT_KEY),
    ):
        ancestry_flags = (
            ancestry.select(*join_keys).distinct().withColumn(flag_name, F.lit(True))
        )
        heuristic_matches = lookup_join(heuristic_matches, ancestry_flags, join_keys)
    return heuristic_matches.groupBy("repo_name").agg(
        F.count("*").alias("guessed"),
        F.count("in_own").alias("confirmed"),
        (F.count("in_any") - F.count("in_own")).alias("contradicted"),
        (F.count("*") - F.count("in_any")).alias("unsupported"),
    )
