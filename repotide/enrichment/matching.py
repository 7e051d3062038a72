"""Rules for matching commits to pushes.

In order of precedence, a commit matches the first-arrived push that lists its SHA (`sha`); a
placeholder if it was made on the hosting site (`site`); or the first-arrived push that was too
large to list all of its commits and was created after it (`large`). Otherwise its match kind is
`none`, or `no_repo` if its URL has no repository. No step needs a per-repository cross join.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repotide.functions.commits import (
    COMMITTER_DATE,
    SiteCommitter,
    pushed_from_site,
    repo_key,
)
from repotide.functions.events import ARRIVAL_ORDER, MAX_LISTED_COMMITS, push_repo_key
from repotide.functions.times import HOUR, period_number, shift_timestamp
from repotide.operators.deliveries import COMMIT_KEY
from repotide.operators.grouping import union_all
from repotide.operators.lookup import lookup_join
from repotide.operators.ordered import as_of_join, lowest
from repotide.operators.range_search import find_best_in_range
from repotide.plans.lineage import materialize
from repotide.sources.schemas import DELIVERY_SCHEMA

PUSH_TTL = HOUR

# Sentinel push ID for commits made on the site, which have no push event.
SITE_PUSH_ID = -1

MINIMAL_PUSHES_SCHEMA = f"""
    {DELIVERY_SCHEMA}, repo_name string, push_id bigint, commit_size int, created_at timestamp,
    shas array<string>
"""


@dataclass(frozen=True)
class JoinWindow:
    """Arrival-time bounds on the pushes a commit can match, relative to the commit's arrival.

    The range is `(arrived_at - before, arrived_at + after]`. `None` means unbounded.
    """

    before: timedelta | None = None
    after: timedelta | None = None

    def __post_init__(self) -> None:
        if self.before is not None and self.after is None:
            raise ValueError(
                "pushes can only expire if a commit stops waiting for them"
            )
        if self.before is not None and self.before <= timedelta(0):
            raise ValueError("pushes must be remembered for a positive time")

    @classmethod
    def live(cls, lifetime: timedelta | None = PUSH_TTL) -> JoinWindow:
        """Return a streaming window with a push TTL of `lifetime` and no wait for late pushes."""
        return cls(lifetime, timedelta(0))

    def if_in_time(self, push: Column) -> Column:
        """Return `push`, or null if it arrived after the window's upper bound."""
        if self.after is None:
            return push
        return F.when(
            push["arrived_at"] <= shift_timestamp("arrived_at", self.after), push
        )


def minimize_push(pushes: DataFrame) -> DataFrame:
    """Project pushes to `MINIMAL_PUSHES_SCHEMA`, dropping unmatchable ones with no repository."""
    return pushes.filter(push_repo_key().isNotNull()).select(minimal_push_columns())


def minimal_push_columns() -> list[Column | str]:
    """Return the columns that project a push event to `MINIMAL_PUSHES_SCHEMA`."""
    return [
        "record_id",
        "arrived_at",
        push_repo_key().alias("repo_name"),
        "payload.push_id",
        F.col("payload.size").alias("commit_size"),
        "created_at",
        F.col("payload.commits.sha").alias("shas"),
    ]


def minimize_commit(
    commits: DataFrame, site: SiteCommitter = SiteCommitter()
) -> DataFrame:
    """Select only the columns needed for matching, to avoid shuffling files and messages."""
    return commits.select(
        "record_id",
        "arrived_at",
        "sha",
        repo_key().alias("repo_name"),
        F.col(COMMITTER_DATE).alias("committed_at"),
        pushed_from_site(site).alias("on_site"),
    )


def filter_large_pushes(pushes: DataFrame) -> DataFrame:
    """Return the minimal pushes whose commit list is truncated."""
    return pushes.filter(F.col("commit_size") > MAX_LISTED_COMMITS)


def explode_push_shas(pushes: DataFrame) -> DataFrame:
    """Explode `shas` into one row per push and distinct non-null `sha`."""
    sha = F.explode(F.array_distinct("shas"))
    return pushes.withColumn("sha", sha).drop("shas").filter(F.col("sha").isNotNull())


def push_by_arrival() -> Column:
    """Return a minimal push as a struct that sorts in arrival order."""
    return F.struct(*ARRIVAL_ORDER, "push_id", "created_at")


def with_listing_push(
    commits: DataFrame, pushes: DataFrame, window: JoinWindow
) -> DataFrame:
    """Add `listing`: the first-arrived push within `window` that lists the commit's SHA."""
    if window.before is None:
        earliest = (
            explode_push_shas(pushes)
            .groupBy(*COMMIT_KEY)
            .agg(F.min(push_by_arrival()).alias("listing"))
        )
        matched = lookup_join(commits, earliest, COMMIT_KEY)
    else:
        cutoff = shift_timestamp("arrived_at", -window.before)
        earliest = {"listing": lowest(push_by_arrival())}
        matched = as_of_join(
            commits,
            explode_push_shas(pushes),
            COMMIT_KEY,
            "arrived_at",
            ">",
            cutoff,
            earliest,
        )
    # If the earliest unexpired push is past the upper bound, so are all the others.
    return matched.withColumn("listing", window.if_in_time(F.col("listing")))


def with_large_push(
    commits: DataFrame, pushes: DataFrame, window: JoinWindow
) -> DataFrame:
    """Add `large`: the first-arrived large push within `window` created after `open_since`.

    `open_since` is the commit date, or null if the commit does not need the large-push fallback.
    """
    if window.before is not None:
        return search_large_pushes(commits, pushes, window)
    commits = materialize(commits)
    needs_fallback = F.col("open_since").isNotNull()
    large_pushes = filter_large_pushes(pushes)
    aggregates = {"large": lowest(push_by_arrival())}
    matched = as_of_join(
        commits.filter(needs_fallback),
        large_pushes,
        ["repo_name"],
        "created_at",
        ">",
        "open_since",
        aggregates,
    ).withColumn("large", window.if_in_time(F.col("large")))
    return union_all([matched, commits.filter(~needs_fallback)])


def search_large_pushes(
    commits: DataFrame,
    pushes: DataFrame,
    window: JoinWindow,
    last_arrived: bool = False,
) -> DataFrame:
    """Add `large` for pushes with a TTL, using a range search on both arrival and creation time.

    Arrival time is bucketed into periods as long as the join window. Each push is assigned to its
    own period and the next, so all of a commit's candidates share one join key.
    """
    window_length = window.before + window.after
    period = period_number("arrived_at", window_length)
    candidates = filter_large_pushes(pushes).select(
        "repo_name",
        F.explode(F.array(period, period + 1)).alias("period"),
        F.col("arrived_at").alias("position"),
        F.col("created_at").alias("height"),
        push_by_arrival().alias("match"),
    )
    window_end = shift_timestamp("arrived_at", window.after)
    probes = commits.withColumns(
        {
            "period": period_number(window_end, window_length),
            "after": shift_timestamp("arrived_at", -window.before),
            "until": window_end,
            "above": F.col("open_since"),
        }
    )
    matched = find_best_in_range(
        probes,
        candidates,
        ["repo_name", "period"],
        "record_id",
        prefer_highest=last_arrived,
    )
    return matched.select(*commits.columns, F.col("match").alias("large"))


def match_commits(
    commits: DataFrame, pushes: DataFrame, window: JoinWindow
) -> DataFrame:
    """Match minimal commits to minimal pushes, adding `match_kind` and a nullable `push` struct."""
    with_listing = with_listing_push(commits, pushes, window)
    needs_fallback = (
        F.col("repo_name").isNotNull() & F.col("listing").isNull() & ~F.col("on_site")
    )
    open_since = F.when(needs_fallback, F.col("committed_at"))
    with_candidates = with_large_push(
        with_listing.withColumn("open_since", open_since), pushes, window
    )

    match_kind = (
        F.when(F.col("repo_name").isNull(), "no_repo")
        .when(F.col("listing").isNotNull(), "sha")
        .when(F.col("on_site"), "site")
        .when(F.col("large").isNotNull(), "large")
        .otherwise("none")
    )
    event = F.coalesce("listing", "large")
    push = F.when(
        match_kind == "site",
        _build_push_struct(F.lit(SITE_PUSH_ID), F.col("committed_at"), from_site=True),
    ).when(
        event.isNotNull(),
        _build_push_struct(event["push_id"], event["created_at"], from_site=False),
    )
    return with_candidates.select(
        *commits.columns, match_kind.alias("match_kind"), push.alias("push")
    )


def _build_push_struct(push_id: Column, date: Column, from_site: bool) -> Column:
    return F.struct(
        push_id.cast("long").alias("push_id"),
        date.alias("push_date"),
        F.lit(from_site).alias("from_site"),
    )
