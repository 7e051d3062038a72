"""Issue response times, backlog, survival curves and closing commits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repotide.activity.threads import (
    get_opened_threads,
    get_replies,
    get_events_since_opening,
)
from repotide.functions.commits import COMMITTER_DATE
from repotide.functions.counts import coalesce_zero, sums
from repotide.functions.events import EVENT_ORDER, is_human_actor
from repotide.functions.times import DAY, exact_seconds_between, utc_day
from repotide.operators.deliveries import get_opened_events, deduplicate_commits
from repotide.operators.grouping import first_per_key, last_per_key
from repotide.operators.lookup import lookup_join
from repotide.operators.ordered import as_of_join, lowest
from repotide.plans.lineage import materialize

ISSUE_KEY = "issue_id"

# Matches a whole-word closing keyword, one space, and an issue number of up to nine digits.
CLOSING_PATTERN = r"(?i)(?<![a-z0-9_])(?:close[sd]?|fix(?:e[sd])?|resolve[sd]?) #([0-9]{1,9})(?![0-9])"


def compute_first_response_times(issues: DataFrame, comments: DataFrame) -> DataFrame:
    """Compute each issue's seconds to first response from another person and to first close."""
    opened_df = get_opened_threads(issues, ISSUE_KEY)
    responses_df = get_replies(
        comments.filter(is_human_actor()), "IssueCommentEvent", opened_df, ISSUE_KEY
    )
    first_response_df = first_per_key(
        responses_df.select(ISSUE_KEY, *EVENT_ORDER, "actor_id", "seconds"),
        [ISSUE_KEY],
        EVENT_ORDER,
        F.count("*").alias("responses"),
    )
    first_close_df = (
        get_events_since_opening(_get_close_events(issues), opened_df, ISSUE_KEY)
        .groupBy(ISSUE_KEY)
        .agg(F.min("seconds").alias("close_seconds"))
    )
    return (
        opened_df.join(first_response_df, ISSUE_KEY, "left")
        .join(first_close_df, ISSUE_KEY, "left")
        .select(
            ISSUE_KEY,
            "repo_id",
            "opened_at",
            coalesce_zero("responses").alias("responses"),
            F.col("actor_id").alias("responder_id"),
            F.col("seconds").alias("response_seconds"),
            "close_seconds",
        )
    )


def compute_daily_backlog(issues: DataFrame) -> DataFrame:
    """Count end-of-day open and closed issues per repository, including days with no events.

    State changes are summed per repository and day instead of exploding each issue into daily rows,
    so partitions in both windows hold at most one row per day.
    """
    events_df = issues.filter(
        F.col("action").isin("opened", "reopened", "closed")
    ).select(
        "repo_id",
        ISSUE_KEY,
        *EVENT_ORDER,
        utc_day("created_at").alias("day"),
        (F.col("action") != "closed").cast("long").alias("open_issues"),
        (F.col("action") == "closed").cast("long").alias("closed_issues"),
    )
    state_cols = ("open_issues", "closed_issues")
    issue_window = Window.partitionBy("repo_id", ISSUE_KEY).orderBy("day")
    daily_deltas_df = (
        last_per_key(events_df, ["repo_id", ISSUE_KEY, "day"], EVENT_ORDER)
        .withColumns(
            {
                name: F.col(name) - F.lag(name, 1, 0).over(issue_window)
                for name in state_cols
            }
        )
        .groupBy("repo_id", "day")
        .agg(*sums(*state_cols))
    )
    repo_window = Window.partitionBy("repo_id").orderBy("day")
    running_totals_df = daily_deltas_df.withColumns(
        {
            "next_day": F.lead("day").over(repo_window),
            **{name: F.sum(name).over(repo_window) for name in state_cols},
        }
    )
    last_day = events_df.agg(F.max("day")).scalar()
    return running_totals_df.withColumn(
        "until", F.coalesce(F.date_sub("next_day", 1), last_day)
    ).select(
        "repo_id",
        F.explode(F.sequence("day", "until")).alias("backlog_day"),
        *state_cols,
    )


def find_issues_closed_by_commits(commits: DataFrame, issues: DataFrame) -> DataFrame:
    """Find issues referenced by closing keywords in commit messages, with their next close time."""
    issue_numbers = F.regexp_extract_all(
        "commit.message", F.lit(CLOSING_PATTERN), 1
    ).cast("array<int>")
    unique_commits_df = deduplicate_commits(
        commits, COMMITTER_DATE, F.array_distinct(issue_numbers).alias("cited")
    )
    references_df = unique_commits_df.select(
        "repo_name", "sha", "date", F.explode("cited").alias("number")
    )
    issue_ids_df = issues.groupBy("repo_name", "number").agg(
        F.min(ISSUE_KEY).alias(ISSUE_KEY)
    )
    linked_df = materialize(
        lookup_join(references_df, issue_ids_df, ["repo_name", "number"])
    )
    next_close_agg = {"closed_at": lowest("created_at")}
    return as_of_join(
        linked_df,
        _get_close_events(issues),
        [ISSUE_KEY],
        "created_at",
        ">=",
        "date",
        next_close_agg,
    ).select(
        "repo_name",
        "sha",
        F.col("number").alias("issue_number"),
        ISSUE_KEY,
        "closed_at",
    )


def _get_close_events(issues: DataFrame) -> DataFrame:
    return (
        issues.filter(F.col("action") == "closed")
        .select(ISSUE_KEY, "created_at")
        .distinct()
    )


def compute_survival_curves(events: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier share of issues not yet closed, per repository and age in days.

    Issues with no observed close are right-censored at the latest event time in the table. The
    windows operate on counts per age, so partition size is bounded by the number of days covered.
    """
    opened_df = get_opened_events(events, ISSUE_KEY, "repo_id")
    closes_df = lookup_join(
        events.filter(F.col("action") == "closed").drop("repo_id"),
        opened_df,
        [ISSUE_KEY],
    )
    valid_closes_df = closes_df.filter(F.col("created_at") >= F.col("opened_at"))
    first_close_df = valid_closes_df.groupBy(ISSUE_KEY).agg(
        F.min("created_at").alias("closed_at")
    )
    end_time = F.coalesce("closed_at", events.agg(F.max("created_at")).scalar())
    age_days = F.floor(
        exact_seconds_between("opened_at", end_time) / DAY.total_seconds()
    ).cast("int")
    repo_window = Window.partitionBy("repo_id")
    at_risk = F.sum(F.col("closed") + F.col("censored")).over(
        repo_window.orderBy(F.desc("age_days"))
    )
    survival_probability = F.product(1 - F.col("closed") / F.col("at_risk")).over(
        repo_window.orderBy("age_days")
    )
    return (
        opened_df.join(first_close_df, ISSUE_KEY, "left")
        .withColumn("age_days", age_days)
        .groupBy("repo_id", "age_days")
        .agg(
            F.count("closed_at").alias("closed"),
            F.count_if(F.col("closed_at").isNull()).alias("censored"),
        )
        .select("repo_id", "age_days", at_risk.alias("at_risk"), "closed", "censored")
        .withColumn("still_open", survival_probability)
    )
