"""From at-least-once topics to one row per commit, push or event."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repotide.functions.commits import repo_key
from repotide.functions.events import ARRIVAL_ORDER, EVENT_ORDER
from repotide.operators.grouping import first_per_key

# The sha comes first because sorts compare the leading bytes of their first key fastest.
COMMIT_KEY = ("sha", "repo_name")


def get_commits_with_repo(commits: DataFrame, *columns: Column | str) -> DataFrame:
    """`repo_name`, `sha` and `columns` of every commit row whose url names a repository."""
    rows = commits.select(repo_key().alias("repo_name"), "sha", *columns)
    return rows.filter(F.col("repo_name").isNotNull())


def deduplicate_commits(commits: DataFrame, *columns: Column | str) -> DataFrame:
    """`repo_name`, `sha` and `columns` of the first delivery of each repository's commits."""
    rows = get_commits_with_repo(commits, *ARRIVAL_ORDER, *columns)
    return first_per_key(rows, COMMIT_KEY, ARRIVAL_ORDER).drop(*ARRIVAL_ORDER)


def deduplicate_pushes(pushes: DataFrame, *columns: Column | str) -> DataFrame:
    """`event_id` and `columns` of the first delivery of each push."""
    rows = pushes.select("event_id", *ARRIVAL_ORDER, *columns)
    return first_per_key(rows, ["event_id"], ARRIVAL_ORDER).drop(*ARRIVAL_ORDER)


def deduplicate_events(events: DataFrame, *columns: Column | str) -> DataFrame:
    """`event_id` and `columns` of each event of a topic whose repeats are exact copies."""
    return events.select("event_id", *columns).distinct()


def get_opened_events(
    events: DataFrame, subject: str, *columns: Column | str
) -> DataFrame:
    """The `subject` id, `opened_at` and `columns` of each issue's or pull request's opening."""
    opened = events.filter(F.col("action") == "opened").select(
        subject, *EVENT_ORDER, *columns
    )
    first = first_per_key(opened, [subject], EVENT_ORDER)
    return first.withColumnRenamed("created_at", "opened_at").drop("event_id")
