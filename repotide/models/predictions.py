"""Three classifiers: commits by bots, pull requests that get merged, and issues that report bugs.

Each learns from what was known before a cutoff and scores what came after, beside its true label.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repotide.functions.commits import COMMITTER_DATE, ascii_lower, distinct_extensions
from repotide.functions.counts import array_length, coalesce_zero
from repotide.functions.events import EVENT_ORDER, is_merge
from repotide.functions.times import hour_of_day, seconds_between, utc_day
from repotide.models.classifier import predict_probability
from repotide.models.features import category, magnitude, tagged, words
from repotide.operators.deliveries import get_opened_events
from repotide.operators.grouping import last_per_key


def predict_bot_commits(commits: DataFrame, cutoff: datetime) -> DataFrame:
    """Predict the probability of bot authorship for commits that arrived at or after `cutoff`.

    The features cover commit content and timing but not author identity, so the model also works
    for commits with no linked account.
    """
    tokens = F.concat(
        words("commit.message"),
        category("opening", F.regexp_extract("commit.message", r"\p{L}+", 0)),
        tagged("extension", distinct_extensions()),
        tagged("status", "files.status"),
        tagged("depth", F.transform("files.filename", _folder_depth)),
        magnitude("files", array_length("files.status")),
        magnitude("additions", F.col("stats.additions")),
        magnitude("deletions", F.col("stats.deletions")),
        category("parents", array_length("parents")),
        magnitude("delay", seconds_between("commit.author.date", COMMITTER_DATE)),
        category("hour", hour_of_day(COMMITTER_DATE)),
        category("weekday", F.weekday(utc_day(COMMITTER_DATE))),
    ).alias("tokens")
    is_bot = F.col("author.type") == "Bot"
    is_train = F.col("arrived_at") < cutoff
    train_df = commits.filter(is_train).select(tokens, is_bot.alias("label"))
    test_df = commits.filter(~is_train).select(
        "record_id", "sha", is_bot.alias("is_bot"), tokens
    )
    return predict_probability(train_df, test_df)


def predict_pull_request_merges(events: DataFrame, cutoff: datetime) -> DataFrame:
    """Predict the merge probability of each pull request opened at or after `cutoff`."""
    tokens = F.concat(
        category("association", F.col("association")),
        category("draft", F.col("draft")),
        words("title"),
        magnitude("lines", F.col("additions") + coalesce_zero("deletions")),
        magnitude("files", F.col("changed_files")),
        category("repo", F.col("repo_id")),
    )
    was_merged = F.when(F.col("action") == "closed", is_merge())
    scored = _predict_at_opening(events, "pull_request_id", tokens, was_merged, cutoff)
    return scored.withColumnRenamed("label", "was_merged")


def predict_bug_reports(events: DataFrame, cutoff: datetime) -> DataFrame:
    """Predict bug probability from title and body for issues opened at or after `cutoff`."""
    tokens = F.concat(words("title"), words("body"))
    has_bug_label = F.exists(
        "labels", lambda label: ascii_lower(label).eqNullSafe("bug")
    )
    is_bug = F.when(array_length("labels") > 0, has_bug_label)
    scored = _predict_at_opening(events, "issue_id", tokens, is_bug, cutoff)
    return scored.withColumnRenamed("label", "is_bug")


def _predict_at_opening(
    events: DataFrame, id_col: str, tokens: Column, label: Column, cutoff: datetime
) -> DataFrame:
    """Predict the latest `label` of an issue or pull request from its opened event's `tokens`."""

    def build_dataset(history: DataFrame) -> DataFrame:
        states = history.select(id_col, *EVENT_ORDER, label.alias("label"))
        latest = last_per_key(states, [id_col], EVENT_ORDER).select(id_col, "label")
        return get_opened_events(history, id_col, tokens.alias("tokens")).join(
            latest, id_col
        )

    train_df = build_dataset(events.filter(F.col("created_at") < cutoff))
    test_df = (
        build_dataset(events).filter(F.col("opened_at") >= cutoff).drop("opened_at")
    )
    return predict_probability(train_df, test_df)


def _folder_depth(filename: Column) -> Column:
    return F.regexp_count(filename, F.lit("/")).cast("string")
