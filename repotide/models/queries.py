"""Named queries that train a model. Each takes a SparkSession and the input table directory."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from repotide.activity.people import get_human_interactions
from repotide.models import clusters, forecast, predictions, recommendations
from repotide.sources.tables import read_table, read_tables

# Train/test split: predictive models train on data before this time and are evaluated on the rest.
CUTOFF = datetime(2024, 3, 25, tzinfo=UTC)


def commit_volume_forecast(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Return forecast and actual hourly commit counts per extension for the week after the cutoff.

    Returns one row per known extension and hour. The forecast distributes the extension's recent
    weekly volume according to the weekday and hour seasonality of all commits.
    """
    return forecast.forecast_week(read_table(spark, data_dir, "commits"), cutoff)


def bot_commit_classifier(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Predict the probability that a bot made each new commit, even if no account is linked.

    Returns one row per commit that arrived at or after the cutoff. `is_bot` comes from the linked
    account's type, if any, so the scores can be validated before use in downstream statistics.
    """
    return predictions.predict_bot_commits(
        read_table(spark, data_dir, "commits"), cutoff
    )


def pull_request_merge_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Predict the merge probability of each newly opened pull request.

    Returns one row per pull request opened at or after the cutoff, scored using only its opened
    event. `was_merged` is the actual outcome, or null while the pull request is open.
    """
    events = read_table(spark, data_dir, "pull_request_events")
    return predictions.predict_pull_request_merges(events, cutoff)


def issue_bug_classifier(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Predict the probability that each new issue is a bug report, based on its text.

    Returns one row per issue opened at or after the cutoff, for triaging unlabelled issues.
    `is_bug` is derived from the labels applied later, if any.
    """
    return predictions.predict_bug_reports(
        read_table(spark, data_dir, "issue_events"), cutoff
    )


def repo_recommendations(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Recommend ten new repositories per account and backtest them against later activity.

    Candidates are ranked by the activity of the account's community before the cutoff, then by
    popularity. `hit` flags the repositories that the account interacted with afterwards.
    """
    tables = ("push_events", "pull_request_events", "issue_events", "fork_events")
    events = get_human_interactions(read_tables(spark, data_dir, *tables))
    return recommendations.backtest_recommendations(events, cutoff)


def repo_extension_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group repositories into eight clusters by file extension distribution.

    `distance` is measured from the repository's extension proportions to its cluster centroid, so
    a large value indicates an outlier.
    """
    return clusters.cluster_repos(read_table(spark, data_dir, "commits"))
