"""Named queries on the event topics. Each takes a SparkSession and the input table directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from repotide.activity import (
    daily,
    deployments,
    issues,
    people,
    pull_requests,
    refs,
    sessions,
    trending,
)
from repotide.sources.tables import read_table, read_tables, get_table_path
from repotide.streaming.runner import RUN_TO_COMPLETION, create_scratch_locations


def repo_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each repository's pushes, pull requests, issues, comments, forks and actors per day.

    One row per repository and day with any event, each event counted once. It is the base table for
    activity dashboards.
    """
    tables = (
        "push_events",
        "pull_request_events",
        "issue_events",
        "comment_events",
        "fork_events",
    )
    return daily.aggregate_daily_activity(*read_tables(spark, data_dir, *tables))


def pull_request_review_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """How fast each repository's pull requests get a first review and are merged.

    Exact percentiles in seconds since the opening. A review is a review comment by someone other
    than the opener. Pull requests whose opening was not seen are left out.
    """
    tables = read_tables(spark, data_dir, "pull_request_events", "comment_events")
    return pull_requests.compute_review_times(*tables)


def fork_contribution_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the actors who fork each repository, open a pull request, and get one merged.

    Only pull requests opened within two weeks of an actor's first fork are included. Each actor
    is counted once per funnel stage.
    """
    tables = read_tables(spark, data_dir, "fork_events", "pull_request_events")
    return pull_requests.compute_fork_funnel(*tables)


def issue_first_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute time to first response and time to first close for each issue.

    Returns one row per issue with an `opened` event. Comments by the author or by bots are ignored.
    """
    return issues.compute_first_response_times(
        *read_tables(spark, data_dir, "issue_events", "comment_events")
    )


def issue_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the share of each repository's issues not yet closed at each age.

    Returns one row per repository and age at which an issue was closed or last observed open.
    Unlike mean time to close, the estimate is not biased by excluding issues that remain open.
    """
    return issues.compute_survival_curves(read_table(spark, data_dir, "issue_events"))


def issue_backlog_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each repository's open and closed issues at the end of every day.

    An issue's state comes from its latest event as of that day, so missing or duplicate close
    events cannot make a count negative. Days without events are included.
    """
    return issues.compute_daily_backlog(read_table(spark, data_dir, "issue_events"))


def issues_closed_by_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find issues referenced by closing keywords in commit messages.

    Returns one row per commit and issue number in a phrase like `fixes #12`, with the matching
    issue and its next close time when present in the mirrored data.
    """
    return issues.find_issues_closed_by_commits(
        *read_tables(spark, data_dir, "commits", "issue_events")
    )


def branch_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lifetime and push count of each branch.

    Returns one row per branch creation, since names can be reused. `ending` is `deleted`,
    `recreated` if the delete event is missing, or `open` if the branch still exists.
    """
    return refs.compute_branch_lifetimes(
        *read_tables(spark, data_dir, "ref_events", "push_events")
    )


def release_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the elapsed time and push activity between each repository's releases.

    Returns one row per tag whose first release is not a prerelease. Each push is attributed to the
    repository's next release.
    """
    return refs.release_cadence(
        *read_tables(spark, data_dir, "ref_events", "push_events")
    )


def deployment_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find deployment incidents and their time to recovery in each environment.

    Returns one row per run of consecutive failures, which ends when any deployment to that
    environment succeeds. Only an environment's latest incident can be unresolved.
    """
    return deployments.find_incidents(read_table(spark, data_dir, "deployment_events"))


def deployment_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute deployment success counts and commit-to-deployment lead time.

    Returns one row per repository and environment. Lead time is measured from the committer date
    of the deployed commit to the deployment's first success.
    """
    return deployments.compute_lead_times(
        *read_tables(spark, data_dir, "deployment_events", "commits")
    )


def contributor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly cohort retention for the contributors who push to each repository.

    Returns one row per repository, week of first push and week offset, including weeks with no
    activity. Bots are excluded.
    """
    return people.compute_weekly_retention(read_table(spark, data_dir, "push_events"))


def collaborator_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods in which each collaborator had write access to a repository.

    Each row is one continuous membership, reconstructed from the raw feed's member events.
    `valid_to` is null while the membership is active.
    """
    return people.build_membership_periods(read_table(spark, data_dir, "feed_records"))


def stream_pull_request_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the current state of every pull request from a stream of out-of-order events.

    State is determined by event time rather than arrival order, so a late `opened` event never
    reopens a merged pull request.
    """
    output, checkpoint = create_scratch_locations(spark, "pull-request-state")
    input_path = get_table_path(data_dir, "pull_request_events")
    pull_requests.run_pull_request_state(
        spark, input_path, output, checkpoint, RUN_TO_COMPLETION
    )
    return pull_requests.state_table(spark, output).read()


def stream_trending_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten repositories by distinct actors in each one-day sliding window.

    Windows slide every six hours and count the distinct accounts that pushed, forked or acted on
    a pull request. Late events are included.
    """
    output, checkpoint = create_scratch_locations(spark, "trending")
    tables = ("push_events", "fork_events", "pull_request_events")
    input_paths = [get_table_path(data_dir, table) for table in tables]
    trending.run_trending_repos(
        spark, *input_paths, output, checkpoint, RUN_TO_COMPLETION
    )
    return trending.ranking_table(spark, output).read()


def stream_push_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the push event stream by actor.

    A session ends after more than thirty minutes of inactivity across all repositories. A
    late-arriving push can merge two sessions.
    """
    output, checkpoint = create_scratch_locations(spark, "sessions")
    input_path = get_table_path(data_dir, "push_events")
    sessions.run_push_sessions(spark, input_path, output, checkpoint, RUN_TO_COMPLETION)
    return sessions.aggregate_sessions(sessions.session_table(spark, output).read())


def stream_deployment_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each streamed deployment's first terminal status, or a timeout after one hour.

    Each row is one deployment, with the seconds until its success, failure or error. Statuses may
    arrive before their deployment event.
    """
    output, checkpoint = create_scratch_locations(spark, "deployment-outcomes")
    input_path = get_table_path(data_dir, "deployment_events")
    deployments.run_deployment_outcomes(
        spark, input_path, output, checkpoint, RUN_TO_COMPLETION
    )
    return deployments.outcome_table(spark, output).read().drop("event_id")
