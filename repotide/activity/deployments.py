"""Deployment outcomes, incidents and commit-to-deployment lead times."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repotide.functions.commits import COMMITTER_DATE
from repotide.functions.events import EVENT_ORDER
from repotide.functions.times import HOUR, seconds_between, shift_timestamp
from repotide.operators.deliveries import COMMIT_KEY, deduplicate_commits
from repotide.operators.grouping import first_per_key, union_all
from repotide.operators.lookup import lookup_join
from repotide.operators.ordered import highest, with_running_aggregates
from repotide.operators.percentiles import exact_percentiles
from repotide.plans.lineage import materialize
from repotide.sinks.keyed_table import KeyedTable, partition_by_id_range
from repotide.sources.schemas import DEPLOYMENT_EVENTS
from repotide.sources.tables import read_stream
from repotide.streaming.runner import RunOptions, Step, run_job

DEPLOYMENT_KEY = "deployment_id"
TERMINAL_STATES = ("success", "failure", "error")
PENDING, TIMEOUT = "pending", "timeout"

DEPLOYMENT_OUTCOMES_SCHEMA = """
    deployment_id bigint, repo_id bigint, environment string, started_at timestamp,
    event_id bigint, outcome string, duration_seconds bigint
"""


def compute_lead_times(events: DataFrame, commits: DataFrame) -> DataFrame:
    """Compute success and failure counts and median lead time per repository and environment."""
    is_success = F.col("state") == "success"
    results_df = (
        _get_terminal_statuses(events)
        .groupBy(DEPLOYMENT_KEY)
        .agg(
            F.min(F.when(is_success, F.col("created_at"))).alias("succeeded_at"),
            F.bool_or(~is_success).alias("failed"),
        )
    )
    group_keys = ["repo_id", "environment"]
    deployments_df = get_deployment_starts(events, *group_keys, *COMMIT_KEY).join(
        results_df, DEPLOYMENT_KEY, "left"
    )
    enriched_df = lookup_join(
        deployments_df, deduplicate_commits(commits, COMMITTER_DATE), COMMIT_KEY
    )
    lead_seconds = seconds_between("date", "succeeded_at")
    return exact_percentiles(
        enriched_df.withColumn("lead", F.when(lead_seconds >= 0, lead_seconds)),
        group_keys,
        "lead",
        {"lead_p50": 50},
        deployments=F.count("*"),
        succeeded=F.count("succeeded_at"),
        failed=F.count_if("failed"),
        timed=F.count("lead"),
    )


def find_incidents(events: DataFrame) -> DataFrame:
    """Find runs of consecutive failures and their recovery per repository and environment.

    Statuses are grouped by the preceding success, which is the same for all of an incident's
    failures and for the success that resolves it.
    """
    group_keys = ["repo_id", "environment"]
    is_success = F.col("state") == "success"
    last_success_agg = {"since": highest(F.when(is_success, F.struct(*EVENT_ORDER)))}
    statuses_df = _get_terminal_statuses(events, *group_keys).distinct()
    with_last_success_df = with_running_aggregates(
        statuses_df, group_keys, EVENT_ORDER, last_success_agg, include_current=False
    )
    runs_df = with_last_success_df.groupBy(*group_keys, "since").agg(
        F.min_by("event_id", F.struct(*EVENT_ORDER)).alias("event_id"),
        F.min("created_at").alias("started_at"),
        F.count_if(~is_success).alias("failures"),
        F.count_distinct(F.when(~is_success, F.col(DEPLOYMENT_KEY))).alias(
            "deployments"
        ),
        F.max(F.when(is_success, F.col("created_at"))).alias("recovered_at"),
        F.max(F.when(is_success, F.col(DEPLOYMENT_KEY))).alias("recovered_by"),
    )
    recovery_seconds = seconds_between("started_at", "recovered_at").alias(
        "recovery_seconds"
    )
    detail_cols = runs_df.drop("since", "event_id").columns
    return runs_df.filter(F.col("failures") > 0).select(
        "event_id", *detail_cols, recovery_seconds
    )


def outcome_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the `OUTPUT/deployments` table, which uses `DEPLOYMENT_OUTCOMES_SCHEMA`."""
    path = f"{output}/deployments"
    return KeyedTable(
        spark,
        path,
        DEPLOYMENT_OUTCOMES_SCHEMA,
        [DEPLOYMENT_KEY],
        partition_by_id_range(DEPLOYMENT_KEY),
    )


def run_deployment_outcomes(
    spark: SparkSession,
    deployments: str,
    output: str,
    checkpoint: str,
    options: RunOptions = RunOptions(),
    timeout: timedelta = HOUR,
) -> None:
    """Stream deployment events and record each deployment's first terminal status or a timeout.

    A deployment with no terminal status is `pending` until event time passes its deadline or the
    input ends. Statuses can arrive out of order, so they are stored in `OUTPUT/results`, and a
    late-arriving status corrects a timeout in `OUTPUT/deployments`. Each micro-batch reads only the
    id-range partitions of its own deployments and the pending ones.
    """
    stream = read_stream(spark, deployments, DEPLOYMENT_EVENTS, options.files_per_batch)
    stream = stream.select(
        DEPLOYMENT_KEY, *EVENT_ORDER, "type", "repo_id", "environment", "state"
    )
    target_table = outcome_table(spark, output)
    result_keys = [DEPLOYMENT_KEY, "event_id"]
    partition_expr = partition_by_id_range(DEPLOYMENT_KEY)
    results_table = KeyedTable(
        spark,
        f"{output}/results",
        _get_terminal_statuses(stream).schema,
        result_keys,
        partition_expr,
    )
    pending_table = KeyedTable(
        spark, f"{output}/pending", f"{DEPLOYMENT_KEY} bigint", [DEPLOYMENT_KEY]
    )
    is_pending = F.col("outcome") == PENDING

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        batch_df = materialize(batch_df)
        results_table.upsert(_get_terminal_statuses(batch_df).distinct(), batch_id)
        new_starts_df = get_deployment_starts(batch_df, "repo_id", "environment")
        affected_ids_df = materialize(
            batch_df.select(DEPLOYMENT_KEY).union(pending_table.read()).distinct()
        )
        candidates_df = union_all(
            [new_starts_df, target_table.rows_matching(affected_ids_df)]
        )
        starts_df = first_per_key(
            candidates_df.drop("duration_seconds"),
            [DEPLOYMENT_KEY],
            ["started_at", "event_id"],
            F.bool_or(F.col("outcome") == TIMEOUT).alias("timed_out"),
        ).transform(materialize)
        statuses_df = results_table.rows_matching(starts_df.select(DEPLOYMENT_KEY))
        max_event_time = batch_df.agg(F.max("created_at")).scalar()
        outcomes_df = materialize(
            _compute_outcomes(starts_df, statuses_df, timeout, max_event_time)
        )
        target_table.upsert(outcomes_df, batch_id)
        pending_table.upsert(
            outcomes_df.filter(is_pending), batch_id, delete=pending_table.read()
        )

    def expire_pending() -> None:
        pending_df = target_table.rows_matching(pending_table.read()).filter(is_pending)
        target_table.upsert(pending_df.withColumn("outcome", F.lit(TIMEOUT)))

    run_job(
        [[Step("deployments", stream, write_batch, expire_pending)]],
        checkpoint,
        options,
    )


def _compute_outcomes(
    starts: DataFrame, statuses: DataFrame, timeout: timedelta, max_event_time: Column
) -> DataFrame:
    deadline = shift_timestamp("started_at", timeout)
    joined_df = lookup_join(
        statuses, starts.select(DEPLOYMENT_KEY, "started_at"), [DEPLOYMENT_KEY], "inner"
    )
    within_deadline_df = joined_df.filter(
        F.col("created_at").between(F.col("started_at"), deadline)
    )
    first_status_df = first_per_key(
        within_deadline_df, [DEPLOYMENT_KEY], EVENT_ORDER
    ).select(
        DEPLOYMENT_KEY,
        "state",
        seconds_between("started_at", "created_at").alias("duration_seconds"),
    )
    fallback_outcome = F.when(
        F.col("timed_out") | (max_event_time > deadline), TIMEOUT
    ).otherwise(PENDING)
    outcome = F.coalesce("state", fallback_outcome)
    return starts.join(first_status_df, DEPLOYMENT_KEY, "left").withColumn(
        "outcome", outcome
    )


def get_deployment_starts(events: DataFrame, *columns: str) -> DataFrame:
    """Return `started_at`, `event_id` and `columns` of each deployment's first `DeploymentEvent`."""
    start_events_df = events.filter(F.col("type") == "DeploymentEvent")
    projected_df = start_events_df.select(DEPLOYMENT_KEY, *EVENT_ORDER, *columns)
    earliest_df = first_per_key(projected_df, [DEPLOYMENT_KEY], EVENT_ORDER)
    return earliest_df.withColumnRenamed("created_at", "started_at")


def _get_terminal_statuses(events: DataFrame, *columns: str) -> DataFrame:
    """Return the deployment status events that have a terminal state."""
    is_terminal = (F.col("type") == "DeploymentStatusEvent") & F.col("state").isin(
        *TERMINAL_STATES
    )
    return events.filter(is_terminal).select(
        DEPLOYMENT_KEY, *EVENT_ORDER, "state", *columns
    )
