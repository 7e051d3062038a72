"""Failure handling for index requests: retry, drop or report. Failed requests never fail the job."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repotide.operators.grouping import last_per_key
from repotide.plans.lineage import materialize
from repotide.sinks.counters import Counters
from repotide.sinks.dataset import Dataset, write_concurrently
from repotide.sources.schemas import SINK_FAILURES
from repotide.sources.tables import read_batch

# Error causes the index returns when it is overloaded and when it cannot parse a document.
OVERLOADED = "rejected_execution"
UNREADABLE = "parse_failure"

ACTIONS = ("retry", "drop", "report")

RETRIES_SCHEMA = (
    "request_id bigint, index_name string, attempts bigint, document string"
)
REPORTS_SCHEMA = f"{RETRIES_SCHEMA}, status_code int, causes array<string>"


def failure_action(causes: Column | str) -> Column:
    """Return `retry` if the index was overloaded, else `drop` on a parse failure, else `report`."""
    return (
        F.when(F.array_contains(causes, OVERLOADED), "retry")
        .when(F.array_contains(causes, UNREADABLE), "drop")
        .otherwise("report")
    )


def classify_failures(failures: DataFrame) -> DataFrame:
    """Return the latest attempt per request, with `attempts`, `first_failed_at` and `action`."""
    latest_attempts = last_per_key(
        failures,
        ["request_id"],
        ["attempt"],
        F.count_distinct("attempt").alias("attempts"),
        F.min("failed_at").alias("first_failed_at"),
    )
    return latest_attempts.withColumn("action", failure_action("causes"))


def run_failure_policy(
    spark: SparkSession, failures: str, output: str, batch: str
) -> DataFrame:
    """Retry, drop or report each request in a log of failed index writes.

    Retryable documents are written to `OUTPUT/retries` and reported failures to
    `OUTPUT/dead_letters`; all three actions are counted. Rerunning a log with the same `batch` name
    is idempotent. Returns the classified requests.
    """
    decisions = materialize(
        classify_failures(read_batch(spark, failures, SINK_FAILURES))
    )
    action = F.col("action")
    retries = Dataset(spark, f"{output}/retries", RETRIES_SCHEMA)
    dead_letters = Dataset(spark, f"{output}/dead_letters", REPORTS_SCHEMA)
    write_concurrently(
        spark,
        [
            partial(retries.append, decisions.filter(action == "retry"), batch),
            partial(dead_letters.append, decisions.filter(action == "report"), batch),
        ],
    )
    counts = decisions.agg(
        *[F.count_if(action == name).alias(name) for name in ACTIONS]
    )
    Counters(spark, output).add("failures", batch, counts.first().asDict())
    return decisions
