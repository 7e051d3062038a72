"""A catalog of all repositories referenced by feed events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repotide.feed.routing import (
    COMMIT_ROUTE,
    MAX_BODY_BYTES,
    Route,
    load_routes,
    read_event_feed,
    filter_by_routes,
    route_events,
)
from repotide.functions.events import ARRIVAL_ORDER
from repotide.functions.json_values import with_json
from repotide.plans.lineage import materialize, materialize_with_counts
from repotide.sinks.counters import Counters
from repotide.sinks.dataset import Dataset
from repotide.sinks.keyed_table import KeyedTable, partition_by_id_range
from repotide.sources.schemas import FEED_RECORDS_SCHEMA
from repotide.streaming.deduplication import aggregate_deliveries
from repotide.streaming.runner import RunOptions, Step, run_job

_LATEST_TIME_COLUMNS = (
    "last_event_at",
    "last_push_at",
    "archived_at",
    "made_public_at",
)
_CATALOG_SCHEMA = f"""
    repo_id bigint, events bigint, first_event_at timestamp,
    {", ".join(f"{name} timestamp" for name in _LATEST_TIME_COLUMNS)},
    last_record struct<created_at: timestamp, arrived_at: timestamp, record_id: bigint,
        repo_name: string, org_login: string>
"""
_EVENT_FIELDS = """
    id string, created_at timestamp, repo struct<id: bigint, name: string>,
    org struct<login: string>, payload struct<action: string>
"""


def repo_catalog(spark: SparkSession, output: str) -> DataFrame:
    """Return each repository's current name, organisation, event count and event timestamps."""
    name_columns = "last_record.repo_name", "last_record.org_login"
    entries = _catalog_table(spark, output).read()
    return entries.select(
        "repo_id", *name_columns, "events", "first_event_at", *_LATEST_TIME_COLUMNS
    )


def run_repo_catalog(
    spark: SparkSession,
    feed: str,
    routes: str,
    output: str,
    checkpoint: str,
    options: RunOptions = RunOptions(),
) -> None:
    """Maintain the repository catalog from feed events, which may arrive out of order.

    Parses each body once into `OUTPUT/events`, then upserts the aggregates into `OUTPUT/repos`.
    Invalid event records go to `OUTPUT/dead_letters` and are counted in `OUTPUT/counters`.
    """
    event_routes = [
        r
        for r in load_routes(spark, routes)
        if r.routing_key != COMMIT_ROUTE.routing_key
    ]
    parsed = _parsed(
        read_event_feed(spark, feed, options.files_per_batch), event_routes
    )
    events = Dataset(spark, f"{output}/events", parsed.drop("rejected").schema)
    dead_letters = Dataset(spark, f"{output}/dead_letters", FEED_RECORDS_SCHEMA)
    table = _catalog_table(spark, output)
    is_valid = F.col("rejected").isNull()

    def write_batch(records: DataFrame, batch_id: str) -> None:
        records, (invalid_count,) = materialize_with_counts(records, ~is_valid)
        dead_letters.append(records.filter(~is_valid).select("rejected.*"), batch_id)
        events.append(records.filter(is_valid), batch_id)
        Counters(spark, output).add(
            "catalog", batch_id, {"unusable_records": invalid_count}
        )

    def upsert_repos(updates: DataFrame, batch_id: str) -> None:
        increments = updates.withColumn("events", F.col("is_new").cast("long"))
        entries = materialize(_aggregate_by_repo(increments))
        existing = table.rows_matching(entries.select("repo_id"))
        table.upsert(_aggregate_by_repo(entries.unionByName(existing)), batch_id)

    event_stream = events.stream(files_per_batch=options.files_per_batch)
    deduplicated = aggregate_deliveries(
        event_stream, ["repo_id", "topic", "event_id"], *_idempotent_aggregates()
    )
    stages = [
        [Step("events", parsed, write_batch)],
        [Step("repos", deduplicated, upsert_repos)],
    ]
    run_job(stages, checkpoint, options)


def _catalog_table(spark: SparkSession, output: str) -> KeyedTable:
    return KeyedTable(
        spark,
        f"{output}/repos",
        _CATALOG_SCHEMA,
        ["repo_id"],
        partition_by_id_range("repo_id"),
    )


def _parsed(feed: DataFrame, routes: list[Route]) -> DataFrame:
    """Extract repository fields from each event, keeping the raw record in `rejected` if invalid."""
    body_within_limit = F.when(F.octet_length("body") <= MAX_BODY_BYTES, F.col("body"))
    records = with_json(
        route_events(filter_by_routes(feed, routes), routes),
        _EVENT_FIELDS,
        body_within_limit,
    )
    event_time = F.col("json.created_at")
    topic = F.col("topic")
    action = F.when(topic == "repository", F.col("json.payload.action"))
    null_checks = [
        F.isnull(f"json.{name}")
        for name in ("id", "repo.id", "repo.name", "created_at")
    ]
    last_record = F.struct(
        event_time,
        *ARRIVAL_ORDER,
        F.col("json.repo.name").alias("repo_name"),
        F.col("json.org.login").alias("org_login"),
    )
    return records.select(
        F.col("json.repo.id").alias("repo_id"),
        "topic",
        F.col("json.id").alias("event_id"),
        event_time.alias("first_event_at"),
        event_time.alias("last_event_at"),
        F.when(topic == "push", event_time).alias("last_push_at"),
        F.when(action == "archived", event_time).alias("archived_at"),
        F.when((topic == "public") | (action == "publicized"), event_time).alias(
            "made_public_at"
        ),
        last_record.alias("last_record"),
        F.when(F.greatest(*null_checks), F.struct(*feed.columns)).alias("rejected"),
    )


def _idempotent_aggregates() -> list[Column]:
    """Return the aggregate expressions that are unaffected by duplicate events."""
    latest = [
        F.max(name).alias(name) for name in (*_LATEST_TIME_COLUMNS, "last_record")
    ]
    return [F.min("first_event_at").alias("first_event_at"), *latest]


def _aggregate_by_repo(entries: DataFrame) -> DataFrame:
    return entries.groupBy("repo_id").agg(
        F.sum("events").alias("events"), *_idempotent_aggregates()
    )
