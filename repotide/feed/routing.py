"""Routing and validation of raw feed records."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from repotide.functions.json_values import JSON_COLUMN, merged_schema, with_json
from repotide.sources.schemas import FEED_RECORDS_SCHEMA, FEED_ROUTES_SCHEMA
from repotide.sources.tables import read_batch, read_stream
from repotide.streaming import kafka

MAX_BODY_BYTES = 5_000_000
MAX_ROUTES = 1000

PUBLISHED = "published"
OUTCOMES = ("unrouted", "oversize", "malformed", "invalid", PUBLISHED)

# Required fields for commits (first line) and events (second line).
_REQUIRED_FIELDS = """
    sha string, url string, commit struct<committer: struct<date: timestamp>>,
    id string, repo struct<name: string>, created_at timestamp
"""


class Route(NamedTuple):
    """Maps a routing key to a topic. Only records of enabled (`wired`) routes are published."""

    routing_key: str
    topic: str
    wired: bool = True


COMMIT_ROUTE = Route("ent.commits.insert", "commit")
PUSH_ROUTE = Route("evt.push.insert", "push")
WATCH_ROUTE = Route("evt.watch.insert", "watch")
MEMBER_ROUTE = Route("evt.member.insert", "member")


def read_event_feed(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the raw feed as a stream from a Parquet file or directory, or from a Kafka address."""
    if path.startswith(kafka.SCHEME):
        return kafka.read_kafka_feed(spark, path)
    return read_stream(spark, path, FEED_RECORDS_SCHEMA, files_per_batch)


def load_routes(spark: SparkSession, path: str) -> list[Route]:
    """Load the routing configuration from `path`. Each enabled route becomes an output."""
    rows = read_batch(spark, path, FEED_ROUTES_SCHEMA).take(MAX_ROUTES + 1)
    if len(rows) > MAX_ROUTES:
        raise ValueError(f"the routing table has more than {MAX_ROUTES} routes")
    return sorted(Route(*row) for row in rows)


def filter_by_routes(feed: DataFrame, routes: Sequence[Route]) -> DataFrame:
    """Filter the feed to enabled `routes`. The predicate is pushed down to the scan."""
    return feed.filter(_is_wired(routes))


def route_events(feed: DataFrame, routes: Sequence[Route]) -> DataFrame:
    """Add `topic` (null if no route matches) and `wired` (whether the route is enabled)."""
    topic_by_key = F.map_from_arrays(
        F.lit([route.routing_key for route in routes]).cast("array<string>"),
        F.lit([route.topic for route in routes]).cast("array<string>"),
    )
    is_enabled = F.coalesce(_is_wired(routes), F.lit(False))
    return feed.withColumns(
        {"topic": topic_by_key[F.col("routing_key")], "wired": is_enabled}
    )


def commit_or_event(commit_field: str, event_field: str) -> Column:
    """Select `commit_field` from the parsed body for commits, or `event_field` for events."""
    is_commit = F.col("routing_key") == COMMIT_ROUTE.routing_key
    return F.when(is_commit, F.col(f"{JSON_COLUMN}.{commit_field}")).otherwise(
        F.col(f"{JSON_COLUMN}.{event_field}")
    )


def record_time() -> Column:
    """Return the commit or event timestamp from the parsed body."""
    return commit_or_event("commit.committer.date", "created_at")


def classify_records(
    feed: DataFrame, routes: Sequence[Route], extra_fields: StructType | None = None
) -> DataFrame:
    """Route and validate every record, without a shuffle.

    Adds `topic`, `outcome` (the first of `OUTCOMES` that applies), `event_time` and `entity_id`,
    which is null unless the body also identifies its repository. If given, `extra_fields` are
    parsed in the same pass and returned in the `json` struct.
    """
    schema = merged_schema(
        extra_fields or StructType(), StructType.fromDDL(_REQUIRED_FIELDS)
    )
    is_oversize = F.octet_length("body") > MAX_BODY_BYTES
    routed = route_events(feed, routes)
    parsed = with_json(
        routed, schema, F.when(F.col("wired") & ~is_oversize, F.col("body"))
    )
    entity_id = F.when(
        commit_or_event("url", "repo.name").isNotNull(), commit_or_event("sha", "id")
    )
    with_metadata = parsed.withColumns(
        {"entity_id": entity_id, "event_time": record_time()}
    )
    outcome = (
        F.when(~F.col("wired"), "unrouted")
        .when(is_oversize, "oversize")
        .when(F.col(JSON_COLUMN).isNull(), "malformed")
        .when(F.col("entity_id").isNull() | F.col("event_time").isNull(), "invalid")
        .otherwise(PUBLISHED)
    )
    classified = with_metadata.withColumn("outcome", outcome).drop("wired")
    return classified.drop(JSON_COLUMN) if extra_fields is None else classified


def classify_routes(feed: DataFrame, routes: Sequence[Route]) -> DataFrame:
    """Filter the feed to enabled `routes` and apply `classify_records`."""
    return classify_records(filter_by_routes(feed, routes), routes)


def is_published() -> Column:
    """Return a predicate matching classified records that passed routing and validation."""
    return F.col("outcome") == PUBLISHED


def _is_wired(routes: Sequence[Route]) -> Column:
    return F.col("routing_key").isin(
        [route.routing_key for route in routes if route.wired]
    )
