"""Named queries on the raw feed. Each takes a SparkSession and the directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repotide.feed import (
    archive,
    catalog,
    deduplication,
    health,
    mirror,
    parsing,
    repair,
    schema_drift,
)
from repotide.feed.routing import (
    COMMIT_ROUTE,
    PUSH_ROUTE,
    WATCH_ROUTE,
    Route,
    classify_records,
    classify_routes,
    load_routes,
)
from repotide.feed.topics import DEAD_LETTERS_SCHEMA, Topics, quarantine_malformed
from repotide.plans.lineage import new_work_dir
from repotide.sinks.dataset import Dataset
from repotide.sources.tables import read_table, get_table_path
from repotide.streaming.runner import RUN_TO_COMPLETION, create_scratch_locations


def job_mirror(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mirror the feed into typed topics and return each record's routing outcome.

    One row per record, read back from the topics and dead letters, with its topic and outcome.
    Published records also have an entity id and event time. Redeliveries are not deduplicated.
    """
    output, checkpoint = create_scratch_locations(spark, "mirror")
    feed_path = get_table_path(data_dir, "feed_records")
    routes_path = get_table_path(data_dir, "feed_routes")
    mirror.run_mirror(
        spark, feed_path, routes_path, output, checkpoint, RUN_TO_COMPLETION
    )
    return mirror.read_mirrored_records(spark, output)


def job_feed_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the raw feed as dumps per day and topic, verify them, and return their manifest.

    One row per dump, with its record count, byte count, arrival time range and a checksum of the
    bodies. Malformed and duplicate records are archived too.
    """
    output, checkpoint = create_scratch_locations(spark, "feed-archive")
    feed_path = get_table_path(data_dir, "feed_records")
    routes_path = get_table_path(data_dir, "feed_routes")
    archive.run_feed_archive(
        spark, feed_path, routes_path, output, checkpoint, RUN_TO_COMPLETION
    )
    archive.verify_feed_archive(spark, output)
    return archive.FeedArchive(spark, output).manifest.read()


def job_repo_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the repository catalog from feed events.

    One row per repository, with the name and organisation from its latest event, its distinct
    event count, and when it was last pushed to, archived and made public.
    """
    output, checkpoint = create_scratch_locations(spark, "catalog")
    feed_path = get_table_path(data_dir, "feed_records")
    routes_path = get_table_path(data_dir, "feed_routes")
    catalog.run_repo_catalog(
        spark, feed_path, routes_path, output, checkpoint, RUN_TO_COMPLETION
    )
    return catalog.repo_catalog(spark, output)


def parse_commit_records(
    spark: SparkSession, data_dir: str, quarantine: str | None = None
) -> DataFrame:
    """Parse commit records into a typed table and quarantine invalid ones.

    One row per delivery, with parents and files in their original order. Optional fields that are
    missing or have the wrong JSON type are null, and missing arrays are empty.
    """
    return parsing.parse_commits(
        _read_feed_with_quarantine(spark, data_dir, COMMIT_ROUTE, quarantine)
    )


def parse_push_records(
    spark: SparkSession, data_dir: str, quarantine: str | None = None
) -> DataFrame:
    """Parse push records into the columns needed for enrichment and quarantine invalid ones.

    One row per delivery. `is_large` marks pushes with more commits than the event can list, in
    which case enrichment has to infer the rest.
    """
    return parsing.parse_pushes(
        _read_feed_with_quarantine(spark, data_dir, PUSH_ROUTE, quarantine)
    )


def parse_event_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse records from all enabled event routes into a single typed activity table.

    One row per valid delivery, with the actor, action, repository and the id of the comment, pull
    request, issue or other subject. Intended for reports that do not need full payloads.
    """
    routes = _read_routes(spark, data_dir)
    event_routes = [
        route for route in routes if route.routing_key != COMMIT_ROUTE.routing_key
    ]
    return parsing.parse_events(_read_feed(spark, data_dir), event_routes)


def feed_route_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count published, unrouted and rejected records per day and routing key.

    Keys are not normalized, so misspelt and null keys get their own rows. The counts per outcome
    sum to `records`, confirming that the mirror drops no records.
    """
    return health.count_route_outcomes(
        classify_records(_read_feed(spark, data_dir), _read_routes(spark, data_dir))
    )


def feed_rejection_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the mirror's rejection reasons, with a time range and example record for each.

    One row per enabled topic and reason. Distinguishes a truncated body from an error page, and a
    missing id from an unsupported timestamp format, which a replay can still repair.
    """
    records = classify_routes(
        _read_feed(spark, data_dir), _read_routes(spark, data_dir)
    )
    return health.summarize_rejections(records)


def dead_letter_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay records rejected only for their timestamp format into their topics.

    One row per recovered record. `repair` is `offset` for a timestamp with a UTC offset and
    `millis` for epoch milliseconds.
    """
    topics = Topics(spark, new_work_dir(spark, "replay"), _read_routes(spark, data_dir))
    repair.replay_dead_letters(_read_feed(spark, data_dir), topics)
    return topics.envelopes().drop("arrived_at")


def backfill_watch_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the watch topic, which the mirror does not publish, from the stored feed.

    One row per watch event, from its first valid delivery, with the number of `deliveries`.
    """
    watch_events = repair.backfill_topic(
        _read_feed(spark, data_dir), WATCH_ROUTE, new_work_dir(spark, "watch")
    )
    return watch_events.select(
        F.col("id").alias("event_id"),
        "record_id",
        "created_at",
        F.col("repo.id").alias("repo_id"),
        F.col("repo.name").alias("repo_name"),
        F.col("actor.login").alias("actor_login"),
        "deliveries",
    )


def stream_feed_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the at-least-once feed, keeping the first delivery of each event and commit.

    Events are keyed by routing key and id, and commits by URL, so a copy in a fork is a distinct
    commit. Duplicates are dropped regardless of how late they arrive or whether their body differs.
    """
    output, checkpoint = create_scratch_locations(spark, "feed-deduplication")
    feed_path = get_table_path(data_dir, "feed_records")
    deduplication.run_feed_deduplication(
        spark, feed_path, output, checkpoint, RUN_TO_COMPLETION
    )
    deduplicated = deduplication.deduplicated_dataset(spark, output).read()
    return deduplicated.select("routing_key", "entity_key", "record_id", "arrived_at")


def feed_outage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in feed arrivals and measure the backlog after each.

    One row per gap longer than ten minutes. The backlog is the number of records that arrived in
    the next five minutes: large after an outage, small after a period of low traffic.
    """
    return health.find_outage_gaps(_read_feed(spark, data_dir))


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the JSON fields and types for each routing key, and when they appeared.

    One row per routing key, path such as `files[].status`, and JSON type. A recent `first_seen`
    indicates a field that may still be missing from the typed schemas.
    """
    return schema_drift.build_field_inventory(_read_feed(spark, data_dir))


def _read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_records")


def _read_routes(spark: SparkSession, data_dir: str) -> list[Route]:
    return load_routes(spark, get_table_path(data_dir, "feed_routes"))


def _read_feed_with_quarantine(
    spark: SparkSession, data_dir: str, route: Route, quarantine: str | None
) -> DataFrame:
    """Append the rejected records for `route` to `quarantine` and return the unfiltered feed."""
    feed = _read_feed(spark, data_dir)
    rejected = quarantine_malformed(classify_routes(feed, [route]))
    quarantine_dir = quarantine or new_work_dir(spark, f"{route.topic}-quarantine")
    Dataset(spark, quarantine_dir, DEAD_LETTERS_SCHEMA).append(rejected)
    return feed
