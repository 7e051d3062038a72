"""Batch jobs that replay dead letters and backfill the mirror's topics."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repotide.feed.routing import (
    PUBLISHED,
    WATCH_ROUTE,
    Route,
    classify_routes,
    load_routes,
    record_time,
)
from repotide.feed.topics import Topics, quarantine_malformed
from repotide.functions.events import ARRIVAL_ORDER
from repotide.functions.json_values import JSON_COLUMN, with_json
from repotide.functions.times import OFFSET_INSTANT_PATTERN, parse_instant
from repotide.operators.grouping import first_per_key
from repotide.plans.lineage import materialize
from repotide.sinks.dataset import write_concurrently
from repotide.sources.schemas import FEED_RECORDS_SCHEMA
from repotide.sources.tables import read_batch

# 2100-01-01 in epoch milliseconds. Larger values are not treated as timestamps.
MAX_EPOCH_MILLIS = 4_102_444_800_000


def run_dead_letter_replay(spark: SparkSession, routes: str, output: str) -> None:
    """Replay a mirror's dead letters with repairable timestamps into their topics."""
    topics = Topics(spark, output, load_routes(spark, routes))
    replay_dead_letters(topics.dead_letters.read(), topics)


def run_watch_backfill(spark: SparkSession, feed: str, output: str) -> None:
    """Backfill a mirror's watch topic from the stored feed."""
    backfill_topic(read_batch(spark, feed, FEED_RECORDS_SCHEMA), WATCH_ROUTE, output)


def repair_times(records: DataFrame) -> DataFrame:
    """Repair and return the classified records rejected only for their timestamp format.

    `repair` is `offset` for values like `2024-03-01T11:30:00+02:00` and `millis` for epoch
    milliseconds. Repaired records are marked as published.
    """
    missing_only_time = F.col("entity_id").isNotNull() & F.col("event_time").isNull()
    candidates = _with_raw_time(records.filter(missing_only_time), "text", "string")
    candidates = _with_raw_time(candidates, "millis", "bigint")
    text, millis = F.col("text"), F.col("millis")
    repaired_columns = {
        "event_time": F.coalesce(
            parse_instant(text, OFFSET_INSTANT_PATTERN),
            F.timestamp_millis(F.when(millis.between(0, MAX_EPOCH_MILLIS), millis)),
        ),
        "repair": F.when(text.isNotNull(), "offset").otherwise("millis"),
        "outcome": F.lit(PUBLISHED),
    }
    return (
        candidates.withColumns(repaired_columns)
        .dropna(subset="event_time")
        .drop("text", "millis")
    )


def _with_raw_time(records: DataFrame, column_name: str, data_type: str) -> DataFrame:
    """Add the raw timestamp value as `column_name`, or null if it is not of `data_type`."""
    schema_ddl = (
        f"commit struct<committer: struct<date: {data_type}>>, created_at {data_type}"
    )
    return (
        with_json(records, schema_ddl)
        .withColumn(column_name, record_time())
        .drop(JSON_COLUMN)
    )


def replay_dead_letters(records: DataFrame, topics: Topics) -> None:
    """Insert repairable `records`, from the dead letters or the raw feed, into their topics.

    Records already in a topic are skipped, so the replay is idempotent.
    """
    recovered = materialize(repair_times(classify_routes(records, topics.routes)))

    def insert_recovered(topic: str) -> None:
        topics.dataset(topic).insert_missing(
            topics.parse(recovered, topic), ["record_id"]
        )

    # Collects at most one row per route.
    affected_topics = recovered.select("topic").distinct().collect()
    write_concurrently(
        topics.spark, [partial(insert_recovered, row.topic) for row in affected_topics]
    )


def backfill_topic(feed: DataFrame, route: Route, output: str) -> DataFrame:
    """Backfill the topic for `route` with the first delivery of each event in the stored feed.

    Invalid records go to the dead letters. Records already in the outputs are skipped. Returns
    the topic with each event's number of `deliveries` in `feed`.
    """
    topics = Topics(feed.sparkSession, output, [route._replace(wired=True)])
    records = classify_routes(feed, topics.routes)
    delivery_count = F.count("*").alias("deliveries")
    events = materialize(
        first_per_key(
            topics.parse(records, route.topic),
            ["entity_id"],
            ARRIVAL_ORDER,
            delivery_count,
        )
    )
    dataset = topics.dataset(route.topic)
    dataset.insert_missing(events, ["entity_id"])
    topics.dead_letters.insert_missing(quarantine_malformed(records), ["record_id"])
    return dataset.read().join(
        events.select("entity_id", "deliveries"), "entity_id", "left"
    )
