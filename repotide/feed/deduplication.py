"""Streaming job that deduplicates events and commits in the at-least-once feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repotide.feed.routing import commit_or_event, read_event_feed
from repotide.functions.json_values import JSON_COLUMN, with_json
from repotide.sinks.dataset import Dataset
from repotide.sources.schemas import FEED_RECORDS_SCHEMA
from repotide.streaming.first_deliveries import FirstDeliveryDeduplicator
from repotide.streaming.runner import RunOptions, run_job


def with_entity_key(feed: DataFrame) -> DataFrame:
    """Add `entity_key`: the commit URL or event id, null if it or the routing key is missing."""
    key = F.when(F.col("routing_key").isNotNull(), commit_or_event("url", "id"))
    return (
        with_json(feed, "url string, id string")
        .withColumn("entity_key", key)
        .drop(JSON_COLUMN)
    )


def deduplicated_dataset(spark: SparkSession, output: str) -> Dataset:
    """Return the dataset of deduplicated records, a drop-in replacement for the raw feed."""
    return Dataset(
        spark, f"{output}/records", f"{FEED_RECORDS_SCHEMA}, entity_key string"
    )


def run_feed_deduplication(
    spark: SparkSession,
    feed: str,
    output: str,
    checkpoint: str,
    options: RunOptions = RunOptions(),
) -> None:
    """Keep the first delivery of each event and commit, and quarantine records without an id.

    Writes `OUTPUT/records`, which other jobs can read as their feed, and `OUTPUT/dead_letters`.
    """
    records = with_entity_key(read_event_feed(spark, feed, options.files_per_batch))
    deduplicated = deduplicated_dataset(spark, output)
    dead_letters = Dataset(spark, f"{output}/dead_letters", FEED_RECORDS_SCHEMA)

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        has_key = F.col("entity_key").isNotNull()
        deduplicated.append(batch_df.filter(has_key), batch_id)
        dead_letters.append(batch_df.filter(~has_key), batch_id)

    deduplicator = FirstDeliveryDeduplicator(
        records, ["routing_key", "entity_key"], write_batch, checkpoint
    )
    run_job([[deduplicator.intake]], checkpoint, options, deduplicator.advance)
