"""The mirror job: route each feed record to one typed topic or to the dead-letter dataset."""

from __future__ import annotations

from functools import partial
from operator import itemgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repotide.feed.routing import (
    PUBLISHED,
    classify_records,
    is_published,
    load_routes,
    read_event_feed,
)
from repotide.feed.schemas import feed_schema
from repotide.feed.topics import Topics, quarantine_malformed
from repotide.functions.json_values import JSON_COLUMN
from repotide.operators.grouping import union_all
from repotide.plans.lineage import materialize
from repotide.sinks.counters import Counters
from repotide.sinks.dataset import write_concurrently
from repotide.streaming.runner import RunOptions, Step, run_job


def run_mirror(
    spark: SparkSession,
    feed: str,
    routes: str,
    output: str,
    checkpoint: str,
    options: RunOptions = RunOptions(),
) -> None:
    """Route the raw feed into typed topics and quarantine rejected records.

    Writes `OUTPUT/topics/NAME` for each enabled route, `OUTPUT/dead_letters` with the raw body and
    outcome of all other records, and counts per topic and outcome to `OUTPUT/counters`.
    """
    topics = Topics(spark, output, load_routes(spark, routes))
    records = read_event_feed(spark, feed, options.files_per_batch)
    for topic in {route.topic for route in topics.routes if route.wired}:
        topics.dataset(topic).create()
    run_job(
        [[build_mirror_step(records, topics, Counters(spark, output))]],
        checkpoint,
        options,
    )


def build_mirror_step(feed: DataFrame, topics: Topics, counters: Counters) -> Step:
    """Build a step that fans raw records out to `topics` and counts them as `TOPIC/OUTCOME`.

    A single query writes all topics, so each body is read and parsed only once. After parsing,
    valid records keep their typed fields in place of the raw body; rejected records keep the body.
    """
    schema = feed_schema(route.routing_key for route in topics.routes if route.wired)
    records = classify_records(feed, topics.routes, schema).withColumns(
        {
            "output": F.when(is_published(), F.hash("topic")),
            "body": F.when(~is_published(), F.col("body")),
            JSON_COLUMN: F.when(is_published(), F.col(JSON_COLUMN)),
        }
    )

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        # Partition by output so that each write scans only its own records.
        partitioned = materialize(batch_df, partition_by=["output"])
        output = F.col("output")

        def write_topic(topic: str) -> None:
            topic_records = partitioned.filter(output == F.hash(F.lit(topic)))
            topics.dataset(topic).append(topics.parse(topic_records, topic), batch_id)

        # Collects at most one row per route and outcome. Start writing the largest topics first.
        counts = partitioned.groupBy("topic", "outcome").count().collect()
        counts.sort(key=itemgetter("count"), reverse=True)
        writes = [
            partial(write_topic, topic)
            for topic, outcome, _ in counts
            if outcome == PUBLISHED
        ]
        dead_letters = quarantine_malformed(partitioned.filter(output.isNull()))
        writes.append(partial(topics.dead_letters.append, dead_letters, batch_id))
        write_concurrently(partitioned.sparkSession, writes)
        counters.add(
            "mirror",
            batch_id,
            {f"{topic or '-'}/{outcome}": n for topic, outcome, n in counts},
        )

    return Step("mirror", records, write_batch)


def read_mirrored_records(spark: SparkSession, output: str) -> DataFrame:
    """Read each record's routing outcome from the mirror's topics and dead letters."""
    topics = Topics(spark, output, routes=[])
    published = topics.envelopes().withColumn("outcome", F.lit(PUBLISHED))
    return union_all([published, topics.dead_letters.read()]).select(
        "record_id", "topic", "outcome", "entity_id", "event_time"
    )
