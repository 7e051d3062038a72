"""Kafka feed source and output sink, with topics addressed as `kafka://host:9092/topic`.

Both require Spark's Kafka connector (`spark-sql-kafka-0-10`) on the classpath.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repotide.indexing.documents import to_json_document
from repotide.sources.tables import read_stream
from repotide.streaming.runner import RunOptions, Step, run_job

SCHEME = "kafka://"

# Messages are compressed, and may be as large as the largest body that the mirror accepts.
PRODUCER_OPTIONS = {
    "kafka.compression.type": "gzip",
    "kafka.max.request.size": "5000000",
}

# Maximum number of messages per micro-batch when processing a backlog.
MESSAGES_PER_BATCH = 50_000_000

_PARTITION_BITS = 16


def run_publishing(
    spark: SparkSession,
    dataset: str,
    topic: str,
    checkpoint: str,
    options: RunOptions = RunOptions(),
) -> None:
    """Publish the rows another job appends to a Parquet dataset to a Kafka topic as JSON.

    The dataset must already contain a batch. Delivery is at-least-once: replayed batches are resent.
    """
    sink_options = {**build_broker_options(topic, "topic"), **PRODUCER_OPTIONS}
    schema = spark.read.option("recursiveFileLookup", True).parquet(dataset).schema
    messages = to_json_document(
        read_stream(spark, dataset, schema, options.files_per_batch)
    )

    def write_batch(batch_df: DataFrame, _: str) -> None:
        batch_df.write.format("kafka").options(**sink_options).save()

    run_job(
        [[Step("messages", messages.toDF("value"), write_batch)]], checkpoint, options
    )


def read_kafka_feed(spark: SparkSession, address: str) -> DataFrame:
    """Stream raw feed records from the topic at `address`, starting at the earliest offsets."""
    reader = spark.readStream.format("kafka").options(
        **build_broker_options(address, "subscribe")
    )
    rate_limited_reader = reader.options(
        startingOffsets="earliest", maxOffsetsPerTrigger=MESSAGES_PER_BATCH
    )
    return to_feed_records(rate_limited_reader.load())


def to_feed_records(messages: DataFrame) -> DataFrame:
    """Convert Kafka messages to raw feed records, using the message key as the routing key."""
    return messages.select(
        (F.shiftleft("offset", _PARTITION_BITS) + F.col("partition")).alias(
            "record_id"
        ),
        F.col("timestamp").alias("arrived_at"),
        F.col("key").cast("string").alias("routing_key"),
        F.col("value").cast("string").alias("body"),
    )


def build_broker_options(address: str, topic_option: str) -> dict[str, str]:
    """Parse `address` into the Kafka connector's broker and topic options."""
    match = re.fullmatch(rf"{SCHEME}([^/]+)/([\w.-]+)", address)
    if not match:
        raise ValueError(f"{address!r} is not an address like {SCHEME}host:9092/topic")
    return {"kafka.bootstrap.servers": match[1], topic_option: match[2]}
