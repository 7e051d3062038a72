"""Lossless archive of the raw feed: compressed dumps partitioned by day and topic, with a manifest."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repotide.feed.routing import load_routes, read_event_feed, route_events
from repotide.functions.counts import coalesce_zero, sums
from repotide.functions.times import utc_day
from repotide.sinks.dataset import Dataset
from repotide.sinks.keyed_table import KeyedTable
from repotide.sources.schemas import FEED_RECORDS_SCHEMA
from repotide.streaming.runner import RunOptions, Step, run_job

DUMP_KEY = ["arrival_day", "topic"]
MANIFEST_SCHEMA = """
    arrival_day date, topic string, records bigint, null_bodies bigint, body_bytes bigint,
    first_arrived_at timestamp, last_arrived_at timestamp, checksum bigint
"""


def run_feed_archive(
    spark: SparkSession,
    feed: str,
    routes: str,
    output: str,
    checkpoint: str,
    options: RunOptions = RunOptions(),
) -> None:
    """Archive every raw record unchanged, partitioned by arrival day and topic.

    Writes `OUTPUT/dumps` and updates the `OUTPUT/manifest` table. Records without a route go to the
    topic `unknown`.
    """
    records = read_event_feed(spark, feed, options.files_per_batch)
    routed = route_events(records, load_routes(spark, routes)).select(
        *records.columns,
        utc_day("arrived_at").alias("arrival_day"),
        F.coalesce("topic", F.lit("unknown")).alias("topic"),
    )
    run_job(
        [[Step("dumps", routed, FeedArchive(spark, output).add)]], checkpoint, options
    )


def verify_feed_archive(spark: SparkSession, output: str) -> None:
    """Validate all dumps against the manifest, and raise an error listing any mismatches."""
    # Safe to collect: at most one row per day and topic.
    if mismatches := sorted(
        FeedArchive(spark, output).differences().select(DUMP_KEY).collect()
    ):
        dump_names = ", ".join(f"{day}/{topic}" for day, topic in mismatches)
        raise ValueError(f"these dumps differ from the manifest: {dump_names}")


class FeedArchive:
    """Stores each dump as Parquet files under `dumps/*/arrival_day=DAY/topic=TOPIC`, across batches."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.manifest = KeyedTable(
            spark, f"{output}/manifest", MANIFEST_SCHEMA, DUMP_KEY
        )
        schema = f"{FEED_RECORDS_SCHEMA}, arrival_day date, topic string"
        self._dumps = Dataset(spark, f"{output}/dumps", schema)

    def add(self, records: DataFrame, batch_name: str) -> None:
        """Write a batch and upsert manifest entries computed from the input, not from the dumps."""
        writer = records.write.partitionBy(DUMP_KEY).option("compression", "zstd")
        self._dumps.publish(batch_name, writer.parquet)
        self.manifest.upsert(
            _merged(_to_manifest_entries(records).unionByName(self.manifest.read())),
            batch_name,
        )

    def restore(self, day: date, topic: str) -> DataFrame:
        """Return the original feed records for one day and topic, reading only that partition."""
        partition_filter = (F.col("arrival_day") == day) & (F.col("topic") == topic)
        return self._records().filter(partition_filter).drop(*DUMP_KEY)

    def differences(self) -> DataFrame:
        """Return the dumps whose recomputed entry (`found`) differs from the manifest (`listed`)."""
        expected = self.manifest.read().select(*DUMP_KEY, F.struct("*").alias("listed"))
        actual = _merged(_to_manifest_entries(self._records())).select(
            *DUMP_KEY, F.struct("*").alias("found")
        )
        return expected.join(actual, DUMP_KEY, "full").filter(
            ~F.col("listed").eqNullSafe(F.col("found"))
        )

    def _records(self) -> DataFrame:
        self._dumps.create()
        reader = self._dumps.spark.read.schema(self._dumps.schema)
        return reader.parquet(self._dumps.path).select(*self._dumps.schema.names)


def _to_manifest_entries(records: DataFrame) -> DataFrame:
    """Convert each record to a single-record manifest entry."""
    return records.select(
        *DUMP_KEY,
        F.lit(1).alias("records"),
        F.col("body").isNull().cast("long").alias("null_bodies"),
        coalesce_zero(F.octet_length("body")).alias("body_bytes"),
        F.col("arrived_at").alias("first_arrived_at"),
        F.col("arrived_at").alias("last_arrived_at"),
        coalesce_zero(F.crc32("body")).alias("checksum"),
    )


def _merged(entries: DataFrame) -> DataFrame:
    # Sum as a decimal, since a bigint would overflow at a few billion records.
    checksum = F.sum(F.col("checksum").cast("decimal(18,0)")) % (1 << 32)
    return entries.groupBy(DUMP_KEY).agg(
        *sums("records", "null_bodies", "body_bytes"),
        F.min("first_arrived_at").alias("first_arrived_at"),
        F.max("last_arrived_at").alias("last_arrived_at"),
        checksum.cast("long").alias("checksum"),
    )
