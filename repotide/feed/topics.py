"""Mirror outputs: one typed dataset per topic, plus a dead-letter dataset."""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from repotide.feed.routing import Route, is_published
from repotide.feed.schemas import body_schema
from repotide.functions.json_values import JSON_COLUMN, with_json
from repotide.sinks.dataset import Dataset
from repotide.sources.schemas import DELIVERY_SCHEMA, FEED_RECORDS_SCHEMA

# Envelope columns that precede the body columns in every topic. `repair` records how a replayed
# record's timestamp was recovered, and is null for all other records.
ENVELOPE_SCHEMA = f"{DELIVERY_SCHEMA}, topic string, entity_id string, event_time timestamp, repair string"

DEAD_LETTERS_SCHEMA = f"{FEED_RECORDS_SCHEMA}, topic string, outcome string"


def parse_typed(records: DataFrame, schema: StructType) -> DataFrame:
    """Return each classified record's envelope columns, then its body parsed with `schema`.

    Bodies already parsed during classification are reused.
    """
    parsed = records if JSON_COLUMN in records.columns else with_json(records, schema)
    repair = (
        F.col("repair") if "repair" in records.columns else F.lit(None).cast("string")
    )
    envelope_columns = ["record_id", "arrived_at", "topic", "entity_id", "event_time"]
    typed = parsed.select(*envelope_columns, repair.alias("repair"), "json.*")
    # Overwrite the body's timestamp with the envelope's event time, which may have been repaired.
    event_time = F.col("event_time")
    if "commit" in schema.names:
        return typed.withColumn(
            "commit", F.col("commit").withField("committer.date", event_time)
        )
    return typed.withColumn("created_at", event_time)


def quarantine_malformed(records: DataFrame) -> DataFrame:
    """Return classified records that cannot be published, with the raw body and failure reason."""
    columns = ["record_id", "arrived_at", "routing_key", "body", "topic", "outcome"]
    return records.filter(~is_published()).select(*columns)


class Topics:
    """The datasets under a mirror's output location: `topics/NAME` and `dead_letters`."""

    def __init__(
        self, spark: SparkSession, output: str, routes: Sequence[Route]
    ) -> None:
        self.spark = spark
        self.routes = routes
        self.dead_letters = Dataset(
            spark, f"{output}/dead_letters", DEAD_LETTERS_SCHEMA
        )
        self._folder = f"{output}/topics"

    def dataset(self, topic: str) -> Dataset:
        """Return the typed dataset for `topic`."""
        schema = StructType(
            [*StructType.fromDDL(ENVELOPE_SCHEMA), *self._body_schema(topic)]
        )
        return Dataset(self.spark, f"{self._folder}/{quote(topic, safe='')}", schema)

    def parse(self, records: DataFrame, topic: str) -> DataFrame:
        """Parse the classified `records` published to `topic` into that topic's dataset schema."""
        topic_records = records.filter(is_published() & (F.col("topic") == topic))
        return parse_typed(topic_records, self._body_schema(topic)).to(
            self.dataset(topic).schema
        )

    def envelopes(self) -> DataFrame:
        """Read the envelope columns of every record across all topics."""
        return Dataset(self.spark, self._folder, ENVELOPE_SCHEMA).read()

    def _body_schema(self, topic: str) -> StructType:
        return body_schema(
            route.routing_key for route in self.routes if route.topic == topic
        )
