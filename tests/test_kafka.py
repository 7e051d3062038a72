"""Tests for Kafka URL parsing and message conversion. No broker is required."""

from __future__ import annotations

import pytest

from repotide.streaming.kafka import to_feed_records, build_broker_options
from tests.support.compare import collect_sorted_rows
from tests.support.tables import at, make_df


def test_parses_brokers_and_topic_from_url():
    brokers = "a.example:9092,b.example:9092"
    options = build_broker_options(f"kafka://{brokers}/raw.feed", "subscribe")
    assert options == {"kafka.bootstrap.servers": brokers, "subscribe": "raw.feed"}
    with pytest.raises(ValueError, match="not an address"):
        build_broker_options("kafka://a.example:9092", "topic")


def test_converts_messages_to_feed_records_with_unique_ids_in_offset_order(spark):
    messages = [
        (b"evt.push.insert", '{"id":"é"}'.encode(), 0, 7, at()),
        (None, None, 3, 7, at()),
        (b"", b"", 0, 8, at(1)),
    ]
    schema = (
        "key binary, value binary, partition int, offset bigint, timestamp timestamp"
    )
    records_df = to_feed_records(spark.createDataFrame(messages, schema))
    assert records_df.dtypes == make_df(spark, "feed_records", []).dtypes
    assert len(set(collect_sorted_rows(records_df, "record_id"))) == 3
    assert [record[1:] for record in collect_sorted_rows(records_df)] == [
        (at(), "evt.push.insert", '{"id":"é"}'),
        (at(), None, None),
        (at(1), "", ""),
    ]
