"""Tests for the mirror's typed topics and dead letters, and the batch jobs that append to them.

All record bodies, including the malformed ones, are synthetic.
"""

from __future__ import annotations

import json
import zlib
from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from repotide.activity.queries import release_cadence
from repotide.feed import archive, catalog, deduplication, queries, repair
from repotide.feed.flattening import TABLE_MAPPINGS, run_topic_flattening
from repotide.feed.mirror import run_mirror
from repotide.feed.routing import (
    MAX_BODY_BYTES,
    PUSH_ROUTE,
    classify_records,
    load_routes,
)
from repotide.feed.schema_drift import build_field_inventory
from repotide.feed.topics import Topics
from repotide.sinks.counters import Counters
from repotide.sources.tables import read_table, get_table_path
from repotide.streaming.runner import RUN_TO_COMPLETION
from tests.support.compare import collect_sorted_rows
from tests.support.crowded import ROUTES
from tests.support.tables import add_file, at, make_df, write_tables

PUSH = "evt.push.insert"
WATCH = "evt.watch.insert"


def event(
    event_id: str, created_at: object = "2024-03-04T00:00:00Z", **overrides: object
) -> str:
    body = {
        "id": event_id,
        "repo": {"name": "acme/app"},
        "created_at": created_at,
        **overrides,
    }
    return json.dumps(body, ensure_ascii=False)


def records(*keyed_bodies: tuple) -> list[dict]:
    return [
        {
            "record_id": record_id,
            "arrived_at": at(record_id),
            "routing_key": key,
            "body": body,
        }
        for record_id, (key, body) in enumerate(keyed_bodies)
    ]


def to_feed_value(value: object) -> object:
    """Convert a typed value to its feed representation, dropping null and empty-object fields."""
    if isinstance(value, dict):
        fields = (
            (key, field) for key, field in value.items() if field not in (None, {})
        )
        return {
            "$oid" if key == "oid" else key: to_feed_value(field)
            for key, field in fields
        }
    if isinstance(value, list):
        return [to_feed_value(item) for item in value]
    return f"{value:%Y-%m-%dT%H:%M:%SZ}" if hasattr(value, "tzinfo") else value


@pytest.fixture(scope="module")
def mirrored(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("mirror")
    rows = records(
        (PUSH, event("1")),
        (PUSH, event("2", "2024-03-04T03:00:00+02:00", payload={"size": 3})),
        (PUSH, event("3", 1709510400001)),
        (PUSH, event("4", "yesterday")),
        (PUSH, "<html>"),
        (WATCH, event("5")),
        (WATCH, event("5")),
        (WATCH, "{}"),
    )
    feed = add_file(base_dir, "feed_records", rows)
    routes = add_file(base_dir, "feed_routes", ROUTES)
    output = str(base_dir / "output")
    run_mirror(
        spark, feed, routes, output, str(base_dir / "checkpoint"), RUN_TO_COMPLETION
    )
    return feed, routes, output, Topics(spark, output, load_routes(spark, routes))


@pytest.fixture(scope="module")
def sample_mirror(spark, sample_tables, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("sample")
    feed, routes = (
        get_table_path(sample_tables, table)
        for table in ("feed_records", "feed_routes")
    )
    run_mirror(
        spark,
        feed,
        routes,
        str(output_dir),
        str(output_dir / "checkpoint"),
        RUN_TO_COMPLETION,
    )
    return (
        dict(collect_sorted_rows(pq.read_table(feed), "record_id", "body")),
        routes,
        output_dir,
    )


def test_body_size_limit_is_measured_in_bytes(spark):
    remaining_bytes = MAX_BODY_BYTES - len(event("1", note=""))
    bodies = [
        (PUSH, event("1", note=char.rjust(remaining_bytes))) for char in ("e", "é")
    ]
    classified_df = classify_records(
        make_df(spark, "feed_records", records(*bodies)), [PUSH_ROUTE]
    )
    assert collect_sorted_rows(classified_df.select("record_id", "outcome")) == [
        (0, "published"),
        (1, "oversize"),
    ]


def test_topics_preserve_all_body_fields_and_use_zstd(spark, sample_mirror):
    bodies, routes, output = sample_mirror
    topic_dirs = list((output / "topics").iterdir())
    enabled_topics = {
        route.topic for route in load_routes(spark, routes) if route.wired
    }
    assert {topic_dir.name for topic_dir in topic_dirs} == enabled_topics
    for file in output.glob("topics/*/*/*.parquet"):
        assert ".zstd." in file.name
        table = pq.ParquetFile(file).read()
        body_columns = table.column_names[table.column_names.index("_id") :]
        for row in table.to_pylist():
            typed_body = {name: row[name] for name in body_columns}
            assert to_feed_value(typed_body) == to_feed_value(
                json.loads(bodies[row["record_id"]])
            )


def test_topic_flattening_produces_queryable_tables(spark, sample_mirror, tmp_path):
    bodies, routes, mirror_dir = sample_mirror
    tables_dir = str(tmp_path / "tables")
    run_topic_flattening(
        spark,
        str(mirror_dir),
        routes,
        tables_dir,
        str(tmp_path / "state"),
        RUN_TO_COMPLETION,
    )
    published = collect_sorted_rows(
        Topics(spark, str(mirror_dir), []).envelopes(), "topic", "record_id"
    )
    topic_by_key = {
        route.routing_key: route.topic for route in load_routes(spark, routes)
    }

    def get_published_bodies(table):
        topics = {topic_by_key[key] for key in TABLE_MAPPINGS[table].routing_keys}
        return [
            json.loads(bodies[record_id])
            for topic, record_id in published
            if topic in topics
        ]

    for table in TABLE_MAPPINGS:
        assert read_table(spark, tables_dir, table).toArrow().num_rows == len(
            get_published_bodies(table)
        )
    expected_comments = [
        (
            int(body["id"]),
            body["repo"]["id"],
            thread.get("id"),
            comment.get("commit_id"),
        )
        for body in get_published_bodies("comment_events")
        for comment in [body["payload"]["comment"]]
        for thread in [
            body["payload"].get("issue") or body["payload"].get("pull_request", {})
        ]
    ]
    comments_df = read_table(spark, tables_dir, "comment_events")
    assert collect_sorted_rows(
        comments_df, "event_id", "repo_id", "thread_id", "commit_sha"
    ) == sorted(expected_comments)
    tags = {
        body["payload"].get("release", {}).get("tag_name")
        for body in get_published_bodies("ref_events")
    }
    assert {
        tag for (tag,) in collect_sorted_rows(release_cadence(spark, tables_dir), "tag")
    } == tags - {None}


def test_dead_letters_preserve_raw_body(mirrored):
    *_, topics = mirrored
    dead_letters = collect_sorted_rows(
        topics.dead_letters.read(), "record_id", "outcome", "body"
    )
    outcomes = [outcome for _, outcome, _ in dead_letters]
    assert outcomes == 3 * ["invalid"] + ["malformed"] + 3 * ["unrouted"]
    assert dead_letters[3] == (4, "malformed", "<html>")


def test_replay_publishes_repaired_records_idempotently(spark, mirrored):
    _, routes, output, topics = mirrored
    for _ in range(2):
        repair.run_dead_letter_replay(spark, routes, output)
    pushes_df = (
        topics.dataset("push")
        .read()
        .select("id", "created_at", "repair", "payload.size")
    )
    assert collect_sorted_rows(pushes_df) == [
        ("1", at(), None, None),
        ("2", at(hours=1), "offset", 3),
        ("3", at(milliseconds=1), "millis", None),
    ]


def test_backfill_adds_each_watch_event_once(spark, mirrored):
    feed, _, output, topics = mirrored
    for _ in range(2):
        repair.run_watch_backfill(spark, feed, output)
    assert collect_sorted_rows(topics.dataset("watch").read(), "record_id", "id") == [
        (5, "5")
    ]
    assert collect_sorted_rows(topics.dead_letters.read(), "body").count(("{}",)) == 1


def test_deduplication_keeps_first_delivery_and_dead_letters_missing_keys(
    spark, tmp_path
):
    original = event("1")
    modified_duplicate = event("1", note="again")
    rows = records(
        (PUSH, original),
        (PUSH, modified_duplicate),
        (WATCH, original),
        (None, original),
        (PUSH, "{}"),
    )
    feed = add_file(tmp_path, "feed_records", rows[::-1])
    output = str(tmp_path / "output")
    deduplication.run_feed_deduplication(
        spark, feed, output, f"{tmp_path}/state", RUN_TO_COMPLETION
    )
    deduplicated_df = deduplication.deduplicated_dataset(spark, output).read()
    assert collect_sorted_rows(deduplicated_df, "record_id", "body") == [
        (0, original),
        (2, original),
    ]
    dead_letters_df = spark.read.parquet(f"{output}/dead_letters")
    assert collect_sorted_rows(dead_letters_df, "record_id", "body") == [
        (3, original),
        (4, "{}"),
    ]


def test_extra_fields_may_be_large_or_deeply_nested(spark):
    nested_array = "[" * 1200 + '"]"' + "]" * 1200
    valid_fields = [
        '"n": ' + "7" * 1200,
        f'"d": {nested_array}',
        f'"{"k" * 60_000}": true',
    ]
    malformed_fields = [
        f'"d": {nested_array.replace(chr(34), "")}',
        '"d": ' + "[" * 1200 + "?" + "]" * 1200,
    ]
    bodies = [
        f"{event('1')[:-1]}, {field}}}" for field in valid_fields + malformed_fields
    ]
    feed_df = make_df(
        spark, "feed_records", records(*((PUSH, body) for body in bodies))
    )

    outcomes = collect_sorted_rows(
        classify_records(feed_df, [PUSH_ROUTE]), "record_id", "outcome"
    )
    assert [outcome for _, outcome in outcomes] == 3 * ["published"] + 2 * ["malformed"]
    inventory = set(
        collect_sorted_rows(
            build_field_inventory(feed_df), "path", "json_type", "records"
        )
    )
    assert inventory >= {
        ("id", "string", 3),
        ("n", "number", 1),
        ("k" * 60_000, "boolean", 1),
    }
    assert ("d" + "[]" * 1200, "string", 1) in inventory


@pytest.mark.parametrize(
    ("query", "key"),
    [
        (queries.parse_push_records, PUSH),
        (queries.parse_commit_records, "ent.commits.insert"),
    ],
)
def test_parsing_quarantines_malformed_and_invalid_records(spark, tmp_path, query, key):
    rows = records((key, "<html>"), (key, "{}"), (WATCH, "<html>"))
    quarantine_dir = str(tmp_path / "quarantine")
    assert (
        query(spark, write_tables(tmp_path, feed_records=rows), quarantine_dir).count()
        == 0
    )
    quarantined = collect_sorted_rows(
        spark.read.parquet(quarantine_dir), "record_id", "body", "outcome"
    )
    assert quarantined == [(0, "<html>", "malformed"), (1, "{}", "invalid")]


def test_archive_restores_dump_and_detects_missing_file(spark, tmp_path):
    bodies = [None, "", "two\nlines", "ü", "ü"]
    rows = records(
        *((PUSH, body) for body in bodies), (None, "a"), (WATCH, "b"), (PUSH, "c")
    )
    rows[-1]["arrived_at"] = at(days=1)
    for file_rows in (rows[1::2], rows[::2]):
        feed = add_file(tmp_path, "feed_records", file_rows)
    routes = add_file(tmp_path, "feed_routes", ROUTES)
    output = str(tmp_path / "output")
    options = replace(RUN_TO_COMPLETION, files_per_batch=1)
    for _ in range(2):
        archive.run_feed_archive(
            spark, feed, routes, output, str(tmp_path / "state"), options
        )

    feed_archive = archive.FeedArchive(spark, output)
    day = at().date()
    checksum = sum(zlib.crc32((body or "").encode()) for body in bodies) % 2**32
    assert collect_sorted_rows(feed_archive.manifest.read()) == [
        (day, "push", 5, 1, 13, at(0), at(4), checksum),
        (day, "unknown", 1, 0, 1, at(5), at(5), zlib.crc32(b"a")),
        (day, "watch", 1, 0, 1, at(6), at(6), zlib.crc32(b"b")),
        (at(days=1).date(), "push", 1, 0, 1, at(days=1), at(days=1), zlib.crc32(b"c")),
    ]
    assert collect_sorted_rows(feed_archive.restore(day, "push")) == [
        tuple(row.values()) for row in rows[:5]
    ]
    archive.verify_feed_archive(spark, output)
    next(tmp_path.glob("output/dumps/*/*/topic=watch/*.parquet")).unlink()
    with pytest.raises(ValueError, match=f"{day}/watch"):
        archive.verify_feed_archive(spark, output)


def test_catalog_routes_invalid_events_to_dead_letters(spark, tmp_path):
    archived_event = event(
        "1", repo={"id": 5, "name": "acme/app"}, payload={"action": "archived"}
    )
    key = "evt.repository.insert"
    rows = records(
        (key, archived_event),
        (key, archived_event),
        (key, event("2")),
        (key, None),
        (None, ""),
    )
    feed = add_file(tmp_path, "feed_records", rows)
    output = str(tmp_path / "output")
    route = {"routing_key": key, "topic": "repository", "wired": True}
    routes = add_file(tmp_path, "feed_routes", [route])
    catalog.run_repo_catalog(
        spark, feed, routes, output, str(tmp_path / "state"), RUN_TO_COMPLETION
    )

    expected_entry = (5, "acme/app", None, 1, at(), at(), None, at(), None)
    assert collect_sorted_rows(catalog.repo_catalog(spark, output)) == [expected_entry]
    dead_letters_df = spark.read.parquet(f"{output}/dead_letters")
    assert collect_sorted_rows(dead_letters_df, "record_id", "body") == [
        (2, event("2")),
        (3, None),
    ]
    assert Counters(spark, output).totals() == {"unusable_records": 2}
