"""Parse the raw feed into flat, typed tables.

Each parser reads a body once and extracts only the fields it needs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from repotide.feed.routing import (
    COMMIT_ROUTE,
    PUSH_ROUTE,
    Route,
    classify_records,
    is_published,
    filter_by_routes,
)
from repotide.functions.counts import coalesce_empty_array
from repotide.functions.events import is_large_push
from repotide.sources.schemas import FILE_FIELDS

# Payload fields whose id identifies the event's subject, most specific first.
SUBJECTS = (
    "comment",
    "pull_request",
    "issue",
    "deployment",
    "release",
    "forkee",
    "member",
    "team",
)

_COMMIT_FIELDS = f"""
    _id struct<oid: string>, url string, author struct<login: string>,
    commit struct<
        author: struct<email: string>, committer: struct<name: string, email: string>,
        message: string, verification: struct<verified: boolean>
    >,
    parents array<struct<sha: string>>, files array<struct<{FILE_FIELDS}>>
"""

_PUSH_FIELDS = """
    repo struct<name: string>,
    payload struct<push_id: bigint, size: int, commits: array<struct<sha: string>>>
"""

_EVENT_FIELDS = f"""
    repo struct<id: bigint, name: string>, actor struct<login: string>, org struct<login: string>,
    payload struct<
        action: string, push_id: bigint,
        {", ".join(f"{subject}: struct<id: bigint>" for subject in SUBJECTS)}
    >
"""


def parse_commits(feed: DataFrame) -> DataFrame:
    """Parse valid commit records into typed columns."""
    empty_file_struct = F.from_json(F.lit("{}"), f"struct<{FILE_FIELDS}>")
    files = F.transform(
        coalesce_empty_array("json.files"),
        lambda file: F.coalesce(file, empty_file_struct),
    )
    return _get_valid_records(feed, [COMMIT_ROUTE], _COMMIT_FIELDS).select(
        "record_id",
        "json._id.oid",
        F.col("entity_id").alias("sha"),
        "json.url",
        F.col("json.author.login").alias("author_login"),
        F.col("json.commit.author.email").alias("author_email"),
        F.col("json.commit.committer.name").alias("committer_name"),
        F.col("json.commit.committer.email").alias("committer_email"),
        F.col("event_time").alias("committer_date"),
        "json.commit.message",
        "json.commit.verification.verified",
        coalesce_empty_array("json.parents.sha").alias("parent_shas"),
        files.alias("files"),
    )


def parse_pushes(feed: DataFrame) -> DataFrame:
    """Parse valid push records, selecting only the columns needed for enrichment."""
    size = F.col("json.payload.size")
    return _get_valid_records(feed, [PUSH_ROUTE], _PUSH_FIELDS).select(
        "record_id",
        F.col("json.repo.name").alias("repo_name"),
        "json.payload.push_id",
        size.alias("commit_size"),
        F.col("event_time").alias("created_at"),
        coalesce_empty_array("json.payload.commits.sha").alias("shas"),
        is_large_push(size).alias("is_large"),
    )


def parse_events(feed: DataFrame, routes: Sequence[Route]) -> DataFrame:
    """Parse valid event records from `routes` into a single activity table."""
    subject_id_columns = [f"json.payload.{subject}.id" for subject in SUBJECTS]
    return _get_valid_records(feed, routes, _EVENT_FIELDS).select(
        "record_id",
        "topic",
        F.col("entity_id").alias("event_id"),
        F.col("event_time").alias("created_at"),
        F.col("json.repo.id").alias("repo_id"),
        F.col("json.repo.name").alias("repo_name"),
        F.col("json.actor.login").alias("actor_login"),
        F.col("json.org.login").alias("org_login"),
        "json.payload.action",
        F.coalesce(*subject_id_columns, "json.payload.push_id").alias("subject_id"),
    )


def _get_valid_records(
    feed: DataFrame, routes: Sequence[Route], schema_ddl: str
) -> DataFrame:
    records = classify_records(
        filter_by_routes(feed, routes), routes, StructType.fromDDL(schema_ddl)
    )
    return records.filter(is_published())
