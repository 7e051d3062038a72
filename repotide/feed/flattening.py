"""Flatten the mirror's nested topics into tables for downstream jobs and queries."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from repotide.feed.routing import COMMIT_ROUTE, load_routes
from repotide.feed.schemas import body_schema
from repotide.feed.topics import Topics
from repotide.operators.grouping import union_all
from repotide.sinks.counters import Counters
from repotide.sinks.dataset import Dataset
from repotide.sources.schemas import DELIVERY_SCHEMA, TABLES
from repotide.sources.tables import get_table_path
from repotide.streaming.runner import RunOptions, Step, run_job

logger = logging.getLogger(__name__)

# Columns missing from the feed, mapped to the queries that require them.
UNSUPPORTED_QUERIES = {
    "comment_events.thread_author_id": "developer_pagerank",
    "issue_events.labels": "issue_bug_classifier",
    "pull_request_events.association": "pull_request_merge_model",
    "ref_events.prerelease": "release_cadence",
}


class TableMapping(NamedTuple):
    """A table's source routing keys, SQL column expressions and required (non-null) columns.

    Unmapped columns are matched by name, or are null if missing from the feed.
    """

    routing_keys: Sequence[str]
    columns: Mapping[str, str]
    required: Sequence[str]


def _events(
    event_types: Sequence[str], required: Sequence[str] = (), **columns: str
) -> TableMapping:
    common_columns = {
        "event_id": "try_cast(id as bigint)",
        "repo_id": "repo.id",
        "repo_name": "repo.name",
        "actor_id": "actor.id",
        "actor_login": "actor.login",
    }
    routing_keys = [f"evt.{event_type}.insert" for event_type in event_types]
    return TableMapping(
        routing_keys,
        common_columns | columns,
        ["event_id", "type", "repo_id", *required],
    )


TABLE_MAPPINGS = {
    "commits": TableMapping([COMMIT_ROUTE.routing_key], {}, ["sha"]),
    "push_events": _events(["push"]),
    "pull_request_events": _events(
        ["pullrequest"],
        required=["pull_request_id", "number", "action"],
        pull_request_id="payload.pull_request.id",
        number="payload.pull_request.number",
        action="payload.action",
        title="payload.pull_request.title",
        merged="payload.pull_request.merged",
    ),
    "issue_events": _events(
        ["issues"],
        required=["issue_id", "number", "action"],
        issue_id="payload.issue.id",
        number="payload.issue.number",
        action="payload.action",
        title="payload.issue.title",
    ),
    "comment_events": _events(
        ["issuecomment", "pullrequestreviewcomment", "commitcomment"],
        thread_id="coalesce(payload.issue.id, payload.pull_request.id)",
        commit_sha="payload.comment.commit_id",
        body="payload.comment.body",
    ),
    "fork_events": _events(
        ["fork"], forkee_id="payload.forkee.id", forkee_name="payload.forkee.full_name"
    ),
    "ref_events": _events(
        ["create", "delete", "release"],
        required=["ref_type"],
        ref_type="if(payload.release is null, payload.ref_type, 'tag')",
        ref_name="coalesce(payload.ref, payload.release.tag_name)",
    ),
    "deployment_events": _events(
        ["deployment", "deploymentstatus"],
        required=["deployment_id"],
        deployment_id="payload.deployment.id",
        sha="payload.deployment.sha",
        environment="payload.deployment.environment",
        state="payload.deployment_status.state",
    ),
}


def run_topic_flattening(
    spark: SparkSession,
    mirror: str,
    routes: str,
    output: str,
    checkpoint: str,
    options: RunOptions = RunOptions(),
) -> None:
    """Incrementally flatten a mirror's topics into commit and event tables.

    `OUTPUT` holds the input tables for the named queries, except for `UNSUPPORTED_QUERIES`. An
    event missing a required column is skipped but remains in its topic, and is counted in
    `OUTPUT/counters` as `TABLE/left_out`.
    """
    for column, query in UNSUPPORTED_QUERIES.items():
        logger.warning(
            "the feed lacks %s, so these tables cannot serve %s", column, query
        )
    topics = Topics(spark, mirror, load_routes(spark, routes))
    steps = []
    for table, mapping in TABLE_MAPPINGS.items():
        routing_keys = mapping.routing_keys
        topic_names = sorted(
            {
                route.topic
                for route in topics.routes
                if route.routing_key in routing_keys
            }
        )
        if topic_names:
            topic_schema = StructType(
                [*StructType.fromDDL(DELIVERY_SCHEMA), *body_schema(routing_keys)]
            )
            streams = (
                topics.dataset(name).stream(topic_schema, options.files_per_batch)
                for name in topic_names
            )
            steps.append(
                _build_flattening_step(table, union_all(streams), mapping, output)
            )
    run_job([steps], checkpoint, options)


def _build_flattening_step(
    table: str, records: DataFrame, mapping: TableMapping, output: str
) -> Step:
    spark = records.sparkSession
    dataset = Dataset(spark, get_table_path(output, table), TABLES[table])

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        dataset.append(
            batch_df.dropna(subset=list(mapping.required)).to(dataset.schema), batch_id
        )
        dropped_count = batch_df.count() - dataset.read([batch_id]).count()
        Counters(spark, output).add(
            table, batch_id, {f"{table}/left_out": dropped_count}
        )

    columns = {name: F.expr(expression) for name, expression in mapping.columns.items()}
    return Step(table, records.withColumns(columns), write_batch)
