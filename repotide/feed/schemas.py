"""Schemas for the feed's commit and event bodies."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql.types import StructType

from repotide.feed.routing import COMMIT_ROUTE
from repotide.functions.json_values import merged_schema
from repotide.sources.schemas import (
    COMMIT_WITHOUT_FILES_SCHEMA,
    FILE_FIELDS,
    PUSH_PAYLOAD_FIELDS,
)

COMMIT_BODY_SCHEMA = (
    f"{COMMIT_WITHOUT_FILES_SCHEMA}, files array<struct<{FILE_FIELDS}, patch: string>>"
)

EVENT_BODY_SCHEMA = """
    _id struct<oid: string>, id string, type string, actor struct<id: bigint, login: string>,
    repo struct<id: bigint, name: string>, org struct<login: string>, public boolean,
    created_at timestamp
"""

_ACTION_FIELD = "action: string"
_REF_FIELDS = "ref: string, ref_type: string"
_THREAD_FIELDS = "id: bigint, number: int, title: string"
_COMMENT_FIELDS = "id: bigint, body: string"
_DEPLOYMENT_FIELD = "deployment: struct<id: bigint, sha: string, environment: string>"
_MEMBER_FIELD = "member: struct<id: bigint, login: string>"
_TEAM_FIELD = "team: struct<id: bigint, name: string>"

# Payload fields for each event routing key.
PAYLOAD_SCHEMAS = {
    "evt.commitcomment.insert": f"comment: struct<{_COMMENT_FIELDS}, commit_id: string>",
    "evt.create.insert": f"{_REF_FIELDS}, repository_id: bigint",
    "evt.delete.insert": _REF_FIELDS,
    "evt.deployment.insert": _DEPLOYMENT_FIELD,
    "evt.deploymentstatus.insert": f"{_DEPLOYMENT_FIELD}, deployment_status: struct<state: string>",
    "evt.fork.insert": "forkee: struct<id: bigint, full_name: string>",
    "evt.gollum.insert": "pages: array<struct<page_name: string, action: string>>",
    "evt.issuecomment.insert": (
        f"{_ACTION_FIELD}, issue: struct<{_THREAD_FIELDS}>, comment: struct<{_COMMENT_FIELDS}>"
    ),
    "evt.issues.insert": f"{_ACTION_FIELD}, issue: struct<{_THREAD_FIELDS}>",
    "evt.member.insert": f"{_ACTION_FIELD}, {_MEMBER_FIELD}",
    "evt.membership.insert": f"{_ACTION_FIELD}, {_MEMBER_FIELD}, {_TEAM_FIELD}",
    "evt.pagebuild.insert": "build: struct<status: string>",
    "evt.pullrequest.insert": f"{_ACTION_FIELD}, pull_request: struct<{_THREAD_FIELDS}, merged: boolean>",
    "evt.pullrequestreviewcomment.insert": (
        f"{_ACTION_FIELD}, pull_request: struct<{_THREAD_FIELDS}>, comment: struct<{_COMMENT_FIELDS}, path: string>"
    ),
    "evt.push.insert": f"{PUSH_PAYLOAD_FIELDS}, repository_id: bigint",
    "evt.release.insert": f"{_ACTION_FIELD}, release: struct<id: bigint, tag_name: string>",
    "evt.repository.insert": _ACTION_FIELD,
    "evt.status.insert": "sha: string, state: string",
    "evt.teamadd.insert": _TEAM_FIELD,
    "evt.watch.insert": _ACTION_FIELD,
}


def body_schema(routing_keys: Iterable[str]) -> StructType:
    """Return the body schema for a topic that receives `routing_keys`.

    Events without an entry in `PAYLOAD_SCHEMAS` have only the common event fields.
    """
    payload_schema = StructType()
    for key in routing_keys:
        if key == COMMIT_ROUTE.routing_key:
            return StructType.fromDDL(COMMIT_BODY_SCHEMA)
        if key in PAYLOAD_SCHEMAS:
            payload_schema = merged_schema(
                payload_schema, StructType.fromDDL(f"struct<{PAYLOAD_SCHEMAS[key]}>")
            )
    event_schema = StructType.fromDDL(EVENT_BODY_SCHEMA)
    return (
        event_schema.add("payload", payload_schema)
        if payload_schema.fields
        else event_schema
    )


def feed_schema(routing_keys: Iterable[str]) -> StructType:
    """Merge the body schemas of all `routing_keys` so a mixed feed can be parsed in one pass."""
    return reduce(
        merged_schema, (body_schema([key]) for key in routing_keys), StructType()
    )
