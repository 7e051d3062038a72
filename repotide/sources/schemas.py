"""DDL schemas for the input tables. Schema inference is never used."""

DELIVERY_SCHEMA = "record_id bigint, arrived_at timestamp"

FEED_RECORDS_SCHEMA = f"{DELIVERY_SCHEMA}, routing_key string, body string"

FEED_ROUTES_SCHEMA = "routing_key string, topic string, wired boolean"

_SIGNATURE_TYPE = "struct<name: string, email: string, date: timestamp>"
_ACCOUNT_TYPE = "struct<login: string, type: string>"

COMMIT_WITHOUT_FILES_SCHEMA = f"""
    _id struct<oid: string>,
    sha string,
    url string,
    commit struct<
        author: {_SIGNATURE_TYPE},
        committer: {_SIGNATURE_TYPE},
        message: string,
        tree: struct<sha: string>,
        comment_count: int,
        verification: struct<verified: boolean, reason: string, signature: string, payload: string>
    >,
    author {_ACCOUNT_TYPE},
    committer {_ACCOUNT_TYPE},
    parents array<struct<sha: string>>,
    stats struct<total: int, additions: int, deletions: int>
"""

FILE_FIELDS = "filename: string, status: string, additions: int, deletions: int"

COMMITS_SCHEMA = f"{DELIVERY_SCHEMA}, {COMMIT_WITHOUT_FILES_SCHEMA}, files array<struct<{FILE_FIELDS}>>"

PUSH_PAYLOAD_FIELDS = """
    push_id: bigint, size: int, ref: string, before: string, head: string,
    commits: array<struct<sha: string, message: string>>
"""

PUSH_EVENTS = f"""
    {DELIVERY_SCHEMA}, event_id bigint, created_at timestamp, repo_id bigint, actor_id bigint,
    actor_login string, repo struct<name: string>, payload struct<{PUSH_PAYLOAD_FIELDS}>
"""

FILES_EDITED = """array<struct<
    name: string, additions: bigint, deletions: bigint,
    added: bigint, removed: bigint, modified: bigint
>>"""

STATS_UPDATES = f"""
    {DELIVERY_SCHEMA}, collector string, hour_key string, emitted_at timestamp, total_commits bigint,
    files_edited {FILES_EDITED}
"""

SINK_FAILURES = """
    request_id bigint, attempt int, failed_at timestamp, index_name string, status_code int,
    causes array<string>, document string
"""

_EVENT = """
    event_id bigint, type string, created_at timestamp, repo_id bigint, repo_name string,
    actor_id bigint, actor_login string
"""

PULL_REQUEST_EVENTS = f"""
    {_EVENT}, pull_request_id bigint, number int, action string, title string, association string,
    draft boolean, merged boolean, additions int, deletions int, changed_files int
"""

ISSUE_EVENTS = f"""
    {_EVENT}, issue_id bigint, number int, action string, title string, body string,
    labels array<string>
"""

COMMENT_EVENTS = f"""
    {_EVENT}, thread_id bigint, thread_author_id bigint, commit_sha string, body string
"""

FORK_EVENTS = f"{_EVENT}, forkee_id bigint, forkee_name string"

REF_EVENTS = f"{_EVENT}, ref_type string, ref_name string, prerelease boolean"

DEPLOYMENT_EVENTS = (
    f"{_EVENT}, deployment_id bigint, sha string, environment string, state string"
)

TABLES = {
    "feed_records": FEED_RECORDS_SCHEMA,
    "feed_routes": FEED_ROUTES_SCHEMA,
    "commits": COMMITS_SCHEMA,
    "push_events": PUSH_EVENTS,
    "stats_updates": STATS_UPDATES,
    "sink_failures": SINK_FAILURES,
    "pull_request_events": PULL_REQUEST_EVENTS,
    "issue_events": ISSUE_EVENTS,
    "comment_events": COMMENT_EVENTS,
    "fork_events": FORK_EVENTS,
    "ref_events": REF_EVENTS,
    "deployment_events": DEPLOYMENT_EVENTS,
}
