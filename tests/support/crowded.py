"""Random tables with low-cardinality keys and timestamps, and many ties, duplicates and nulls.

All data is synthetic, including the deliberately malformed feed bodies.
"""

from __future__ import annotations

import json
import random
from collections.abc import Callable
from datetime import UTC, datetime
from typing import Any

from tests.support.tables import at

REPOS = ["hot/core"] * 4 + ["Hot/core", "myrepos/x", "ünï/çødé", "quiet/lib"]
FILENAMES = [
    *(
        "a.py",
        "b.py",
        "lib/c.c",
        "x.tar.gz",
        ".gitignore",
        "README.MD",
        "Makefile",
        "a.unknown",
    ),
    *(
        "core.c++",
        "v1.2/CHANGES",
        " pad.js ",
        "",
        "～.md",
        "\U0001f600.md",
        "cut.py\n",
        None,
    ),
]
MESSAGES = [
    *(
        "Fixes #1",
        "prefix #2",
        "CLOSED #002, resolve #3 fix #3",
        "fix #1234567890",
        "fix  #1",
    ),
    *("éfix #2x", "_fix #1", "fix #1fix #2", "Cloſe #1", 'say "hi"\nüber', ""),
]
ROUTES = [
    {"routing_key": "ent.commits.insert", "topic": "commit", "wired": True},
    {"routing_key": "evt.push.insert", "topic": "push", "wired": True},
    {"routing_key": "evt.member.insert", "topic": "member", "wired": True},
    {"routing_key": "evt.issuecomment.insert", "topic": "issue_comment", "wired": True},
    {"routing_key": "evt.public.insert", "topic": "public", "wired": True},
    {"routing_key": "evt.watch.insert", "topic": "watch", "wired": False},
]
EDGE_CASE_TIMESTAMPS = [
    *("2024-03-04T02:30:00+02:00", "2024-03-04T02:30:00-00:30", "2024-02-30T00:00:00Z"),
    *(
        "2024-03-04T24:00:00Z",
        "2024-03-04T23:59:60Z",
        "2024-03-04 09:30:00Z",
        "1709510400000",
    ),
    *(
        "2024-03-04T09:30:00.5Z",
        "2024-03-04T09:30:00Z\n",
        1709510400123,
        0,
        -1,
        4102444800001,
        1.5,
    ),
]
INVALID_VALUES = [None, 7, "7", 2.5, 21.0, True, [], {}, 2**70]


class RandomDataGenerator(random.Random):
    """Generates random rows for every input table."""

    def tables(self) -> dict[str, list[dict]]:
        return {
            "feed_records": self.deliveries(600, self.feed_record),
            "feed_routes": ROUTES,
            "commits": self.deliveries(500, self.commit),
            "push_events": self.deliveries(300, self.push),
            "stats_updates": self.deliveries(150, self.stats_update),
            "sink_failures": self.sink_failures(),
            "pull_request_events": self.events(self.pull_request),
            "issue_events": self.events(self.issue),
            "comment_events": self.events(self.comment),
            "fork_events": self.events(self.fork, count=60),
            "ref_events": self.events(self.ref),
            "deployment_events": self.events(self.deployment),
        }

    def one_of(self, *values: Any) -> Any:
        return self.choice(values)

    def maybe(self, value: Any) -> Any:
        return value if self.random() < 0.92 else None

    def some(self, make_item: Callable[[], Any], max_items: int) -> list | None:
        return self.maybe(
            [self.maybe(make_item()) for _ in range(self.randint(0, max_items))]
        )

    def instant(self) -> datetime:
        return at(
            self.randrange(0, 200, 5),
            days=self.one_of(0, 0, 0, 0, 0, 1, 6, 7, 14, 21, 22),
        )

    def sha(self) -> str:
        return f"s{self.randrange(60)}"

    def deliveries(self, count: int, make_row: Callable[[], dict]) -> list[dict]:
        return [
            {
                "record_id": record_id,
                "arrived_at": self.instant().replace(
                    microsecond=self.one_of(0, 0, 0, 1, 999_500)
                ),
                **make_row(),
            }
            for record_id in self.sample(range(-5, count), count)
        ]

    def events(self, make_row: Callable[[], dict], count: int = 200) -> list[dict]:
        rows = [
            {"event_id": event_id, **self.event(), **make_row()}
            for event_id in range(count)
        ]
        rows += self.choices(rows, k=count // 4)
        return self.sample(rows, len(rows))

    def event(self) -> dict:
        return {
            "created_at": self.instant(),
            "repo_id": self.one_of(1, 1, 1, 2, 3, self.randrange(4, 20)),
            "repo_name": self.maybe(self.choice(REPOS)),
            "actor_id": self.maybe(self.randrange(6)),
            "actor_login": self.one_of("ann", "bo", "cy", "x[BOT]", "ci[bot]", None),
        }

    def signature(self) -> dict | None:
        outlier_date = datetime(
            self.one_of(1899, 1969, 2106), 12, 31, 23, 30, tzinfo=UTC
        )
        name, email = self.one_of(
            ("GitHub", "noreply@github.example"),
            ("GitHub", "NOREPLY@github.example"),
            (" Ann Lee", "ann@a.example"),
            ("ann lee", " Ann@b.example "),
            ("Émile Z", "É@c.example"),
            ("émile z", "é@c.example"),
            ("root", self.one_of("", " ", "r1@d.example", "r2@d.example")),
        )
        date = self.maybe(outlier_date if self.random() < 0.05 else self.instant())
        return self.maybe(
            {"name": self.maybe(name), "email": self.maybe(email), "date": date}
        )

    def file(self) -> dict:
        return {
            "filename": self.choice(FILENAMES),
            "status": self.one_of(
                "added", "removed", "modified", "renamed", "Added", None
            ),
            "additions": self.one_of(0, 1, 5, 2**31 - 1, None),
            "deletions": self.one_of(0, 0, 2, 2**31 - 1, None),
        }

    def commit(self) -> dict:
        sha = self.sha()
        url = f"https://forge.example/repos/{self.choice(REPOS)}/commits/{sha}"
        login = self.one_of("", None) if self.random() < 0.99 else "ann"
        details = {
            "author": self.signature(),
            "committer": self.signature(),
            "message": self.maybe(self.choice(MESSAGES)),
            "verification": self.maybe({"verified": self.one_of(True, False, None)}),
        }
        return {
            "_id": self.maybe({"oid": self.maybe(sha)}),
            "sha": sha,
            "url": url if self.random() < 0.9 else self.one_of(None, "", "repos/owner"),
            "commit": self.maybe(details),
            "author": self.maybe(
                {"login": login, "type": self.one_of("User", "Bot", None)}
            ),
            "parents": self.some(lambda: {"sha": self.maybe(self.sha())}, 4),
            "stats": self.maybe(
                {"additions": self.maybe(5), "deletions": self.maybe(0)}
            ),
            "files": self.some(self.file, 7),
        }

    def push_payload(self) -> dict:
        return {
            "push_id": self.maybe(self.randrange(1000)),
            "size": self.maybe(self.one_of(0, 1, 2, 3, 20, 21, 300)),
            "ref": self.one_of(
                "refs/heads/main", "refs/heads/dev", "refs/heads/", "dev", None
            ),
            "before": self.maybe(self.one_of(self.sha(), self.sha(), "0" * 40)),
            "head": self.maybe(self.sha()),
            "commits": self.some(lambda: {"sha": self.maybe(self.sha())}, 3),
        }

    def push(self) -> dict:
        event = self.event()
        return {
            **event,
            "event_id": self.randrange(500),
            "repo": self.maybe({"name": event["repo_name"]}),
            "payload": self.maybe(self.push_payload()),
        }

    def feed_record(self) -> dict:
        keys = [route["routing_key"] for route in ROUTES]
        key = self.one_of(
            *keys, *keys[:3], *keys[:2], "EVT.PUSH.INSERT", "evt.new.insert", None
        )
        body = self.commit() if key == "ent.commits.insert" else self.event_body()
        body["_id"] = {"$oid": self.sha()}
        text = json.dumps(
            self.spoiled(body),
            ensure_ascii=self.one_of(True, False),
            indent=self.one_of(None, 1),
        )
        malformed = [
            None,
            "",
            "null",
            "7",
            "<html>",
            text[:-1],
            f"[{text}]",
            f"{text} x",
            text * 2,
        ]
        body = (
            self.choice(malformed)
            if self.random() < 0.08
            else self.one_of(text, f" \n{text}\t")
        )
        return {"routing_key": key, "body": body}

    def event_body(self) -> dict:
        subjects = self.sample(
            ["comment", "pull_request", "issue", "team"], self.randrange(3)
        )
        return {
            "id": str(self.randrange(150)),
            "actor": {"id": 1, "login": 'a"\\é'},
            "repo": {"id": self.randrange(2), "name": self.choice(REPOS)},
            "org": self.maybe({"login": "org"}),
            "created_at": self.instant(),
            'odd "key" 1.': [[1e-3, "-2"], [], {"": None}],
            "payload": {
                **self.push_payload(),
                **{subject: {"id": self.randrange(99)} for subject in subjects},
                "action": self.one_of("added", "added", "removed", "removed", "Added"),
                "member": {"id": self.randrange(3)},
            },
        }

    def spoiled(self, value: Any) -> Any:
        """Make `value` JSON-serializable, randomly dropping fields or injecting invalid values."""
        if self.random() < 0.015:
            return self.choice(INVALID_VALUES)
        if isinstance(value, datetime):
            return (
                self.choice(EDGE_CASE_TIMESTAMPS)
                if self.random() < 0.15
                else f"{value:%Y-%m-%dT%H:%M:%SZ}"
            )
        if isinstance(value, dict):
            return {
                key: self.spoiled(value[key]) for key in value if self.random() > 0.01
            }
        return (
            [self.spoiled(item) for item in value] if isinstance(value, list) else value
        )

    def stats_update(self) -> dict:
        def make_file_stats() -> dict:
            metrics = ("additions", "deletions", "added", "removed", "modified")
            name = self.one_of("py", "PY", "unknown", "", None, "～", "\U0001f600")
            return {
                "name": name,
                **{metric: self.maybe(self.randrange(9)) for metric in metrics},
            }

        valid_hours = [
            "2024-03-01 09",
            "2024-02-29 23",
            "1969-12-31 23",
            "2024-03-10 02",
        ]
        invalid_hours = [
            None,
            "",
            "2024-03-01 24",
            "2023-02-29 09",
            "2024-3-1 9",
            "2024-03-01 09 ",
        ]
        return {
            "collector": self.one_of("a", "A", "b"),
            "hour_key": self.choice(3 * valid_hours + invalid_hours),
            "emitted_at": at(self.randrange(3)),
            "total_commits": self.randrange(3),
            "files_edited": self.some(make_file_stats, 4),
        }

    def sink_failures(self) -> list[dict]:
        causes = ("rejected_execution", "parse_failure", "Parse_Failure", "timeout")
        rows = [
            {
                "request_id": request_id,
                "attempt": attempt,
                "failed_at": self.instant(),
                "index_name": self.one_of("stats", "commits"),
                "status_code": self.one_of(-1, 400, 429, None),
                "causes": self.some(lambda: self.choice(causes), 3),
                "document": self.maybe("{}"),
            }
            for request_id in range(40)
            for attempt in self.sample(range(1, 6), self.randint(1, 3))
        ]
        return rows + self.choices(rows, k=20)

    def thread_event(self) -> dict:
        return {
            "number": self.randrange(4),
            "action": self.one_of(
                "opened", "opened", "closed", "closed", "reopened", "Closed"
            ),
            "title": self.maybe(self.choice(MESSAGES)),
        }

    def pull_request(self) -> dict:
        return {
            **self.thread_event(),
            "type": "PullRequestEvent",
            "pull_request_id": self.randrange(40),
            "merged": self.one_of(True, True, False, None),
            "additions": self.one_of(0, 30, 2**31 - 1, None),
            "deletions": self.one_of(0, 30, 2**31 - 1, None),
        }

    def issue(self) -> dict:
        labels = self.some(lambda: self.one_of("bug", "BUG", "idea"), 2)
        issue = {
            "type": "IssuesEvent",
            "issue_id": self.randrange(40),
            "labels": labels,
        }
        return {**self.thread_event(), **issue}

    def comment(self) -> dict:
        event_types = (
            "IssueCommentEvent",
            "PullRequestReviewCommentEvent",
            "CommitCommentEvent",
        )
        return {
            "type": self.choice(event_types),
            "thread_id": self.maybe(self.randrange(30)),
            "thread_author_id": self.maybe(self.randrange(9)),
        }

    def fork(self) -> dict:
        parent_id = self.one_of(1, self.randrange(60))
        forkee_id = self.maybe(self.randrange(60))
        return {"type": "ForkEvent", "repo_id": parent_id, "forkee_id": forkee_id}

    def ref(self) -> dict:
        return {
            "type": self.one_of("CreateEvent", "DeleteEvent", "ReleaseEvent"),
            "ref_type": self.one_of("branch", "branch", "branch", "tag"),
            "ref_name": self.maybe(
                self.one_of("main", "dev", "", f"v{self.randrange(9)}")
            ),
            "prerelease": self.one_of(True, False, False, None),
        }

    def deployment(self) -> dict:
        return {
            "type": self.choice(["DeploymentEvent"] + 2 * ["DeploymentStatusEvent"]),
            "deployment_id": self.randrange(40),
            "sha": self.maybe(self.sha()),
            "environment": self.one_of("production", "Production", None),
            "state": self.one_of(
                "success", "success", "failure", "error", "pending", None
            ),
        }
