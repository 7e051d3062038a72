"""Sort keys and predicates shared by all event topics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ARRIVAL_ORDER = ("arrived_at", "record_id")
EVENT_ORDER = ("created_at", "event_id")

# A push event lists at most this many of its commits.
MAX_LISTED_COMMITS = 20
BOT_SUFFIX = "[bot]"


def push_repo_key() -> Column:
    """Return the `owner/name` join key used to match a push to its commits."""
    return F.col("repo.name")


def is_large_push(size: Column) -> Column:
    """Return whether a push of `size` commits exceeds `MAX_LISTED_COMMITS`. Never null."""
    return F.coalesce(size > MAX_LISTED_COMMITS, F.lit(False))


def is_human_actor() -> Column:
    """Return whether the event has a known, non-bot actor. A null login is treated as human."""
    is_bot = F.coalesce(F.col("actor_login").endswith(BOT_SUFFIX), F.lit(False))
    return F.col("actor_id").isNotNull() & ~is_bot


def is_merge() -> Column:
    """Return whether the event closed a pull request by merging it. Never null."""
    return (F.col("action") == "closed") & F.col("merged").eqNullSafe(True)
