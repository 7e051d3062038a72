"""A deduplicated archive of each repository's commits, updated incrementally from daily loads."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, date, datetime, time
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repotide.functions.commits import COMMITTER_DATE, repo_key
from repotide.functions.counts import array_length, sums
from repotide.functions.events import ARRIVAL_ORDER
from repotide.functions.times import DAY, utc_day
from repotide.operators.deliveries import COMMIT_KEY
from repotide.operators.grouping import last_per_key
from repotide.plans.lineage import materialize
from repotide.sinks.dataset import Dataset, write_concurrently
from repotide.sinks.keyed_table import KeyedTable
from repotide.sources.schemas import COMMITS_SCHEMA
from repotide.sources.tables import read_batch

# Maximum number of daily loads per merge when processing a backlog.
LOADS_PER_MERGE = 92

ARCHIVED_COMMITS_SCHEMA = f"{COMMITS_SCHEMA}, repo_name string"

DELIVERY_COUNTS_SCHEMA = "sha string, repo_name string, day date, deliveries bigint, first_arrived_at timestamp"


def run_commit_archive(
    spark: SparkSession,
    commits: str,
    output: str,
    loads_per_merge: int = LOADS_PER_MERGE,
) -> None:
    """Merge pending daily loads from the `commits` path into the archive."""
    CommitArchive(spark, output).catch_up(
        read_batch(spark, commits, COMMITS_SCHEMA), loads_per_merge
    )


class CommitArchive:
    """Maintains the `OUTPUT/commits` table of full commit records and its supporting tables.

    A load is all commit rows that arrived on one UTC day. A commit is only overwritten by a later
    delivery, and `OUTPUT/deliveries` stores counts per commit and load. Merges are therefore
    idempotent and safe to interrupt, and loads can be merged in any order or grouping.
    """

    def __init__(self, spark: SparkSession, output: str) -> None:
        # The table resolves conflicts by latest delivery, so a merge does not need to read it.
        self.table = KeyedTable(
            spark,
            f"{output}/commits",
            ARCHIVED_COMMITS_SCHEMA,
            COMMIT_KEY,
            order=ARRIVAL_ORDER,
        )
        self.quarantine = Dataset(spark, f"{output}/quarantine", COMMITS_SCHEMA)
        keys = [*COMMIT_KEY, "day"]
        week = F.floor(F.unix_date("day") / 7)
        self._counts = KeyedTable(
            spark, f"{output}/deliveries", DELIVERY_COUNTS_SCHEMA, keys, week
        )
        self._merged = Dataset(spark, f"{output}/loads", "day date, deliveries bigint")

    def catch_up(
        self, commits: DataFrame, loads_per_merge: int = LOADS_PER_MERGE
    ) -> list[date]:
        """Merge the loads in `commits` that are new or have gained rows, and return their dates."""
        loads = _count_daily_deliveries(commits).join(
            self._merged.read(), ["day", "deliveries"], "anti"
        )
        loads = materialize(loads)
        # Safe to collect: one row per calendar day.
        pending_days = sorted(load.day for load in loads.select("day").collect())
        for start in range(0, len(pending_days), loads_per_merge):
            days = pending_days[start : start + loads_per_merge]
            self.merge(_filter_by_arrival_days(commits, days))
            self._merged.append(loads.filter(F.col("day").isin(days)))
        return pending_days

    def merge(self, loads: DataFrame) -> None:
        """Upsert complete daily loads, keeping the latest delivery of each commit."""
        has_repo = repo_key().isNotNull()
        valid_commits = loads.filter(has_repo).withColumn("repo_name", repo_key())
        writes = [
            partial(
                self.table.upsert,
                last_per_key(valid_commits, COMMIT_KEY, ARRIVAL_ORDER),
            ),
            partial(
                self._counts.upsert, _count_daily_deliveries(valid_commits, *COMMIT_KEY)
            ),
            partial(
                self.quarantine.insert_missing, loads.filter(~has_repo), ["record_id"]
            ),
        ]
        write_concurrently(loads.sparkSession, writes)

    def summary(self) -> DataFrame:
        """Return one summary row per archived commit."""
        first_arrival = F.min("first_arrived_at").alias("first_arrived_at")
        history = (
            self._counts.read()
            .groupBy(*COMMIT_KEY)
            .agg(*sums("deliveries"), first_arrival)
        )
        return history.join(self.table.read(), list(COMMIT_KEY)).select(
            "repo_name",
            "sha",
            "record_id",
            F.col(COMMITTER_DATE).alias("committer_date"),
            array_length("files.additions").alias("file_count"),
            "deliveries",
            "first_arrived_at",
            F.col("arrived_at").alias("last_arrived_at"),
        )


def _count_daily_deliveries(commits: DataFrame, *keys: str) -> DataFrame:
    return commits.groupBy(*keys, utc_day("arrived_at").alias("day")).agg(
        F.count("*").alias("deliveries"), F.min("arrived_at").alias("first_arrived_at")
    )


def _filter_by_arrival_days(commits: DataFrame, days: Sequence[date]) -> DataFrame:
    """Keep rows that arrived on `days` (must be sorted). The range filter enables file skipping."""
    first, last = (datetime.combine(day, time.min, UTC) for day in (days[0], days[-1]))
    in_range = F.col("arrived_at").between(first, last + DAY)
    return commits.filter(in_range & utc_day("arrived_at").isin(days))
