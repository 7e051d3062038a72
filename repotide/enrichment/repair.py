"""Reconcile live enrichment results against the full push history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repotide.enrichment.enriched import enriched_dataset, build_match_report
from repotide.enrichment.matching import (
    JoinWindow,
    match_commits,
    minimize_commit,
    minimize_push,
)
from repotide.functions.commits import SiteCommitter
from repotide.plans.lineage import materialize
from repotide.sinks.keyed_table import KeyedTable
from repotide.sources.schemas import PUSH_EVENTS
from repotide.sources.tables import read_batch

MATCH_REPORT_SCHEMA = """
    record_id bigint, sha string, repo_name string, match_kind string, push_id bigint,
    push_date timestamp, from_site boolean
"""


def match_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the `OUTPUT/matches` table, with one `build_match_report` row per commit record."""
    return KeyedTable(spark, f"{output}/matches", MATCH_REPORT_SCHEMA, ["record_id"])


def run_enrichment_repair(
    spark: SparkSession, pushes: str, output: str, site: SiteCommitter = SiteCommitter()
) -> None:
    """Maintain a corrected table of the matches that live enrichment has published so far."""
    published = enriched_dataset(spark, output).read()
    table = match_table(spark, output)
    table.upsert(build_match_report(published).join(table.read(), "record_id", "anti"))
    all_pushes = minimize_push(read_batch(spark, pushes, PUSH_EVENTS))
    repair_matches(table, minimize_commit(published, site), all_pushes)


def repair_matches(
    table: KeyedTable, commits: DataFrame, pushes: DataFrame
) -> DataFrame:
    """Rematch minimal commits with an unbounded join window and upsert changed rows into `table`.

    Returns the corrections. The repair is idempotent, so a second run returns no rows.
    """
    stored = table.read().select(
        "record_id",
        F.col("match_kind").alias("live_kind"),
        F.col("push_id").alias("live_push_id"),
    )
    same_kind = F.col("live_kind") == F.col("match_kind")
    same_push = F.col("live_push_id").eqNullSafe(F.col("push_id"))
    recomputed = build_match_report(match_commits(commits, pushes, JoinWindow()))
    corrections = materialize(
        recomputed.join(stored, "record_id").filter(~(same_kind & same_push))
    )
    table.upsert(corrections)
    return corrections.select(
        "record_id",
        "sha",
        "repo_name",
        "live_kind",
        "live_push_id",
        F.col("match_kind").alias("full_kind"),
        F.col("push_id").alias("full_push_id"),
    )
