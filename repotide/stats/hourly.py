"""Hourly statistics documents and the table that stores the current document for each hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repotide.functions.commits import COMMITTER_DATE
from repotide.functions.times import hour_bucket
from repotide.sinks.keyed_table import KeyedTable
from repotide.sources.schemas import COMMITS_SCHEMA, FILES_EDITED
from repotide.sources.tables import read_batch
from repotide.stats.totals import (
    TOTAL_COLUMNS,
    select_commit_hours,
    explode_by_extension,
    aggregate_long_totals,
    nest_totals,
    explode_documents,
)

HOURLY_DOCUMENT_SCHEMA = f"hour_key string, hour_start timestamp, total_commits bigint, files_edited {FILES_EDITED}"


def get_hourly_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the `OUTPUT/hours` table, which stores one document per hour."""
    return KeyedTable(spark, f"{output}/hours", HOURLY_DOCUMENT_SCHEMA, ["hour_key"])


def compute_hourly_totals(commits: DataFrame) -> DataFrame:
    """Aggregate batch or streaming commits into long-format totals by hour of committer date."""
    return aggregate_long_totals(select_commit_hours(commits), ["hour_start"])


def build_hourly_documents(totals: DataFrame) -> DataFrame:
    """Nest long-format totals into one document per hour, matching `HOURLY_DOCUMENT_SCHEMA`."""
    return nest_totals(totals, ["hour_start"]).select(
        hour_bucket("hour_start").alias("hour_key"), "*"
    )


def run_hour_backfill(spark: SparkSession, commits: str, output: str) -> None:
    """Recompute and upsert the statistics document for each hour covered by the stored commits."""
    totals = compute_hourly_totals(read_batch(spark, commits, COMMITS_SCHEMA))
    get_hourly_table(spark, output).upsert(build_hourly_documents(totals))


def rebuild_changed_documents(
    table: KeyedTable, changed_totals: DataFrame
) -> DataFrame:
    """Rebuild the document for each hour in the cumulative, long-format `changed_totals`.

    A streaming aggregation emits only the extensions that changed, so an hour's remaining entries
    are copied from its existing document in `table`.
    """
    existing_documents = table.rows_matching(
        changed_totals.select(hour_bucket("hour_start").alias("hour_key"))
    )
    unchanged_totals = (
        explode_documents(existing_documents, ["hour_start"])
        .filter(F.col("extension").isNotNull())
        .join(changed_totals, ["hour_start", "extension"], "anti")
        .withColumn("total_commits", F.lit(0))
    )
    return build_hourly_documents(changed_totals.unionByName(unchanged_totals))


def extension_totals_per_commit(commits: DataFrame) -> DataFrame:
    """Return one row of totals per commit record and file extension."""
    hour_key = hour_bucket(COMMITTER_DATE).alias("hour_key")
    extension_totals = explode_by_extension(
        commits.select("record_id", "sha", hour_key, "files")
    )
    return extension_totals.dropna(subset="extension").select(
        "record_id", "extension", "sha", "hour_key", "file_count", *TOTAL_COLUMNS
    )
