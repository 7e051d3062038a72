"""Compaction, merging and upserts of cumulative statistics documents from multiple collectors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repotide.functions.commits import UNKNOWN_EXTENSION
from repotide.functions.counts import (
    coalesce_empty_array,
    coalesce_zero,
    array_sum,
    sums,
)
from repotide.functions.events import ARRIVAL_ORDER
from repotide.functions.times import hour_bucket, hour_to_timestamp
from repotide.operators.grouping import last_per_key
from repotide.operators.ordered import with_previous
from repotide.sinks.dataset import Dataset
from repotide.sinks.keyed_table import KeyedTable
from repotide.sources.schemas import FILES_EDITED, STATS_UPDATES
from repotide.sources.tables import read_stream
from repotide.stats.totals import TOTAL_COLUMNS, nest_totals
from repotide.streaming.runner import RunOptions, publish_stream, run_job, upsert_stream

DOCUMENT_KEY = ("collector", "hour_key")

COLLECTOR_DOCUMENT_SCHEMA = f"""
    collector string, hour_key string, record_id bigint, total_commits bigint,
    files_edited {FILES_EDITED}
"""


def has_valid_hour_key() -> Column:
    """Return whether an update's `hour_key` parses to a valid hour."""
    return hour_to_timestamp(F.col("hour_key")).isNotNull()


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update and the update count for each collector and valid hour.

    Updates are ordered by `emitted_at`, with ties broken by the higher commit count.
    """
    valid_updates = updates.filter(has_valid_hour_key()).select(
        "collector",
        hour_to_timestamp(F.col("hour_key")).alias("hour_start"),
        "record_id",
        "emitted_at",
        "total_commits",
        coalesce_empty_array("files_edited").alias("files_edited"),
    )
    order_by = ["emitted_at", "total_commits", F.bitwise_not("record_id")]
    return last_per_key(
        valid_updates,
        ["collector", "hour_start"],
        order_by,
        F.count("*").alias("updates"),
    )


def compact_index(updates: DataFrame, output: str) -> DataFrame:
    """Write updates with invalid hour keys to `OUTPUT/quarantine`; return `get_latest_updates`."""
    quarantine = Dataset(updates.sparkSession, f"{output}/quarantine", STATS_UPDATES)
    quarantine.insert_missing(updates.filter(~has_valid_hour_key()), ["record_id"])
    return get_latest_updates(updates)


def merge_collectors(updates: DataFrame) -> DataFrame:
    """Sum the latest update from each collector into one document per hour."""
    # Prepend a null sentinel whose row carries the update-level counts.
    entries = F.posexplode(F.array_prepend("files_edited", F.lit(None)))
    is_entry = F.col("index") > 0
    entry = F.col("entry")
    extension = F.coalesce(entry["name"], F.lit(UNKNOWN_EXTENSION))
    totals = (
        get_latest_updates(updates)
        .select("hour_start", "total_commits", entries.alias("index", "entry"))
        .select(
            hour_bucket("hour_start").alias("hour_key"),
            F.when(is_entry, extension).alias("extension"),
            (~is_entry).cast("long").alias("collectors"),
            F.when(~is_entry, F.col("total_commits")).alias("total_commits"),
            *[coalesce_zero(entry[name]).alias(name) for name in TOTAL_COLUMNS],
        )
        .groupBy("hour_key", "extension")
        .agg(*sums("collectors", "total_commits", *TOTAL_COLUMNS))
    )
    return nest_totals(totals, ["hour_key"], *sums("collectors"))


def compute_update_deltas(updates: DataFrame) -> DataFrame:
    """Compute deltas between consecutive updates. A drop in commit count marks a state reset."""
    delta_columns = {
        "commit_delta": "total_commits",
        "additions_delta": "additions",
        "deletions_delta": "deletions",
    }
    order_by = ["emitted_at", "total_commits", "record_id"]
    update_totals = updates.filter(F.col("hour_key").isNotNull()).select(
        *DOCUMENT_KEY,
        *order_by,
        array_sum("files_edited.additions").alias("additions"),
        array_sum("files_edited.deletions").alias("deletions"),
    )
    is_reset = F.coalesce(
        F.col("total_commits") < F.col("previous.total_commits"), F.lit(False)
    )
    baseline = F.when(~is_reset, F.col("previous"))
    return with_previous(
        update_totals, DOCUMENT_KEY, order_by, ["additions", "deletions"]
    ).select(
        "record_id",
        *DOCUMENT_KEY,
        is_reset.alias("is_reset"),
        *[
            (F.col(metric) - coalesce_zero(baseline[metric])).alias(name)
            for name, metric in delta_columns.items()
        ],
    )


def get_collector_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the `OUTPUT/documents` table, keyed by collector and hour."""
    return KeyedTable(
        spark, f"{output}/documents", COLLECTOR_DOCUMENT_SCHEMA, DOCUMENT_KEY
    )


def run_document_upsert(
    spark: SparkSession,
    updates: str,
    output: str,
    checkpoint: str,
    options: RunOptions = RunOptions(),
) -> None:
    """Upsert the latest statistics document, by arrival order, for each collector and hour.

    Writes to the `OUTPUT/documents` table. Documents without an hour key go to `OUTPUT/quarantine`.
    """
    stream = read_stream(spark, updates, STATS_UPDATES, options.files_per_batch)
    has_key = F.col("hour_key").isNotNull()
    documents = stream.filter(has_key).withColumn(
        "files_edited", coalesce_empty_array("files_edited")
    )
    latest_documents = last_per_key(documents, DOCUMENT_KEY, ARRIVAL_ORDER)
    quarantine = Dataset(spark, f"{output}/quarantine", STATS_UPDATES)
    steps = [
        upsert_stream(
            "documents", latest_documents, get_collector_table(spark, output)
        ),
        publish_stream("quarantine", stream.filter(~has_key), quarantine),
    ]
    run_job([steps], checkpoint, options)
