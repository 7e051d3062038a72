"""Streaming jobs that maintain the hourly statistics.

Documents come from a streaming aggregation without a watermark, so a commit updates its hour no
matter how late it arrives. State size scales with hours times extensions, not with commit count.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repotide.functions.commits import COMMITTER_DATE
from repotide.functions.counts import array_length, coalesce_zero, array_sum
from repotide.functions.events import ARRIVAL_ORDER
from repotide.functions.times import (
    DAY,
    HOUR,
    hour_bucket,
    period_start,
    shift_timestamp,
)
from repotide.indexing.documents import append_documents, document_index, read_documents
from repotide.operators.grouping import first_per_key, last_per_key
from repotide.plans.lineage import materialize, materialize_with_counts
from repotide.sinks.counters import Counters
from repotide.sinks.dataset import Dataset
from repotide.sinks.keyed_table import KeyedTable
from repotide.sources.schemas import COMMITS_SCHEMA
from repotide.sources.tables import read_stream
from repotide.stats.changelog import SNAPSHOT_INTERVAL
from repotide.stats.hourly import (
    HOURLY_DOCUMENT_SCHEMA,
    get_hourly_table,
    compute_hourly_totals,
    rebuild_changed_documents,
)
from repotide.stats.totals import (
    TOTALS_SCHEMA,
    has_committer_date,
    aggregate_long_totals,
)
from repotide.streaming.deduplication import deduplicate_by_order
from repotide.streaming.runner import RunOptions, Step, publish_stream, run_job

# `emission` is the micro-batch ID, so an hour's latest document has the highest value.
INDEXED_DOCUMENT_SCHEMA = (
    f"{HOURLY_DOCUMENT_SCHEMA}, emission bigint, emitted_at timestamp"
)


def run_commit_stats(
    spark: SparkSession,
    commits: str,
    output: str,
    checkpoint: str,
    options: RunOptions = RunOptions(),
    emit_every: timedelta = SNAPSHOT_INTERVAL,
) -> None:
    """Append a JSON document to an index for every hour that changed in a trigger interval.

    Appends to `OUTPUT/index`, upserts each hour's current document into `OUTPUT/hours`, quarantines
    commits without a date in `OUTPUT/undated`, and records counters in `OUTPUT/counters`.
    """
    stream = read_stream(spark, commits, COMMITS_SCHEMA, options.files_per_batch)
    table = get_hourly_table(spark, output)
    index = document_index(spark, output)
    steps = [
        stream_hourly_stats(stream, table, emit_every, index, Counters(spark, output)),
        _quarantine_undated_commits(stream, output),
    ]
    run_job([steps], checkpoint, options)


def run_commit_stats_upsert(
    spark: SparkSession,
    commits: str,
    output: str,
    checkpoint: str,
    options: RunOptions = RunOptions(),
    emit_every: timedelta = SNAPSHOT_INTERVAL,
) -> None:
    """Upsert the current statistics document for each hour.

    Writes to the `OUTPUT/hours` table. Commits without a date are quarantined in `OUTPUT/undated`.
    """
    stream = read_stream(spark, commits, COMMITS_SCHEMA, options.files_per_batch)
    steps = [
        stream_hourly_stats(stream, get_hourly_table(spark, output), emit_every),
        _quarantine_undated_commits(stream, output),
    ]
    run_job([steps], checkpoint, options)


def stream_hourly_stats(
    commits: DataFrame,
    table: KeyedTable,
    emit_every: timedelta,
    index: Dataset | None = None,
    counters: Counters | None = None,
) -> Step:
    """Build a step that upserts changed hours into `table` and appends them to `index` if given."""

    def write_batch(changed_totals: DataFrame, batch_id: str) -> None:
        changed_totals = materialize(changed_totals)
        if counters is not None:
            counters.add(
                "processed", batch_id, count_processed_commits(changed_totals, table)
            )
        documents = rebuild_changed_documents(table, changed_totals)
        if index is not None:
            emission_columns = {
                "emission": F.lit(int(batch_id)),
                "emitted_at": F.current_timestamp(),
            }
            append_documents(documents.withColumns(emission_columns), index, batch_id)
        table.upsert(documents, batch_id)

    return Step(
        "hours", compute_hourly_totals(commits), write_batch, interval=emit_every
    )


def count_processed_commits(
    changed_totals: DataFrame, table: KeyedTable
) -> dict[str, int]:
    """Count a batch's commits by subtracting the counts stored in `table` from `changed_totals`."""
    existing_documents = table.rows_matching(
        changed_totals.select(hour_bucket("hour_start").alias("hour_key"))
    )
    signed_counts = changed_totals.select("total_commits").union(
        existing_documents.select(-F.col("total_commits"))
    )
    return {
        "total_commits_processed": signed_counts.agg(
            coalesce_zero(F.sum("total_commits"))
        ).first()[0]
    }


def get_latest_documents(index: Dataset) -> DataFrame:
    """Return the latest document for each hour in `index`."""
    documents = read_documents(index, INDEXED_DOCUMENT_SCHEMA).drop("document")
    return last_per_key(documents, ["hour_start"], ["emission"])


def get_dedup_totals_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the `OUTPUT/totals` table of long-format hourly totals, deduplicated by SHA.

    `entries` counts the records aggregated into a row, which distinguishes a valid all-zero row
    from one that has been fully retracted.
    """
    metrics_schema = f"total_commits bigint, {TOTALS_SCHEMA}, entries bigint"
    schema = f"hour_start timestamp, extension string, {metrics_schema}"
    return KeyedTable(spark, f"{output}/totals", schema, ["hour_start", "extension"])


def run_distinct_commit_stats(
    spark: SparkSession,
    commits: str,
    output: str,
    checkpoint: str,
    options: RunOptions = RunOptions(),
) -> None:
    """Maintain hourly statistics, deduplicating redeliveries and copies in forks by SHA.

    Writes to the `OUTPUT/totals` table. The earliest delivery of each SHA is kept in streaming
    state and in `OUTPUT/counted`. If an earlier delivery is processed out of order, the previously
    counted one is retracted and replaced.
    """
    hour_start = period_start(COMMITTER_DATE, HOUR).alias("hour_start")
    stream = read_stream(spark, commits, COMMITS_SCHEMA, options.files_per_batch)
    deliveries = stream.select("sha", *ARRIVAL_ORDER, hour_start, "files")
    table = get_dedup_totals_table(spark, output)
    counted_deliveries = Dataset(spark, f"{output}/counted", deliveries.schema)

    def compute_signed_totals(df: DataFrame, sign: int) -> DataFrame:
        entry_count = F.count("*").alias("entries")
        totals = aggregate_long_totals(
            df.dropna(subset="hour_start"), ["hour_start"], entry_count
        )
        return totals.withColumns(
            {c: sign * F.col(c) for c in totals.drop(*table.keys).columns}
        )

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        batch_df, (replacement_count,) = materialize_with_counts(
            batch_df, F.col("displaces")
        )
        counted_deliveries.append(batch_df, batch_id)
        deltas = compute_signed_totals(batch_df, 1)
        if replacement_count:
            prior_deliveries = counted_deliveries.read(
                [name for name in counted_deliveries.batches() if name < batch_id]
            )
            superseded_deliveries = prior_deliveries.join(
                batch_df.filter("displaces"), "sha", "semi"
            )
            deltas = deltas.union(
                compute_signed_totals(
                    first_per_key(superseded_deliveries, ["sha"], ARRIVAL_ORDER), -1
                )
            )
        table.add(deltas, batch_id, drop_zeros=bool(replacement_count))

    earliest_deliveries = deduplicate_by_order(deliveries, ["sha"], ARRIVAL_ORDER)
    run_job([[Step("totals", earliest_deliveries, write_batch)]], checkpoint, options)


def get_cutoff_totals_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the `OUTPUT/totals` table of on-time totals and late commit counts per hour."""
    schema = """
        hour_start timestamp, total_commits bigint, file_count bigint, additions bigint,
        deletions bigint, late_commits bigint
    """
    return KeyedTable(spark, f"{output}/totals", schema, ["hour_start"])


def run_closing_commit_stats(
    spark: SparkSession,
    commits: str,
    output: str,
    checkpoint: str,
    options: RunOptions = RunOptions(),
    grace: timedelta = DAY,
) -> None:
    """Maintain hourly statistics, closing each hourly window after a grace period.

    Lateness depends only on a commit's own arrival time. A watermark is unsuitable: one
    future-dated commit would close every window, and results would depend on batch boundaries.
    The job keeps no streaming state; each micro-batch's sums are added to the table.
    """
    stream = read_stream(
        spark, commits, COMMITS_SCHEMA, options.files_per_batch
    ).filter(has_committer_date())
    stream = stream.withColumn("hour_start", period_start(COMMITTER_DATE, HOUR))
    is_late = F.col("arrived_at") >= shift_timestamp("hour_start", HOUR + grace)
    on_time_metrics = {
        "total_commits": F.lit(1),
        "file_count": array_length("files.additions"),
        "additions": array_sum("files.additions"),
        "deletions": array_sum("files.deletions"),
    }
    aggregates = [
        coalesce_zero(F.sum(F.when(~is_late, metric))).alias(name)
        for name, metric in on_time_metrics.items()
    ]
    aggregates.append(F.count_if(is_late).alias("late_commits"))
    table = get_cutoff_totals_table(spark, output)

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        table.add(batch_df.groupBy("hour_start").agg(*aggregates), batch_id)

    steps = [
        Step("totals", stream.select("hour_start", "arrived_at", "files"), write_batch),
        publish_stream(
            "late",
            stream.filter(is_late),
            Dataset(spark, f"{output}/late", COMMITS_SCHEMA),
        ),
    ]
    run_job([steps], checkpoint, options)


def _quarantine_undated_commits(commits: DataFrame, output: str) -> Step:
    quarantine = Dataset(commits.sparkSession, f"{output}/undated", COMMITS_SCHEMA)

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        quarantine.append(batch_df, batch_id)
        counts = {"commits_without_date": quarantine.read([batch_id]).count()}
        Counters(commits.sparkSession, output).add("undated", batch_id, counts)

    return Step("undated", commits.filter(~has_committer_date()), write_batch)
