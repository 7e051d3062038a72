"""Named queries on commit statistics. Each takes a SparkSession and the input data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from repotide.indexing.documents import document_index
from repotide.plans.lineage import new_work_dir
from repotide.sources.tables import read_table, get_table_path
from repotide.stats import changelog, collectors, hourly, live, trends
from repotide.stats.totals import nest_totals, explode_documents
from repotide.streaming.runner import RUN_TO_COMPLETION, create_scratch_locations


def hourly_commit_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill one statistics document per hour from the stored commits.

    Returns one row per hour of the committer date, with its commit count and, per extension, the
    lines added and deleted and the files added, removed and modified. As in the streaming job,
    redeliveries are not deduplicated.
    """
    output = new_work_dir(spark, "hour-backfill")
    hourly.run_hour_backfill(spark, get_table_path(data_dir, "commits"), output)
    return hourly.get_hourly_table(spark, output).read().drop("hour_start")


def commit_extension_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each commit's totals per file extension.

    Returns one row per commit delivery and file extension. These rows roll up to the hourly
    documents.
    """
    return hourly.extension_totals_per_commit(read_table(spark, data_dir, "commits"))


def running_commit_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running hourly totals as of each commit.

    Returns one row per commit delivery and extension it touches, accumulated in arrival order. The
    result is a changelog of the statistics, showing their values at any point in time.
    """
    return changelog.compute_running_totals(read_table(spark, data_dir, "commits"))


def snapshot_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot each hour's document after every five-minute window in which it changed.

    Each document is cumulative and includes all of the hour's extensions so far. This reproduces
    what the streaming job appends to its index, replayed from the recorded arrival times.
    """
    return changelog.snapshots(read_table(spark, data_dir, "commits"))


def hour_settling_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily percentiles of the delay from the end of a commit's hour to its arrival.

    Percentiles are exact and in seconds. Use them to decide when an hourly window can be closed.
    """
    return changelog.compute_arrival_delay_percentiles(
        read_table(spark, data_dir, "commits")
    )


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the collectors' documents to the latest one per collector and hour.

    Documents are ordered by emission time, then commit count, never by arrival time. Documents
    with an invalid hour key are quarantined.
    """
    updates = read_table(spark, data_dir, "stats_updates")
    return collectors.compact_index(updates, new_work_dir(spark, "compaction"))


def merge_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the statistics from all collectors into one document per hour.

    Documents are cumulative, so only the latest from each collector is used. Their entries are
    summed by extension.
    """
    return collectors.merge_collectors(read_table(spark, data_dir, "stats_updates"))


def snapshot_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the collectors' cumulative documents to deltas, flagging state resets.

    Returns one row per document, with its delta from the previously emitted one. A drop in commit
    count means the collector's state was reset, so the delta is the document's full totals.
    """
    return collectors.compute_update_deltas(
        read_table(spark, data_dir, "stats_updates")
    )


def upsert_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the collectors' documents into a table using last-write-wins upserts.

    Returns one row per collector and hour key. As in a key-value store, the last document to arrive
    fully overwrites the stored one, even if it was emitted earlier.
    """
    output, checkpoint = create_scratch_locations(spark, "document-upsert")
    updates_path = get_table_path(data_dir, "stats_updates")
    collectors.run_document_upsert(
        spark, updates_path, output, checkpoint, RUN_TO_COMPLETION
    )
    return collectors.get_collector_table(spark, output).read()


def job_commit_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream commits into an index of hourly documents and return the latest for each hour.

    The index is append-only, so it also retains each hour's history. A commit updates its hour no
    matter how late it arrives; commits without a date are quarantined.
    """
    output, checkpoint = create_scratch_locations(spark, "commit-stats")
    live.run_commit_stats(
        spark,
        get_table_path(data_dir, "commits"),
        output,
        checkpoint,
        RUN_TO_COMPLETION,
    )
    documents = live.get_latest_documents(document_index(spark, output))
    return documents.select("hour_start", "total_commits", "files_edited")


def job_commit_stats_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream commits into a table of hourly documents and return one row per hour and extension.

    Each row repeats its hour's commit count. An hour without files has one row with a null
    extension.
    """
    output, checkpoint = create_scratch_locations(spark, "commit-stats-upsert")
    commits_path = get_table_path(data_dir, "commits")
    live.run_commit_stats_upsert(
        spark, commits_path, output, checkpoint, RUN_TO_COMPLETION
    )
    return explode_documents(
        hourly.get_hourly_table(spark, output).read(), ["hour_key"]
    )


def stream_hourly_stats_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute streaming hourly statistics, deduplicated by commit SHA.

    Returns one row per hour and extension. Only the earliest delivery of each SHA is counted, so
    neither redeliveries nor copies in forks inflate the totals.
    """
    output, checkpoint = create_scratch_locations(spark, "distinct-commit-stats")
    commits_path = get_table_path(data_dir, "commits")
    live.run_distinct_commit_stats(
        spark, commits_path, output, checkpoint, RUN_TO_COMPLETION
    )
    totals = live.get_dedup_totals_table(spark, output).read()
    return explode_documents(nest_totals(totals, ["hour_start"]), ["hour_start"])


def stream_hourly_stats_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute streaming hourly statistics, quarantining late commits after a one-day grace period.

    Returns one row per hour, with its on-time totals and late commit count. The on-time totals of a
    closed hour never change, so they can be reported as final.
    """
    output, checkpoint = create_scratch_locations(spark, "closing-commit-stats")
    commits_path = get_table_path(data_dir, "commits")
    live.run_closing_commit_stats(
        spark, commits_path, output, checkpoint, RUN_TO_COMPLETION
    )
    return live.get_cutoff_totals_table(spark, output).read()


def stats_calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up commit statistics by day, week, month and all time, per extension and overall.

    The extension `*` represents all files. A commit counts once for each extension that it touches,
    and once under `*`. Weeks start on Monday.
    """
    return trends.compute_calendar_rollup(read_table(spark, data_dir, "commits"))


def top_extensions_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five file extensions by churn for each day.

    `churn` is lines added plus lines deleted. Each row includes the extension's share of the day's
    total churn.
    """
    return trends.get_top_extensions(read_table(spark, data_dir, "commits"))


def extension_share_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each extension's rolling seven-day share of file changes with the previous week's.

    Returns one row per extension and window end date. A full week smooths out weekend effects, so a
    week-over-week change reflects a real shift.
    """
    return trends.compute_share_trend(read_table(spark, data_dir, "commits"))


def hourly_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect anomalies in hourly commit volume relative to the previous week.

    Returns one row per arrival hour from the second week on, including empty hours. Each is
    classified as `spike`, `drop` or `normal` against the same hour of the previous seven days.
    """
    return trends.detect_volume_anomalies(read_table(spark, data_dir, "commits"))
