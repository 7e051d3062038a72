"""Process a backlog of commits and pushes one period at a time, recording progress per step."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repotide.enrichment.enriched import (
    enriched_dataset,
    publish_enriched,
    quarantine_dataset,
)
from repotide.enrichment.matching import PUSH_TTL, JoinWindow, minimal_push_columns
from repotide.enrichment.push_join import StepPolicy, PushJoin, StepBatch, step_start
from repotide.functions.commits import SiteCommitter
from repotide.functions.counts import sums
from repotide.functions.times import WEEK
from repotide.operators.grouping import union_all
from repotide.plans.lineage import materialize
from repotide.sinks.counters import Counters
from repotide.sinks.keyed_table import KeyedTable
from repotide.sources.schemas import COMMITS_SCHEMA, PUSH_EVENTS
from repotide.sources.tables import read_stream
from repotide.streaming.runner import RUN_TO_COMPLETION, RunMode, RunOptions, run_job

_OUTPUT_COUNT_COLUMNS = ("published", "quarantined", "with_push")
_COUNT_COLUMNS = ("commits_read", "pushes_read", *_OUTPUT_COUNT_COLUMNS)
_TOTAL_COLUMNS = tuple(f"total_{name}" for name in _OUTPUT_COUNT_COLUMNS)


def progress_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the `OUTPUT/progress` table of per-step read and write counts and running totals."""
    count_fields = ", ".join(
        f"{name} bigint" for name in (*_COUNT_COLUMNS, *_TOTAL_COLUMNS)
    )
    schema = f"step_start timestamp, {count_fields}"
    return KeyedTable(spark, f"{output}/progress", schema, ["step_start"])


def run_catch_up(
    spark: SparkSession,
    commits: str,
    pushes: str,
    output: str,
    checkpoint: str,
    options: RunOptions = RUN_TO_COMPLETION,
    step: timedelta = WEEK,
    lifetime: timedelta = PUSH_TTL,
    site: SiteCommitter = SiteCommitter(),
) -> None:
    """Enrich the current backlog in arrival-time steps, then stop.

    Each topic may be a directory with any number of unordered partitions. Commits do not wait for
    later pushes. Writes `OUTPUT/enriched` and `OUTPUT/quarantine` as streaming enrichment does,
    and updates `OUTPUT/progress` before the next step begins.
    """
    join_window = JoinWindow.live(lifetime)

    def publish_step(step_batch: StepBatch) -> None:
        publish_enriched(
            step_batch.commits,
            step_batch.without_repo,
            step_batch.pushes,
            join_window,
            site,
            output,
            step_batch.batch,
        )
        _record_progress(step_batch, output, step)

    push_stream = read_stream(spark, pushes, PUSH_EVENTS, options.files_per_batch)
    push_join = PushJoin(
        read_stream(spark, commits, COMMITS_SCHEMA, options.files_per_batch),
        push_stream.select(minimal_push_columns()),
        join_window,
        publish_step,
        checkpoint,
        Counters(spark, output),
        StepPolicy(lag=None, period=step),
        rare_apart=True,
    )
    # Read pushes after commits so that every push that arrived before a commit is available.
    stages = [[ingest_step] for ingest_step in push_join.intake]
    run_job(
        stages, checkpoint, replace(options, mode=RunMode.CATCH_UP), push_join.advance
    )


def _record_progress(step_batch: StepBatch, output: str, step: timedelta) -> None:
    """Upsert the step's row counts. Late rows count toward the step covering their arrival time."""
    spark = step_batch.commits.sparkSession
    batch_ids = [step_batch.batch]
    one = F.lit(1)
    table = progress_table(spark, output)
    start_time = F.timestamp_micros(step_start(step))

    def to_count_rows(df: DataFrame, name: str, *extra_columns: Column) -> DataFrame:
        return df.select(
            start_time.alias("step_start"), one.alias(name), *extra_columns
        )

    with_push = F.when(F.col("push.from_site").isNotNull(), one).alias("with_push")
    count_dfs = [
        table.read(),
        to_count_rows(step_batch.commits, "commits_read"),
        to_count_rows(step_batch.new_pushes, "pushes_read"),
        to_count_rows(
            enriched_dataset(spark, output).read(batch_ids), "published", with_push
        ),
        to_count_rows(quarantine_dataset(spark, output).read(batch_ids), "quarantined"),
    ]
    step_counts = (
        union_all(count_dfs).groupBy("step_start").agg(*sums(*_COUNT_COLUMNS)).fillna(0)
    )
    # There is one row per step, so the time range bounds the size of this single-partition window.
    running_window = Window.partitionBy(one).orderBy("step_start")
    totals = {
        total: F.sum(name).over(running_window)
        for total, name in zip(_TOTAL_COLUMNS, _OUTPUT_COUNT_COLUMNS)
    }
    # The upsert reads its input twice, so materialize it to avoid recomputing the step's counts.
    table.upsert(materialize(step_counts.withColumns(totals)), step_batch.batch)
