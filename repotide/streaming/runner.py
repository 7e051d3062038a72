"""Run a job's streaming queries and restart them on failure."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import timedelta
from enum import StrEnum

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from repotide.plans.lineage import materialize, temporary_tables, new_work_dir
from repotide.session import is_local, overridden, unset
from repotide.sinks.dataset import Dataset
from repotide.sinks.keyed_table import KeyedTable

logger = logging.getLogger(__name__)

# Defaults for streaming queries. Values set on the session take precedence.
STREAM_DEFAULTS = {
    # Several jobs never evict keys, so store their state on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count requires a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # No job emits output based on elapsed time alone, so no-data micro-batches are unnecessary.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


class RunMode(StrEnum):
    """Controls when a job terminates."""

    # Run indefinitely, polling for new input at each trigger interval.
    CONTINUOUS = "continuous"
    # Process the available input and stop. Records awaiting later input stay buffered.
    CATCH_UP = "catch-up"
    # Treat the available input as complete: process it, flush buffered records and stop.
    FINISH = "finish"


@dataclass(frozen=True)
class RunOptions:
    """Execution options for a streaming job.

    `files_per_batch` and `step_rows` limit how much is reprocessed after a failure. They do not
    affect the result, regardless of the order of backlog files.
    """

    mode: RunMode = RunMode.CONTINUOUS
    interval: timedelta = timedelta(minutes=1)
    files_per_batch: int | None = 2_000
    step_rows: int = 50_000_000
    restarts: int = 3
    restart_delay: timedelta = timedelta(seconds=10)


RUN_TO_COMPLETION = RunOptions(mode=RunMode.FINISH)


@dataclass(frozen=True)
class Step:
    """A single streaming query within a job.

    `write` receives each micro-batch with a batch ID that is stable across replays and sorts
    after earlier IDs. `finish` runs at the end of input, and `interval` overrides the job's
    trigger interval. Every action on a micro-batch recomputes it, including state updates, so
    `write` should `materialize` a stateful batch if it uses it more than once.
    """

    name: str
    rows: DataFrame
    write: Callable[[DataFrame, str], None]
    finish: Callable[[], None] | None = None
    interval: timedelta | None = None


def publish_stream(name: str, df: DataFrame, dataset: Dataset) -> Step:
    """Build a step that appends `df` to `dataset` exactly once."""
    return Step(name, df, dataset.append)


def upsert_stream(name: str, df: DataFrame, table: KeyedTable) -> Step:
    """Build a step that upserts updates from the streaming aggregate `df` into `table`."""

    def upsert_batch(updates: DataFrame, batch_id: str) -> None:
        table.upsert(materialize(updates), batch_id)

    return Step(name, df, upsert_batch)


def create_scratch_locations(spark: SparkSession, job_name: str) -> tuple[str, str]:
    """Return new output and checkpoint paths in the shared work directory for a single job run."""
    work_dir = new_work_dir(spark, job_name)
    return f"{work_dir}/output", f"{work_dir}/checkpoint"


def run_job(
    stages: Sequence[Sequence[Step]],
    checkpoint: str,
    options: RunOptions,
    advance: Callable[[bool], None] | None = None,
) -> None:
    """Run a job's steps from their checkpoints. A stage may read the output of earlier stages.

    The `advance` callback processes the steps' stored output and receives an end-of-input flag.
    It is first called once the whole backlog has been read, then at every interval.
    """

    def run_advance(end_of_input: bool = False) -> None:
        if advance:
            with temporary_tables():
                advance(end_of_input)

    def run_attempt() -> None:
        is_continuous = options.mode == RunMode.CONTINUOUS
        if advance or not is_continuous:
            backlog_options = (
                replace(options, mode=RunMode.CATCH_UP) if is_continuous else options
            )
            for stage in stages:
                _run_steps(stage, checkpoint, backlog_options)
            run_advance(options.mode == RunMode.FINISH)
        if is_continuous:
            _run_steps(
                [step for stage in stages for step in stage],
                checkpoint,
                options,
                run_advance,
            )

    run_with_retries(run_attempt, options)


def run_with_retries(operation: Callable[[], None], options: RunOptions) -> None:
    """Call `operation`, retrying up to `options.restarts` times on failure."""
    for restarts_left in range(options.restarts, -1, -1):
        try:
            operation()
            return
        except Exception:
            if not restarts_left:
                raise
            logger.exception("job failed; restarting in %s", options.restart_delay)
            time.sleep(options.restart_delay.total_seconds())


def _run_steps(
    steps: Sequence[Step],
    checkpoint: str,
    options: RunOptions,
    on_interval: Callable[[], None] = lambda: None,
) -> None:
    """Run `steps` concurrently until all terminate. If one fails, stop the others."""
    queries: list[StreamingQuery] = []
    try:
        for step in steps:
            queries.append(_start_query(step, checkpoint, options))
        active, next_callback_at = queries, time.monotonic()
        while active:
            active = [query for query in active if not query.awaitTermination(1)]
            if time.monotonic() >= next_callback_at:
                next_callback_at = time.monotonic() + options.interval.total_seconds()
                on_interval()
    finally:
        for query in queries:
            query.stop()
    if options.mode == RunMode.FINISH:
        for step in steps:
            if step.finish:
                step.finish()


def _start_query(step: Step, checkpoint: str, options: RunOptions) -> StreamingQuery:
    if options.mode == RunMode.CONTINUOUS:
        interval = step.interval or options.interval
        trigger = {"processingTime": f"{interval.total_seconds()} seconds"}
    else:
        trigger = {"availableNow": True}

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Spark disables AQE for stateful streams, but the joins within a micro-batch need it.
        aqe_override = overridden(
            batch_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}
        )
        with aqe_override, temporary_tables():
            step.write(batch_df, f"{batch_id:010d}")

    spark = step.rows.sparkSession
    defaults = dict(STREAM_DEFAULTS)
    if is_local(spark):
        # State partitions are never coalesced, and the default of 200 is too high for local mode.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with overridden(spark, unset(spark, defaults)):
        return (
            step.rows.writeStream.outputMode("update")
            .foreachBatch(write_batch)
            .option("checkpointLocation", f"{checkpoint}/{step.name}")
            .trigger(**trigger)
            .start()
        )
