"""Materialize intermediate results on shared storage, so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from repotide.session import is_local
from repotide.sources.locations import Location

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_owned_tables: ContextVar[list[Location]] = ContextVar("own_tables")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory.

    It must be configured except in local mode, which falls back to a temporary directory.
    """
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise ValueError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="repotide-"))
    return context.getCheckpointDir()


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this application's subdirectory of the checkpoint directory."""
    app_id = spark.sparkContext.applicationId
    return f"{get_checkpoint_dir(spark)}/repotide-{app_id}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write `rows` to a new Parquet table under the checkpoint directory, and read it back.

    Unlike a checkpoint, a Parquet table has accurate size statistics and supports column pruning.
    A checkpoint inherits its plan's size estimate, which every join in a loop multiplies.
    """
    spark = rows.sparkSession
    path = new_work_dir(spark, "table")
    rows.write.parquet(path, mode="error", partitionBy=list(partition_by) or None)
    if (tables := _owned_tables.get(None)) is not None:
        tables.append(Location(spark, path))
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_counts(
    rows: DataFrame, *conditions: Column
) -> tuple[DataFrame, list[int]]:
    """Materialize `rows`, counting the rows that match each of `conditions` in the same pass."""
    observation = Observation()
    counts = [
        F.count_if(condition).alias(str(i)) for i, condition in enumerate(conditions)
    ]
    table = materialize(rows.observe(observation, *counts))
    metrics = observation.get
    return table, [metrics[str(i)] for i in range(len(conditions))]


def materialize_with_row_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize `rows` and return the table with its row count."""
    table, (row_count,) = materialize_with_counts(rows, F.lit(True))
    return table, row_count


def reopened(table: DataFrame, spark: SparkSession) -> DataFrame:
    """Read a table returned by `materialize` in another session."""
    return spark.read.schema(table.schema).parquet(*table.inputFiles())


@contextmanager
def temporary_tables() -> Iterator[None]:
    """On exit, delete only the tables that `materialize` created inside this context."""
    tables: list[Location] = []
    token = _owned_tables.set(tables)
    try:
        yield
    finally:
        _owned_tables.reset(token)
        for table in tables:
            table.remove()
