"""Append-only datasets with one directory per batch."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from repotide.operators.lookup import lookup_join
from repotide.sources.locations import Location
from repotide.sources.tables import read_stream

_COMPRESSION = {"parquet": "zstd", "json": "none", "text": "none"}
_BATCH_PREFIX = "batch="
_CONCURRENT_WRITES = 8


class Dataset:
    """A directory of named batches, each committed atomically and at most once.

    A batch is written to a hidden staging directory and then renamed, so readers never see a
    partial batch, and rewriting a batch is a no-op. This turns at-least-once `foreachBatch` calls
    into exactly-once output. Like Spark's streaming checkpoints, it requires a file system with
    atomic renames. Unlike Spark's file sink, it lets batch jobs append to a stream's output.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        format: str = "parquet",
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._format = format
        self._written: dict[str, Location] = {}

    def create(self) -> None:
        """Create the directory if needed, so that readers can start before the first batch."""
        Location(self.spark, self.path).make_folder()

    def batches(self) -> list[str]:
        """Return the sorted names of the committed batches."""
        names = Location(self.spark, self.path).children()
        return [
            name.removeprefix(_BATCH_PREFIX)
            for name in names
            if name.startswith(_BATCH_PREFIX)
        ]

    def has(self, batch: str) -> bool:
        """Return whether `batch` has been committed."""
        return Location(self.spark, self.folder(batch)).exists()

    def mark(self, batch: str) -> None:
        """Commit an empty batch as a marker."""
        Location(self.spark, self.folder(batch)).make_folder()

    def read(self, batches: Sequence[str] | None = None) -> DataFrame:
        """Read the given batches, or all batches by default."""
        if batches is None:
            paths = [self.path] if Location(self.spark, self.path).exists() else []
        else:
            paths = [self.folder(batch) for batch in batches]
        return self.read_folders(paths)

    def read_folders(self, paths: Sequence[str]) -> DataFrame:
        """Recursively read `paths`, which may be subdirectories of batches."""
        if not paths:
            # The limit tells the optimizer that there is nothing to join or read.
            return self.spark.createDataFrame([], self.schema).limit(0)
        reader = self.spark.read.schema(self.schema).option("recursiveFileLookup", True)
        return reader.format(self._format).load(list(paths))

    def stream(
        self, schema: StructType | str | None = None, files_per_batch: int | None = None
    ) -> DataFrame:
        """Stream existing and future Parquet batches, optionally only the columns in `schema`."""
        self.create()
        return read_stream(
            self.spark, self.path, schema or self.schema, files_per_batch
        )

    def append(self, rows: DataFrame, batch: str | None = None) -> None:
        """Append `rows` as `batch` unless it already exists. Without a batch name, always append."""
        writer = rows.select(*self.schema.names).write.format(self._format)
        writer = writer.option("compression", _COMPRESSION[self._format])
        self.publish(batch or uuid.uuid4().hex, writer.save)

    def append_counting(
        self, rows: DataFrame, batch: str, conditions: Mapping[str, Column]
    ) -> dict[str, int]:
        """Append `rows`, counting the rows that match each named condition in the same pass.

        If the batch already exists, it is read back and counted instead.
        """
        counts = [
            F.count_if(condition).alias(name) for name, condition in conditions.items()
        ]
        if self.has(batch):
            return self.read([batch]).agg(*counts).first().asDict()
        observation = Observation()
        self.append(rows.observe(observation, *counts), batch)
        return observation.get

    def insert_missing(self, rows: DataFrame, keys: Sequence[str]) -> None:
        """Append the `rows` whose `keys` are not yet in the dataset."""
        self.append(lookup_join(rows, self.read().select(*keys), keys, "anti"))

    def publish(self, batch: str, write: Callable[[str], None]) -> None:
        """Call `write` on a staging directory and commit it as `batch`, unless that batch exists."""
        if not self.has(batch):
            self.publish_and_name(write, lambda: batch)

    def publish_and_name(
        self, write: Callable[[str], None], get_name: Callable[[], str]
    ) -> None:
        """Publish a new batch whose name, from `get_name`, is known only after it is written."""
        staging_dir = Location(self.spark, f"{self.path}/_writing-{uuid.uuid4().hex}")
        write(staging_dir.path)
        batch = get_name()
        target_dir = Location(self.spark, self.folder(batch))
        staging_dir.rename(target_dir)
        self._written[batch] = target_dir

    def discard_own_batch(self, batch: str) -> None:
        """Delete `batch` if this instance wrote it.

        Data from earlier runs or other writers is never deleted.
        """
        if batch in self._written:
            self._written.pop(batch).remove()

    def folder(self, batch: str) -> str:
        """Validate the batch name and return its directory path."""
        if not re.fullmatch(r"[\w.-]+", batch):
            raise ValueError(f"the batch name {batch!r} cannot be the name of a folder")
        return f"{self.path}/{_BATCH_PREFIX}{batch}"


def write_concurrently(
    spark: SparkSession, writes: Iterable[Callable[[], None]]
) -> None:
    """Run independent writes concurrently, so that small ones don't leave the cluster idle."""
    with ThreadPoolExecutor(_CONCURRENT_WRITES) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(write)) for write in writes
        ]
    for future in futures:
        future.result()
