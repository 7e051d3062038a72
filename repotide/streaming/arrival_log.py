"""A persisted log of a stream that supports reads by arrival time, regardless of file order."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from repotide.session import overridden
from repotide.sinks.dataset import Dataset
from repotide.sources.locations import Location

# Sentinel lower and upper bounds for arrival times, in microseconds.
BEGINNING, END = -(2**62), 2**62

# Stored as a long, since some timestamp encodings lack the Parquet statistics for data skipping.
_ARRIVAL_COLUMN = "_arrival"

_SLOT, _RARE = "period_slot", "is_rare"

# Periods are assigned round-robin to this many partitions, limiting the open files per task.
_NUM_SLOTS = 16

# Parquet's default per-file buffer sizes in bytes, to be divided among a task's open files.
_PARQUET_WRITE_OPTIONS = {
    "parquet.block.size": 128 << 20,
    "parquet.page.size": 1 << 20,
    "parquet.dictionary.page.size": 1 << 20,
}


class LoggedBatch(NamedTuple):
    """Metadata for a logged micro-batch: batch ID, first and last arrival times, and row count."""

    batch: int
    first: int
    last: int
    rows: int

    @property
    def name(self) -> str:
        return f"{self.batch:010d}_{self.first}_{self.last}_{self.rows}"


class ArrivalPeriods(NamedTuple):
    """Tumbling arrival-time windows of size `length`, indexed from 0 at `origin`."""

    origin: int
    length: int

    def numbers(self, first: int, last: int) -> range:
        """Return the indices of the periods covering the times `first` through `last`."""
        return range(
            (first - self.origin) // self.length,
            (last - self.origin) // self.length + 1,
        )

    def end(self, index: int) -> int:
        """Return the inclusive end time of a period."""
        return self.origin + (index + 1) * self.length - 1

    @property
    def slot_prefix(self) -> str:
        """The partition value prefix that distinguishes runs with different period settings."""
        return f"{self.origin}_{self.length}_{_NUM_SLOTS}_"

    def slot(self) -> Column:
        """Return the partition value for a row's period."""
        offset = F.pmod(arrival() - self.origin, F.lit(_NUM_SLOTS * self.length))
        slot_index = F.call_function("div", offset, F.lit(self.length))
        return F.concat(F.lit(self.slot_prefix), slot_index.cast("string"))


def arrival() -> Column:
    """Return a row's arrival time in microseconds."""
    return F.unix_micros("arrived_at")


class ArrivalLog:
    """Writes each micro-batch of `stream` once, under a name that encodes its time range.

    With `periods`, adjacent periods go to different partitions, so one can be read without
    scanning the others. Rows matching the `rare` predicate go to a separate subpartition.
    """

    def __init__(
        self,
        stream: DataFrame,
        path: str,
        periods: ArrivalPeriods | None = None,
        rare: Column | None = None,
    ) -> None:
        schema = StructType(list(stream.schema)).add(_ARRIVAL_COLUMN, "long")
        self._dataset = Dataset(stream.sparkSession, path, schema)
        self._periods = periods
        self._filed_by = {_SLOT: periods.slot()} if periods else {}
        if rare is not None:
            self._filed_by[_RARE] = rare.eqNullSafe(True)
        self._listed: dict[LoggedBatch, dict[int, str]] = {}

    def parts(self) -> list[LoggedBatch]:
        """Return all logged batches, oldest first."""
        return [
            LoggedBatch(*map(int, name.split("_"))) for name in self._dataset.batches()
        ]

    def append(self, df: DataFrame, batch_id: str) -> None:
        """Append a micro-batch unless it has already been logged."""
        if any(logged.batch >= int(batch_id) for logged in self.parts()):
            return
        metrics = Observation()
        observed = df.withColumn(_ARRIVAL_COLUMN, arrival()).observe(
            metrics,
            F.coalesce(F.min(_ARRIVAL_COLUMN), F.lit(END)).alias("first"),
            F.coalesce(F.max(_ARRIVAL_COLUMN), F.lit(BEGINNING)).alias("last"),
            F.count("*").alias("rows"),
        )
        self._dataset.publish_and_name(
            partial(self._write, observed),
            lambda: LoggedBatch(int(batch_id), **metrics.get).name,
        )

    def period_ends(self, batch: LoggedBatch) -> list[int] | None:
        """Infer the end of each non-empty period from the partitions of `batch`; None if unknown."""
        if not (slots := self._slots_of(batch)):
            return None
        indices = self._periods.numbers(batch.first, batch.last)
        if len(indices) > _NUM_SLOTS:
            return None
        return [
            self._periods.end(index) for index in indices if index % _NUM_SLOTS in slots
        ]

    def read(
        self,
        batches: Sequence[LoggedBatch],
        after: int = BEGINNING,
        until: int = END,
        skip_common: bool = False,
    ) -> DataFrame:
        """Read the rows of `batches` with arrival times in the range (`after`, `until`].

        `skip_common` prunes partitions known to contain no rows matching `rare`.
        """
        batches = [
            batch for batch in batches if batch.last > after and batch.first <= until
        ]
        paths = [
            folder for batch in batches for folder in self._folders(batch, after, until)
        ]
        if skip_common:
            paths = [folder for path in paths for folder in self._without_common(path)]
        in_range = (F.col(_ARRIVAL_COLUMN) > after) & (F.col(_ARRIVAL_COLUMN) <= until)
        return self._dataset.read_folders(paths).filter(in_range).drop(_ARRIVAL_COLUMN)

    def discard(self, batches: Sequence[LoggedBatch], until: int) -> None:
        """Delete `batches` written by this run that end by `until`, always keeping the last batch."""
        for batch in batches[:-1]:
            if batch.last <= until:
                self._dataset.discard_own_batch(batch.name)

    def _write(self, df: DataFrame, folder: str) -> None:
        num_slots = _NUM_SLOTS if _SLOT in self._filed_by else 1
        max_open_files = 2 * num_slots if _RARE in self._filed_by else num_slots
        buffer_options = {
            key: size // max_open_files for key, size in _PARQUET_WRITE_OPTIONS.items()
        }
        writer = df.withColumns(self._filed_by).write.options(**buffer_options)
        # Keep the writer limit above the open file count so Spark does not sort rows by partition.
        writer_conf = {
            "spark.sql.maxConcurrentOutputFileWriters": str(2 * max_open_files)
        }
        with overridden(df.sparkSession, writer_conf):
            writer.parquet(folder, partitionBy=list(self._filed_by) or None)

    def _slots_of(self, batch: LoggedBatch) -> dict[int, str]:
        """Return a batch's partition paths by slot; empty unless it used the current periods."""
        if self._periods and batch not in self._listed:
            folder = self._dataset.folder(batch.name)
            prefix = f"{_SLOT}={self._periods.slot_prefix}"
            self._listed[batch] = {
                int(name.removeprefix(prefix)): f"{folder}/{name}"
                for name in Location(self._dataset.spark, folder).children()
                if name.startswith(prefix)
            }
        return self._listed.get(batch, {})

    def _folders(self, batch: LoggedBatch, after: int, until: int) -> list[str]:
        if not (slots := self._slots_of(batch)):
            return [self._dataset.folder(batch.name)]
        indices = self._periods.numbers(
            max(batch.first, after + 1), min(batch.last, until)
        )
        return [
            slots[index % _NUM_SLOTS]
            for index in indices[:_NUM_SLOTS]
            if index % _NUM_SLOTS in slots
        ]

    def _without_common(self, folder: str) -> list[str]:
        names = Location(self._dataset.spark, folder).children()
        if f"{_RARE}=false" not in names:
            return [folder]
        return [f"{folder}/{name}" for name in names if name == f"{_RARE}=true"]
