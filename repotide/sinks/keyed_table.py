"""Tables with one current row per key, stored as plain Parquet."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from repotide.functions.counts import coalesce_zero, sums
from repotide.operators.grouping import last_per_key, union_all
from repotide.operators.lookup import lookup_join
from repotide.plans.lineage import materialize
from repotide.sinks.dataset import Dataset
from repotide.sources.locations import Location

SMALL_TABLE_BYTES = 64 << 20
MAX_CHANGE_SETS = 100
IDS_PER_PART, MAX_ID_PARTS = 1 << 22, 1024

# A layer holds a full partition snapshot, all changes since that snapshot, or one write's changes.
_SNAPSHOT = "snapshot"
_MERGED = "merged"
_CHANGES = "changes"
_DELETED = "_deleted"
_VERSION = "_version"
_LAYER = "table_layer"


class _Layer(NamedTuple):
    version: str
    part: int
    kind: str
    location: Location


def partition_by_id_range(column: str) -> Column:
    """Return a partition expression over id ranges, for tables where mostly recent ids change."""
    return F.pmod(F.floor(F.col(column) / IDS_PER_PART), F.lit(MAX_ID_PARTS))


class KeyedTable:
    """A single-writer table that supports upserts by key.

    `part` is an integer partition expression over the keys, with bounded cardinality. Writes and
    lookups touch only the partitions of their keys. Small partitions are copy-on-write; large ones
    are merge-on-read, storing only changed rows until these reach half the snapshot's size. Each
    write commits one batch to a `Dataset`, so it is atomic.

    For each key the last write wins or, with `order`, the row that sorts highest by those columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        part: Column | None = None,
        order: Sequence[str] = (),
    ) -> None:
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.keys, self._order = list(keys), list(order)
        self._has_parts = part is not None
        self._part = coalesce_zero(part if self._has_parts else F.lit(0))
        storage_schema = (
            StructType(list(self.schema)).add(_DELETED, "boolean").add(_VERSION, "long")
        )
        self._store = Dataset(spark, path, storage_schema)
        self._listed: dict[str, list[_Layer]] = {}
        self._own: list[_Layer] = []

    def read(self, part_filter: Callable[[int], bool] = lambda part: True) -> DataFrame:
        """Return the current row for each key in the partitions selected by `part_filter`."""
        live_layers = [
            layer
            for part, layers in self._live().items()
            if part_filter(part)
            for layer in layers
        ]
        return self._overlay(*self._rows(live_layers)).select(*self.schema.names)

    def rows_matching(self, lookup_keys: DataFrame) -> DataFrame:
        """Return the current rows that match `lookup_keys`, whose columns are a subset of the keys.

        `lookup_keys` must include the columns that `part` is computed from.
        """
        live_layers = self._live()
        snapshot, changes = self._rows(
            [x for part in self._parts_of(lookup_keys) for x in live_layers[part]]
        )

        def filter_by_keys(rows: DataFrame) -> DataFrame:
            return lookup_join(
                rows, lookup_keys.distinct(), lookup_keys.columns, "semi"
            )

        current = self._overlay(
            filter_by_keys(snapshot), [filter_by_keys(rows) for rows in changes]
        )
        return current.select(*self.schema.names)

    def upsert(
        self, rows: DataFrame, batch: str | None = None, delete: DataFrame | None = None
    ) -> None:
        """Upsert `rows`, which must have unique keys, and remove keys that are only in `delete`.

        A write with the same `batch` name as the previous one is treated as a replay and skipped.
        """
        versions = [name.split("-", 2) for name in self._store.batches()]
        if batch and any(name == batch for _, _, name in versions):
            return
        version_number = int(versions[-1][0]) + 1 if versions else 0
        changes = rows.select(*self.schema.names, F.lit(False).alias(_DELETED))
        if delete is not None:
            deleted_keys = lookup_join(
                delete.select(*self.keys), rows.select(*self.keys), self.keys, "anti"
            )
            changes = union_all(
                [changes, deleted_keys.withColumn(_DELETED, F.lit(True))]
            )
        changes = changes.withColumn(_VERSION, F.lit(version_number).cast("long"))

        live_layers = self._live()
        if live_layers and self._has_parts:
            changes = materialize(changes)
        kinds = {
            part: _choose_layer_kind(live_layers[part])
            for part in (self._parts_of(changes) if live_layers else ())
        }
        layer_rows = self._new_layers(changes, kinds, live_layers)
        writer = layer_rows.write.partitionBy(_LAYER).option("compression", "zstd")
        kind = _SNAPSHOT if set(kinds.values()) <= {_SNAPSHOT} else _CHANGES
        version = f"{version_number:010d}-{kind}-{batch or ''}"
        self._store.publish(version, writer.parquet)
        self._own += self._layers_of(version)
        self._discard_outdated(live_layers)

    def add(self, increments: DataFrame, batch: str, drop_zeros: bool = False) -> None:
        """Add `increments` to the stored values for their keys, at most once per `batch`."""
        increments = materialize(increments)
        value_columns = increments.drop(*self.keys).columns
        combined = increments.unionByName(
            self.rows_matching(increments.select(*self.keys))
        )
        totals = combined.groupBy(*self.keys).agg(*sums(*value_columns))
        if drop_zeros:
            self.upsert(
                totals.filter(F.exists(F.array(*value_columns), lambda n: n != 0)),
                batch,
                totals,
            )
        else:
            self.upsert(totals, batch)

    def _parts_of(self, rows: DataFrame) -> list[int]:
        if not self._has_parts:
            return [0]
        return [part for (part,) in rows.select(self._part).distinct().collect()]

    def _layers_of(self, version: str) -> list[_Layer]:
        if version not in self._listed:
            spark = self._store.spark
            version_dir = self._store.folder(version)
            self._listed[version] = []
            for name in Location(spark, version_dir).children():
                if name.startswith(f"{_LAYER}="):
                    part, kind = name.removeprefix(f"{_LAYER}=").split("_")
                    location = Location(spark, f"{version_dir}/{name}")
                    self._listed[version].append(
                        _Layer(version, int(part), kind, location)
                    )
        return self._listed[version]

    def _live(self) -> dict[int, list[_Layer]]:
        """Return each partition's latest snapshot layer, followed by its later change layers."""
        live_layers: dict[int, list[_Layer]] = defaultdict(list)
        for version in self._store.batches():
            for layer in self._layers_of(version):
                retained_count = {_SNAPSHOT: 0, _MERGED: 1}.get(layer.kind)
                live_layers[layer.part] = [
                    *live_layers[layer.part][:retained_count],
                    layer,
                ]
        return live_layers

    def _rows(self, layers: Sequence[_Layer]) -> tuple[DataFrame, list[DataFrame]]:
        """Read `layers`, returning the snapshot rows and any change rows separately."""
        snapshot_paths = [
            layer.location.path for layer in layers if layer.kind == _SNAPSHOT
        ]
        change_paths = [
            layer.location.path for layer in layers if layer.kind != _SNAPSHOT
        ]
        read = self._store.read_folders
        return read(snapshot_paths), [read(change_paths)] if change_paths else []

    def _newest(self, rows: Sequence[DataFrame]) -> DataFrame:
        return last_per_key(union_all(rows), self.keys, [*self._order, _VERSION])

    def _overlay(self, snapshot: DataFrame, changes: Sequence[DataFrame]) -> DataFrame:
        if changes:
            changed_keys = union_all(changes).select(*self.keys).distinct()
            matched = (
                [lookup_join(snapshot, changed_keys, self.keys, "semi")]
                if self._order
                else []
            )
            unchanged = lookup_join(snapshot, changed_keys, self.keys, "anti")
            snapshot = unchanged.unionByName(self._newest([*matched, *changes]))
        return snapshot.filter(~F.col(_DELETED))

    def _new_layers(
        self,
        changes: DataFrame,
        kinds: dict[int, str],
        live_layers: dict[int, list[_Layer]],
    ) -> DataFrame:
        """Return the rows to write for the partitions in `kinds`; if none, snapshot `changes`."""

        def with_layer_column(rows: DataFrame, kind: str) -> DataFrame:
            return rows.withColumn(_LAYER, F.concat_ws("_", self._part, F.lit(kind)))

        def build_layer(kind: str) -> DataFrame:
            partitions = [part for part in kinds if kinds[part] == kind]
            new_changes = changes.filter(self._part.isin(partitions))
            if kind == _CHANGES:
                return with_layer_column(new_changes, kind)
            snapshot, prior_changes = self._rows(
                [layer for part in partitions for layer in live_layers[part]]
            )
            if kind == _MERGED:
                return with_layer_column(
                    self._newest([*prior_changes, new_changes]), kind
                )
            # Keep the new tombstones, so that a partition that became empty still gets a layer.
            current = self._overlay(snapshot, [*prior_changes, new_changes])
            return with_layer_column(
                current.unionByName(new_changes.filter(_DELETED)), kind
            )

        return (
            union_all(map(build_layer, set(kinds.values())))
            if kinds
            else with_layer_column(changes, _SNAPSHOT)
        )

    def _discard_outdated(self, before: dict[int, list[_Layer]]) -> None:
        """Delete this run's layers that were already outdated `before` the last write.

        Layers that were live until that write are retained for readers still using them.
        """
        latest_version = self._store.batches()[-1]
        outdated = [
            x
            for x in self._own
            if x.version != latest_version and x not in before[x.part]
        ]
        self._own = [layer for layer in self._own if layer not in outdated]
        for layer in outdated:
            layer.location.remove()
        for version in {x.version for x in outdated} - {x.version for x in self._own}:
            self._store.discard_own_batch(version)


def _choose_layer_kind(live_layers: Sequence[_Layer]) -> str:
    """Choose the layer kind for a partition's next write, given its `live_layers`."""
    snapshot_size, *change_sizes = [layer.location.size() for layer in live_layers] or [
        0
    ]
    if snapshot_size <= max(SMALL_TABLE_BYTES, 2 * sum(change_sizes)):
        return _SNAPSHOT
    return _MERGED if len(change_sizes) >= MAX_CHANGE_SETS else _CHANGES
