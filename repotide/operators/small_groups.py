"""Separate the many small groups from the few hot keys, and process each small group in a task."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from repotide.operators.lookup import lookup_join
from repotide.plans.lineage import materialize_with_row_count
from repotide.plans.shipping import ships_with_tasks

# Maximum rows of a single group that a task holds in memory: about 300 MB as arrays.
MAX_ROWS_PER_TASK = 1_000_000

_BATCH_ROWS = 100_000


def find_hot_keys(
    rows: DataFrame, keys: Sequence[str], max_rows: int
) -> DataFrame | None:
    """Return the `keys` that have more than `max_rows` rows, or None if there are none."""
    group_sizes = rows.groupBy(*keys).count()
    hot_keys, count = materialize_with_row_count(
        group_sizes.where(F.col("count") > max_rows).select(*keys)
    )
    return hot_keys if count else None


def dispatch_by_group_size(
    rows: DataFrame,
    key: str,
    max_rows: int,
    process_small: Callable[[DataFrame], DataFrame],
    process_large: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply `process_small` to groups of up to `max_rows` rows and `process_large` to the rest.

    The results are unioned. `rows` is scanned several times, so it should be materialized.
    """
    hot_keys = find_hot_keys(rows, [key], max_rows)
    if hot_keys is None:
        return process_small(rows)
    small_groups, large_groups = (
        lookup_join(rows, hot_keys, [key], how) for how in ("anti", "semi")
    )
    return process_small(small_groups).unionByName(process_large(large_groups))


@ships_with_tasks
def map_small_groups(
    rows: DataFrame, function: Callable[[pa.Table], Sequence], schema: str
) -> DataFrame:
    """Apply `function` to Arrow tables of complete groups; it must return the columns of `schema`.

    Rows are grouped by their first column, and the caller must ensure that each group is small.
    Unlike `applyInArrow`, this passes many groups per call, as most have only a few rows.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for groups in _iter_complete_groups(batches):
            yield from pa.table(list(function(groups)), schema=arrow_schema).to_batches(
                _BATCH_ROWS
            )

    key = rows.columns[0]
    return (
        rows.repartition(key)
        .sortWithinPartitions(key)
        .mapInArrow(process_partition, schema)
    )


def index_nodes(rows: pa.Table, *columns: str) -> tuple[pa.Table, np.ndarray]:
    """Return the distinct (`graph`, `node`) pairs in `columns`, and each column as indices to them.

    Nulls map to the index one past the last node.
    """
    graphs = rows["graph"].combine_chunks().dictionary_encode()
    names = pa.concat_arrays(
        [rows[column].combine_chunks() for column in columns]
    ).dictionary_encode()
    row_graph_ids = np.tile(graphs.indices.to_numpy().astype(np.int64), len(columns))
    nodes = pc.add(
        row_graph_ids * len(names.dictionary), names.indices
    ).dictionary_encode()
    graph_ids, name_ids = np.divmod(nodes.dictionary.to_numpy(), len(names.dictionary))
    table = pa.table(
        {
            "graph": graphs.dictionary.take(graph_ids),
            "node": names.dictionary.take(name_ids),
        }
    )
    indices = nodes.indices.fill_null(len(table)).to_numpy().astype(np.int64)
    return table, indices.reshape(len(columns), -1)


def _iter_complete_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_group_start = pc.index(batch[0], batch[0][-1]).as_py()
        if last_group_start and sum(map(len, buffer)) >= _BATCH_ROWS:
            yield pa.Table.from_batches([*buffer, batch[:last_group_start]])
            buffer, batch = [], batch[last_group_start:]
        buffer.append(batch)
    if buffer:
        yield pa.Table.from_batches(buffer)
