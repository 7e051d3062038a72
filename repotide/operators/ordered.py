"""Skew-resistant running aggregates and as-of joins.

A window partitioned by repository or hour sorts all rows of a hot key on one core. These operators
detect hot keys from a small sample and range-partition them into slices. The window runs per slice,
starting from a prefix row that aggregates all earlier slices. The input rows are shuffled once.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from repotide.operators.grouping import union_all
from repotide.operators.lookup import lookup_join
from repotide.plans.lineage import materialize_with_row_count
from repotide.session import get_shuffle_partitions

# A slice is a fraction of an average shuffle partition, but large enough to justify the overhead.
SLICES_PER_PARTITION = 4
MIN_SLICE_ROWS = 10_000
SAMPLES_PER_SLICE = 16

_PLACE = "_place"
_CUTS = "_cuts"
_SLICE = "_slice"
_IS_ROW = "_is_row"


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of `value` that gives the same result when applied to its partial results."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]


def total(value: Column | str) -> RunningAggregate:
    """Define a running sum of the integer `value`."""
    return RunningAggregate(value, F.sum)


def lowest(value: Column | str) -> RunningAggregate:
    """Define a running minimum of `value`, ignoring nulls. Structs compare field by field."""
    return RunningAggregate(value, F.min)


def highest(value: Column | str) -> RunningAggregate:
    """Define a running maximum of `value`, ignoring nulls. Structs compare field by field."""
    return RunningAggregate(value, F.max)


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    folds: Mapping[str, RunningAggregate],
    *,
    include_current: bool = True,
) -> DataFrame:
    """Add a column per running aggregate in `folds`, partitioned by `keys` and sorted by `order`.

    `order` is ascending with nulls first. Existing columns with the same name are replaced. Null is
    treated as a regular key, and empty `keys` gives a global window. `rows` is materialized
    eagerly.
    """
    if not keys:
        keyed = rows.withColumn("_all", F.lit(0))
        return with_running_aggregates(
            keyed, ["_all"], order, folds, include_current=include_current
        ).drop("_all")

    df, row_count = materialize_with_row_count(rows)
    values = df.withColumns(
        {name: _to_column(agg.value) for name, agg in folds.items()}
    )
    aggregate = (
        _aggregate_over_window
        if row_count <= 2 * MIN_SLICE_ROWS
        else _aggregate_in_slices
    )
    return aggregate(values, keys, order, folds, include_current)


def with_previous(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value_cols: Sequence[str] = (),
) -> DataFrame:
    """Add a `previous` struct with `order` and `value_cols` from the key's preceding row."""
    previous = highest(F.struct(*order, *value_cols))
    return with_running_aggregates(
        rows, keys, order, {"previous": previous}, include_current=False
    )


def as_of_join(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    event_time: Column | str,
    comparison: Literal["<", "<=", ">", ">="],
    probe_time: Column | str,
    folds: Mapping[str, RunningAggregate],
) -> DataFrame:
    """For each probe row, aggregate the same-key events where `event_time <comparison> probe_time`.

    Both sides are unioned and aggregated in one ordered pass, so the work is linear, whereas a
    range join would pair each probe with every event of its key. Times are timestamps or integers.
    Null keys and times never match. Each input is read up to three times, so materialize expensive
    inputs first.
    """
    inclusive = comparison.endswith("=")
    forward = comparison.startswith(">")
    event_rows = events.select(
        *keys,
        _to_column(event_time).alias("_time"),
        F.lit(False).alias("_is_probe"),
        *[_to_column(agg.value).alias(name) for name, agg in folds.items()],
    ).dropna(subset=[*keys, "_time"])
    probe_rows = probes.withColumns(
        {"_time": _to_column(probe_time), "_is_probe": F.lit(True)}
    )
    combined = union_all([probe_rows, event_rows])
    is_timestamp = isinstance(combined.schema["_time"].dataType, TimestampType)
    time = F.unix_micros("_time") if is_timestamp else F.col("_time")
    order = [F.bitwise_not(time) if forward else time, F.col("_is_probe") == inclusive]
    aggregated = _aggregate_in_slices(
        combined, keys, order, folds, include_current=True
    )
    return aggregated.filter("_is_probe").select(*probes.columns, *folds)


def _aggregate_over_window(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    folds: Mapping[str, RunningAggregate],
    include_current: bool,
) -> DataFrame:
    """Replace each column in `folds` with its running aggregate, using a standard window."""
    end = Window.currentRow if include_current else -1
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, end)
    )
    return rows.withColumns(
        {name: agg.aggregate(name).over(window) for name, agg in folds.items()}
    )


def _aggregate_in_slices(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    folds: Mapping[str, RunningAggregate],
    include_current: bool,
) -> DataFrame:
    """Run `_aggregate_over_window` with each hot key split across multiple tasks."""
    order_cols = [
        _to_column(column).alias(f"order_{index}") for index, column in enumerate(order)
    ]
    # The hash is a tiebreaker, so a slice boundary can fall between rows that are equal in `order`.
    sort_key = F.struct(*order_cols, F.xxhash64(*rows.columns).alias("tie")).alias(
        _PLACE
    )
    num_slices = SLICES_PER_PARTITION * get_shuffle_partitions(rows.sparkSession)
    boundaries = _sample_hot_key_boundaries(rows, keys, sort_key, num_slices)
    if boundaries is None:
        return _aggregate_over_window(rows, keys, order, folds, include_current)

    keyed = rows.select("*", sort_key)
    partials = (
        _with_slice_id(lookup_join(keyed, boundaries, keys, "inner"), num_slices)
        .groupBy(*keys, _SLICE)
        .agg(*[agg.aggregate(name).alias(name) for name, agg in folds.items()])
    )
    prefix_rows = _aggregate_over_window(
        partials, keys, [_SLICE], folds, include_current=False
    )
    sliced = _with_slice_id(
        lookup_join(keyed, boundaries, keys), num_slices
    ).withColumn(_IS_ROW, F.lit(True))
    combined = union_all([sliced, prefix_rows])
    aggregated = _aggregate_over_window(
        combined, [*keys, _SLICE], [_IS_ROW, *order], folds, include_current
    )
    return aggregated.filter(_IS_ROW).drop(_SLICE, _IS_ROW)


def _sample_hot_key_boundaries(
    rows: DataFrame, keys: Sequence[str], sort_key: Column, num_slices: int
) -> DataFrame | None:
    """Return the sorted slice boundaries of each hot key, or None if there are no hot keys.

    The sample is downsampled to a fixed number of rows per slice. This yields at most about
    `num_slices` boundaries regardless of input size, so they can be broadcast.
    """
    sampled = rows.sample(min(1.0, SAMPLES_PER_SLICE / MIN_SLICE_ROWS), seed=0)
    sample, sample_size = materialize_with_row_count(sampled.select(*keys, sort_key))
    if sample_size <= 2 * SAMPLES_PER_SLICE:
        return None
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(_PLACE))
    boundaries, num_hot_keys = materialize_with_row_count(
        sample.sample(min(1.0, SAMPLES_PER_SLICE * num_slices / sample_size), seed=1)
        .withColumn("_rank", rank)
        .filter(F.col("_rank") % SAMPLES_PER_SLICE == 0)
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list(_PLACE)).alias(_CUTS))
    )
    return F.broadcast(boundaries) if num_hot_keys else None


def _with_slice_id(rows: DataFrame, num_slices: int) -> DataFrame:
    """Assign slice IDs by binary search: the number of boundaries at or before each sort key."""
    rows = rows.withColumn(_SLICE, F.lit(0))
    for bit in reversed(range(num_slices.bit_length())):
        candidate = F.col(_SLICE) + (1 << bit)
        reaches_boundary = F.get(_CUTS, candidate - 1) <= F.col(_PLACE)
        rows = rows.withColumn(
            _SLICE, F.when(reaches_boundary, candidate).otherwise(F.col(_SLICE))
        )
    return rows.drop(_PLACE, _CUTS)


def _to_column(column: Column | str) -> Column:
    return F.col(column) if isinstance(column, str) else column
