"""Per-key row selection. Each operator reduces hot keys map-side, before the shuffle."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    *aggregates: Column,
) -> DataFrame:
    """Return the first row per key by `order`, plus `aggregates` over all rows of that key."""
    return _select_per_key(F.min_by, df, keys, order, aggregates)


def last_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    *aggregates: Column,
) -> DataFrame:
    """Return the last row per key by `order`, plus `aggregates` over all rows of that key."""
    return _select_per_key(F.max_by, df, keys, order, aggregates)


def _select_per_key(
    selector: Callable[[Column, Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    aggregates: Sequence[Column],
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in keys]
    selected_row = selector(F.struct(*value_cols), F.struct(*order)).alias("_chosen")
    groups = df.groupBy(*keys).agg(selected_row, *aggregates)
    return groups.select(
        *["_chosen.*" if name == "_chosen" else name for name in groups.columns]
    )


def top_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], top_n: int
) -> DataFrame:
    """Return the first `top_n` rows per key by `order`, with a 1-based `position` column.

    Spark applies the limit in every map task (`WindowGroupLimit`), so a hot key shuffles at most
    `top_n` rows per task.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("position", position).filter(F.col("position") <= top_n)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union `dfs` by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
