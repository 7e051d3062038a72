"""Many-to-one joins that let adaptive query execution (AQE) split skewed partitions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df` to `lookup_df`, which must have at most one row per key, using null-safe equality.

    The lookup table is usually an aggregate on the join keys. A plain join would reuse that
    aggregate's partitioning, which prevents skew join optimization and sends every row of a hot
    key to one task. Null-safe equality forces a separate shuffle on both sides, so AQE can split
    skewed partitions, or broadcast the table if it turns out to be small at runtime.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return df.join(lookup_df.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def shuffle_lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run `lookup_join` as a sort-merge join, for lookup tables that grow with the input.

    Spark estimates a materialized table's size from its files, so a million rows of IDs can fall
    below the broadcast threshold. Each join would then collect the whole table to the driver.
    """
    return lookup_join(df, lookup_df.hint("merge"), keys, how)
