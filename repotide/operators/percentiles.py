"""Exact percentiles per key, without collecting all of a key's values in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repotide.functions.counts import sums
from repotide.operators.lookup import lookup_join
from repotide.operators.ordered import with_running_aggregates, total


def exact_percentiles(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    percents: Mapping[str, int],
    /,
    **counts: Column,
) -> DataFrame:
    """Return one row per key, with the additive aggregates `counts` and one column per percentile.

    A percentile is the smallest `value` with at least that percentage of the non-null values at
    or below it, and null if there are none. Spark's built-in exact percentile keeps all of a key's
    values in memory; this uses cumulative counts over a distributed histogram instead.
    """
    histogram = rows.groupBy(*keys, value).agg(
        F.count(value).alias("_values"),
        *[count.alias(name) for name, count in counts.items()],
    )
    cumulative = with_running_aggregates(
        histogram, keys, [value], {"_at_or_below": total("_values")}
    )
    group_sizes = cumulative.groupBy(*keys).agg(F.sum("_values").alias("_size"))

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(
                F.col("_at_or_below") * 100 >= F.col("_size") * percent, F.col(value)
            )
        )

    percentiles = [
        percentile(percent).alias(name) for name, percent in percents.items()
    ]
    return (
        lookup_join(cumulative, group_sizes, keys)
        .groupBy(*keys)
        .agg(*sums(*counts), *percentiles)
    )
