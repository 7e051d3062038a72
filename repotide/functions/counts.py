"""Null-safe arithmetic on numeric and array columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def coalesce_zero(column: Column | str) -> Column:
    """Cast `column` to bigint, replacing null with 0."""
    return F.coalesce(column, F.lit(0)).cast("long")


def coalesce_empty_array(column: Column | str) -> Column:
    """Replace a null array with an empty array."""
    return F.coalesce(column, F.array())


def array_length(column: Column | str) -> Column:
    """Return the length of an array, or 0 if it is null."""
    return F.coalesce(F.array_size(column), F.lit(0))


def array_sum(column: Column | str) -> Column:
    """Sum a numeric array, treating null elements and a null array as 0."""
    zero = F.lit(0).cast("long")
    return coalesce_zero(
        F.aggregate(column, zero, lambda acc, x: acc + coalesce_zero(x))
    )


def sums(*names: str) -> list[Column]:
    """Return a sum aggregate for each named column, aliased to the same name."""
    return [F.sum(name).alias(name) for name in names]


def churn(file_entry: Column) -> Column:
    """Return the total number of lines added and deleted in a file entry."""
    return coalesce_zero(file_entry["additions"]) + coalesce_zero(
        file_entry["deletions"]
    )
