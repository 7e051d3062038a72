"""Streaming deduplication with no limit on how late a duplicate can arrive.

`dropDuplicates` alone keeps an arbitrary row of a micro-batch, and shuffles all copies of a hot key
to one task. These operators aggregate before the shuffle instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repotide.operators.grouping import first_per_key

# In a stream, `current_timestamp` is the micro-batch timestamp and is stable across replays.
_BATCH_TIME_COLUMN = "_batch_time"


def aggregate_deliveries(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Emit updated `aggregates` per key, with `is_new` set in the key's first micro-batch."""
    is_new = F.min(_BATCH_TIME_COLUMN) == F.max(_BATCH_TIME_COLUMN)
    timestamped = df.withColumn(_BATCH_TIME_COLUMN, F.current_timestamp())
    return timestamped.groupBy(*keys).agg(is_new.alias("is_new"), *aggregates)


def deduplicate_rows(df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first occurs."""
    return aggregate_deliveries(df, df.columns).filter("is_new").drop("is_new")


def deduplicate_by_order(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Emit each key's new minimum row by `order_by`, setting `displaces` if it replaces another.

    Micro-batches may arrive in any order. The current minimum row per key stays in the state store.
    """
    timestamped = df.withColumn(_BATCH_TIME_COLUMN, F.current_timestamp())
    batch_bounds = F.min(_BATCH_TIME_COLUMN).alias("_first_batch"), F.max(
        _BATCH_TIME_COLUMN
    ).alias("_this_batch")
    first_rows = first_per_key(timestamped, keys, order_by, *batch_bounds)
    displaces = (F.col("_first_batch") < F.col("_this_batch")).alias("displaces")
    updates = first_rows.filter(F.col(_BATCH_TIME_COLUMN) == F.col("_this_batch"))
    return updates.select(*df.columns, displaces)
