"""Intermediate tables for operators whose shuffle volume is comparable to the corpus size."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from repotide.llm.batches import SLICE_BYTES
from repotide.plans.lineage import materialize, temporary_tables, new_work_dir
from repotide.session import overridden

_BASE_CONF = {
    # Without this, shuffle files stay on disk until garbage collection triggers their cleanup.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Sending an Arrow batch to Python keeps several copies of it in off-heap memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(SLICE_BYTES),
}
# Hashes are incompressible, and large batches of arrays are copied repeatedly as they grow.
_CACHE_CONF = {
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    "spark.sql.inMemoryColumnarStorage.batchSize": "50",
}
# For tables of hashes, which do not benefit from Parquet dictionary encoding.
NO_DICTIONARY_CONF = {"parquet.enable.dictionary": "false"}
# Use a shuffled hash join to avoid sorting when every partition of one side is small enough.
HASH_JOIN_CONF = {"spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64MB"}
# When joining with a filtered table, pre-filter the other side with a 2 MB Bloom filter.
BLOOM_FILTER_CONF = {
    "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "0",
    "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": "256MB",
    "spark.sql.optimizer.runtime.bloomFilter.expectedNumItems": "4000000",
    "spark.sql.optimizer.runtime.bloomFilter.numBits": str(1 << 24),
}


def write_scratch_table(
    rows: DataFrame, extra_conf: Mapping[str, str] | None = None
) -> DataFrame:
    """Write `rows` to shared storage with skew join handling, then clean up the shuffle files."""
    with overridden(rows.sparkSession, {**_BASE_CONF, **(extra_conf or {})}):
        return materialize(rows)


@contextmanager
def held(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` to executor disk within the context. Lost partitions are recomputed.

    Arrays are stored in their in-memory layout, avoiding Parquet's per-element encoding.
    """
    with overridden(rows.sparkSession, _CACHE_CONF):
        rows.persist(StorageLevel.DISK_ONLY)
        try:
            yield rows
        finally:
            rows.unpersist(blocking=True)


def store_result(
    spark: SparkSession, purpose: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Write the result of `compute` like `write_scratch_table`, then drop its temporary tables."""
    path = new_work_dir(spark, purpose)
    with temporary_tables(), overridden(spark, _BASE_CONF):
        df = compute()
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
