"""Readers for the input tables. Each table is a Parquet file or a directory of Parquet files."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from repotide.sources.locations import Location
from repotide.sources.schemas import TABLES


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return the path of `table_name` under `data_dir`."""
    return f"{data_dir}/{table_name}.parquet"


def read_batch(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read the Parquet file or directory at `path`, which may be another job's output."""
    return spark.read.schema(schema).option("recursiveFileLookup", True).parquet(path)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return read_batch(spark, get_table_path(data_dir, table_name), TABLES[table_name])


def read_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    """Read multiple input tables and return them in the order given."""
    return [read_table(spark, data_dir, table_name) for table_name in table_names]


def read_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet file or directory at `path`. Files added to a directory are picked up."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    # By default Spark silently skips files that are a week older than the newest one.
    reader = reader.option("maxFileAge", "36500d")
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if Location(spark, path).is_file():
        # The file source requires a directory or a glob, so match a single file with a glob.
        path = re.sub(r"[^/]+\Z", r"{\g<0>}", path)
    return reader.parquet(path)
