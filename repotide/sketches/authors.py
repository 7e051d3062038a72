"""Approximate distinct authors per extension, from stored daily HyperLogLog sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repotide.functions.commits import (
    COMMITTER_DATE,
    author_address,
    distinct_extensions,
)
from repotide.functions.times import calendar_periods, utc_day
from repotide.plans.lineage import materialize
from repotide.sinks.keyed_table import KeyedTable
from repotide.sources.schemas import COMMITS_SCHEMA
from repotide.sources.tables import read_batch

# 2^14 registers give a standard error of 0.8%.
REGISTER_BITS = 14

_KEY = ["day", "extension"]


def get_sketch_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the `OUTPUT/author_sketches` table, with one sketch per day and extension."""
    schema = "day date, extension string, sketch binary"
    return KeyedTable(spark, f"{output}/author_sketches", schema, _KEY)


def run_author_sketches(spark: SparkSession, commits: str, output: str) -> None:
    """Merge the authors of stored commits into one sketch per day and extension."""
    add_commits(
        get_sketch_table(spark, output), read_batch(spark, commits, COMMITS_SCHEMA)
    )


def add_commits(table: KeyedTable, commits: DataFrame) -> None:
    """Merge the authors of `commits` into the sketches in `table`. This is idempotent."""
    changes = commits.select(
        utc_day(COMMITTER_DATE).alias("day"),
        author_address().alias("author"),
        "files.filename",
    ).dropna()
    new_sketches = materialize(
        changes.withColumn("extension", F.explode(distinct_extensions("filename")))
        .groupBy(*_KEY)
        .agg(F.hll_sketch_agg("author", REGISTER_BITS).alias("sketch"))
    )
    combined = new_sketches.unionByName(table.rows_matching(new_sketches.select(*_KEY)))
    table.upsert(combined.groupBy(*_KEY).agg(F.hll_union_agg("sketch").alias("sketch")))


def estimate_authors(sketches: DataFrame) -> DataFrame:
    """Estimate each extension's distinct author count per day, per week and over all time."""
    return (
        sketches.select("*", calendar_periods("day", "day", "week", "all"))
        .groupBy("grain", "period_start", "extension")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("authors"))
    )
