"""File extension profiles and change hotspots per repository."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repotide.functions.commits import author_address, file_extension
from repotide.functions.counts import churn
from repotide.operators.deliveries import deduplicate_commits
from repotide.operators.grouping import top_per_key


def compute_extension_profile(commits: DataFrame) -> DataFrame:
    """Aggregate commits, files and churn by repository and extension; flag the main extension."""
    files = _explode_file_entries(commits, file_extension)
    totals = files.groupBy("repo_name", F.col("key").alias("extension")).agg(
        F.count_if("is_first").alias("commits"),
        F.count_distinct("filename").alias("distinct_files"),
        F.sum("churn").alias("churn"),
    )
    # Each window partition has one row per extension, regardless of the number of commits.
    repo_window = Window.partitionBy("repo_name")
    return totals.withColumns(
        {
            "share": F.try_divide("churn", F.sum("churn").over(repo_window)),
            "is_main": F.row_number().over(
                repo_window.orderBy(F.desc("churn"), "extension")
            )
            == 1,
        }
    )


def find_hotspots(commits: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` files in each repository by commit count."""
    files = _explode_file_entries(
        commits, lambda filename: filename, author_address().alias("author")
    )
    totals = (
        files.dropna(subset="filename")
        .groupBy("repo_name", "filename")
        .agg(
            F.count_if("is_first").alias("commits"),
            F.sum("churn").alias("churn"),
            F.count_distinct("author").alias("authors"),
        )
    )
    order = [F.desc("commits"), F.desc("churn"), "filename"]
    return top_per_key(totals, ["repo_name"], order, top_n).select(
        "repo_name", "position", "filename", "commits", "churn", "authors"
    )


def _explode_file_entries(
    commits: DataFrame, key_func: Callable[[Column], Column], *columns: Column
) -> DataFrame:
    """Return one row per file entry, with a `key` derived from its filename.

    `is_first` flags the first entry for each key within a commit, which avoids the shuffle needed
    to count distinct commits.
    """

    def to_file_churn(file: Column) -> Column:
        return F.struct(file["filename"].alias("filename"), churn(file).alias("churn"))

    def add_key_fields(file: Column, index: Column) -> Column:
        key = F.get("keys", index)
        is_first = F.array_position("keys", key) == index + 1
        return file.withField("key", key).withField("is_first", is_first)

    unique_commits = deduplicate_commits(
        commits, F.transform("files", to_file_churn).alias("files"), *columns
    )
    with_keys = unique_commits.withColumn(
        "keys", F.transform("files.filename", key_func)
    )
    return with_keys.select("*", F.inline(F.transform("files", add_key_fields))).drop(
        "files", "keys"
    )
