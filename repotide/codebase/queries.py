"""Named queries for codebase metrics. Each takes a session and the input table directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from repotide.codebase import cochange, commits, files
from repotide.sources.tables import read_table


def commit_punchcard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each repository's commits, and those made on the hosting site, by weekday and hour.

    Weekdays start at 1 for Monday, times are in UTC, and a repository's shares sum to 1. The
    distribution helps distinguish office-hours, spare-time and automated activity.
    """
    return commits.compute_punchcard(read_table(spark, data_dir, "commits"))


def repo_bus_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bus factor of each repository.

    The bus factor is the smallest number of authors who together made more than half of the
    commits. Authors are identified by email address.
    """
    return commits.bus_factor(read_table(spark, data_dir, "commits"))


def commits_across_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find commits that appear in multiple repositories, and where each was first seen.

    Returns one row per shared SHA and repository. These duplicates, mostly in forks, are counted
    more than once by the non-deduplicated hourly statistics.
    """
    return commits.find_shared_commits(read_table(spark, data_dir, "commits"))


def repo_extension_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each repository's file extension distribution and main extension.

    Returns one row per repository and extension, with commit, file and changed line counts. The
    main extension is the one with the most changed lines.
    """
    return files.compute_extension_profile(read_table(spark, data_dir, "commits"))


def file_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten most frequently changed files in each repository.

    Files are ranked by commit count, then by changed lines. Files that many authors change
    frequently are prone to conflicts and defects.
    """
    return files.find_hotspots(read_table(spark, data_dir, "commits"))


def file_cochange_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of files that change together in at least three commits.

    `jaccard` is the number of commits that change both files divided by the number that change
    either. A high value indicates coupling that may not be apparent from the directory layout.
    """
    return cochange.find_cochange_pairs(read_table(spark, data_dir, "commits"))
