"""Named approximate queries. Each takes a SparkSession and the input data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from repotide.plans.lineage import new_work_dir
from repotide.sketches import authors, frequent, quantiles, similar
from repotide.sources.tables import read_table, get_table_path


def approx_distinct_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct authors per extension by day, week and all time from stored daily sketches.

    Estimates have a standard error of about 1%. Unlike distinct counts, the sketches can be merged
    into any longer period without rescanning the commits.
    """
    output = new_work_dir(spark, "authors")
    authors.run_author_sketches(spark, get_table_path(data_dir, "commits"), output)
    return authors.estimate_authors(authors.get_sketch_table(spark, output).read())


def approx_change_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of file change size for each extension.

    Size is a file entry's added plus deleted lines. The count and maximum are exact, and each
    quantile has a rank error of at most 0.1%.
    """
    return quantiles.estimate_change_size_quantiles(
        read_table(spark, data_dir, "commits")
    )


def approx_feed_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily quantiles of the lag between event creation and arrival in the feed.

    Returns one row per arrival day and event routing key, with lag in milliseconds. The count and
    maximum are exact, and each quantile has a rank error of at most 0.1%.
    """
    return quantiles.estimate_feed_lag_quantiles(
        read_table(spark, data_dir, "feed_records")
    )


def approx_frequent_filenames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequently changed file paths across all repositories.

    Includes every path with at least 0.2% of all file entries, and none with under 0.1%. Memory
    usage does not grow with the number of paths.
    """
    return frequent.find_frequent_filenames(read_table(spark, data_dir, "commits"))


def approx_similar_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find repository pairs whose pusher sets have a Jaccard similarity of at least 0.5.

    Excludes bots and repositories with a single pusher. Although most pairs are pruned without
    being compared, there are no false negatives and the similarity is exact.
    """
    return similar.find_similar_repos(read_table(spark, data_dir, "push_events"))
