"""Named queries for mirror integrity. Each takes a SparkSession and the input data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from repotide.integrity import archive, commits, pushes
from repotide.plans.lineage import new_work_dir
from repotide.sources.tables import read_table, read_tables, get_table_path


def merge_commit_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the daily commit loads into a deduplicated archive.

    Returns one row per repository and SHA, with the content of its latest delivery, the delivery
    count, and the first and last arrival times.
    """
    output = new_work_dir(spark, "archive")
    archive.run_commit_archive(spark, get_table_path(data_dir, "commits"), output)
    return archive.CommitArchive(spark, output).summary()


def commit_record_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find commit records that would break or distort enrichment and statistics.

    Returns one row per record and problem: no repository, a missing, future or unset date, no file
    list, totals that do not match the per-file sums, or a redelivery.
    """
    return commits.audit_records(read_table(spark, data_dir, "commits"))


def missing_commit_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find commits that are referenced by push events but missing from the mirror.

    Returns one row per repository and SHA to refetch. Commits flagged `known_elsewhere` can be
    copied from another repository instead.
    """
    return commits.find_missing_commits(
        *read_tables(spark, data_dir, "commits", "push_events")
    )


def repo_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each repository's name history. A rename changes the join key of commits and pushes.

    Returns one row per run of consecutive pushes with the same name, along with its validity
    interval.
    """
    return pushes.build_name_history(read_table(spark, data_dir, "push_events"))


def push_chain_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pushes that follow a missing push to the same branch.

    A push's `before` SHA should equal the previous push's `head`. Each row has both SHAs and the
    time gap in which the missing push must have occurred.
    """
    return pushes.find_chain_breaks(read_table(spark, data_dir, "push_events"))
