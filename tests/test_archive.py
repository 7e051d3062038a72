"""Tests that commit archive merges are idempotent and independent of batching and load order."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from repotide.functions.commits import repo_key
from repotide.integrity.archive import CommitArchive
from repotide.sources.tables import read_table
from tests.support.compare import assert_matches_sql, collect_sorted_rows
from tests.support.crowded import RandomDataGenerator
from tests.support.tables import at, write_tables


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("tables"), **RandomDataGenerator(5).tables()
    )


def test_merge_is_idempotent_and_order_independent(spark, tables, tmp_path):
    commits = read_table(spark, tables, "commits")
    archive = CommitArchive(spark, str(tmp_path))
    arrived_at = F.col("arrived_at")
    for predicate in (
        arrived_at >= at(days=7),
        arrived_at < at(days=1),
        arrived_at >= at(days=1),
    ):
        archive.merge(commits.filter(predicate))
    assert_matches_sql(archive.summary(), "merge_commit_archive", tables)
    assert set(collect_sorted_rows(archive.table.read(), *commits.columns)) <= set(
        collect_sorted_rows(commits)
    )
    assert collect_sorted_rows(archive.quarantine.read()) == collect_sorted_rows(
        commits.filter(repo_key().isNull())
    )


def test_catch_up_merges_only_days_with_new_rows(spark, tables, tmp_path):
    commits = read_table(spark, tables, "commits")
    initial_commits = commits.filter(F.col("arrived_at") < at(100, days=14))
    assert len(CommitArchive(spark, str(tmp_path)).catch_up(initial_commits)) == 5

    resumed_archive = CommitArchive(spark, str(tmp_path))
    merged_dates = resumed_archive.catch_up(commits, loads_per_merge=2)
    assert merged_dates == [at(days=day).date() for day in (14, 21, 22)]
    assert resumed_archive.catch_up(commits) == []
    assert_matches_sql(resumed_archive.summary(), "merge_commit_archive", tables)
