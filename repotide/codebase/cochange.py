"""Find pairs of files that frequently change in the same commits.

A full self-join on commit would be dominated by bulk commits, whose file pairs rarely recur.
Two files that share `min_support` commits still share one after excluding each file's
`min_support - 1` largest commits. Candidate pairs are generated from the remaining commits (the
prefix), and the excluded commits are looked up only for those candidates. This is prefix
filtering (Chaudhuri et al., 2006); the result is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repotide.operators.deliveries import deduplicate_commits
from repotide.operators.grouping import top_per_key
from repotide.operators.lookup import lookup_join
from repotide.plans.lineage import materialize

_FILE_KEY = ["filename", "repo_name"]
_PAIR_KEY = ["a", "b"]


def find_cochange_pairs(commits: DataFrame, min_support: int = 3) -> DataFrame:
    """Return the file pairs in each repository that share at least `min_support` commits."""
    if min_support < 2:
        raise ValueError("support must be at least 2")
    commit_files = materialize(_explode_commit_files(commits))
    frequent_files = materialize(_find_frequent_files(commit_files, min_support))

    # Use numeric file and commit IDs from here on; they are far cheaper to self-join than names.
    in_prefix = (F.col("commit") < F.array_min("largest")).alias("is_kept")
    with_file_ids = lookup_join(commit_files, frequent_files, _FILE_KEY, "inner")
    file_changes = materialize(with_file_ids.select("file", "commit.id", in_prefix))
    prefix_changes = file_changes.filter("is_kept").drop("is_kept")
    candidates = (
        prefix_changes.toDF("a", "id")
        .join(prefix_changes.toDF("b", "id"), "id")
        .filter(F.col("a") < F.col("b"))
        .groupBy(*_PAIR_KEY)
        .agg(F.count("*").alias("together"))
    )
    pairs = _add_largest_commit_counts(candidates, frequent_files, file_changes)
    return _resolve_file_names(
        pairs.filter(F.col("together") >= min_support), frequent_files
    )


def _explode_commit_files(commits: DataFrame) -> DataFrame:
    """Return one row per commit and file. `commit` is a struct that sorts by file count."""
    filenames = F.array_compact(F.array_distinct("files.filename")).alias("filenames")
    commit = F.struct(F.size("filenames").alias("size"), "id").alias("commit")
    return (
        deduplicate_commits(commits, F.col("record_id").alias("id"), filenames)
        .select("repo_name", commit, "filenames")
        .select("repo_name", "commit", F.explode("filenames").alias("filename"))
    )


def _find_frequent_files(commit_files: DataFrame, min_support: int) -> DataFrame:
    """Return the files with at least `min_support` commits.

    Each row has a numeric `file` ID and the file's `min_support - 1` largest commits in `largest`.
    """
    commit_counts = commit_files.groupBy(*_FILE_KEY).agg(F.count("*").alias("commits"))
    largest_commits = (
        top_per_key(commit_files, _FILE_KEY, [F.desc("commit")], min_support - 1)
        .groupBy(*_FILE_KEY)
        .agg(F.collect_list("commit").alias("largest"))
    )
    frequent_files = commit_counts.filter(F.col("commits") >= min_support).join(
        largest_commits, _FILE_KEY
    )
    return frequent_files.withColumn("file", F.monotonically_increasing_id())


def _add_largest_commit_counts(
    candidates: DataFrame, files: DataFrame, file_changes: DataFrame
) -> DataFrame:
    """Add the shared commits excluded by prefix filtering to each pair's `together` count.

    All of them are in the `largest` array of the file whose array has the lower minimum.
    """
    pairs = _join_file_details(candidates, files, F.col("largest"))
    a_has_lower_min = F.array_min("of_a") <= F.array_min("of_b")
    excluded_ids = F.when(a_has_lower_min, F.col("of_a.id")).otherwise(F.col("of_b.id"))
    other_file = F.when(a_has_lower_min, F.col("b")).otherwise(F.col("a"))
    probe_rows = pairs.withColumn("file", other_file).withColumn(
        "id", F.explode(excluded_ids)
    )
    return (
        lookup_join(
            probe_rows, file_changes.withColumn("shared", F.lit(True)), ["id", "file"]
        )
        .groupBy(*_PAIR_KEY)
        .agg((F.max("together") + F.count("shared")).alias("together"))
    )


def _resolve_file_names(pairs: DataFrame, files: DataFrame) -> DataFrame:
    """Map file ID pairs to sorted filename pairs, with commit counts and Jaccard similarity."""
    named_pairs = _join_file_details(pairs, files, F.struct(*_FILE_KEY, "commits"))
    first = F.least("of_a", "of_b")
    second = F.greatest("of_a", "of_b")
    shared_count = F.col("together")
    return named_pairs.select(
        "of_a.repo_name",
        first["filename"].alias("file_a"),
        second["filename"].alias("file_b"),
        shared_count,
        first["commits"].alias("commits_a"),
        second["commits"].alias("commits_b"),
        (shared_count / (first["commits"] + second["commits"] - shared_count)).alias(
            "jaccard"
        ),
    )


def _join_file_details(pairs: DataFrame, files: DataFrame, detail: Column) -> DataFrame:
    """Join the `detail` column for both files in each pair as `of_a` and `of_b`."""
    for side in _PAIR_KEY:
        pairs = lookup_join(
            pairs, files.select("file", detail).toDF(side, f"of_{side}"), [side]
        )
    return pairs
