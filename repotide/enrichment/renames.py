"""Match commits to pushes across repository renames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repotide.enrichment.listings import explode_push_commits
from repotide.functions.events import ARRIVAL_ORDER, push_repo_key
from repotide.operators.deliveries import COMMIT_KEY, get_commits_with_repo
from repotide.operators.grouping import first_per_key, last_per_key
from repotide.operators.lookup import lookup_join


def find_matches_across_renames(commits: DataFrame, pushes: DataFrame) -> DataFrame:
    """For commits with no SHA match, find the first push listing them under another repo name.

    A commit URL contains only the repository name. That name is resolved to the repository ID of
    the last-arrived push that used it, so a fork with the same SHA is not mistaken for a rename.
    """
    repo_names = pushes.select(
        push_repo_key().alias("repo_name"), "repo_id", *ARRIVAL_ORDER
    )
    repo_ids = last_per_key(repo_names, ["repo_name"], ARRIVAL_ORDER).drop(
        *ARRIVAL_ORDER
    )
    push_commits = explode_push_commits(
        pushes, "repo_id", *ARRIVAL_ORDER, "payload.push_id", "created_at"
    )
    first_pushes = first_per_key(push_commits, ["sha", "repo_id"], ARRIVAL_ORDER)
    first_pushes = first_pushes.drop(*ARRIVAL_ORDER).withColumnRenamed(
        "repo_name", "pushed_as"
    )

    commits_with_repo = get_commits_with_repo(commits, "record_id")
    unmatched = lookup_join(
        commits_with_repo,
        push_commits.select(*COMMIT_KEY).distinct(),
        COMMIT_KEY,
        "anti",
    )
    with_repo_id = lookup_join(unmatched, repo_ids, ["repo_name"], "inner")
    return lookup_join(with_repo_id, first_pushes, ["sha", "repo_id"], "inner").select(
        "record_id",
        "sha",
        "repo_name",
        "repo_id",
        "pushed_as",
        "push_id",
        F.col("created_at").alias("push_date"),
    )
