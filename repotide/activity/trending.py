"""Streaming ranking of repositories by distinct actors over a 24-hour sliding window."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repotide.operators.grouping import top_per_key, union_all
from repotide.plans.lineage import materialize
from repotide.sinks.dataset import Dataset
from repotide.sinks.keyed_table import KeyedTable
from repotide.sources.tables import read_stream
from repotide.streaming.deduplication import deduplicate_rows
from repotide.streaming.runner import RunOptions, Step, run_job

WINDOW_LENGTH = "24 hours"
WINDOW_SLIDE = "6 hours"

RANKING_SCHEMA = "window_start timestamp, position int, repo_id bigint, actors bigint"

_ACTIONS_SCHEMA = "created_at timestamp, repo_id bigint, actor_id bigint"
_NEW_ACTOR_COUNTS_SCHEMA = "window_start timestamp, repo_id bigint, count bigint"
_WINDOW_REPO_KEY = ["window_start", "repo_id"]


def ranking_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the `OUTPUT/ranking` table of top repositories per window."""
    return KeyedTable(
        spark, f"{output}/ranking", RANKING_SCHEMA, ["window_start", "position"]
    )


def run_trending_repos(
    spark: SparkSession,
    pushes: str,
    forks: str,
    pulls: str,
    output: str,
    checkpoint: str,
    options: RunOptions = RunOptions(),
    places: int = 10,
) -> None:
    """Rank repositories by distinct actors per 24-hour sliding window, including all late events.

    Appends new actor counts per window and repository to `OUTPUT/newcomers`, then sums the counts
    and upserts the top repositories into `OUTPUT/ranking`.
    """
    events = union_all(
        read_stream(spark, path, _ACTIONS_SCHEMA, options.files_per_batch)
        for path in (pushes, forks, pulls)
    )
    window = F.window("created_at", WINDOW_LENGTH, WINDOW_SLIDE)
    windowed_actors = events.dropna(subset="actor_id").select(
        window["start"].alias("window_start"), "repo_id", "actor_id"
    )
    new_actor_counts = Dataset(spark, f"{output}/newcomers", _NEW_ACTOR_COUNTS_SCHEMA)
    ranking = ranking_table(spark, output)

    def append_new_actor_counts(new_actors: DataFrame, batch: str) -> None:
        new_actor_counts.append(new_actors.groupBy(*_WINDOW_REPO_KEY).count(), batch)

    def upsert_ranking(updated_counts: DataFrame, batch: str) -> None:
        # Counts never decrease, so only ranked or updated repositories can be in the new top N.
        updated_counts = materialize(updated_counts)
        current_ranking = ranking.rows_matching(updated_counts.select("window_start"))
        candidates = (
            union_all([updated_counts, current_ranking])
            .groupBy(*_WINDOW_REPO_KEY)
            .agg(F.max("actors").alias("actors"))
        )
        order = [F.desc("actors"), "repo_id"]
        ranking.upsert(top_per_key(candidates, ["window_start"], order, places), batch)

    actor_counts = (
        new_actor_counts.stream()
        .groupBy(*_WINDOW_REPO_KEY)
        .agg(F.sum("count").alias("actors"))
    )
    stages = [
        [Step("newcomers", deduplicate_rows(windowed_actors), append_new_actor_counts)],
        [Step("ranking", actor_counts, upsert_ranking)],
    ]
    run_job(stages, checkpoint, options)
