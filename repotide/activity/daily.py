"""Daily activity per repository, aggregated across event topics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repotide.functions.counts import coalesce_zero
from repotide.functions.events import is_merge
from repotide.functions.times import utc_day
from repotide.operators.deliveries import deduplicate_events, deduplicate_pushes
from repotide.operators.grouping import union_all


def aggregate_daily_activity(
    pushes: DataFrame,
    pulls: DataFrame,
    issues: DataFrame,
    comments: DataFrame,
    forks: DataFrame,
) -> DataFrame:
    """Count events by type and distinct actors per repository and UTC day."""
    common_cols = ["repo_id", utc_day("created_at").alias("activity_day"), "actor_id"]

    def build_projection(**metrics: Column) -> list[Column | str]:
        return [
            *common_cols,
            *[expr.cast("long").alias(name) for name, expr in metrics.items()],
        ]

    one = F.lit(1)
    is_opened = F.col("action") == "opened"
    is_closed = F.col("action") == "closed"
    events_df = union_all(
        [
            deduplicate_pushes(
                pushes,
                *build_projection(pushes=one, pushed_commits=F.col("payload.size")),
            ),
            deduplicate_events(
                pulls,
                *build_projection(pulls_opened=is_opened, pulls_merged=is_merge()),
            ),
            deduplicate_events(
                issues,
                *build_projection(issues_opened=is_opened, issues_closed=is_closed),
            ),
            deduplicate_events(comments, *build_projection(comments=one)),
            deduplicate_events(forks, *build_projection(forks=one)),
        ]
    )
    metric_cols = events_df.drop(
        "event_id", "repo_id", "activity_day", "actor_id"
    ).columns
    return events_df.groupBy("repo_id", "activity_day").agg(
        *[coalesce_zero(F.sum(name)).alias(name) for name in metric_cols],
        F.count_distinct("actor_id").alias("actors"),
    )
