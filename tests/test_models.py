"""Evaluate models on held-out data against simple baselines."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from repotide.models import queries
from repotide.models.clusters import cluster_repos
from repotide.models.forecast import forecast_week
from repotide.models.predictions import predict_bot_commits
from repotide.models.recommendations import backtest_recommendations, recommend_repos
from repotide.sources.tables import read_table
from tests.support.compare import collect_sorted_rows, run_sql
from tests.support.plans import capture_physical_plans
from tests.support.tables import at, changed, commit, make_df

CUTOFF = f"timestamptz '{queries.CUTOFF}'"


def area_under_curve(labels, scores) -> float:
    is_labeled = labels.notna()
    is_positive = labels[is_labeled].astype(bool)
    ranks = scores[is_labeled].rank()
    positives = is_positive.sum()
    negatives = (~is_positive).sum()
    return (ranks[is_positive].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


@pytest.mark.parametrize(
    ("query", "label", "at_least"),
    [
        (queries.bot_commit_classifier, "is_bot", 0.78),
        (queries.pull_request_merge_model, "was_merged", 0.72),
        (queries.issue_bug_classifier, "is_bug", 0.8),
    ],
)
def test_classifiers_meet_minimum_auc_on_held_out_data(
    spark, large_tables, query, label, at_least
):
    predictions = query(spark, large_tables).toPandas()
    assert predictions.iloc[:, 0].is_unique
    assert predictions.probability.between(0, 1).all()
    assert area_under_curve(predictions[label], predictions.probability) >= at_least


@pytest.mark.parametrize(
    ("query", "thread", "label"),
    [
        (
            queries.pull_request_merge_model,
            "pull_request",
            "if(action = 'closed', coalesce(merged, false), null)",
        ),
        (
            queries.issue_bug_classifier,
            "issue",
            "if(len(labels) > 0, list_contains([lower(name) for name in labels], 'bug'), null)",
        ),
    ],
    ids=["pull requests", "issues"],
)
def test_held_out_threads_have_score_and_latest_label(
    spark, crowded_tables, query, thread, label
):
    expected = run_sql(
        f"""
        select {thread}_id, last({label} order by created_at, event_id) from {thread}_events
        group by all
        having min(created_at) filter (action = 'opened') >= {CUTOFF}
        """,
        crowded_tables,
    )
    predictions = collect_sorted_rows(query(spark, crowded_tables))
    assert [row[:2] for row in predictions] == collect_sorted_rows(expected)
    assert all(0 <= probability <= 1 for *_, probability in predictions)


def test_bot_scores_are_independent_of_identity_and_held_out_labels(
    spark, sample_tables
):
    commits_df = read_table(spark, sample_tables, "commits")
    anonymized_df = commits_df.withColumns(
        {
            "author": F.when(
                F.col("arrived_at") < queries.CUTOFF, F.struct("author.type")
            ),
            "commit": F.col("commit").dropFields(
                "author.name",
                "author.email",
                "committer.name",
                "committer.email",
                "verification",
            ),
        }
    ).drop("url", "committer")
    scores, anonymized_scores = (
        dict(
            collect_sorted_rows(
                predict_bot_commits(df, queries.CUTOFF), "record_id", "probability"
            )
        )
        for df in (commits_df, anonymized_df)
    )
    assert (
        len(scores) == commits_df.where(F.col("arrived_at") >= queries.CUTOFF).count()
    )
    assert anonymized_scores == pytest.approx(scores, abs=1e-9)


def test_forecast_beats_seasonal_naive_baseline(spark, large_tables):
    counts = run_sql(
        f"""-- uses: commit_rows, commit_extensions
        select extension, (date_diff('hour', {CUTOFF}, hour_start) + 168) % 168 as hour,
            count(*) filter (hour_start >= {CUTOFF}) as expected,
            count(*) filter (hour_start < {CUTOFF} and arrived_at < {CUTOFF}) as last_week
        from commit_rows join commit_extensions using (record_id)
        where date_diff('hour', {CUTOFF}, hour_start) between -168 and 167
        group by all
        """,
        large_tables,
    ).to_pandas()
    result = queries.commit_volume_forecast(spark, large_tables).toArrow().to_pandas()
    result["hour"] = (result.hour_start - queries.CUTOFF).dt.total_seconds().astype(
        int
    ) // 3600
    result = result.merge(counts, how="left").fillna({"expected": 0, "last_week": 0})

    assert (result.groupby("extension").hour.nunique() == 168).all()
    assert (result.actual == result.expected).all() and (result.forecast >= 0).all()
    error, naive_error = (
        ((result.actual - result[column]) ** 2).sum()
        for column in ("forecast", "last_week")
    )
    assert error <= 0.85 * naive_error


def test_forecast_trains_only_on_commits_known_before_cutoff(spark):
    def make_python_commit(**time_offsets):
        return commit(0, files=[changed("a.py"), changed("b.py")], **time_offsets)

    training_rows = [
        make_python_commit(dated=-60 * hours, arrived=-1) for hours in range(1, 200)
    ]
    training_rows += [
        make_python_commit(dated=None, arrived=-1),
        commit(0, dated=-1, arrived=-1, files=[None]),
    ]
    held_out_rows = 50 * [
        make_python_commit(dated=-1, arrived=0),
        make_python_commit(dated=0, arrived=-1),
    ]
    held_out_rows.append(commit(0, files=[changed("new.rs")]))
    before, after = (
        forecast_week(make_df(spark, "commits", rows), at()).toArrow()
        for rows in (training_rows, training_rows + held_out_rows)
    )
    assert set(collect_sorted_rows(after, "extension")) == {("py",), ("unknown",)}
    assert collect_sorted_rows(after.drop_columns("actual")) == collect_sorted_rows(
        before.drop_columns("actual")
    )
    assert [row[:3] for row in collect_sorted_rows(after) if row[2]] == [
        ("py", at(), 50)
    ]


def test_assigns_one_cluster_per_profile_when_fewer_profiles_than_clusters(spark):
    python_files = [changed("a.py")]
    unnamed_files = [None, changed("")]
    files_by_repo = {
        "a/one": python_files,
        "a/two": 2 * python_files,
        "b/odd": unnamed_files,
        "c/empty": [],
        None: python_files,
    }
    rows = [
        commit(n, repo=repo, files=files)
        for n, (repo, files) in enumerate(files_by_repo.items())
    ]
    repos = collect_sorted_rows(cluster_repos(make_df(spark, "commits", rows)))
    assert [(name, count, distance) for name, count, _, distance in repos] == [
        ("a/one", 1, 0),
        ("a/two", 2, 0),
        ("b/odd", 2, 0),
    ]
    assert repos[0][2] == repos[1][2] != repos[2][2]


def test_clusters_are_compact_with_exact_centroid_distances(spark, large_tables):
    repo_files = run_sql(
        """-- uses: kept_commits, commit_files
        select repo_name, extension from kept_commits join commit_files using (record_id)
        """,
        large_tables,
    ).to_pandas()
    counts = repo_files.value_counts().unstack(fill_value=0)
    repos = (
        queries.repo_extension_clusters(spark, large_tables)
        .toPandas()
        .set_index("repo_name")
    )
    assert repos.file_count.to_dict() == counts.sum(axis=1).to_dict()

    profiles = counts.div(repos.file_count, axis=0).loc[repos.index]
    centroids = profiles.groupby(repos.cluster).mean()
    sq_distances = ((profiles.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assigned_sq_distances = sq_distances[np.arange(len(repos)), repos.cluster]
    assert list(centroids.index) == list(range(8))
    assert repos.distance.to_numpy() == pytest.approx(
        np.sqrt(assigned_sq_distances), abs=1e-7
    )
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.95
    assert (
        assigned_sq_distances.sum()
        <= 0.6 * ((profiles - profiles.mean()) ** 2).to_numpy().sum()
    )


def test_recommendations_beat_popularity_baseline(spark, large_tables):
    interactions = run_sql(
        f"""
        select distinct actor_id, repo_id, created_at < {CUTOFF} as is_past
        from (
            from push_events union all by name from pull_request_events
            union all by name from issue_events union all by name from fork_events
        )
        where actor_id is not null and not coalesce(ends_with(actor_login, '[bot]'), false)
        """,
        large_tables,
    ).to_pandas()
    training = interactions[interactions.is_past]
    held_out = interactions[~interactions.is_past]
    seen_repos, held_out_repos = (
        split.groupby("actor_id").repo_id.agg(set).to_dict()
        for split in (training, held_out)
    )
    actor_counts = training.repo_id.value_counts().to_dict()
    popular_repos = sorted(actor_counts, key=lambda repo: (-actor_counts[repo], repo))
    baseline_hits = sum(
        not held_out_repos[actor].isdisjoint(
            [repo for repo in popular_repos if repo not in seen_repos[actor]][:10]
        )
        for actor in seen_repos.keys() & held_out_repos.keys()
    )

    recommendations = collect_sorted_rows(
        queries.repo_recommendations(spark, large_tables)
    )
    assert [row[:2] for row in recommendations] == [
        (actor, rank) for actor in sorted(seen_repos) for rank in range(1, 11)
    ]
    assert len({(actor, repo) for actor, _, repo, _ in recommendations}) == len(
        recommendations
    )
    for actor, _, repo, hit in recommendations:
        assert repo in actor_counts and repo not in seen_repos[actor]
        assert hit == (repo in held_out_repos.get(actor, ()))
    assert (
        len({actor for actor, _, _, hit in recommendations if hit})
        >= 1.5 * baseline_hits
    )


def test_recommends_all_unseen_repos_when_fewer_than_ten_remain(spark):
    rows = [(1, repo, at()) for repo in range(14)] + [
        (2, repo, at()) for repo in range(12)
    ]
    interactions_df = spark.createDataFrame(
        rows, "actor_id bigint, repo_id bigint, created_at timestamp"
    )
    assert collect_sorted_rows(recommend_repos(interactions_df)) == [
        (2, 1, 12),
        (2, 2, 13),
    ]


def test_recommendations_do_not_broadcast_accounts_or_repos(spark):
    rows = [(n, n // 2 + day, at(days=day)) for n in range(4) for day in range(3)]
    interactions_df = spark.createDataFrame(
        rows, "actor_id bigint, repo_id bigint, created_at timestamp"
    )
    plans = capture_physical_plans(
        lambda: backtest_recommendations(interactions_df, at(days=2))
    )
    assert "Join" in plans and "Broadcast" not in plans


def test_forecast_applies_time_decay_to_older_commits(spark):
    rows = [
        commit(0, dated=-age_days * 24 * 60, arrived=-1, files=[changed(filename)])
        for age_days, filename in ((1, "a.py"), (57, "a.rs"))
    ]
    forecast_df = forecast_week(make_df(spark, "commits", rows), at())
    totals = dict(collect_sorted_rows(forecast_df.groupBy("extension").sum("forecast")))
    assert totals["rs"] == pytest.approx(totals["py"] / 4)


def test_clustering_uses_one_feature_per_extension(spark):
    shared_files = [changed(f"a.e{n}") for n in range(150)]
    rows = [
        commit(
            n, repo=f"acme/{n}", files=shared_files + 100 * [changed(f"a.rare{n % 8}")]
        )
        for n in range(120)
    ]
    repos = collect_sorted_rows(
        cluster_repos(make_df(spark, "commits", rows)), "cluster", "distance"
    )
    assert {cluster for cluster, _ in repos} == set(range(8))
    assert max(distance for _, distance in repos) < 1e-6
