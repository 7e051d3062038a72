"""Compare graph operators with brute-force results on graphs with cycles, long chains and hubs."""

from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from repotide.graphs.communities import describe_repo_communities
from repotide.graphs.descent import find_first_deployments, classify_pushes
from repotide.graphs.history import compute_generation_numbers, find_large_push_commits
from repotide.graphs.people import rank_accounts_by_pagerank
from repotide.operators.forests import connected_components, find_forest_roots
from repotide.operators.pagerank import pagerank
from repotide.operators.similarity import find_similar_sets
from repotide.operators.small_groups import MAX_ROWS_PER_TASK
from repotide.sources.tables import read_tables
from tests.support.compare import assert_matches_sql, collect_sorted_rows
from tests.support.plans import capture_physical_plans
from tests.support.tables import at, commit, make_df, push, write_tables


def history(
    repo: str, parents_by_sha: dict[str, list], first_id: int = 0
) -> list[dict]:
    return [
        commit(
            record_id, sha, repo=repo, parents=[{"sha": parent} for parent in parents]
        )
        for record_id, (sha, parents) in enumerate(parents_by_sha.items(), first_id)
    ]


def brute_force_generations(parents_by_sha: dict[str, list]) -> dict[str, int]:
    generations = {}
    for _ in parents_by_sha:
        for sha, parents in parents_by_sha.items():
            known_parents = [parent for parent in parents if parent in parents_by_sha]
            if all(parent in generations for parent in known_parents):
                generations[sha] = 1 + max(
                    (generations[parent] for parent in known_parents), default=0
                )
    return generations


def dense_pagerank(edges: list[tuple]) -> dict[int, float]:
    nodes = sorted({node for edge in edges for node in edge[:2]})
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        weights[nodes.index(target), nodes.index(source)] += weight
    weights[:, weights.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(nodes)) - 0.85 * weights / weights.sum(axis=0)
    return dict(
        zip(
            nodes, np.linalg.solve(coefficients, np.full(len(nodes), 0.15 / len(nodes)))
        )
    )


@pytest.mark.parametrize(
    "task_rows", [MAX_ROWS_PER_TASK, 100], ids=["in tasks", "by joins"]
)
def test_generation_numbers(spark, task_rows):
    rng = random.Random(3)
    large_graph = {f"c{n}": [f"c{n - 1}"] for n in range(300)}
    for n in rng.sample(range(20, 300), 40):
        large_graph[f"c{n}"] += [
            f"c{n - rng.randint(1, 20)}",
            rng.choice([None, "lost"]),
        ]
    large_graph |= {
        "x": ["y", "c5"],
        "y": ["z"],
        "z": ["x"],
        "after": ["c9", "z"],
        "self": ["self"],
    }
    small_graph = {"c1": ["c0"], "c2": ["c1", "c1"], "root": []}
    commits = history("acme/big", large_graph) + history(
        "acme/small", small_graph, 1000
    )
    ignored_commits = [
        commit(2000, "c0", repo=None),
        commit(2001, "c7", arrived=5, repo="acme/big"),
    ]

    expected = []
    for repo, parents_by_sha in (
        ("acme/big", large_graph),
        ("acme/small", small_graph),
    ):
        generations = brute_force_generations(parents_by_sha)
        for sha, parents in parents_by_sha.items():
            expected.append(
                (
                    repo,
                    sha,
                    generations.get(sha),
                    len(set(parents) - {None, *parents_by_sha}),
                )
            )
    result_df = compute_generation_numbers(
        make_df(spark, "commits", commits + ignored_commits), task_rows
    )
    assert collect_sorted_rows(result_df) == sorted(expected)


def test_large_push_ancestry_with_pointer_doubling_matches_sql(spark, tmp_path):
    chain = {f"c{n}": [f"c{n - 1}", "c0"] for n in range(30)}
    cycle = {"tail": ["x"], "x": ["y"], "y": ["z"], "z": ["x"]}
    push_ranges = [
        ("c29", "c8", 21),
        ("c29", "c20", 21),
        ("c29", None, 25),
        ("c6", "c9", 99),
    ]
    push_ranges += [
        ("tail", None, 2**31 - 1),
        ("c3", "c3", 21),
        ("lost", None, 21),
        ("c29", None, 20),
    ]
    pushes = [
        push(event_id, ["c9"], head=head, before=before, size=size)
        for event_id, (head, before, size) in enumerate(push_ranges)
    ]
    tables_dir = write_tables(
        tmp_path,
        commits=history("acme/app", chain | cycle) + history("acme/small", cycle, 100),
        push_events=[*pushes, push(99, repo="acme/small", head="y", size=21)],
    )
    result_df = find_large_push_commits(
        *read_tables(spark, tables_dir, "commits", "push_events"), task_rows=10
    )
    assert_matches_sql(result_df, "large_push_ancestry", tables_dir)


def test_forest_roots_follow_long_chains_and_skip_cycles(spark):
    chain = [(n, n - 1) for n in range(1, 70)]
    cycle = [(100, 101), (101, 102), (102, 100), (103, 100)]
    roots_df = find_forest_roots(
        spark.createDataFrame(chain + cycle, "node bigint, parent bigint")
    )
    assert collect_sorted_rows(roots_df, "node", "root", "depth") == [
        (n, 0, n) for n in range(1, 70)
    ]


def test_connected_components(spark):
    rng = random.Random(5)
    nodes = rng.sample(range(200), 200)
    groups = [nodes[:120], nodes[120:198], nodes[198:]]
    path_edges = list(zip(groups[0], groups[0][1:]))
    star_edges = [(max(group), node) for group in groups[1:] for node in group]
    result_df = connected_components(
        spark.createDataFrame(path_edges + star_edges, "one int, other int")
    )
    expected = [
        (node, min(group)) for group in groups for node in group if node != min(group)
    ]
    assert collect_sorted_rows(result_df, "node", "component") == sorted(expected)


def test_pagerank_hub_splitting_preserves_scores(spark):
    rng = random.Random(11)
    edges = [(0, n, 1) for n in range(1, 60)] + [(70, 71, 1), (71, 70, 3)]
    edges += [
        (n, rng.choice([0, rng.randrange(n)]), rng.randint(1, 4)) for n in range(1, 45)
    ]
    edges_df = spark.createDataFrame(
        edges, "source bigint, target bigint, weight bigint"
    )
    scores = dict(collect_sorted_rows(pagerank(edges_df, task_links=40)))
    assert scores == pytest.approx(dense_pagerank(edges), rel=1e-6)


def test_account_pagerank_ignores_duplicates_and_self_comments(spark):
    pairs = [(1, 2), (1, 2), (1, 3), (3, 2), (2, 2), (None, 2), (4, None)]
    comments = [
        {"event_id": event_id, "actor_id": actor, "thread_author_id": author}
        for event_id, (actor, author) in enumerate(pairs)
    ]
    ranking = collect_sorted_rows(
        rank_accounts_by_pagerank(
            make_df(spark, "comment_events", comments + comments[:1])
        )
    )
    scores = dense_pagerank([(1, 2, 2), (1, 3, 1), (3, 2, 1)])
    comments_received = {1: 0, 2: 3, 3: 1}
    assert ranking == [
        (n, pytest.approx(scores[n], rel=1e-6), comments_received[n])
        for n in comments_received
    ]


def test_account_pagerank_does_not_broadcast_graph(spark):
    comments = [
        {"event_id": n, "actor_id": n, "thread_author_id": n // 2} for n in range(8)
    ]
    plans = capture_physical_plans(
        lambda: rank_accounts_by_pagerank(make_df(spark, "comment_events", comments))
    )
    assert "Join" in plans and "Broadcast" not in plans


@pytest.mark.parametrize(
    "threshold", [Fraction(1, 3), Fraction(1, 2), Fraction(1)], ids=str
)
def test_finds_all_set_pairs_meeting_jaccard_threshold(spark, threshold):
    rng = random.Random(13)
    sets = [
        {rng.choice([0, 1, rng.randrange(25)]) for _ in range(n % 9 + 1)}
        for n in range(120)
    ]
    expected = [
        (a, b, len(sets[a] & sets[b]))
        for a, b in combinations(range(len(sets)), 2)
        if len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])
    ]
    rows = [
        (set_id, member) for set_id, members in enumerate(sets) for member in members
    ]
    pairs_df = find_similar_sets(
        spark.createDataFrame(rows * 2, "set int, member int"), threshold
    )
    assert collect_sorted_rows(pairs_df, "set_a", "set_b", "shared") == expected


@pytest.fixture(scope="module")
def tangled(tmp_path_factory):
    """Write a history with merges, missing commits, a cycle, and random pushes and deployments."""
    rng = random.Random(5)
    parents_by_sha = {
        f"c{n}": [
            f"c{max(0, n - rng.randint(1, 3))}" for _ in range(rng.choice([1, 1, 2]))
        ]
        for n in range(50)
        if n not in (17, 33)
    }
    parents_by_sha["c2"].append("c8")

    def pick_random_sha():
        return f"c{rng.randrange(52)}"

    pushes = [
        push(n, before=pick_random_sha(), head=pick_random_sha()) for n in range(40)
    ]
    deployments = [
        {
            **{
                "event_id": 2 * n + is_status,
                "created_at": at(rng.randrange(5)),
                "repo_id": 1,
            },
            **{
                "type": event_type,
                "deployment_id": n,
                "state": "success",
                "repo_name": "acme/app",
            },
            **{
                "sha": pick_random_sha(),
                "environment": rng.choice(["production", "staging", None]),
            },
        }
        for n in range(25)
        for is_status, event_type in enumerate(
            ["DeploymentEvent", "DeploymentStatusEvent"]
        )
    ]
    tables = {"push_events": pushes, "deployment_events": deployments}
    tables_dir = tmp_path_factory.mktemp("tangled")
    return write_tables(
        tables_dir, commits=history("acme/app", parents_by_sha), **tables
    )


@pytest.mark.parametrize(
    "task_rows", [MAX_ROWS_PER_TASK, 100], ids=["in tasks", "by joins"]
)
def test_forced_pushes(spark, tangled, task_rows):
    result_df = classify_pushes(
        *read_tables(spark, tangled, "commits", "push_events"), task_rows
    )
    assert_matches_sql(result_df, "forced_push_detection", tangled)


@pytest.mark.parametrize(
    "task_rows", [MAX_ROWS_PER_TASK, 50], ids=["in tasks", "by joins"]
)
def test_first_deployments(spark, tangled, task_rows):
    tables = read_tables(spark, tangled, "commits", "deployment_events")
    assert_matches_sql(
        find_first_deployments(*tables, task_rows), "commit_first_deployment", tangled
    )


def test_large_communities_are_not_split(spark):
    rng = random.Random(3)
    rows = [
        (actor, 500 * (actor % 3) + repo, at())
        for actor in range(6000)
        for repo in rng.sample(range(500), 10)
    ]
    events_df = spark.createDataFrame(
        rows, "actor_id bigint, repo_id bigint, created_at timestamp"
    )
    communities = collect_sorted_rows(
        describe_repo_communities(events_df), "community_id", "community_size"
    )
    assert set(communities) == {(0, 500), (500, 500), (1000, 500)}


def test_hub_repo_does_not_merge_communities(spark):
    rng, hub = random.Random(17), 0
    team_repos = [range(10 * team, 10 * team + 4) for team in range(1, 5)]
    rows = [
        (100 * repos[0] + actor, repo, at(days=day))
        for repos in team_repos
        for actor in range(12)
        for repo in rng.sample(repos, 3)
        for day in range(3)
    ]
    rows += [(actor, hub, at()) for actor, _, _ in rows]
    events_df = spark.createDataFrame(
        rows, "actor_id bigint, repo_id bigint, created_at timestamp"
    )
    result = describe_repo_communities(events_df).toPandas().set_index("repo_id")

    team_communities = [set(result.community_id[list(repos)]) for repos in team_repos]
    assert [len(community_ids) for community_ids in team_communities] == [1] * len(
        team_repos
    )
    assert len(set.union(*team_communities)) == len(team_repos)
    assert result.cohesion.idxmin() == hub
