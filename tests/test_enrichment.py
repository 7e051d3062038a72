"""Tests for commit-to-push matching rules, their boundary cases and enrichment job outputs."""

from __future__ import annotations

from datetime import timedelta

import pytest

from repotide.enrichment import catch_up, live, queries, repair
from repotide.enrichment.enriched import (
    enriched_dataset,
    build_match_report,
    read_published_matches,
    quarantine_dataset,
    run_enrichment_backfill,
)
from repotide.enrichment.matching import (
    JoinWindow,
    match_commits,
    minimize_commit,
    minimize_push,
)
from repotide.functions.commits import SiteCommitter
from repotide.session import overridden
from repotide.sinks.counters import Counters
from repotide.sinks.dataset import Dataset
from repotide.streaming.runner import RUN_TO_COMPLETION, RunMode, RunOptions
from tests.support.compare import collect_sorted_rows
from tests.support.plans import capture_physical_plans
from tests.support.tables import (
    add_file,
    make_arrow_table,
    at,
    changed,
    commit,
    make_df,
    push,
    write_tables,
)

SITE_COMMITTER = (SiteCommitter().name, SiteCommitter().email)


def matches(spark, commits, pushes, join_window):
    commits_df = minimize_commit(make_df(spark, "commits", commits))
    matched_df = match_commits(
        commits_df, minimize_push(make_df(spark, "push_events", pushes)), join_window
    )
    return collect_sorted_rows(
        build_match_report(matched_df),
        "record_id",
        "match_kind",
        "push_id",
        "push_date",
    )


def test_rules_apply_in_order_of_precedence(spark):
    pushes = [
        push(1, ["listed"], arrived=2, created=1),
        push(2, ["listed"], arrived=1, created=2),
        push(3, size=20, arrived=0, created=30),
        push(4, size=21, arrived=3, created=20),
        push(5, size=21, arrived=4, created=10),
    ]
    commits = [
        commit(1, "listed", by=SITE_COMMITTER),
        commit(2, dated=7, by=SITE_COMMITTER),
        commit(3, dated=5),
        commit(4, dated=20),
        commit(5, dated=None),
        commit(6, "listed", repo="Acme/app"),
        commit(7, "listed", repo=None, by=SITE_COMMITTER),
    ]
    assert matches(spark, commits, pushes, JoinWindow()) == [
        (1, "sha", 2, at(2)),
        (2, "site", -1, at(7)),
        (3, "large", 4, at(20)),
        (4, "none", None, None),
        (5, "none", None, None),
        (6, "none", None, None),
        (7, "no_repo", None, None),
    ]


@pytest.mark.parametrize("rule", [{"shas": ["a"]}, {"size": 21, "created": 1}])
def test_live_join_window_looks_back_less_than_one_hour_from_commit_arrival(
    spark, rule
):
    pushes = [push(1, arrived=10, **rule), push(2, arrived=40, **rule)]
    arrivals = [9.999, 10, 69.999, 70, 100]
    commits = [
        commit(record_id, arrived=minute) for record_id, minute in enumerate(arrivals)
    ]
    actual = matches(spark, commits, pushes, JoinWindow.live())
    assert [push_id for _, _, push_id, _ in actual] == [None, 1, 1, 2, None]


def test_push_totals_with_shared_files_redeliveries_and_nulls(spark, tmp_path):
    commits = [
        commit(
            1, "a", files=[changed("x", 1, 2), changed("x", None, 1), changed(None, 4)]
        ),
        commit(2, "a", arrived=1, files=[changed("redelivered", 100)]),
        *[commit(3, "b", files=[changed("x", 10), changed("y", 20), None])] * 2,
        commit(4, "c", files=None),
        commit(5, "d", files=[]),
        commit(6, "a", repo=None, files=[changed("z")]),
    ]
    pushes = [
        *[push(1, ["missing", "a", "b", "a", None, "c"], size=3)] * 2,
        push(2, ["a"]),
        push(3, ["b"], arrived=1) | {"event_id": 2},
        push(4, ["c", "d"], size=None),
        push(5, ["a"], repo=None),
        push(6, commits=None),
        push(7, ["c"]) | {"event_id": None},
    ]
    data_dir = write_tables(tmp_path, commits=commits, push_events=pushes)
    assert collect_sorted_rows(queries.push_change_totals(spark, data_dir)) == [
        (None, "acme/app", 7, 1, 1, 1, 0, 0, 0, True),
        (1, "acme/app", 1, 3, 4, 3, 2, 35, 3, True),
        (2, "acme/app", 2, 1, 1, 1, 1, 5, 3, True),
        (4, "acme/app", 4, None, 2, 2, 0, 0, 0, False),
        (5, None, 5, 1, 1, 0, 0, 0, 0, False),
        (6, "acme/app", 6, 0, 0, 0, 0, 0, 0, True),
    ]


def test_backfill_publishes_full_commits_once_and_quarantines_invalid_rows(
    spark, tmp_path
):
    rows = [commit(1, files=[changed("a.py")]), commit(2, repo=None)]
    paths = add_file(tmp_path, "commits", rows), add_file(
        tmp_path, "push_events", [push(9, ["a"])]
    )
    output = str(tmp_path / "output")
    for _ in range(2):
        run_enrichment_backfill(spark, *paths, output, batch="march")

    valid_row, no_repo_row = collect_sorted_rows(make_arrow_table("commits", rows))
    enriched_row = (*valid_row, "acme/app", "sha", (9, at(), False))
    assert collect_sorted_rows(enriched_dataset(spark, output).read()) == [enriched_row]
    assert collect_sorted_rows(quarantine_dataset(spark, output).read()) == [
        no_repo_row
    ]


def test_live_job_applies_settings_and_handles_out_of_order_backlog(spark, tmp_path):
    site = SiteCommitter("Forge", "web@forge.example")
    output = str(tmp_path / "output")
    add_file(
        tmp_path, "commits", [commit(1, "b", arrived=504), commit(2, "b", arrived=505)]
    )
    site_commit = commit(4, "c", by=(site.name, site.email))
    commits_path = add_file(tmp_path, "commits", [commit(3, "a"), site_commit])
    add_file(tmp_path, "push_events", [push(20, ["b"], arrived=500)])
    pushes_path = add_file(tmp_path, "push_events", [push(10, ["a"])])

    options = RunOptions(RunMode.FINISH, files_per_batch=1)
    lifetime = timedelta(minutes=5)
    checkpoint = str(tmp_path / "checkpoint")
    live.run_enrichment(
        spark, commits_path, pushes_path, output, checkpoint, options, lifetime, site
    )
    published = collect_sorted_rows(
        read_published_matches(spark, output), "record_id", "push_id"
    )
    assert published == [(1, 20), (2, None), (3, 10), (4, -1)]
    assert Counters(spark, output).totals() == {
        "commits_with_push": 3,
        "commits_without_push": 1,
    }


def test_live_job_skips_common_rows_when_quarantining_and_counting(
    spark, tmp_path, monkeypatch
):
    original_append = Dataset.append
    original_read = Dataset.read
    quarantine_inputs = []
    read_paths = []

    def spy_append(dataset, df, batch):
        if dataset.path.endswith("quarantine"):
            quarantine_inputs.extend(df.inputFiles())
        original_append(dataset, df, batch)

    def spy_read(dataset, *batches):
        read_paths.append(dataset.path)
        return original_read(dataset, *batches)

    commits_path = add_file(
        tmp_path, "commits", [commit(1), commit(2, repo=None), commit(3, "b")]
    )
    pushes_path = add_file(
        tmp_path, "push_events", [push(8, ["a"]), push(9, size=21, created=1)]
    )
    output = str(tmp_path / "output")
    checkpoint = tmp_path / "checkpoint"
    monkeypatch.setattr(Dataset, "append", spy_append)
    monkeypatch.setattr(Dataset, "read", spy_read)
    live.run_enrichment(
        spark, commits_path, pushes_path, output, str(checkpoint), RUN_TO_COMPLETION
    )

    assert collect_sorted_rows(spark.read.parquet(*quarantine_inputs), "record_id") == [
        (2,)
    ]
    assert f"{output}/enriched" not in read_paths
    push_files = (checkpoint / "push_log").rglob("*.parquet")
    ids_per_file = [
        collect_sorted_rows(spark.read.parquet(str(file)), "push_id")
        for file in push_files
    ]
    assert sorted(ids_per_file) == [[(8,)], [(9,)]]


def test_live_job_counters_match_output_for_duplicate_and_malformed_rows(
    spark, tmp_path
):
    duplicates = [commit(1), commit(2, repo=None)]
    malformed = [
        commit(3, None),
        commit(4, url=""),
        commit(5, arrived_at=None),
        commit(None),
    ]
    commits_path = add_file(tmp_path, "commits", [*duplicates, *duplicates, *malformed])
    rows = [push(8, ["a", None], size=None), push(9, repo=None, size=21, created=1)]
    pushes_path = add_file(tmp_path, "push_events", rows)
    output = str(tmp_path / "output")
    live.run_enrichment(
        spark,
        commits_path,
        pushes_path,
        output,
        str(tmp_path / "checkpoint"),
        RUN_TO_COMPLETION,
    )

    # Duplicate record IDs fan out in the join: each row gets the matches of both.
    assert collect_sorted_rows(
        read_published_matches(spark, output), "record_id", "match_kind"
    ) == [
        (None, None),
        *[(1, "sha")] * 4,
        *[(2, "no_repo")] * 2,
        (3, "none"),
        (4, "no_repo"),
    ]
    assert Counters(spark, output).totals() == {
        "commits_with_push": 4,
        "commits_without_push": 5,
    }


def test_buffers_commit_until_push_watermark_passes_or_stream_ends(spark, tmp_path):
    rows = [commit(1, "in time"), commit(2, "too late"), commit(3, "never", arrived=30)]
    commits_path = add_file(tmp_path, "commits", rows)
    output = str(tmp_path / "output")

    def run(mode, *new_pushes):
        pushes_path = add_file(tmp_path, "push_events", new_pushes)
        checkpoint = str(tmp_path / "checkpoint")
        live.run_waiting_enrichment(
            spark, commits_path, pushes_path, output, checkpoint, RunOptions(mode)
        )
        return collect_sorted_rows(
            live.awaited_dataset(spark, output).read(), "record_id", "waited_seconds"
        )

    assert run(RunMode.CATCH_UP, push(1, ["in time"], arrived=60)) == [(1, 3600)]
    assert run(RunMode.CATCH_UP, push(2, ["too late"], arrived=60.001)) == [
        (1, 3600),
        (2, None),
    ]
    assert (
        run(RunMode.FINISH) == run(RunMode.FINISH) == [(1, 3600), (2, None), (3, None)]
    )


@pytest.fixture
def catch_up_with(spark, tmp_path):
    """Provide a function that runs live enrichment on new rows and returns all output so far."""
    output = str(tmp_path / "output")
    checkpoint = str(tmp_path / "checkpoint")

    def run(commits, pushes):
        paths = add_file(tmp_path, "commits", commits), add_file(
            tmp_path, "push_events", pushes
        )
        options = RunOptions(RunMode.CATCH_UP, restarts=0)
        live.run_enrichment(spark, *paths, output, checkpoint, options)
        return collect_sorted_rows(
            read_published_matches(spark, output), "record_id", "push_id"
        )

    return run


def test_idle_push_stream_does_not_block_commits(spark, tmp_path, catch_up_with):
    initial_commits = [commit(1, "a", arrived=10), commit(2, "b", arrived=11)]
    assert catch_up_with(initial_commits, [push(7, ["a"], arrived=5)]) == [(1, 7)]
    assert catch_up_with([commit(3, "c", arrived=12)], []) == [(1, 7)]
    assert catch_up_with([commit(4, "d", arrived=500)], []) == [
        (1, 7),
        (2, None),
        (3, None),
    ]
    commit_log_df = spark.read.parquet(str(tmp_path / "checkpoint/commit_log"))
    assert collect_sorted_rows(commit_log_df, "record_id") == [(1,), (2,), (3,), (4,)]


def test_late_rows_are_matched_and_counted(spark, tmp_path, catch_up_with):
    assert catch_up_with([], [push(1, ["a"]), push(2, arrived=50_000)]) == []
    assert catch_up_with([commit(5, "a", arrived=1)], [push(3, arrived=2)]) == [(5, 1)]
    counters = Counters(spark, str(tmp_path / "output")).totals()
    assert (
        counters["commits_behind_progress"] == counters["pushes_behind_progress"] == 1
    )


def test_catch_up_retries_only_failed_step(spark, tmp_path, monkeypatch):
    week = 7 * 24 * 60
    original_publish = catch_up.publish_enriched
    attempts = []

    def publish_and_crash_once(*args):
        original_publish(*args)
        attempts.append(int(args[-1]))
        if attempts == [0, 1]:
            raise OSError("crash made up for the test")

    monkeypatch.setattr(catch_up, "publish_enriched", publish_and_crash_once)
    rows = [
        commit(3, arrived=3 * week),
        commit(2, arrived=week),
        commit(1, repo=None),
        commit(4),
    ]
    for partition, row in enumerate(rows):
        add_file(tmp_path / f"topic/{partition}", "commits", [row])
    pushes_path = add_file(
        tmp_path, "push_events", [push(9, ["a"], week - 1), push(8, repo=None)]
    )
    options = RunOptions(restart_delay=timedelta(0))
    output = str(tmp_path / "output")
    paths = str(tmp_path / "topic"), pushes_path, output, str(tmp_path / "checkpoint")
    catch_up.run_catch_up(spark, *paths, options)

    assert attempts == [0, 1, 1, 2]
    total_cols = "total_published", "total_quarantined", "total_with_push"
    progress_df = catch_up.progress_table(spark, output).read()
    assert collect_sorted_rows(
        progress_df, "step_start", "commits_read", "pushes_read", *total_cols
    ) == [
        (at(), 2, 2, 1, 1, 0),
        (at(week), 1, 0, 2, 1, 1),
        (at(3 * week), 1, 0, 3, 1, 1),
    ]


def test_each_step_scans_only_its_commits_and_counts_them_once(
    spark, tmp_path, monkeypatch
):
    week = 7 * 24 * 60
    original_publish = catch_up.publish_enriched
    scanned_ids = []

    def spy_publish(commits_df, *args):
        scanned_ids.append(
            collect_sorted_rows(
                spark.read.parquet(*commits_df.inputFiles()), "record_id"
            )
        )
        original_publish(commits_df, *args)

    monkeypatch.setattr(catch_up, "publish_enriched", spy_publish)
    rows = [commit(1, arrived=week), commit(2), commit(3, arrived=week + 1)]
    data_dir = write_tables(tmp_path, commits=rows, push_events=[push(9, ["a"])])
    with overridden(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plans = capture_physical_plans(lambda: queries.job_catch_up(spark, data_dir))

    assert scanned_ids == [[(2,)], [(1,), (3,)]]
    count_plans = [
        plan for plan in plans.split("== Physical Plan ==") if "commits_read" in plan
    ]
    assert "".join(count_plans).count("enriched/batch=0000000001") == 1


def test_catch_up_resumes_with_new_step_length_and_edge_case_rows(
    spark, tmp_path, monkeypatch
):
    day, output = 24 * 60, str(tmp_path / "output")
    rows = [
        commit(1),
        commit(1),
        commit(2, repo=None),
        commit(3, None, arrived=day, dated=None),
    ]
    pushes_path = add_file(
        tmp_path, "push_events", [push(9, ["a"]), push(8, repo=None, arrived=day)]
    )
    paths = (
        add_file(tmp_path, "commits", rows),
        pushes_path,
        output,
        str(tmp_path / "checkpoint"),
    )

    def crash(*args):
        raise OSError("crash made up for the test")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(catch_up, "publish_enriched", crash)
        catch_up.run_catch_up(
            spark, *paths, RunOptions(restarts=0), timedelta(hours=12)
        )
    add_file(
        tmp_path, "commits", [commit(4, "late", arrived=1), commit(5, arrived=2 * day)]
    )
    catch_up.run_catch_up(spark, *paths, RunOptions(restarts=0), timedelta(days=1))

    total_cols = "total_published", "total_quarantined", "total_with_push"
    progress_df = catch_up.progress_table(spark, output).read()
    # Duplicate record IDs fan out in the join: each row gets the matches of both.
    assert collect_sorted_rows(
        progress_df, "step_start", "commits_read", "pushes_read", *total_cols
    ) == [
        (at(), 4, 1, 5, 1, 4),
        (at(day), 1, 1, 6, 1, 4),
        (at(2 * day), 1, 0, 7, 1, 4),
    ]
    assert len(enriched_dataset(spark, output).batches()) == 4


def test_repair_corrects_live_output_and_is_idempotent(spark, tmp_path):
    commits_path = add_file(
        tmp_path, "commits", [commit(1, "a", arrived=1), commit(2, "b", arrived=1)]
    )
    pushes_path = add_file(
        tmp_path, "push_events", [push(10, ["a"]), push(20, ["b"], arrived=2)]
    )
    output = str(tmp_path / "output")
    live.run_enrichment(
        spark,
        commits_path,
        pushes_path,
        output,
        str(tmp_path / "checkpoint"),
        RUN_TO_COMPLETION,
    )
    assert collect_sorted_rows(
        read_published_matches(spark, output), "sha", "push_id"
    ) == [("a", 10), ("b", None)]
    for _ in range(2):
        repair.run_enrichment_repair(spark, pushes_path, output)
        repaired_df = repair.match_table(spark, output).read()
        assert collect_sorted_rows(repaired_df, "sha", "push_id") == [
            ("a", 10),
            ("b", 20),
        ]
