"""Test job retries and continuously running jobs."""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta

import pytest

from repotide.enrichment.enriched import read_published_matches
from repotide.enrichment.live import run_enrichment
from repotide.streaming import runner
from repotide.streaming.runner import RunOptions, run_with_retries
from tests.support.compare import collect_sorted_rows
from tests.support.tables import add_file, commit, push


def assert_eventually_equal(get_actual, expected, timeout_seconds=120):
    deadline = time.monotonic() + timeout_seconds
    while get_actual() != expected and time.monotonic() < deadline:
        time.sleep(0.2)
    assert get_actual() == expected


def test_job_retries_three_times_with_ten_second_delay(monkeypatch):
    retry_delays = []
    monkeypatch.setattr(runner.time, "sleep", retry_delays.append)

    def fail():
        raise OSError(f"attempt {len(retry_delays) + 1}")

    with pytest.raises(OSError, match="attempt 4"):
        run_with_retries(fail, RunOptions())
    assert retry_delays == [10, 10, 10]


def test_pending_commits_are_emitted_on_new_pushes_and_evicted_from_log(
    spark, tmp_path
):
    session = spark.newSession()
    output_dir = str(tmp_path / "output")
    commits_path = add_file(
        tmp_path, "commits", [commit(1, "a", arrived=1), commit(2, "b", arrived=9)]
    )
    pushes_path = add_file(
        tmp_path, "push_events", [push(10, ["a"]), push(11, arrived=5)]
    )
    options = RunOptions(interval=timedelta(milliseconds=200), restarts=0)

    def read_matches():
        return collect_sorted_rows(
            read_published_matches(spark, output_dir), "record_id", "push_id"
        )

    with ThreadPoolExecutor(1) as pool:
        checkpoint_dir = str(tmp_path / "checkpoint")
        future = pool.submit(
            run_enrichment,
            session,
            commits_path,
            pushes_path,
            output_dir,
            checkpoint_dir,
            options,
        )
        try:
            assert_eventually_equal(read_matches, [(1, 10)])
            add_file(
                tmp_path,
                "push_events",
                [push(12, ["b"], arrived=9), push(13, arrived=10)],
            )
            assert_eventually_equal(read_matches, [(1, 10), (2, 12)])
            add_file(tmp_path, "commits", [commit(3, "c", arrived=5000)])
            later_pushes = [push(14, ["c"], arrived=4999), push(15, arrived=5001)]
            add_file(tmp_path, "push_events", later_pushes)
            assert_eventually_equal(read_matches, [(1, 10), (2, 12), (3, 14)])
        finally:
            for query in session.streams.active:
                query.processAllAvailable()
                query.stop()
        future.result()
    assert len(list(tmp_path.glob("checkpoint/commit_log/batch=*"))) == 1
