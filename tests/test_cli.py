"""Tests for the command-line interface."""

from __future__ import annotations

import json

import pytest

from repotide import cli
from repotide.enrichment.enriched import read_published_matches
from repotide.session import SESSION_DEFAULTS, overridden, unset
from tests.support.compare import assert_matches_sql, collect_sorted_rows
from tests.support.tables import add_file, commit, push


@pytest.fixture(autouse=True)
def session_restored(spark):
    with overridden(spark, unset(spark, SESSION_DEFAULTS)):
        yield


@pytest.mark.parametrize("command", [*cli.JOBS, "query"])
def test_help_prints_usage(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([command, "--help"])
    assert f"usage: repotide {command}" in capsys.readouterr().out


def test_job_applies_options_and_reports_counters(spark, tmp_path, capsys):
    rows = [commit(1, arrived=90), commit(2, "b", by=("Forge", "web@forge.example"))]
    options = {
        "commits": add_file(tmp_path, "commits", rows),
        "pushes": add_file(tmp_path, "push_events", [push(7, ["a"])]),
        "output": f"{tmp_path}/output",
        "checkpoint": f"{tmp_path}/checkpoint",
        "mode": "finish",
        "lifetime": "2h",
        "site-name": "Forge",
        "site-email": "web@forge.example",
    }
    cli.main(["enrich", *[f"--{name}={value}" for name, value in options.items()]])
    published_df = read_published_matches(spark, options["output"])
    assert collect_sorted_rows(published_df, "record_id", "match_kind") == [
        (1, "sha"),
        (2, "site"),
    ]

    cli.main(["counters", "--output", options["output"]])
    counters = json.loads(capsys.readouterr().out)
    assert counters == {"commits_with_push": 2, "commits_without_push": 0}


def test_query_writes_result(spark, sample_tables, tmp_path):
    output = str(tmp_path / "result")
    cli.main(
        ["query", "push_chain_breaks", "--data-dir", sample_tables, "--output", output]
    )
    assert_matches_sql(spark.read.parquet(output), "push_chain_breaks", sample_tables)


def test_rejects_duration_without_unit(capsys):
    with pytest.raises(SystemExit, match="2"):
        cli.main(
            ["push-sessions", "--pushes=a", "--output=b", "--checkpoint=c", "--gap=30"]
        )
    assert "not a time span" in capsys.readouterr().err
