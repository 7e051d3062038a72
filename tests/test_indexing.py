"""Tests for JSON document round trips and the failure policy for index requests."""

from __future__ import annotations

import json
from datetime import datetime

import pytest

from repotide.indexing.failures import run_failure_policy
from repotide.indexing.queries import commit_json_documents
from repotide.sinks.counters import Counters
from repotide.sources.tables import read_table
from tests.support.compare import collect_sorted_rows
from tests.support.tables import add_file, at


def to_json_value(value: object) -> object:
    if isinstance(value, dict):
        return {
            key: to_json_value(field)
            for key, field in value.items()
            if field is not None
        }
    if isinstance(value, list):
        return [to_json_value(item) for item in value]
    return f"{value:%Y-%m-%dT%H:%M:%S.%fZ}" if isinstance(value, datetime) else value


@pytest.mark.parametrize("folder", ["sample_tables", "crowded_tables"])
def test_documents_preserve_all_commit_fields(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    commits_df = read_table(spark, tables_dir, "commits")
    result = commit_json_documents(spark, tables_dir).toArrow()

    expected = (
        commits_df.withColumnRenamed("_id", "idd")
        .orderBy("record_id")
        .toArrow()
        .to_pylist()
    )
    documents = [
        json.loads(text)
        for _, text in collect_sorted_rows(result, "record_id", "document")
    ]
    assert documents == to_json_value(expected)
    fields = ["record_id", "_id.oid", "sha", "commit.committer.date", "commit.message"]
    source_fields_df = commits_df.selectExpr(*fields, "coalesce(array_size(files), 0)")
    assert collect_sorted_rows(result.drop_columns("document")) == collect_sorted_rows(
        source_fields_df
    )


def test_failed_requests_are_retried_dropped_or_reported_based_on_latest_attempt(
    spark, tmp_path
):
    attempts = [
        (1, 1, ["parse_failure", "rejected_execution"]),
        (2, 1, ["rejected_execution"]),
        (2, 2, [None, "parse_failure"]),
        (3, 1, ["Rejected_Execution"]),
        (4, 1, None),
    ]
    rows = [
        {
            "request_id": request_id,
            "attempt": attempt,
            "failed_at": at(attempt),
            "index_name": "stats",
            "status_code": 500,
            "causes": causes,
            "document": f"[{request_id}]",
        }
        for request_id, attempt, causes in 2 * attempts
    ]
    failure_log = add_file(tmp_path, "sink_failures", rows)
    output = str(tmp_path / "output")
    for _ in range(2):
        run_failure_policy(spark, failure_log, output, batch="monday")

    assert collect_sorted_rows(spark.read.parquet(f"{output}/retries"), "document") == [
        ("[1]",)
    ]
    dead_letters = collect_sorted_rows(
        spark.read.parquet(f"{output}/dead_letters"), "causes", "status_code"
    )
    assert dead_letters == [(None, 500), (("Rejected_Execution",), 500)]
    assert Counters(spark, output).totals() == {"drop": 1, "report": 2, "retry": 1}
