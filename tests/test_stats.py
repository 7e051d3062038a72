"""Test hourly statistics: document merges, backfills, upserts, late data and quarantine."""

from __future__ import annotations

import json

from repotide.stats import collectors, hourly, live
from repotide.stats.totals import TOTAL_COLUMNS
from repotide.streaming.runner import RUN_TO_COMPLETION
from tests.support.compare import collect_sorted_rows
from tests.support.tables import add_file, at, changed, commit, make_df


def update(
    record_id: int, collector: str, hour_key: str | None, **extension_totals: tuple
) -> dict:
    files_edited = [
        {"name": name, **dict(zip(TOTAL_COLUMNS, values))}
        for name, values in extension_totals.items()
    ]
    return {
        "record_id": record_id,
        "arrived_at": at(record_id),
        "collector": collector,
        "hour_key": hour_key,
        "emitted_at": at(),
        "total_commits": 1,
        "files_edited": files_edited,
    }


def test_merge_collectors_sums_totals_by_extension(spark):
    updates = [
        update(1, "east", "2024-03-01 09", py=(4, 1, 2, 0, 1), md=(9, 0, 1, 0, 0)),
        update(2, "west", "2024-03-01 09", py=(6, 5, 0, 3, 1)),
    ]
    merged_df = collectors.merge_collectors(make_df(spark, "stats_updates", updates))
    expected_totals = (("md", 9, 0, 1, 0, 0), ("py", 10, 6, 2, 3, 2))
    assert collect_sorted_rows(merged_df) == [("2024-03-01 09", 2, 2, expected_totals)]


def test_backfill_overwrites_only_hours_in_input(spark, tmp_path):
    first_batch = [commit(1, dated=0, files=[changed("a.py")]), commit(2, dated=60)]
    second_batch = [
        commit(3, dated=59, files=[changed("b.c", 7, 2, "added")]),
        commit(4, dated=None),
    ]
    output_dir = str(tmp_path / "output")
    for name, rows in (
        ("first", first_batch),
        ("second", second_batch),
        ("again", second_batch),
    ):
        hourly.run_hour_backfill(
            spark, add_file(tmp_path / name, "commits", rows), output_dir
        )
    assert collect_sorted_rows(
        hourly.get_hourly_table(spark, output_dir).read().drop("hour_start")
    ) == [
        ("2024-03-04 00", 1, (("c", 7, 2, 1, 0, 0),)),
        ("2024-03-04 01", 1, ()),
    ]


def test_index_appends_full_document_for_each_updated_hour(spark, tmp_path):
    output_dir = tmp_path / "output"
    checkpoint_dir = str(tmp_path / "checkpoint")
    for rows in (
        [
            commit(1, files=[changed("a.py")]),
            commit(2, dated=60),
            commit(3, dated=None),
        ],
        [commit(4, arrived=99_999, files=[changed("a.md")])],
    ):
        commits_path = add_file(tmp_path, "commits", rows)
        live.run_commit_stats(
            spark, commits_path, str(output_dir), checkpoint_dir, RUN_TO_COMPLETION
        )

    lines = "".join(
        file.read_text() for file in output_dir.glob("index/*/*.txt")
    ).splitlines()
    documents = [
        (
            doc["hour_key"],
            doc["total_commits"],
            [entry["name"] for entry in doc["files_edited"]],
        )
        for doc in map(json.loads, lines)
    ]
    assert sorted(documents) == [
        ("2024-03-04 00", 1, ["py"]),
        ("2024-03-04 00", 2, ["md", "py"]),
        ("2024-03-04 01", 1, []),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(str(output_dir / "undated")), "record_id"
    ) == [(3,)]


def test_commit_lateness_depends_only_on_its_own_arrival_time(spark, tmp_path):
    cutoff_minutes = 25 * 60
    rows = [
        commit(1, dated=10**6),
        commit(2, arrived=cutoff_minutes - 0.001),
        commit(3, arrived=cutoff_minutes),
    ]
    commits_path = add_file(tmp_path, "commits", rows)
    output_dir = str(tmp_path / "output")
    live.run_closing_commit_stats(
        spark, commits_path, output_dir, str(tmp_path / "checkpoint"), RUN_TO_COMPLETION
    )
    totals_df = live.get_cutoff_totals_table(spark, output_dir).read()
    counts = collect_sorted_rows(
        totals_df, "hour_start", "total_commits", "late_commits"
    )
    assert counts == [(at(), 1, 1), (at(10**6 - 40), 1, 0)]
    assert collect_sorted_rows(
        spark.read.parquet(f"{output_dir}/late"), "record_id"
    ) == [(3,)]


def test_latest_upsert_replaces_entire_document(spark, tmp_path):
    output_dir = str(tmp_path / "output")
    totals = (1, 1, 1, 1, 1)
    for rows in (
        [
            update(1, "east", "any text", py=totals),
            update(2, "west", "any text", py=totals),
        ],
        [update(3, "east", "any text", md=totals), update(4, "east", None)],
    ):
        updates_path = add_file(tmp_path, "stats_updates", rows)
        collectors.run_document_upsert(
            spark, updates_path, output_dir, f"{tmp_path}/state", RUN_TO_COMPLETION
        )
    stored_rows = collect_sorted_rows(
        collectors.get_collector_table(spark, output_dir).read(),
        "collector",
        "files_edited",
    )
    assert stored_rows == [("east", (("md", *totals),)), ("west", (("py", *totals),))]
    assert collect_sorted_rows(
        spark.read.parquet(f"{output_dir}/quarantine"), "record_id"
    ) == [(4,)]


def test_compaction_quarantines_documents_with_invalid_hour_keys(spark, tmp_path):
    hour_keys = ["2024-03-04 00", "2024-02-30 00", None]
    updates_df = make_df(
        spark, "stats_updates", [update(n, "a", key) for n, key in enumerate(hour_keys)]
    )
    for _ in range(2):
        assert collect_sorted_rows(
            collectors.compact_index(updates_df, str(tmp_path)), "record_id"
        ) == [(0,)]
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/quarantine"), "record_id"
    ) == [(1,), (2,)]
