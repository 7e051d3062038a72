"""Compare sketch estimates with exact results on test tables and inputs exceeding sketch capacity."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from repotide.sketches import authors, frequent, queries
from tests.support.compare import collect_sorted_rows, run_sql
from tests.support.tables import at, changed, commit, make_df


@pytest.fixture(params=["large_tables", "crowded_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def assert_quantiles(estimates, sorted_values, probabilities):
    count, *quantiles, max_value = estimates
    assert (count, max_value) == (len(sorted_values), sorted_values[-1])
    for estimate, probability in zip(quantiles, probabilities, strict=True):
        lower_rank = bisect_left(sorted_values, estimate)
        upper_rank = bisect_right(sorted_values, estimate)
        assert lower_rank < upper_rank
        assert (
            lower_rank <= (probability + 0.01) * count
            and upper_rank >= (probability - 0.01) * count
        )


def test_distinct_authors(spark, tables):
    exact = run_sql(
        """-- uses: commit_rows, commit_files
        select grain, period_start, extension, count(distinct address)
        from (
            select *, unnest(['day', 'week', 'all']) as grain,
                unnest([committed_at, date_trunc('week', committed_at), null])::date as period_start
            from commit_rows join commit_files using (record_id)
        )
        where committed_at is not null and address is not null
        group by all
        """,
        tables,
    )
    estimated = collect_sorted_rows(queries.approx_distinct_authors(spark, tables))
    for (*key, estimate), (*exact_key, count) in zip(
        estimated, collect_sorted_rows(exact), strict=True
    ):
        assert key == exact_key
        assert estimate >= 1 and abs(estimate - count) <= max(2, 0.05 * count)


def test_merged_sketches_deduplicate_authors_across_batches(spark, tmp_path):
    table = authors.get_sketch_table(spark, str(tmp_path))
    files = [changed("a.py")]
    for emails in (
        ["a@x.example", "b@x.example", None],
        [" B@x.example", "c@x.example", ""],
    ):
        rows = [commit(1, by=("Name", email), files=files) for email in emails]
        authors.add_commits(table, make_df(spark, "commits", rows))
    estimates = collect_sorted_rows(authors.estimate_authors(table.read()))
    day = at().date()
    assert estimates == [
        ("all", None, "py", 3),
        ("day", day, "py", 3),
        ("week", day, "py", 3),
    ]


def test_change_size_quantiles(spark, tables):
    exact = run_sql(
        """-- uses: commit_files
        select extension, list_sort(list(additions + deletions)) from commit_files
        where has_size
        group by all
        """,
        tables,
    )
    estimated = collect_sorted_rows(queries.approx_change_size_quantiles(spark, tables))
    for (extension, *estimates), (exact_extension, sizes) in zip(
        estimated, collect_sorted_rows(exact), strict=True
    ):
        assert extension == exact_extension
        assert_quantiles(estimates, sizes, (0.5, 0.9, 0.99))


def test_feed_lag_quantiles(spark, tables):
    exact = run_sql(
        """-- uses: checked_records
        select arrived_at::date, routing_key,
            list_sort(list(epoch_us(arrived_at) // 1000 - epoch_ms(event_time)))
        from checked_records
        where starts_with(routing_key, 'evt.') and event_time is not null
        group by all
        """,
        tables,
    )
    estimated = collect_sorted_rows(queries.approx_feed_lag_quantiles(spark, tables))
    for (day, routing_key, *estimates), (*exact_key, lags) in zip(
        estimated, collect_sorted_rows(exact), strict=True
    ):
        assert [day, routing_key] == exact_key
        assert_quantiles(estimates, lags, (0.5, 0.95, 0.99))


def test_finds_frequent_filenames_when_cardinality_exceeds_sketch_capacity(spark):
    row_count, row_id = 1_000_000, F.col("id")
    filename = (
        F.when(row_id < 2000, "only at first")
        .when(row_id >= row_count - 999, "just too rare")
        .when(row_id % 3 == 0, "")
        .when(row_id % 300 == 1, "now and then")
        .otherwise(row_id.cast("string"))
    )
    file_structs = [
        F.struct(name.alias("filename"))
        for name in (filename, F.lit(None).cast("string"))
    ]
    commits_df = spark.range(row_count).select(
        filename.alias("name"), F.array(*file_structs).alias("files")
    )
    exact = dict(
        collect_sorted_rows(
            commits_df.groupBy("name")
            .count()
            .filter(F.col("count") >= 0.002 * row_count)
        )
    )

    estimated = collect_sorted_rows(frequent.find_frequent_filenames(commits_df))
    assert (
        [name for name, _, _ in estimated]
        == sorted(exact)
        == ["", "now and then", "only at first"]
    )
    for name, changes, total_changes in estimated:
        assert total_changes == row_count
        assert abs(changes - exact[name]) <= math.ceil(0.001 * row_count)
