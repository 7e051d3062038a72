"""Test running aggregates, as-of joins, range searches and percentiles against brute force."""

from __future__ import annotations

import math
import operator
import random
from collections import defaultdict

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from repotide.operators import ordered, range_search
from repotide.operators.ordered import (
    as_of_join,
    highest,
    lowest,
    with_running_aggregates,
    total,
    with_previous,
)
from repotide.operators.percentiles import exact_percentiles
from repotide.session import overridden
from tests.support.compare import collect_sorted_rows
from tests.support.tables import at

COMPARISON_OPERATORS = {
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
}


@pytest.fixture(autouse=True)
def tiny_slices(monkeypatch):
    """Lower the minimum slice size so that a key with a few dozen rows counts as a hot key."""
    monkeypatch.setattr(ordered, "MIN_SLICE_ROWS", 20)


def generate_skewed_key(rng: random.Random) -> str | None:
    return rng.choice(["hot", "hot", None, f"cold {rng.randrange(30)}"])


def generate_skewed_rows(count: int) -> list[tuple]:
    """Generate deterministic (key, id, value) rows with a skewed key distribution."""
    rng = random.Random(count)
    return [
        (generate_skewed_key(rng), n, rng.choice([None, *range(-3, 9)]))
        for n in range(count)
    ]


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_aggregates(spark, keys):
    rows = generate_skewed_rows(900)
    values_by_key = defaultdict(list)
    expected = []
    for key, row_id, value in rows:
        values = values_by_key[key if keys else None]
        values += [] if value is None else [value]
        running_stats = (
            (sum(values), min(values), max(values)) if values else (None, None, None)
        )
        expected.append((row_id, *running_stats))

    aggregates = {
        "sum": total("value"),
        "min": lowest("value"),
        "value": highest("value"),
    }
    df = spark.createDataFrame(rows, "key string, id int, value int")
    assert (
        collect_sorted_rows(
            with_running_aggregates(df, keys, ["id"], aggregates), "id", *aggregates
        )
        == expected
    )


def test_previous_row_is_found_across_slices(spark):
    rows = generate_skewed_rows(700)
    previous_by_key = {}
    expected = []
    for key, row_id, value in rows:
        expected.append((row_id, previous_by_key.get(key)))
        previous_by_key[key] = (row_id, value)
    df = spark.createDataFrame(rows, "key string, id int, value int")
    assert (
        collect_sorted_rows(
            with_previous(df, ["key"], ["id"], ["value"]), "id", "previous"
        )
        == expected
    )


def test_hot_key_is_distributed_across_partitions(spark):
    df = spark.range(60_000).withColumn("key", F.col("id") * (F.col("id") % 3))
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = with_running_aggregates(
            df, ["key"], ["id"], {"number": total(F.lit(1))}
        )
        rows = collect_sorted_rows(
            numbered_df.select("key", "number", F.spark_partition_id())
        )
    hot_key_rows = [
        (row_number, partition_id) for key, row_number, partition_id in rows if key == 0
    ]
    assert [row_number for row_number, _ in hot_key_rows] == list(range(1, 20_001))
    assert len({partition_id for _, partition_id in hot_key_rows}) >= 5


def test_task_retries_do_not_change_results(spark):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("loss made up for the test")

    df = (
        spark.range(500)
        .mapInArrow(fail_first_attempt, "id bigint")
        .withColumn("key", F.lit(0))
    )
    aggregates = {"count": total(F.lit(1))}
    expected = [(n, n + 1) for n in range(500)]
    assert (
        collect_sorted_rows(
            with_running_aggregates(df, ["key"], ["id"], aggregates), "id", "count"
        )
        == expected
    )
    assert (
        collect_sorted_rows(
            as_of_join(df, df, ["key"], "id", "<=", "id", aggregates), "id", "count"
        )
        == expected
    )


@pytest.mark.parametrize("relation", COMPARISON_OPERATORS)
def test_as_of_join(spark, relation):
    def with_timestamps(rows):
        return [
            (key, n, None if minute is None else at(minute)) for key, n, minute in rows
        ]

    probes = with_timestamps(generate_skewed_rows(400))
    events = with_timestamps(generate_skewed_rows(300))
    expected = []
    for key, probe_id, probe_time in probes:
        matching_ids = [
            event_id
            for event_key, event_id, event_time in events
            if key and key == event_key and probe_time and event_time
            if COMPARISON_OPERATORS[relation](event_time, probe_time)
        ]
        expected.append((probe_id, sum(matching_ids) if matching_ids else None))

    result_df = as_of_join(
        spark.createDataFrame(probes, "key string, id int, asked timestamp"),
        spark.createDataFrame(events, "key string, event int, happened timestamp"),
        ["key"],
        "happened",
        relation,
        "asked",
        {"events": total("event")},
    )
    assert collect_sorted_rows(result_df, "id", "events") == expected


@pytest.mark.parametrize(("short_list", "best"), [(1000, min), (8, min), (8, max)])
def test_find_best_in_range(spark, monkeypatch, short_list, best):
    monkeypatch.setattr(range_search, "SHORT_LIST", short_list)
    rng = random.Random(7)

    def random_value():
        return rng.choice([None, *range(40)])

    probes = [
        (generate_skewed_key(rng), n, random_value(), random_value(), random_value())
        for n in range(300)
    ]
    candidates = [
        (generate_skewed_key(rng), random_value(), random_value(), n)
        for n in range(250)
    ]

    def find_match(key, after, until, above):
        matches = (
            match
            for candidate_key, position, height, match in candidates
            if None not in (key, after, until, above, position, height)
            if candidate_key == key and after < position <= until and height > above
        )
        return best(matches, default=None)

    result_df = range_search.find_best_in_range(
        spark.createDataFrame(
            probes, "key string, id int, after int, until int, above int"
        ),
        spark.createDataFrame(
            candidates, "key string, position int, height int, match int"
        ),
        ["key"],
        "id",
        prefer_highest=best is max,
    )
    assert collect_sorted_rows(result_df, "id", "match") == [
        (n, find_match(key, *bounds)) for key, n, *bounds in probes
    ]


def test_exact_percentiles(spark):
    rows = [*generate_skewed_rows(800), ("no values", 800, None)]
    percentiles = {"p1": 1, "p50": 50, "p90": 90, "p100": 100}
    expected = {}
    for key in {key for key, _, _ in rows}:
        group_values = [value for row_key, _, value in rows if row_key == key]
        sorted_values = sorted(
            value for value in group_values if value is not None
        ) or [None]
        ranks = (
            math.ceil(len(sorted_values) * percentile / 100)
            for percentile in percentiles.values()
        )
        expected[key] = [
            len(group_values),
            *(sorted_values[rank - 1] for rank in ranks),
        ]

    df = spark.createDataFrame(rows, "key string, id int, value int")
    result_df = exact_percentiles(df, ["key"], "value", percentiles, rows=F.count("*"))
    assert {key: stats for key, *stats in collect_sorted_rows(result_df)} == expected
