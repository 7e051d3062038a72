"""Test the physical plan properties that the main queries rely on to scale."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout

import pytest
from pyspark.sql import functions as F

from repotide.enrichment.queries import (
    enrich_commits_ttl,
    match_push_by_sha,
    push_change_totals,
)
from repotide.feed.mirror import build_mirror_step
from repotide.feed.queries import parse_event_records, parse_push_records
from repotide.feed.routing import COMMIT_ROUTE, PUSH_ROUTE
from repotide.feed.topics import Topics
from repotide.functions.commits import (
    author_address,
    distinct_extensions,
    pushed_from_site,
)
from repotide.operators.deliveries import deduplicate_commits
from repotide.operators.lookup import lookup_join
from repotide.session import overridden
from repotide.sinks.counters import Counters
from repotide.sinks.dataset import Dataset
from repotide.sources.tables import read_table
from repotide.stats.hourly import compute_hourly_totals
from repotide.stats.queries import commit_extension_stats, snapshot_window


@pytest.fixture(autouse=True)
def as_if_large(spark):
    spark_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "1000",
    }
    with overridden(spark, spark_conf):
        yield


def get_plan(df) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def test_hourly_totals_prune_columns_and_preaggregate_before_single_shuffle(
    spark, sample_tables
):
    plan = get_plan(compute_hourly_totals(read_table(spark, sample_tables, "commits")))
    assert (
        "ReadSchema: struct<commit:struct<committer:struct<date:timestamp>>,files:"
        in plan
    )
    _, pre_shuffle_plan = plan.split("Exchange")
    assert "partial_sum" in pre_shuffle_plan


@pytest.mark.parametrize(
    "query", [commit_extension_stats, parse_event_records, parse_push_records]
)
def test_row_level_queries_avoid_shuffles_and_python_udfs(spark, sample_tables, query):
    assert not re.search("Exchange|Python", get_plan(query(spark, sample_tables)))


def test_snapshot_window_partitions_each_hour_by_extension_and_snapshot(
    spark, sample_tables
):
    plan = re.sub(r"#\d+L?", "", get_plan(snapshot_window(spark, sample_tables)))
    assert "hashpartitioning(hour_start, extension," in plan
    assert "hashpartitioning(hour_start, snapshot," in plan


def test_mirror_parses_each_body_once(spark, sample_tables, tmp_path):
    topics = Topics(spark, str(tmp_path), [COMMIT_ROUTE, PUSH_ROUTE])
    feed_df = read_table(spark, sample_tables, "feed_records")
    records_df = build_mirror_step(feed_df, topics, Counters(spark, str(tmp_path))).rows
    assert (
        get_plan(topics.parse(records_df, "commit")).count(
            "from_json(StructField(mark_"
        )
        == 1
    )


def test_routing_key_filter_is_pushed_down_and_each_body_is_parsed_once(
    spark, sample_tables
):
    plan = get_plan(parse_push_records(spark, sample_tables))
    assert "EqualTo(routing_key,evt.push.insert)" in plan
    assert plan.count("from_json(StructField(mark_") == 1


@pytest.mark.parametrize("query", [match_push_by_sha, enrich_commits_ttl])
def test_matching_uses_equi_joins_and_prunes_files_and_messages(
    spark, sample_tables, query
):
    plan = get_plan(query(spark, sample_tables))
    assert not re.search("NestedLoop|Cartesian|Python|filename|message", plan)


@pytest.mark.parametrize(
    "column", [author_address, pushed_from_site, distinct_extensions]
)
def test_deduplication_prunes_unused_nested_fields(spark, sample_tables, column):
    deduplicated_df = deduplicate_commits(
        read_table(spark, sample_tables, "commits"), column().alias("value")
    )
    assert not re.search("message|signature|additions", get_plan(deduplicated_df))


def test_push_totals_shuffle_once_after_join_without_exploding_files(
    spark, sample_tables
):
    plan = get_plan(push_change_totals(spark, sample_tables))
    post_join_plan, _ = plan.split("SortMergeJoin")
    assert post_join_plan.count("Exchange") == 1
    assert "Generate" not in post_join_plan
    assert not re.search("Broadcast|message", plan)


def test_join_with_missing_dataset_is_optimized_away(spark, tmp_path):
    empty_df = Dataset(spark, str(tmp_path / "none"), "id bigint").read()
    assert "Join" not in get_plan(lookup_join(spark.range(9), empty_df, ["id"], "anti"))


def test_lookup_join_supports_aqe_skew_handling(spark):
    df = spark.range(300_000).withColumn("key", F.col("id") * (F.col("id") % 3))
    spark_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100KB",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100KB",
    }
    with overridden(spark, spark_conf):
        joined_df = lookup_join(df, df.groupBy("key").count(), ["key"])
        assert joined_df.toArrow().num_rows == 300_000
    assert "skew=true" in get_plan(joined_df)
