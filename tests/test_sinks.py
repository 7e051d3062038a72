"""Test datasets, keyed tables, counters and temporary tables, including replayed and failed writes."""

from __future__ import annotations

import random
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from repotide.plans.lineage import materialize, get_checkpoint_dir, temporary_tables
from repotide.sinks import keyed_table
from repotide.sinks.counters import Counters
from repotide.sinks.dataset import Dataset
from repotide.sinks.keyed_table import KeyedTable
from tests.support.compare import collect_sorted_rows

SCHEMA = "key bigint, value string"


def test_batch_is_appended_at_most_once(spark, tmp_path):
    dataset = Dataset(spark, str(tmp_path / "ids"), "id bigint")
    assert collect_sorted_rows(dataset.read()) == []
    for batch_id, batch_size in (("first", 2), ("first", 9), ("next", 1)):
        dataset.append(spark.range(batch_size), batch_id)
    assert dataset.batches() == ["first", "next"]
    assert collect_sorted_rows(dataset.read()) == [(0,), (0,), (1,)]


def test_append_rejects_path_traversal_in_batch_name(spark, tmp_path):
    with pytest.raises(ValueError, match="batch name"):
        Dataset(spark, str(tmp_path), "id bigint").append(spark.range(1), "a/../../b")


def test_failed_write_exposes_no_partial_data(spark, tmp_path):
    dataset = Dataset(spark, str(tmp_path), "id bigint")
    failing_col = F.when(F.col("id") < 99, F.col("id")).otherwise(
        F.raise_error("made up")
    )
    with pytest.raises(Exception, match="made up"):
        dataset.append(spark.range(100).select(failing_col.alias("id")), "only")
    assert collect_sorted_rows(dataset.read()) == []
    dataset.append(spark.range(1), "only")
    assert collect_sorted_rows(dataset.read()) == [(0,)]


@pytest.mark.parametrize(
    "small_table_bytes", [1 << 30, 0], ids=["snapshots", "change sets"]
)
def test_keyed_table_matches_dict_semantics(
    spark, tmp_path, monkeypatch, small_table_bytes
):
    monkeypatch.setattr(keyed_table, "SMALL_TABLE_BYTES", small_table_bytes)
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    rng, expected = random.Random(1), {}
    for batch_size in (3000, 20, 20, 2500, 20, 20):
        keys = [None, *rng.sample(range(3000), batch_size)]
        upserts = {key: rng.randbytes(32).hex() for key in keys}
        deleted_keys = [(key,) for key in rng.sample(range(3000), 30)]
        table.upsert(
            spark.createDataFrame(list(upserts.items()), SCHEMA),
            delete=spark.createDataFrame(deleted_keys, "key bigint"),
        )
        expected = {
            key: value for key, value in expected.items() if (key,) not in deleted_keys
        } | upserts
    assert dict(collect_sorted_rows(table.read())) == expected
    lookup_keys_df = spark.range(500).toDF("key")
    assert dict(collect_sorted_rows(table.rows_matching(lookup_keys_df))) == {
        key: value for key, value in expected.items() if key in range(500)
    }
    assert any(tmp_path.glob("*changes*")) == (small_table_bytes == 0)


def test_small_upsert_reads_and_rewrites_only_affected_partitions(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), SCHEMA, ["key"], F.floor(F.col("key") / 10)
    )
    table.upsert(
        spark.range(100).select(F.col("id").alias("key"), F.lit("old").alias("value"))
    )
    update_df = spark.createDataFrame([(42, "new")], SCHEMA)
    table.upsert(update_df, "small", delete=spark.range(70, 80).toDF("key"))

    written_layers = {path.name for path in tmp_path.glob("*-small/table_layer=*")}
    assert written_layers == {"table_layer=4_snapshot", "table_layer=7_snapshot"}
    matched_df = table.rows_matching(update_df.select("key"))
    assert collect_sorted_rows(matched_df) == [(42, "new")]
    assert all("-small/table_layer=4_" in file for file in matched_df.inputFiles())
    assert [key for key, _ in collect_sorted_rows(table.read())] == [
        *range(70),
        *range(80, 100),
    ]


def test_small_upserts_do_not_rewrite_large_snapshot(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed_table, "SMALL_TABLE_BYTES", 0)
    monkeypatch.setattr(keyed_table, "MAX_CHANGE_SETS", 2)
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], order=["value"])
    table.upsert(
        spark.range(5000).selectExpr("id as key", "'m' || sha1(string(id)) as value")
    )
    for row in [(1, "y"), (2, "a"), (1, "x"), (3, "z"), (9999, "a")]:
        table.upsert(spark.createDataFrame([row], SCHEMA))
    assert len(list(tmp_path.glob("*/*_snapshot"))) == 1
    assert collect_sorted_rows(table.read().filter("value not like 'm%'")) == [
        (1, "y"),
        (3, "z"),
        (9999, "a"),
    ]


def test_replayed_upsert_does_not_overwrite_newer_data(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    for batch_id, value in (("0", "old"), ("1", "new"), ("0", "old")):
        table.upsert(spark.createDataFrame([(1, value)], SCHEMA), batch_id)
    assert collect_sorted_rows(table.read()) == [(1, "new")]


def test_keyed_table_removes_only_stale_snapshots_from_current_run(spark, tmp_path):
    df = spark.range(1).select(F.col("id").alias("key"), F.lit("v").alias("value"))
    KeyedTable(spark, str(tmp_path), SCHEMA, ["key"]).upsert(df, "earlier")
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    for batch_id in "abcd":
        table.upsert(df, batch_id)
    remaining_batches = [
        path.name.split("-")[-1] for path in sorted(tmp_path.iterdir())
    ]
    assert remaining_batches == ["earlier", "c", "d"]


def test_counters_ignore_replayed_batch(spark, tmp_path):
    for step, batch_id in (("one", "0"), ("one", "0"), ("one", "1"), ("other", "0")):
        Counters(spark, str(tmp_path)).add(step, batch_id, {"rows": 5})
    assert Counters(spark, str(tmp_path)).totals() == {"rows": 15}


def test_temporary_tables_use_checkpoint_dir_and_are_deleted_on_exit(spark):
    def get_first_input_file(df):
        return Path(urlparse(df.inputFiles()[0]).path)

    unscoped_file = get_first_input_file(materialize(spark.range(3)))
    with temporary_tables():
        scoped_file = get_first_input_file(materialize(spark.range(3)))
        assert scoped_file.is_relative_to(urlparse(get_checkpoint_dir(spark)).path)
        assert scoped_file.exists()
    assert unscoped_file.exists() and not scoped_file.exists()
