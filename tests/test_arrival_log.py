"""Tests for arrival log reads and partition pruning."""

from __future__ import annotations

from pyspark.sql import functions as F

from repotide.streaming.arrival_log import ArrivalLog, ArrivalPeriods
from tests.support.compare import collect_sorted_rows

PERIODS_OF_TEN = ArrivalPeriods(origin=40, length=10)


def deliveries(spark, arrival_times):
    df = spark.createDataFrame(
        [(time,) for time in arrival_times], "id bigint"
    ).coalesce(1)
    return df.withColumn("arrived_at", F.timestamp_micros("id"))


def test_range_read_prunes_other_periods(spark, tmp_path):
    df = deliveries(spark, [25, -1, 10, None, 9, 19, 10, 20, -10])
    log = ArrivalLog(df, str(tmp_path), PERIODS_OF_TEN)
    log.append(df, "0")
    log.append(df.filter("id > 99"), "1")

    assert log.read(log.parts()).count() == 8
    assert collect_sorted_rows(log.read(log.parts(), -10, 10), "id") == [
        (-1,),
        (9,),
        (10,),
        (10,),
    ]
    input_files = log.read(log.parts(), 9, 19).inputFiles()
    assert collect_sorted_rows(spark.read.parquet(*input_files), "id") == [
        (10,),
        (10,),
        (19,),
    ]


def test_reads_partitioned_and_unpartitioned_parts(spark, tmp_path):
    df = deliveries(spark, [15, 5, 25])
    unpartitioned = ArrivalLog(df, str(tmp_path))
    partitioned = ArrivalLog(df, str(tmp_path), PERIODS_OF_TEN)
    unpartitioned.append(df, "0")
    partitioned.append(df, "1")
    for log in (unpartitioned, partitioned):
        assert collect_sorted_rows(log.read(log.parts(), 9, 19), "id") == [(15,), (15,)]


def test_skips_common_rows_only_when_partitioned_separately(spark, tmp_path):
    df = deliveries(spark, [1, 2, 3, 11])
    ArrivalLog(df, str(tmp_path)).append(df.filter("id < 3"), "0")
    log = ArrivalLog(
        df,
        str(tmp_path),
        PERIODS_OF_TEN,
        rare=F.when(F.col("id") < 3, F.col("id") == 2),
    )
    log.append(df, "1")
    assert log.read(log.parts()).count() == 6
    assert collect_sorted_rows(log.read(log.parts(), skip_common=True), "id") == [
        (1,),
        (2,),
        (2,),
    ]


def test_file_count_per_task_is_bounded_for_large_backlog(spark, tmp_path):
    df = deliveries(spark, range(-500, 500, 5))
    log = ArrivalLog(df, str(tmp_path), PERIODS_OF_TEN)
    log.append(df, "0")
    log.append(df.filter("id in (-5, 20, 145)"), "1")
    large_part, small_part = log.parts()

    assert len(log.read([large_part]).inputFiles()) == 16
    assert len(log.read([large_part], 9, 19).inputFiles()) == 1
    for after, until in [(9, 19), (-20, 45), (-171, 0), (-999, 999)]:
        expected = [(time,) for time in range(-500, 500, 5) if after < time <= until]
        assert (
            collect_sorted_rows(log.read([large_part], after, until), "id") == expected
        )
    assert log.period_ends(large_part) is None
    assert log.period_ends(small_part) == [-1, 29, 149]
