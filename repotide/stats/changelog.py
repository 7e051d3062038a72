"""Changelogs of the hourly statistics, replayed from recorded arrival times."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repotide.functions.events import ARRIVAL_ORDER
from repotide.functions.times import (
    HOUR,
    hour_bucket,
    period_start,
    seconds_between,
    shift_timestamp,
    utc_day,
)
from repotide.operators.lookup import lookup_join
from repotide.operators.ordered import with_running_aggregates, total
from repotide.operators.percentiles import exact_percentiles
from repotide.stats.totals import (
    TOTAL_COLUMNS,
    select_commit_hours,
    aggregate_long_totals,
    nest_totals,
)

SNAPSHOT_INTERVAL = timedelta(minutes=5)

_METRIC_COLUMNS = ("total_commits", *TOTAL_COLUMNS)


def compute_running_totals(commits: DataFrame) -> DataFrame:
    """Compute running hourly totals as of each commit, for each extension it touches.

    A commit without files yields one row with a null extension and zero file totals.
    """
    commit_totals = aggregate_long_totals(
        select_commit_hours(commits, *ARRIVAL_ORDER), ["hour_start", *ARRIVAL_ORDER]
    )
    running_totals = with_running_aggregates(
        commit_totals,
        ["hour_start", "extension"],
        ARRIVAL_ORDER,
        {c: total(c) for c in _METRIC_COLUMNS},
    )
    commit_window = Window.partitionBy("record_id")
    return (
        running_totals.withColumn(
            "total_commits", F.max("total_commits").over(commit_window)
        )
        .withColumn("extensions", F.count("extension").over(commit_window))
        .filter(F.col("extension").isNotNull() | (F.col("extensions") == 0))
        .select(
            "record_id",
            "extension",
            hour_bucket("hour_start").alias("hour_key"),
            *_METRIC_COLUMNS,
        )
    )


def snapshots(commits: DataFrame, interval: timedelta = SNAPSHOT_INTERVAL) -> DataFrame:
    """Build each hour's cumulative document after every arrival window in which it changed.

    Only the numbering of an hour's arrival windows runs in a single task, and their count is
    bounded by elapsed time. Running totals are partitioned by hour and extension, and documents
    are grouped by hour and snapshot.
    """
    arrivals = select_commit_hours(
        commits, period_start("arrived_at", interval).alias("window_start")
    )
    keys = ["hour_start", "window_start"]
    hour_window = Window.partitionBy("hour_start")
    arrival_windows = (
        arrivals.select(keys)
        .distinct()
        .withColumn(
            "snapshot", F.row_number().over(hour_window.orderBy("window_start"))
        )
        .withColumn("final", F.max("snapshot").over(hour_window))
    )
    window_totals = lookup_join(
        aggregate_long_totals(arrivals, keys), arrival_windows, keys, "inner"
    )

    # Forward-fill each extension's totals across snapshots until its next change.
    extension_window = Window.partitionBy("hour_start", "extension").orderBy("snapshot")
    running_totals = window_totals.withColumns(
        {
            "until": F.coalesce(F.lead("snapshot").over(extension_window) - 1, "final"),
            **{name: F.sum(name).over(extension_window) for name in _METRIC_COLUMNS},
        }
    )
    filled_totals = running_totals.withColumn(
        "snapshot", F.explode(F.sequence("snapshot", "until"))
    )
    window_start = F.max("window_start").alias("window_start")
    return nest_totals(filled_totals, ["hour_start", "snapshot"], window_start).drop(
        "snapshot"
    )


def compute_arrival_delay_percentiles(commits: DataFrame) -> DataFrame:
    """Compute daily percentiles of the delay from the end of a commit's hour to its arrival.

    These show how long hourly windows must stay open, and when their statistics are reliable.
    """
    delay = F.greatest(
        seconds_between(shift_timestamp("hour_start", HOUR), "arrived_at"), F.lit(0)
    )
    delays = select_commit_hours(commits, "arrived_at").select(
        utc_day("hour_start").alias("commit_day"), delay.alias("delay")
    )
    percentiles = {
        "p50_seconds": 50,
        "p90_seconds": 90,
        "p99_seconds": 99,
        "max_seconds": 100,
    }
    return exact_percentiles(
        delays, ["commit_day"], "delay", percentiles, commits=F.count("*")
    )
