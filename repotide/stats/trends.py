"""Daily and weekly commit statistics.

Commits are pre-aggregated by day or hour. All later steps run on those aggregates, whose row
count depends on the date range and the number of extensions, not on commit volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repotide.functions.commits import COMMITTER_DATE, file_extension
from repotide.functions.counts import churn, coalesce_zero, sums
from repotide.functions.times import (
    HOUR,
    calendar_periods,
    to_micros,
    period_number,
    utc_day,
)
from repotide.operators.grouping import top_per_key, union_all
from repotide.stats.totals import (
    TOTAL_COLUMNS,
    explode_by_extension,
    has_committer_date,
)

ALL_EXTENSIONS = "*"

_DAYS_PER_WEEK = 7
_HOURS_PER_DAY = 24


def compute_calendar_rollup(commits: DataFrame) -> DataFrame:
    """Roll up commits and totals by day, week, month and all time, per extension and for `*`."""
    entries = explode_by_extension(_select_commit_days(commits))
    daily = entries.groupBy("day", "extension").agg(
        F.count("*").alias("commits"),
        # For `*`, count each commit once: on its first extension, or on its null-extension row.
        F.count_if("is_first").alias("first_commits"),
        *[coalesce_zero(F.sum(name)).alias(name) for name in TOTAL_COLUMNS],
    )
    rollup_levels = F.array(
        F.struct("extension", "commits"),
        F.struct(
            F.lit(ALL_EXTENSIONS).alias("extension"),
            F.col("first_commits").alias("commits"),
        ),
    )
    return (
        daily.select("day", F.inline(rollup_levels), *TOTAL_COLUMNS)
        .filter(F.col("extension").isNotNull())
        .select("*", calendar_periods("day", "day", "week", "month", "all"))
        .groupBy("grain", "period_start", "extension")
        .agg(*sums("commits", *TOTAL_COLUMNS))
    )


def get_top_extensions(commits: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each day's `top_n` extensions by churn, with their share of the daily total."""
    daily = (
        _explode_files_by_day(commits)
        .groupBy("day", "extension")
        .agg(F.sum(churn(F.col("file"))).alias("churn"))
        .withColumn(
            "share",
            F.try_divide("churn", F.sum("churn").over(Window.partitionBy("day"))),
        )
    )
    return top_per_key(daily, ["day"], [F.desc("churn"), "extension"], top_n).select(
        F.col("day").alias("commit_day"), "position", "extension", "churn", "share"
    )


def compute_share_trend(commits: DataFrame) -> DataFrame:
    """Compute each extension's rolling 7-day share of file entries and its prior-week share."""
    daily = _explode_files_by_day(commits).groupBy("day", "extension").count()
    # Each day is in the current week of seven windows and the previous week of the next seven.
    exploded = daily.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(2 * _DAYS_PER_WEEK - 1)))
    )
    is_current = F.col("age") < _DAYS_PER_WEEK
    windows = exploded.groupBy(
        F.date_add("day", "age").alias("window_end"), "extension"
    ).agg(
        coalesce_zero(F.sum(F.when(is_current, F.col("count")))).alias("files_7d"),
        coalesce_zero(F.sum(F.when(~is_current, F.col("count")))).alias("files_before"),
    )

    def compute_share(count_col: str) -> Column:
        return F.try_divide(
            count_col, F.sum(count_col).over(Window.partitionBy("window_end"))
        )

    return windows.select(
        "window_end",
        "extension",
        "files_7d",
        compute_share("files_7d").alias("share"),
        compute_share("files_before").alias("previous_share"),
    ).filter(F.col("files_7d") > 0)


def detect_volume_anomalies(
    commits: DataFrame, mad_multiplier: int = 5, min_margin: int = 5
) -> DataFrame:
    """Compare each hour's arrival count with the same hour on the previous seven days.

    The baseline is their median and the margin is a multiple of their median absolute deviation
    (MAD), so both are robust to a single outlier day.
    """
    hourly = commits.groupBy(period_number("arrived_at", HOUR).alias("hour")).count()
    hour_spine = hourly.agg(
        F.min("hour").alias("first"), F.max("hour").alias("last")
    ).select(F.explode(F.sequence("first", "last")).alias("hour"))
    counts = union_all([hourly, hour_spine]).groupBy("hour")
    counts = counts.agg(coalesce_zero(F.sum("count")).alias("commits"))

    same_hour = Window.partitionBy(F.pmod("hour", F.lit(_HOURS_PER_DAY))).orderBy(
        "hour"
    )
    past_week = F.collect_list("commits").over(
        same_hour.rowsBetween(-_DAYS_PER_WEEK, -1)
    )
    baseline = F.col("baseline")
    with_baseline = (
        counts.withColumn("past", past_week)
        .filter(F.size("past") == _DAYS_PER_WEEK)
        .withColumn("baseline", _weekly_median("past"))
        .withColumn(
            "deviation",
            _weekly_median(F.transform("past", lambda n: F.abs(n - baseline))),
        )
    )
    delta = F.col("commits") - baseline
    margin = F.greatest(F.col("deviation") * mad_multiplier, F.lit(min_margin))
    verdict = (
        F.when(delta > margin, "spike")
        .when(-delta > margin, "drop")
        .otherwise("normal")
    )
    return with_baseline.select(
        F.timestamp_micros(F.col("hour") * to_micros(HOUR)).alias("arrival_hour"),
        "commits",
        "baseline",
        "deviation",
        verdict.alias("verdict"),
    )


def _weekly_median(daily_values: Column | str) -> Column:
    return F.get(F.sort_array(daily_values), _DAYS_PER_WEEK // 2)


def _select_commit_days(commits: DataFrame) -> DataFrame:
    return commits.filter(has_committer_date()).select(
        utc_day(COMMITTER_DATE).alias("day"), "files"
    )


def _explode_files_by_day(commits: DataFrame) -> DataFrame:
    files = _select_commit_days(commits).select("day", F.explode("files").alias("file"))
    return files.withColumn("extension", file_extension("file.filename"))
