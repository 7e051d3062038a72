"""Forecast next week's commit counts by hour and file extension.

Most extensions have too few commits to estimate their own seasonality. Only weekly volume is
estimated per extension; the day-of-week and hour-of-day profiles are shared by all of them.
"""

from __future__ import annotations

import math
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repotide.functions.commits import COMMITTER_DATE, distinct_extensions
from repotide.functions.counts import coalesce_zero
from repotide.functions.times import HOUR, WEEK, hour_of_day, to_micros, utc_day
from repotide.plans.lineage import materialize
from repotide.stats.totals import select_commit_hours


def forecast_week(
    commits: DataFrame, cutoff: datetime, half_life: timedelta = 4 * WEEK
) -> DataFrame:
    """Return hourly `forecast` and `actual` commits per known extension for the week from `cutoff`.

    `cutoff` must be on an hour boundary. The training set is every commit whose arrival time and
    committer date both precede it. Commit weights decay exponentially with the given `half_life`.
    """
    is_before_cutoff = (F.col("arrived_at") < cutoff) & (F.col(COMMITTER_DATE) < cutoff)
    hourly_counts = materialize(
        select_commit_hours(
            commits,
            F.when(is_before_cutoff, F.unix_seconds("arrived_at")).alias("arrival"),
        )
        .select(
            "hour_start", "arrival", F.explode(distinct_extensions()).alias("extension")
        )
        .groupBy("extension", "hour_start")
        .agg(
            F.count("*").alias("actual"),
            F.count("arrival").alias("known"),
            F.min("arrival").alias("arrival"),
        )
    )
    history = hourly_counts.filter(F.col("known") > 0)
    age_in_half_lives = (
        cutoff.timestamp() - F.unix_seconds("hour_start")
    ) / half_life.total_seconds()
    # Decimal sums are exact, so the result does not depend on row order.
    weighted_count = (F.col("known") * 0.5**age_in_half_lives).cast("decimal(28,15)")
    volumes = history.groupBy("extension").agg(
        F.sum(weighted_count).cast("double").alias("volume")
    )

    start = F.unix_micros(F.lit(cutoff))
    hours = F.sequence(start, start + to_micros(WEEK - HOUR), F.lit(to_micros(HOUR)))
    return (
        volumes.withColumn(
            "hour_start", F.explode(F.transform(hours, F.timestamp_micros))
        )
        .join(hourly_counts, ["extension", "hour_start"], "left")
        .select(
            "extension",
            "hour_start",
            coalesce_zero("actual").alias("actual"),
            (
                F.col("volume") * _expected_hourly_share(history, cutoff, half_life)
            ).alias("forecast"),
        )
    )


def _expected_hourly_share(
    history: DataFrame, cutoff: datetime, half_life: timedelta
) -> Column:
    """Estimate the volume at `hour_start` as a fraction of the decay-weighted `history` total."""
    seasons = [(F.weekday(utc_day("hour_start")), 7), (hour_of_day("hour_start"), 24)]
    # Add-one smoothing prevents a zero forecast for hours missing from a sparse history.
    profile_exprs = [
        F.array(
            *[
                coalesce_zero(F.sum(F.when(season == n, F.col("known")))) + 1
                for n in range(period)
            ]
        )
        for season, period in seasons
    ]
    # The observation window starts at the first arrival. Commit dates are unreliable: some are 1970.
    first_arrival, *profiles = history.agg(F.min("arrival"), *profile_exprs).first()
    observed_duration = (
        WEEK
        if first_arrival is None
        else max(WEEK, timedelta(seconds=cutoff.timestamp() - first_arrival))
    )
    weighted_weeks = (
        half_life / WEEK * (1 - 0.5 ** (observed_duration / half_life)) / math.log(2)
    )
    share = F.lit(1 / weighted_weeks)
    for (season, _), profile in zip(seasons, profiles):
        share *= F.get(F.lit([count / sum(profile) for count in profile]), season)
    return share
