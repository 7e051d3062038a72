"""Feed health reports: routing outcomes, rejection reasons and outages."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repotide.feed.routing import OUTCOMES, is_published
from repotide.functions.counts import coalesce_zero
from repotide.functions.times import (
    exact_seconds_between,
    period_number,
    shift_timestamp,
    utc_day,
)
from repotide.operators.ordered import with_previous


def count_route_outcomes(records: DataFrame) -> DataFrame:
    """Count classified records by arrival day and routing key, with one column per outcome."""
    return records.groupBy(
        utc_day("arrived_at").alias("arrival_day"), "routing_key"
    ).agg(
        F.count("*").alias("records"),
        coalesce_zero(F.sum(F.octet_length("body"))).alias("body_bytes"),
        *[
            F.count_if(F.col("outcome") == outcome).alias(outcome)
            for outcome in OUTCOMES
        ],
    )


def summarize_rejections(records: DataFrame) -> DataFrame:
    """Summarize rejections by topic and reason, with an example record id for each.

    Expects classified records from enabled (`wired`) routes.
    """
    outcome = F.col("outcome")
    body = F.ltrim("body", F.lit(" \t\r\n"))
    reason = (
        F.when(outcome == "oversize", "too_large")
        .when((outcome == "invalid") & F.col("entity_id").isNull(), "no_identity")
        .when(outcome == "invalid", "no_usable_time")
        .when(body.startswith("{"), "broken_object")
        .when(body != "", "not_an_object")
        .otherwise("no_body")
    )
    rejected = records.filter(~is_published())
    return rejected.groupBy("topic", "outcome", reason.alias("reason")).agg(
        F.count("*").alias("records"),
        F.min("arrived_at").alias("first_seen"),
        F.max("arrived_at").alias("last_seen"),
        F.min("record_id").alias("example_record_id"),
    )


def find_outage_gaps(
    feed: DataFrame,
    gap_threshold: timedelta = timedelta(minutes=10),
    recovery_window: timedelta = timedelta(minutes=5),
) -> DataFrame:
    """Find arrival gaps over `gap_threshold` and count records in the `recovery_window` after each.

    Arrivals are grouped into time buckets of length `gap_threshold`. A longer gap cannot fit in
    one bucket, so only each bucket's first and last arrival need to be sorted.
    """
    buckets = feed.groupBy(
        period_number("arrived_at", gap_threshold).alias("slot")
    ).agg(F.min("arrived_at").alias("first"), F.max("arrived_at").alias("last"))
    gaps = (
        with_previous(buckets, [], ["slot"], ["last"])
        .select(
            F.col("previous.last").alias("gap_start"), F.col("first").alias("gap_end")
        )
        .filter(F.col("gap_end") > shift_timestamp("gap_start", gap_threshold))
    )

    # A recovery window can span the period containing `gap_end` and the next, so join on both.
    period = period_number("gap_end", recovery_window)
    recovery_periods = gaps.withColumn("period", F.explode(F.array(period, period + 1)))
    arrivals = feed.select(
        "arrived_at", period_number("arrived_at", recovery_window).alias("period")
    )
    arrived_at = F.col("arrived_at")
    gap_seconds = exact_seconds_between("gap_start", "gap_end")
    return (
        arrivals.join(recovery_periods, "period")
        .filter(
            (arrived_at >= F.col("gap_end"))
            & (arrived_at < shift_timestamp("gap_end", recovery_window))
        )
        .groupBy("gap_start", "gap_end", gap_seconds.alias("gap_seconds"))
        .agg(F.count("*").alias("backlog_records"))
    )
