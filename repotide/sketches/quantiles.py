"""Single-pass approximate quantiles, computed by merging per-partition sketches."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repotide.functions.commits import file_extension
from repotide.functions.counts import churn
from repotide.functions.json_values import with_json
from repotide.functions.times import utc_day

# The relative rank error of an estimate is at most 1 / ACCURACY.
ACCURACY = 1000

EVENT_KEY_PREFIX = "evt."


def estimate_change_size_quantiles(commits: DataFrame) -> DataFrame:
    """Estimate quantiles of file change size, in lines, for each extension."""
    file = F.col("file")
    sizes = (
        commits.select(F.explode("files").alias("file"))
        .filter(file["additions"].isNotNull() | file["deletions"].isNotNull())
        .select(
            file_extension(file["filename"]).alias("extension"),
            churn(file).alias("size"),
        )
    )
    return sizes.groupBy("extension").agg(
        F.count("*").alias("changes"),
        *_quantile_aggregates("size", {"p50": 0.5, "p90": 0.9, "p99": 0.99}),
        F.max("size").alias("max_size"),
    )


def estimate_feed_lag_quantiles(feed: DataFrame) -> DataFrame:
    """Estimate quantiles of creation-to-arrival lag (ms) per arrival day and event routing key."""
    events = feed.filter(F.col("routing_key").startswith(EVENT_KEY_PREFIX))
    lag_ms = F.unix_millis("arrived_at") - F.unix_millis("json.created_at")
    return (
        with_json(events, "created_at timestamp")
        .withColumn("lag", lag_ms)
        .groupBy(utc_day("arrived_at").alias("arrival_day"), "routing_key")
        .agg(
            F.count("lag").alias("records"),
            *_quantile_aggregates(
                "lag", {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
            ),
            F.max("lag").alias("max_ms"),
        )
        .filter(F.col("records") > 0)
    )


def _quantile_aggregates(column: str, quantiles: Mapping[str, float]) -> list[Column]:
    """Return one aggregate per entry in `quantiles`. Spark computes their shared sketch once."""
    estimates = F.percentile_approx(column, list(quantiles.values()), ACCURACY)
    return [estimates[index].alias(name) for index, name in enumerate(quantiles)]
