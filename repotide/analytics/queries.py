"""Named query for the analytics pipeline. Takes a session and the input table directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from repotide.analytics.job import build_hourly_summary, run_analytics
from repotide.sources.tables import get_table_path
from repotide.streaming.runner import RUN_TO_COMPLETION, create_scratch_locations


def job_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run enrichment and hourly statistics from the raw feed, and summarise both per hour.

    Returns one row per commit hour, built from the job's two outputs: commit and changed line
    counts from the index, and the number of commits matched to a push from the enriched dataset.
    """
    output, checkpoint = create_scratch_locations(spark, "analytics")
    run_analytics(
        spark,
        get_table_path(data_dir, "feed_records"),
        output,
        checkpoint,
        RUN_TO_COMPLETION,
    )
    return build_hourly_summary(spark, output)
