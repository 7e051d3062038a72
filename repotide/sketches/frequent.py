"""Find the most frequently changed paths without keeping a count for every path."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def find_frequent_filenames(
    commits: DataFrame, min_support: float = 0.002
) -> DataFrame:
    """Return all filenames in at least `min_support` of file entries, and none below half of that.

    Each task builds a fixed-size frequent-items sketch, and the sketches are merged. Enough items
    are tracked to keep each estimate's error below a quarter of `min_support`, so a threshold at
    three quarters of it meets both guarantees regardless of input order.
    """
    k = math.ceil(2 / min_support)
    max_items_tracked = math.ceil(20 / min_support)
    filenames = commits.select(F.explode("files.filename").alias("filename")).dropna()
    top_k = F.call_function(
        "approx_top_k", F.col("filename"), F.lit(k), F.lit(max_items_tracked)
    )
    return (
        filenames.agg(top_k.alias("top"), F.count("*").alias("total_changes"))
        .select(F.inline("top").alias("filename", "changes"), "total_changes")
        .filter(F.col("changes") >= 0.75 * min_support * F.col("total_changes"))
    )
