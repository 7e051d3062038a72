"""K-means clustering of repositories by file extension distribution."""

from __future__ import annotations

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from repotide.functions.commits import file_extension
from repotide.functions.counts import sums
from repotide.models.kmeans import assign_clusters
from repotide.operators.deliveries import deduplicate_commits
from repotide.operators.lookup import lookup_join
from repotide.operators.ordered import with_running_aggregates, total
from repotide.plans.lineage import materialize, materialize_with_row_count


def cluster_repos(
    commits: DataFrame, num_clusters: int = 8, seed: int = 1
) -> DataFrame:
    """Return each repository's `cluster` and its exact Euclidean `distance` to the centroid."""
    profiles = materialize(_build_extension_profiles(commits))
    assignments = assign_clusters(
        _vectorize_profiles(profiles), num_clusters, seed, "euclidean"
    )
    clustered_profiles = lookup_join(profiles, assignments, ["repo_name"])

    cluster_sizes = assignments.groupBy("cluster").agg(F.count("*").alias("size"))
    share_totals = clustered_profiles.groupBy("cluster", "extension").agg(
        *sums("share")
    )
    centroids = materialize(
        lookup_join(share_totals, cluster_sizes, ["cluster"]).select(
            "cluster", "extension", (F.col("share") / F.col("size")).alias("mean")
        )
    )
    # The centroid's squared norm accounts for extensions that are missing from a repository.
    share, mean = F.col("share"), F.col("mean")
    squared_norms = centroids.groupBy("cluster").agg(
        F.sum(mean * mean).alias("mean_squared")
    )
    repos = (
        lookup_join(clustered_profiles, centroids, ["cluster", "extension"])
        .groupBy("repo_name", "file_count", "cluster")
        .agg(F.sum(share * (share - 2 * mean)).alias("excess"))
    )
    squared_distance = F.greatest(F.col("mean_squared") + F.col("excess"), F.lit(0.0))
    return lookup_join(repos, squared_norms, ["cluster"]).select(
        "repo_name", "file_count", "cluster", F.sqrt(squared_distance).alias("distance")
    )


def _build_extension_profiles(commits: DataFrame) -> DataFrame:
    """Compute each repository's `file_count` and the `share` of files with each `extension`."""
    extensions = F.transform("files.filename", file_extension).alias("extensions")
    extension_counts = (
        deduplicate_commits(commits, extensions)
        .select("repo_name", F.explode("extensions").alias("extension"))
        .groupBy("repo_name", "extension")
        .count()
    )
    file_counts = extension_counts.groupBy("repo_name").agg(
        F.sum("count").alias("file_count")
    )
    share = F.col("count") / F.col("file_count")
    return (
        lookup_join(extension_counts, file_counts, ["repo_name"])
        .withColumn("share", share)
        .drop("count")
    )


def _vectorize_profiles(profiles: DataFrame) -> DataFrame:
    """Convert each repository's profile to a sparse `features` vector indexed by extension."""
    extensions = profiles.select("extension").distinct()
    vocabulary, num_features = materialize_with_row_count(
        with_running_aggregates(extensions, [], ["extension"], {"n": total(F.lit(1))})
    )
    entry = F.struct((F.col("n") - 1).alias("axis"), "share")
    entries_by_repo = lookup_join(profiles, vocabulary, ["extension"]).groupBy(
        "repo_name"
    )
    # No built-in function creates a sparse vector, so parse one from its serialized form.
    vector_struct = F.expr(
        f"""named_struct('features', named_struct(
        'type', 0, 'size', {num_features}, 'indices', entries.axis, 'values', entries.share))"""
    )
    vector = F.from_json(
        F.to_json(vector_struct), StructType().add("features", VectorUDT())
    )["features"]
    sorted_entries = entries_by_repo.agg(
        F.sort_array(F.collect_list(entry)).alias("entries")
    )
    return sorted_entries.select("repo_name", vector.alias("features"))
