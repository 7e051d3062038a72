"""Repository similarity based on shared pushers."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame

from repotide.functions.events import is_human_actor
from repotide.operators.similarity import find_similar_sets


def find_similar_repos(
    pushes: DataFrame, threshold: Fraction = Fraction(1, 2), min_pushers: int = 2
) -> DataFrame:
    """Find repository pairs whose pusher sets have a Jaccard similarity of at least `threshold`."""
    pushers = (
        pushes.filter(is_human_actor())
        .select("repo_id", "actor_id")
        .toDF("set", "member")
    )
    pairs = find_similar_sets(pushers, threshold, min_pushers)
    return pairs.withColumnsRenamed({"set_a": "repo_a", "set_b": "repo_b"})
