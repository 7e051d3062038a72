"""A set similarity join that avoids comparing all pairs.

Members are ordered by ascending frequency. Two sets can be similar only if their prefixes overlap,
so only prefixes are joined, and even a member found in a third of all sets adds no candidate pairs.
This is the prefix and positional filtering of Xiao et al. (2008); it has no false negatives.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repotide.operators.lookup import lookup_join
from repotide.operators.ordered import with_running_aggregates, total
from repotide.plans.lineage import materialize


def find_similar_sets(
    memberships: DataFrame, threshold: Fraction, min_size: int = 1
) -> DataFrame:
    """Return pairs `set_a` < `set_b` with `jaccard` >= `threshold` and their `shared` member count.

    `memberships` has the non-null columns `set` and `member`, and may contain duplicate rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    ranked = materialize(_rank_members(materialize(memberships.distinct()), min_size))
    members_a, members_b = (
        ranked.select(F.col("set").alias(side), "member") for side in ("a", "b")
    )
    intersection_size = F.col("shared")
    union_size = F.col("sizes") - F.col("shared")
    return (
        _find_candidate_pairs(ranked, threshold)
        .join(members_a, "a")
        .join(members_b, ["b", "member"], "semi")
        .groupBy("a", "b", "sizes")
        .agg(F.count("*").alias("shared"))
        .filter(_meets_threshold(intersection_size, threshold, union_size))
        .select(
            F.least("a", "b").alias("set_a"),
            F.greatest("a", "b").alias("set_b"),
            "shared",
            (intersection_size / union_size).alias("jaccard"),
        )
    )


def _rank_members(members: DataFrame, min_size: int) -> DataFrame:
    """Return each set's shared members with its `size` and the inclusive suffix length `left`."""
    sizes = (
        members.groupBy("set")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") >= min_size)
    )
    frequencies = (
        members.groupBy("member")
        .agg(F.count("*").alias("sets"))
        .filter(F.col("sets") > 1)
    )
    enriched = lookup_join(
        lookup_join(members, sizes, ["set"], "inner"), frequencies, ["member"], "inner"
    )
    frequency_desc = [-F.col("sets"), "member"]
    return with_running_aggregates(
        enriched, ["set"], frequency_desc, {"left": total(F.lit(1))}
    ).drop("sets")


def _find_candidate_pairs(ranked: DataFrame, threshold: Fraction) -> DataFrame:
    """Return pairs of a smaller set `a` and a larger `b` that pass prefix and positional filters."""
    overlap_ratio = threshold / (1 + threshold)

    def select_prefixes(side: str, min_ratio: Fraction) -> DataFrame:
        prefix_members = ranked.filter(
            _meets_threshold(F.col("left"), min_ratio, F.col("size"))
        )
        return prefix_members.select(
            "member", F.struct("size", "set", "left").alias(side)
        )

    combined_size = F.col("a.size") + F.col("b.size")
    return (
        select_prefixes("a", 2 * overlap_ratio)
        .join(select_prefixes("b", threshold), "member")
        .filter(F.col("a") < F.col("b"))
        .filter(
            _meets_threshold(F.least("a.left", "b.left"), overlap_ratio, combined_size)
        )
        .select(
            F.col("a.set").alias("a"),
            F.col("b.set").alias("b"),
            combined_size.alias("sizes"),
        )
        .distinct()
    )


def _meets_threshold(count: Column, min_ratio: Fraction, total_count: Column) -> Column:
    return count * min_ratio.denominator >= total_count * min_ratio.numerator
