"""Find the best candidate given a range on one column and a lower bound on another.

An as-of join cannot express conditions on two different columns, and a range join pairs every
probe of a hot key with every candidate. Keys with few candidates are resolved by filtering a small
array. Hot keys use an exact block search that produces a logarithmic number of rows per probe.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repotide.operators.grouping import union_all
from repotide.operators.lookup import lookup_join
from repotide.operators.ordered import (
    as_of_join,
    highest,
    lowest,
    with_running_aggregates,
    total,
)
from repotide.operators.small_groups import find_hot_keys
from repotide.plans.lineage import materialize

SHORT_LIST = 64


def find_best_in_range(
    probes: DataFrame,
    candidates: DataFrame,
    keys: Sequence[str],
    probe_id: str,
    *,
    prefer_highest: bool = False,
) -> DataFrame:
    """Add to each probe the lowest (or highest) `match` among its eligible candidates.

    Probes have the columns `after`, `until` and `above`; candidates have `position`, `height`
    and `match`. A candidate is eligible for a probe with the same key if
    `after < position <= until` and `height > above`. Nulls never satisfy these conditions.
    """
    candidates = candidates.dropna(subset=[*keys, "position", "height"])
    hot_keys = find_hot_keys(candidates, keys, SHORT_LIST)
    if hot_keys is None:
        return _search_lists(probes, candidates, keys, prefer_highest)

    probes = materialize(probes)
    regular_inputs, skewed_inputs = (
        [lookup_join(df, hot_keys, keys, how) for df in (probes, candidates)]
        for how in ("anti", "semi")
    )
    return _search_lists(*regular_inputs, keys, prefer_highest).unionByName(
        _search_blocks(*skewed_inputs, keys, probe_id, prefer_highest)
    )


def _search_lists(
    probes: DataFrame, candidates: DataFrame, keys: Sequence[str], prefer_highest: bool
) -> DataFrame:
    """Search an array of each key's candidates. The caller must ensure the arrays are small."""

    def is_eligible(candidate: Column) -> Column:
        position = candidate["position"]
        in_range = (position > F.col("after")) & (position <= F.col("until"))
        return in_range & (candidate["height"] > F.col("above"))

    candidate_lists = candidates.groupBy(*keys).agg(
        F.collect_list(F.struct("position", "height", "match")).alias("match")
    )
    select_best = F.array_max if prefer_highest else F.array_min
    return lookup_join(probes, candidate_lists, keys).withColumn(
        "match", select_best(F.filter("match", is_eligible)["match"])
    )


def _search_blocks(
    probes: DataFrame,
    candidates: DataFrame,
    keys: Sequence[str],
    probe_id: str,
    prefer_highest: bool,
) -> DataFrame:
    """Search each probe's range as aligned blocks of 1, 2, 4, ... consecutive candidates.

    Each block is fully inside the range, so an as-of join can apply the remaining height bound.
    """
    bounds = probes.select(
        *keys, probe_id, "above", F.explode(F.array("after", "until")).alias("position")
    ).filter((F.col("after") < F.col("until")) & F.col("above").isNotNull())
    is_candidate = F.col(probe_id).isNull()
    numbered = with_running_aggregates(
        union_all([candidates, bounds]),
        keys,
        ["position", probe_id],
        {"number": total(is_candidate.cast("long"))},
    ).transform(materialize)

    block_members = (
        numbered.filter(is_candidate)
        .withColumn("level", _explode_levels(F.col("number")))
        .withColumn("block", _block_index(F.col("number")))
    )
    ranges = (
        numbered.filter(~is_candidate)
        .groupBy(*keys, probe_id, "above")
        .agg(F.min("number").alias("skipped"), F.max("number").alias("last"))
        .filter(F.col("skipped") < F.col("last"))
    )
    best_agg = (highest if prefer_highest else lowest)("match")
    block_matches = as_of_join(
        _covering_blocks(ranges),
        block_members,
        [*keys, "level", "block"],
        "height",
        ">",
        "above",
        {"match": best_agg},
    )
    best_matches = block_matches.groupBy(probe_id).agg(
        best_agg.aggregate("match").alias("match")
    )
    return probes.join(best_matches, probe_id, "left")


def _covering_blocks(ranges: DataFrame) -> DataFrame:
    """Return the fewest aligned blocks that exactly cover each range (`skipped`, `last`]."""
    first = _block_index(F.col("skipped")) + 1
    end = _block_index(F.col("last") + 1)
    # As in a segment tree, sibling blocks merge into the next level; emit only the unpaired ends.
    unpaired = F.array(F.when(first % 2 == 1, first), F.when(end % 2 == 1, end - 1))
    return (
        ranges.withColumn("level", _explode_levels(F.col("last") - F.col("skipped")))
        .filter(first < end)
        .withColumn("block", F.explode(F.array_compact(unpaired)))
        .drop("skipped", "last")
    )


def _explode_levels(size: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), F.length(F.bin(size)) - 1))


def _block_index(number: Column) -> Column:
    return F.call_function("shiftright", number, F.col("level"))
