"""Group near-duplicate documents using an exact Jaccard similarity join on word shingles.

1. Deduplicate identical shingle sets, keeping the lowest document id as the representative.
2. Count shingle frequencies to order shingles by rarity, and prune documents whose prefix would
   contain only shingles unique to that document.
3. Index the remaining documents by single rare shingles and by combinations of frequent ones.
4. Verify each bucket's members against its most central member. This connects a cluster of
   near-duplicates with one comparison per member.
5. Verify pairs of bucket members that are still in different groups, so no edge between groups
   is missed.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repotide.llm.batches import Columns, to_list_array, map_texts, hash_ngrams
from repotide.llm.combination_prefixes import signatures
from repotide.llm.corpus import select_text_columns
from repotide.llm.shingle_census import (
    BUCKET_SHINGLES,
    shingle_code,
    shingle_sets,
    count_shingle_frequencies,
)
from repotide.llm.scratch import write_scratch_table
from repotide.operators.forests import connected_components
from repotide.operators.grouping import first_per_key
from repotide.operators.lookup import lookup_join
from repotide.plans.shipping import ships_with_tasks

_POSTINGS_PER_BATCH = 100_000


def find_near_duplicate_groups(
    documents: DataFrame, percent: int = 80, shingle_words: int = 5
) -> DataFrame:
    """Return each document's `n_shingles` and `component_id`, the lowest id in its component.

    Text is tokenized on ASCII whitespace, with A-Z lowercased. Each document is represented by its
    set of `shingle_words`-word shingles, compared by 64-bit hash; shorter texts form one shingle.
    Two documents of any length are connected if their Jaccard similarity is at least `percent`.

    Null or blank texts have no shingles and never match. The result has one row per `doc_id`: if
    an id has several texts, the one with the lowest hash is used, and rows with a null id are
    dropped. Other columns are ignored, and empty input returns an empty result.
    """
    if not 50 <= percent <= 100:
        raise ValueError("percent must be between 50 and 100")
    texts = (
        select_text_columns(documents)
        .dropna(subset="doc_id")
        .withColumn("version", F.xxhash64("text"))
    )
    profiles = _profile_shingle_sets(texts, shingle_words)
    buckets = (profiles.agg(F.sum("n_shingles")).first()[0] or 0) // BUCKET_SHINGLES + 1
    unique_counts, frequencies = count_shingle_frequencies(
        texts.drop("version"), shingle_words, buckets
    )
    sets = _build_candidate_sets(texts, profiles, unique_counts, percent, shingle_words)

    postings = _build_shared_postings(sets, frequencies, buckets, percent)
    centre_candidates = postings.filter(
        (F.col("one") != F.col("other")) & _passes_positional_filter(percent)
    )
    centre_pairs = write_scratch_table(_deduplicate_pairs(centre_candidates))
    groups = connected_components(_verified(centre_pairs, sets, percent))
    cross_group_pairs = _find_cross_group_pairs(postings, groups, percent).join(
        centre_pairs, centre_pairs.columns, "anti"
    )
    edges = _verified(write_scratch_table(cross_group_pairs), sets, percent)
    merged_groups = connected_components(
        _relabel_by_component(
            _relabel_by_component(edges, "one", groups), "other", groups
        )
    )

    result = profiles.select(
        "doc_id", "n_shingles", F.col("original").alias("component_id")
    )
    return _relabel_by_component(
        _relabel_by_component(result, "component_id", groups),
        "component_id",
        merged_groups,
    )


def _profile_shingle_sets(texts: DataFrame, width: int) -> DataFrame:
    """Return each id's shingle count, row count (`rows`) and the lowest id with the same set."""
    schema = "doc_id long, version long, n_shingles long, digest binary"
    rows = map_texts(texts, partial(_profile_batch, width=width), schema)
    profiles = write_scratch_table(
        first_per_key(rows, ["doc_id"], ["version"], F.count("*").alias("rows"))
    )
    by_digest = profiles.filter("n_shingles > 0").groupBy("digest")
    joined = lookup_join(
        profiles, by_digest.agg(F.min("doc_id").alias("original")), ["digest"]
    )
    return write_scratch_table(
        joined.withColumn("original", F.coalesce("original", "doc_id")).drop("digest")
    )


def _build_candidate_sets(
    texts: DataFrame,
    profiles: DataFrame,
    unique_counts: DataFrame,
    percent: int,
    width: int,
) -> DataFrame:
    """Build `shingles` for representative documents with enough shared shingles to match."""
    size = F.col("n_shingles")
    meets_min_overlap = (
        size - F.coalesce("n_unique", F.lit(0))
    ) * 100 >= size * percent
    candidates = (
        profiles.filter((F.col("doc_id") == F.col("original")) & (size > 0)).join(
            unique_counts, "doc_id", "left"
        )
        # Unique shingle counts are summed over all rows of an id, so only prune single-row ids.
        .filter(meets_min_overlap | (F.col("rows") > 1))
    )
    candidate_texts = texts.join(candidates, ["doc_id", "version"], "semi")
    sets = map_texts(
        candidate_texts,
        partial(_shingle_batch, width=width),
        "doc_id long, shingles array<long>",
    )
    return write_scratch_table(sets.dropDuplicates(["doc_id"]))


def _build_shared_postings(
    sets: DataFrame, frequencies: DataFrame, buckets: int, percent: int
) -> DataFrame:
    """Pair each member (`one`) of a shared `signature` with its bucket's centre (`other`).

    The centre has the smallest fraction of shingles before the signature, which makes it the
    least modified variant.
    """
    shingles = sets.select(
        "doc_id",
        F.size("shingles").alias("size"),
        F.explode("shingles").alias("shingle"),
    )
    shared_shingles = (
        shingles.select(
            "doc_id", "size", shingle_code("shingle", buckets).alias("code")
        )
        .join(frequencies, "code")
        .repartition("doc_id")
        .groupBy("doc_id", "size")
        .agg(F.collect_list(F.struct("frequency", "code")).alias("shared"))
        .select("doc_id", "size", "shared.frequency", "shared.code")
    )
    schema = "signature long, doc_id long, size long, reach long"
    postings = write_scratch_table(
        shared_shingles.mapInArrow(
            partial(_generate_signatures, percent=percent), schema
        )
    )
    members = postings.select(
        "signature", F.struct("doc_id", "size", "reach").alias("one")
    )
    sort_key = F.struct(-F.col("one.reach") / F.col("one.size"), "one.doc_id")
    centres = members.groupBy("signature").agg(
        F.min_by("one", sort_key).alias("other"), F.count("*").alias("count")
    )
    return write_scratch_table(
        lookup_join(
            members, centres.filter("count > 1").drop("count"), ["signature"], "inner"
        )
    )


def _passes_positional_filter(percent: int) -> Column:
    """Build the positional filter predicate, which subsumes the length filter."""
    max_overlap = F.least("one.reach", "other.reach")
    return (
        max_overlap * (100 + percent)
        >= (F.col("one.size") + F.col("other.size")) * percent
    )


def _deduplicate_pairs(pairs: DataFrame) -> DataFrame:
    id_cols = "one.doc_id", "other.doc_id"
    return pairs.select(
        F.least(*id_cols).alias("one"), F.greatest(*id_cols).alias("other")
    ).distinct()


def _find_cross_group_pairs(
    postings: DataFrame, groups: DataFrame, percent: int
) -> DataFrame:
    """Find candidate pairs across `groups`, keeping each bucket's largest off the probe side."""
    members = postings.select("signature", "one", F.col("one.doc_id").alias("group"))
    members = write_scratch_table(_relabel_by_component(members, "group", groups))
    multi_group_buckets = (
        members.groupBy("signature", "group")
        .count()
        .groupBy("signature")
        .agg(
            F.max(F.struct("count", "group")).alias("largest"),
            F.count("*").alias("groups"),
        )
        .filter("groups > 1")
        .select("signature", F.col("largest.group").alias("largest"))
    )
    members = write_scratch_table(
        lookup_join(members, multi_group_buckets, ["signature"], "inner")
    )
    index = members.select("signature", "one", "group").toDF(
        "signature", "other", "other_group"
    )
    candidates = members.filter(F.col("group") != F.col("largest")).join(
        index, "signature"
    )
    is_canonical_order = (F.col("other_group") == F.col("largest")) | (
        F.col("other_group") < F.col("group")
    )
    return _deduplicate_pairs(
        candidates.filter(is_canonical_order & _passes_positional_filter(percent))
    )


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    for side in ("one", "other"):
        pairs = pairs.join(sets.toDF(side, f"{side}_set"), side)
    intersection_size = F.size(F.array_intersect("one_set", "other_set")).cast("long")
    total_size = F.size("one_set").cast("long") + F.size("other_set")
    return write_scratch_table(
        pairs.filter(
            intersection_size * (100 + percent) >= total_size * percent
        ).select("one", "other")
    )


def _relabel_by_component(
    rows: DataFrame, column: str, components: DataFrame
) -> DataFrame:
    """Replace each id in `column` with the lowest id in its connected component."""
    joined = lookup_join(rows, components.toDF(column, "lowest"), [column])
    return joined.withColumn(column, F.coalesce("lowest", column)).drop("lowest")


@ships_with_tasks
def _profile_batch(batch: pa.RecordBatch, width: int) -> Columns:
    sets = shingle_sets(batch["text"], width)
    return {
        "doc_id": batch["doc_id"],
        "version": batch["version"],
        "n_shingles": [len(shingles) for shingles in sets],
        "digest": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
    }


def _shingle_batch(batch: pa.RecordBatch, width: int) -> Columns:
    return {
        "doc_id": batch["doc_id"],
        "shingles": to_list_array(shingle_sets(batch["text"], width)),
    }


def _generate_signatures(
    batches: Iterable[pa.RecordBatch], percent: int
) -> Iterator[pa.RecordBatch]:
    postings: dict[str, list[int]] = defaultdict(list)
    for batch in batches:
        for doc_id, size, frequencies, codes in zip(*batch.columns):
            frequencies = frequencies.values.to_numpy()
            codes = codes.values.to_numpy()
            order = np.lexsort((codes, frequencies))
            # Rehash the codes to 64 bits so that their sums rarely collide.
            tokens = hash_ngrams(codes[order].view(np.uint64), 1)
            shared_tokens = list(zip(frequencies[order].tolist(), tokens.tolist()))
            doc_signatures = signatures(shared_tokens, size.as_py(), percent)
            postings["signature"] += doc_signatures
            postings["doc_id"] += [doc_id.as_py()] * len(doc_signatures)
            postings["size"] += [size.as_py()] * len(doc_signatures)
            postings["reach"] += doc_signatures.values()
            if len(postings["signature"]) >= _POSTINGS_PER_BATCH:
                yield pa.record_batch(postings)
                postings.clear()
    if postings["signature"]:
        yield pa.record_batch(postings)
