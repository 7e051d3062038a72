from __future__ import annotations

import random
import tracemalloc
from collections import Counter
from collections.abc import Callable
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from repotide.llm import jaccard_join, queries, shingle_census
from repotide.llm.batches import SLICE_BYTES
from repotide.llm.combination_prefixes import signatures
from repotide.llm.corpus import select_text_columns
from repotide.llm.jaccard_join import find_near_duplicate_groups
from repotide.llm.scratch import write_scratch_table
from repotide.llm.shingle_census import BUCKET_SHINGLES, count_shingle_frequencies
from tests.llm.support import (
    run_corpus_sql,
    apply_random_edits,
    make_df,
    generate_text,
    words_of,
)
from tests.support.compare import collect_sorted_rows


def brute_force_clusters(texts: list[str], percent: int, width: int) -> list[tuple]:
    shingle_sets = []
    for text in texts:
        words = words_of(text.encode().lower().decode())
        starts = range(max(len(words) - width + 1, 1)) if words else []
        shingle_sets.append({tuple(words[start : start + width]) for start in starts})
    labels = list(range(len(texts)))
    for (left_id, left), (right_id, right) in combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= percent * (len(left) + len(right) - overlap):
            low, high = sorted([labels[left_id], labels[right_id]])
            labels = [low if label == high else label for label in labels]
    return [
        (doc_id, len(shingle_sets[doc_id]), label)
        for doc_id, label in enumerate(labels)
    ]


def measure_peak_bytes(func: Callable[[], object]) -> int:
    """Run `func` and return its peak Python/NumPy memory plus its peak Arrow memory, in bytes."""
    original_pool = pa.default_memory_pool()
    proxy_pool = pa.proxy_memory_pool(original_pool)
    pa.set_memory_pool(proxy_pool)
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1] + proxy_pool.max_memory()
    finally:
        tracemalloc.stop()
        pa.set_memory_pool(original_pool)


@pytest.mark.parametrize("percent", [50, 80, 95, 100])
def test_sets_at_threshold_share_signature_that_passes_filter(percent):
    rng = random.Random(percent)

    def generate_tokens(count):
        return [
            (rng.choice([2, 9, 100, 300, 5000]), rng.getrandbits(63))
            for _ in range(count)
        ]

    for _ in range(1500):
        overlap = rng.choice([rng.randint(1, 40), rng.randint(1, 300)])
        n_differing = overlap * (100 - percent) // percent
        common, n_left_only = generate_tokens(overlap), rng.choice(
            [0, n_differing, rng.randint(0, n_differing)]
        )
        token_sets = [
            sorted(common + generate_tokens(count))
            for count in (n_left_only, n_differing - n_left_only)
        ]
        left, right = (
            signatures(tokens, len(tokens), percent) for tokens in token_sets
        )
        assert (
            max(min(left[key], right[key]) for key in left.keys() & right.keys())
            >= overlap
        )


def test_frequent_tokens_are_indexed_only_in_combinations():
    tokens = [random.Random(n).getrandbits(62) for n in range(100)]
    assert signatures([(2, token) for token in tokens], 100, 80).keys() == set(
        tokens[:21]
    )
    assert not signatures([(99, token) for token in tokens], 100, 80).keys() & set(
        tokens
    )


@pytest.mark.parametrize(("percent", "width"), [(80, 5), (60, 2)])
def test_matches_brute_force_clusters(spark, monkeypatch, percent, width):
    monkeypatch.setattr(jaccard_join, "BUCKET_SHINGLES", 10_000)
    rng = random.Random(width)
    texts = [
        "a b",
        "A\tB",
        "É",
        "é",
        "a b c d e f g h",
        "a b c d e f g h i",
        "b c d e f g h i",
    ]
    for seed, (size, copies) in enumerate(
        [(12, 20), (40, 40), (150, 330), (400, 6), (900, 30)]
    ):
        base = generate_text(seed, size)
        texts += [
            apply_random_edits(base, rng.randint(1, size // 25 + 1), rng)
            for _ in range(copies)
        ]
    chain_words = generate_text(9, 300).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 200, 8)]
    rng.shuffle(texts)

    result = find_near_duplicate_groups(
        make_df(spark, enumerate(texts)), percent, width
    )
    assert collect_sorted_rows(result) == brute_force_clusters(texts, percent, width)


def test_shingle_frequencies_are_exact_across_batches_and_buckets(spark):
    rng = random.Random(1)
    texts = [
        apply_random_edits(generate_text(n % 25, 30), n % 4, rng) for n in range(60)
    ] + [""]
    shingle_sets = [set(zip(words, words[1:])) for words in map(words_of, texts)]
    doc_freqs = Counter(shingle for shingles in shingle_sets for shingle in shingles)
    unique_df, frequencies_df = count_shingle_frequencies(
        select_text_columns(make_df(spark, enumerate(texts))).repartition(4), 2, 7
    )
    expected = [
        (n, sum(doc_freqs[s] == 1 for s in shingles))
        for n, shingles in enumerate(shingle_sets)
    ]
    assert collect_sorted_rows(unique_df.where("n_unique != 0")) == [
        row for row in expected if row[1]
    ]
    assert collect_sorted_rows(frequencies_df, "frequency") == sorted(
        (n,) for n in doc_freqs.values() if n > 1
    )


@pytest.mark.parametrize("distinct", [1 << 32, BUCKET_SHINGLES], ids=["rare", "shared"])
def test_aggregation_peak_memory_is_below_bucket_size(distinct):
    rng = np.random.default_rng(0)
    size = BUCKET_SHINGLES // 200
    codes = [
        rng.choice(distinct, size, replace=False).astype(np.uint32) for _ in range(200)
    ]
    packed = pa.table(
        {
            "bucket": [3] * len(codes),
            "codes": [doc_codes.tobytes() for doc_codes in codes],
            "owners": [np.full(size, n, np.int64).tobytes() for n in range(len(codes))],
            "counts": [np.ones(size, np.uint32).tobytes()] * len(codes),
            "alone": [
                np.array([n, size], np.int64).tobytes() for n in range(len(codes))
            ],
        }
    )
    values, inverse, doc_freqs = np.unique(
        codes, return_inverse=True, return_counts=True
    )
    totals = (
        shingle_census._aggregate_counts(packed)
        .to_pandas()
        .groupby(["shared", "key"])["count"]
        .sum()
    )
    assert np.array_equal(totals[True].index, values[doc_freqs > 1] + np.int64(3 << 32))
    assert np.array_equal(totals[True], doc_freqs[doc_freqs > 1])
    assert np.array_equal(totals[False], (doc_freqs[inverse] == 1).sum(axis=1))

    peak_bytes = measure_peak_bytes(lambda: shingle_census._aggregate_counts(packed))
    assert peak_bytes < packed.nbytes


def test_arrow_batch_size_is_bounded_for_long_texts(spark):
    def measure_batch_sizes(batches):
        yield pa.record_batch({"size": [batch.nbytes for batch in batches]})

    texts_df = spark.range(2_000, numPartitions=1).select(
        F.rpad("id", 10_000, "x").alias("text")
    )
    batch_sizes = [
        size
        for (size,) in collect_sorted_rows(
            write_scratch_table(texts_df.mapInArrow(measure_batch_sizes, "size long"))
        )
    ]
    assert sum(batch_sizes) >= 2_000 * 10_000
    assert max(batch_sizes) < 1.1 * SLICE_BYTES


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    original_verify = jaccard_join._verified
    candidate_counts = []

    def count_and_verify(pairs_df, *args):
        candidate_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(jaccard_join, "_verified", count_and_verify)
    rng = random.Random(0)
    base = generate_text(0, 150)
    texts = [apply_random_edits(base, 1, rng) for _ in range(1000)] + [base] * 1000
    result = find_near_duplicate_groups(make_df(spark, enumerate(texts)))
    assert set(collect_sorted_rows(result, "component_id")) == {(0,)}
    assert sum(candidate_counts) < 10 * len(texts)


def test_edge_case_rows(spark):
    text = generate_text(1, 50)
    long_text = generate_text(2, 200_000)
    rows = [
        (-1, text),
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, text),
        (4, text),
        (None, text),
    ]
    rows += [(5, long_text), (6, "new start " + long_text), (7, "two"), (7, "texts")]
    groups = collect_sorted_rows(
        find_near_duplicate_groups(make_df(spark, rows)), "doc_id", "component_id"
    )
    assert groups == [(-1, -1), (1, 1), (2, 2), (3, 3), (4, -1), (5, 5), (6, 5), (7, 7)]


def test_empty_table(spark):
    assert find_near_duplicate_groups(make_df(spark, [])).count() == 0


def test_query_matches_reference_sql(spark, sample_tables):
    expected = run_corpus_sql(queries.NGRAM_JACCARD_JOIN_SQL, sample_tables)
    assert collect_sorted_rows(
        queries.ngram_jaccard_join(spark, sample_tables)
    ) == collect_sorted_rows(expected)
