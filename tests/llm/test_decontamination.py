from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from repotide.llm import queries
from repotide.llm.corpus import read_corpus
from repotide.llm.decontamination import MatchConfig, find_leaks
from repotide.llm.simhash import (
    MAX_WINDOW,
    HammingIndex,
    simhash,
    compute_window_simhashes,
)
from tests.llm.support import (
    BENCHMARK_SCHEMA,
    apply_random_edits,
    make_df,
    generate_text,
)
from tests.support.compare import collect_sorted_rows


def max_window_similarity(text: str, item: str) -> float:
    def extract_shingles(source):
        words = re.findall(r"\w+", source.lower())
        return [tuple(words[start : start + 5]) for start in range(len(words) - 4)]

    item_shingles = extract_shingles(item)
    text_shingles = extract_shingles(text)
    windows = (
        Counter(text_shingles[start : start + len(item_shingles)])
        for start in range(len(text_shingles))
    )
    return max(
        (w & Counter(item_shingles)).total() / (w | Counter(item_shingles)).total()
        for w in windows
    )


def test_sliding_simhashes_match_per_window_simhashes():
    features = np.random.default_rng(0).integers(0, 2**64, 200, np.uint64)
    features[100:170] = features[99]
    for size, fingerprints in compute_window_simhashes(features, 120, MAX_WINDOW):
        assert list(fingerprints) == [
            simhash(features[n : n + size]) for n in range(120)
        ]


@pytest.mark.parametrize("radius", [0, 3, 7, 11, 13])
def test_hamming_index_search_matches_brute_force(radius):
    rng = random.Random(radius)
    indexed_hashes = [rng.getrandbits(64) for _ in range(30)] * 2
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), n % 16)) for n in range(1500)
    )
    query_hashes = [rng.choice(indexed_hashes) ^ mask for mask in flip_masks]
    matches = HammingIndex(np.array(indexed_hashes, np.uint64), radius).search(
        np.array(query_hashes, np.uint64)
    )
    pairs = (
        (a, b) for a in range(len(query_hashes)) for b in range(len(indexed_hashes))
    )
    assert matches == {
        (a, b)
        for a, b in pairs
        if (query_hashes[a] ^ indexed_hashes[b]).bit_count() <= radius
    }


def test_near_duplicate_leaks_match_brute_force(spark):
    rng = random.Random(3)
    items = [generate_text(1000 + n, 8 + n) for n in range(60)]
    edited_copies = [
        apply_random_edits(items[n % 60], n // 100, rng) for n in range(400)
    ]
    texts = [
        f"{generate_text(n, 20)} {copy} {generate_text(-n, n % 9)}"
        for n, copy in enumerate(edited_copies)
    ]
    scores = {
        (n, n % 60): max_window_similarity(text, items[n % 60])
        for n, text in enumerate(texts)
    }
    expected = {
        (*pair, round(score, 12)) for pair, score in scores.items() if score >= 0.8
    }
    tables = make_df(spark, enumerate(texts)), make_df(
        spark, enumerate(items), BENCHMARK_SCHEMA
    )

    def collect_leaks(config):
        return set(
            collect_sorted_rows(
                find_leaks(*tables, config), "doc_id", "item_id", "similarity"
            )
        )

    assert collect_leaks(MatchConfig(radius=19)) == expected
    assert collect_leaks(MatchConfig()) == expected
    assert collect_leaks(MatchConfig(radius=0)) == expected


def test_detects_all_near_duplicates_just_above_threshold(spark):
    items = [generate_text(2000 + n, 49 + n % 11).split() for n in range(220)]
    copies = [" ".join([*item[:20], "changed", *item[21:]]) for item in items]
    texts = [
        f"{generate_text(n, 20)} {copy} {generate_text(-n, 20)}"
        for n, copy in enumerate(copies)
    ]
    benchmark = make_df(spark, enumerate(map(" ".join, items)), BENCHMARK_SCHEMA)
    leaks = collect_sorted_rows(
        find_leaks(make_df(spark, enumerate(texts)), benchmark), "doc_id", "item_id"
    )
    assert len(leaks) == len(items) and all(
        doc_id == item_id for doc_id, item_id in leaks
    )


def test_leaks_in_repetitive_text_match_brute_force(spark):
    rng = random.Random(5)
    lengths = [rng.randint(5, 40) for _ in range(15)], [
        rng.randint(5, 90) for _ in range(40)
    ]
    items, texts = (
        [" ".join(rng.choices("ab", [4, 1], k=n)) for n in word_counts]
        for word_counts in lengths
    )
    pairs = ((n, m) for n in range(len(texts)) for m in range(len(items)))
    scores = [
        (n, m, round(max_window_similarity(texts[n], items[m]), 12)) for n, m in pairs
    ]
    tables = make_df(spark, enumerate(texts)), make_df(
        spark, enumerate(items), BENCHMARK_SCHEMA
    )
    leaks = find_leaks(*tables, MatchConfig(min_similarity=0.5))
    assert collect_sorted_rows(leaks, "doc_id", "item_id", "similarity") == [
        s for s in scores if s[2] >= 0.5
    ]


def test_handles_edge_case_rows_across_multiple_blocks(spark):
    item = generate_text(1, 30)
    long_item = generate_text(2, 500)
    items = [
        (1, item),
        (1, item),
        (2, item),
        (3, long_item),
        (4, None),
        (5, ""),
        (6, "too short"),
    ]
    rows = [
        (None, item),
        (1, None),
        (2, ""),
        (3, "too short"),
        *[(4, "Intro: " + item.upper().replace(" ", ",\n") + " - " + item)] * 2,
        (5, item.rsplit(" ", 1)[0]),
        (6, f"{generate_text(3, 150_000)} {' '.join(long_item.split()[200:320])}"),
    ]
    leaks = find_leaks(
        make_df(spark, rows), make_df(spark, items, BENCHMARK_SCHEMA), block_bytes=2000
    )
    assert collect_sorted_rows(leaks, "doc_id", "item_id", "first_word", "n_words") == [
        *[(None, item_id, 0, 30) for item_id in (1, 2)],
        (3, 6, 0, 2),
        *[(4, item_id, 1, 30) for item_id in (1, 2)],
        *[(5, item_id, 0, 29) for item_id in (1, 2)],
        (6, 3, 150_017, 67),
    ]


def test_detects_single_long_line_from_multiline_item(spark):
    lines = [generate_text(1, 13), generate_text(2, 30), generate_text(3, 12)]
    documents = make_df(
        spark, [(n, f"{generate_text(9, 20)} {line}") for n, line in enumerate(lines)]
    )
    leaks = find_leaks(
        documents, make_df(spark, [(7, "\n".join(lines))], BENCHMARK_SCHEMA)
    )
    assert collect_sorted_rows(leaks) == [(0, 7, 1, 20, 13), (1, 7, 1, 20, 30)]


def test_computes_similarity_over_entire_long_item(spark):
    item = generate_text(1, 100)
    copy = " ".join(
        "changed" if n in (40, 60) else word for n, word in enumerate(item.split())
    )
    documents = make_df(
        spark, enumerate(f"{generate_text(2, 7)} {text} end" for text in (copy, item))
    )
    leaks = find_leaks(documents, make_df(spark, [(7, item)], BENCHMARK_SCHEMA))
    assert collect_sorted_rows(leaks) == [
        (0, 7, round(86 / 106, 12), 7, 100),
        (1, 7, 1, 7, 100),
    ]


def test_detects_items_shorter_than_a_shingle_or_without_spaces(spark):
    # The benchmark items and documents are synthetic.
    items = [
        "Zuvanto",
        "Name the third moon",
        "这座山有多高？",
        "山高",
        "ภูเขาสูงเท่าไร",
        "?!",
    ]
    texts = [
        "zuvanto",
        "Now NAME the\nthird moon, please",
        "name the fourth moon of zuvantos ?!",
        "他问：这座山有多高？没人知道。",
        "这里山高水长",
        "ถามภูเขาสูงเท่าไรครับ",
    ]
    leaks = find_leaks(
        make_df(spark, enumerate(texts)),
        make_df(spark, enumerate(items), BENCHMARK_SCHEMA),
    )
    assert collect_sorted_rows(leaks) == [
        (0, 0, 1, 0, 1),
        (1, 1, 1, 1, 4),
        (3, 2, 1, 2, 6),
        (4, 3, 1, 2, 2),
        (5, 4, 1, 3, 14),
    ]


def test_empty_tables_produce_no_leaks(spark):
    rows = [(1, generate_text(1, 30))]
    assert (
        find_leaks(make_df(spark, []), make_df(spark, rows, BENCHMARK_SCHEMA)).count()
        == 0
    )
    assert (
        find_leaks(make_df(spark, rows), make_df(spark, [], BENCHMARK_SCHEMA)).count()
        == 0
    )


def test_query_flags_documents_containing_benchmark_items(spark, sample_tables):
    items = collect_sorted_rows(read_corpus(spark, sample_tables, "benchmark"))
    documents = collect_sorted_rows(read_corpus(spark, sample_tables), "doc_id", "text")
    expected = [
        (doc_id, tuple(item_id for item_id, item in items if item in text))
        for doc_id, text in documents
    ]
    result = queries.benchmark_decontamination(spark, sample_tables)
    assert collect_sorted_rows(result, "doc_id", "item_ids", "contaminated") == [
        (doc_id, item_ids, bool(item_ids)) for doc_id, item_ids in expected
    ]
