from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from repotide.llm import line_dedup
from repotide.llm.line_dedup import remove_duplicate_lines
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    apply_random_edits,
    make_df,
    generate_text,
    words_of,
)
from tests.support.compare import collect_sorted_rows


def brute_force_line_dedup(texts: list[str], percent: int) -> list[tuple]:
    seen, results = [], []
    for doc_id, text in enumerate(texts):
        lines, retained_lines = text.split("\n"), []
        for line in lines:
            words = set(words_of(line.lower()))
            if not words or all(
                100 * len(words & previous) < percent * len(words | previous)
                for previous in seen
            ):
                retained_lines.append(line)
            seen.append(words)
        results.append(
            (
                doc_id,
                "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return results


@pytest.mark.parametrize("percent", [80, 55])
def test_matches_brute_force_line_dedup(spark, percent):
    rng = random.Random(percent)
    lines = ["", " \t", "a b c d", "A b\tc d e\r", "É ü", "é Ü", "one", "one one"]
    for seed, size in enumerate([2, 4, 5, 6, 9, 10, 15, 20, 40, 90, 130, 260, 700] * 2):
        base = generate_text(seed, size)
        lines += [
            apply_random_edits(base, rng.randint(0, size // 4 + 1), rng)
            for _ in range(25)
        ]
    rng.shuffle(lines)
    texts = ["\n".join(lines[start : start + 4]) for start in range(0, len(lines), 4)]

    result = remove_duplicate_lines(make_df(spark, enumerate(texts)), percent)
    assert collect_sorted_rows(
        result, "doc_id", "text", "n_lines", "n_removed"
    ) == brute_force_line_dedup(texts, percent)


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    original_verify = line_dedup._verified
    candidate_counts = []

    def count_and_verify(pairs_df, *args):
        candidate_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(line_dedup, "_verified", count_and_verify)
    rng, base = random.Random(0), generate_text(0, 60)
    texts = [apply_random_edits(base, 1, rng) for _ in range(1500)] + [base] * 1500
    result = remove_duplicate_lines(make_df(spark, enumerate(texts)))
    assert collect_sorted_rows(result.filter("n_removed = 0"), "doc_id") == [(0,)]
    assert sum(candidate_counts) < 10 * len(texts)


def test_edge_case_rows(spark):
    long_line = generate_text(1, 60_000)
    many_lines = "\n".join(f"l{n}" for n in range(30_000))
    rows = [
        (-5, "first line\n\nsecond line\nFIRST LINE\n"),
        (1, None),
        (2, ""),
        (3, "repeated row"),
        (3, "repeated row"),
        (3, "another text under that id"),
        (4, long_line),
        (5, long_line + " with a longer end"),
        (6, many_lines + "\nl0"),
        (None, "second line\nno id"),
    ]
    result = remove_duplicate_lines(make_df(spark, rows)).toArrow()
    assert collect_sorted_rows(result, "doc_id", "text", "n_lines", "n_removed") == [
        (None, "no id", 2, 1),
        (-5, "first line\n\nsecond line\n", 5, 1),
        (1, None, 0, 0),
        (2, "", 1, 0),
        (3, "another text under that id", 1, 0),
        (3, "repeated row", 1, 0),
        (3, "repeated row", 1, 0),
        (4, long_line, 1, 0),
        (5, "", 1, 1),
        (6, many_lines, 30_001, 1),
    ]
    assert set(collect_sorted_rows(result, *CONFLICTING_COLUMNS)) == {
        ("extra",) * len(CONFLICTING_COLUMNS)
    }


def test_downstream_filter_does_not_recompute_split(spark, capsys):
    result = remove_duplicate_lines(make_df(spark, [(1, "a b\nc"), (2, "b a")])).filter(
        "text != ''"
    )
    result.explain("formatted")
    assert capsys.readouterr().out.count("split(") == 1
    assert collect_sorted_rows(result, "doc_id", "text") == [(1, "a b\nc")]


def test_frequency_table_counts_all_words_with_one_split_per_text(
    spark, monkeypatch, capsys
):
    texts_df = make_df(spark, [(1, "a\nA\tb\r\n\na"), (2, "b a c"), (3, None)])
    original_collect = type(texts_df).collect

    def explain_and_collect(df):
        df.explain("formatted")
        return original_collect(df)

    with monkeypatch.context() as patch:
        patch.setattr(type(texts_df), "collect", explain_and_collect)
        frequency_table = line_dedup._build_frequency_table(
            texts_df.select(*line_dedup._document_key(), "text")
        )
    assert capsys.readouterr().out.count("split(") == 1
    ranks = [
        F.get(frequency_table, line_dedup._token_bucket(F.xxhash64(F.lit(word)))).alias(
            word
        )
        for word in "abc"
    ]
    assert tuple(spark.range(1).select(ranks).first()) == (6, 3, 0)


def test_empty_table(spark):
    assert remove_duplicate_lines(make_df(spark, [])).count() == 0


def test_tokenizes_once_for_counts_and_signatures(spark, monkeypatch):
    rows_read = spark.sparkContext.accumulator(0)
    original_generate_pairs = line_dedup._pairs_in_crowds
    read_counts = []

    def count_read(row):
        rows_read.add(1)
        return row

    def record_reads_and_generate_pairs(*args):
        read_counts.append(rows_read.value)
        return original_generate_pairs(*args)

    monkeypatch.setattr(line_dedup, "_pairs_in_crowds", record_reads_and_generate_pairs)
    rdd = spark.sparkContext.parallelize([(1, "a b\nc"), (2, "b a")]).map(count_read)
    persisted_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    result = remove_duplicate_lines(
        spark.createDataFrame(rdd, "doc_id long, text string")
    )
    assert read_counts == [2]
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= persisted_before
    assert collect_sorted_rows(result, "doc_id", "text") == [(1, "a b\nc"), (2, "")]


@pytest.mark.parametrize("percent", [80, 20, 100])
def test_lines_at_threshold_match_across_size_bands(spark, percent):
    texts = []
    for size in [2, 4, 5, 8, 16, 17, 64, 128, 129, 160, 256, 32_767, 45_000]:
        min_overlap = -(-size * percent // 100)
        for overlap in (min_overlap - 1, min_overlap):
            for lengths in ((size, overlap), (overlap, size)):
                words = [f"{len(texts)}w{n}" for n in range(size)]
                texts += [" ".join(words[:length]) for length in lengths]
    # Pairs have disjoint vocabularies, so each can be deduplicated independently.
    pair_results = [
        brute_force_line_dedup(texts[n : n + 2], percent)
        for n in range(0, len(texts), 2)
    ]
    expected = list(
        enumerate(row[3] for pair_result in pair_results for row in pair_result)
    )

    result = remove_duplicate_lines(make_df(spark, enumerate(texts)), percent)
    assert collect_sorted_rows(result, "doc_id", "n_removed") == expected
