from __future__ import annotations

import base64
import random
from collections import Counter

from repotide.llm import queries
from repotide.llm.corpus import read_corpus
from repotide.llm.quality import CompressionBands, assess_quality, drop_low_quality
from tests.llm.support import make_df, generate_text, words_of
from tests.support.compare import collect_sorted_rows

BASE_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


def brute_force_quality_metrics(doc_id: int | None, text: str | None) -> tuple:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        n + k for n, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    metrics = (
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )
    return doc_id, len(words), *metrics, failed


def test_base_metrics_for_edge_case_rows(spark):
    texts = [
        None,
        "",
        " \n\t",
        "a b\x1cc <é> #1\v😀\r\n\n \n \nx\nx\nx\r",
        "a " * 9,
        generate_text(1, 9),
    ]
    texts += ["a b c d e " * 2 + generate_text(2, n_words) for n_words in (39, 40)] + [
        generate_text(3, 400_000)
    ]
    rows = [(None, "no id"), *enumerate(texts), (99, "twice"), (99, "twice")]
    assert collect_sorted_rows(assess_quality(make_df(spark, rows)), *BASE_COLUMNS) == [
        brute_force_quality_metrics(*row) for row in rows
    ]


def test_query_retains_prose_in_sample_corpus(spark, sample_tables):
    result = queries.quality_rules(spark, sample_tables).toArrow()
    documents = collect_sorted_rows(read_corpus(spark, sample_tables), "doc_id", "text")
    assert collect_sorted_rows(result, *BASE_COLUMNS) == [
        brute_force_quality_metrics(*row) for row in documents
    ]
    outcome_counts = Counter(collect_sorted_rows(result, "base_failed", "kept"))
    assert not outcome_counts[True, True] and outcome_counts[
        False, False
    ] <= 0.01 * len(documents)


def test_compression_bands_reject_documents_missed_by_base_rules(spark):
    def generate_base64(size):
        return base64.encodebytes(random.Random(size).randbytes(size)).decode()

    repetitive_text = " ".join(f"{'-' * 60}{number}" for number in range(100))
    cases = {
        generate_text(1, 12): None,
        generate_text(2, 50_000): None,
        generate_text(3, 3000) + "\n" + generate_base64(300): None,
        repetitive_text: "repetitive",
        generate_base64(9000): "incompressible",
        f"{generate_text(4, 1500)} {repetitive_text}": "repetitive",
        f"{generate_text(5, 1500)} {generate_base64(6000)}": "incompressible",
    }
    result = (
        assess_quality(make_df(spark, enumerate(cases)))
        .toPandas()
        .sort_values("doc_id")
    )
    assert not result.base_failed.any()
    assert list(result.reason.fillna("")) == [reason or "" for reason in cases.values()]
    assert list(result.kept) == [reason is None for reason in cases.values()]
    # The last two pass the document-level compression ratio check and fail only at chunk level.
    assert result.ratio.between(result.lowest_ratio, result.highest_ratio).tail(2).all()


def test_drops_low_quality_rows_without_shuffle(spark, capsys):
    valid_rows = [
        (None, generate_text(1, 40)),
        *[(1, generate_text(2, 40))] * 2,
        (2, generate_text(3, 900_000)),
    ]
    documents_df = make_df(spark, [*valid_rows, (1, "spam " * 50), (3, None), (4, "")])
    documents_df = documents_df.selectExpr("*", "1 as measures", "2 as `odd.name`")
    filtered_df = drop_low_quality(documents_df)
    assert filtered_df.dtypes == documents_df.dtypes
    assert collect_sorted_rows(filtered_df, "doc_id", "text") == valid_rows
    filtered_df.explain()
    plan = capsys.readouterr().out
    assert (
        "Exchange" not in plan
        and plan.count("ArrowEvalPython") == plan.count("run(") == 1
    )


def test_compression_limits_are_interpolated_and_clamped_by_length():
    bands = CompressionBands(limits=((100, 0.5, 1.0), (10_000, 0.1, 0.6)))
    assert [round(float(limit), 6) for limit in bands.at(1000)] == [0.3, 0.8]
    assert bands.at(0) == bands.at(100) and bands.at(10**9) == bands.at(10_000)


def test_empty_table(spark):
    assert assess_quality(make_df(spark, [])).count() == 0
