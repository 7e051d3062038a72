from __future__ import annotations

import os
from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from repotide.llm import prefix_bpe, queries
from repotide.llm.corpus import read_corpus
from repotide.llm.prefix_bpe import PrefixCounter, read_definition
from repotide.llm.token_counts import (
    DEFAULT_TOKENIZER,
    longest_prefix_within,
    count_prefix_tokens,
    get_prefix_token_count,
)
from tests.llm.support import make_df, generate_text
from tests.support.compare import collect_sorted_rows

TOKENIZER_PATH = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
LIBRARY = Tokenizer.from_file(TOKENIZER_PATH)
COUNTER = PrefixCounter(read_definition(TOKENIZER_PATH))

# Context-sensitive fragments: contractions, special tokens, accents, Hangul jamo and unusual whitespace.
EDGE_CASE_FRAGMENTS = [
    *"' s t r e v l m d 'RE the ing aa 7 ² ! ... <| > <|endoftext|> <|startoftext|> </w>".split(),
    *"İΣẞéǅ漢😀 \t\n\x00\x1c\x85\xa0",
    *map(chr, [0x301, 0x323, 0x338, 0xF73, 0x1100, 0x1161, 0x11A8, 0x2003, 0x212B]),
]


def count(text: str) -> int:
    return len(LIBRARY.encode(text, add_special_tokens=False))


def counts_of_prefixes(text: str) -> list[int]:
    return [count(text[:length]) for length in range(len(text) + 1)]


@settings(max_examples=1500, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=12).map("".join)
    | st.text(max_size=20)
)
def test_prefix_counts_match_reference_tokenizer(text):
    assert list(accumulate(COUNTER.steps(text), initial=0)) == counts_of_prefixes(text)


def test_prefix_counts_are_exact_for_long_words_with_cache_eviction(monkeypatch):
    monkeypatch.setattr(prefix_bpe, "_REMEMBERED_MOVES", 7)
    for word in (
        generate_text(1, 100).replace(" ", ""),
        "a" * 200,
        "-" * 200,
        "ha" * 99,
        "😂" * 50,
    ):
        assert list(accumulate(COUNTER.steps(word), initial=0)) == counts_of_prefixes(
            word
        )


def test_token_budget_lookups_use_stored_prefix_counts(spark):
    text = "We're  internationalising\nthe café <|endoftext|>!"
    expected = counts_of_prefixes(text)
    assert expected != sorted(expected)
    n_col = F.explode(F.sequence(F.lit(0), F.lit(60))).alias("n")
    lookups_df = count_prefix_tokens(make_df(spark, [(1, text)])).select("*", n_col)
    result = lookups_df.select(
        "n", get_prefix_token_count(F.col("n")), longest_prefix_within(F.col("n"))
    )
    assert collect_sorted_rows(result) == [
        (
            n,
            count(text[:n]),
            max(length for length, n_tokens in enumerate(expected) if n_tokens <= n),
        )
        for n in range(61)
    ]


def test_edge_case_rows(spark):
    rows = [
        (None, "no id"),
        (1, None),
        (2, ""),
        (3, " é "),
        (3, " é "),
        (4, generate_text(1, 60_000)),
    ]
    rows.append((5, "ab" * 20_000))
    result = count_prefix_tokens(make_df(spark, rows)).drop("prefix_tokens")
    assert collect_sorted_rows(result) == [
        (doc_id, len((text or "").encode()), count(text or "")) for doc_id, text in rows
    ]
    assert count_prefix_tokens(make_df(spark, [])).count() == 0


def test_query_counts_tokens_in_sample_corpus(spark, sample_tables):
    documents = collect_sorted_rows(read_corpus(spark, sample_tables), "doc_id", "text")
    encodings = LIBRARY.encode_batch(
        [text for _, text in documents], add_special_tokens=False
    )
    result = collect_sorted_rows(
        queries.token_counts(spark, sample_tables), "doc_id", "n_tokens", "over_limit"
    )
    assert result == [
        (doc_id, len(encoding), len(encoding) > 2048)
        for (doc_id, _), encoding in zip(documents, encodings)
    ]


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="word ends"):
        read_definition(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
