from __future__ import annotations

import zlib

import numpy as np
import pytest

from repotide.llm import queries
from repotide.llm.corpus import read_corpus
from repotide.llm.language_id import (
    estimate_proportions,
    identify_languages,
    train_language_model,
)
from tests.llm.support import make_df, generate_text
from tests.support.compare import collect_sorted_rows

SYLLABLES = {
    "aa": "ka ta ni mo su ra".split(),
    "bb": "sch ung ber keit en ta".split(),
    "cc": "ло ви на сто при".split(),
}


def generate_language_text(lang: str, n_words: int, seed: int = 0) -> str:
    return generate_text(seed, n_words, SYLLABLES[lang])


@pytest.fixture(scope="module")
def model(spark):
    word_counts = {"aa": 20_000, "bb": 500, "cc": 2000}
    rows = [
        (0, generate_language_text(lang, n_words, seed=9), lang)
        for lang, n_words in word_counts.items()
    ]
    rows += [(1, None, "dd"), (2, "12", "ee"), (3, "no label")]
    return train_language_model(make_df(spark, rows))


def test_trains_only_on_labelled_text_containing_letters(model):
    assert model.languages == ("aa", "bb", "cc")


def test_identifies_languages_and_proportions_in_multilingual_text(spark, model):
    mixes = [{"bb": 300}, {"aa": 700, "bb": 300}, {"cc": 500, "bb": 400, "aa": 100}]
    texts = [
        " ".join(generate_language_text(*part) for part in mix.items()) for mix in mixes
    ]
    texts.append(generate_language_text("aa", 1000) + " schung")
    result = collect_sorted_rows(
        identify_languages(make_df(spark, enumerate(texts)), model)
    )
    for (_, lang, score, languages), mix in zip(
        result, [*mixes, {"aa": 1}], strict=True
    ):
        expected_proportions = {
            name: n_words / sum(mix.values()) for name, n_words in mix.items()
        }
        assert dict(languages) == pytest.approx(expected_proportions, abs=0.03)
        assert (lang, score) == languages[0] and lang == next(iter(mix))


def test_estimated_log_likelihood_matches_grid_search_maximum():
    likelihoods = np.random.default_rng(0).random((2, 300)) ** [[2], [3]]
    max_log_likelihood = max(
        np.log([share, 1 - share] @ likelihoods).sum()
        for share in np.linspace(0, 1, 999)
    )
    assert estimate_proportions(likelihoods)[1] == pytest.approx(
        max_log_likelihood, abs=0.05
    )


def test_edge_case_rows(spark, model):
    rows = [
        (None, "kata"),
        (1, None),
        (2, ""),
        (3, "12 ?! 😀"),
        (4, "ВИНА"),
        (4, "ВИНА"),
    ]
    rows.append(
        (
            5,
            generate_language_text("aa", 100_000)
            + " "
            + generate_language_text("bb", 200_000),
            "aa",
        )
    )
    result = identify_languages(make_df(spark, rows), model).toArrow()
    predicted = [lang for _, lang in collect_sorted_rows(result, "doc_id", "lang_pred")]
    assert predicted == ["aa", "und", "und", "und", "cc", "cc", "bb"]
    assert ("und", 0.0, ()) in collect_sorted_rows(
        result, "lang_pred", "score", "languages"
    )


def test_ties_are_broken_alphabetically(spark):
    same_text_df = make_df(spark, [(1, "same text", "zz"), (2, "same text", "yy")])
    result = identify_languages(same_text_df, train_language_model(same_text_df))
    assert collect_sorted_rows(result, "lang_pred", "score") == [("yy", 1.0)] * 2
    with pytest.raises(ValueError, match="more than 1"):
        train_language_model(same_text_df, max_languages=1)


def test_empty_tables(spark, model):
    assert identify_languages(make_df(spark, []), model).count() == 0
    empty_model = train_language_model(make_df(spark, []))
    assert collect_sorted_rows(
        identify_languages(make_df(spark, [(1, "text")]), empty_model)
    ) == [(1, "und", 0, ())]


def test_query_accuracy_on_held_out_sample_documents(spark, sample_tables):
    labels = dict(
        collect_sorted_rows(read_corpus(spark, sample_tables), "doc_id", "lang")
    )
    result = collect_sorted_rows(
        queries.language_id(spark, sample_tables), "doc_id", "held_out", "lang_pred"
    )
    assert [row[:2] for row in result] == [
        (doc_id, zlib.crc32(b"%d" % doc_id) % 5 == 0) for doc_id in labels
    ]
    assert (
        np.mean(
            [lang == labels[doc_id] for doc_id, held_out, lang in result if held_out]
        )
        >= 0.97
    )
