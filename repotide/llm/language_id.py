"""Language identification with support for multilingual documents.

Each language is modelled as a distribution over hashed byte n-grams, giving every word a likelihood
in every language. Each document is modelled as a mixture of languages. Expectation-maximisation
estimates the proportions, and a language is added only if the log-likelihood gain exceeds a penalty.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repotide.llm.batches import (
    Columns,
    TokenizedTexts,
    map_texts,
    hash_ngrams,
    slice_batches,
)
from repotide.llm.corpus import select_text_columns, sanitize_text
from repotide.plans.shipping import ships_with_tasks

UNDETERMINED = "und"
NGRAM_WIDTHS = (1, 2, 3, 4)

_NON_LETTER_PATTERN = r"\PL+"
# Interpolation weight of the cross-language average in each language's distribution.
_SMOOTHING = 0.01
# Cap on one word's log-likelihood ratio against a language, in nats, regardless of word length.
_MAX_EVIDENCE = 12.0
# Expectation-maximisation stops when an iteration improves the fit by less than this, in nats.
_TOLERANCE = 0.01

_PREDICTION_SCHEMA = """doc_id long, lang_pred string, score double,
    languages array<struct<lang: string, share: double>>"""


@dataclass(frozen=True)
class LanguageModel:
    """N-gram model whose `log_probabilities` has one row per language and one column per bucket."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray


def train_language_model(
    labelled_documents: DataFrame, buckets: int = 1 << 16, max_languages: int = 256
) -> LanguageModel:
    """Train a model on n-gram counts of `text` per `lang`. Duplicate rows are each counted.

    Each task emits one count vector per language, regardless of data volume. The model has
    `buckets` values per language; more than `max_languages` languages raises `ValueError`. Rows
    with no label or no letters are ignored, and if no rows remain the model has no languages.
    """
    examples = labelled_documents.select(
        F.col("lang").cast("string"), sanitize_text().alias("text")
    ).dropna()
    partial_counts = examples.mapInArrow(
        partial(_count_ngrams, buckets=buckets),
        "lang string, bucket long, occurrences double",
    )
    language_counts = (
        partial_counts.groupBy("lang", "bucket")
        .agg(F.sum("occurrences").alias("occurrences"))
        .groupBy("lang")
        .agg(F.collect_list(F.struct("bucket", "occurrences")).alias("counts"))
        .select("lang", "counts.bucket", "counts.occurrences")
        .orderBy("lang")
        .limit(max_languages + 1)
        .toArrow()
    )
    if len(language_counts) > max_languages:
        raise ValueError(f"the labels name more than {max_languages} languages")

    probabilities = np.zeros((len(language_counts), buckets))
    for row, bucket_ids, counts in zip(
        probabilities, language_counts["bucket"], language_counts["occurrences"]
    ):
        row[bucket_ids.values.to_numpy()] = counts.values.to_numpy()
        row /= row.sum()
    average = (probabilities.sum(axis=0) + 1 / buckets) / (len(probabilities) + 1)
    smoothed = (1 - _SMOOTHING) * probabilities + _SMOOTHING * average
    return LanguageModel(
        tuple(language_counts["lang"].to_pylist()), np.log(smoothed, dtype=np.float32)
    )


def identify_languages(
    documents: DataFrame, model: LanguageModel, penalty: float = 3.0
) -> DataFrame:
    """Predict each document's `languages` and their word shares, sorted by descending share.

    `lang_pred` and `score` hold the top language and its share. Each additional language must
    improve the log-likelihood by `penalty` times the log of the word count. Ties between languages
    are broken alphabetically.

    Prediction uses only the full text and needs no shuffle, so duplicate rows and null ids each
    produce a row. Null text, text without letters, or an empty model yields `und`, score 0 and no
    languages. Other columns are ignored, and empty input returns an empty result.
    """
    predict = partial(_predict_batch, model=model, penalty=penalty)
    return map_texts(select_text_columns(documents), predict, _PREDICTION_SCHEMA)


def select_mixture(
    likelihoods: np.ndarray, penalty: float
) -> tuple[list[int], np.ndarray]:
    """Select a document's languages and proportions from a language-by-word likelihood matrix.

    Uses greedy forward selection: start with the most likely language and keep adding the best
    candidate while its log-likelihood gain exceeds the penalty.
    """
    min_gain = penalty * np.log(likelihoods.shape[1] + 1)
    monolingual_scores = np.log(likelihoods).sum(axis=1)
    selected, proportions, log_likelihood = (
        [int(monolingual_scores.argmax())],
        np.ones(1),
        monolingual_scores.max(),
    )
    while True:
        ratios = likelihoods / (proportions @ likelihoods[selected])
        # A language can only improve the fit if its directional derivative is positive. Its gain
        # is bounded by the sum of log-likelihood ratios over the words it explains better.
        is_candidate = (ratios.mean(axis=1) > 1) & (
            np.log(ratios.clip(1)).sum(axis=1) > min_gain
        )
        is_candidate[selected] = False
        candidates = [
            [*selected, int(language)] for language in np.flatnonzero(is_candidate)
        ]
        fits = [
            (candidate, *estimate_proportions(likelihoods[candidate]))
            for candidate in candidates
        ]
        best_fit = max(fits, key=lambda result: result[2], default=None)
        if best_fit is None or best_fit[2] - log_likelihood <= min_gain:
            return selected, proportions
        selected, proportions, log_likelihood = best_fit


def estimate_proportions(likelihoods: np.ndarray) -> tuple[np.ndarray, float]:
    """Return the maximum-likelihood mixture proportions and their log-likelihood."""
    n_languages, n_words = likelihoods.shape
    proportions = np.full(n_languages, 1 / n_languages)
    prev_log_likelihood = -np.inf
    while True:
        mixture_likelihoods = proportions @ likelihoods
        log_likelihood = np.log(mixture_likelihoods).sum()
        if log_likelihood - prev_log_likelihood < _TOLERANCE:
            return proportions / proportions.sum(), log_likelihood
        proportions = proportions * (likelihoods @ (1 / mixture_likelihoods)) / n_words
        prev_log_likelihood = log_likelihood


def _hash_ngrams(vocabulary: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the word id and hash bucket of each n-gram in the space-padded `vocabulary` words."""
    padded = pc.binary_join_element_wise("", vocabulary.cast(pa.string()), "", " ")
    byte_word_ids = np.repeat(
        np.arange(len(padded)), pc.binary_length(padded).to_numpy()
    )
    data = np.frombuffer(padded.buffers()[2] or b"", np.uint8, len(byte_word_ids))
    word_ids, bucket_ids = [], []
    for width in NGRAM_WIDTHS:
        hashes = hash_ngrams(data, width)
        within_word = byte_word_ids[: len(hashes)] == byte_word_ids[width - 1 :]
        word_ids.append(byte_word_ids[: len(hashes)][within_word])
        bucket_ids.append((hashes[within_word] % np.uint64(buckets)).view(np.int64))
    return np.concatenate(word_ids), np.concatenate(bucket_ids)


@ships_with_tasks
def _count_ngrams(
    batches: Iterable[pa.RecordBatch], buckets: int
) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(buckets))
    for batch in slice_batches(batches):
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            words = TokenizedTexts.of(texts).folded(_NON_LETTER_PATTERN)
            word_ids, bucket_ids = _hash_ngrams(words.vocabulary, buckets)
            word_counts = np.bincount(words.ids, minlength=len(words.vocabulary))
            totals[lang.as_py()] += np.bincount(
                bucket_ids, word_counts[word_ids], buckets
            )
    for lang, counts in totals.items():
        nonzero_buckets = np.flatnonzero(counts)
        columns = {
            "lang": pa.repeat(lang, len(nonzero_buckets)),
            "bucket": nonzero_buckets,
            "occurrences": counts[nonzero_buckets],
        }
        yield pa.record_batch(columns)


def _compute_word_likelihoods(vocabulary: pa.Array, model: LanguageModel) -> np.ndarray:
    """Compute each word's likelihood per language, relative to its most likely language."""
    word_ids, bucket_ids = _hash_ngrams(vocabulary, model.log_probabilities.shape[1])
    log_likelihoods = np.zeros((len(model.languages), len(vocabulary)))
    for row, log_probabilities in zip(log_likelihoods, model.log_probabilities):
        # Each byte appears in n-grams of every width, so average over widths to avoid overcounting.
        row[:] = np.bincount(word_ids, log_probabilities[bucket_ids], len(row)) / len(
            NGRAM_WIDTHS
        )
    return np.exp(
        np.maximum(
            log_likelihoods - log_likelihoods.max(axis=0, initial=-np.inf),
            -_MAX_EVIDENCE,
        )
    )


def _predict_batch(
    batch: pa.RecordBatch, model: LanguageModel, penalty: float
) -> Columns:
    words = TokenizedTexts.of(batch["text"]).folded(_NON_LETTER_PATTERN)
    likelihoods = _compute_word_likelihoods(words.vocabulary, model)

    def predict_mixture(start: int, stop: int) -> list[tuple[str, float]]:
        if start == stop or not model.languages:
            return []
        selected, shares = select_mixture(
            likelihoods.take(words.ids[start:stop], axis=1), penalty
        )
        components = zip(
            (model.languages[language] for language in selected), shares.tolist()
        )
        return sorted(components, key=lambda component: (-component[1], component[0]))

    mixtures = [predict_mixture(*span) for span in words.spans()]
    labels, scores = zip(
        *(mixture[0] if mixture else (UNDETERMINED, 0.0) for mixture in mixtures)
    )
    return {
        "doc_id": batch["doc_id"],
        "lang_pred": labels,
        "score": scores,
        "languages": mixtures,
    }
