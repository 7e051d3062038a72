from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from repotide.llm.mixing import (
    Recipe,
    UnreachableTargets,
    mix_sources,
    profile_documents,
    rake,
)
from tests.llm.support import make_df, generate_text
from tests.support.compare import collect_sorted_rows

TARGETS = {
    "source": {"web": 2, "books": 1, "code": 1},
    "lang": {"en": 0.6, "de": 0.4},
    "topic": {"art": 1, "law": 1},
}


@pytest.fixture(scope="module")
def profiles(spark):
    rng, size = np.random.default_rng(0), 30_000
    source = rng.choice(
        ["web", "books", "code", "spam"], size, p=[0.6, 0.15, 0.15, 0.1]
    )
    columns = {
        "doc_id": np.arange(size),
        "source": source,
        "lang": np.where(
            rng.random(size) < np.where(source == "web", 0.8, 0.5), "en", "de"
        ),
        "topic": rng.choice(["art", "law"], size, p=[0.65, 0.35]),
        "n_tokens": rng.integers(1, 500, size),
    }
    return spark.createDataFrame(pd.DataFrame(columns))


def compute_token_shares(
    mix: pd.DataFrame, dimension: str, weight_col: str
) -> dict[str, float]:
    token_counts = (mix.n_tokens * mix[weight_col]).groupby(mix[dimension]).sum()
    return (token_counts[token_counts > 0] / token_counts.sum()).to_dict()


def test_matches_target_marginals_for_all_dimensions(profiles):
    mix = mix_sources(profiles, Recipe(TARGETS, token_share=0.45)).toPandas()
    assert mix.probability.between(0, 1).all() and (mix.probability == 1).any()
    assert np.average(mix.probability, weights=mix.n_tokens) == pytest.approx(
        0.45, abs=1e-5
    )
    for dimension, weights in TARGETS.items():
        expected = {
            value: weight / sum(weights.values()) for value, weight in weights.items()
        }
        assert compute_token_shares(mix, dimension, "probability") == pytest.approx(
            expected, abs=1e-5
        )
        assert compute_token_shares(mix, dimension, "selected") == pytest.approx(
            expected, abs=0.02
        )


def test_default_targets_use_square_root_smoothing(profiles):
    mix = mix_sources(profiles, Recipe(token_share=0.2)).toPandas()
    for dimension in TARGETS:
        sqrt_counts = mix.groupby(dimension).n_tokens.sum() ** 0.5
        expected = (sqrt_counts / sqrt_counts.sum()).to_dict()
        assert compute_token_shares(mix, dimension, "probability") == pytest.approx(
            expected, abs=1e-5
        )
    assert (mix.probability > 0).all()


@pytest.mark.parametrize("dimension", ["source", "lang"])
def test_high_cardinality_dimension_has_per_value_targets(spark, dimension):
    token_counts = np.array([49_950] + [100] * 999)
    columns = {"doc_id": range(1000), "source": "web", "lang": "en", "topic": "art"}
    columns |= {dimension: [f"value{n}" for n in range(1000)], "n_tokens": token_counts}
    mix = (
        mix_sources(spark.createDataFrame(pd.DataFrame(columns)))
        .toPandas()
        .sort_values("doc_id")
    )
    target_counts = (
        token_counts.sum() / 2 * token_counts**0.5 / (token_counts**0.5).sum()
    )
    assert mix.probability.to_numpy() == pytest.approx(target_counts / token_counts)


def test_distributed_fit_matches_in_memory_fit(spark):
    tokens_by_source = {"web": 90, "books": 2, "code": 30, "spam": 10, None: 0}
    cells = [(source, lang) for source in tokens_by_source for lang in ("en", "de")]
    rows = [
        (n, source, lang, "art", tokens_by_source[source])
        for n, (source, lang) in enumerate(cells)
    ]
    df = spark.createDataFrame(rows, ["doc_id", "source", "lang", "topic", "n_tokens"])
    recipe = Recipe({"source": {**TARGETS["source"], "absent": 1}})
    distributed = dict(
        collect_sorted_rows(
            mix_sources(df, recipe, local_cells=0), "doc_id", "probability"
        )
    )
    in_memory = dict(
        collect_sorted_rows(mix_sources(df, recipe), "doc_id", "probability")
    )
    assert distributed == pytest.approx(in_memory) and {0, 1} < set(
        distributed.values()
    )


def test_source_smaller_than_target_is_fully_sampled(profiles):
    mix = mix_sources(
        profiles, Recipe({"source": {"web": 1, "books": 9}}, 0.4)
    ).toPandas()
    assert mix.probability[mix.source == "books"].min() == pytest.approx(1, abs=1e-4)
    assert np.average(mix.probability, weights=mix.n_tokens) == pytest.approx(
        0.4, abs=1e-5
    )


def test_sampling_depends_on_seed_but_not_partitioning(profiles):
    def sample_doc_ids(df, seed):
        return collect_sorted_rows(
            mix_sources(df, Recipe(seed=seed)).where("selected"), "doc_id"
        )

    assert (
        sample_doc_ids(profiles, 1)
        == sample_doc_ids(profiles.repartition(5), 1)
        != sample_doc_ids(profiles, 2)
    )


def test_raking_preserves_odds_ratio():
    category_indices = [np.array([0, 0, 1, 1]), np.array([0, 1, 0, 1])]
    sampling_rates = rake(
        np.array([50, 10, 20, 20]),
        category_indices,
        [np.array([5.0, 5.0]), np.array([4.0, 6.0])],
    )
    assert sampling_rates[0] * sampling_rates[3] == pytest.approx(
        sampling_rates[1] * sampling_rates[2]
    )


def test_warns_on_conflicting_targets():
    category_indices = np.array([0, 1])
    targets = [np.array([1.0, 5.0]), np.array([3.0, 3.0])]
    with pytest.warns(UnreachableTargets):
        sampling_rates = rake(
            np.array([9, 9]), [category_indices, category_indices], targets
        )
    assert sampling_rates == pytest.approx([1 / 3, 1 / 3])


def test_edge_case_rows(spark):
    rows = [
        (None, "no id", "en", "web"),
        (1, None, "en", "web"),
        (2, "", None, None),
        *[(3, "Gardens, gardens and flowers", "en", None)] * 2,
        (4, generate_text(1, 200_000) + " gardens" * 9000, None, "web"),
    ]
    mix = mix_sources(
        profile_documents(make_df(spark, rows)), Recipe(token_share=1)
    ).toArrow()
    assert collect_sorted_rows(mix, "doc_id", "source", "lang", "n_tokens") == [
        (None, "web", "en", 2),
        (1, "web", "en", 0),
        (2, "unknown", "unknown", 0),
        *[(3, "unknown", "en", 4)] * 2,
        (4, "web", "unknown", 209_000),
    ]
    topics = dict(collect_sorted_rows(mix, "doc_id", "topic"))
    assert topics[3] == topics[4] != topics[1] == "unknown"
    assert all(
        selected
        for n_tokens, selected in collect_sorted_rows(mix, "n_tokens", "selected")
        if n_tokens
    )


def test_empty_table(spark):
    assert mix_sources(profile_documents(make_df(spark, []))).count() == 0
