"""Sample a corpus to match target token shares by source, language and topic.

Only the three marginals are specified. Iterative proportional fitting (IPF) finds one factor per
source, language and topic, such that sampling each document with the product of its three factors
as the probability satisfies all marginals at once.
"""

from __future__ import annotations

import warnings
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repotide.llm.batches import Columns, TokenizedTexts, map_texts
from repotide.llm.corpus import select_text_columns
from repotide.llm.scratch import write_scratch_table
from repotide.operators.lookup import lookup_join
from repotide.plans.lineage import (
    materialize,
    materialize_with_row_count,
    temporary_tables,
    new_work_dir,
)
from repotide.plans.shipping import ships_with_tasks
from repotide.sources.locations import Location

DIMENSIONS = ("source", "lang", "topic")
UNKNOWN = "unknown"

_MIN_KEYWORD_LETTERS = 6
_TOLERANCE = 1e-6
_MAX_ITERATIONS = 2_000
_MAX_WEIGHT = 1e12


class UnreachableTargets(UserWarning):
    """The target marginals conflict, for example because a source has only one language."""


@dataclass(frozen=True)
class Recipe:
    """Sampling configuration for a data mix.

    `token_share` is the fraction of all tokens to sample. `targets` gives relative weights by
    dimension and value; values omitted from a listed dimension get weight 0. In a dimension without
    targets, each value's weight is its token count to the power `flattening`. A value with too few
    tokens for its weight is fully sampled, and the shortfall is redistributed to the others.
    """

    targets: Mapping[str, Mapping[str, float]] = field(default_factory=dict)
    token_share: float = 0.5
    flattening: float = 0.5
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.token_share <= 1:
            raise ValueError("token_share must be above 0 and at most 1")
        for dimension, weights in self.targets.items():
            if dimension not in DIMENSIONS or min(weights.values(), default=-1) < 0:
                raise ValueError(
                    f"targets need one of {DIMENSIONS} and weights of 0 or more"
                )


def profile_documents(documents: DataFrame, topics: int = 16) -> DataFrame:
    """Build the input to `mix_sources` for a corpus that has no token counts or topics.

    Each word counts as one token. A document's keyword is its most frequent word of at least six
    letters, and keywords are hashed into `topics` buckets; the topic is null if there is no
    keyword. Returns one row per input row. Null texts have zero tokens.
    """
    texts = select_text_columns(
        documents, F.col("source").cast("string"), F.col("lang").cast("string")
    )
    schema = "doc_id long, source string, lang string, topic string, n_tokens long"
    return map_texts(texts, partial(_profile_batch, topics=topics), schema)


def mix_sources(
    profiles: DataFrame, recipe: Recipe = Recipe(), local_cells: int = 500_000
) -> DataFrame:
    """Compute each document's sampling probability and flag the sampled documents.

    Returns `doc_id`, `source`, `lang`, `topic`, `n_tokens`, `probability` and `selected`.

    Each source, language and topic has its own target and scaling factor. Token counts are
    pre-aggregated before the shuffle into one cell per observed combination. Up to `local_cells`
    cells are fitted on the driver; larger tables use aggregations and joins, with the same result.
    Sampling uses a hash of the id and seed, so it is deterministic across runs and for duplicate
    rows, all of which are counted. If the marginals cannot all be satisfied, the result matches
    the topic marginal and an `UnreachableTargets` warning is issued.

    Null dimension values become `unknown`, null token counts become 0, and rows with a null id
    share one random draw. Other columns are ignored, and empty input returns an empty result.
    """
    labels = [
        F.coalesce(F.col(dim).cast("string"), F.lit(UNKNOWN)) for dim in DIMENSIONS
    ]
    n_tokens = F.greatest(F.col("n_tokens").cast("long"), F.lit(0))
    df = profiles.select(F.col("doc_id").cast("long"), *labels, n_tokens)
    df = materialize(df.toDF("doc_id", *DIMENSIONS, "n_tokens"))

    cells, n_cells = materialize_with_row_count(
        df.groupBy(*DIMENSIONS).agg(F.sum("n_tokens").alias("size"))
    )
    if n_cells <= local_cells:
        fitted = F.broadcast(_fit_in_memory(cells, recipe))
    else:
        fitted = _fit_distributed(cells, recipe)

    draw = F.shiftrightunsigned(F.xxhash64(F.lit(recipe.seed), "doc_id"), 11) / float(
        1 << 53
    )
    joined = lookup_join(df, fitted, DIMENSIONS)
    selected = (draw < F.col("probability")).alias("selected")
    return joined.select(*df.columns, "probability", selected)


def rake(
    sizes: np.ndarray, category_ids: Sequence[np.ndarray], targets: Sequence[np.ndarray]
) -> np.ndarray:
    """Fit per-cell sampling rates, capped at 1, so that every category reaches its target.

    Cell `n` has `sizes[n]` tokens and belongs to category `category_ids[d][n]` of dimension `d`.
    """
    weights = np.ones(len(sizes))
    for _ in range(_MAX_ITERATIONS):
        max_error = 0.0
        for ids, target in zip(category_ids, targets):
            sampled = sizes * np.minimum(weights, 1)
            marginal = np.bincount(ids, sampled, len(target))
            residual = target - marginal
            # Fully sampled cells cannot be scaled up, so uncapped cells must cover the shortfall.
            uncapped = np.bincount(ids, sampled * (weights < 1), len(target))
            base = np.where(residual > 0, uncapped, marginal)
            delta = np.divide(residual, base, out=np.zeros(len(target)), where=base > 0)
            weights = np.clip(
                weights * np.where(target > 0, 1 + delta, 0)[ids], 0, _MAX_WEIGHT
            )
            max_error = max(
                max_error, np.abs(residual).max(initial=0) / max(target.sum(), 1)
            )
        if max_error <= _TOLERANCE:
            break
    else:
        _warn_missed_target(max_error)
    return np.minimum(weights, 1)


def _fit_in_memory(cells: DataFrame, recipe: Recipe) -> DataFrame:
    """Run IPF on the driver and return `cells` with a `probability` column."""
    table = cells.toArrow().sort_by([(dim, "ascending") for dim in DIMENSIONS])
    sizes = table["size"].to_numpy()
    category_ids, available, weights = [], {}, {}
    for dim in DIMENSIONS:
        encoded = table[dim].combine_chunks().dictionary_encode()
        category_ids.append(encoded.indices.to_numpy())
        available[dim] = np.bincount(category_ids[-1], sizes)
        if configured := recipe.targets.get(dim):
            weights[dim] = np.array(
                [configured.get(key, 0) for key in encoded.dictionary.tolist()]
            )
        else:
            weights[dim] = available[dim] ** recipe.flattening
    probabilities = rake(
        sizes, category_ids, _compute_target_tokens(available, weights, recipe)
    )
    fitted = table.append_column("probability", pa.array(probabilities))
    return cells.sparkSession.createDataFrame(fitted)


def _compute_target_tokens(
    available: Mapping[str, np.ndarray],
    weights: Mapping[str, np.ndarray],
    recipe: Recipe,
) -> list[np.ndarray]:
    """Compute each category's target token count, with the same total in every dimension."""
    budget = min(
        min(recipe.token_share * tokens.sum(), tokens[weights[dim] > 0].sum())
        for dim, tokens in available.items()
    )
    return [
        _allocate_budget(budget, weights[dim], tokens)
        for dim, tokens in available.items()
    ]


def _allocate_budget(
    budget: float, weights: np.ndarray, available: np.ndarray
) -> np.ndarray:
    """Allocate `budget` in proportion to `weights`, capping each category at `available`."""
    targets = np.zeros(len(available))
    active = weights > 0
    while active.any():
        targets[active] = budget * weights[active] / weights[active].sum()
        capped = active & (targets > available)
        if not capped.any():
            break
        targets[capped] = available[capped]
        budget = budget - available[capped].sum()
        active = active & ~capped
    return targets


def _fit_distributed(cells: DataFrame, recipe: Recipe) -> DataFrame:
    """Fit like `_fit_in_memory`, but run the `rake` steps in Spark and collect only totals."""
    spark = cells.sparkSession
    targets = _build_target_tables(cells, recipe)
    cells = cells.withColumn("weight", F.lit(1.0))
    last_checkpoint = None
    for _ in range(_MAX_ITERATIONS):
        max_error = 0.0
        path = new_work_dir(spark, "sweep")
        with temporary_tables():
            for dim in DIMENSIONS:
                cells, error = _rescale_weights(cells, dim, targets[dim])
                max_error = max(max_error, error)
            cells.write.parquet(path)
        if last_checkpoint is not None:
            last_checkpoint.remove()
        cells = spark.read.schema(cells.schema).parquet(path)
        last_checkpoint = Location(spark, path)
        if max_error <= _TOLERANCE:
            break
    else:
        _warn_missed_target(max_error)
    fitted = materialize(cells.withColumn("probability", F.least("weight", F.lit(1.0))))
    last_checkpoint.remove()
    return fitted


def _rescale_weights(
    cells: DataFrame, dim: str, targets: DataFrame
) -> tuple[DataFrame, float]:
    """Rescale the cell weights to match the `targets` of one dimension.

    Returns the updated cells and the largest residual before rescaling, as a fraction of the mix.
    """
    weight, target = F.col("weight"), F.col("goal")
    sampled = F.col("size") * F.least(weight, F.lit(1.0))
    marginals = cells.groupBy(dim).agg(
        F.sum(sampled).alias("reached"),
        F.sum(F.when(weight < 1, sampled)).alias("growing"),
    )
    categories = write_scratch_table(marginals.join(targets, dim))
    residual = target - F.col("reached")
    base = F.when(residual > 0, F.col("growing")).otherwise(F.col("reached"))
    factor = F.when(
        target > 0, 1 + F.coalesce(F.try_divide(residual, base), F.lit(0))
    ).otherwise(0)
    scaled = lookup_join(cells, categories, [dim]).withColumn(
        "weight", F.least(weight * factor, F.lit(_MAX_WEIGHT))
    )
    error = categories.agg(
        F.max(F.abs(residual)) / F.greatest(F.sum(target), F.lit(1))
    ).first()[0]
    return write_scratch_table(scaled.select(*cells.columns)), error


def _build_target_tables(cells: DataFrame, recipe: Recipe) -> dict[str, DataFrame]:
    """Build one table per dimension with each value's target token count in `goal`.

    This is the distributed equivalent of `_compute_target_tokens`.
    """
    available, tables, budgets = F.col("available"), {}, []
    for dim in DIMENSIONS:
        categories = cells.groupBy(dim).agg(
            F.sum("size").cast("double").alias("available")
        )
        if configured := recipe.targets.get(dim):
            weights = pa.table(
                {dim: list(configured), "weight": list(map(float, configured.values()))}
            )
            categories = categories.join(
                cells.sparkSession.createDataFrame(weights), dim, "left"
            )
        else:
            categories = categories.withColumn("weight", available**recipe.flattening)
        tables[dim] = write_scratch_table(categories.fillna({"weight": 0.0}))
        eligible_tokens = F.sum(F.when(F.col("weight") > 0, available).otherwise(0))
        budgets += (
            tables[dim]
            .agg(recipe.token_share * F.sum(available), eligible_tokens)
            .first()
        )
    return {
        dim: _allocate_budget_distributed(min(budgets), table)
        for dim, table in tables.items()
    }


def _allocate_budget_distributed(budget: float, categories: DataFrame) -> DataFrame:
    """Allocate `budget` by raising the tokens per unit weight until no more categories are capped.

    This is the distributed equivalent of `_allocate_budget`.
    """
    available = F.col("available")
    weight = F.col("weight")
    rate = 0.0
    while True:
        capped = weight * rate > available
        remaining = budget - F.sum(F.when(capped, available).otherwise(0))
        new_rate = categories.agg(
            F.try_divide(remaining, F.sum(F.when(~capped, weight)))
        ).first()[0]
        if new_rate is None or new_rate <= rate:
            return categories.withColumn(
                "goal", F.least(weight * rate, available)
            ).drop("weight")
        rate = new_rate


def _warn_missed_target(error: float) -> None:
    warnings.warn(
        f"a target is missed by {error:.2%} of the mix", UnreachableTargets, 4
    )


@ships_with_tasks
def _profile_batch(batch: pa.RecordBatch, topics: int) -> Columns:
    words = TokenizedTexts.of(batch["text"])
    normalized = words.folded(r"\PL+")
    hashes = normalized.hashes()
    is_long = (
        pc.utf8_length(normalized.vocabulary).to_numpy()[normalized.ids]
        >= _MIN_KEYWORD_LETTERS
    )

    def assign_topic(start: int, stop: int) -> str | None:
        keywords, counts = np.unique(
            hashes[start:stop][is_long[start:stop]], return_counts=True
        )
        return f"topic{keywords[counts.argmax()] % topics}" if len(keywords) else None

    return {
        **{name: batch[name] for name in ("doc_id", "source", "lang")},
        "topic": [assign_topic(*span) for span in normalized.spans()],
        "n_tokens": np.diff(words.offsets),
    }
