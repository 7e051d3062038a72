"""Weighted PageRank with a configurable convergence tolerance.

Teleportation and dangling nodes both distribute score uniformly. The scores are therefore
proportional to the solution of x = 1 + damping * P x, which needs no global sum between iterations.
Power iteration only shrinks the error by a factor of `damping` per shuffle, so iterations run in
cycles, each ending with the best linear combination of its iterates (reduced rank extrapolation).
This needs fewer than half the shuffles. The driver collects only a small matrix of dot products.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repotide.operators.grouping import union_all
from repotide.operators.lookup import shuffle_lookup_join
from repotide.plans.lineage import materialize, materialize_with_row_count, reopened
from repotide.session import clone_session, get_shuffle_partitions

CYCLE_STEPS = 12
MAX_CYCLES = 200
MAX_LINKS_PER_TASK = 20_000

_VERTEX_KEY = ["node", "relay"]
_TARGET_KEY = ["to_node", "to_relay"]


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-8,
    task_links: int = MAX_LINKS_PER_TASK,
) -> DataFrame:
    """Compute the PageRank `score` of each `node` in the edges (`source`, `target`, `weight`).

    Scores sum to 1. Iteration stops when no score's next relative change would exceed `tolerance`.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    spark = edges.sparkSession
    links, num_links = materialize_with_row_count(
        _build_links(edges, damping, task_links)
    )
    # Iterations have the same size and no skew, so adaptive replanning would only add overhead.
    static_plan_conf = {
        "spark.sql.adaptive.enabled": "false",
        # Spark underestimates the materialized links and would broadcast them repeatedly per cycle.
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": str(
            min(get_shuffle_partitions(spark), 1 + num_links // task_links)
        ),
    }
    links = reopened(links, clone_session(spark, static_plan_conf))

    is_node = F.col("relay") == 0
    state = links.filter(F.col("keep") > 0).select(
        *_VERTEX_KEY, F.lit(0.0), is_node.cast("double")
    )
    estimate = F.when(is_node, F.col("score") + F.col("residual"))
    relative_error = F.abs("residual") / F.greatest("score", F.lit(1.0))
    for _ in range(MAX_CYCLES):
        iterates = materialize(
            _propagate_residuals(state.toDF(*_VERTEX_KEY, "score", "residual_0"), links)
        )
        extrapolated_cols = [*_VERTEX_KEY, *_extrapolate(iterates)]
        state = iterates.select(extrapolated_cols)
        max_error, total_score = state.agg(
            F.max(relative_error), F.sum(estimate)
        ).first()
        if max_error is None or max_error <= tolerance:
            scores = reopened(iterates, spark).select(extrapolated_cols).filter(is_node)
            return scores.select("node", (estimate / F.lit(total_score)).alias("score"))
    raise ArithmeticError(f"PageRank did not reach the tolerance {tolerance}")


def _build_links(edges: DataFrame, damping: float, task_links: int) -> DataFrame:
    """Build transition links weighted by `flow`, plus `keep` self-loops that preserve vertex state.

    A node with more than `task_links` outgoing edges passes its residual to numbered relay vertices
    that split those edges. This removes join skew without changing the solution.
    """
    sources = edges.groupBy("source").agg(
        F.sum("weight").alias("outgoing"),
        F.ceil(F.count("*") / task_links).alias("relays"),
    )
    has_relays = F.col("relays") > 1
    no_relay = F.lit(0)
    transitions = shuffle_lookup_join(edges, sources, ["source"]).select(
        "source",
        F.when(has_relays, 1 + F.pmod(F.hash("target"), "relays")).otherwise(no_relay),
        "target",
        no_relay,
        damping * F.col("weight") / F.col("outgoing"),
    )
    relays = sources.filter(has_relays).select(
        "source", F.explode(F.sequence(F.lit(1), "relays")).alias("relay")
    )
    relay_links = relays.select("source", no_relay, "source", "relay", F.lit(1.0))
    nodes = edges.select(F.explode(F.array("source", "target")), no_relay).distinct()
    self_loops = nodes.union(relays).select("*", "*", F.lit(1.0))
    flows = transitions.union(relay_links).toDF(*_VERTEX_KEY, *_TARGET_KEY, "flow")
    return union_all(
        [flows, self_loops.toDF(*_VERTEX_KEY, *_TARGET_KEY, "keep")]
    ).fillna(0, ["flow", "keep"])


def _propagate_residuals(state: DataFrame, links: DataFrame) -> DataFrame:
    """Propagate residuals for one cycle, adding a `residual_<n>` column per iteration.

    All iterations run in a single query, so the links are shuffled once and reused.
    """
    target_cols = [
        F.col(name).alias(alias) for name, alias in zip(_TARGET_KEY, _VERTEX_KEY)
    ]
    for step in range(CYCLE_STEPS):
        state_cols = [
            F.expr(f"sum({name} * keep) as {name}")
            for name in state.columns[len(_VERTEX_KEY) :]
        ]
        next_residual = F.expr(f"sum(residual_{step} * flow) as residual_{step + 1}")
        state = (
            links.join(state, _VERTEX_KEY)
            .groupBy(*target_cols)
            .agg(*state_cols, next_residual)
        )
    return state


def _extrapolate(iterates: DataFrame) -> list[Column]:
    """Return `score` and `residual` for the combination of iterates that minimizes the residual."""
    residuals = [f"residual_{step}" for step in range(CYCLE_STEPS + 1)]
    deltas = [f"({before} - {after})" for before, after in pairwise(residuals)]
    dot_products = (
        iterates.select(
            "*", F.posexplode(F.array(*map(F.expr, deltas))).alias("step", "gain")
        )
        .groupBy("step")
        .agg(*[F.expr(f"sum(gain * {term})") for term in [*deltas, residuals[-1]]])
    )
    system = np.zeros((CYCLE_STEPS, CYCLE_STEPS + 1))
    for step, *row in dot_products.collect():
        system[step] = row
    # Unit weights are equivalent to power iteration; least squares can only improve on them.
    weights = 1 + np.linalg.lstsq(system[:, :-1], system[:, -1], rcond=1e-14)[0]

    def weighted_sum_sql(terms: list[str]) -> str:
        return " + ".join(
            f"{weight:.17e}D * {term}" for weight, term in zip(weights, terms)
        )

    return [
        F.expr(f"score + {weighted_sum_sql(residuals)} as score"),
        F.expr(f"residual_0 - ({weighted_sum_sql(deltas)}) as residual"),
    ]
