"""Counters that survive restarts."""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from repotide.sinks.dataset import Dataset
from repotide.sources.locations import Location

logger = logging.getLogger(__name__)


class Counters:
    """A small set of named job counters, logged and stored per batch under `OUTPUT/counters`.

    A replayed batch is not counted again, so unlike accumulators the totals are exact.
    """

    def __init__(self, spark: SparkSession, output: str) -> None:
        schema = "counter string, value bigint"
        self._dataset = Dataset(spark, f"{output}/counters", schema, "json")

    def add(self, step: str, batch: str, counts: Mapping[str, int]) -> None:
        """Record the `counts` of one job `step` for `batch`."""
        logger.info("%s, batch %s: %s", step, batch, dict(counts))
        json_lines = "".join(
            json.dumps({"counter": name, "value": value}) + "\n"
            for name, value in counts.items()
        )

        def write_counts(batch_dir: str) -> None:
            Location(self._dataset.spark, f"{batch_dir}/counts.json").write_text(
                json_lines
            )

        self._dataset.publish(f"{step}-{batch}", write_counts)

    def totals(self) -> dict[str, int]:
        """Return each counter's total across all batches and runs."""
        sums = self._dataset.read().groupBy("counter").agg(F.sum("value"))
        return dict(sorted(sums.collect()))


def print_counters(spark: SparkSession, output: str) -> None:
    """Print the current counter totals in a job's output directory as JSON."""
    print(json.dumps(Counters(spark, output).totals(), indent=2))
