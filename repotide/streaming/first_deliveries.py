"""Keep the earliest delivery per key from a backlog read in bounded, unordered batches."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repotide.functions.events import ARRIVAL_ORDER
from repotide.operators.grouping import first_per_key, union_all
from repotide.plans.lineage import materialize, temporary_tables
from repotide.sinks.dataset import Dataset
from repotide.streaming.deduplication import deduplicate_by_order
from repotide.streaming.runner import Step


class FirstDeliveryDeduplicator:
    """Passes the earliest of the `deliveries` per key, plus all null-key rows, to `publish`.

    Any backlog file may contain a key's first delivery, so `intake` stages each micro-batch under
    `state`, with a marker for each row that became the earliest for its key. Once the backlog is
    read, `advance` publishes new keys batch by batch, each with its earliest row so far. A key is
    never republished, even if an earlier delivery is found later.

    The state store holds only keys and arrival order, and no step reads previously published rows.
    `publish` must be idempotent, ignoring batch IDs it has already seen.
    """

    def __init__(
        self,
        deliveries: DataFrame,
        keys: Sequence[str],
        publish: Callable[[DataFrame, str], None],
        state: str,
    ) -> None:
        self._keys, self._publish = list(keys), publish
        self._has_key = F.least(F.lit(True), *[F.col(key).isNotNull() for key in keys])
        arrivals = deliveries.filter(self._has_key).select(*keys, *ARRIVAL_ORDER)
        # `displaces` is null for delivery rows and true or false for marker rows.
        with_markers = union_all(
            [deliveries, deduplicate_by_order(arrivals, keys, ARRIVAL_ORDER)]
        )
        self._held = Dataset(
            with_markers.sparkSession, f"{state}/held", with_markers.schema
        )
        self._published = Dataset(
            with_markers.sparkSession, f"{state}/published", with_markers.schema
        )
        self.intake = Step("deliveries", with_markers, self._held.append)

    def advance(self, end_of_input: bool) -> None:
        """Publish all staged batches, regardless of `end_of_input`."""
        last_published = max(self._published.batches(), default="")
        pending = [
            batch_id for batch_id in self._held.batches() if batch_id > last_published
        ]
        replacements = None
        if len(pending) > 1:
            candidates = self._leaders(pending[1:], displaces=True)
            replacements = materialize(
                first_per_key(candidates, self._keys, ARRIVAL_ORDER)
            )
        for batch_id in pending:
            with temporary_tables():
                self._publish(self._firsts(batch_id, replacements), batch_id)
            self._published.mark(batch_id)
            self._held.discard_own_batch(batch_id)

    def _firsts(self, batch_id: str, replacements: DataFrame | None) -> DataFrame:
        """Return a batch's null-key rows and one row per new key, preferring `replacements`."""
        new_rows = self._leaders([batch_id], displaces=False).dropDuplicates(
            list(ARRIVAL_ORDER)
        )
        keyed_dfs = [new_rows]
        if replacements is not None:
            keyed_dfs = [
                new_rows.join(replacements, self._keys, "anti"),
                replacements.join(new_rows, self._keys, "semi"),
            ]
        null_key_rows = (
            self._held.read([batch_id]).filter(~self._has_key).drop("displaces")
        )
        return union_all([null_key_rows, *keyed_dfs])

    def _leaders(self, batch_ids: Sequence[str], displaces: bool) -> DataFrame:
        """Return the full rows for matching markers, joining on arrival order to avoid skew."""
        staged = self._held.read(batch_ids)
        markers = staged.filter(F.col("displaces") == displaces).select(*ARRIVAL_ORDER)
        deliveries = staged.filter(F.col("displaces").isNull() & self._has_key).drop(
            "displaces"
        )
        return deliveries.join(markers, list(ARRIVAL_ORDER), "semi")
