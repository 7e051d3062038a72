"""Exact similarity search for text windows with high shingle overlap with a passage."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Sequence

import numpy as np

from repotide.plans.shipping import ships_with_tasks

_FILTER_CELLS = 1 << 20


@ships_with_tasks
class ShingleIndex:
    """Prefix-filtering index that finds every window that may reach `min_similarity` to a passage.

    A matching window contains at least that fraction of the passage's shingles. If at most k can be
    missing, it must contain one of any k + 1, so only the k + 1 rarest across passages are indexed.
    """

    def __init__(self, passages: Sequence[np.ndarray], min_similarity: float) -> None:
        self._sizes = [len(passage) for passage in passages]
        self._owners: dict[int, list[int]] = defaultdict(list)
        counts = Counter(
            shingle for passage in passages for shingle in passage.tolist()
        )
        for passage_idx, passage in enumerate(passages):
            max_missing = len(passage) - int(min_similarity * len(passage))
            for shingle in set(
                sorted(passage.tolist(), key=counts.get)[: max_missing + 1]
            ):
                self._owners[shingle].append(passage_idx)
        self._occupied = np.zeros(_FILTER_CELLS, bool)
        self._occupied[_filter_cell_indices(np.fromiter(self._owners, np.uint64))] = (
            True
        )

    def search(self, text: np.ndarray) -> dict[int, list[range]]:
        """Return ranges of candidate window start positions, keyed by passage index."""
        candidates: dict[int, list[range]] = {}
        positions = self._occupied[_filter_cell_indices(text)].nonzero()[0]
        for position, shingle in zip(positions.tolist(), text[positions].tolist()):
            for passage_idx in self._owners.get(shingle, ()):
                ranges = candidates.setdefault(passage_idx, [])
                start = max(position - self._sizes[passage_idx] + 1, 0)
                if ranges and start <= ranges[-1].stop:
                    start = ranges.pop().start
                ranges.append(range(start, position + 1))
        return candidates


def find_best_window_start(text: np.ndarray, passage: np.ndarray, starts: range) -> int:
    """Return the first of `starts` whose window has the highest Jaccard similarity to `passage`.

    Windows are truncated at the end of the text.
    """
    size = len(passage)
    shingles = text[starts.start : starts.stop + size].tolist()
    missing_counts = Counter(passage.tolist())
    overlap = (missing_counts & Counter(shingles[:size])).total()
    missing_counts.subtract(shingles[:size])
    similarities = []
    for offset, outgoing in enumerate(shingles[: len(starts)]):
        similarities.append(
            overlap / (min(size, len(shingles) - offset) + size - overlap)
        )
        missing_counts[outgoing] += 1
        overlap -= missing_counts[outgoing] > 0
        if offset + size < len(shingles):
            incoming = shingles[offset + size]
            overlap += missing_counts[incoming] > 0
            missing_counts[incoming] -= 1
    return starts[similarities.index(max(similarities))]


def _filter_cell_indices(shingles: np.ndarray) -> np.ndarray:
    return shingles.view(np.int64) & (_FILTER_CELLS - 1)
