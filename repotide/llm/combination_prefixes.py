"""Prefix-filter signatures for set similarity: similar sets always share at least one signature.

Based on Wang et al., "Local Similarity Search for Unstructured Text" (2016). Tokens are sorted by
ascending frequency and partitioned into groups. Rare tokens are indexed individually, and groups
of more frequent tokens by k-combinations. A set that shares no signature can match at most k - 1
tokens per group, so the prefix is extended until such a set would miss too many to be similar.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import combinations

from repotide.plans.shipping import ships_with_tasks

# Document frequency limits: index tokens individually up to 8, in pairs up to 256, else in triples.
CLASS_LIMITS = (8, 256)

# Each frequency class has at most one group per this many tokens of required overlap. This keeps
# groups small and always leaves enough tokens to extend the prefix.
_TOKENS_PER_GROUP = 8
_SIGNATURE_MASK = (1 << 63) - 1


@ships_with_tasks
def signatures(
    shared: Sequence[tuple[int, int]], size: int, percent: int
) -> dict[int, int]:
    """Map each signature to the maximum overlap with a set that shares no earlier signature.

    `shared` lists (frequency, token) in ascending order for those of the set's `size` tokens that
    also occur in other sets. A pair uses the grouping of its smaller set, so signatures are
    generated for the grouping of every size that set can have.
    """
    min_overlap = _ceil_percent(size, percent)
    overlap_bounds: dict[int, int] = {}
    for level in range(
        _size_level(min_overlap, percent), _size_level(size, percent) + 1
    ):
        for signature, max_overlap in _generate_prefix(
            shared, min_overlap, groups=(1 << level) // 2
        ):
            if max_overlap > overlap_bounds.get(signature, 0):
                overlap_bounds[signature] = max_overlap
    return overlap_bounds


def _ceil_percent(size: int, percent: int) -> int:
    return -(-size * percent // 100)


def _size_level(size: int, percent: int) -> int:
    return (_ceil_percent(size, percent) // _TOKENS_PER_GROUP).bit_length()


def _generate_prefix(
    shared: Sequence[tuple[int, int]], min_overlap: int, groups: int
) -> Iterator[tuple[int, int]]:
    """Yield (signature, max overlap) pairs. Sets too small to group use only single tokens."""
    tokens_by_group: dict[tuple[int, int], list[int]] = defaultdict(list)
    max_overlap = len(shared)
    for frequency, token in shared:
        if max_overlap < min_overlap:
            return
        num_other_tokens = bisect_left(CLASS_LIMITS, frequency) if groups else 0
        group = (
            tokens_by_group[num_other_tokens, token % groups]
            if num_other_tokens
            else []
        )
        for other_tokens in combinations(group, num_other_tokens):
            yield sum(other_tokens, token) & _SIGNATURE_MASK, max_overlap
        max_overlap -= len(group) >= num_other_tokens
        group.append(token)
