"""Sliding-window SimHash fingerprints and a Hamming distance index."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from repotide.plans.shipping import ships_with_tasks

_BIT_PLANES = 6
MAX_WINDOW = (1 << _BIT_PLANES) - 1

_NUM_BLOCKS = 4
_BLOCK_VALUES = np.arange(1 << 16, dtype=np.uint16)
# Mask over four consecutive bytes: selects bit 0 of the first, bit 1 of the second, and so on.
_OWN_BLOCK_BITS = np.array([1, 2, 4, 8], np.uint8).view(np.uint32)[0]


@ships_with_tasks
def simhash(features: np.ndarray) -> np.uint64:
    """Return a fingerprint of the bits set in more than half of the 64-bit `features`."""
    bit_counts = np.unpackbits(features.view(np.uint8).reshape(-1, 8), axis=1).sum(
        axis=0
    )
    return np.packbits(2 * bit_counts > len(features)).view(np.uint64)[0]


def compute_window_simhashes(
    features: np.ndarray, num_windows: int, max_size: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each size up to `max_size` with the `simhash` of the first `num_windows` windows.

    A window's 64 counters are bit-sliced across six words, so one operation updates them all. Each
    holds its set-bit count minus half the window size, biased so that its top bit is the majority
    vote. The yielded array is reused for the next size.
    """
    planes = np.full((_BIT_PLANES, num_windows), ~np.uint64(0))
    planes[-1] = 0
    *lower_planes, top_plane = planes
    carry, next_carry = np.empty((2, num_windows), np.uint64)
    for size in range(1, max_size + 1):
        incoming = features[size - 1 : size - 1 + num_windows]
        if size % 2:
            carry[:] = incoming
            for plane in lower_planes:
                np.bitwise_and(plane, carry, out=next_carry)
                plane ^= carry
                carry, next_carry = next_carry, carry
        else:
            np.invert(incoming, out=carry)
            for plane in lower_planes:
                plane ^= carry
                carry &= plane
        top_plane ^= carry
        yield size, top_plane


class HammingIndex:
    """Finds every stored fingerprint within `radius` bits of a query (Norouzi et al., 2012).

    A match differs by at most `radius // 4` bits in at least one of its four blocks, so each block
    is indexed under every value within that Hamming distance.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int) -> None:
        self._fingerprints = fingerprints
        self._radius = radius
        flip_masks = _BLOCK_VALUES[
            np.bitwise_count(_BLOCK_VALUES) <= radius // _NUM_BLOCKS
        ]
        values = (fingerprints.view(np.uint16)[:, None] ^ flip_masks).ravel()
        fingerprint_idx, blocks = np.divmod(
            np.arange(len(values)) // len(flip_masks), _NUM_BLOCKS
        )
        keys = blocks << 16 | values
        order = np.argsort(keys)
        self._keys = keys[order].astype(np.int32)
        self._owners = fingerprint_idx[order].astype(np.int32)
        self._blocks_with = np.zeros(len(_BLOCK_VALUES), np.uint8)
        np.bitwise_or.at(self._blocks_with, values, (1 << blocks).astype(np.uint8))

    def search(self, queries: np.ndarray) -> set[tuple[int, int]]:
        """Return the (query index, fingerprint index) pairs within the Hamming radius."""
        values = queries.view(np.uint16)
        occupied = (
            self._blocks_with.take(values, mode="wrap").view(np.uint32)
            & _OWN_BLOCK_BITS
        )
        hits = np.flatnonzero(occupied.view(np.uint8) != 0)
        keys = ((hits & _NUM_BLOCKS - 1) << 16 | values[hits]).astype(np.int32)
        starts = self._keys.searchsorted(keys)
        stops = self._keys.searchsorted(keys, "right")
        counts = stops - starts
        entries = np.repeat(stops - counts.cumsum(), counts) + np.arange(counts.sum())
        query_idx = np.repeat(hits // _NUM_BLOCKS, counts)
        fingerprint_idx = self._owners[entries]
        is_match = (
            np.bitwise_count(queries[query_idx] ^ self._fingerprints[fingerprint_idx])
            <= self._radius
        )
        return set(
            zip(query_idx[is_match].tolist(), fingerprint_idx[is_match].tolist())
        )
