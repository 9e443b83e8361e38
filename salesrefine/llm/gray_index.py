"""A hierarchical Hamming-distance index over fingerprints in Gray code order. Runs on executors.

Tang et al., "Efficient Processing of Hamming-Distance-Based Similarity-Search Queries Over MapReduce" (EDBT 2015).
Neighbours in Gray code order share many bits. Each internal node stores the bits common to all fingerprints in its
subtree, so those bits are compared once, and node pairs that already exceed the distance threshold are pruned.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

# Node pairs are expanded depth-first in batches of this size, which bounds memory even with many near-duplicates.
PAIRS_PER_STEP = 1 << 15


class Level(NamedTuple):
    """The nodes at one tree level. All fingerprints under a node match its ``pattern`` on the bits set in ``mask``."""

    mask: np.ndarray
    pattern: np.ndarray
    first_group: np.ndarray
    last_group: np.ndarray

    def parents(self) -> "Level":
        """Build the parent level, where node i holds the bits common to nodes 2i and 2i + 1."""
        left = np.arange(0, len(self.mask), 2)
        right = np.minimum(left + 1, len(self.mask) - 1)
        mask = (
            self.mask[left]
            & self.mask[right]
            & ~(self.pattern[left] ^ self.pattern[right])
        )
        return Level(
            mask,
            self.pattern[left] & mask,
            self.first_group[left],
            self.last_group[right],
        )


def find_hamming_pairs(
    fingerprints: np.ndarray, groups: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield batches of index pairs (i, j), i < j, in the same group and within Hamming distance ``max_distance``.

    Fingerprints must be unsigned and sorted by group, and should be in Gray code order within each group.
    """
    levels = [Level(~np.zeros_like(fingerprints), fingerprints, groups, groups)]
    while len(levels[-1].mask) > 1:
        levels.append(levels[-1].parents())
    root = np.zeros(1, np.int64)
    stack = (
        [(len(levels) - 1, root, root, np.zeros(1, np.uint8))]
        if len(levels) > 1
        else []
    )
    while stack:
        height, left, right, distances = stack.pop()
        parent_level = levels[height]
        level = levels[height - 1]
        compared_bits = parent_level.mask[left] & parent_level.mask[right]
        left, right = (2 * left[:, None] + [0, 0, 1, 1]).ravel(), (
            2 * right[:, None] + [0, 1, 0, 1]
        ).ravel()
        valid_pairs = np.flatnonzero(
            (left < right if height == 1 else left <= right) & (right < len(level.mask))
        )
        left, right, parent = left[valid_pairs], right[valid_pairs], valid_pairs // 4
        new_bits = level.mask[left] & level.mask[right] & ~compared_bits[parent]
        distances = distances[parent] + np.bitwise_count(
            (level.pattern[left] ^ level.pattern[right]) & new_bits
        )
        candidates = np.flatnonzero(
            (distances <= max_distance)
            & (level.last_group[left] >= level.first_group[right])
        )
        if height == 1:
            yield left[candidates], right[candidates]
        else:
            batches = (
                candidates[offset : offset + PAIRS_PER_STEP]
                for offset in range(0, len(candidates), PAIRS_PER_STEP)
            )
            stack.extend(
                (height - 1, left[batch], right[batch], distances[batch])
                for batch in batches
            )


def find_component_roots(
    size: int, pairs: Iterable[tuple[np.ndarray, ...]]
) -> np.ndarray:
    """Return the smallest index in each node's connected component, given ``size`` nodes and ``pairs`` as edges."""
    roots = np.arange(size)
    for left, right in pairs:
        while (is_unmerged := roots[left] != roots[right]).any():
            left = roots[left[is_unmerged]]
            right = roots[right[is_unmerged]]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while ((grandparents := roots[roots]) != roots).any():
                roots = grandparents
    return roots
