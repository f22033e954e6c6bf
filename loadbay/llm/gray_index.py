"""In-memory Gray-order hierarchical index over 64-bit fingerprints, used within a single task.

Neighbours in Gray order differ in few of their leading bits, so consecutive fingerprints share a masked bit
pattern. Each internal node stores the pattern common to its two children, and masks only gain bits with depth.
If two nodes' patterns differ in a bit, every fingerprint in one subtree differs in that bit from every fingerprint
in the other. This lower bound on the Hamming distance grows during descent, and once it exceeds the radius, the
pair of subtrees is pruned.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

PAIR_BATCH_SIZE = 1 << 16
GRAY_SHIFTS = (1, 2, 4, 8, 16, 32)

Pairs = tuple[np.ndarray, np.ndarray]


class _TreeLevel(NamedTuple):
    """Nodes at one tree level. `mask` marks the bits common to each subtree, and `pattern` holds their values."""

    pattern: np.ndarray
    mask: np.ndarray
    first_child: np.ndarray | None = None
    has_second_child: np.ndarray | None = None


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return the rank of each unsigned 64-bit code in the reflected Gray code sequence."""
    for shift in GRAY_SHIFTS:
        codes = codes ^ (codes >> np.uint64(shift))
    return codes


class GrayForest:
    """A forest with one tree per fingerprint set, supporting a vectorized search over all sets at once."""

    def __init__(self, fingerprints: np.ndarray, tree_sizes: np.ndarray):
        """Build the forest from concatenated sets of unsigned `fingerprints`. Every set must be non-empty."""
        tree_ids = np.repeat(np.arange(len(tree_sizes)), tree_sizes)
        self._leaf_order = np.lexsort((gray_rank(fingerprints), tree_ids))
        self._levels = [
            _TreeLevel(
                fingerprints[self._leaf_order], np.full(len(tree_ids), ~np.uint64(0))
            )
        ]
        while len(tree_ids) > len(tree_sizes):
            children = self._levels[-1]
            first = np.flatnonzero(
                (np.arange(len(tree_ids)) - np.searchsorted(tree_ids, tree_ids)) % 2
                == 0
            )
            last = np.append(first[1:], len(tree_ids)) - 1
            mask = (
                children.mask[first]
                & children.mask[last]
                & ~(children.pattern[first] ^ children.pattern[last])
            )
            self._levels.append(
                _TreeLevel(children.pattern[first] & mask, mask, first, last > first)
            )
            tree_ids = tree_ids[first]
        self.n_compared = 0

    def near_pairs(
        self, left_trees: np.ndarray, right_trees: np.ndarray, radius: int
    ) -> Iterator[Pairs]:
        """Yield bounded batches of index pairs for all fingerprints within `radius` bits across each pair of trees.

        A tree may be paired with itself; otherwise the left tree must have the lower index.
        """
        stack = [(len(self._levels) - 1, left_trees, right_trees)]
        while stack:
            height, left, right = stack.pop()
            level = self._levels[height]
            diff_bits = (
                (level.pattern[left] ^ level.pattern[right])
                & level.mask[left]
                & level.mask[right]
            )
            within_radius = np.bitwise_count(diff_bits) <= radius
            self.n_compared += len(within_radius)
            left = left[within_radius]
            right = right[within_radius]
            if height == 0:
                yield self._leaf_order[left[left != right]], self._leaf_order[
                    right[left != right]
                ]
                continue
            left, right = _expand_child_pairs(level, left, right)
            for start in range(0, len(left), PAIR_BATCH_SIZE):
                stack.append(
                    (
                        height - 1,
                        left[start : start + PAIR_BATCH_SIZE],
                        right[start : start + PAIR_BATCH_SIZE],
                    )
                )


def _expand_child_pairs(
    level: _TreeLevel, left: np.ndarray, right: np.ndarray
) -> Pairs:
    left_child = level.first_child[left]
    right_child = level.first_child[right]
    left_has_second = level.has_second_child[left]
    right_has_second = level.has_second_child[right]
    needs_cross_pair = left_has_second & (left != right)
    both_have_second = left_has_second & right_has_second
    return (
        np.concatenate(
            [
                left_child,
                left_child[right_has_second],
                left_child[needs_cross_pair] + 1,
                left_child[both_have_second] + 1,
            ]
        ),
        np.concatenate(
            [
                right_child,
                right_child[right_has_second] + 1,
                right_child[needs_cross_pair],
                right_child[both_have_second] + 1,
            ]
        ),
    )


def label_components(n_nodes: int, edge_batches: Iterable[Pairs]) -> np.ndarray:
    """Label each node with the smallest node id in its connected component. Edges are streamed to bound memory."""
    root = np.arange(n_nodes)
    for left, right in edge_batches:
        while (needs_merge := root[left] != root[right]).any():
            left = root[left[needs_merge]]
            right = root[right[needs_merge]]
            np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(next_root := root[root], root):
                root = next_root
    return root
