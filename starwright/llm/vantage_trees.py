"""Vantage-point trees for finding all pairs of 64-bit fingerprints within a Hamming radius.

Each node partitions fingerprints by their distance from a vantage point. By the triangle
inequality, two fingerprints within `overlap` of each other differ by at most `overlap` in that
distance. If the branches overlap by that much, every such pair shares a branch, and no comparisons
across branches are needed (Yianilos, 1993).

Distances between unrelated fingerprints concentrate around 32, so an overlap of 3 would replicate
29% of them at every level. However, for any division of the bits into two halves, a close pair
differs by at most half the radius on one of them. The root therefore forks into one tree per half,
where the overlap is 1 and replicates 14%, so the work for n fingerprints grows as n^1.2 instead of
n^1.6. A cluster that agrees on the current half forks again on the bits in which it still differs.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

LEAF_SIZE = 256
SPLIT_SAMPLE_SIZE = 1024
VANTAGE_CANDIDATES = 3

# Thresholds on the fraction of a node's pairs left in its branches after a split. A good split ends
# the search early, a fair split justifies a fork, and a useful split is just worth making.
GOOD_SPLIT = 0.7
FAIR_SPLIT = 0.82
USEFUL_SPLIT = 0.95


class Split(NamedTuple):
    """Two overlapping ranges of distance from `vantage`, measured on the bits of `mask`."""

    vantage: int
    mask: int
    inner_max: int
    outer_min: int

    def sides(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return boolean masks for the inner and outer branches. A point may be in both."""
        distances = np.bitwise_count((points ^ self.vantage) & self.mask)
        return distances <= self.inner_max, distances >= self.outer_min


# Sends every point to both branches.
_FORK = Split(0, 0, 0, 0)


class _Node(NamedTuple):
    """A node covering its members' close pairs that are within half the radius on bitmask `half`.

    The root's `half` is zero, so it covers all pairs.
    """

    number: int
    members: np.ndarray
    half: int
    split: Split | None
    inner_child: int


class ShardTree:
    """The top levels of the tree, built from a sample. Each leaf is a shard for a task to search.

    The sample only affects shard balance. In any tree, every close pair shares at least one shard.
    """

    def __init__(self, sample: np.ndarray, radius: int, leaf_size: int) -> None:
        nodes = sorted(
            node._replace(members=None)
            for node in _build_tree(sample, 0, radius, leaf_size)
        )
        self._radius = radius
        self._halves = np.array([node.half for node in nodes], np.uint64)
        self._splits = np.array([node.split or _FORK for node in nodes], np.uint64)
        self._inner_child = np.array(
            [node.inner_child if node.split else 0 for node in nodes]
        )

    def route(self, points: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield parallel arrays of shard ids and their points, one tree level at a time."""
        nodes = np.zeros(len(points), np.int64)
        while len(points):
            is_leaf = self._inner_child[nodes] == 0
            yield nodes[is_leaf], points[is_leaf]
            nodes, points = nodes[~is_leaf], points[~is_leaf]
            inner, outer = Split(*self._splits[nodes].T).sides(points)
            children = self._inner_child[nodes]
            nodes = np.concatenate([children[inner], children[outer] + 1])
            points = np.concatenate([points[inner], points[outer]])

    def first_reachable(self, shard: int, points: np.ndarray) -> np.ndarray:
        """Return the lowest index in each point's connected component within a shard.

        Close pairs are merged with union-find as they are found, so memory use stays linear in the
        number of points even for a dense cluster.
        """
        parents = np.arange(len(points))
        for node in _build_tree(
            points, int(self._halves[shard]), self._radius, LEAF_SIZE
        ):
            if node.split is None:
                for left, right in _find_close_pairs(
                    points[node.members], self._radius
                ):
                    _union_components(parents, node.members[left], node.members[right])
        return _find_roots(parents, np.arange(len(points)))


def _build_tree(
    points: np.ndarray, mask: int, radius: int, leaf_size: int
) -> Iterator[_Node]:
    """Yield the nodes of a tree in depth-first order. Siblings get consecutive ids."""
    stack = [(0, np.arange(len(points)), mask)]
    next_id = 1
    while stack:
        node_id, members, mask = stack.pop()
        split, child_masks = None, (mask, mask)
        if len(members) > leaf_size:
            sample = points[members[:: len(members) // SPLIT_SAMPLE_SIZE + 1]]
            split = _find_best_split(sample, mask, radius // 2, USEFUL_SPLIT)
            if split is None:
                child_masks = _halves(sample)
                # A fork doubles the work, so non-root nodes require better splits to justify one.
                threshold = FAIR_SPLIT if mask else USEFUL_SPLIT
                if all(
                    _find_best_split(sample, child_mask, radius // 2, threshold)
                    for child_mask in child_masks
                ):
                    split = _FORK
        yield _Node(node_id, members, mask, split, next_id)
        if split:
            branches = (members[side] for side in split.sides(points[members]))
            stack += zip((next_id, next_id + 1), branches, child_masks)
            next_id += 2


def _find_best_split(
    sample: np.ndarray, mask: int, overlap: int, threshold: float
) -> Split | None:
    """Return the split leaving the lowest fraction of pairs, or None if not below `threshold`."""
    best = None
    for vantage in sample[
        len(sample) // 7 :: len(sample) // VANTAGE_CANDIDATES + 1
    ].tolist():
        distances = np.bitwise_count((sample ^ vantage) & mask)
        cdf = np.bincount(distances, minlength=65 + overlap).cumsum() / len(sample)
        pair_fractions = cdf[overlap:] ** 2 + (1 - cdf[:65]) ** 2
        cutoff = int(pair_fractions.argmin())
        if pair_fractions[cutoff] < threshold:
            best = Split(vantage, mask, cutoff + overlap, cutoff + 1)
            threshold = pair_fractions[cutoff]
        if threshold <= GOOD_SPLIT:
            break
    return best


def _halves(points: np.ndarray) -> tuple[int, int]:
    """Return two complementary bitmasks, assigning bits alternately from most to least balanced."""
    bit_frequencies = (points[:, None] >> np.arange(64, dtype=np.uint64) & 1).mean(
        axis=0
    )
    bits = np.argsort(np.abs(bit_frequencies - 0.5), stable=True).tolist()
    return sum(1 << bit for bit in bits[::2]), sum(1 << bit for bit in bits[1::2])


def _find_close_pairs(
    points: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for start in range(0, len(points), LEAF_SIZE):
        batch = points[start : start + LEAF_SIZE]
        is_close = np.bitwise_count(batch[:, None] ^ points[start:]) <= radius
        if np.count_nonzero(is_close) > len(batch):
            left, right = np.nonzero(is_close)
            yield left + start, right + start


def _union_components(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    while len(left):
        left = _find_roots(parents, left)
        right = _find_roots(parents, right)
        disjoint = left != right
        left, right = (
            np.minimum(left, right)[disjoint],
            np.maximum(left, right)[disjoint],
        )
        np.minimum.at(parents, right, left)


def _find_roots(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    roots = parents[nodes]
    while (parents[roots] != roots).any():
        roots = parents[nodes] = parents[roots]
    return roots
