"""An R-tree over count vectors that generates candidate pairs for set similarity search.

Elements are hashed into buckets, and each set is represented by its vector of bucket counts. The
overlap of two sets is at most the sum of their element-wise minima. Applied to the upper corners of
two bounding boxes, this bound holds for all sets inside them (Zhang et al., "An efficient framework
for exact set similarity search using tree structure indexes", 2017).
"""

from collections.abc import Callable, Iterator, Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np

_LEAF_SIZE = 16
# The bound prunes dissimilar pairs as long as each bucket holds only a few elements per set.
_ELEMENTS_PER_GROUP = 4
_GROUPS = 32, 2048


def meets_jaccard_threshold(
    overlap: np.ndarray | int, size_sum: np.ndarray | int, threshold: Fraction
) -> np.ndarray | bool:
    """Return whether two sets with the given overlap and summed sizes meet the Jaccard threshold."""
    return overlap * threshold.denominator >= (size_sum - overlap) * threshold.numerator


class _Box(NamedTuple):
    members: np.ndarray
    corner: np.ndarray
    smallest: int
    largest: int
    children: tuple["_Box", ...]


class CountTree:
    """A bulk-loaded R-tree over sets of hashes, each identified by its index in the input."""

    def __init__(self, sets: Sequence[np.ndarray]):
        self._sizes = np.array([len(elements) for elements in sets])
        target_buckets = (
            1 << (int(self._sizes.max()) // _ELEMENTS_PER_GROUP).bit_length()
        )
        num_buckets = min(max(target_buckets, _GROUPS[0]), _GROUPS[1])
        self._points = np.empty((len(sets), num_buckets), np.int32)
        for point, elements in zip(self._points, sets):
            point[:] = np.bincount(
                elements.view(np.int64) & (num_buckets - 1), minlength=num_buckets
            )
        self._root = self._load(np.arange(len(sets)))

    def _load(self, members: np.ndarray) -> _Box:
        """Build a subtree by median splits on the longest axis, treating set size as an extra axis."""
        points = self._points[members]
        sizes = self._sizes[members]
        children = ()
        upper_corner = points.max(axis=0)
        if len(members) > _LEAF_SIZE:
            extents = upper_corner - points.min(axis=0)
            split_values = (
                sizes if np.ptp(sizes) >= extents.max() else points[:, extents.argmax()]
            )
            children = tuple(
                map(self._load, np.array_split(members[np.argsort(split_values)], 2))
            )
        return _Box(members, upper_corner, int(sizes.min()), int(sizes.max()), children)

    def candidates(
        self, threshold: Fraction, should_skip: Callable[[np.ndarray, np.ndarray], bool]
    ) -> Iterator[tuple[int, int]]:
        """Yield each pair whose similarity upper bound meets the threshold, without duplicates.

        `should_skip` is called with the members of two boxes just before they are expanded. If it
        returns True, the pairs between them are pruned.
        """
        stack = [(self._root, self._root)]
        while stack:
            left, right = stack.pop()
            if left is right and left.children:
                low, high = left.children
                stack += [(low, high), (high, high), (low, low)]
            elif left is not right and (
                not self._may_meet(left, right, threshold)
                or should_skip(left.members, right.members)
            ):
                continue
            elif left.children or right.children:
                smaller, larger = sorted(
                    (left, right), key=lambda box: len(box.members)
                )
                stack += [(smaller, child) for child in larger.children]
            else:
                yield from self._leaf_pairs(left.members, right.members, threshold)

    @staticmethod
    def _may_meet(left: _Box, right: _Box, threshold: Fraction) -> bool:
        max_overlap = min(
            int(np.minimum(left.corner, right.corner).sum()),
            left.largest,
            right.largest,
        )
        size_sum = max(left.smallest, max_overlap) + max(right.smallest, max_overlap)
        return meets_jaccard_threshold(max_overlap, size_sum, threshold)

    def _leaf_pairs(
        self, left: np.ndarray, right: np.ndarray, threshold: Fraction
    ) -> Iterator[tuple[int, int]]:
        max_overlaps = np.minimum(self._points[left, None], self._points[right]).sum(
            axis=2
        )
        is_candidate = meets_jaccard_threshold(
            max_overlaps, self._sizes[left, None] + self._sizes[right], threshold
        )
        rows, columns = np.nonzero(
            np.triu(is_candidate, 1) if left is right else is_candidate
        )
        return zip(left[rows].tolist(), right[columns].tolist())
