"""A hierarchical index of 64-bit fingerprints for Hamming-range search (Tang et al. 2015).

Fingerprints that are adjacent in Gray-code order share most of their leading bits. The index is a
tree over that order in which each node stores the bits common to its subtree, excluding those
already stored by an ancestor. A search accumulates the Hamming distance to these patterns as it
descends, and prunes a subtree once the distance exceeds the limit.
"""

from typing import NamedTuple

import numpy as np

_FAN_OUT = 4
_VISIT_BATCH_SIZE = 1 << 14


class _TreeLevel(NamedTuple):
    """One level of the tree: a mask of the bits each node fixes, and their values."""

    masks: np.ndarray
    patterns: np.ndarray


class GrayIndex:
    """An index of unsigned fingerprints. Any input order is correct; Gray order prunes best."""

    def __init__(self, fingerprints: np.ndarray) -> None:
        self._fingerprints = fingerprints
        level = _TreeLevel(~np.zeros_like(fingerprints), fingerprints)
        self._levels: list[_TreeLevel] = []
        while len(level.masks) > 1:
            group_starts = np.arange(0, len(level.masks), _FAN_OUT)
            parent = np.arange(len(level.masks)) // _FAN_OUT
            patterns = level.patterns[group_starts]
            matching_bits = level.masks & ~(level.patterns ^ patterns[parent])
            shared_bits = np.bitwise_and.reduceat(matching_bits, group_starts)
            self._levels.append(
                _TreeLevel(level.masks & ~shared_bits[parent], level.patterns)
            )
            level = _TreeLevel(shared_bits, patterns)
        self._levels.append(level)

    def components(
        self, starts: np.ndarray, stops: np.ndarray, max_distance: int
    ) -> np.ndarray:
        """Label each fingerprint with the smallest index in its connected component.

        Fingerprint ``i`` is linked to those in ``[starts[i], stops[i])`` within Hamming distance
        ``max_distance``. The full set of pairs is never materialised, and subtrees already
        connected to the query are skipped, which keeps dense clusters cheap.
        """
        size = len(self._fingerprints)
        labels = label_runs = np.arange(size)
        queries = np.flatnonzero(starts < stops)
        zeros = np.zeros_like(queries)
        stack = [(len(self._levels) - 1, queries, zeros, zeros)]
        while stack:
            height, queries, nodes, distances = stack.pop()
            low = np.maximum(nodes * _FAN_OUT**height, starts[queries])
            high = np.minimum((nodes + 1) * _FAN_OUT**height, stops[queries]) - 1
            active = np.flatnonzero(low <= high)
            queries, nodes, low, high = (x[active] for x in (queries, nodes, low, high))

            masks, patterns = self._levels[height]
            differing_bits = (self._fingerprints[queries] ^ patterns[nodes]) & masks[
                nodes
            ]
            distances = distances[active] + np.bitwise_count(differing_bits)
            is_connected = (labels[low] == labels[queries]) & (
                label_runs[low] == label_runs[high]
            )
            active = np.flatnonzero((distances <= max_distance) & ~is_connected)
            if height:
                for offset in range(0, len(active), _VISIT_BATCH_SIZE):
                    batch = active[offset : offset + _VISIT_BATCH_SIZE].repeat(_FAN_OUT)
                    children = (
                        nodes[batch] * _FAN_OUT + np.arange(len(batch)) % _FAN_OUT
                    )
                    stack.append(
                        (height - 1, queries[batch], children, distances[batch])
                    )
            elif len(active):
                labels = _union_components(labels, queries[active], nodes[active])
                label_runs = np.cumsum(np.diff(labels, prepend=0) != 0)
        return labels


def _union_components(
    labels: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union the components of each (left, right) pair, keeping the smaller label as the root."""
    labels = labels.copy()
    while len(unmerged := np.flatnonzero(labels[left] != labels[right])):
        left = labels[left[unmerged]]
        right = labels[right[unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := labels[labels], labels):
            labels = compressed
    return labels
