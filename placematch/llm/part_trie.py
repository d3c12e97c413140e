"""Nearest-centroid search for integer vectors, reusing partial distances for shared prefixes."""

from __future__ import annotations

import numpy as np

# Target element count of a node batch's distance matrix, sized to fit in the CPU cache.
_VISIT_NUMBERS = 1 << 15


class PartTrie:
    """Prefix trie over the rows of ``parts``, which must be distinct and lexicographically sorted.

    A node at depth ``d`` is a run of rows that match in dimensions 0 to ``d``, identified by its
    first row. The trie therefore only needs to store the depth at which each row branches off.
    """

    def __init__(self, parts: np.ndarray):
        self.parts = parts
        self._branches_at = np.concatenate(
            [[0], (parts[1:] != parts[:-1]).argmax(axis=1)]
        )

    @classmethod
    def of(cls, rows: np.ndarray) -> tuple[PartTrie, np.ndarray]:
        """Sort and deduplicate ``rows``; return their trie and each input row's leaf index."""
        order = np.lexsort(rows.T[::-1])
        sorted_rows = rows[order]
        is_first = np.concatenate(
            [[True], (sorted_rows[1:] != sorted_rows[:-1]).any(axis=1)]
        )
        leaf_indexes = np.empty(len(rows), np.int64)
        leaf_indexes[order] = np.cumsum(is_first) - 1
        return cls(sorted_rows[is_first]), leaf_indexes

    def nearest(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index and squared distance of the nearest codebook entry for each leaf.

        Ties go to the lowest index. The traversal is depth-first, in batches of adjacent nodes.
        Each node adds its own dimension to its parent's partial distances to all ``entries``, so
        that term is computed once for all the leaves below it.
        """
        n_leaves, n_dims = self.parts.shape
        indexes, distances = np.empty((2, n_leaves), np.int64)
        batch_size = max(_VISIT_NUMBERS // len(entries), 1)
        root = np.zeros(1, np.int64)
        stack = self._visits(
            0, root, n_leaves, np.zeros((1, len(entries)), np.int64), batch_size
        )
        while stack:
            depth, nodes, end, parents, parent_dists = stack.pop()
            node_dists = (
                parent_dists[parents]
                + (self.parts[nodes, depth, None] - entries[:, depth]) ** 2
            )
            if depth + 1 < n_dims:
                stack += self._visits(depth + 1, nodes, end, node_dists, batch_size)
            else:
                indexes[nodes] = node_dists.argmin(axis=1)
                distances[nodes] = node_dists[np.arange(len(nodes)), indexes[nodes]]
        return indexes, distances

    def _visits(
        self,
        depth: int,
        nodes: np.ndarray,
        end: int,
        node_dists: np.ndarray,
        batch_size: int,
    ) -> list[tuple]:
        """Batch the children of ``nodes``, whose leaves stop at ``end``, reversed for the stack."""
        children = nodes[0] + np.flatnonzero(self._branches_at[nodes[0] : end] <= depth)
        parents = np.searchsorted(nodes, children, "right") - 1
        batches = []
        for start in reversed(range(0, len(children), batch_size)):
            batch = slice(start, start + batch_size)
            batches.append((depth, children[batch], end, parents[batch], node_dists))
            end = children[start]
        return batches
