"""Hash-consed segment trees over the rows of a count matrix.

Subtrees with equal counts share one node, regardless of row or position. Term counts are mostly
zeros and ones, so the lower levels deduplicate to a few nodes. Trees are built and traversed level
by level, which vectorizes both node interning and the memoization of visited node pairs.
"""

import numpy as np

EMPTY = 0


class CountTrees:
    """One tree per matrix row, with a leaf per column. Node `EMPTY` is the all-zero subtree."""

    def __init__(self, counts: np.ndarray):
        self.leaf_counts, nodes = _intern_contents(np.pad(counts, ((0, 0), (0, 1))))
        # For each level above the leaves, store the two child IDs of every node and the number of
        # nodes in the child level.
        self.levels: list[tuple[np.ndarray, int]] = []
        level_size = len(self.leaf_counts)
        while nodes.shape[1] > 1:
            nodes = np.pad(
                nodes, ((0, 0), (0, nodes.shape[1] % 2)), constant_values=EMPTY
            )
            unique_pairs, nodes = _intern_contents(
                nodes[:, 0::2] * level_size + nodes[:, 1::2]
            )
            self.levels.append(
                (np.column_stack(np.divmod(unique_pairs, level_size)), level_size)
            )
            level_size = len(unique_pairs)
        self.roots = nodes[:, 0]

    def meetings(
        self, row_a: int, row_b: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the distinct column-wise count pairs of two rows, and each pair's frequency.

        Both trees are traversed together. Each distinct node pair is expanded only once. Pairs of
        empty nodes are skipped, so columns that are zero in both rows are excluded.
        """
        nodes_a = self.roots[[row_a]]
        nodes_b = self.roots[[row_b]]
        frequencies = np.ones(1, np.int64)
        for children, level_size in reversed(self.levels):
            pairs = (children[nodes_a] * level_size + children[nodes_b]).ravel()
            non_empty = pairs != EMPTY
            unique_pairs, inverse = np.unique(pairs[non_empty], return_inverse=True)
            frequencies = np.bincount(inverse, frequencies.repeat(2)[non_empty]).astype(
                np.int64
            )
            nodes_a, nodes_b = np.divmod(unique_pairs, level_size)
        non_empty = (nodes_a != EMPTY) | (nodes_b != EMPTY)
        return (
            self.leaf_counts[nodes_a[non_empty]],
            self.leaf_counts[nodes_b[non_empty]],
            frequencies[non_empty],
        )


def _intern_contents(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique values, always starting with zero, and each cell's index into them."""
    unique_values, inverse = np.unique(np.append(values, 0), return_inverse=True)
    return unique_values, inverse[:-1].reshape(values.shape)
