"""A random-projection forest over unit vectors, with multi-probe search."""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice
from math import ceil, log2

import numpy as np


@dataclass(frozen=True)
class ProjectionForest:
    """Complete binary trees in heap order: node 1 is the root, node ``n`` has children ``2n, 2n + 1``.

    In the top levels, which the sample is large enough to populate, each node has its own
    hyperplane. Below them, all nodes of a level share one of the ``deep_normals``, and
    ``deep_offsets`` holds its offset for each cell of the top levels. Doubling the leaf count
    therefore adds one level of hyperplanes instead of doubling their number.

    Leaf ids are unique across trees, and ``probes`` is the number of leaves a query visits.
    """

    normals: np.ndarray
    offsets: np.ndarray
    deep_normals: np.ndarray
    deep_offsets: np.ndarray
    probes: int

    @property
    def dimensions(self) -> int:
        return self.normals.shape[2]

    @property
    def n_leaves(self) -> int:
        return self.offsets.size << self.deep_normals.shape[1]

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """Return the leaf id of each vector in every tree."""
        n_trees, n_cells = self.offsets.shape
        leaves_per_tree = self.n_leaves // n_trees
        leaf_ids = np.empty((len(vectors), n_trees), np.int64)
        for tree, (normals, offsets) in enumerate(zip(self.normals, self.offsets)):
            nodes = np.ones(len(vectors), np.int64)
            for _ in range(n_cells.bit_length() - 1):
                is_above = (
                    np.einsum("nd,nd->n", vectors, normals[nodes]) > offsets[nodes]
                )
                nodes = 2 * nodes + is_above
            projections = np.einsum("nd,ld->nl", vectors, self.deep_normals[tree])
            for is_above in (projections > self.deep_offsets[tree, nodes - n_cells]).T:
                nodes = 2 * nodes + is_above
            leaf_ids[:, tree] = tree * leaves_per_tree + nodes - leaves_per_tree
        return leaf_ids

    def search_order(self, vector: np.ndarray) -> Iterator[int]:
        """Yield all leaf ids in best-first order, using one priority queue across all trees.

        The cost of a branch is the sum of squared distances to the hyperplanes crossed to reach it.
        """
        n_trees, n_cells = self.offsets.shape
        leaves_per_tree = self.n_leaves // n_trees
        cell_bits = n_cells.bit_length()
        margins = self.normals @ vector - self.offsets
        projections = self.deep_normals @ vector
        queue = [(0.0, tree, 1) for tree in range(n_trees)]
        while queue:
            cost, tree, node = heapq.heappop(queue)
            while node < leaves_per_tree:
                if node < n_cells:
                    margin = margins.item(tree, node)
                else:
                    level = node.bit_length() - cell_bits
                    cell = (node >> level) - n_cells
                    margin = projections.item(tree, level) - self.deep_offsets.item(
                        tree, cell, level
                    )
                node = 2 * node + (margin > 0)
                heapq.heappush(queue, (cost + margin * margin, tree, node ^ 1))
            yield tree * leaves_per_tree + node - leaves_per_tree

    def probed_leaves(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Return the first ``probes`` leaves in each vector's search order."""
        orders = (islice(self.search_order(vector), self.probes) for vector in vectors)
        return [np.fromiter(order, np.int64) for order in orders]

    def probes_to_find(
        self, vector: np.ndarray, target_leaves: list[list[int]]
    ) -> list[int]:
        """Return the probes needed to reach each target row, given its leaf ids, in ascending order."""
        remaining, probe_counts = [set(leaves) for leaves in target_leaves], []
        for n_probes, leaf in enumerate(self.search_order(vector), 1):
            if not remaining:
                break
            probe_counts += [n_probes for row_leaves in remaining if leaf in row_leaves]
            remaining = [
                row_leaves for row_leaves in remaining if leaf not in row_leaves
            ]
        return probe_counts


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit length without overflow. Rows must be non-zero."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True, initial=0)
    return scaled / np.sqrt(np.einsum("nd,nd->n", scaled, scaled))[:, None]


def build_forest(
    sample: np.ndarray, n_rows: int, trees: int, leaf_size: int, seed: int
) -> ProjectionForest:
    """Build a forest for ``n_rows`` unit vectors from a sample, with about ``leaf_size`` per leaf.

    A node projects onto the line through two of its vectors, which adapts the split to the data
    distribution, and splits at the median. The forest starts with one probe per tree.
    """
    rng = np.random.default_rng(seed)
    sample = np.unique(sample, axis=0)
    top_levels = ceil(log2(max(len(sample) / leaf_size, 1)))
    deep_levels = max(ceil(log2(max(n_rows / leaf_size, 1))) - top_levels, 0)
    n_cells = 1 << top_levels
    deep_normals = l2_normalize(rng.normal(size=(trees * deep_levels, sample.shape[1])))
    deep_normals = deep_normals.reshape(trees, deep_levels, sample.shape[1])
    deep_offsets = np.zeros((trees, n_cells, deep_levels))
    normals = np.zeros((trees, n_cells, sample.shape[1]))
    offsets = np.zeros((trees, n_cells))
    for tree in range(trees):
        node_indices = {1: np.arange(len(sample))}
        for node in range(1, n_cells):
            indices = node_indices.pop(node)
            is_above = np.zeros(len(indices), bool)
            if len(indices) > 1:
                first, second = sample[rng.permutation(indices)[:2]]
                normals[tree, node] = l2_normalize((first - second)[None])[0]
                projections = sample[indices] @ normals[tree, node]
                middle_pair = np.sort(projections)[len(indices) // 2 - 1 :][:2]
                offsets[tree, node] = middle_pair.mean()
                is_above = projections > offsets[tree, node]
            node_indices[2 * node], node_indices[2 * node + 1] = (
                indices[~is_above],
                indices[is_above],
            )
        for node, indices in node_indices.items():
            if deep_levels and len(indices):
                deep_offsets[tree, node - n_cells] = np.median(
                    sample[indices] @ deep_normals[tree].T, 0
                )
    return ProjectionForest(normals, offsets, deep_normals, deep_offsets, trees)
