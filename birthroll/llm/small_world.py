"""Hierarchical navigable small world (HNSW) inner-product search (Malkov and Yashunin, 2018).

Nodes are numbered by descending level, so each layer is a prefix of the nodes and node 0 is the
entry point. Each layer is an adjacency array with a fixed number of neighbour slots per node; -1
marks an empty slot. Insertion and search are vectorised over batches of nodes and queries.
"""

from __future__ import annotations

import numpy as np

from birthroll.llm.batches import lengths_to_offsets, get_positions_in_runs
from birthroll.llm.search_grid import compute_inner_products

_BATCH_SIZE = 256
_EXPANSION_BATCH_SIZE = 8


def sample_levels(n_nodes: int, links: int, seed: int) -> np.ndarray:
    """Sample node levels, sorted descending. Each layer is about ``1 / links`` of the one below."""
    return -np.sort(1 - np.random.default_rng(seed).geometric(1 - 1 / links, n_nodes))


class HnswGraph:
    """An HNSW graph over ``vectors`` with ``links`` neighbours per node (twice as many on layer 0).

    An extra slot on layer 0 links the nodes in a ring so that pruning cannot disconnect the graph.
    """

    def __init__(self, vectors: np.ndarray, levels: np.ndarray, links: int) -> None:
        self.vectors = (vectors / np.abs(vectors).max()).astype(np.float32)
        self.levels, self.links = levels, links
        self.layers = [
            np.full(
                (np.count_nonzero(levels >= layer), self._slots(layer)), -1, np.int32
            )
            for layer in range(levels[0] + 1)
        ]

    def build(self, beam: int) -> None:
        """Insert all nodes, selecting neighbours from each node's ``beam`` nearest candidates."""
        start = 1
        while start < len(self.vectors):
            stop = min(
                2 * start, start + _BATCH_SIZE, len(self.layers[self.levels[start]])
            )
            self._insert(np.arange(start, stop, dtype=np.int32), beam)
            start = stop
        successors = np.roll(np.arange(len(self.vectors)), -1)
        is_linked = (self.layers[0] == successors[:, None]).any(axis=1)
        self.layers[0][:, -1] = np.where(is_linked, -1, successors)

    def flatten(self) -> tuple[np.ndarray, np.ndarray]:
        """Return a ragged array of each node's neighbour slots on all layers, from layer 0 up."""
        offsets = lengths_to_offsets(self._slots(0) + self.levels * self.links)
        neighbours = np.empty(offsets[-1], np.int32)
        for layer, adjacency in enumerate(self.layers):
            neighbours[self._flat_places(offsets, layer)] = adjacency
        return neighbours, offsets

    def restore(self, neighbours: np.ndarray, offsets: np.ndarray) -> None:
        """Restore the adjacency arrays from the output of :meth:`flatten`."""
        for layer, adjacency in enumerate(self.layers):
            adjacency[:] = neighbours[self._flat_places(offsets, layer)]

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Return ``beam`` approximate nearest neighbours per query, unsorted and padded with -1."""
        queries = (queries / np.abs(queries).max(axis=1, keepdims=True)).astype(
            np.float32
        )
        return self._explore(queries, self._descend(queries, 0), 0, beam)[0]

    def _slots(self, layer: int) -> int:
        return self.links if layer else 2 * self.links + 1

    def _flat_places(self, offsets: np.ndarray, layer: int) -> np.ndarray:
        layer_offset = sum(map(self._slots, range(layer)))
        return (
            offsets[: len(self.layers[layer]), None]
            + layer_offset
            + np.arange(self._slots(layer))
        )

    def _descend(
        self, queries: np.ndarray, target_layer: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Greedily search the layers above ``target_layer``; return its entry points and scores."""
        entry_points = (
            np.zeros((len(queries), 1), np.int32),
            queries @ self.vectors[:1].T,
        )
        for layer in range(len(self.layers) - 1, target_layer, -1):
            entry_points = self._explore(queries, entry_points, layer, 1)
        return entry_points

    def _explore(
        self,
        queries: np.ndarray,
        entry_points: tuple[np.ndarray, np.ndarray],
        layer: int,
        beam: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run best-first search on one layer until each query's top ``beam`` nodes are expanded."""
        nodes, scores = entry_points
        neighbours = self.layers[layer]
        rows = np.arange(len(queries))[:, None]
        # The last column is a sentinel for empty slots (-1).
        visited = np.zeros((len(queries), len(neighbours) + 1), bool)
        visited[:, -1] = visited[rows, nodes] = True
        frontier = scores.copy()
        while frontier.max() > -np.inf:
            expand_idx = _top_k_indices(frontier, _EXPANSION_BATCH_SIZE)
            candidates = neighbours[nodes[rows, expand_idx]]
            candidates[frontier[rows, expand_idx] == -np.inf] = -1
            frontier[rows, expand_idx] = -np.inf
            for node_neighbours in candidates.swapaxes(0, 1):
                already_visited = visited[rows, node_neighbours]
                visited[rows, node_neighbours] = True
                node_neighbours[already_visited] = -1
            candidates = candidates.reshape(len(queries), -1)
            new_scores = self._score(queries, candidates)
            nodes = np.hstack([nodes, candidates])
            frontier = np.hstack([frontier, new_scores])
            scores = np.hstack([scores, new_scores])
            top_idx = _top_k_indices(scores, beam)
            nodes = nodes[rows, top_idx]
            scores = scores[rows, top_idx]
            frontier = frontier[rows, top_idx]
        return nodes, scores

    def _score(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        scores = np.full(nodes.shape, -np.inf, np.float32)
        valid_idx = np.flatnonzero(nodes >= 0)
        rows = valid_idx // nodes.shape[1]
        scores.ravel()[valid_idx] = compute_inner_products(
            queries, rows, self.vectors, nodes.ravel()[valid_idx]
        )
        return scores

    def _insert(self, new_nodes: np.ndarray, beam: int) -> None:
        vectors = self.vectors[new_nodes]
        level = self.levels[new_nodes[0]]
        # The batch is not in the graph yet, so add its nodes as candidates for each other.
        peers = np.where(np.eye(len(new_nodes), dtype=bool), -1, new_nodes)
        peer_scores = np.where(peers < 0, -np.inf, vectors @ vectors.T)
        candidates = self._descend(vectors, level)
        for layer in range(level, -1, -1):
            candidates = self._explore(vectors, candidates, layer, beam)
            nodes = np.hstack([candidates[0], peers])
            scores = np.hstack([candidates[1], peer_scores])
            nearest = np.take_along_axis(nodes, _top_k_indices(scores, beam), axis=1)
            neighbours = self._choose(new_nodes, nearest, self.links)
            self.layers[layer][new_nodes, : neighbours.shape[1]] = neighbours
            self._link_back(
                layer, np.repeat(new_nodes, neighbours.shape[1]), neighbours.ravel()
            )

    def _link_back(self, layer: int, sources: np.ndarray, targets: np.ndarray) -> None:
        """Add reverse edges from targets to sources, pruning neighbour lists that overflow."""
        max_degree = self.links if layer else 2 * self.links
        neighbours = self.layers[layer][:, :max_degree]
        is_new = (targets >= 0) & (neighbours[targets] != sources[:, None]).all(axis=1)
        sources = sources[is_new]
        targets = targets[is_new]
        order = np.lexsort(
            (
                -compute_inner_products(self.vectors, sources, self.vectors, targets),
                targets,
            )
        )
        sources, targets = sources[order], targets[order]
        unique_targets, row = np.unique(targets, return_inverse=True)
        slot = np.count_nonzero(neighbours[unique_targets] >= 0, axis=1)[
            row
        ] + get_positions_in_runs(targets)

        candidates = np.full(
            (len(unique_targets), max_degree + self.links // 2), -1, np.int32
        )
        candidates[:, :max_degree] = neighbours[unique_targets]
        in_bounds = slot < candidates.shape[1]
        candidates[row[in_bounds], slot[in_bounds]] = sources[in_bounds]
        neighbours[unique_targets] = candidates[:, :max_degree]
        overflow_rows = np.flatnonzero(candidates[:, max_degree] >= 0)
        for start in range(0, len(overflow_rows), _BATCH_SIZE):
            batch = overflow_rows[start : start + _BATCH_SIZE]
            neighbours[unique_targets[batch]] = self._choose(
                unique_targets[batch], candidates[batch], max_degree
            )

    def _choose(
        self, base_nodes: np.ndarray, candidates: np.ndarray, k: int
    ) -> np.ndarray:
        """Select ``k`` neighbours per base node, nearest first but favouring diverse directions.

        A candidate is deprioritised if it is closer to a selected neighbour than to the base node.
        """
        scores = self._score(self.vectors[base_nodes], candidates)
        order = np.argsort(-scores, axis=1)
        candidates = np.take_along_axis(candidates, order, 1)
        scores = np.take_along_axis(scores, order, 1)
        vectors = self.vectors[candidates]
        dominates = vectors @ vectors.transpose(0, 2, 1) > scores[:, None, :]
        is_deferred = candidates < 0
        for rank in range(candidates.shape[1] - 1):
            is_deferred[:, rank + 1 :] |= (
                dominates[:, rank, rank + 1 :] & ~is_deferred[:, rank, None]
            )
        return np.take_along_axis(
            candidates, np.argsort(is_deferred, axis=1, stable=True)[:, :k], 1
        )


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the column indices of the ``k`` highest scores in each row, unsorted."""
    kth = max(scores.shape[1] - k, 0)
    return np.argpartition(scores, kth, axis=1)[:, kth:]
