"""A hierarchical navigable small-world (HNSW) graph (Malkov and Yashunin, 2018) in flat arrays.

Node IDs are assigned from the top layer down, so each layer is a prefix of the nodes and node 0 is
the entry point. All adjacency lists are stored in one array, layer by layer, padded to a fixed
width with -1. Searches and insertions process vectors in batches.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tapewire.llm.arrays import concat_ranges, run_offsets

_BATCH_SIZE = 256
_NO_NODE = -1


class HnswGraph(NamedTuple):
    """HNSW index of unit vectors. Adjacency lists are ``degree`` wide, or twice that in layer 0."""

    vectors: np.ndarray
    layer_sizes: np.ndarray
    degree: int
    neighbours: np.ndarray

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, breadth: int) -> HnswGraph:
        """Build the graph with beam width ``breadth``. ``vectors`` must be in random order."""
        sizes = [len(vectors)]
        while sizes[-1] >= 2 * degree:
            sizes.append(sizes[-1] // degree)
        num_slots = (sum(sizes) + sizes[0]) * degree
        graph = cls(
            vectors, np.array(sizes), degree, np.full(num_slots, _NO_NODE, np.int32)
        )
        start = 0
        for top_level in reversed(range(len(sizes))):
            while start < sizes[top_level]:
                end = min(
                    sizes[top_level], start + min(_BATCH_SIZE, max(start, degree))
                )
                graph._insert(np.arange(start, end), top_level, breadth)
                start = end
        return graph

    def layer(self, level: int) -> np.ndarray:
        """Return a view of one layer's adjacency lists."""
        widths = np.where(
            np.arange(len(self.layer_sizes)), self.degree, 2 * self.degree
        )
        start = widths[:level] @ self.layer_sizes[:level]
        end = start + widths[level] * self.layer_sizes[level]
        return self.neighbours[start:end].reshape(-1, widths[level])

    def search(self, queries: np.ndarray, breadth: int) -> np.ndarray:
        """Return ``breadth`` approximate nearest neighbours per query, unsorted, padded with -1."""
        nearest = np.zeros((len(queries), 1), np.int32)
        for level in reversed(range(len(self.layer_sizes))):
            nearest, _ = self._explore(queries, nearest, level, 1 if level else breadth)
        return nearest

    def _explore(
        self, queries: np.ndarray, entry_points: np.ndarray, level: int, breadth: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a best-first search on one layer until every query's beam is fully expanded."""
        adjacency = self.layer(level)
        # The extra last column is a sentinel, indexed by the -1 padding.
        visited = np.zeros((len(queries), len(adjacency) + 1), bool)
        visited[:, _NO_NODE] = True
        beam = np.full((len(queries), breadth), _NO_NODE, np.int32)
        similarity = np.full(beam.shape, -np.inf)
        expanded = np.zeros(beam.shape, bool)
        rows = np.arange(len(queries))
        candidates = entry_points
        while len(rows):
            unvisited = ~visited[rows[:, None], candidates]
            visited[rows[:, None], candidates] = True
            scores = (self.vectors[candidates] @ queries[rows, :, None])[..., 0]
            scores = np.hstack([similarity[rows], np.where(unvisited, scores, -np.inf)])
            top_k = np.argpartition(-scores, breadth - 1, axis=1)[:, :breadth]
            top_k += np.arange(len(rows))[:, None] * scores.shape[1]
            similarity[rows] = scores.take(top_k)
            beam[rows] = np.hstack(
                [beam[rows], np.where(unvisited, candidates, _NO_NODE)]
            ).take(top_k)
            expanded[rows] = np.hstack([expanded[rows], ~unvisited]).take(top_k)

            frontier_scores = np.where(expanded[rows], -np.inf, similarity[rows])
            is_active = frontier_scores.max(axis=1) > -np.inf
            rows = rows[is_active]
            best = frontier_scores.argmax(axis=1)[is_active]
            expanded[rows, best] = True
            candidates = adjacency[beam[rows, best]]
        return beam, similarity

    def _insert(self, nodes: np.ndarray, top_level: int, breadth: int) -> None:
        """Insert nodes, selecting neighbours from search results and earlier nodes in the batch."""
        vectors = self.vectors[nodes]
        batch_peers = np.where(nodes[:, None] > nodes, nodes, _NO_NODE)
        peer_similarity = np.where(
            batch_peers == _NO_NODE, -np.inf, vectors @ vectors.T
        )
        nearest = np.full((len(nodes), 1), 0 if nodes[0] else _NO_NODE, np.int32)
        for level in reversed(range(len(self.layer_sizes))):
            nearest, similarity = self._explore(
                vectors, nearest, level, breadth if level <= top_level else 1
            )
            if level <= top_level:
                candidates = np.hstack([nearest, batch_peers]), np.hstack(
                    [similarity, peer_similarity]
                )
                selected = self._diverse(
                    *_top_k_nearest(*candidates, breadth), self.degree
                )
                self.layer(level)[nodes, : selected.shape[1]] = selected
                self._link_back(nodes, selected, level)

    def _link_back(self, nodes: np.ndarray, selected: np.ndarray, level: int) -> None:
        """Add reverse edges and prune any adjacency list that overflows."""
        adjacency = self.layer(level)
        sources = np.repeat(nodes, selected.shape[1])
        targets = selected.ravel()
        order = np.argsort(targets, kind="stable")[(targets == _NO_NODE).sum() :]
        offsets = run_offsets(targets[order])
        targets = targets[order][offsets[:-1]]
        counts = np.diff(offsets)
        incoming = np.full((len(targets), counts.max(initial=0)), _NO_NODE, np.int32)
        indices = np.repeat(np.arange(len(targets)), counts), concat_ranges(
            np.zeros_like(counts), counts
        )
        incoming[indices] = sources[order]

        count_order = np.argsort(counts)
        for i in range(0, len(targets), _BATCH_SIZE):
            rows = count_order[i : i + _BATCH_SIZE]
            batch_nodes = targets[rows]
            candidates = np.hstack(
                [adjacency[batch_nodes], incoming[rows, : counts[rows[-1]]]]
            )
            similarity = (
                self.vectors[candidates] @ self.vectors[batch_nodes, :, None]
            )[..., 0]
            similarity[candidates == _NO_NODE] = -np.inf
            candidates, similarity = _top_k_nearest(
                candidates, similarity, 2 * adjacency.shape[1]
            )
            overflows = candidates[:, adjacency.shape[1]] != _NO_NODE
            adjacency[batch_nodes] = candidates[:, : adjacency.shape[1]]
            adjacency[batch_nodes[overflows]] = self._diverse(
                candidates[overflows], similarity[overflows], adjacency.shape[1]
            )

    def _diverse(
        self, candidates: np.ndarray, similarity: np.ndarray, k: int
    ) -> np.ndarray:
        """Select ``k`` neighbours using the HNSW diversity heuristic.

        Prefer candidates closer to the node than to any already selected neighbour, since those
        edges lead out of dense clusters. Fill remaining slots with the nearest pruned candidates.
        """
        candidate_vectors = self.vectors[candidates]
        dominates = (
            candidate_vectors @ candidate_vectors.swapaxes(1, 2)
            > similarity[:, None, :]
        )
        pruned = candidates == _NO_NODE
        for i in range(candidates.shape[1] - 1):
            pruned[:, i + 1 :] |= dominates[:, i, i + 1 :] & ~pruned[:, i, None]
        order = np.argsort(pruned, axis=1, kind="stable")[:, :k]
        return np.take_along_axis(candidates, order, axis=1)


def _top_k_nearest(
    nodes: np.ndarray, similarity: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(-similarity, axis=1)[:, :k]
    return np.take_along_axis(nodes, order, axis=1), np.take_along_axis(
        similarity, order, axis=1
    )
