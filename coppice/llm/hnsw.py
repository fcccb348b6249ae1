"""Per-shard hierarchical navigable small-world (HNSW) graph (Malkov and Yashunin, 2018), built and searched in batches.

Vectors must be L2-normalised and in random order, so the first nodes can form the upper layers: each layer contains the
first ``1 / degree`` of the nodes in the layer below, and node 0 is the entry point.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from coppice.llm.arrays import slice_by_size, concat_ranges, run_offsets

NO_NODE = -1
_INSERT_BATCH_SIZE = 256
_VALUES_PER_GATHER = 1 << 18
_EDGES_PER_STEP = 1 << 19


def _paired_dot_products(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Compute ``left[left_rows[i]] @ right[right_rows[i]]`` for each ``i``, gathering rows in small chunks."""
    products = np.empty(len(left_rows), left.dtype)
    step = max(1, _VALUES_PER_GATHER // left.shape[1])
    for start in range(0, len(left_rows), step):
        chunk = slice(start, start + step)
        products[chunk] = np.einsum(
            "ij,ij->i",
            left.take(left_rows[chunk], axis=0),
            right.take(right_rows[chunk], axis=0),
        )
    return products


def _top_k(similarities: np.ndarray, k: int, *arrays: np.ndarray) -> list[np.ndarray]:
    """Return the top ``k`` similarities per row in descending order, and the corresponding entries of ``arrays``."""
    order = np.argsort(-similarities, axis=1)[:, :k]
    return [
        np.take_along_axis(values, order, axis=1) for values in (similarities, *arrays)
    ]


def layer_sizes(num_nodes: int, degree: int) -> list[int]:
    sizes = [num_nodes]
    while sizes[-1] > degree:
        sizes.append(-(-sizes[-1] // degree))
    return sizes


@dataclass(frozen=True)
class Graph:
    """An HNSW index over ``vectors``.

    ``layers[level][node]`` is a node's adjacency list, padded with ``NO_NODE``. Level 0 allows twice the degree.
    """

    vectors: np.ndarray
    layers: Sequence[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam: int) -> "Graph":
        sizes = layer_sizes(len(vectors), degree)
        shapes = (
            (size, degree if level else 2 * degree) for level, size in enumerate(sizes)
        )
        graph, inserted = (
            cls(vectors, [np.full(shape, NO_NODE, np.int32) for shape in shapes]),
            1,
        )
        while inserted < len(vectors):
            end = min(
                inserted + min(inserted, _INSERT_BATCH_SIZE),
                *(size for size in sizes if size > inserted)
            )
            batch = np.arange(inserted, end)
            nearest = np.zeros((len(batch), 1), np.int32)
            for layer in reversed(graph.layers):
                in_layer = end <= len(layer)
                similarities, nearest = graph._search_layer(
                    layer, vectors[batch], nearest, beam if in_layer else 1
                )
                if in_layer:
                    graph._connect(layer, batch, nearest, similarities, degree)
            inserted = end
        return graph

    def _similarities(
        self, queries: np.ndarray, nodes: np.ndarray, mask: np.ndarray
    ) -> np.ndarray:
        similarities = np.full(nodes.shape, -np.inf, np.float32)
        similarities[mask] = _paired_dot_products(
            queries, np.nonzero(mask)[0], self.vectors, nodes[mask]
        )
        return similarities

    def _search_layer(
        self, layer: np.ndarray, queries: np.ndarray, nodes: np.ndarray, beam: int
    ) -> list[np.ndarray]:
        """Run a best-first search from ``nodes`` until every node in each query's beam has been expanded."""
        rows = np.arange(len(queries))
        # NO_NODE indexes the extra last column.
        visited = np.zeros((len(queries), len(layer) + 1), bool)
        visited[rows[:, None], nodes] = visited[:, NO_NODE] = True
        is_open = nodes != NO_NODE
        similarities = self._similarities(queries, nodes, is_open)
        while is_open.any():
            best_open = is_open.argmax(axis=1)
            neighbours = np.where(
                is_open[rows, best_open, None], layer[nodes[rows, best_open]], NO_NODE
            )
            is_open[rows, best_open] = False
            is_unvisited = ~visited[rows[:, None], neighbours]
            visited[rows[:, None], neighbours] = True
            similarities, nodes, is_open = _top_k(
                np.hstack(
                    [
                        similarities,
                        self._similarities(queries, neighbours, is_unvisited),
                    ]
                ),
                beam,
                np.hstack([nodes, np.where(is_unvisited, neighbours, NO_NODE)]),
                np.hstack([is_open, is_unvisited]),
            )
        return [similarities, nodes]

    def _diverse(
        self, candidates: np.ndarray, similarities: np.ndarray, k: int
    ) -> np.ndarray:
        """Select up to ``k`` candidates per row, most similar first, using the HNSW neighbour selection heuristic.

        A candidate is pruned if it is closer to an already selected neighbour than to the node being connected.
        """
        similarities, candidates = _top_k(similarities, candidates.shape[1], candidates)
        is_selected = np.zeros(candidates.shape, bool)
        step = max(
            1,
            4
            * _VALUES_PER_GATHER
            // (candidates.shape[1] * max(self.vectors.shape[1], 64)),
        )
        for start in range(0, len(candidates), step):
            chunk = slice(start, start + step)
            vectors = self.vectors[candidates[chunk]]
            dominates = (
                vectors @ vectors.transpose(0, 2, 1) > similarities[chunk, None, :]
            )
            is_eligible = candidates[chunk] != NO_NODE
            for column in range(candidates.shape[1]):
                is_selected[chunk, column] = is_eligible[:, column]
                is_eligible &= ~(dominates[:, column] & is_eligible[:, column, None])
        top_similarities, selected = _top_k(
            np.where(is_selected, similarities, -np.inf), k, candidates
        )
        return np.where(top_similarities > -np.inf, selected, NO_NODE)

    def _connect(
        self,
        layer: np.ndarray,
        batch: np.ndarray,
        candidates: np.ndarray,
        similarities: np.ndarray,
        degree: int,
    ) -> None:
        """Add bidirectional edges between new nodes and the best of ``candidates`` and the batch's earlier nodes."""
        batch_sims = np.where(
            batch[:, None] > batch, self.vectors[batch] @ self.vectors[batch].T, -np.inf
        )
        batch_sims, batch_candidates = _top_k(
            batch_sims, degree, np.where(batch[:, None] > batch, batch, NO_NODE)
        )
        selected = self._diverse(
            np.hstack([candidates, batch_candidates]),
            np.hstack([similarities, batch_sims]),
            degree,
        )
        layer[batch, : selected.shape[1]] = selected

        rows, columns = np.nonzero(selected != NO_NODE)
        order = np.lexsort((columns, selected[rows, columns]))
        sources = batch[rows[order]]
        targets = selected[rows, columns][order]
        runs = run_offsets(targets)
        targets = targets[runs[:-1]]
        num_incoming = np.diff(runs).clip(max=degree)
        capacity = layer.shape[1]
        sizes = (layer[targets] != NO_NODE).sum(axis=1)
        merged = np.hstack(
            [layer[targets], np.full((len(targets), degree), NO_NODE, np.int32)]
        )
        merged.ravel()[
            concat_ranges(
                np.arange(len(targets)) * merged.shape[1] + sizes, num_incoming
            )
        ] = sources[concat_ranges(runs[:-1], num_incoming)]
        layer[targets] = merged[:, :capacity]
        to_prune = targets[sizes + num_incoming > capacity]
        merged = merged[sizes + num_incoming > capacity]
        layer[to_prune] = self._diverse(
            merged,
            self._similarities(self.vectors[to_prune], merged, merged != NO_NODE),
            capacity,
        )

    def search(self, queries: np.ndarray, beam: int) -> list[np.ndarray]:
        """Descend greedily to the base layer and return the similarities and nodes in each query's beam."""
        nodes = np.zeros((len(queries), 1), np.int32)
        for layer in reversed(self.layers[1:]):
            _, nodes = self._search_layer(layer, queries, nodes, 1)
        return self._search_layer(self.layers[0], queries, nodes, beam)

    @cached_property
    def _undirected(self) -> tuple[np.ndarray, np.ndarray]:
        """The base layer as an undirected graph in CSR format: concatenated adjacency lists and their offsets."""
        num_nodes, (sources, columns) = len(self.vectors), np.nonzero(
            self.layers[0] != NO_NODE
        )
        targets = self.layers[0][sources, columns].astype(np.int64)
        edges = np.sort(
            np.concatenate(
                [sources * num_nodes + targets, targets * num_nodes + sources]
            )
        )
        edges = edges[run_offsets(edges)[:-1]]
        return edges % num_nodes, np.searchsorted(
            edges, np.arange(num_nodes + 1) * num_nodes
        )

    def within(self, queries: np.ndarray, threshold: float, beam: int) -> np.ndarray:
        """Run a range search, returning a mask of all nodes each query reaches with similarity at least ``threshold``.

        Beam search finds the starting nodes, and a breadth-first search expands from them. A query falls back to a full
        scan if its frontier has more edges than the shard has nodes, or if the beam is at least as wide as the shard.
        """
        num_nodes = len(self.vectors)
        if beam >= num_nodes:
            return queries @ self.vectors.T >= threshold
        similarities, nodes = self.search(queries, beam)
        neighbours, offsets = self._undirected
        is_hit, visited = np.zeros((2, len(queries) * num_nodes), bool)
        frontier = (
            np.nonzero(similarities >= threshold)[0] * num_nodes
            + nodes[similarities >= threshold]
        )
        visited[frontier] = True
        while len(frontier):
            is_hit[frontier] = True
            reached, nodes = [], frontier % num_nodes
            degrees = offsets[nodes + 1] - offsets[nodes]
            needs_full_scan = (
                np.bincount(frontier // num_nodes, degrees, len(queries)) > num_nodes
            )
            is_hit.reshape(-1, num_nodes)[needs_full_scan] = (
                queries[needs_full_scan] @ self.vectors.T >= threshold
            )
            degrees[needs_full_scan[frontier // num_nodes]] = 0
            for chunk in slice_by_size(degrees, _EDGES_PER_STEP):
                pairs = np.repeat(frontier[chunk] - nodes[chunk], degrees[chunk])
                pairs += neighbours[
                    concat_ranges(offsets[nodes[chunk]], degrees[chunk])
                ]
                pairs = np.sort(pairs[~visited[pairs]])
                pairs = pairs[run_offsets(pairs)[:-1]]
                visited[pairs] = True
                reached.append(
                    pairs[
                        _paired_dot_products(
                            queries, pairs // num_nodes, self.vectors, pairs % num_nodes
                        )
                        >= threshold
                    ]
                )
            frontier = np.concatenate(reached)
        return is_hit.reshape(len(queries), num_nodes)
