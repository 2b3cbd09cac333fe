"""A hierarchical navigable small-world graph (HNSW; Malkov and Yashunin 2018) over one shard of unit vectors.

Queries traverse the graph in batches, so each step takes only a few array operations. Nodes are numbered
in random order and each layer holds a prefix of them, which makes node 0 the entry point.
"""

from functools import cached_property

import numpy as np

from panelrank.llm.linking import union_sets

NO_NODE = -1
DEGREE = 16
BUILD_BEAM_WIDTH = 40
INSERT_BATCH_SIZE = 256
# The search uses single precision; this margin retains every pair that would match in double precision.
_MARGIN = 1e-4


class SmallWorld:
    """An HNSW graph. ``layers[0]`` holds the adjacency lists of all nodes; each higher layer has fewer nodes."""

    def __init__(self, vectors: np.ndarray, layers: list[np.ndarray]):
        self.vectors = vectors.astype(np.float32)
        self.layers = layers

    @classmethod
    def build(cls, vectors: np.ndarray) -> "SmallWorld":
        """Build the graph from the top layer down. ``vectors`` must be in random order."""
        layer_sizes = [len(vectors)]
        while layer_sizes[-1] >= 2 * DEGREE:
            layer_sizes.append(layer_sizes[-1] // DEGREE)
        graph = cls(vectors, [])
        for size in reversed(layer_sizes):
            graph._add_layer(size, 2 * DEGREE if size == len(vectors) else DEGREE)
        return graph

    def nearest(
        self, queries: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's ``beam_width`` approximate nearest neighbours and cosine similarities, unsorted."""
        queries = queries.astype(np.float32)
        entry_points = np.zeros((len(queries), 1), np.int32)
        for layer in reversed(self.layers[1:]):
            entry_points, _ = self._walk(layer, queries, entry_points, 1)
        return self._walk(self.layers[0], queries, entry_points, beam_width)

    def cosines(self, points: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Return the cosine similarity of each point to each node in its row, or ``-inf`` for ``NO_NODE``."""
        return np.where(
            nodes == NO_NODE,
            -np.inf,
            np.matmul(self.vectors[nodes], points[:, :, None])[:, :, 0],
        )

    def _walk(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam_width: int,
    ):
        """Run beam search on one layer, expanding each query's best unexpanded node until none remain."""
        visited = np.zeros((len(queries), len(layer) + 1), bool)
        nodes = np.full((len(queries), beam_width), NO_NODE, np.int32)
        cosines = np.full(nodes.shape, -np.inf, np.float32)
        unexpanded = cosines.copy()
        active = np.arange(len(queries))
        candidates = entry_points
        while len(active):
            candidates = np.where(
                visited[active[:, None], candidates], NO_NODE, candidates
            )
            visited[active[:, None], candidates] = True
            new_cosines = self.cosines(queries[active], candidates)
            top_indices = np.argpartition(
                np.hstack([cosines[active], new_cosines]), -beam_width, axis=1
            )[:, -beam_width:]
            for current, added in (
                (nodes, candidates),
                (cosines, new_cosines),
                (unexpanded, new_cosines),
            ):
                current[active] = np.take_along_axis(
                    np.hstack([current[active], added]), top_indices, axis=1
                )
            active = active[unexpanded[active].max(axis=1) > -np.inf]
            slots = unexpanded[active].argmax(axis=1)
            unexpanded[active, slots] = -np.inf
            candidates = layer[nodes[active, slots]]
        return nodes, cosines

    def _add_layer(self, size: int, degree: int) -> None:
        """Insert the first ``size`` nodes into a new bottom layer in batches.

        A node's neighbours are selected from its search results and the earlier nodes in its batch.
        The first batch covers the entire layer above, so a descent always ends on an inserted node.
        """
        first_batch_size = max(
            INSERT_BATCH_SIZE, len(self.layers[0]) if self.layers else 0
        )
        layer = np.full((size, degree), NO_NODE, np.int32)
        self.layers.insert(0, layer)
        for batch in np.split(
            np.arange(size, dtype=np.int32),
            range(first_batch_size, size, INSERT_BATCH_SIZE),
        ):
            points = self.vectors[batch]
            candidates = np.where(batch < batch[:, None], batch, NO_NODE)
            cosines = np.where(candidates == NO_NODE, -np.inf, points @ points.T)
            if batch[0]:
                search_nodes, search_cosines = self.nearest(points, BUILD_BEAM_WIDTH)
                candidates = np.hstack([candidates, search_nodes])
                cosines = np.hstack([cosines, search_cosines])
            closest = np.take_along_axis(
                candidates, np.argsort(-cosines, axis=1)[:, :BUILD_BEAM_WIDTH], axis=1
            )
            neighbours = self._diverse(batch, closest, DEGREE)
            layer[batch, : neighbours.shape[1]] = neighbours
            self._link_back(layer, batch, neighbours)

    def _link_back(
        self, layer: np.ndarray, batch: np.ndarray, neighbours: np.ndarray
    ) -> None:
        """Add reverse edges from each neighbour to the new nodes that rank it highest, then prune excess edges."""
        ranks, rows = np.nonzero(neighbours.T != NO_NODE)
        order = np.argsort(neighbours[rows, ranks], kind="stable")
        targets, starts, inverse = np.unique(
            neighbours[rows, ranks][order], return_index=True, return_inverse=True
        )
        slots = np.arange(len(order)) - starts[inverse]
        within_limit = slots < DEGREE
        reverse_edges = np.full(
            (len(targets), min(slots.max(initial=0) + 1, DEGREE)), NO_NODE, np.int32
        )
        reverse_edges[inverse[within_limit], slots[within_limit]] = batch[rows[order]][
            within_limit
        ]
        candidates = -np.sort(-np.hstack([layer[targets], reverse_edges]), axis=1)
        degree = layer.shape[1]
        layer[targets] = candidates[:, :degree]
        overflow_rows = np.flatnonzero(candidates[:, degree] != NO_NODE)
        for chunk in np.split(
            overflow_rows,
            range(INSERT_BATCH_SIZE, len(overflow_rows), INSERT_BATCH_SIZE),
        ):
            layer[targets[chunk]] = self._diverse(
                targets[chunk], candidates[chunk], degree
            )

    def _diverse(
        self, nodes: np.ndarray, candidates: np.ndarray, count: int
    ) -> np.ndarray:
        """Select ``count`` neighbours per node using the HNSW diversity heuristic.

        Candidates closer to the node than to any selected neighbour come first, then the closest of the rest.
        """
        cosines = self.cosines(self.vectors[nodes], candidates)
        order = np.argsort(-cosines, axis=1)
        candidates, cosines = (
            np.take_along_axis(values, order, axis=1)
            for values in (candidates, cosines)
        )
        points = self.vectors[candidates]
        occludes = points @ points.transpose(0, 2, 1) > cosines[:, None, :]
        pruned = candidates == NO_NODE
        for rank in range(candidates.shape[1] - 1):
            pruned[:, rank + 1 :] |= (
                occludes[:, rank, rank + 1 :] & ~pruned[:, rank, None]
            )
        return np.take_along_axis(
            candidates, np.argsort(pruned, axis=1, kind="stable")[:, :count], axis=1
        )


class RangeSearch:
    """Finds the graph nodes whose cosine similarity to a query meets a threshold."""

    def __init__(self, vectors: np.ndarray, layers: list[np.ndarray], threshold: float):
        self.vectors = vectors
        self.threshold = threshold
        self._graph = SmallWorld(vectors, layers)

    def links(self, queries: np.ndarray, beam_width: int) -> np.ndarray:
        """Return a boolean query-by-node matrix of the matches found, each verified in double precision.

        When a node is in range, its entire connected component becomes candidates, so the beam width does
        not limit the number of matches. A beam as wide as the graph makes the search exhaustive.
        """
        matches = np.ones((len(queries), len(self.vectors)), bool)
        for start in range(0, len(queries), INSERT_BATCH_SIZE):
            points = queries[start : start + INSERT_BATCH_SIZE]
            candidates = matches[start : start + INSERT_BATCH_SIZE]
            if beam_width < len(self.vectors):
                nodes, cosines = self._graph.nearest(points, beam_width)
                rows, slots = np.nonzero(cosines >= self.threshold - _MARGIN)
                matched_components = np.zeros_like(candidates)
                matched_components[rows, self._clumps[nodes[rows, slots]]] = True
                candidates[:] = matched_components.take(self._clumps, axis=1)
            columns = np.flatnonzero(candidates.any(axis=0))
            candidates[:, columns] &= points @ self.vectors[columns].T >= self.threshold
        return matches

    @cached_property
    def _clumps(self) -> np.ndarray:
        """Each node's connected component in the bottom layer, using only edges that meet the threshold."""
        graph = self._graph
        roots = np.arange(len(self.vectors))
        for start in range(0, len(roots), INSERT_BATCH_SIZE):
            neighbours = graph.layers[0][start : start + INSERT_BATCH_SIZE]
            cosines = graph.cosines(
                graph.vectors[start : start + INSERT_BATCH_SIZE], neighbours
            )
            rows, slots = np.nonzero(cosines >= self.threshold - _MARGIN)
            union_sets(roots, start + rows, neighbours[rows, slots])
        return roots
