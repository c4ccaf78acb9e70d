"""A hierarchical navigable small-world (HNSW) graph (Malkov and Yashunin, 2018) over one shard's unit vectors.

Searches are batched and advance in lockstep, so the work is vectorized in NumPy instead of running in Python loops.
"""

import numpy as np

DEGREE = 32
_LAYER_RATIO = 16
_BUILD_BEAM_WIDTH = 48
_INSERT_BATCH_SIZE = 512
_VISITED_BYTES = 32 << 20
_SEARCH_BATCH_SIZE = 1_024
_MISSING_SIMILARITY = -2.0


class SmallWorld:
    """An HNSW index. `layers[level][node]` lists a node's neighbours, padded with the node itself.

    The vectors must be in random order: instead of assigning random levels, each layer takes the first 1/16 of
    the nodes in the layer below. Node 0 is the entry point.
    """

    def __init__(self, vectors: np.ndarray, layers: list[np.ndarray]):
        self.vectors, self.layers = vectors, layers

    @classmethod
    def build(cls, vectors: np.ndarray) -> "SmallWorld":
        layer_sizes = [len(vectors)]
        while layer_sizes[-1] > DEGREE:
            layer_sizes.append(layer_sizes[-1] // _LAYER_RATIO)
        graph = cls(
            vectors,
            [
                np.repeat(np.arange(size, dtype=np.int32)[:, None], DEGREE, axis=1)
                for size in layer_sizes
            ],
        )
        start = 1
        while start < len(vectors):
            end = min(
                start + start // 4 + 1,
                start + _INSERT_BATCH_SIZE,
                *(size for size in layer_sizes if size > start),
            )
            graph._insert(np.arange(start, end))
            start = end
        return graph

    def search(
        self, queries: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top `beam_width` nodes found per query and their similarities. Unfilled slots score below -1."""
        nodes = np.zeros((len(queries), 1), np.int64)
        for level in reversed(range(len(self.layers))):
            nodes, similarities = self._search_layer(
                queries, nodes[:, 0], level, 1 if level else beam_width
            )
        return nodes, similarities

    @property
    def searches_at_once(self) -> int:
        """The query batch size for `search` that keeps the visited flags within the memory budget."""
        return int(np.clip(_VISITED_BYTES // len(self.vectors), 1, _SEARCH_BATCH_SIZE))

    def _search_layer(
        self, queries: np.ndarray, entry_points: np.ndarray, level: int, beam_width: int
    ):
        adjacency = self.layers[level]
        active_ids = np.arange(len(queries))
        visited = np.zeros((len(queries), len(adjacency)), bool)
        visited[active_ids, entry_points] = True
        results = np.full(
            (len(queries), beam_width),
            _pack_candidates(np.zeros(1, np.int64), np.full(1, _MISSING_SIMILARITY))
            | 1,
        )
        results[:, :1] = _pack_candidates(
            entry_points[:, None], self._similarities(queries, entry_points[:, None])
        )
        beams = results.copy()
        while len(active_ids):
            best = (beams & 1).argmin(axis=1)
            rows = np.arange(len(active_ids))
            current = beams[rows, best]
            if (finished := current & 1 == 1).any():
                results[active_ids[finished]] = beams[finished]
                active_ids = active_ids[~finished]
                beams = beams[~finished]
                queries = queries[~finished]
                best = best[~finished]
                current = current[~finished]
                rows = rows[: len(active_ids)]
            beams[rows, best] = current | 1
            neighbours = adjacency[_nodes(current)]
            flat_indices = active_ids[:, None] * len(adjacency) + neighbours
            candidates = _pack_candidates(
                neighbours, self._similarities(queries, neighbours)
            )
            candidates[visited.ravel()[flat_indices]] = np.iinfo(np.int64).max
            visited.ravel()[flat_indices] = True
            beams = np.sort(np.hstack([beams, candidates]), axis=1)[:, :beam_width]
        return _nodes(results), (results >> 32) / -(2.0**29)

    def _similarities(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        return (self.vectors.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0]

    def _insert(self, new_nodes: np.ndarray) -> None:
        """Insert nodes of the same level. They are not reachable yet, so they are compared to each other directly."""
        queries = self.vectors[new_nodes]
        nodes = np.zeros((len(new_nodes), 1), np.int64)
        batch_similarities = queries @ queries.T
        np.fill_diagonal(batch_similarities, _MISSING_SIMILARITY)
        for level, adjacency in reversed(list(enumerate(self.layers))):
            in_layer = new_nodes[0] < len(adjacency)
            nodes, similarities = self._search_layer(
                queries, nodes[:, 0], level, _BUILD_BEAM_WIDTH if in_layer else 1
            )
            if in_layer:
                candidates = np.hstack(
                    [
                        _pack_candidates(nodes, similarities),
                        np.sort(
                            _pack_candidates(new_nodes[None, :], batch_similarities)
                        )[:, : DEGREE // 8],
                    ]
                )
                adjacency[new_nodes] = self._choose(new_nodes, candidates)
                self._link_back(
                    adjacency,
                    np.repeat(new_nodes, DEGREE // 2),
                    adjacency[new_nodes, : DEGREE // 2].ravel(),
                )

    def _link_back(
        self, adjacency: np.ndarray, sources: np.ndarray, targets: np.ndarray
    ) -> None:
        """Add reverse links by reselecting each target's neighbours from its current ones and the new sources."""
        order = np.argsort(targets, kind="stable")
        unique_targets, offsets, row = np.unique(
            targets[order], return_index=True, return_inverse=True
        )
        column = np.arange(len(order)) - offsets[row]
        incoming = np.repeat(
            unique_targets[:, None], min(column.max() + 1, DEGREE // 4), axis=1
        )
        in_bounds = column < incoming.shape[1]
        incoming[row[in_bounds], column[in_bounds]] = sources[order][in_bounds]
        for start in range(0, len(unique_targets), _INSERT_BATCH_SIZE):
            batch = unique_targets[start : start + _INSERT_BATCH_SIZE]
            nodes = np.sort(
                np.hstack([adjacency[batch], incoming[start : start + len(batch)]])
            )
            is_self_or_duplicate = (nodes == batch[:, None]) | (
                np.diff(nodes, prepend=-1) == 0
            )
            similarities = np.where(
                is_self_or_duplicate,
                _MISSING_SIMILARITY,
                self._similarities(self.vectors[batch], nodes),
            )
            adjacency[batch] = self._choose(
                batch, _pack_candidates(nodes, similarities)
            )

    def _choose(self, base_nodes: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Select neighbours with the HNSW heuristic, filling any remaining slots with pruned candidates.

        A candidate is pruned unless it is closer to the base node than to every neighbour already selected. This
        preserves links that lead out of a tight cluster.
        """
        candidates = np.sort(candidates)
        nodes = _nodes(candidates)
        similarities = (candidates >> 32) / -(2.0**29)
        candidate_vectors = self.vectors[nodes]
        dominates = candidate_vectors @ candidate_vectors.transpose(
            0, 2, 1
        ) >= similarities[:, None, :].astype(np.float32)
        is_pruned = np.zeros(nodes.shape, bool)
        for rank in range(nodes.shape[1] - 1):
            is_pruned[:, rank + 1 :] |= (
                dominates[:, rank, rank + 1 :] & ~is_pruned[:, rank, None]
            )
        is_missing = similarities < -1.5
        order = np.argsort(
            is_pruned + 2 * is_missing.astype(np.int8), axis=1, kind="stable"
        )[:, :DEGREE]
        return np.take_along_axis(
            np.where(is_missing, base_nodes[:, None], nodes), order, axis=1
        )


def _pack_candidates(nodes: np.ndarray, similarities: np.ndarray) -> np.ndarray:
    """Pack each candidate into an int64 that sorts by descending similarity. The lowest bit flags it as expanded."""
    return (similarities * -(2.0**29)).astype(np.int64) << 32 | nodes << 1


def _nodes(packed: np.ndarray) -> np.ndarray:
    return (packed & 0xFFFFFFFF) >> 1
