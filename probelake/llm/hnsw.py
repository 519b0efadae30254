"""Hierarchical navigable small-world (HNSW) index over one shard's unit vectors (Malkov and Yashunin, 2018).

Nodes are numbered so that each layer contains a prefix of them, and node 0 is the entry point.
Links are stored layer by layer in one flat array, with a fixed number of slots per node and -1
in unused slots. Queries are searched in batches so that NumPy can vectorize each step.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from probelake.llm.arrays import lengths_to_offsets, concat_ranges

# Number of queries searched per batch, and number of nodes expanded per query in each step.
WALKS, _STRIDE = 256, 4

# Gather vectors for this many queries at a time so that they stay in the CPU cache.
_GATHER_BATCH_SIZE = 32


class SearchResult(NamedTuple):
    """Nodes per query in descending order of similarity, padded with node -1 and similarity ``-inf``."""

    nodes: np.ndarray
    similarities: np.ndarray


class Graph:
    """HNSW graph with up to ``degree`` links per node on upper layers, and twice that on the base layer."""

    def __init__(
        self, vectors: np.ndarray, degree: int, links: np.ndarray | None = None
    ):
        self.vectors = vectors
        self.degree = degree
        # The caller passes vectors in random order, so a prefix is a random sample of nodes for the layer above.
        layer_sizes = [len(vectors)]
        while layer_sizes[-1] // degree > 1:
            layer_sizes.append(layer_sizes[-1] // degree)
        offsets = lengths_to_offsets(
            [
                size * degree * (1 if level else 2)
                for level, size in enumerate(layer_sizes)
            ]
        )
        self.links = np.full(offsets[-1], -1, np.int32) if links is None else links
        self._layers = [
            layer.reshape(size, -1)
            for layer, size in zip(np.split(self.links, offsets[1:-1]), layer_sizes)
        ]
        # Visited flags per query and node, including -1. Searches clear only the flags they set to avoid a full reset.
        self._is_seen = np.zeros(WALKS * (len(vectors) + 1), bool)

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam: int) -> "Graph":
        """Build a graph from pre-shuffled vectors, linking each to the best of its ``beam`` nearest candidates."""
        graph, num_inserted = cls(vectors, degree), 1
        for level in reversed(range(len(graph._layers))):
            while num_inserted < len(graph._layers[level]):
                end = min(
                    num_inserted + min(WALKS, num_inserted), len(graph._layers[level])
                )
                graph._insert(np.arange(num_inserted, end), level, beam)
                num_inserted = end
        return graph

    def search(self, queries: np.ndarray, beam: int) -> SearchResult:
        """Descend greedily from the entry point and return the ``beam`` nearest nodes visited on the base layer."""
        results = [
            self._descend(queries[start : start + WALKS], beam)
            for start in range(0, len(queries), WALKS)
        ]
        return SearchResult(*map(np.vstack, zip(*results)))

    def _descend(self, queries: np.ndarray, beam: int) -> SearchResult:
        found = self._entry(queries)
        for level in reversed(range(len(self._layers))):
            found = self._walk(queries, found, level, 1 if level else beam)
        return found

    def _entry(self, queries: np.ndarray) -> SearchResult:
        return self._measure(queries, np.zeros((len(queries), 1), np.int64))

    def _insert(self, nodes: np.ndarray, top_level: int, beam: int) -> None:
        vectors = self.vectors[nodes]
        # Nodes in the same batch are not yet reachable by search, so add the earlier ones as candidates directly.
        is_earlier = nodes < nodes[:, None]
        batch_candidates = SearchResult(
            np.where(is_earlier, nodes, -1),
            np.where(is_earlier, vectors @ vectors.T, -np.inf),
        )
        found = self._entry(vectors)
        for level in reversed(range(len(self._layers))):
            found = self._walk(vectors, found, level, beam if level <= top_level else 1)
            if level <= top_level:
                neighbors = self._diverse(
                    _merge_nearest(beam, found, batch_candidates), self.degree
                )
                self._layers[level][nodes, : neighbors.shape[1]] = neighbors
                self._link_back(nodes, neighbors, self._layers[level])

    def _walk(
        self, queries: np.ndarray, found: SearchResult, level: int, beam: int
    ) -> SearchResult:
        """Run best-first search on one layer until every node in each beam has been expanded."""
        layer = self._layers[level]
        query_offsets = np.arange(len(queries)) * (len(self.vectors) + 1) + 1
        padding = SearchResult(
            np.full((len(queries), beam), -1), np.full((len(queries), beam), -np.inf)
        )
        beams = _smallest_keys(beam, _pack_keys(found), _pack_keys(padding))
        # The flag just before each query's offset belongs to padding node -1. Set it so that padding is skipped.
        visited_indices = [
            query_offsets - 1,
            (query_offsets[:, None] + found.nodes).ravel(),
        ]
        self._is_seen[np.concatenate(visited_indices)] = True
        while len(slots := np.flatnonzero((beams & 1).astype(bool))):
            unexpanded_counts = np.bincount(slots // beam)
            active_queries = np.flatnonzero(unexpanded_counts)
            slots = slots[concat_ranges(0, unexpanded_counts) < _STRIDE]
            beams.flat[slots] -= 1
            flat_indices = (
                layer[_unpack_nodes(beams.flat[slots])]
                + query_offsets[slots // beam, None]
            ).ravel()
            flat_indices = np.sort(flat_indices.compress(~self._is_seen[flat_indices]))
            flat_indices = flat_indices.compress(np.diff(flat_indices, prepend=-1) != 0)
            self._is_seen[flat_indices] = True
            visited_indices.append(flat_indices)
            counts = np.diff(
                np.searchsorted(flat_indices, query_offsets[active_queries]),
                append=len(flat_indices),
            )
            candidates = np.full((len(active_queries), counts.max()), -1)
            candidates[np.arange(counts.max()) < counts[:, None]] = (
                flat_indices - np.repeat(query_offsets[active_queries], counts)
            )
            beams[active_queries] = _smallest_keys(
                beam,
                beams[active_queries],
                _pack_keys(self._measure(queries[active_queries], candidates)),
            )
        self._is_seen[np.concatenate(visited_indices)] = False
        return _unpack_keys(beams)

    def _measure(self, queries: np.ndarray, nodes: np.ndarray) -> SearchResult:
        similarities = np.empty((*nodes.shape, 1), np.float32)
        for batch, vectors in self._gather(nodes):
            similarities[batch] = vectors @ queries[batch, :, None]
        return SearchResult(nodes, np.where(nodes >= 0, similarities[..., 0], -np.inf))

    def _gather(self, nodes: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
        for start in range(0, len(nodes), _GATHER_BATCH_SIZE):
            yield slice(start, start + _GATHER_BATCH_SIZE), self.vectors.take(
                nodes[start : start + _GATHER_BATCH_SIZE], axis=0
            )

    def _diverse(self, candidates: SearchResult, num_neighbors: int) -> np.ndarray:
        """Select neighbors, preferring candidates closer to the node than to any already selected neighbor.

        Remaining slots are filled with the nearest pruned candidates. This preserves links between
        clusters, whereas selecting by distance alone would keep all links within one cluster.
        """
        dominates = np.empty((*candidates.nodes.shape, candidates.nodes.shape[1]), bool)
        for batch, vectors in self._gather(candidates.nodes):
            dominates[batch] = (
                vectors @ vectors.transpose(0, 2, 1).copy()
                > candidates.similarities[batch, None, :]
            )
        is_pruned = candidates.nodes < 0
        for rank in range(candidates.nodes.shape[1]):
            is_pruned[:, rank + 1 :] |= (
                dominates[:, rank, rank + 1 :] & ~is_pruned[:, rank, None]
            )
        order = np.argsort(is_pruned, axis=1, kind="stable")[:, :num_neighbors]
        return np.take_along_axis(candidates.nodes, order, axis=1)

    def _link_back(
        self, nodes: np.ndarray, neighbors: np.ndarray, layer: np.ndarray
    ) -> None:
        """Add reverse links to the new nodes, reselecting the links of any neighbor that exceeds its maximum degree."""
        order = np.argsort(neighbors[neighbors >= 0], kind="stable")
        sources = np.repeat(nodes, np.count_nonzero(neighbors >= 0, axis=1))[order]
        targets, starts, source_counts = np.unique(
            neighbors[neighbors >= 0][order], return_index=True, return_counts=True
        )
        for count in np.unique(source_counts):
            in_group = source_counts == count
            new_links = sources[
                concat_ranges(starts[in_group], source_counts[in_group])
            ].reshape(-1, count)
            links = -np.sort(-np.hstack([layer[targets[in_group]], new_links]), axis=1)
            overflows = links[:, layer.shape[1]] >= 0
            candidates = _merge_nearest(
                links.shape[1],
                self._measure(
                    self.vectors[targets[in_group][overflows]], links[overflows]
                ),
            )
            links[overflows, : layer.shape[1]] = self._diverse(
                candidates, layer.shape[1]
            )
            layer[targets[in_group]] = links[:, : layer.shape[1]]


def _merge_nearest(k: int, *results: SearchResult) -> SearchResult:
    """Merge search results, keeping the ``k`` nearest nodes per query."""
    return _unpack_keys(_smallest_keys(k, *map(_pack_keys, results)))


def _smallest_keys(k: int, *keys: np.ndarray) -> np.ndarray:
    return np.sort(np.hstack(keys), axis=1)[:, :k].copy()


def _pack_keys(found: SearchResult) -> np.ndarray:
    """Pack each node into an integer key that sorts by distance. The lowest bit is set until the node is expanded.

    Non-negative floats sort in the same order as their bit patterns, and integers sort several times faster.
    """
    distances = np.maximum(1 - found.similarities, 0).astype(np.float32, copy=False)
    return (
        distances.view(np.int32).astype(np.int64) << 32
        | (found.nodes + 1) << 1
        | (found.nodes >= 0)
    )


def _unpack_keys(keys: np.ndarray) -> SearchResult:
    return SearchResult(
        _unpack_nodes(keys), 1 - (keys >> 32).astype(np.int32).view(np.float32)
    )


def _unpack_nodes(keys: np.ndarray) -> np.ndarray:
    return ((keys & 0xFFFFFFFF) >> 1) - 1
