"""A hierarchical navigable small-world (HNSW) index (Malkov and Yashunin, 2018) over one shard's unit vectors.

Searches and inserts are batched so that they can be vectorized with numpy. The vectors must be in
random order, because each layer holds a prefix of the layer below.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from viewmill.llm.batches import positions_within_runs

DEGREE = 12
_BUILD_BEAM_WIDTH = 32
_UPPER_LAYER_BEAM_WIDTH = 4
_EXPANSION_BATCH_SIZE = 4
_BATCH_SIZE = 256
_BLOCK_CELLS = 2**21


class UnionFind:
    """Disjoint sets of integers, each represented by its smallest element."""

    def __init__(self, size: int):
        self._parent = np.arange(size)

    def find(self, nodes: np.ndarray) -> np.ndarray:
        while (self._parent[parents := self._parent[nodes]] != parents).any():
            self._parent[nodes] = self._parent[parents]
        return parents

    def unite(self, left: np.ndarray, right: np.ndarray) -> None:
        while len(left):
            left, right = self.find(left), self.find(right)
            disjoint = left != right
            left, right = left[disjoint], right[disjoint]
            np.minimum.at(
                self._parent, np.maximum(left, right), np.minimum(left, right)
            )


def _select_top_k(
    similarity: np.ndarray, k: int, *aligned_arrays: np.ndarray
) -> list[np.ndarray]:
    """Return each row's top ``k`` similarities, descending, and the matching entries of ``aligned_arrays``."""
    order = np.argsort(-similarity, axis=1, kind="stable")[:, :k]
    return [
        np.take_along_axis(values, order, axis=1)
        for values in (similarity, *aligned_arrays)
    ]


def _deduplicate_nodes(nodes: np.ndarray) -> np.ndarray:
    nodes = np.sort(nodes, axis=1)
    nodes[:, 1:][nodes[:, 1:] == nodes[:, :-1]] = -1
    return nodes


class Graph:
    """An HNSW graph. ``layers[0]`` holds every vector's links and each higher layer a subset. -1 means no link."""

    def __init__(self, vectors: np.ndarray, layers: list[np.ndarray]):
        self.vectors = vectors.astype(np.float32)
        self.layers = layers

    @classmethod
    def build(cls, vectors: np.ndarray) -> "Graph":
        sizes = [len(vectors)]
        while sizes[-1] > DEGREE:
            sizes.append(sizes[-1] // DEGREE)
        graph = cls(
            vectors, [np.full((size, 2 * DEGREE), -1, np.int32) for size in sizes]
        )
        # Batch sizes double up to _BATCH_SIZE, and no batch crosses a layer boundary.
        ends = {
            *sizes,
            *(2**power for power in range(_BATCH_SIZE.bit_length())),
            *range(_BATCH_SIZE, sizes[0], _BATCH_SIZE),
        }
        for start, end in pairwise(sorted(end for end in ends if end <= sizes[0])):
            graph._insert(np.arange(start, end))
        return graph

    def _similarity(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        return np.where(
            nodes >= 0, (self.vectors[nodes] @ queries[:, :, None])[:, :, 0], -np.inf
        )

    def _search_layer(
        self,
        links: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam_width: int,
    ) -> np.ndarray:
        """Run a beam search on one layer, expanding each query's nearest unexpanded nodes until none remain."""
        nodes = np.full((len(queries), beam_width), -1, np.int32)
        similarity = np.full(nodes.shape, -np.inf, np.float32)
        unexpanded = np.zeros(nodes.shape, bool)
        visited = np.zeros((len(queries), len(links) + 1), bool)
        active = np.arange(len(queries))
        candidates = entry_points
        while len(active):
            candidates = _deduplicate_nodes(
                np.where(visited[active[:, None], candidates], -1, candidates)
            )
            visited[active[:, None], candidates] = True
            similarity[active], nodes[active], unexpanded[active] = _select_top_k(
                np.hstack(
                    [similarity[active], self._similarity(queries[active], candidates)]
                ),
                beam_width,
                np.hstack([nodes[active], candidates]),
                np.hstack([unexpanded[active], candidates >= 0]),
            )
            active = active[unexpanded[active].any(axis=1)]
            to_expand = (
                active[:, None],
                np.argsort(~unexpanded[active], axis=1, kind="stable")[
                    :, :_EXPANSION_BATCH_SIZE
                ],
            )
            candidates = np.where(
                unexpanded[to_expand][:, :, None], links[nodes[to_expand]], -1
            )
            candidates = candidates.reshape(
                len(active), candidates.shape[1] * candidates.shape[2]
            )
            unexpanded[to_expand] = False
        return nodes

    def _diverse(
        self, nodes: np.ndarray, candidates: np.ndarray, count: int
    ) -> np.ndarray:
        """Select neighbours: first the candidates closer to the node than to any already selected, then the rest."""
        candidates = _deduplicate_nodes(
            np.where(candidates == nodes[:, None], -1, candidates)
        )
        similarity, candidates = _select_top_k(
            self._similarity(self.vectors[nodes], candidates), 3 * DEGREE, candidates
        )
        points = self.vectors[candidates]
        dominates = points @ points.transpose(0, 2, 1) > similarity[:, None, :]
        selected = candidates >= 0
        for rank in range(candidates.shape[1] - 1):
            selected[:, rank + 1 :] &= ~(
                selected[:, rank, None] & dominates[:, rank, rank + 1 :]
            )
        return _select_top_k(selected.astype(np.int8), count, candidates)[1]

    def _connect(
        self, links: np.ndarray, nodes: np.ndarray, candidates: np.ndarray
    ) -> None:
        selected = self._diverse(nodes, candidates, DEGREE)
        links[nodes, : selected.shape[1]] = selected
        sources = np.broadcast_to(nodes[:, None], selected.shape)[selected >= 0]
        targets = selected[selected >= 0]
        order = np.lexsort(
            (
                -np.einsum("ij,ij->i", self.vectors[sources], self.vectors[targets]),
                targets,
            )
        )
        unique_targets, incoming_counts = np.unique(targets, return_counts=True)
        rank = positions_within_runs(incoming_counts)
        row = np.repeat(np.arange(len(unique_targets)), incoming_counts)
        reverse_links = np.full((len(unique_targets), DEGREE), -1, np.int32)
        reverse_links[row[rank < DEGREE], rank[rank < DEGREE]] = sources[order][
            rank < DEGREE
        ]
        merged = -np.sort(
            -_deduplicate_nodes(np.hstack([links[unique_targets], reverse_links])),
            axis=1,
        )
        links[unique_targets] = merged[:, : 2 * DEGREE]
        overflow_rows = np.flatnonzero(merged[:, 2 * DEGREE] >= 0)
        for start in range(0, len(overflow_rows), _BATCH_SIZE):
            rows = overflow_rows[start : start + _BATCH_SIZE]
            links[unique_targets[rows]] = self._diverse(
                unique_targets[rows], merged[rows], 2 * DEGREE
            )

    def _insert(self, nodes: np.ndarray) -> None:
        queries = self.vectors[nodes]
        nearest = np.zeros((len(nodes), 1), np.int32)
        # Nodes in this batch are not yet reachable in the graph, so add them as candidates for each other.
        batch_neighbours = (
            nodes[0] + np.argsort(-(queries @ queries.T), axis=1)[:, : DEGREE + 1]
        ).astype(np.int32)
        for links in reversed(self.layers):
            in_layer = nodes[0] < len(links)
            nearest = self._search_layer(
                links,
                queries,
                nearest,
                _BUILD_BEAM_WIDTH if in_layer else _UPPER_LAYER_BEAM_WIDTH,
            )
            if in_layer:
                self._connect(links, nodes, np.hstack([nearest, batch_neighbours]))

    def search(
        self, queries: np.ndarray, beam_width: int, min_similarity: float
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (query indices, node indices) for beam search results at or above ``min_similarity``."""
        for start in range(0, len(queries), _BATCH_SIZE):
            batch = queries[start : start + _BATCH_SIZE].astype(np.float32)
            nearest = np.zeros((len(batch), 1), np.int32)
            for links in reversed(self.layers):
                nearest = self._search_layer(
                    links,
                    batch,
                    nearest,
                    beam_width if links is self.layers[0] else _UPPER_LAYER_BEAM_WIDTH,
                )
            similarity = np.hstack(
                [
                    self._similarity(batch, chunk)
                    for chunk in np.array_split(nearest, -(-beam_width // 64), axis=1)
                ]
            )
            query, rank = np.nonzero(similarity >= min_similarity)
            yield start + query, nearest[query, rank]

    def clusters(self, min_similarity: float) -> np.ndarray:
        """Return each node's connected component over the base-layer links at or above ``min_similarity``."""
        union_find = UnionFind(len(self.vectors))
        all_nodes = np.arange(len(self.vectors))
        for nodes in np.array_split(all_nodes, -(-len(all_nodes) // _BATCH_SIZE)):
            row, slot = np.nonzero(
                self._similarity(self.vectors[nodes], self.layers[0][nodes])
                >= min_similarity
            )
            union_find.unite(nodes[row], self.layers[0][nodes[row], slot])
        return union_find.find(all_nodes)


class RangeSearch:
    """Finds the members of a shard that meet a cosine similarity threshold for each query.

    The search only needs to hit one node in a cluster of near-duplicates; the whole cluster is then
    verified. Clusters larger than the beam width are therefore still found in full.
    """

    def __init__(self, members: np.ndarray, layers: list[np.ndarray], threshold: float):
        self._members = members
        self._graph = Graph(members, layers)
        self._threshold = threshold
        self._near = threshold - (1 - threshold) - 1e-5
        self._cluster = self._graph.clusters(self._near)

    def links(
        self,
        queries: np.ndarray,
        beam_width: int,
        query_nodes: np.ndarray | None = None,
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of matching (query, member) indices. ``query_nodes`` locates queries that are also members."""
        size = len(self._members)
        if beam_width >= size:
            cluster, hit_keys = np.zeros(size, int), np.arange(len(queries))
        else:
            hits = list(self._graph.search(queries, beam_width, self._near))
            if query_nodes is not None:
                hits.append((np.arange(len(query_nodes)), query_nodes))
            cluster = self._cluster
            hit_keys = np.unique(
                np.concatenate(
                    [cluster[node] * len(queries) + query for query, node in hits]
                )
            )
        by_cluster = np.argsort(cluster, kind="stable")
        bounds = np.searchsorted(cluster[by_cluster], np.arange(size + 1))
        cluster_ids, starts = np.unique(hit_keys // len(queries), return_index=True)
        for cluster_id, query_ids in zip(
            cluster_ids, np.split(hit_keys % len(queries), starts[1:])
        ):
            members = by_cluster[bounds[cluster_id] : bounds[cluster_id + 1]]
            points = self._members[members].T
            batch_size = max(1, _BLOCK_CELLS // len(members))
            for start in range(0, len(query_ids), batch_size):
                query, member = np.nonzero(
                    queries[query_ids[start : start + batch_size]] @ points
                    >= self._threshold
                )
                yield query_ids[start + query], members[member]

    def recall(self, queries: np.ndarray, beam_width: int) -> float:
        """Return the mean per-query recall at ``beam_width``, measured against brute force."""
        expected = np.array(
            [
                np.count_nonzero(self._members @ query >= self._threshold)
                for query in queries
            ]
        )
        found = sum(
            (
                np.bincount(query, minlength=len(queries))
                for query, _ in self.links(queries, beam_width)
            ),
            0 * expected,
        )
        return (
            float(np.minimum(found[expected > 0] / expected[expected > 0], 1).mean())
            if expected.any()
            else 1.0
        )

    def probes(self, count: int) -> np.ndarray:
        """Generate queries just within the threshold of random members. Real matches can be too rare to measure recall."""
        rng = np.random.default_rng(0)
        points = self._members[rng.integers(len(self._members), size=count)]
        orthogonal = rng.normal(size=points.shape)
        orthogonal -= points * (orthogonal * points).sum(axis=1, keepdims=True)
        orthogonal /= np.maximum(
            np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-300
        )
        cosine = self._threshold + (1 - self._threshold) / 20
        return cosine * points + np.sqrt(1 - cosine**2) * orthogonal
