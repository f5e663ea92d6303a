"""Exact top-k inner products of sparse non-negative vectors, using dual-tree search (Ram and Gray, KDD 2012).

Each tree node stores the element-wise maximum of the vectors in its subtree, so the inner product of two
nodes is an upper bound on that of any pair of their vectors. For two leaves, it is the exact score.
"""

from typing import NamedTuple

import numpy as np

_ABSENT = -1
# Approximate number of shared terms per batch of node pairs.
_BUNDLE_TERMS = 2**15


class TreeLevel(NamedTuple):
    """Non-zero term maxima for the nodes at one level. ``children`` holds each entry's left and right child indices."""

    node: np.ndarray
    value: np.ndarray
    children: np.ndarray | None


class VectorTree:
    """A balanced binary tree over vectors in index order. Similar vectors should be adjacent for effective pruning.

    Input is in sparse coordinate (COO) format (``vector``, ``term``, ``value``), with unique (vector, term) pairs.
    """

    def __init__(self, vector: np.ndarray, term: np.ndarray, value: np.ndarray):
        order = np.argsort(vector.astype(np.int64) << 32 | term)
        node = vector[order].astype(np.int32)
        term = term[order]
        value = value[order].astype(np.int64)
        self.levels = [TreeLevel(node, value, None)]
        while node[-1]:
            keys = (node >> 1).astype(np.int64) << 32 | term
            order = np.argsort(keys, kind="stable")
            is_new_key = np.diff(keys[order], prepend=-1) != 0
            children = np.full((2, is_new_key.sum()), _ABSENT, np.int32)
            children[node[order] & 1, np.cumsum(is_new_key) - 1] = order
            node = node[order[is_new_key]] >> 1
            term = term[order[is_new_key]]
            value = np.append(value, 0)[children].max(axis=0)
            self.levels.append(TreeLevel(node, value, children))
        self.root_terms = term


class TopKDocuments:
    """The running top ``k`` documents per item, sorted by descending score, then id. A score of 0 marks an empty slot."""

    def __init__(self, num_items: int, k: int):
        self.scores, self.ids = np.zeros((2, num_items, k), np.int64)

    def weakest(self, height: int) -> np.ndarray:
        """Return, for each item node at ``height``, the minimum score that could change the top k of any of its items."""
        return np.minimum.reduceat(
            np.maximum(self.scores[:, -1], 1),
            np.arange(0, len(self.scores), 1 << height),
        )

    def offer(self, items: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        affected_items = np.unique(items)
        k = self.scores.shape[1]
        items = np.append(items, np.repeat(affected_items, k))
        ids = np.append(ids, self.ids[affected_items])
        scores = np.append(scores, self.scores[affected_items])
        order = np.lexsort((ids, -scores, items))
        top_k_indices = order[
            np.searchsorted(items[order], affected_items)[:, None] + np.arange(k)
        ]
        self.ids[affected_items], self.scores[affected_items] = (
            ids[top_k_indices],
            scores[top_k_indices],
        )


class _NodePairs(NamedTuple):
    """A batch of node pairs at the given heights. ``places`` holds the entry indices of shared terms, grouped by pair."""

    heights: tuple[int, int]
    places: np.ndarray


def _split_node_pairs(
    pairs: _NodePairs, split_side: int, tree: VectorTree
) -> list[_NodePairs]:
    """Split the nodes on one side into their children and return the resulting batches of pairs."""
    heights = tuple(
        height - (side == split_side) for side, height in enumerate(pairs.heights)
    )
    child_batches = []
    for children in tree.levels[pairs.heights[split_side]].children:
        child_indices = children.take(pairs.places[split_side])
        present = np.flatnonzero(child_indices != _ABSENT)
        child_batches.append(
            np.stack(
                [
                    (child_indices if side == split_side else pairs.places[side]).take(
                        present
                    )
                    for side in (0, 1)
                ]
            )
        )
    if pairs.places.shape[1] < _BUNDLE_TERMS:
        child_batches = [np.hstack(child_batches)]
    return [_NodePairs(heights, indices) for indices in reversed(child_batches)]


def search(
    item_tree: VectorTree, doc_tree: VectorTree, ids: np.ndarray, leaders: TopKDocuments
) -> int:
    """Update ``leaders`` with every document that can enter an item's top k and return the number of leaf pairs scored.

    Traversal is depth-first, so leaves visited early raise the pruning thresholds for later nodes.
    """
    _, *shared_indices = np.intersect1d(
        item_tree.root_terms,
        doc_tree.root_terms,
        assume_unique=True,
        return_indices=True,
    )
    stack = [
        _NodePairs(
            (len(item_tree.levels) - 1, len(doc_tree.levels) - 1),
            np.stack(shared_indices),
        )
    ]
    num_scored = 0
    while stack:
        (item_height, doc_height), indices = stack.pop()
        if not indices.size:
            continue
        item_level = item_tree.levels[item_height]
        doc_level = doc_tree.levels[doc_height]
        item_nodes = item_level.node.take(indices[0])
        doc_nodes = doc_level.node.take(indices[1])
        pair_starts = np.flatnonzero(
            np.append(
                True,
                (item_nodes[1:] != item_nodes[:-1]) | (doc_nodes[1:] != doc_nodes[:-1]),
            )
        )
        upper_bounds = np.add.reduceat(
            item_level.value.take(indices[0]) * doc_level.value.take(indices[1]),
            pair_starts,
        )
        is_candidate = upper_bounds >= leaders.weakest(item_height).take(
            item_nodes.take(pair_starts)
        )
        if item_height == doc_height == 0:
            num_scored += len(pair_starts)
            leaders.offer(
                item_nodes[pair_starts[is_candidate]],
                ids[doc_nodes[pair_starts[is_candidate]]],
                upper_bounds[is_candidate],
            )
            continue
        indices = indices.compress(
            np.repeat(is_candidate, np.diff(pair_starts, append=len(item_nodes))),
            axis=1,
        )
        # Split item nodes first: items share fewer terms than documents do, so their upper bounds loosen faster.
        split_side = int(3 * item_height < doc_height)
        stack += _split_node_pairs(
            _NodePairs((item_height, doc_height), indices),
            split_side,
            (item_tree, doc_tree)[split_side],
        )
    return num_scored
