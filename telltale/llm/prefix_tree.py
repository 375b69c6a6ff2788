"""Prefix-tree similarity join between two bounded collections of sorted sets."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np

# Maximum number of cells in the token-by-probe membership matrix. Probes are batched to stay within it.
MEMBERSHIP_CELLS = 2**25


@dataclass
class Node:
    """A trie node with the ``tokens`` shared by all sets in its subtree, and size bounds used for pruning."""

    tokens: np.ndarray
    most_remaining: int
    smallest_size: int
    ending: list[int]
    children: list["Node"] = field(default_factory=list)


class PrefixTree:
    """A path-compressed trie of token arrays sorted in ascending order.

    ``sizes`` are the full set sizes. They may exceed the array lengths, as tokens unique to one set can be omitted.
    """

    def __init__(self, sets: Sequence[np.ndarray], sizes: np.ndarray):
        self._alphabet = np.unique(np.concatenate(sets))
        self._sizes = sizes
        self._root = _build_trie(
            [np.searchsorted(self._alphabet, tokens) for tokens in sets], sizes
        )

    def join(
        self,
        probes: Sequence[np.ndarray],
        sizes: np.ndarray,
        percent: int,
        start_tokens: np.ndarray,
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (set index, probe indices) for pairs with a Jaccard similarity of at least ``percent`` / 100.

        A pair is reported only if its first common token is in ``start_tokens``.
        """
        start_mask = np.isin(self._alphabet, start_tokens)
        batch_size = max(1, MEMBERSHIP_CELLS // len(self._alphabet))
        for start in range(0, len(probes), batch_size):
            membership = self._membership(probes[start : start + batch_size])
            for set_id, matches in self._walk(
                membership, sizes[start : start + batch_size], percent, start_mask
            ):
                yield set_id, start + matches

    def _membership(self, probes: Sequence[np.ndarray]) -> np.ndarray:
        membership = np.zeros((len(self._alphabet), len(probes)), bool)
        for column, tokens in enumerate(probes):
            rows = np.minimum(
                np.searchsorted(self._alphabet, tokens), len(self._alphabet) - 1
            )
            membership[rows[self._alphabet[rows] == tokens], column] = True
        return membership

    def _walk(
        self,
        membership: np.ndarray,
        sizes: np.ndarray,
        percent: int,
        start_mask: np.ndarray,
    ) -> Iterator[tuple[int, np.ndarray]]:
        # Traverse the trie with all probes at once, so the overlap with a shared prefix is computed once per subtree.
        n_tokens, n_probes = membership.shape
        flat_indices = np.flatnonzero(membership.T)
        probe_ends = np.cumsum(membership.sum(axis=0))
        stack = [(self._root, np.arange(n_probes), np.zeros(n_probes, np.int64))]
        while stack:
            node, active, overlaps = stack.pop()
            if len(node.tokens):
                hits = membership[node.tokens][:, active]
                n_hits = hits.sum(axis=0)
                valid_start = (
                    (overlaps > 0)
                    | (n_hits == 0)
                    | start_mask[node.tokens[hits.argmax(axis=0)]]
                )
                overlaps = overlaps + n_hits
                remaining = probe_ends[active] - np.searchsorted(
                    flat_indices, active * n_tokens + node.tokens[-1], "right"
                )
                max_overlaps = overlaps + np.minimum(remaining, node.most_remaining)
                is_candidate = valid_start & _meets_jaccard_threshold(
                    max_overlaps, sizes[active] + node.smallest_size, percent
                )
                active, overlaps = active[is_candidate], overlaps[is_candidate]
            if not len(active):
                continue
            for set_id in node.ending:
                yield set_id, active[
                    _meets_jaccard_threshold(
                        overlaps, sizes[active] + self._sizes[set_id], percent
                    )
                ]
            stack.extend((child, active, overlaps) for child in node.children)


def _meets_jaccard_threshold(
    overlap: np.ndarray, size_sum: np.ndarray, percent: int
) -> np.ndarray:
    return 100 * overlap >= percent * (size_sum - overlap)


def _build_trie(sets: Sequence[np.ndarray], sizes: np.ndarray) -> Node:
    roots: list[Node] = []
    stack = [(roots, list(range(len(sets))), 0)]
    while stack:
        siblings, set_ids, start = stack.pop()
        first = sets[set_ids[0]]
        end = min(len(sets[set_id]) for set_id in set_ids)
        for set_id in set_ids[1:]:
            mismatches = np.flatnonzero(first[start:end] != sets[set_id][start:end])
            end = start + int(mismatches[0]) if len(mismatches) else end
        node = Node(
            first[start:end],
            max(len(sets[set_id]) for set_id in set_ids) - end,
            sizes[set_ids].min(),
            [],
        )
        branches: dict[int, list[int]] = {}
        for set_id in set_ids:
            has_suffix = len(sets[set_id]) > end
            (
                branches.setdefault(sets[set_id][end], [])
                if has_suffix
                else node.ending
            ).append(set_id)
        siblings.append(node)
        stack.extend((node.children, branch, end) for branch in branches.values())
    return roots[0]
