"""Jaccard similarity self-join using a prefix tree of ordered sets."""

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np

from starcast.llm.arrays import lengths_to_offsets, segment_ids


def _common_prefix_length(first: np.ndarray, second: np.ndarray) -> int:
    length = min(len(first), len(second))
    mismatches = np.flatnonzero(first[:length] != second[:length])
    return int(mismatches[0]) if len(mismatches) else length


class SetTrie:
    """A path-compressed trie of token lists, each in ascending order.

    The lists are sorted lexicographically, so each node covers a range of them and branches where adjacent lists
    diverge. Tokens unique to one list cannot overlap and are dropped; ``sizes`` holds the full set sizes.
    """

    def __init__(self, tokens: np.ndarray, lengths: np.ndarray, sizes: np.ndarray):
        _, ranks, counts = np.unique(tokens, return_inverse=True, return_counts=True)
        is_shared = (counts > 1)[ranks]
        ranks = (np.cumsum(counts > 1) - 1)[ranks[is_shared]]
        paths = np.split(
            ranks, lengths_to_offsets(is_shared)[lengths_to_offsets(lengths)[1:-1]]
        )
        self._order = np.array(
            sorted(range(len(paths)), key=lambda i: paths[i].astype(">u4").tobytes())
        )
        self._paths = [paths[i] for i in self._order]
        self._sizes = sizes[self._order]
        self._lengths = np.array([len(path) for path in self._paths])
        self._common = [_common_prefix_length(*pair) for pair in pairwise(self._paths)]

        ranks = np.concatenate(self._paths)
        set_indices = segment_ids(self._lengths)
        self._holds = np.zeros((np.count_nonzero(counts > 1), len(paths)), bool)
        self._holds[ranks, set_indices] = True
        self._by_holder = set_indices * len(self._holds) + ranks
        self._ends = np.cumsum(self._lengths)

    def _tokens_after(self, set_indices: np.ndarray, token: int) -> np.ndarray:
        return self._ends[set_indices] - np.searchsorted(
            self._by_holder, set_indices * len(self._holds) + token, "right"
        )

    def similar_sets(self, threshold: Fraction) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (set index, matching indices) with Jaccard similarity of at least ``threshold``, each pair once.

        A single depth-first traversal probes with all sets at once. Each probe's overlap with a node's path is
        computed once for the whole subtree. A probe is pruned when the tokens remaining in it and in the subtree
        are too few to reach the threshold, and subtrees with no probes left are skipped.
        """
        n_sets = len(self._paths)
        stack = [
            (0, n_sets, 0, np.arange(n_sets), np.zeros(n_sets, np.int64), self._lengths)
        ]
        while stack:
            low, high, depth, probes, overlap, n_remaining = stack.pop()
            end = min(self._common[low : high - 1], default=self._lengths[low])
            edge_label = self._paths[low][depth:end]
            if len(edge_label):
                overlap = (
                    overlap
                    + self._holds[edge_label, :high].sum(axis=0, dtype=np.int32)[probes]
                )
                n_remaining = self._tokens_after(probes, edge_label[-1])
            max_overlap = overlap + np.minimum(
                n_remaining, self._lengths[low:high].max() - end
            )
            min_union = self._sizes[probes] + self._sizes[low:high].min() - max_overlap
            is_candidate = (
                max_overlap * threshold.denominator >= min_union * threshold.numerator
            )
            probes = probes[is_candidate]
            overlap = overlap[is_candidate]
            n_remaining = n_remaining[is_candidate]
            if not len(probes):
                continue
            if high - low == 1:
                yield self._order[low], self._order[probes]
                continue
            split_points = [
                i for i in range(low + 1, high) if self._common[i - 1] == end
            ]
            for child_low, child_high in pairwise([low, *split_points, high]):
                if n_probes := np.searchsorted(probes, child_high - 1):
                    probe_state = (
                        probes[:n_probes],
                        overlap[:n_probes],
                        n_remaining[:n_probes],
                    )
                    stack.append((child_low, child_high, end, *probe_state))
