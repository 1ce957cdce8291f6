"""Batched Viterbi word segmentation that computes the forward scores of each shared prefix only once."""

import math
from collections.abc import Iterable, Iterator, Mapping
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starcast.llm.arrays import lengths_to_offsets, concat_ranges
from starcast.llm.text import code_points

# An out-of-vocabulary character gets the lowest piece score minus this penalty.
_UNKNOWN_PENALTY = 10.0
_MAX_CACHED_PAIRS = 300_000


def shared_prefix_lengths(words: pa.Array) -> np.ndarray:
    """Return the length in characters of each word's longest common prefix with the previous word."""
    chars, offsets = code_points(words)
    lengths = np.diff(offsets)
    min_lengths = np.minimum(lengths, np.append(0, lengths[:-1]))
    indices = concat_ranges(offsets[:-1], min_lengths)
    mismatches = np.flatnonzero(
        chars[indices]
        != chars[indices - np.repeat(np.append(0, lengths)[:-1], min_lengths)]
    )
    starts = lengths_to_offsets(min_lengths)[:-1]
    return np.minimum(
        np.append(mismatches, len(indices))[np.searchsorted(mismatches, starts)]
        - starts,
        min_lengths,
    )


class PrefixViterbi:
    """Finds the best segmentation of each word, given the piece ``scores``.

    For a unigram model, this is the path with the highest total score. For a BPE model (``by_merges``), a transition
    between two pieces is valid only if applying BPE to their concatenation yields the same two pieces. Exactly one
    path has only valid transitions, and it matches the result of applying BPE to the whole word.
    """

    def __init__(self, scores: Mapping[str, float], by_merges: bool):
        self._scores = scores
        self._unknown_score = min(scores.values(), default=0.0) - _UNKNOWN_PENALTY
        self._prefixes = {
            piece[:end] for piece in scores for end in range(1, len(piece) + 1)
        }
        self._may_follow = (
            lru_cache(_MAX_CACHED_PAIRS)(self._survives_merging) if by_merges else None
        )
        self.n_nodes_visited = 0

    def segment(self, words: pa.Array) -> tuple[np.ndarray, Iterator[list[str]]]:
        """Return the sort indices of the distinct ``words``, and each word's pieces in sorted order."""
        order = pc.sort_indices(words)
        sorted_words = words.take(order)
        return order.to_numpy(), self._walk(
            zip(sorted_words.to_pylist(), shared_prefix_lengths(sorted_words).tolist())
        )

    def _walk(self, words: Iterable[tuple[str, int]]) -> Iterator[list[str]]:
        """Segment sorted words as a depth-first trie traversal, backtracking to the shared prefix for each word.

        ``path`` has one entry per node from the root: the prefix's best score, the last piece on its best path,
        and the suffixes that can still be extended into a piece.
        """
        scores = self._scores
        prefixes = self._prefixes
        is_valid_pair = self._may_follow
        path = [(0.0, "", [""])]
        for word, prefix_length in words:
            del path[prefix_length + 1 :]
            self.n_nodes_visited += len(word) - prefix_length
            for character in word[prefix_length:]:
                best_score = -math.inf
                best_piece = None
                suffixes = []
                for suffix in path[-1][2]:
                    piece = suffix + character
                    if piece in prefixes:
                        suffixes.append(piece)
                        if piece in scores and not (is_valid_pair and best_piece):
                            score, previous, _ = path[-len(piece)]
                            score += scores[piece]
                            if (
                                is_valid_pair(previous, piece)
                                if is_valid_pair
                                else score > best_score
                            ):
                                best_score, best_piece = score, piece
                if not best_piece:
                    best_score = path[-1][0] + self._unknown_score
                    best_piece = character
                suffixes.append("")
                path.append((best_score, best_piece, suffixes))
            pieces, end = [], len(word)
            while end:
                pieces.append(piece := path[end][1])
                end -= len(piece)
            yield pieces[::-1]

    def _survives_merging(self, left: str, right: str) -> bool:
        """Return whether BPE merging (highest score first, leftmost on ties) yields exactly these pieces."""
        symbols = [*left, *right]
        get_score = self._scores.get
        merge_scores = [get_score(a + b, -math.inf) for a, b in pairwise(symbols)]
        while merge_scores and (best_score := max(merge_scores)) > -math.inf:
            idx = merge_scores.index(best_score)
            merged = symbols[idx] = symbols[idx] + symbols.pop(idx + 1)
            del merge_scores[idx]
            if idx:
                merge_scores[idx - 1] = get_score(symbols[idx - 1] + merged, -math.inf)
            if idx < len(merge_scores):
                merge_scores[idx] = get_score(merged + symbols[idx + 1], -math.inf)
        return symbols == ([left, right] if left else [right])
