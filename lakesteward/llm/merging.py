"""Vectorised byte-pair encoding (BPE) merges over batches of words, with a contiguous array of ranks per word."""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd

from lakesteward.llm.words import offsets, concat_ranges

# Scanning a word's ranks once per merge is quadratic, so words longer than this use a heap instead.
SHORT_WORD_LENGTH = 64

_NO_MERGE = np.iinfo(np.uint32).max


class MergeTable:
    """Lookup table of BPE merge rules, built from (left id, right id, merged id) rows in rank order."""

    def __init__(self, merges: np.ndarray) -> None:
        self._pairs = pd.Index(merges[:, 0].astype(np.int64) << 32 | merges[:, 1])
        self._merged = merges[:, 2]

    def apply(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply merges to words given as concatenated symbol ids and lengths, and return them in the same format.

        The lowest-ranked pair merges first, with ties going to the leftmost. Short words with the same number of
        subwords are processed as rows of one matrix. Each merge shortens a word by one subword, so a single pass
        from the widest matrix to the narrowest completes all merges.
        """
        starts = offsets(lengths)[:-1]
        tokens, counts = symbols.copy(), lengths.copy()
        for word_idx in np.flatnonzero(lengths > SHORT_WORD_LENGTH):
            merged = self._merge_long(
                symbols[starts[word_idx] :][: lengths[word_idx]].tolist()
            )
            tokens[starts[word_idx] :][: len(merged)], counts[word_idx] = merged, len(
                merged
            )

        max_len = lengths[lengths <= SHORT_WORD_LENGTH].max(initial=1)
        words = np.empty(0, int)
        subwords = np.empty((0, max_len), np.int32)
        ranks = np.empty((0, max_len - 1), np.uint32)
        for width in range(max_len, 0, -1):
            new_words = np.flatnonzero(lengths == width)
            new_subwords = symbols[starts[new_words, None] + np.arange(width)]
            words = np.concatenate([words, new_words])
            subwords = np.concatenate([subwords, new_subwords])
            ranks = np.concatenate(
                [ranks, self._rank(new_subwords[:, :-1], new_subwords[:, 1:])]
            )
            done = ranks.min(axis=1, initial=_NO_MERGE) == _NO_MERGE
            (
                tokens[starts[words[done], None] + np.arange(width)],
                counts[words[done]],
            ) = (subwords[done], width)
            if width > 1:
                words, (subwords, ranks) = words[~done], self._merge_once(
                    subwords[~done], ranks[~done]
                )
        return tokens[concat_ranges(starts, counts)], counts

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) << 32 | right
        return (
            self._pairs.get_indexer(keys.ravel()).astype(np.uint32).reshape(keys.shape)
        )

    def _merge_once(
        self, subwords: np.ndarray, ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge the lowest-ranked pair in each row and recompute the ranks of the adjacent pairs."""
        num_rows, num_pairs = ranks.shape
        rows = np.arange(num_rows)
        best = ranks.argmin(axis=1)
        subwords[rows, best] = self._merged[ranks[rows, best]]
        keep = np.arange(num_pairs + 1) != best[:, None] + 1
        subwords = subwords[keep].reshape(num_rows, num_pairs)
        ranks = ranks[keep[:, 1:]].reshape(num_rows, num_pairs - 1)
        for neighbour in (best - 1, best):
            in_bounds = (neighbour >= 0) & (neighbour < num_pairs - 1)
            row, col = rows[in_bounds], neighbour[in_bounds]
            ranks[row, col] = self._rank(subwords[row, col], subwords[row, col + 1])
        return subwords, ranks

    def _merge_long(self, subwords: list[int | None]) -> list[int]:
        """Merge one long word using a linked list and a min-heap. A heap entry is stale once either subword changes."""
        end = len(subwords)
        prev_idx = list(range(-1, end))
        next_idx = list(range(1, end + 1))
        heap: list[tuple[int, int, int, int]] = []

        def push_pair(i: int) -> None:
            if (
                i >= 0
                and next_idx[i] < end
                and (key := subwords[i] << 32 | subwords[next_idx[i]]) in self._pairs
            ):
                heapq.heappush(
                    heap,
                    (self._pairs.get_loc(key), i, subwords[i], subwords[next_idx[i]]),
                )

        for i in range(end):
            push_pair(i)
        while heap:
            rank, i, left, right = heapq.heappop(heap)
            right_idx = next_idx[i]
            if subwords[i] == left and right_idx < end and subwords[right_idx] == right:
                subwords[i], subwords[right_idx] = int(self._merged[rank]), None
                next_idx[i], prev_idx[next_idx[right_idx]] = next_idx[right_idx], i
                push_pair(prev_idx[i])
                push_pair(i)
        return [subword for subword in subwords if subword is not None]
