"""Suffix array, Burrows-Wheeler transform (BWT) and capped longest common prefix (LCP) array for a block of bytes."""

from __future__ import annotations

import numpy as np

from lakesteward.llm.words import offsets


def label_equal_windows(data: bytes, length: int) -> np.ndarray:
    """Label each position so that two share a label if and only if the same `length` bytes start at both."""
    byte_values = np.frombuffer(data, np.uint8)
    # Symbols are numbered densely from 1; 0 is the end-of-text sentinel.
    symbols = np.append(
        np.cumsum(np.bincount(byte_values, minlength=256) > 0)[byte_values], 0
    )
    suffix_array = build_suffix_array(symbols, length)
    lcp = build_lcp_array(symbols[suffix_array - 1], length)
    labels = np.empty(len(symbols), np.int64)
    labels[suffix_array] = np.cumsum(lcp < length)
    return labels[:-1]


def build_suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Sort the suffixes by at least their first `depth` symbols, using prefix doubling.

    This partial ordering is sufficient for a backward search on patterns of up to `depth` symbols.
    """
    ranks, prefix_length = symbols.astype(np.int64), 1
    while True:
        # Each iteration packs as many subsequent ranks as fit into the sort key.
        bits = max(int(ranks.max()).bit_length(), 1)
        keys, ranks_per_key = ranks.copy(), 63 // bits
        for offset in range(
            prefix_length, ranks_per_key * prefix_length, prefix_length
        ):
            keys <<= bits
            keys[:-offset] |= ranks[offset:]
        order = np.argsort(keys)
        prefix_length = ranks_per_key * prefix_length
        if prefix_length >= depth:
            return order
        ranks[order] = offsets(np.diff(keys[order]) != 0)


def build_lcp_array(bwt: np.ndarray, threshold: int) -> np.ndarray:
    """Compute each suffix's common prefix length with its predecessor, capped at `threshold`, from the BWT alone.

    Uses the breadth-first algorithm of Beller, Gog, Ohlebusch and Schnattinger (2013). The queue holds suffix-array
    intervals of equal-length strings, and each is extended backwards by every symbol that precedes it. If the LCP
    entry at a new interval's end is still unset, the suffixes on either side share exactly that length. Values are
    therefore assigned in increasing order, and entries still unset at `threshold` have an LCP of at least that much.
    """
    size, search = len(bwt), _BackwardSearch(bwt)
    lcp = np.full(size + 1, threshold, np.int32)
    lcp[[0, size]] = 0
    starts = np.zeros(1, np.int32)
    ends = np.full(1, size, np.int32)
    for length in range(threshold):
        starts, ends = search.extend(starts, ends)
        unset = np.flatnonzero(lcp.take(ends) == threshold)
        if not len(unset):
            break
        starts = starts.take(unset)
        ends = ends.take(unset)
        lcp[ends] = length
    return lcp[:size]


class _BackwardSearch:
    """A wavelet matrix over the BWT, least significant bit first.

    Its levels are the passes of a stable radix sort, so traversing all of them maps a position to its index in the
    first column (LF mapping). During traversal, an interval splits into one interval per distinct symbol it contains.
    """

    def __init__(self, bwt: np.ndarray) -> None:
        symbols = bwt.astype(np.uint16)
        self._zeros_before = []
        for bit in range(int(symbols.max()).bit_length()):
            is_zero = symbols & (1 << bit) == 0
            zero_counts = np.zeros(len(symbols) + 1, np.int32)
            np.cumsum(is_zero, out=zero_counts[1:])
            self._zeros_before.append(zero_counts)
            symbols = np.concatenate(
                [symbols.compress(is_zero), symbols.compress(~is_zero)]
            )

    def extend(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the non-empty intervals obtained by prepending one symbol to each given interval's string."""
        for zero_counts in self._zeros_before:
            low = zero_counts.take(starts)
            high = zero_counts.take(ends)
            starts = np.concatenate([low, starts - low + zero_counts[-1]])
            ends = np.concatenate([high, ends - high + zero_counts[-1]])
            non_empty = np.flatnonzero(starts < ends)
            starts = starts.take(non_empty)
            ends = ends.take(non_empty)
        return starts, ends
