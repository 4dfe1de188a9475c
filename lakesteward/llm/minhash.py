"""MinHash signatures using one-permutation hashing with optimal densification, and their LSH band keys."""

from __future__ import annotations

import numpy as np

from lakesteward.llm.words import GOLDEN_RATIO_64, mix64

_EMPTY_BIN = ~np.uint64(0)

# Maximum number of bins probed in one densification step.
_PROBE_BATCH_SIZE = 1 << 18


def compute_signatures(
    shingle_hashes: np.ndarray, set_indices: np.ndarray, num_sets: int, num_bins: int
) -> np.ndarray:
    """Return one signature of `num_bins` values per set, given each shingle's hash and set index.

    A single hash acts as the permutation: its high bits select a bin, and each bin keeps its minimum hash. Two sets
    match in a bin with probability equal to their Jaccard similarity. The signature of an empty set is meaningless.
    """
    permuted = mix64(shingle_hashes)
    min_hashes = np.full(num_sets * num_bins, _EMPTY_BIN)
    np.minimum.at(
        min_hashes, set_indices * num_bins + _assign_bins(permuted, num_bins), permuted
    )
    return _densify(min_hashes.reshape(num_sets, num_bins))


def band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Return one 64-bit LSH bucket key per set and band. Values are salted by position so bands don't share keys."""
    num_sets, num_bins = signatures.shape
    salted = mix64(signatures + np.arange(num_bins, dtype=np.uint64) * GOLDEN_RATIO_64)
    return (
        salted.reshape(num_sets, num_bands, num_bins // num_bands)
        .sum(axis=2)
        .view(np.int64)
    )


def _assign_bins(hashes: np.ndarray, num_bins: int) -> np.ndarray:
    return ((hashes >> 32) * np.uint64(num_bins) >> 32).view(np.int64)


def _densify(sparse: np.ndarray) -> np.ndarray:
    """Fill each empty bin from the first non-empty bin in its random probe sequence.

    This is optimal densification (Shrivastava, 2017). The sequence depends only on the bin and the attempt number,
    so it is the same for every set.
    """
    num_bins = sparse.shape[1]
    filled = sparse != _EMPTY_BIN
    dense = sparse.copy()
    rows, empty_bins = np.nonzero(~filled & filled.any(axis=1, keepdims=True))
    offset = 0
    while len(rows):
        attempts = np.arange(
            offset,
            offset + max(1, min(offset, _PROBE_BATCH_SIZE // len(rows))),
            dtype=np.uint64,
        )
        probes = _assign_bins(
            mix64(
                (np.arange(1, num_bins + 1, dtype=np.uint64)[:, None] << 32 | attempts)
                * GOLDEN_RATIO_64
            ),
            num_bins,
        )
        probe_hits = filled[rows[:, None], probes[empty_bins]]
        found = probe_hits.any(axis=1)
        row, empty_bin = rows[found], empty_bins[found]
        dense[row, empty_bin] = sparse[
            row, probes[empty_bin, probe_hits[found].argmax(axis=1)]
        ]
        rows = rows[~found]
        empty_bins = empty_bins[~found]
        offset = offset + len(attempts)
    return dense
