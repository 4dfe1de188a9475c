"""Splitting a batch of texts into words and hashing words and word windows, with NumPy inside a task."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Texts are worked on in chunks of about this size, which keeps the temporary arrays in the processor's cache.
CHUNK_BYTES = 1 << 20

# The increment and the two multipliers of SplitMix64.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_MIX_SECOND = np.uint64(0x94D049BB133111EB)

_SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def _build_translation_table(in_word: Callable[[bytes], bool]) -> bytes:
    """A translation table that lower-cases A to Z and turns every separator into a space."""
    return b"".join(
        byte.lower() if in_word(byte) else b" "
        for byte in (bytes([code]) for code in range(256))
    )


# Words are runs of anything but ASCII white space, or of digits, ASCII letters and non-ASCII characters.
NON_BLANK = _build_translation_table(lambda byte: not byte.isspace())
ALPHANUMERIC = _build_translation_table(
    lambda byte: byte.isalnum() or not byte.isascii()
)


def chunk_texts(
    texts: pa.Array, size: int = CHUNK_BYTES
) -> Iterator[tuple[int, list[bytes]]]:
    """Consecutive lists of whole texts of about `size` bytes together, each with the index of its first text."""
    first, chunk, filled = 0, [], 0
    for text in texts:
        chunk.append(text.as_py())
        filled += len(chunk[-1]) + 1
        if filled >= size:
            yield first, chunk
            first, chunk, filled = first + len(chunk), [], 0
    if chunk:
        yield first, chunk


def mix64(values: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers under which every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * _MIX_FIRST
    values = (values ^ (values >> 27)) * _MIX_SECOND
    return values ^ (values >> 31)


def sliding_uint64(data: bytes) -> np.ndarray:
    """The eight bytes that start at each position, as one integer."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=1)


def offsets(counts: np.ndarray | Sequence[int]) -> np.ndarray:
    """Where each of several consecutive runs starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """`range(start, start + count)` for each pair, concatenated."""
    borders = offsets(counts)
    return np.arange(borders[-1]) + np.repeat(starts - borders[:-1], counts)


def find_true_runs(flags: np.ndarray) -> np.ndarray:
    """One (start, end) row per maximal run of true values."""
    padded = np.concatenate([[False], flags, [False]])
    return np.flatnonzero(padded[1:] != padded[:-1]).reshape(-1, 2)


def remove_spans(text: bytes, spans: Iterable[tuple[int, int]]) -> bytes:
    """What is left of a text outside sorted, disjoint (start, end) byte ranges."""
    borders = [0, *(border for span in spans for border in span), len(text)]
    return b"".join(text[start:end] for start, end in zip(borders[::2], borders[1::2]))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of the `width` consecutive values that start at each position; those that overhang are meaningless."""
    padded = np.concatenate([hashes, np.zeros(width - 1, np.uint64)])
    combined = hashes.copy()
    for step in range(1, width):
        combined *= GOLDEN_RATIO_64
        combined += padded[step : step + len(hashes)]
    return combined


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of several texts. Word `w` is `data[starts[w]:ends[w]]`, and text `t` has words `first[t]:first[t+1]`.

    `data` holds the translated texts, and text `t` begins in it at `origins[t]`.
    """

    data: bytes
    origins: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes], alphabet: bytes) -> TokenizedTexts:
        data = b" ".join([b"", *texts, b" " * 8]).translate(alphabet)
        origins = offsets([len(text) + 1 for text in texts]) + 1
        starts, ends = np.ascontiguousarray(
            find_true_runs(np.frombuffer(data, np.uint8) != _SPACE).T
        )
        return cls(data, origins, starts, ends, np.searchsorted(starts, origins))

    def counts(self) -> np.ndarray:
        """The number of words of each text."""
        return np.diff(self.first)

    def owners(self) -> np.ndarray:
        """The index of each word's text."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, taken eight bytes at a time."""
        lengths = self.ends - self.starts
        blocks = sliding_uint64(self.data)
        hashes = mix64(blocks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        long = np.flatnonzero(lengths > 8)
        further = (lengths[long] - 1) >> 3
        word = np.repeat(long, further)
        skipped = 8 * concat_ranges(np.ones_like(long), further)
        tails = (
            blocks[self.starts[word] + skipped]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word] - skipped, 8)]
        )
        np.add.at(
            hashes, word, mix64(tails + skipped.view(np.uint64) * GOLDEN_RATIO_64)
        )
        return mix64(hashes + lengths.view(np.uint64))

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The first word, the number of words and the hash of every window of `width` words within a text, in order.

        A text with fewer words, but at least one, is a single window.
        """
        counts, hashes = self.counts(), self.hashes()
        windows = np.maximum(counts - width + 1, counts > 0)
        heads = concat_ranges(self.first[:-1], windows)
        widths = np.repeat(np.minimum(counts, width), windows)
        found = window_hashes(hashes, width)[heads]
        for short in np.flatnonzero(widths < width):
            found[short] = window_hashes(
                hashes[heads[short] :][: widths[short]], widths[short]
            )[0]
        return heads, widths, found
