"""Benchmark decontamination: detect and remove corpus passages that overlap with benchmark test items.

An index of the items' hashed word windows (n-grams) is broadcast, so the corpus is scanned without a shuffle. Hash
matches are only candidates: the words are compared to rule out collisions before a hit is recorded.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from lakesteward.llm.expressions import let
from lakesteward.llm.tables import add_struct_fields, to_utf8_bytes
from lakesteward.llm.words import (
    ALPHANUMERIC,
    TokenizedTexts,
    chunk_texts,
    find_true_runs,
    window_hashes,
)
from lakesteward.sources.scratch import materialize

WINDOW_WORDS = 10

# Maximum bytes of item text per broadcast. The resulting index is about six times this size.
BROADCAST_TEXT_BYTES = 16 << 20

_SPAN_TYPE = pa.struct({"start": pa.int32(), "end": pa.int32()})
_CONTAMINATION_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "n_hit": pa.int64(),
        "hit_spans": pa.list_(_SPAN_TYPE),
        "hit_items": pa.list_(pa.string()),
    }
)


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    window: int = WINDOW_WORDS,
    broadcast_bytes: int = BROADCAST_TEXT_BYTES,
    text: str = "text",
) -> DataFrame:
    """Flag the words in each document that match a window of a test item; `items` has `item_id` and `text` columns.

    Words are runs of digits, ASCII letters and non-ASCII characters, with A-Z lowercased. A window is `window`
    consecutive words of an item, or the whole item if it is shorter. Adds `n_words`, `n_hit` (flagged word count),
    `hit_spans` (the byte range of each run of flagged words) and `hit_items` (distinct ids, as sorted strings). Null
    text in either table has no words. Items with a null id still flag words but are omitted from `hit_items`.

    If the total item text exceeds `broadcast_bytes`, it is broadcast in chunks, with one corpus scan per chunk.
    """
    previous_result = F.lit(None).cast(from_arrow_type(_CONTAMINATION_TYPE))
    broadcast_index = None
    for chunk in _chunk_items(items, broadcast_bytes):
        if broadcast_index is not None:
            docs = materialize(docs)
            broadcast_index.unpersist()
        broadcast_index = docs.sparkSession.sparkContext.broadcast(
            vars(_WindowIndex.of(chunk, window))
        )
        docs = add_struct_fields(
            docs, _match_windows(broadcast_index, to_utf8_bytes(text), previous_result)
        )
        previous_result = F.struct(*_CONTAMINATION_TYPE.names)
    return docs


def drop_contaminated(annotated_docs: DataFrame) -> DataFrame:
    """Filter out the documents flagged by `find_contamination` and drop the columns it added."""
    return annotated_docs.where(F.col("n_hit") == 0).drop(*_CONTAMINATION_TYPE.names)


def remove_contaminated_spans(
    annotated_docs: DataFrame, text: str = "text"
) -> DataFrame:
    """Remove the spans flagged by `find_contamination` from each text."""
    spans = F.col("hit_spans")
    text_bytes = F.col(text).cast("binary")
    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], F.length(text_bytes))

    def remove_spans(data: Column) -> Column:
        segments = F.zip_with(
            starts,
            ends,
            lambda start, end: F.substring(data, start + 1, end - start).cast("string"),
        )
        return F.array_join(segments, "")

    return annotated_docs.withColumn(
        text,
        F.when(F.size(spans) > 0, let(text_bytes, remove_spans)).otherwise(F.col(text)),
    )


def _chunk_items(
    items: DataFrame, max_bytes: int
) -> Iterator[list[tuple[str | None, bytes]]]:
    """Yield chunks of up to `max_bytes`. An oversized item gets its own chunk; empty input yields one empty chunk."""
    chunk, chunk_bytes = [], 0
    for item_id, text in items.select(
        F.col("item_id").cast("string"), to_utf8_bytes("text")
    ).toLocalIterator():
        item_bytes = len(text) + len(item_id or "") + 1
        if chunk and chunk_bytes + item_bytes > max_bytes:
            yield chunk
            chunk, chunk_bytes = [], 0
        chunk.append((item_id, bytes(text)))
        chunk_bytes += item_bytes
    yield chunk


@dataclass(frozen=True)
class _WindowIndex:
    """Index of item word windows, sorted by hash. Window `w` is `data[starts[w]:ends[w]]`, from item `owners[w]`."""

    item_ids: list[str | None]
    data: bytes
    widths: list[int]
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    owners: np.ndarray
    # Bitmap indexed by the low bits of each hash: a cheap prefilter that rejects most corpus windows.
    occupied: np.ndarray

    @classmethod
    def of(cls, items: Sequence[tuple[str | None, bytes]], window: int) -> _WindowIndex:
        words = TokenizedTexts.of([text for _, text in items], ALPHANUMERIC)
        positions, widths, hashes = words.shingles(window)
        order = np.argsort(hashes)
        occupied = np.zeros(8 << len(hashes).bit_length(), bool)
        occupied[hashes & np.uint64(len(occupied) - 1)] = True
        columns = (
            words.starts[positions],
            words.ends[positions + widths - 1],
            words.owners()[positions],
        )
        item_ids = [item_id for item_id, _ in items]
        starts, ends, owners = (column[order].astype(np.int32) for column in columns)
        return cls(
            item_ids,
            words.data,
            np.unique(widths).tolist(),
            hashes[order],
            starts,
            ends,
            owners,
            occupied,
        )

    def hits(
        self, words: TokenizedTexts
    ) -> Iterator[tuple[int, slice, frozenset[str | None]]]:
        """Yield (document index, word slice, item ids) for each occurrence of an indexed window."""
        word_hashes = words.hashes()
        doc_indices = words.owners()
        match_cache: dict[tuple[bytes, ...], frozenset[str | None]] = {}
        for width in self.widths:
            ngram_hashes = window_hashes(word_hashes, width)
            candidates = np.flatnonzero(
                self.occupied[ngram_hashes & np.uint64(len(self.occupied) - 1)]
            )
            candidates = candidates[
                candidates + width <= words.first[doc_indices[candidates] + 1]
            ]
            lows, highs = (
                np.searchsorted(self.hashes, ngram_hashes[candidates], side)
                for side in ("left", "right")
            )
            for start, low, high in np.column_stack([candidates, lows, highs])[
                lows < highs
            ].tolist():
                ngram = tuple(
                    words.data[
                        words.starts[start] : words.ends[start + width - 1]
                    ].split()
                )
                if ngram not in match_cache:
                    matches = (
                        i for i in range(low, high) if self._words_of(i) == ngram
                    )
                    match_cache[ngram] = frozenset(
                        self.item_ids[self.owners[i]] for i in matches
                    )
                if match_cache[ngram]:
                    yield doc_indices[start], slice(start, start + width), match_cache[
                        ngram
                    ]

    def _words_of(self, window: int) -> tuple[bytes, ...]:
        return tuple(self.data[self.starts[window] : self.ends[window]].split())


def _match_windows(
    broadcast_index: Broadcast, text: Column, previous_result: Column
) -> Column:
    @F.arrow_udf(from_arrow_type(_CONTAMINATION_TYPE))
    def scan_windows(texts: pa.Array, previous_results: pa.Array) -> pa.Array:
        index = _WindowIndex(**broadcast_index.value)
        previous = previous_results.to_pylist()
        results = (
            _accumulate_matches(index, chunk, previous[start : start + len(chunk)])
            for start, chunk in chunk_texts(texts)
        )
        return pa.array([row for rows in results for row in rows], _CONTAMINATION_TYPE)

    return scan_windows(text, previous_result)


def _accumulate_matches(
    index: _WindowIndex, texts: list[bytes], previous_results: list[dict | None]
) -> list[tuple]:
    """Return each text's matches, merged with its results from previous benchmark chunks."""
    words = TokenizedTexts.of(texts, ALPHANUMERIC)
    is_hit = np.zeros(len(words.starts), bool)
    items_by_doc: dict[int, set[str | None]] = {}
    for doc_idx, previous in enumerate(previous_results):
        if previous and previous["n_hit"]:
            items_by_doc[doc_idx] = set(previous["hit_items"])
            for span in previous["hit_spans"]:
                is_hit[
                    slice(
                        *np.searchsorted(
                            words.starts,
                            words.origins[doc_idx] + [span["start"], span["end"]],
                        )
                    )
                ] = True
    for doc_idx, window, item_ids in index.hits(words):
        is_hit[window] = True
        items_by_doc.setdefault(doc_idx, set()).update(item_ids)

    rows = [(count, 0, [], []) for count in words.counts().tolist()]
    for doc_idx, item_ids in items_by_doc.items():
        start, end = words.first[doc_idx : doc_idx + 2]
        run_starts, run_ends = start + find_true_runs(is_hit[start:end]).T
        starts = words.starts[run_starts] - words.origins[doc_idx]
        ends = words.ends[run_ends - 1] - words.origins[doc_idx]
        rows[doc_idx] = (
            end - start,
            (run_ends - run_starts).sum(),
            list(zip(starts, ends)),
            sorted(item_ids - {None}),
        )
    return rows
