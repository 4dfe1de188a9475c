"""Exact substring deduplication: remove every long byte string that occurs more than once in a corpus.

A corpus is too large for one suffix array, so it is split into blocks with one array each. A window's anchor is its
minimizer, the n-gram with the smallest hash. Equal windows have the same anchor, so only segments that share an anchor
need comparing, and segments whose anchor occurs once are skipped. Hashes only assign segments to blocks; within a
block, `suffixes.label_equal_windows` finds repeats by comparing the actual bytes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from lakesteward.frames import get_default_partition_count
from lakesteward.llm.suffixes import label_equal_windows
from lakesteward.llm.tables import (
    add_struct_fields,
    digest,
    join_by_text,
    text_key,
    to_utf8_bytes,
    workspace,
)
from lakesteward.llm.words import (
    GOLDEN_RATIO_64,
    mix64,
    sliding_uint64,
    offsets,
    concat_ranges,
    find_true_runs,
    remove_spans,
)
from lakesteward.operators.skew import lookup
from lakesteward.sources.scratch import materialize_in_parent_scope, materialize

MIN_LENGTH = 200

# Target bytes of text per suffix array. An anchor whose segments exceed this size is split across blocks.
BLOCK_BYTES = 1 << 19

_SEGMENT_TYPE = pa.struct(
    {
        "anchor": pa.int64(),
        "start": pa.int32(),
        "size": pa.int32(),
        "sightings": pa.int32(),
    }
)
_MATCH_SCHEMA = pa.schema(
    {
        "text_key": pa.binary(),
        "start": pa.int32(),
        "end": pa.int32(),
        "undecided": pa.binary(),
    }
)
_SPAN_TYPE = pa.struct({"start": pa.int32(), "end": pa.int32()})
_REMOVAL_TYPE = pa.struct(
    {"removed_spans": pa.list_(_SPAN_TYPE), "kept_bytes": pa.binary()}
)


def remove_repeated_substrings(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    block_bytes: int = BLOCK_BYTES,
    text_col: str = "text",
) -> DataFrame:
    """Remove every byte covered by a substring of `min_length` bytes that occurs more than once.

    All occurrences are removed, including overlapping ones and those within one document. Matches never span documents.
    Adds `removed_spans` (sorted, maximal byte ranges) and `kept_bytes`, which is binary because a span may split a
    character. A null text is treated as empty. Duplicate rows count as repeats, so both lose all their text unless it
    is shorter than `min_length`. The result doesn't depend on `block_bytes`.
    """
    if min_length < 8:
        raise ValueError("min_length must be at least 8 bytes")
    texts_df = docs.select(
        text_key(text_col), to_utf8_bytes(text_col).alias("data")
    ).where(F.length("data") >= min_length)
    with workspace(docs.sparkSession):
        # Flag exact duplicates and search each distinct text only once.
        distinct_df = texts_df.groupBy("text_key").agg(
            F.first("data").alias("data"), (F.count("*") > 1).alias("copied")
        )
        segmented_df = materialize(
            distinct_df.withColumn(
                "segments", _split_segments(F.col("data"), min_length)
            )
        )
        candidates_df = materialize(_find_shared_segments(segmented_df, block_bytes))
        matches_df = materialize(
            _find_repeats(
                segmented_df.join(candidates_df, "text_key"), min_length, block_bytes
            )
        )
        duplicates_df = segmented_df.where("copied").select(
            "text_key", F.lit(0).alias("start"), F.length("data").alias("end")
        )
        block_repeats_df = matches_df.where(F.col("undecided").isNull()).drop(
            "undecided"
        )
        repeats_df = duplicates_df.union(block_repeats_df).union(
            _find_cross_block_repeats(matches_df, min_length)
        )
        repeats_by_text_df = materialize_in_parent_scope(
            repeats_df.groupBy("text_key").agg(
                F.collect_list(F.struct("start", "end")).alias("repeats")
            )
        )
    joined_df, match_col = join_by_text(docs, text_col, repeats_by_text_df)
    return add_struct_fields(
        joined_df, _remove_repeats(to_utf8_bytes(text_col), F.col(match_col)["repeats"])
    ).drop(match_col)


def _split_segments(data: Column, length: int) -> Column:
    @F.arrow_udf(from_arrow_type(pa.list_(_SEGMENT_TYPE)))
    def segment_texts(texts: pa.Array) -> pa.Array:
        segments_by_text = [
            _compute_anchored_segments(text.as_py(), length) for text in texts
        ]
        columns = np.concatenate(
            [np.empty((4, 0), np.int64), *segments_by_text], axis=1
        )
        segments = pa.StructArray.from_arrays(list(columns), _SEGMENT_TYPE.names).cast(
            _SEGMENT_TYPE
        )
        return pa.ListArray.from_arrays(
            offsets([text_segments.shape[1] for text_segments in segments_by_text]),
            segments,
        )

    return segment_texts(data)


def _compute_anchored_segments(data: bytes, length: int) -> np.ndarray:
    """Return the anchor, start, size and anchor occurrence count of each run of windows that share an anchor."""
    hashes = mix64(sliding_uint64(data).copy())
    ngram_size = 8
    while 6 * ngram_size <= length:
        hashes = (
            hashes[:-ngram_size]
            * np.uint64(pow(int(GOLDEN_RATIO_64), ngram_size, 1 << 64))
            + hashes[ngram_size:]
        )
        ngram_size = 2 * ngram_size
    # Pack the position into the low bits so that a sliding minimum gives each window's leftmost minimizer.
    minimizers = hashes << 32 | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    ngrams_per_window = length - ngram_size + 1
    while covered < ngrams_per_window:
        step = min(covered, ngrams_per_window - covered)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        covered = covered + step
    run_starts = _find_run_starts(minimizers)
    anchors = hashes[minimizers[run_starts] & 0xFFFFFFFF].view(np.int64)
    anchor_changes = _find_run_starts(anchors)
    starts = run_starts[anchor_changes]
    sizes = np.append(starts[1:], len(minimizers)) - starts + length - 1
    return np.array(
        [
            anchors[anchor_changes],
            starts,
            sizes,
            np.append(anchor_changes[1:], len(run_starts)) - anchor_changes,
        ]
    )


def _find_run_starts(values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]]))


def _find_shared_segments(segmented_df: DataFrame, block_bytes: int) -> DataFrame:
    """Return each text's candidate segments. `shares` is the salt bucket count, above 1 if an anchor exceeds a block."""
    segments_df = segmented_df.select("text_key", "copied", F.inline("segments"))
    anchors_df = segments_df.groupBy("anchor").agg(
        F.sum("sightings").alias("sightings"),
        F.bool_and("copied").alias("settled"),
        F.ceil(F.sum("size") / block_bytes).alias("shares"),
    )
    shared_anchors_df = materialize(
        anchors_df.where("sightings > 1 AND NOT settled").select("anchor", "shares")
    )
    candidates_df = lookup(
        segments_df.drop("copied", "sightings"), shared_anchors_df, ["anchor"], "inner"
    )
    return candidates_df.groupBy("text_key").agg(
        F.collect_list(F.struct("anchor", "shares", "start", "size")).alias("wanted")
    )


class _DistinctSegment(NamedTuple):
    """A segment's bytes and the (text key, start offset) of each occurrence."""

    data: bytes
    places: list[tuple[bytes, int]]
    # Whether other blocks contain segments with the same anchor.
    split: bool


def _find_repeats(texts_df: DataFrame, length: int, block_bytes: int) -> DataFrame:
    """Repartition segments by salted anchor and search them for repeats, one block at a time."""
    segments_df = texts_df.select("text_key", "data", F.inline("wanted")).select(
        F.xxhash64("anchor", F.pmod(F.xxhash64("text_key", "start"), "shares")).alias(
            "group"
        ),
        (F.col("shares") > 1).alias("split"),
        F.substring("data", F.col("start") + 1, F.col("size")).alias("data"),
        "text_key",
        "start",
    )

    def search_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(
                *(column.to_numpy(False).tolist() for column in batch.columns)
            )
        )
        for candidates, repeated in _pack_blocks(rows, block_bytes):
            full_matches = [
                (key, start, start + len(segment.data), None)
                for segment in repeated
                for key, start in segment.places
            ]
            matches = pa.array(
                [*full_matches, *_find_block_repeats(candidates, length)],
                pa.struct(_MATCH_SCHEMA),
            )
            yield pa.RecordBatch.from_struct_array(matches)

    sorted_df = segments_df.repartition(
        get_default_partition_count(texts_df.sparkSession), "group"
    ).sortWithinPartitions("group", "split")
    return sorted_df.mapInArrow(search_blocks, from_arrow_schema(_MATCH_SCHEMA))


def _pack_blocks(
    rows: Iterable[tuple], block_bytes: int
) -> Iterator[tuple[list[_DistinctSegment], list[_DistinctSegment]]]:
    """Pack whole groups into blocks of (segments to search, segments from groups containing only exact duplicates)."""
    candidates, repeated, block_size = [], [], 0
    for (_, is_split), group_rows in groupby(rows, lambda row: row[:2]):
        locations_by_data: dict[bytes, list[tuple[bytes, int]]] = {}
        for _, _, data, key, start in group_rows:
            locations_by_data.setdefault(data, []).append((key, start))
        group = [
            _DistinctSegment(data, locations, is_split)
            for data, locations in locations_by_data.items()
        ]
        if is_split or any(len(segment.places) == 1 for segment in group):
            candidates += group
            block_size += sum(map(len, locations_by_data))
        else:
            repeated += group
        block_size += sum(map(len, locations_by_data.values()))
        if block_size >= block_bytes:
            yield candidates, repeated
            candidates, repeated, block_size = [], [], 0
    yield candidates, repeated


def _find_block_repeats(
    segments: list[_DistinctSegment], length: int
) -> Iterator[tuple[bytes, int, int, bytes | None]]:
    """Yield the byte ranges that repeat within a block, then the ranges to compare across blocks, with their bytes."""
    sizes = np.array([len(segment.data) for segment in segments], np.int64)
    segment_offsets = offsets(sizes)
    window_counts = sizes - length + 1
    window_starts = concat_ranges(segment_offsets[:-1], window_counts)
    labels = label_equal_windows(
        b"".join(segment.data for segment in segments), length
    )[window_starts]

    def merge_windows(
        selected_starts: np.ndarray,
    ) -> Iterator[tuple[_DistinctSegment, int, int]]:
        mask = np.zeros(segment_offsets[-1], bool)
        mask[selected_starts] = True
        runs = find_true_runs(mask)
        segment_indices = np.searchsorted(segment_offsets, runs[:, 0], "right") - 1
        for index, (first, end) in zip(
            segment_indices.tolist(),
            (runs - segment_offsets[segment_indices, None]).tolist(),
        ):
            yield segments[index], first, end + length - 1

    occurrences = np.bincount(
        labels, np.repeat([len(segment.places) for segment in segments], window_counts)
    )
    for segment, first, end in merge_windows(window_starts[occurrences[labels] > 1]):
        for key, start in segment.places:
            yield key, start + first, start + end, None

    is_split = np.repeat(
        np.array([segment.split for segment in segments], bool), window_counts
    )
    for segment, first, end in merge_windows(
        window_starts[is_split][np.unique(labels[is_split], return_index=True)[1]]
    ):
        key, start = segment.places[0]
        yield key, start + first, start + end, segment.data[first:end]


def _find_cross_block_repeats(matches_df: DataFrame, length: int) -> DataFrame:
    """Find windows of split anchors that occur in multiple blocks. Blocks emit each window once, avoiding hot keys."""
    unresolved_df = matches_df.where(F.col("undecided").isNotNull())
    exploded_df = unresolved_df.withColumn(
        "step", F.explode(F.sequence(F.lit(0), F.length("undecided") - length))
    )
    start = F.col("start") + F.col("step")
    window = F.substring("undecided", F.col("step") + 1, length)
    windows_df = exploded_df.withColumns(
        {"start": start, "end": start + length, "window": digest(window)}
    )
    block_count = F.count("*").over(Window.partitionBy("window"))
    return (
        windows_df.withColumn("blocks", block_count)
        .where("blocks > 1")
        .select("text_key", "start", "end")
    )


def _remove_repeats(data: Column, repeats: Column) -> Column:
    @F.arrow_udf(from_arrow_type(_REMOVAL_TYPE))
    def remove_ranges(texts: pa.Array, ranges_by_text: pa.Array) -> pa.Array:
        merged = [
            _merge_ranges(ranges.values) if ranges.is_valid else []
            for ranges in ranges_by_text
        ]
        return pa.array(
            [
                (spans, remove_spans(text.as_py(), spans))
                for text, spans in zip(texts, merged)
            ],
            _REMOVAL_TYPE,
        )

    return remove_ranges(data, repeats)


def _merge_ranges(ranges: pa.StructArray) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent byte ranges and return them in sorted order."""
    starts, ends = (np.sort(ranges.field(name).to_numpy()) for name in _SPAN_TYPE.names)
    gaps = starts[1:] > ends[:-1]
    return list(zip([starts[0], *starts[1:][gaps]], [*ends[:-1][gaps], ends[-1]]))
