"""Document scoring with a distributed Stupid Backoff n-gram model (Brants et al., 2007).

The model has one count table per order, partitioned by n-gram hash. Document n-grams are co-partitioned with these
tables and joined to the counts, which are then shuffled back, converted to scores and summed per document.

A corpus has about as many distinct n-grams as words, so one Spark row per n-gram would be several times the size of
the text. Instead, documents are batched into blocks, and each row holds one block's distinct n-grams for one partition
in a packed column. Each n-gram is shuffled once per block regardless of its frequency, and a partition's rows are
streamed against its counts, so task memory is independent of the number of blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from lakesteward.frames import union_by_name, get_default_partition_count
from lakesteward.llm.packing import pack, unpack
from lakesteward.llm.tables import to_utf8_bytes, workspace
from lakesteward.llm.words import (
    ALPHANUMERIC,
    TokenizedTexts,
    chunk_texts,
    offsets,
    concat_ranges,
    window_hashes,
)
from lakesteward.operators.skew import SALT_BUCKETS_PER_TASK
from lakesteward.sources.scratch import materialize_in_parent_scope, materialize

ORDER = 3
BACKOFF = 0.4

# Bounds on a task's working set: the text of one block, or the distinct n-grams of one partition.
_BLOCK_BYTES = 4 << 20
_PARTITION_NGRAMS = 2_000_000

_NGRAM_SCHEMA = pa.schema(
    {
        "part": pa.int64(),
        "block": pa.int64(),
        "ngrams": pa.binary(),
        "counts": pa.binary(),
    }
)


@dataclass(frozen=True)
class NgramCounts:
    """Count tables for a corpus of `words` words, unigrams first. Each has one row for each of `parts` partitions."""

    tables: list[DataFrame]
    parts: int
    words: int


def count_ngrams(
    corpus: DataFrame, order: int = ORDER, text: str = "text"
) -> NgramCounts:
    """Count all n-grams of up to `order` words in `corpus`, for use in scoring other documents."""
    with workspace(corpus.sparkSession):
        blocks = _build_blocks(
            corpus.select(F.lit(0).alias("id"), to_utf8_bytes(text).alias("text"))
        )
        counts = _aggregate_counts(blocks, order, 1)
        return NgramCounts(
            [materialize_in_parent_scope(table) for table in counts.tables],
            counts.parts,
            counts.words,
        )


def score_documents(
    docs: DataFrame,
    counts: NgramCounts | None = None,
    order: int = ORDER,
    backoff: float = BACKOFF,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one row per document, with only its id, `n_words`, `log10_score`, `n_matched` and `perplexity`.

    A word's score is count(context and word) / count(context) for the longest matching context, multiplied by
    `backoff` for each context word dropped. An out-of-vocabulary word gets a count of one and one extra backoff step.
    `n_matched` is the number of words scored at each order, starting with unigrams.

    Without `counts`, scoring is leave-one-out: each document is scored against the n-grams up to `order` of all other
    rows, so it can't inflate its own score. Duplicate rows still count towards each other. Words are runs of digits,
    ASCII letters and non-ASCII characters, with A-Z lowercased, and n-grams are identified by a 64-bit hash. Null texts
    and texts without words score 0 and have a null perplexity.
    """
    leave_one_out = counts is None
    with workspace(docs.sparkSession):
        blocks = _build_blocks(
            docs.select(F.col(doc_id).alias("id"), to_utf8_bytes(text).alias("text"))
        )
        if leave_one_out:
            # Singleton n-grams appear in no other document, so pruning them does not affect any score.
            counts = _aggregate_counts(blocks, order, 2)
        joined_counts = []
        for n, table in enumerate(counts.tables, 1):
            joined = _join_counts(
                _partition_ngrams(blocks, n, counts.parts).drop("counts"),
                materialize(table) if leave_one_out else table,
            )
            joined_counts.append(materialize(joined).withColumn("width", F.lit(n)))
        scores = materialize_in_parent_scope(
            _sum_scores(
                blocks,
                union_by_name(joined_counts),
                len(joined_counts),
                counts.words,
                backoff,
                leave_one_out,
            )
        )
    perplexity = F.pow(10.0, -F.try_divide("log10_score", "n_words"))
    return scores.withColumn("perplexity", perplexity).withColumnRenamed("id", doc_id)


def _build_blocks(texts: DataFrame) -> DataFrame:
    """Materialize one row per `block`: document `ids`, `lengths`, and `words` as indices into a hashed `vocabulary`."""

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, chunk in chunk_texts(batch["text"], _BLOCK_BYTES):
                tokens = TokenizedTexts.of(chunk, ALPHANUMERIC)
                encoded = pa.array(tokens.hashes()).dictionary_encode()
                block = {
                    "ids": pa.ListArray.from_arrays(
                        [0, len(chunk)], batch["id"][start : start + len(chunk)]
                    ),
                    "lengths": [tokens.counts()],
                    "vocabulary": pack(encoded.dictionary.to_numpy()),
                    "words": pack(encoded.indices.to_numpy()),
                }
                yield pa.record_batch(block)

    schema = f"ids array<{dict(texts.dtypes)['id']}>, lengths array<bigint>, vocabulary binary, words binary"
    return materialize(
        texts.mapInArrow(tokenize, schema).withColumn(
            "block", F.monotonically_increasing_id()
        )
    )


def _extract_ngrams(
    block: pa.Table | pa.RecordBatch, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the last-word position and the hash of each n-gram of `n` words in a single-block table."""
    lengths = block["lengths"][0].values.to_numpy()
    hashes = unpack(block["vocabulary"], np.uint64).values[
        unpack(block["words"]).values
    ]
    starts = concat_ranges(offsets(lengths)[:-1], np.maximum(lengths - n + 1, 0))
    return starts + n - 1, window_hashes(hashes, n)[starts]


def _find_partition_offsets(parts: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal partition ids, followed by the end offset of the last run."""
    return np.append(np.flatnonzero(np.diff(parts, prepend=-1)), len(parts))


def _partition_ngrams(blocks: DataFrame, n: int, parts: int) -> DataFrame:
    """Return one row per block and hash partition, with the sorted distinct n-grams and their counts in the block."""

    def partition_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in (
            batch.slice(i, 1) for batch in batches for i in range(len(batch))
        ):
            ngrams, counts = np.unique(_extract_ngrams(block, n)[1], return_counts=True)
            partition_ids = ((ngrams >> 32) * np.uint64(parts) >> 32).view(np.int64)
            list_offsets = _find_partition_offsets(partition_ids)
            keys = [
                partition_ids[list_offsets[:-1]],
                pa.repeat(block["block"][0], len(list_offsets) - 1),
            ]
            yield pa.record_batch(
                [*keys, pack(ngrams, list_offsets), pack(counts, list_offsets)],
                schema=_NGRAM_SCHEMA,
            )

    return blocks.drop("ids").mapInArrow(
        partition_batches, from_arrow_schema(_NGRAM_SCHEMA)
    )


def _aggregate_counts(blocks: DataFrame, order: int, min_count: int) -> NgramCounts:
    total_words = (
        blocks.select(F.explode("lengths").alias("length"))
        .agg(F.sum("length"))
        .first()[0]
        or 0
    )
    num_partitions = max(
        SALT_BUCKETS_PER_TASK * get_default_partition_count(blocks.sparkSession),
        ceil(total_words / _PARTITION_NGRAMS),
    )

    def sum_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_counts, num_unmerged = [], 0
        for batch in batches:
            if num_unmerged >= _PARTITION_NGRAMS:
                partial_counts = [_merge(partial_counts)]
                num_unmerged = 0
            ngrams = unpack(batch["ngrams"], np.uint64).values
            counts = unpack(batch["counts"]).values
            partial_counts.append((ngrams, counts))
            partition_id = batch["part"][:1]
            num_unmerged = num_unmerged + len(ngrams)
        ngrams, counts = _merge(partial_counts)
        is_frequent = counts >= min_count
        yield pa.record_batch(
            {
                "part": partition_id,
                "ngrams": pack(ngrams[is_frequent]),
                "counts": pack(counts[is_frequent]),
            }
        )

    schema = "part bigint, ngrams binary, counts binary"
    partitioned_dfs = (
        _partition_ngrams(blocks, n, num_partitions).drop("block")
        for n in range(1, order + 1)
    )
    return NgramCounts(
        [df.groupBy("part").applyInArrow(sum_counts, schema) for df in partitioned_dfs],
        num_partitions,
        total_words,
    )


def _merge(
    partial_counts: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Merge partial (n-grams, counts) pairs into sorted distinct n-grams and their total counts."""
    ngrams, counts = map(np.concatenate, zip(*partial_counts))
    distinct, inverse = np.unique(ngrams, return_inverse=True)
    totals = np.zeros(len(distinct), np.int64)
    np.add.at(totals, inverse, counts)
    return distinct, totals


def _join_counts(ngrams_df: DataFrame, table: DataFrame) -> DataFrame:
    """Left-join n-grams to a count table within each partition, with `counts` of zero for unmatched n-grams.

    A partition's count table row has a null `block`, so it sorts before the rows that probe it.
    """

    def join_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_partition = None
        for batch in batches:
            partition_ids = batch["part"].to_numpy()
            for start, end in pairwise(_find_partition_offsets(partition_ids)):
                probe_start = start + batch["block"][start:end].null_count
                build_rows = batch[start:probe_start]
                probe_rows = batch[probe_start:end]
                if partition_ids[start] != current_partition:
                    build_keys = np.append(
                        unpack(build_rows["ngrams"], np.uint64).values, ~np.uint64(0)
                    )
                    current_partition = partition_ids[start]
                    totals = np.append(unpack(build_rows["counts"]).values, 0)
                ngrams, list_offsets = unpack(probe_rows["ngrams"], np.uint64)
                indices = np.searchsorted(build_keys, ngrams)
                packed_counts = pack(
                    np.where(build_keys[indices] == ngrams, totals[indices], 0),
                    list_offsets,
                )
                yield probe_rows.select(["part", "block"]).append_column(
                    "counts", packed_counts
                )

    copartitioned = (
        union_by_name([ngrams_df, table])
        .repartition("part")
        .sortWithinPartitions("part", F.asc_nulls_first("block"))
    )
    return copartitioned.mapInArrow(
        join_counts, "part bigint, block bigint, counts binary"
    )


def _sum_scores(
    blocks: DataFrame,
    joined_counts: DataFrame,
    order: int,
    total_words: int,
    backoff: float,
    leave_one_out: bool,
) -> DataFrame:
    def score_block(block: pa.Table, block_counts: pa.Table) -> pa.Table:
        lengths = block["lengths"][0].values.to_numpy()
        doc_indices = np.repeat(np.arange(len(lengths)), lengths)
        block_counts = block_counts.sort_by("part")
        context_counts = np.maximum(total_words - leave_one_out * lengths, 1)[
            doc_indices
        ]
        scores = backoff / context_counts
        matched_order = np.zeros(len(doc_indices), np.int64)
        for n in range(1, order + 1):
            end_positions, ngrams = _extract_ngrams(block, n)
            ngram_indices = np.unique(ngrams, return_inverse=True)[1]
            packed_counts = block_counts["counts"].filter(
                block_counts["width"].to_numpy() == n
            )
            counts = unpack(packed_counts).values[ngram_indices]
            if leave_one_out:
                _, pair_indices, in_doc_counts = np.unique(
                    doc_indices[end_positions] << 32 | ngram_indices,
                    return_inverse=True,
                    return_counts=True,
                )
                counts -= in_doc_counts[pair_indices]
            hits = end_positions[counts > 0]
            counts = counts[counts > 0]
            if n > 1:
                scores[end_positions] *= backoff
            scores[hits], matched_order[hits] = (
                counts / np.maximum(context_counts[hits], counts),
                n,
            )
            context_counts = np.zeros(len(doc_indices) + 1, np.int64)
            context_counts[hits + 1] = counts
        matches_by_order = np.bincount(
            doc_indices * (order + 1) + matched_order,
            minlength=len(lengths) * (order + 1),
        )
        result = {
            "id": block["ids"][0].values,
            "n_words": lengths,
            "log10_score": np.bincount(
                doc_indices, np.log10(scores), len(lengths)
            ).astype(np.float64),
            "n_matched": list(matches_by_order.reshape(-1, order + 1)[:, 1:]),
        }
        return pa.table(result)

    id_type = blocks.schema["ids"].dataType.elementType.simpleString()
    schema = (
        f"id {id_type}, n_words bigint, log10_score double, n_matched array<bigint>"
    )
    return (
        blocks.groupBy("block")
        .cogroup(joined_counts.groupBy("block"))
        .applyInArrow(score_block, schema)
    )
