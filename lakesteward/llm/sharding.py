"""Reshard a corpus of Parquet files with minimal data movement.

A shard is a list of files, so it can be far larger than a task. A minimum-cost flow determines how many bytes each old
shard transfers to each new one. Every transfer becomes a block of consecutive rows, and only the files that lose rows
are rewritten. Texts are copied directly from the old files to the new ones without a shuffle.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakesteward.frames import create_local_df
from lakesteward.llm.tables import add_struct_fields, get_unused_column_name, workspace
from lakesteward.llm.transfers import Transfer, plan_transfers, proportional_capacities
from lakesteward.sources.paths import SharedPath
from lakesteward.sources.scratch import materialize

# Estimated size of a row, excluding its text.
ROW_OVERHEAD_BYTES = 16

MANIFEST = "manifest.json"

# Sizes are aggregated in chunks of this many rows. Only chunks containing a split point are examined row by row.
_ROWS_PER_CHUNK = 256

# Tables with one row per file or split point are broadcast up to this many rows; larger ones use a shuffle join.
_MAX_BROADCAST_ROWS = 500_000


@dataclass(frozen=True)
class Shards:
    """A corpus schema and each shard's ordered file URIs, in the format returned by `DataFrame.inputFiles`."""

    schema: StructType
    files: list[list[str]]

    @classmethod
    def of_table(cls, df: DataFrame) -> Shards:
        """Create one shard per file of a plain Parquet table."""
        return cls(df.schema, [[file] for file in sorted(df.inputFiles())])

    @classmethod
    def load(cls, spark: SparkSession, directory: str) -> Shards:
        """Load the shards from the manifest that `reshard` published in `directory`."""
        manifest = json.loads((SharedPath(spark, directory) / MANIFEST).read_text())
        return cls(StructType.fromJson(manifest["schema"]), manifest["files"])

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all documents, adding `shard` and `slot`, a zero-based row index across the shard's files."""
        rows_df = _read_with_row_index(
            spark, self.schema, (file for files in self.files for file in files)
        )
        row_counts = dict(rows_df.groupBy("file").count().collect())
        file_offsets = [
            (file, shard, first_slot)
            for shard, files in enumerate(map(_normalize_uris, self.files))
            for file, first_slot in zip(
                files,
                accumulate((row_counts.get(file, 0) for file in files), initial=0),
            )
        ]
        joined_df = rows_df.join(
            _create_plan_df(
                spark, file_offsets, "file string, shard int, first_slot bigint"
            ),
            "file",
        )
        temp_col = get_unused_column_name(joined_df.select("doc.*"), "place")
        location = F.struct(
            "shard", (F.col("first_slot") + F.col("row")).alias("slot")
        ).alias(temp_col)
        return add_struct_fields(
            joined_df.select("doc.*", location), F.col(temp_col)
        ).drop(temp_col)


class ReshardResult(NamedTuple):
    """The new shards, the planned transfers, and the old files that the new shards no longer use."""

    shards: Shards
    transfers: list[Transfer]
    rewritten: list[str]


class _Block(NamedTuple):
    """A file range assigned to a new shard. `start` and `end` are byte offsets, later converted to row indices."""

    file: str
    start: int
    end: int
    shard: int


def document_size(text: Column) -> Column:
    """Return the text's UTF-8 byte length (0 if null) plus the row overhead."""
    return (
        F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint") + ROW_OVERHEAD_BYTES
    )


def reshard(
    spark: SparkSession,
    old_shards: Shards,
    capacities: Sequence[int],
    out_dir: str,
    fill_evenly: bool = True,
    hosts: Mapping[int, str] | None = None,
    text_col: str = "text",
) -> ReshardResult:
    """Redistribute documents into one shard per capacity, and publish the new files and a manifest in a new `out_dir`.

    With `fill_evenly`, capacities are weights and bytes are allocated proportionally. Otherwise they are byte limits,
    and only the overflow moves. Block boundaries are rounded to the nearest document boundary, so each can be off by
    half a document. All rows are preserved, including duplicates and rows with nulls; with few rows, some shards stay
    empty. Old files are never modified, and the manifest still references those that lose no rows.
    """
    old_files = [_normalize_uris(files) for files in old_shards.files]
    shard_by_file = {
        file: shard for shard, files in enumerate(old_files) for file in files
    }
    chunk_id = F.floor(F.col("row") / _ROWS_PER_CHUNK).alias("stretch")
    sizes_df = (
        _read_with_row_index(spark, old_shards.schema, shard_by_file)
        .withColumn("size", document_size(F.col("doc")[text_col]))
        .select("*", chunk_id)
    )
    with workspace(spark):
        by_chunk = sizes_df.groupBy("file", "stretch")
        chunks_df = materialize(
            by_chunk.agg(F.sum("size").alias("size"), F.count("*").alias("rows"))
        )
        file_totals = (
            chunks_df.groupBy("file").agg(F.sum("size"), F.sum("rows")).collect()
        )
        file_sizes = {file: size for file, size, _ in file_totals}
        shard_sizes = {
            shard: sum(file_sizes.get(file, 0) for file in files)
            for shard, files in enumerate(old_files)
        }
        limits = (
            proportional_capacities(sum(file_sizes.values()), capacities)
            if fill_evenly
            else capacities
        )
        transfers = plan_transfers(shard_sizes, limits, hosts)
        blocks = list(_plan_byte_blocks(old_files, file_sizes, transfers))
        row_by_offset = _byte_offsets_to_rows(
            {(block.file, block.start) for block in blocks if block.start},
            chunks_df,
            sizes_df,
        )
    for file, size, row_count in file_totals:
        row_by_offset[file, 0], row_by_offset[file, size] = 0, row_count
    blocks = [
        _Block(file, row_by_offset[file, start], row_by_offset[file, end], shard)
        for file, start, end, shard in blocks
    ]
    files_to_rewrite = {
        block.file
        for block in blocks
        if block.start < block.end and block.shard != shard_by_file[block.file]
    }

    files: list[list[str]] = [[] for _ in capacities]
    for file, shard in shard_by_file.items():
        if file in file_sizes and file not in files_to_rewrite:
            files[shard].append(file)
    out_path = SharedPath(spark, out_dir)
    blocks_to_write = [block for block in blocks if block.file in files_to_rewrite]
    for shard, file in _write_blocks(
        spark, old_shards.schema, blocks_to_write, out_path / "data"
    ):
        files[shard].append(file)
    out_path.publish(
        MANIFEST, json.dumps({"schema": old_shards.schema.jsonValue(), "files": files})
    )
    return ReshardResult(
        Shards(old_shards.schema, files), transfers, sorted(files_to_rewrite)
    )


def _normalize_uris(files: Iterable[str]) -> list[str]:
    """Normalize URIs without a host, which Spark reports as either `file:///a` or `file:/a`."""
    return [file.replace(":///", ":/") for file in files]


def _read_with_row_index(
    spark: SparkSession, schema: StructType, files: Iterable[str]
) -> DataFrame:
    """Read each row as a `doc` struct, with its source `file` and its `row` index in that file."""
    paths = [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(file)) for file in files]
    df = spark.read.schema(schema).parquet(*paths)
    metadata = df.metadataColumn("_metadata")
    file = F.replace(metadata["file_path"], F.lit(":///"), F.lit(":/"))
    return df.select(
        F.struct("*").alias("doc"),
        file.alias("file"),
        metadata["row_index"].alias("row"),
    )


def _create_plan_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    df = create_local_df(spark, rows, schema)
    return F.broadcast(df) if len(rows) <= _MAX_BROADCAST_ROWS else df


def _plan_byte_blocks(
    old_files: Sequence[Sequence[str]],
    file_sizes: Mapping[str, int],
    transfers: Sequence[Transfer],
) -> Iterator[_Block]:
    """Map each old shard's transfers to file byte ranges. Retained bytes come first to keep leading files intact."""
    outgoing: dict[int, list[Transfer]] = defaultdict(list)
    for transfer in sorted(
        transfers, key=lambda transfer: transfer.source != transfer.target
    ):
        outgoing[transfer.source].append(transfer)
    for shard, files in enumerate(old_files):
        pending = iter(outgoing[shard])
        remaining_bytes = 0
        for file in files:
            start = 0
            while start < file_sizes.get(file, 0):
                if not remaining_bytes:
                    _, target, remaining_bytes = next(pending)
                end = min(start + remaining_bytes, file_sizes[file])
                yield _Block(file, start, end, target)
                start, remaining_bytes = end, remaining_bytes - (end - start)


def _byte_offsets_to_rows(
    split_points: set[tuple[str, int]], chunks_df: DataFrame, sizes_df: DataFrame
) -> dict[tuple[str, int], int]:
    """Map each (file, byte offset) to the number of rows before the nearest row boundary."""
    spark = chunks_df.sparkSession
    size = F.col("size")
    offset = F.col("offset")
    offsets_df = chunks_df.withColumn(
        "start", F.sum(size).over(Window.partitionBy("file").orderBy("stretch")) - size
    )
    offsets_df = offsets_df.join(
        _create_plan_df(spark, sorted(split_points), "file string, offset bigint"),
        "file",
    )
    offsets_df = offsets_df.where(
        (offset - F.col("start")).between(0, size - 1)
    ).select("file", "stretch", "offset", "start")
    split_chunks_df = _create_plan_df(
        spark,
        offsets_df.collect(),
        "file string, stretch bigint, offset bigint, start bigint",
    )
    end = F.col("start") + F.sum(size).over(
        Window.partitionBy("file", "offset").orderBy("row")
    )
    rows_df = sizes_df.join(split_chunks_df, ["file", "stretch"]).withColumn(
        "before", 2 * end - size < 2 * offset
    )
    boundaries_df = rows_df.groupBy("file", "offset").agg(
        F.min("row") + F.count_if("before")
    )
    return {
        (file, byte_offset): row for file, byte_offset, row in boundaries_df.collect()
    }


def _write_blocks(
    spark: SparkSession, schema: StructType, blocks: list[_Block], out_path: SharedPath
) -> list[tuple[int, str]]:
    """Write the blocks partitioned by shard, and return a (shard, file) pair for each output file."""
    rows_df = _read_with_row_index(
        spark, schema, sorted({block.file for block in blocks})
    )
    assigned_df = rows_df.join(
        _create_plan_df(
            spark, blocks, "file string, start bigint, end bigint, shard int"
        ),
        "file",
    )
    assigned_df = assigned_df.where(
        F.col("row").between(F.col("start"), F.col("end") - 1)
    )
    shard_col = get_unused_column_name(assigned_df.select("doc.*"), "shard")
    assigned_df.select("doc.*", F.col("shard").alias(shard_col)).write.partitionBy(
        shard_col
    ).parquet(out_path.uri)
    output_files = _normalize_uris(
        spark.read.schema(schema).parquet(out_path.uri).inputFiles()
    )
    return sorted(
        (int(file.split("/")[-2].rpartition("=")[2]), file) for file in output_files
    )
