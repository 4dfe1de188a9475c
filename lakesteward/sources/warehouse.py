"""Versioned Parquet tables with atomic append and replace.

Every write goes to a new directory, `<root>/<dataset>/<table>/<number>.<mode>.<tag>.<attempt>`, and is committed once
the marker `_done/<number>` references it. The latest commit marker lists all of the table's data directories, so there
is no history to replay. Until the first `replace`, these include any plain (unversioned) `<table>.parquet` written by
other tools. Files are never modified or deleted, so a DataFrame reads a consistent snapshot despite later writes.

Each table expects a single writer at a time. As an optimistic concurrency check, a write is rejected if another job
has committed since it began or, for a `replace`, since the table was last read.
"""

from __future__ import annotations

import json
import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from datetime import datetime
from math import ceil
from typing import Any, NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakesteward.frames import create_local_df
from lakesteward.session import run_concurrently
from lakesteward.sources.paths import SharedPath

MAIN_DATASET = "Reports"

# Directories with an average file size below this threshold are compacted into files of up to the target size.
SMALL_FILE_BYTES = 16 << 20
TARGET_FILE_BYTES = 256 << 20

# Tables hold many hex digests, which Snappy can't compress. Parquet's default dictionary fills up after 15,000 of
# them and falls back to plain encoding, so large files would take more space per row than small ones.
_FILE_OPTIONS = {"compression": "zstd", "parquet.dictionary.page.size": str(8 << 20)}

# Adjacent rows compress well together, so compaction distributes them in contiguous chunks of this size.
_RUN_ROWS = 1_000

# Number of writes between automatic compactions of an append-only table.
WRITES_PER_COMPACTION = 32

# Sentinel for the plain Parquet table in a list of directory names.
_PLAIN = ""


class TableWrite(NamedTuple):
    """A single write to a table. Its `mode` is `append`, `replace` or `compact`."""

    number: int
    mode: str
    tag: str
    attempt: str

    @property
    def name(self) -> str:
        return f"{self.number:08d}.{self.mode}.{self.tag}.{self.attempt}"


class _Version(NamedTuple):
    """The table state recorded in a commit marker. Version 0 is the state before the first commit."""

    number: int = 0
    write: Sequence | None = None
    schema: dict | None = None
    parts: Sequence[str] = (_PLAIN,)
    notes: dict[str, Any] = {}
    latest_notes: dict[str, Any] = {}


class Table:
    """A versioned table. A write whose `tag` is already committed is skipped, which makes retries idempotent."""

    def __init__(self, folder: SharedPath, plain_path: SharedPath) -> None:
        self.spark = folder.spark
        self.folder = folder
        self._plain = plain_path
        self._markers = folder / "_done"
        self._tags = folder / "_tags"
        self._last_read: int | None = None

    def exists(self) -> bool:
        return self._marker(1).exists() or self._plain.exists()

    def version(self) -> int:
        """Return the number of commits. Markers are numbered consecutively, which allows an exponential search."""
        upper_bound = 1
        while self._marker(upper_bound).exists():
            upper_bound *= 2
        numbers = range(1, upper_bound)
        return bisect_left(
            numbers,
            True,
            upper_bound // 2,
            key=lambda number: not self._marker(number).exists(),
        )

    def read(self, if_missing: str | StructType | None = None) -> DataFrame:
        """Read the current version. A missing table raises, unless `if_missing` gives a schema for an empty result."""
        self._last_read = self.version()
        if df := self._rows(self._at(self._last_read)):
            return df
        if if_missing is None:
            raise FileNotFoundError(
                f"no table at {self.folder.uri} or {self._plain.uri}"
            )
        return create_local_df(self.spark, [], if_missing)

    def append(self, df: DataFrame, tag: str | None = None, **notes: Any) -> DataFrame:
        """Append `df`, matching columns by name, and return the written rows. Creates the table if needed."""
        if committed := self.written(tag):
            return committed
        base = self._at(self.version())
        if base.number and base.number % WRITES_PER_COMPACTION == 0:
            base = self._compact(base, [part for part in base.parts if part != _PLAIN])
        if schema := self._schema(base):
            unknown_columns = {name.lower() for name in df.columns} - {
                name.lower() for name in schema.names
            }
            if unknown_columns:
                raise ValueError(
                    f"{self.folder.uri} has no columns {sorted(unknown_columns)}"
                )
            df = df.to(schema)
        return self._write(base, "append", df, base.parts, tag, notes)

    def replace(self, df: DataFrame, tag: str | None = None, **notes: Any) -> DataFrame:
        """Overwrite the table with `df` and return the written rows. `df` may be derived from the table itself."""
        if committed := self.written(tag):
            return committed
        base = self._at(self.version() if self._last_read is None else self._last_read)
        return self._write(base, "replace", df, [], tag, notes)

    def compact(self) -> None:
        """Compact the table's small files without changing its data. Large files are not rewritten."""
        base = self._at(self.version())
        self._compact(base, base.parts)

    def written(self, tag: str | None) -> DataFrame | None:
        """Return the rows committed under `tag`, or None if there is no such commit."""
        write = self.find(tag)
        return self.rows_of(write) if write else None

    def writes(self) -> Iterator[TableWrite]:
        """Iterate over the committed writes, newest first."""
        return (
            TableWrite(*self._at(number).write)
            for number in range(self.version(), 0, -1)
        )

    def last_append(self) -> TableWrite | None:
        return next((write for write in self.writes() if write.mode == "append"), None)

    def find(self, tag: str | None) -> TableWrite | None:
        """Find the committed write with `tag`. Each attempt is recorded in the tag's directory before it commits."""
        if tag is None:
            return None
        if not re.fullmatch(r"[\w-]+", tag):
            raise ValueError(
                f"a tag may hold only letters, digits, '_' and '-': {tag!r}"
            )
        for number, *rest in (
            name.split(".") for name in (self._tags / tag).children()
        ):
            attempt = TableWrite(int(number), *rest)
            if (
                self._marker(attempt.number).exists()
                and TableWrite(*self._at(attempt.number).write) == attempt
            ):
                return attempt
        return None

    def rows_of(self, write: TableWrite) -> DataFrame:
        """Return the rows stored by a single write."""
        return self._rows(self._at(write.number)._replace(parts=[write.name]))

    def notes(self, write: TableWrite) -> dict[str, Any]:
        """Return a write's commit metadata (its `**notes`), from which a restarted job recovers its metrics."""
        return self._at(write.number).notes

    def last_note(self, key: str) -> Any:
        """Return the latest commit metadata value for `key`, such as `description`, or None if it was never set."""
        return self._at(self.version()).latest_notes.get(key)

    def parts(self) -> list[SharedPath]:
        """Return the Parquet locations that make up the current version."""
        return self._locations(self._at(self.version()).parts)

    def data_files(self) -> DataFrame:
        """Return the `path` and `length` of each data file in the current version."""
        return self._files(self.parts())

    def unused_folders(self) -> list[str]:
        """List the directories of superseded and uncommitted writes, which are safe to delete while no job is running.

        The last non-compaction write is excluded if it has a tag or commit metadata, even after it has been
        compacted, because the next run may resume from it.
        """
        in_use = set(self._at(self.version()).parts)
        last_write = next(
            (write for write in self.writes() if write.mode != "compact"), None
        )
        if last_write and (
            last_write.tag != last_write.attempt or self.notes(last_write)
        ):
            in_use.add(last_write.name)
        return [
            (self.folder / name).uri
            for name in self.folder.children()
            if name not in in_use
        ]

    def modified(self) -> datetime:
        number = self.version()
        return (self._marker(number) if number else self._plain).modified()

    def _marker(self, number: int) -> SharedPath:
        return self._markers / f"{number:08d}"

    def _at(self, number: int) -> _Version:
        return (
            _Version(**json.loads(self._marker(number).read_text()))
            if number
            else _Version()
        )

    def _locations(self, parts: Sequence[str]) -> list[SharedPath]:
        plain_paths = [self._plain] if _PLAIN in parts and self._plain.exists() else []
        return plain_paths + [self.folder / part for part in parts if part != _PLAIN]

    def _rows(self, version: _Version) -> DataFrame | None:
        uris = [location.uri for location in self._locations(version.parts)]
        reader = (
            self.spark.read.schema(StructType.fromJson(version.schema))
            if version.schema
            else self.spark.read
        )
        return reader.parquet(*uris) if uris else None

    def _schema(self, version: _Version) -> StructType | None:
        if version.schema:
            return StructType.fromJson(version.schema)
        return df.schema if (df := self._rows(version)) else None

    def _files(self, locations: Sequence[SharedPath]) -> DataFrame:
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        return reader.load([location.uri for location in locations]).select(
            "path", "length"
        )

    def _compact(self, base: _Version, parts: Sequence[str]) -> _Version:
        """Compact the `parts` that have small files, and return the resulting table version."""
        folder = F.element_at(F.split("path", "/"), -2)
        per_part = self._files(self._locations(parts)).groupBy(
            F.when(folder.isin(*parts), folder).otherwise(_PLAIN)
        )
        part_stats = per_part.agg(
            F.count("*").alias("files"), F.sum("length").alias("size")
        )
        small_parts = part_stats.where(
            F.col("size") < F.col("files") * SMALL_FILE_BYTES
        ).collect()
        num_files = _merged_file_count(
            self.spark, sum(part["size"] for part in small_parts)
        )
        if sum(part["files"] for part in small_parts) <= num_files:
            return base
        merged = [part[0] for part in small_parts]
        kept = [part for part in base.parts if part not in merged]
        self._write(
            base,
            "compact",
            _partition_evenly(self._rows(base._replace(parts=merged)), num_files),
            kept,
            None,
            {},
        )
        current = self._at(base.number + 1)
        # Tiny files are mostly overhead, so the compacted files may still be small and need another pass.
        return current if num_files == 1 else self._compact(current, current.parts[-1:])

    def _write(
        self,
        base: _Version,
        mode: str,
        df: DataFrame,
        kept: Sequence[str],
        tag: str | None,
        notes: dict[str, Any],
    ) -> DataFrame:
        attempt_id = uuid4().hex[:12]
        write = TableWrite(base.number + 1, mode, tag or attempt_id, attempt_id)
        df.write.options(**_FILE_OPTIONS).parquet((self.folder / write.name).uri)
        if tag:
            (self._tags / tag).publish(write.name, "")
        if self._marker(write.number).exists():
            raise RuntimeError(
                f"another job wrote to {self.folder.uri} meanwhile; this write was not applied"
            )
        schema = df.schema.toNullable().jsonValue()
        version = _Version(
            write.number,
            write,
            schema,
            [*kept, write.name],
            notes,
            base.latest_notes | notes,
        )
        self._finish(write, version._asdict())
        if self._last_read == base.number:
            self._last_read = write.number
        return self._rows(version._replace(parts=[write.name]))

    def _finish(self, write: TableWrite, marker: dict[str, Any]) -> None:
        self._markers.publish(f"{write.number:08d}", json.dumps(marker))


class Warehouse:
    """A single dataset in the warehouse at `root`.

    `plain_dir` contains its plain `<table>.parquet` tables and defaults to the dataset's own directory. These tables
    are never written to, so the location may be read-only.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        dataset: str = MAIN_DATASET,
        plain_dir: str | None = None,
    ):
        self.spark = spark
        self.root = str(root)
        self.dataset = dataset
        self.folder = SharedPath(spark, root) / dataset
        self._plain_dir = SharedPath(spark, plain_dir) if plain_dir else self.folder

    def sibling(self, dataset: str) -> Warehouse:
        """Return another dataset in the same warehouse. It is created when its first table is written."""
        return Warehouse(self.spark, self.root, dataset)

    def table(self, name: str) -> Table:
        return Table(self.folder / name, self._plain_dir / f"{name}.parquet")

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def read_all(self, names: Iterable[str]) -> dict[str, DataFrame]:
        """Read the given tables concurrently and return them keyed by name."""
        names = list(names)
        return dict(zip(names, run_concurrently(self.spark, self.read, names)))

    def table_names(self) -> list[str]:
        """Return the sorted names of all tables in this dataset."""
        plain = {
            name.removesuffix(".parquet")
            for name in self._plain_dir.children()
            if name.endswith(".parquet")
        }
        return sorted(
            plain.union(
                name for name in self.folder.children() if self.table(name).exists()
            )
        )


def _merged_file_count(spark: SparkSession, size: int) -> int:
    """Return a file count that respects the target size, raised to up to one per core while files stay large enough."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, size // (3 * SMALL_FILE_BYTES)
    )
    return max(1, parallelism, ceil(size / TARGET_FILE_BYTES))


def _partition_evenly(scan: DataFrame, num_partitions: int) -> DataFrame:
    """Repartition a file scan evenly. `coalesce` balances by split count and would group the largest files together."""
    if num_partitions == 1:
        return scan.coalesce(1)
    file_metadata = scan.metadataColumn("_metadata")
    chunk_key = F.xxhash64(
        file_metadata["file_path"], F.floor(file_metadata["row_index"] / _RUN_ROWS)
    )
    return scan.repartition(num_partitions, chunk_key)
