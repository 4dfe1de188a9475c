"""Read and write spreadsheet-compatible CSV sheets that round-trip losslessly."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, StringType, StructField, StructType

from lakesteward.frames import get_default_partition_count
from lakesteward.sources.objects import ObjectStore

SHEET_COLUMN = "sheet"

# Maximum number of rows in a worksheet, excluding the header.
WORKSHEET_ROWS = 1_048_575

_DIALECT = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def sheet_name(key: Column) -> Column:
    """Build a directory name for any key: a readable slug, plus a hash so that similar keys don't collide."""
    slug = F.substring(F.regexp_replace(key, "[^a-z0-9]+", "_"), 1, 60)
    return F.concat_ws("-", slug, F.substring(F.sha2(key, 256), 1, 20))


def sheet_location(folder: str, sheet: Column) -> Column:
    """Return the partition path that `write_sheets` uses for a sheet."""
    return F.concat(F.lit(f"{folder}/{SHEET_COLUMN}="), sheet)


def write_sheets(df: DataFrame, folder: str, num_partitions: int | None = None) -> None:
    """Write `df` as CSV to a new `folder`, partitioned by `sheet`. Complex types are serialized as JSON.

    Every file has a header and fits in a worksheet. Sheets are distributed across `num_partitions` tasks, which
    write directly to the final paths: Spark's partitioned writer would rename the files one by one, which takes far
    longer than writing a small sheet. Each file appears atomically; the directory is complete once this returns.
    """
    store = ObjectStore(folder)
    schema = df.drop(SHEET_COLUMN).schema
    if any(store.entries("")):
        raise FileExistsError(f"{folder} is not empty")
    header = (
        df.sparkSession.range(0, 1, numPartitions=1)
        .select(_to_csv_line(map(F.lit, schema.names)))
        .first()[0]
    )
    line = _to_csv_line(
        F.col(field.name) if _is_atomic(field) else F.to_json(field.name)
        for field in schema
    )
    partitioned = df.repartition(
        num_partitions or get_default_partition_count(df.sparkSession), SHEET_COLUMN
    )
    # Sort deterministically so that a retried task writes identical files.
    lines = partitioned.select(SHEET_COLUMN, line.alias("line")).sortWithinPartitions(
        SHEET_COLUMN, "line"
    )
    written = lines.mapInArrow(
        partial(_write_files, store, bytes(header), WORKSHEET_ROWS), "nothing int"
    )
    written.write.format("noop").mode("append").save()


def read_sheet(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    """Read a CSV sheet, restoring its original column types."""
    flat = StructType(
        [
            field if _is_atomic(field) else StructField(field.name, StringType())
            for field in schema
        ]
    )
    nested = {
        field.name: F.from_json(field.name, field.dataType)
        for field in schema
        if not _is_atomic(field)
    }
    # Use a null sentinel that never occurs, so quoted empty fields stay empty strings and only unquoted ones are null.
    return (
        spark.read.schema(flat)
        .options(nullValue="\0", **_DIALECT)
        .csv(location)
        .withColumns(nested)
    )


def _is_atomic(field: StructField) -> bool:
    return isinstance(field.dataType, AtomicType)


def _to_csv_line(columns: Iterable[Column]) -> Column:
    return F.concat(
        F.to_csv(F.struct(*columns), _DIALECT), F.lit(_DIALECT["lineSep"])
    ).cast("binary")


def _write_files(
    store: ObjectStore, header: bytes, most_rows: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Stream CSV lines into files of up to `most_rows` rows. The input must be sorted by sheet."""
    rows = chain.from_iterable(
        zip(*(column.to_numpy(False) for column in batch.columns)) for batch in batches
    )
    for sheet, sheet_rows in groupby(rows, itemgetter(0)):
        lines = map(itemgetter(1), sheet_rows)
        for part_number, first_line in enumerate(lines):
            content = chain([header, first_line], islice(lines, most_rows - 1))
            store.put(f"{SHEET_COLUMN}={sheet}/part-{part_number:05d}.csv", content)
    yield from ()
