"""Helpers for reading file streams and starting streaming queries."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lakesteward.sources.paths import SharedPath
from lakesteward.sources.scratch import scratch_scope
from lakesteward.sources.warehouse import Warehouse

FILES_PER_BATCH = 1_000

# By default, Spark ignores files more than a week older than the newest file it has seen.
_UNLIMITED_FILE_AGE = "36500d"

# Without a watermark, state grows with the number of keys, so store it in RocksDB rather than on the JVM heap.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_arrivals(
    spark: SparkSession, path: str, schema: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Read the Parquet file or directory at `path` as a stream, picking up new files as they arrive."""
    # The file source only accepts a single file if its path is a glob pattern.
    parent, _, name = SharedPath(spark, path).qualified().rpartition("/")
    reader = spark.readStream.schema(schema).options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=_UNLIMITED_FILE_AGE
    )
    return reader.parquet(f"{parent}/{{{name}}}")


def start(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    handle_batch: Callable[[DataFrame, int], None],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch of new or updated rows, with its batch ID, to `handle_batch`.

    The query stops after processing all available data, or keeps polling if `trigger_interval` is set (for example,
    "5 minutes"). Its checkpoint is stored in the warehouse under `name`, so that tables and stream progress are
    retained or lost together.
    """

    def handle_batch_in_scope(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            handle_batch(batch, batch_id)

    writer = stream.writeStream.outputMode("update").foreachBatch(handle_batch_in_scope)
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    with _with_conf_defaults(stream.sparkSession, _STATE_DEFAULTS):
        return writer.option(
            "checkpointLocation", (warehouse.folder / "_streams" / name).uri
        ).start()


@contextmanager
def _with_conf_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply `defaults` to unset session config keys. A query copies the config when it starts."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
