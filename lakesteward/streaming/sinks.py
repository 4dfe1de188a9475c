"""Exactly-once sinks for writing streaming micro-batches to warehouse tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakesteward.frames import create_local_df
from lakesteward.sources.warehouse import Table

# Compact the change log into a single snapshot after this many batches.
BATCHES_PER_COMPACTION = 16


def append_batch(table: Table, rows: DataFrame, batch_id: int) -> DataFrame:
    """Append a micro-batch idempotently and return its rows as stored."""
    tag = f"batch-{batch_id}"
    if table.find(tag):
        # Consume the replayed batch anyway: a stateful stream only commits its state once all rows are consumed.
        rows.write.format("noop").mode("append").save()
    return table.append(rows, tag)


class KeyedTable:
    """A table with one row per key, where the cost of upserts and deletes scales with batch size, not table size.

    Each batch appends its upserts and tombstones to a change log, and reads select the latest entry for each key.
    """

    def __init__(self, table: Table, keys: Sequence[str], schema: str) -> None:
        self.table = table
        self.keys = keys
        self.schema = schema

    def apply(
        self, changes: DataFrame, batch_id: int, keep: Column | None = None
    ) -> DataFrame:
        """Upsert one row per key, or delete the key where `keep` is false or null. Replaying a batch is a no-op.

        Returns the batch's changes as stored.
        """
        is_live = F.lit(True) if keep is None else F.coalesce(keep, F.lit(False))
        entries = changes.withColumns(
            {"_batch": F.lit(batch_id).cast("bigint"), "_live": is_live}
        )
        stored = append_batch(
            self.table,
            entries if self.table.exists() else entries.where("_live"),
            batch_id,
        )
        if len(self.table.parts()) > BATCHES_PER_COMPACTION:
            self.table.replace(self._live_entries())
        return stored.drop("_batch", "_live")

    def read(self, wanted: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered to the non-null keys in `wanted` to avoid ranking the rest."""
        empty_df = create_local_df(self.table.spark, [], self.schema)
        return (
            self._live_entries(wanted).select(*empty_df.columns)
            if self.table.exists()
            else empty_df
        )

    def _live_entries(self, wanted: DataFrame | None = None) -> DataFrame:
        entries = self.table.read()
        if wanted is not None:
            entries = entries.join(
                wanted.select(*self.keys).distinct(), list(self.keys), "left_semi"
            )
        if self.table.version() > 1 and next(self.table.writes()).mode != "replace":
            latest_first = Window.partitionBy(*self.keys).orderBy(F.desc("_batch"))
            entries = (
                entries.withColumn("_rank", F.row_number().over(latest_first))
                .where("_rank = 1")
                .drop("_rank")
            )
        return entries.where("_live")
