"""Compact, precomputed ledger summaries that avoid full ledger scans."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lakesteward import schemas
from lakesteward.operators.screening import (
    build_bloom_filter,
    screen_files,
    required_filter_words,
)
from lakesteward.operators.sketches import merge_summaries, monthly_summaries
from lakesteward.sources.warehouse import Warehouse

MONTHLY_SUMMARIES_TABLE = "ledger_monthly_summaries"
BLOOM_FILTER_TABLE = "ledger_bloom_filter"


def rebuild_monthly_summaries(warehouse: Warehouse, ledger: DataFrame) -> DataFrame:
    """Rebuild and return all monthly summaries from the full `ledger`."""
    return warehouse.table(MONTHLY_SUMMARIES_TABLE).replace(monthly_summaries(ledger))


def update_monthly_summaries(
    warehouse: Warehouse, new_rows: DataFrame, tag: str
) -> DataFrame:
    """Merge new ledger rows, including late-arriving ones, into the monthly summaries, and return all months.

    Earlier ledger rows are not read. `tag` is the batch's idempotency key, so a retry does not double-count it.
    """
    table = warehouse.table(MONTHLY_SUMMARIES_TABLE)
    new_summaries = monthly_summaries(new_rows)
    table.replace(
        merge_summaries(
            table.read(if_missing=new_summaries.schema).unionByName(new_summaries)
        ),
        tag,
    )
    return table.read()


def build_ledger_filter(warehouse: Warehouse) -> None:
    """Build and store a Bloom filter of the file hashes currently in the ledger."""
    ledger = warehouse.table(schemas.LEDGER_TABLE).read(if_missing=schemas.LEDGER)
    num_words = required_filter_words(ledger)
    warehouse.table(BLOOM_FILTER_TABLE).replace(
        build_bloom_filter(ledger, num_words).sortWithinPartitions("word"),
        words=num_words,
    )


def screen_against_ledger(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    """Add a `maybe_known` column to fingerprinted files, using only the stored Bloom filter."""
    table = warehouse.table(BLOOM_FILTER_TABLE)
    return screen_files(files, table.read(), table.last_note("words"))
