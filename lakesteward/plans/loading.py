"""Load the extraction service's deliveries into the metric tables with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakesteward import schemas
from lakesteward.operators.deliveries import (
    get_accepted_rows,
    validate_deliveries,
    get_rejected_deliveries,
    upsert_rows,
    get_rows_to_upsert,
)
from lakesteward.session import run_concurrently
from lakesteward.sources.scratch import materialize, scratch_scope
from lakesteward.sources.warehouse import Table, Warehouse

RECEIPTS_TABLE = "delivery_receipts"
QUARANTINE_TABLE = "rejected_deliveries"


class LoadTarget(NamedTuple):
    """A sheet's target table, and the schema used to create the table if it doesn't exist."""

    sheet: str
    table: str
    declared_schema: str

    def schema_in(self, warehouse: Warehouse) -> StructType:
        return warehouse.table(self.table).read(if_missing=self.declared_schema).schema


ENVIRONMENTAL = LoadTarget("Environmental", "environmental", schemas.ENVIRONMENTAL)
FINANCIALS = LoadTarget("Financials", "financials", schemas.FINANCIALS)
TARGETS = (ENVIRONMENTAL, FINANCIALS)


@scratch_scope()
def load_metrics(
    warehouse: Warehouse, deliveries: DataFrame, targets: Sequence[LoadTarget] = TARGETS
) -> DataFrame:
    """Append valid deliveries to their tables, quarantine the rest and return all receipts to date for `targets`.

    A receipt with the validation status and target table is written first for each delivery. Receipts are used to
    detect redeliveries to that table, and let the next call resume a load that was interrupted between tables.
    """
    receipts = warehouse.table(RECEIPTS_TABLE)
    sheet_cases = (
        F.when(F.col("sheet") == target.sheet, target.table) for target in targets
    )
    target_table = F.coalesce(*sheet_cases, F.lit(""))
    new_deliveries = _select_new_deliveries(
        deliveries.withColumn("target_table", target_table), receipts, "target_table"
    )
    if has_receipts := receipts.exists():
        _apply_latest_receipts(warehouse, receipts)
        new_deliveries = materialize(new_deliveries)
    if not (has_receipts and new_deliveries.isEmpty()):
        validated = validate_deliveries(
            new_deliveries,
            {target.sheet: target.schema_in(warehouse) for target in targets},
        )
        receipts.append(validated, targets=targets)
        _apply_latest_receipts(warehouse, receipts)
    return receipts.read().where(F.col("target_table") == target_table)


@scratch_scope()
def upsert_metrics(
    warehouse: Warehouse, deliveries: DataFrame, target: LoadTarget = FINANCIALS
) -> DataFrame:
    """Upsert one sheet's deliveries into its table, replacing older versions, and return the table.

    Invalid deliveries are quarantined. The table is updated atomically.
    """
    table = warehouse.table(target.table)
    quarantine = warehouse.table(QUARANTINE_TABLE)
    existing = table.read(if_missing=target.declared_schema)
    sheet_deliveries = deliveries.where(F.col("sheet") == target.sheet)
    validated = materialize(
        validate_deliveries(sheet_deliveries, {target.sheet: existing.schema})
    )
    _append_if_not_empty(
        quarantine,
        _select_new_deliveries(
            get_rejected_deliveries(validated), quarantine, "status"
        ),
    )
    upserts = materialize(
        get_rows_to_upsert(
            existing, get_accepted_rows(validated, target.sheet, existing.schema)
        )
    )
    return (
        existing if upserts.isEmpty() else table.replace(upsert_rows(existing, upserts))
    )


def _apply_latest_receipts(warehouse: Warehouse, receipts: Table) -> None:
    """Append the latest batch of receipts to its target and quarantine tables, skipping tables already written."""
    last_commit = receipts.last_append()
    if last_commit is None:
        return
    validated = receipts.rows_of(last_commit).drop("target_table")
    dfs_by_table = {
        QUARANTINE_TABLE: _select_new_deliveries(
            get_rejected_deliveries(validated),
            warehouse.table(QUARANTINE_TABLE),
            "status",
        )
    }
    for target in (
        LoadTarget(*fields) for fields in receipts.notes(last_commit)["targets"]
    ):
        df = get_accepted_rows(
            validated, target.sheet, target.schema_in(warehouse)
        ).select("row.*")
        dfs_by_table[target.table] = (
            dfs_by_table[target.table].unionByName(df)
            if target.table in dfs_by_table
            else df
        )
    run_concurrently(
        warehouse.spark,
        lambda name: _append_if_not_empty(
            warehouse.table(name), dfs_by_table[name], last_commit.tag
        ),
        dfs_by_table,
    )


def _select_new_deliveries(
    deliveries: DataFrame, table: Table, scope_col: str
) -> DataFrame:
    """Deduplicate deliveries and exclude those already in `table` with the same `scope_col` value.

    When IDs increase over time, the ID range filter lets Spark skip older files.
    """
    deduped = deliveries.dropDuplicates(["extract_id"])
    if not table.exists():
        return deduped
    min_id, max_id = deliveries.agg(F.min("extract_id"), F.max("extract_id")).first()
    existing_keys = (
        table.read()
        .select("extract_id", scope_col)
        .where(F.col("extract_id").between(min_id, max_id))
    )
    return deduped.join(existing_keys, ["extract_id", scope_col], "left_anti")


def _append_if_not_empty(table: Table, df: DataFrame, tag: str | None = None) -> None:
    if not table.find(tag) and not df.isEmpty():
        table.append(df, tag)
