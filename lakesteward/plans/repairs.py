"""On-demand recovery and compaction jobs for the archive, ledger, history and metric tables."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakesteward import schemas
from lakesteward.config import DEFAULTS, Settings
from lakesteward.frames import create_local_df, union_by_name
from lakesteward.functions.times import as_utc, timestamp_literal
from lakesteward.operators import history, ledger, snapshots
from lakesteward.plans.ingestion import register_files
from lakesteward.session import run_concurrently
from lakesteward.sources.lake import Lake, readable
from lakesteward.sources.objects import ObjectStore, Remover
from lakesteward.sources.scratch import (
    materialize_in_parent_scope,
    materialize,
    scratch_scope,
)
from lakesteward.sources.warehouse import Table, Warehouse

COMPACT_LEDGER_TABLE = "file_hashes_compact"
UNIDENTIFIED_FILES_TABLE = "file_hashes_without_digest"
REBUILT_LEDGER_TABLE = "file_hashes_rebuilt"
REPAIR_PLANS_TABLE = "archive_repair_plans"
REPAIRS_TABLE = "archive_repairs"


@scratch_scope()
def repair_archive(
    lake: Lake, warehouse: Warehouse, as_of: datetime, settings: Settings = DEFAULTS
) -> DataFrame:
    """Register untracked files, complete moves and restore missing reports from copies; record and return the outcomes.

    This scans the whole lake. The plan is persisted first, so rerunning with the same `as_of` resumes an interrupted
    repair. An unsuccessful move or copy has the outcome `failed`, `missing` or `conflict`, and doesn't stop the others.
    """
    tag = f"repair_{as_utc(as_of):%Y%m%d_%H%M%S}"
    plans_table, repairs_table, ledger_table = map(
        warehouse.table, (REPAIR_PLANS_TABLE, REPAIRS_TABLE, schemas.LEDGER_TABLE)
    )
    if existing_outcomes := repairs_table.written(tag):
        return existing_outcomes
    if not plans_table.find(tag):
        files = readable(lake.inspect(lake.list_objects()))
        plans_table.replace(
            ledger.plan_repairs(
                ledger_table.read(if_missing=schemas.LEDGER), files, as_of, settings
            ),
            tag,
        )
    plan = plans_table.written(tag)
    planned_outcome = F.col("outcome")
    result = F.col("result")

    register_files(
        ledger_table,
        plan.where(planned_outcome == "recorded"),
        settings.collection,
        as_of,
    )
    results = union_by_name(
        lake.move(plan.where(planned_outcome == action), action == "restored")
        for action in ("moved", "restored")
    )
    executed = plan.join(
        results.select("name", planned_outcome.alias("result"), "error"), "name"
    )
    succeeded = (
        result.isNull()
        | (result == "archived")
        | ((result == "copied") & (planned_outcome == "restored"))
    )
    outcomes = union_by_name(
        [executed, plan.where(~planned_outcome.isin("moved", "restored"))]
    ).select(
        "file_hash",
        F.when(succeeded, planned_outcome).otherwise(result).alias("outcome"),
        F.col("name").alias("source_name"),
        "destination",
        "error",
        timestamp_literal(as_of).alias("run_date"),
    )
    return repairs_table.append(outcomes, tag)


def compact_tables(warehouse: Warehouse, names: Iterable[str]) -> DataFrame:
    """Compact each table's small files, and report the file counts before and after and the final size in bytes."""

    def compact_table(name: str) -> tuple:
        table = warehouse.table(name)
        files_before = table.data_files().count()
        table.compact()
        return (
            name,
            files_before,
            *table.data_files().agg(F.count("*"), F.sum("length")).first(),
        )

    report_schema = (
        "table_name string, files_before bigint, files_after bigint, bytes_after bigint"
    )
    return create_local_df(
        warehouse.spark,
        run_concurrently(warehouse.spark, compact_table, names),
        report_schema,
    )


def unused_folders(warehouse: Warehouse) -> list[str]:
    """Return the folder URIs of superseded and uncommitted versions of all tables in the dataset."""
    return [
        uri
        for name in warehouse.table_names()
        for uri in warehouse.table(name).unused_folders()
    ]


@scratch_scope()
def reclaim_space(warehouse: Warehouse, remover: Remover) -> DataFrame:
    """Delete the files in `unused_folders` using the supplied `remover`, and return each file's `outcome`.

    Don't run this concurrently with other jobs, as they may still be reading an older version. Empty folders remain.
    """
    warehouse_lake = Lake(
        warehouse.spark, ObjectStore(warehouse.folder.qualified(), remover)
    )
    folders = [
        uri.removeprefix(f"{warehouse.folder.uri}/")
        for uri in unused_folders(warehouse)
    ]
    empty_df = create_local_df(warehouse.spark, [], "name string, mtime bigint")
    return materialize_in_parent_scope(
        warehouse_lake.expire(
            warehouse_lake.list_objects(*folders) if folders else empty_df
        )
    )


def compact_ledger(warehouse: Warehouse) -> DataFrame:
    """Write and return a copy of the ledger with only first registrations. Null-hash rows go to a separate table."""
    entries = warehouse.read(schemas.LEDGER_TABLE)
    warehouse.table(UNIDENTIFIED_FILES_TABLE).replace(
        entries.where(F.col("file_hash").isNull())
    )
    return warehouse.table(COMPACT_LEDGER_TABLE).replace(ledger.compact_ledger(entries))


def rebuild_ledger(
    target: Table, files: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rebuild the ledger in `target` from the archive's fingerprinted `files`, and return its rows with `path`."""
    entries = materialize(ledger.rebuild_ledger(files, settings))
    target.replace(entries.drop("path"))
    return entries


def restore_from_snapshot(
    table: Table, snapshot: DataFrame, snapshot_time: datetime
) -> DataFrame:
    """Roll back overwrites and deletes made since `snapshot_time`, and return the table with a `restored` flag."""
    live = table.read()
    keys_to_restore = materialize(
        snapshots.find_keys_to_restore(live, snapshot, snapshot_time)
    )
    if keys_to_restore.isEmpty():
        return live.withColumn("restored", F.lit(False))
    restored = snapshots.restore_keys(live, snapshot, keys_to_restore, snapshot_time)
    table.replace(restored.drop("restored"))
    return restored


def compact_history(warehouse: Warehouse) -> DataFrame:
    """Overwrite the collection history with its merged versions, and return them with their `merged_rows`."""
    table = warehouse.table(schemas.HISTORY_TABLE)
    versions = materialize(history.compact_history(table.read()))
    table.replace(versions.drop("merged_rows"))
    return versions
