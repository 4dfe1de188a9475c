"""Queries on warehouse tables: inventory, classification, schemas, snapshots and data protection."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lakesteward.config import DEFAULTS, PUBLIC_TABLES, TABLE_CLASSES
from lakesteward.operators import catalog, snapshots
from lakesteward.plans import governance
from lakesteward.queries.inputs import AS_OF, open_warehouse, read
from lakesteward.schemas import HISTORY_TABLE, LEDGER_TABLE, METADATA_TABLE
from lakesteward.sources.warehouse import MAIN_DATASET

DATASET_TABLES = (*DEFAULTS.metric_tables, LEDGER_TABLE, HISTORY_TABLE)


def table_inventory(
    spark: SparkSession, data_dir: str, names: Iterable[str] | None = DATASET_TABLES
) -> DataFrame:
    """Return the row count, columns, size and last-modified time of each table in `names`.

    Defaults to the main dataset's tables. Pass None to include every table in `data_dir`.
    """
    table_stats = governance.collect_table_stats(open_warehouse(spark, data_dir), names)
    return catalog.classify_tables(table_stats, TABLE_CLASSES).select(
        "name", "row_count", "schema_fields", "description", "size_mb", "modified"
    )


def classify_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every warehouse table with its sensitivity class and catalog statistics."""
    return catalog.classify_tables(read(spark, data_dir, METADATA_TABLE), TABLE_CLASSES)


def inherit_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's sensitivity class after propagating classes transitively to snapshots and clones."""
    return catalog.inherit_classification(
        read(spark, data_dir, METADATA_TABLE), TABLE_CLASSES
    )


def build_catalog(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Overwrite the data catalog with one entry per top-level lake folder and per table in the main dataset."""
    warehouse = open_warehouse(spark, data_dir, out_dir)
    tables = governance.table_listing(warehouse)
    return governance.refresh_catalog(
        warehouse, warehouse.read("lake_objects"), tables, as_of
    )


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the columns that differ between main dataset tables and same-named tables in other datasets."""
    return catalog.detect_schema_drift(
        read(spark, data_dir, METADATA_TABLE), MAIN_DATASET
    )


def snapshot_gaps(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Summarize each metric table's daily snapshots: days covered, days missed and the size of old snapshots."""
    return snapshots.snapshot_gaps(
        read(spark, data_dir, METADATA_TABLE), PUBLIC_TABLES, as_of
    )


def expired_snapshot_tables(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """The old backups that could be dropped, which no retention rule covers. Nothing is deleted."""
    return snapshots.expired_snapshots(read(spark, data_dir, METADATA_TABLE), as_of)


def compliance_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the two data-protection checks. A missing or unreadable ledger is a violation."""
    return governance.compliance_checks(open_warehouse(spark, data_dir))


def personal_data_scan(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count the rows containing PII (an email address or phone number) in each free-text column."""
    return governance.scan_personal_data(open_warehouse(spark, data_dir, out_dir))
