"""Queries that run the full maintenance job or its individual deduplication and snapshot steps."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lakesteward.config import DEFAULTS
from lakesteward.operators import snapshots
from lakesteward.plans import maintenance, repairs
from lakesteward.queries.inputs import AS_OF, open_warehouse, read

SNAPSHOT_TIME = datetime(2025, 9, 1, 2)


def maintenance_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Run the daily maintenance job and return its log row."""
    return maintenance.run_maintenance(open_warehouse(spark, data_dir, out_dir), as_of)


def remove_duplicates(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    table_name: str = "sales_drinks",
) -> DataFrame:
    """Remove exact duplicate rows from a metric table, and return the table."""
    table = open_warehouse(spark, data_dir, out_dir).table(table_name)
    maintenance.remove_duplicates(table)
    return table.read()


def snapshot_tables(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Snapshot every metric table under a dated name, and return each snapshot's size."""
    return maintenance.snapshot_tables(
        open_warehouse(spark, data_dir, out_dir), DEFAULTS.metric_tables, as_of
    )


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reports and years whose environmental rows have changed since the snapshot."""
    return snapshots.snapshot_diff(
        read(spark, data_dir, "environmental"),
        read(spark, data_dir, "environmental_snap"),
    )


def restore_from_snapshot(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    taken_at: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Revert overwrites and deletes made to the environmental table since the snapshot, and return the table."""
    warehouse = open_warehouse(spark, data_dir, out_dir)
    snapshot = warehouse.read("environmental_snap")
    return repairs.restore_from_snapshot(
        warehouse.table("environmental"), snapshot, taken_at
    )
