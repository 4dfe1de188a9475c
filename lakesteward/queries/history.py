"""Queries on the SCD Type 2 collection history."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lakesteward.config import Settings
from lakesteward.operators import history
from lakesteward.plans import repairs
from lakesteward.plans.maintenance import version_collections
from lakesteward.queries.inputs import AS_OF, open_warehouse, read
from lakesteward.schemas import COMPANY_LEDGERS_TABLE, HISTORY_TABLE
from lakesteward.sources.scratch import scratch_scope


def collection_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the file count, issuer count and maximum file hash per company and collection."""
    return history.compute_collection_stats(
        read(spark, data_dir, COMPANY_LEDGERS_TABLE)
    )


def apply_scd2(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Close every current version, insert a new one per collection and company, and return the history."""
    return version_collections(open_warehouse(spark, data_dir, out_dir), as_of)


def apply_scd2_changed_only(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Apply SCD Type 2 versioning only to changed, new or removed groups, and return the history."""
    return version_collections(
        open_warehouse(spark, data_dir, out_dir),
        as_of,
        Settings(version_changes_only=True),
    )


@scratch_scope()
def backfill_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the history from the ledgers, matching the output of daily runs that version only changes."""
    warehouse = open_warehouse(spark, data_dir, out_dir)
    return warehouse.table(HISTORY_TABLE).replace(
        history.backfill_history(warehouse.read(COMPANY_LEDGERS_TABLE))
    )


def compact_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the consecutive unchanged versions created by daily maintenance, and return the history."""
    return repairs.compact_history(open_warehouse(spark, data_dir, out_dir))


def audit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each group for overlaps, gaps, inverted validity intervals and multiple current versions."""
    return history.audit_history(read(spark, data_dir, HISTORY_TABLE))


def history_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history as non-overlapping intervals with one effective version each, safe for range joins."""
    return history.build_history_timeline(read(spark, data_dir, HISTORY_TABLE))


def history_at_registration(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each company ledger row to the collection version valid when the file was registered."""
    ledgers = read(spark, data_dir, COMPANY_LEDGERS_TABLE)
    return history.join_history_as_of(
        ledgers, "processed_at", read(spark, data_dir, HISTORY_TABLE)
    )
