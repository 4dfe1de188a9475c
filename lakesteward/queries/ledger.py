"""Queries on the audit ledgers."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lakesteward.operators import ledger
from lakesteward.operators.ingestion import fingerprint_files
from lakesteward.plans import repairs
from lakesteward.queries.inputs import (
    AS_OF,
    read_combined_ledgers,
    open_warehouse,
    read,
    read_all,
)

# Maps each metric table to its row count column in the `document_lineage` output.
LINEAGE_COLUMNS = {
    "all_fiscal_years": "fiscal_year_rows",
    "financials": "financial_rows",
    "environmental": "environmental_rows",
    "social_dei": "social_rows",
    "sales_drinks": "sales_rows",
}


def compact_ledger(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate the ledger to each file's first registration, with its registration count and last-seen time."""
    return repairs.compact_ledger(open_warehouse(spark, data_dir, out_dir))


def rebuild_ledger(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the ledger by hashing every report in the archive."""
    target = open_warehouse(spark, data_dir, out_dir).table(
        repairs.REBUILT_LEDGER_TABLE
    )
    return repairs.rebuild_ledger(
        target, fingerprint_files(read(spark, data_dir, "lake_objects"))
    )


def union_ledgers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Combine the company ledgers and the central ledger into `file_register`, flagging files present in both."""
    warehouse = open_warehouse(spark, data_dir, out_dir)
    combined_ledger = ledger.union_ledgers(
        warehouse.read("company_ledgers"), warehouse.read("file_hashes")
    )
    return warehouse.table("file_register").replace(combined_ledger)


def reconcile_ledger_with_lake(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Classify each file hash in the ledger or the archive as ok, unrecorded, unmoved, expired or missing."""
    files = fingerprint_files(read(spark, data_dir, "lake_objects"))
    return ledger.reconcile_with_lake(
        read(spark, data_dir, "file_hashes"), files, as_of
    )


def document_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each file's rows in the ledger and the metric tables to find unextracted files and orphaned metrics."""
    tables = {
        LINEAGE_COLUMNS[name]: df
        for name, df in read_all(spark, data_dir, LINEAGE_COLUMNS).items()
    }
    return ledger.document_lineage(read(spark, data_dir, "file_hashes"), tables)


def extraction_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latency from file registration to first extracted metrics, by month and metric table."""
    return ledger.extraction_delay(
        read(spark, data_dir, "file_hashes"), read_all(spark, data_dir)
    )


def report_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each registered file hash to a report family: a group of versions and renamed copies of one report."""
    return ledger.report_families(read_combined_ledgers(spark, data_dir))
