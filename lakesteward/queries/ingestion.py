"""Queries that ingest files and metrics into the warehouse and export metrics to the lake."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesteward.config import DEFAULTS
from lakesteward.operators import ingestion
from lakesteward.plans import export, loading
from lakesteward.plans import ingestion as ingestion_job
from lakesteward.queries.inputs import (
    AS_OF,
    incoming_fingerprints,
    read_incoming_reports,
    open_warehouse,
    read,
)
from lakesteward.sources.lake import Lake
from lakesteward.sources.objects import ObjectStore, Remover
from lakesteward.sources.paths import SharedPath
from lakesteward.sources.scratch import scratch_scope

REGISTRATION_TIME = AS_OF.replace(hour=6, microsecond=750_000)


def fingerprint_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the path, file name and content hash of every incoming report."""
    files = ingestion.fingerprint_files(read_incoming_reports(spark, data_dir))
    return ingestion.with_path_columns(files, DEFAULTS.lake_uri).select(
        "path", "file_name", "file_hash"
    )


def select_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incoming reports whose content hash is not in the ledger, including duplicates."""
    files = ingestion.select_new_files(
        incoming_fingerprints(spark, data_dir), read(spark, data_dir, "file_hashes")
    )
    return ingestion.with_path_columns(files, DEFAULTS.lake_uri).select(
        "path", "file_name", "file_hash"
    )


def select_new_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incoming reports not in the ledger, deduplicated by content hash so that each is processed once."""
    files = ingestion.fingerprint_files(read_incoming_reports(spark, data_dir))
    new_files = ingestion.select_new_contents(
        files, read(spark, data_dir, "file_hashes")
    )
    return ingestion.with_path_columns(new_files, DEFAULTS.lake_uri).select(
        "file_hash", "path", "file_name", "copies"
    )


@scratch_scope()
def register_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = REGISTRATION_TIME,
) -> DataFrame:
    """Append one audit row per new incoming report, and return the full ledger."""
    ledger = open_warehouse(spark, data_dir, out_dir).table("file_hashes")
    ingestion_job.register_files(
        ledger, incoming_fingerprints(spark, data_dir), DEFAULTS.collection, as_of
    )
    return ledger.read()


def load_metrics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the extraction service's records, and return each one's load status and main metric value."""
    warehouse = open_warehouse(spark, data_dir, out_dir)
    fields = F.col("fields")
    main_value = F.when(
        F.col("sheet") == "Environmental", fields["carbon_emissions"]
    ).otherwise(fields["revenue"])
    return loading.load_metrics(warehouse, warehouse.read("extracted_metrics")).select(
        "extract_id",
        "status",
        fields["hash"].alias("hash"),
        fields["year"].cast("bigint").alias("year"),
        fields["company"].alias("company"),
        main_value.cast("double").alias("main_value"),
    )


def upsert_metrics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert newly extracted metrics into the financials table by report and year, and return the table."""
    warehouse = open_warehouse(spark, data_dir, out_dir)
    return loading.upsert_metrics(warehouse, warehouse.read("extracted_metrics"))


def export_company_metrics(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = AS_OF,
    remover: Remover | None = None,
) -> DataFrame:
    """Export one CSV sheet per company and metric table to a lake in `out_dir`, and list the exported sheets.

    `remover` is a caller-supplied delete callback that receives the files of the same day's previous export.
    """
    warehouse = open_warehouse(spark, data_dir, out_dir)
    lake = Lake(
        spark,
        ObjectStore(SharedPath(spark, f"{warehouse.root}/lake").qualified(), remover),
    )
    return export.export_company_metrics(lake, warehouse, as_of).drop("parts")
