"""Streaming queries that process all available input, then stop and return their output table.

Rerunning with the same `out_dir` is incremental: only newly arrived Parquet files are processed.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesteward import schemas
from lakesteward.plans.loading import LoadTarget
from lakesteward.queries.inputs import AS_OF, open_warehouse, table_path
from lakesteward.sources.warehouse import Warehouse
from lakesteward.streaming import files, metrics
from lakesteward.streaming.runner import read_arrivals

DELIVERED_ENVIRONMENTAL = LoadTarget(
    "Environmental",
    "environmental_deliveries",
    f"extract_id bigint, {schemas.ENVIRONMENTAL}",
)


def ingestion_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Register reports with new content hashes in the ledger, and return the hashes added so far."""
    warehouse = open_warehouse(spark, data_dir, out_dir)
    objects = _read_stream(spark, data_dir, "lake_objects", schemas.LAKE_OBJECTS)
    files.register_arrivals(objects, warehouse, clock=lambda: as_of).awaitTermination()
    # Reopen the warehouse without its input tables to read only the appended rows.
    added = (
        Warehouse(spark, warehouse.root)
        .table(schemas.LEDGER_TABLE)
        .read(if_missing=schemas.LEDGER)
    )
    return added.groupBy("file_hash", "collection_name").agg(
        F.min("file_name").alias("file_name")
    )


def stream_load_metrics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load each valid environmental delivery exactly once, even if redelivered, and return the loaded rows."""
    warehouse = open_warehouse(spark, data_dir, out_dir)
    target = DELIVERED_ENVIRONMENTAL
    deliveries = _read_stream(spark, data_dir, "extracted_metrics", schemas.DELIVERIES)
    metrics.load_deliveries(
        deliveries.where(F.col("sheet") == target.sheet), warehouse, [target]
    ).awaitTermination()
    return (
        warehouse.table(target.table)
        .read(if_missing=target.declared_schema)
        .drop("last_updated_at")
    )


def stream_remove_duplicates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate the financials stream and return the distinct rows."""
    warehouse = open_warehouse(spark, data_dir, out_dir)
    table_name = "distinct_financials"
    financials = _read_stream(spark, data_dir, "financials", schemas.FINANCIALS)
    metrics.deduplicate_stream(financials, warehouse, table_name).awaitTermination()
    return warehouse.table(table_name).read(if_missing=schemas.FINANCIALS)


def stream_revisions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the carbon emissions revisions, updated incrementally as new versions arrive."""
    warehouse = open_warehouse(spark, data_dir, out_dir)
    versions = _read_stream(spark, data_dir, "environmental", schemas.ENVIRONMENTAL)
    metrics.track_revisions(versions, warehouse, "carbon_emissions").awaitTermination()
    return metrics.revisions_table(warehouse, "carbon_emissions").read()


def stream_current_financials(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert and return the latest financial row per report and year. Rows with a null key are quarantined."""
    warehouse = open_warehouse(spark, data_dir, out_dir)
    versions = _read_stream(spark, data_dir, "financials", schemas.FINANCIALS)
    metrics.quarantine_keyless(
        versions, warehouse, metrics.KEYLESS_FINANCIALS_TABLE
    ).awaitTermination()
    metrics.track_financials(versions, warehouse).awaitTermination()
    return metrics.current_financials(warehouse).read()


def stream_collection_stats(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return collection statistics per company, updated incrementally as ledger rows arrive."""
    warehouse = open_warehouse(spark, data_dir, out_dir)
    ledgers = _read_stream(
        spark, data_dir, schemas.COMPANY_LEDGERS_TABLE, schemas.COMPANY_LEDGERS
    )
    files.track_collections(ledgers, warehouse).awaitTermination()
    return files.collection_figures(warehouse).read()


def stream_lake_arrivals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return new object counts and bytes per top-level prefix and day, without relisting the lake."""
    warehouse = open_warehouse(spark, data_dir, out_dir)
    files.count_arrivals(
        _read_stream(spark, data_dir, "lake_objects", schemas.MANIFEST), warehouse
    ).awaitTermination()
    return files.arrival_counts_table(warehouse).read()


def stream_overdue_extractions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Return the files whose environmental metrics were not loaded within a day of registration."""
    warehouse = open_warehouse(spark, data_dir, out_dir)
    ledger = _read_stream(spark, data_dir, schemas.LEDGER_TABLE, schemas.LEDGER)
    loads = _read_stream(spark, data_dir, "environmental", schemas.ENVIRONMENTAL)
    files.watch_extractions(ledger, loads, warehouse).awaitTermination()
    return files.overdue_extractions(warehouse, as_of)


def _read_stream(
    spark: SparkSession, data_dir: str, table_name: str, schema: str
) -> DataFrame:
    return read_arrivals(spark, table_path(data_dir, table_name), schema)
