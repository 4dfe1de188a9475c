"""Queries on data lake inventory and retention."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesteward.config import RETENTION_DAYS
from lakesteward.operators import inventory, retention
from lakesteward.operators.ingestion import fingerprint_files
from lakesteward.plans.cycle import GOVERNANCE_TIME
from lakesteward.queries.inputs import AS_OF, read
from lakesteward.sources.scratch import materialize


def usage_by_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the object count and total size of each top-level folder."""
    return inventory.usage_by_prefix(read(spark, data_dir, "lake_objects"))


def file_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count objects by file extension."""
    return inventory.file_type_counts(read(spark, data_dir, "lake_objects"))


def lake_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lake's object count, total size and range of creation times."""
    return inventory.lake_totals(read(spark, data_dir, "lake_objects"))


def folder_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up object counts, bytes and ages at every folder level."""
    return inventory.folder_usage(read(spark, data_dir, "lake_objects"))


def duplicate_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find byte-identical files across the lake, with the copy to keep and the storage wasted by duplicates."""
    objects = read(spark, data_dir, "lake_objects").withColumn(
        "size_bytes", F.length("content").cast("bigint")
    )
    return inventory.duplicate_content(fingerprint_files(objects))


def find_expired(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """List the objects that are past their zone's retention period. Nothing is deleted."""
    expired = retention.find_expired(
        read(spark, data_dir, "lake_objects"), RETENTION_DAYS, as_of
    )
    return expired.select("name", "prefix", "max_days", "created_at")


def retention_schedule(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the object count and bytes that each weekly purge will delete per zone, starting on the `as_of` date."""
    first_purge = datetime.combine(as_of.date(), GOVERNANCE_TIME)
    return retention.retention_schedule(
        read(spark, data_dir, "lake_objects"), RETENTION_DAYS, first_purge
    )


def incoming_backlog(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Report why each file is still in the incoming zone, and whether the next purge would delete it unprocessed."""
    files = materialize(fingerprint_files(read(spark, data_dir, "lake_objects")))
    return retention.incoming_backlog(
        files, read(spark, data_dir, "file_hashes"), as_of
    )
