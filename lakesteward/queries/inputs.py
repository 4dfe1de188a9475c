"""Table readers and the default reporting date shared by all queries."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lakesteward.config import DEFAULTS
from lakesteward.operators.ingestion import fingerprint_files, filter_reports
from lakesteward.session import run_concurrently
from lakesteward.sources.scratch import ScratchFolder, materialize
from lakesteward.sources.warehouse import Warehouse

AS_OF = datetime(2026, 3, 1)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_all(
    spark: SparkSession, data_dir: str, names: Iterable[str] = DEFAULTS.metric_tables
) -> dict[str, DataFrame]:
    """Read the given tables (the metric tables by default) into a dict keyed by table name."""
    return dict(
        run_concurrently(spark, lambda name: (name, read(spark, data_dir, name)), names)
    )


def read_combined_ledgers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of the central ledger and the company ledgers."""
    return read(spark, data_dir, "file_hashes").unionByName(
        read(spark, data_dir, "company_ledgers").drop("company")
    )


def read_incoming_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `name` and `content` of the reports in the incoming zone."""
    objects = read(spark, data_dir, "lake_objects").select("name", "content")
    return filter_reports(objects, DEFAULTS.incoming_zone, DEFAULTS.report_suffix)


def incoming_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each incoming report's `name` and `file_hash`, materialized so that file contents are read only once."""
    return materialize(fingerprint_files(read_incoming_reports(spark, data_dir)))


def open_warehouse(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> Warehouse:
    """Open a warehouse that reads its initial tables from `data_dir` and writes all changes to `out_dir`."""
    return Warehouse(
        spark, out_dir or ScratchFolder(spark).qualified(), plain_dir=data_dir
    )
