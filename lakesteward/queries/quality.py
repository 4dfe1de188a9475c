"""Data quality queries on the metric tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lakesteward.config import DEFAULTS, MEASURES
from lakesteward.frames import transform_tables, union_with_source
from lakesteward.operators import quality
from lakesteward.queries.inputs import AS_OF, read, read_all

KEY_COLUMNS = ("hash", "year", "company", "processed_at")


def quality_gates(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Run the two data quality checks that gate the maintenance job."""
    return quality.quality_gates(read(spark, data_dir, "all_fiscal_years"), as_of)


def key_null_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in the key columns of every metric table, with lenient and strict check results."""
    return transform_tables(
        read_all(spark, data_dir), lambda df: quality.check_not_null(df, KEY_COLUMNS)
    )


def warehouse_health(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each table's size, last load time and whether it received data in the past seven days."""
    tables = read_all(
        spark, data_dir, [*DEFAULTS.metric_tables, "file_hashes", "company_ledgers"]
    )
    return transform_tables(tables, lambda df: quality.load_health(df, as_of))


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each metric table's duplicates, both by the maintenance log's definition and as exact duplicate rows."""
    return transform_tables(read_all(spark, data_dir), quality.duplicate_report)


def fiscal_year_coverage(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each company's fiscal year range, its missing years and whether it passes the freshness check."""
    fiscal_years, ledgers = read_all(
        spark, data_dir, ["all_fiscal_years", "company_ledgers"]
    ).values()
    return quality.fiscal_year_coverage(fiscal_years, ledgers, as_of)


def measure_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each measure by fiscal year: missing and unavailable values, range and mean."""
    tables = read_all(spark, data_dir, MEASURES)
    return union_with_source(
        {
            name: quality.measure_profile(df, MEASURES[name])
            for name, df in tables.items()
        }
    )


def flag_unit_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag likely unit errors: carbon values that are outliers relative to the company's median for the year."""
    return quality.flag_unit_errors(
        read(spark, data_dir, "environmental"), "carbon_emissions"
    )
