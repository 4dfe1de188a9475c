"""Queries on how reported metrics change between versions and reports."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lakesteward.config import MEASURES
from lakesteward.frames import union_with_source
from lakesteward.operators import facts, revisions
from lakesteward.plans.maintenance import overwrite_log, overwrite_revisions
from lakesteward.queries.inputs import AS_OF, open_warehouse, read
from lakesteward.session import run_concurrently
from lakesteward.sources.scratch import scratch_scope

CARBON = "carbon_emissions"

# Metric tables whose grain is report and year.
YEARLY_TABLES = ("financials", "environmental", "social_dei")


def detect_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report and year whose latest carbon value differs from the previous one."""
    return revisions.detect_revisions(read(spark, data_dir, "environmental"), CARBON)


def detect_revisions_all_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect revisions to every environmental, financial and social measure."""

    def detect_table_revisions(name: str) -> tuple[str, DataFrame]:
        return name, revisions.detect_revisions_per_measure(
            read(spark, data_dir, name), MEASURES[name]
        )

    return union_with_source(
        dict(run_concurrently(spark, detect_table_revisions, YEARLY_TABLES))
    )


def apply_scd1(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Overwrite all versions of each revised carbon value with the latest, and return the environmental table."""
    return overwrite_revisions(
        open_warehouse(spark, data_dir, out_dir), "environmental", CARBON, as_of
    )


def log_overwrites(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Overwrite revised carbon values, and return the persistent audit log of the rows' previous state."""
    warehouse = open_warehouse(spark, data_dir, out_dir)
    overwrite_revisions(warehouse, "environmental", CARBON, as_of)
    return overwrite_log(warehouse, "environmental").read()


@scratch_scope()
def emissions_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the SCD Type 2 history of carbon values, with a validity interval for each version."""
    warehouse = open_warehouse(spark, data_dir, out_dir)
    versions = revisions.figure_history(warehouse.read("environmental"), CARBON)
    return warehouse.table("emissions_history").replace(versions)


def restatements_across_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find carbon values that a later report restates for the same company and year."""
    return revisions.find_restatements(read(spark, data_dir, "environmental"), CARBON)


@scratch_scope()
def company_year_facts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the company-year fact table: current revenue, emissions and headcount, with carbon intensity and trend."""
    warehouse = open_warehouse(spark, data_dir, out_dir)
    fact_rows = facts.company_year_facts(*warehouse.read_all(YEARLY_TABLES).values())
    return warehouse.table("company_year_facts").replace(fact_rows)
