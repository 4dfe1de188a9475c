"""Build the single-row summary report for a governance run."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakesteward.frames import create_local_df, union_by_name
from lakesteward.functions.times import as_utc, timestamp_literal

_FINDINGS = """
    total_objects bigint, total_size_mb double, layer string, deleted bigint, status string, overall_status string"""


def governance_report(findings: Sequence[DataFrame], as_of: datetime) -> DataFrame:
    """Aggregate a run's available outputs (lake totals, catalog, purge summary, compliance checks) into one row."""
    return union_by_name(
        [create_local_df(findings[0].sparkSession, [], _FINDINGS), *findings]
    ).agg(
        F.lit(f"gov_{as_utc(as_of):%Y%m%d}").alias("report_id"),
        timestamp_literal(as_of).alias("report_date"),
        F.max("total_objects").alias("gcs_objects"),
        F.max("total_size_mb").alias("gcs_size_mb"),
        F.count_if(F.col("layer") == "DATA_WAREHOUSE").alias("bq_tables"),
        F.coalesce(F.sum("deleted"), F.lit(0)).alias("deleted_objects"),
        F.coalesce(F.max("overall_status"), F.lit("UNKNOWN")).alias("rgpd_status"),
        F.count_if(F.col("status") == "VIOLATION").alias("rgpd_violations"),
        F.count("layer").alias("catalog_entries"),
    )
