"""Run the three Sunday jobs in their scheduled order against one lake and warehouse.

Governance runs before ingestion, so it can delete uploads that were never ingested. The cycle reports those files.
"""

from __future__ import annotations

from datetime import date, datetime, time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakesteward import schemas
from lakesteward.config import DEFAULTS, Settings
from lakesteward.frames import create_local_df, union_by_name
from lakesteward.operators.ingestion import filter_reports, select_new_files
from lakesteward.operators.retention import find_expired
from lakesteward.plans.governance import (
    GovernanceFailed,
    get_deletions,
    run_governance,
    run_tag,
    take_inventory,
)
from lakesteward.plans.ingestion import files_registered, run_ingestion
from lakesteward.plans.maintenance import run_maintenance
from lakesteward.sources.lake import Lake
from lakesteward.sources.scratch import scratch_scope
from lakesteward.sources.warehouse import Warehouse

# Scheduled run times, in UTC.
MAINTENANCE_TIME = time(2)
GOVERNANCE_TIME = time(3)
INGESTION_TIME = time(6)

UNREAD_TABLE = "expired_unread_reports"


@scratch_scope()
def run_cycle(
    lake: Lake, warehouse: Warehouse, day: date, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run maintenance, governance and ingestion for `day`, and return one row of summary metrics.

    `lost_files` counts deleted reports whose content is not in the ledger; `expired_unread_reports` lists them.
    A failed quality gate, step, delete or move doesn't stop the other jobs, but sets `status` to `failed`.
    """
    lake.require_remover()
    maintenance_report = run_maintenance(
        warehouse, datetime.combine(day, MAINTENANCE_TIME), settings
    )

    governance_time = datetime.combine(day, GOVERNANCE_TIME)
    unread_reports = _record_unread_reports(lake, warehouse, governance_time, settings)
    try:
        governance_report, succeeded = (
            run_governance(lake, warehouse, governance_time, settings),
            True,
        )
    except GovernanceFailed as error:
        governance_report, succeeded = error.report, False
    deleted = get_deletions(warehouse, run_tag(governance_time), "deleted")

    ingestion_time = datetime.combine(day, INGESTION_TIME)
    ingestion_report = run_ingestion(lake, warehouse, ingestion_time, settings)
    succeeded &= (
        union_by_name([maintenance_report, ingestion_report])
        .where(F.col("status").isin("failed", "partial"))
        .isEmpty()
    )

    dfs_to_count = {
        "lost_files": unread_reports.join(deleted, "name", "left_semi"),
        "registered_files": files_registered(warehouse, ingestion_time),
        "ledger_rows": warehouse.table(schemas.LEDGER_TABLE).read(
            if_missing=schemas.LEDGER
        ),
        "objects_left": lake.list_objects(),
    }
    metrics = union_by_name(
        [
            maintenance_report.select("duplicates_found", "scd_changes"),
            governance_report.select("deleted_objects"),
            *(df.agg(F.count("*").alias(name)) for name, df in dfs_to_count.items()),
        ]
    )
    status = F.lit("completed" if succeeded else "failed").alias("status")
    summary = metrics.agg(
        *(F.max(name).alias(name) for name in metrics.columns), status
    )
    return create_local_df(lake.spark, summary.collect(), summary.schema)


def _record_unread_reports(
    lake: Lake, warehouse: Warehouse, as_of: datetime, settings: Settings
) -> DataFrame:
    """Fingerprint the incoming reports that governance is about to delete, and record those not in the ledger."""
    table = warehouse.table(UNREAD_TABLE)
    tag = run_tag(as_of)
    if unread_reports := table.written(tag):
        return unread_reports
    expired = find_expired(
        take_inventory(lake, warehouse, tag), settings.retention_days, as_of
    )
    files = lake.fingerprint(
        filter_reports(expired, settings.incoming_zone, settings.report_suffix)
    )
    ledger = warehouse.table(schemas.LEDGER_TABLE).read(if_missing=schemas.LEDGER)
    return table.append(select_new_files(files, ledger), tag)
