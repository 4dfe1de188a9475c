"""Weekly governance job: inventory, catalog, retention, compliance and reporting.

A run persists its warehouse and lake listings before modifying either. A rerun with the same `as_of` reuses those
listings, so its report still reflects the original state and counts each deletion once.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakesteward import schemas
from lakesteward.config import DEFAULTS, Settings
from lakesteward.frames import create_local_df, transform_tables, union_by_name
from lakesteward.functions.times import as_utc, timestamp_literal
from lakesteward.operators.catalog import build_catalog, classify_tables
from lakesteward.operators.inventory import (
    lake_totals,
    refresh_manifest,
    usage_by_prefix,
)
from lakesteward.operators.personal_data import (
    count_scanned,
    find_personal_data,
    summarize_scan_results,
)
from lakesteward.operators.reporting import governance_report
from lakesteward.operators.retention import find_expired, purge_summary
from lakesteward.plans.ingestion import files_archived
from lakesteward.session import run_concurrently
from lakesteward.sources.lake import Lake
from lakesteward.sources.scratch import scratch_scope
from lakesteward.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

LISTING_TABLE = "table_inventory"
MANIFEST_TABLE = "lake_manifest"
CATALOG_TABLE = "data_catalog"
DELETIONS_TABLE = "lake_deletions"
FINDINGS_TABLE = "personal_data_findings"
REPORT_TABLE = "governance_report"

# Data-protection rule names and declaration text, as they appear in the reports.
REGISTER_RULE = "REGISTRE_TRAITEMENTS"
DECLARATION_RULE = "NO_PERSONAL_DATA"
DECLARATION = "Sources publiques uniquement (IR portals, SEC, AMF)"

# (table, column) pairs that contain free text.
FREE_TEXT_COLUMNS = (
    ("social_dei", "notes"),
    ("extracted_metrics", "payload"),
    ("file_hashes", "file_name"),
    ("table_metadata", "description"),
)

# Maximum number of tables per Spark job when collecting stats, to keep the query plan small.
_TABLES_PER_JOB = 200


class GovernanceFailed(RuntimeError):
    """Raised when a governance step or delete fails. The run's `report` row has still been written."""

    def __init__(self, reason: str, report: DataFrame) -> None:
        super().__init__(reason)
        self.report = report


@scratch_scope()
def run_governance(
    lake: Lake,
    warehouse: Warehouse,
    as_of: datetime,
    settings: Settings = DEFAULTS,
    dry_run: bool = False,
) -> DataFrame:
    """Apply the governance rules in `settings` to the lake and warehouse, and return the run's report row.

    A dry run skips only the deletes. If a step or delete fails, compliance checks still run and the report row is
    still appended before `GovernanceFailed` is raised. The next run deletes any remaining expired objects.
    """
    if not dry_run:
        lake.require_remover()
    tag = run_tag(as_of, dry_run)
    report_table = warehouse.table(REPORT_TABLE)
    if not report_table.find(tag):
        step_results, failure = [], None
        try:
            listing_table = warehouse.table(LISTING_TABLE)
            tables = listing_table.written(tag) or listing_table.replace(
                table_listing(warehouse), tag
            )
            manifest = take_inventory(lake, warehouse, tag)
            step_results.append(lake_totals(manifest))
            step_results.append(
                refresh_catalog(warehouse, manifest, tables, as_of, settings, tag)
            )
            step_results.append(
                purge_expired(lake, warehouse, manifest, as_of, settings, dry_run, tag)
            )
            if failed_delete := get_deletions(warehouse, tag, "failed").first():
                failure = f"some deletes failed, such as that of {failed_delete['name']}: {failed_delete['error']}"
        except Exception as error:
            log.exception("a step of governance failed; the later ones are skipped")
            failure = f"{type(error).__name__}: {error}"
        report_table.append(
            governance_report([*step_results, compliance_checks(warehouse)], as_of),
            tag,
            failure=failure,
        )
    commit = report_table.find(tag)
    if failure := report_table.notes(commit)["failure"]:
        raise GovernanceFailed(failure, report_table.rows_of(commit))
    return report_table.rows_of(commit)


def get_deletions(warehouse: Warehouse, tag: str, outcome: str) -> DataFrame:
    """Return the deletion records with the given `outcome` for the run identified by `tag`."""
    deletions = warehouse.table(DELETIONS_TABLE).written(tag) or create_local_df(
        warehouse.spark, [], schemas.DELETIONS
    )
    return deletions.where(F.col("outcome") == outcome)


def run_tag(as_of: datetime, dry_run: bool = False) -> str:
    """Return the tag applied to all writes in a run."""
    return f"gov_{as_utc(as_of):%Y%m%d_%H%M%S}" + ("-dry" if dry_run else "")


@scratch_scope()
def take_inventory(
    lake: Lake, warehouse: Warehouse, tag: str | None = None
) -> DataFrame:
    """Write a full lake listing to `lake_manifest`, unless already written for `tag`, and return the manifest.

    Unchanged objects keep their previous size and creation time, unless the lake provides its own attributes.
    """
    table = warehouse.table(MANIFEST_TABLE)
    if manifest := table.written(tag):
        return manifest
    listing = lake.list_objects()
    if table.exists() and lake.attributes is None:
        return table.replace(
            refresh_manifest(listing, table.read(), files_archived(warehouse)), tag
        )
    return table.replace(listing.withColumn("origin", F.lit("kept")), tag)


def collect_table_stats(
    warehouse: Warehouse, names: Iterable[str] | None = None
) -> DataFrame:
    """Return stats in the `table_metadata` schema for the dataset's tables, optionally filtered to `names`.

    Unreadable tables are listed with a null row count and size.
    """

    def describe_table(name: str) -> tuple:
        table = warehouse.table(name)
        try:
            df = table.read()
        except Exception:
            log.exception("could not open %s", name)
            df = None
        return name, df, table.modified(), table.last_note("description")

    existing = warehouse.table_names()
    tables = run_concurrently(
        warehouse.spark,
        describe_table,
        existing if names is None else sorted(set(names).intersection(existing)),
    )
    sizes = _count_rows_and_bytes([(name, df) for name, df, *_ in tables if df])
    dataset = warehouse.dataset
    listing = [
        (
            f"{dataset}.{name}",
            dataset,
            name,
            *sizes.get(name, (None, None)),
            df and df.dtypes,
            *metadata,
            None,
        )
        for name, df, *metadata in tables
    ]
    return create_local_df(warehouse.spark, listing, schemas.TABLE_METADATA)


def _count_rows_and_bytes(
    tables: Sequence[tuple[str, DataFrame]],
) -> dict[str, tuple[int, int]]:
    """Return each table's row count and data file size in bytes, using one job that reads no data columns.

    If the job fails, the batch is bisected recursively to isolate the failing tables.
    """
    if 0 < len(tables) <= _TABLES_PER_JOB:
        file_metadata = transform_tables(
            dict(tables),
            lambda df: df.select(df.metadataColumn("_metadata").alias("file")),
        )
        rows_per_file = file_metadata.groupBy(
            "table_name", "file.file_path", "file.file_size"
        ).count()
        try:
            totals = (
                rows_per_file.groupBy("table_name").sum("count", "file_size").collect()
            )
            return {name: (0, 0) for name, _ in tables} | {
                name: (row_count, size) for name, row_count, size in totals
            }
        except Exception:
            if len(tables) == 1:
                log.exception("could not read %s", tables[0][0])
    midpoint = len(tables) // 2
    return (
        _count_rows_and_bytes(tables[:midpoint])
        | _count_rows_and_bytes(tables[midpoint:])
        if midpoint
        else {}
    )


def table_listing(warehouse: Warehouse) -> DataFrame:
    """List the dataset's tables from `table_metadata` if it exists, otherwise by collecting their stats."""
    metadata = warehouse.table(schemas.METADATA_TABLE)
    if metadata.exists():
        return metadata.read().where(F.col("dataset") == warehouse.dataset)
    return collect_table_stats(warehouse)


def refresh_catalog(
    warehouse: Warehouse,
    manifest: DataFrame,
    tables: DataFrame,
    as_of: datetime,
    settings: Settings = DEFAULTS,
    tag: str | None = None,
) -> DataFrame:
    """Overwrite `data_catalog` with entries built from a manifest and a table listing, and return them.

    A completely empty inventory most likely indicates an error, so the existing catalog is then left unchanged.
    """
    entries = build_catalog(
        usage_by_prefix(manifest),
        classify_tables(tables, settings.table_classes),
        as_of,
        settings,
    )
    if manifest.isEmpty() and tables.isEmpty():
        log.warning(
            "the lake and the warehouse are both empty; %s is left as it is",
            CATALOG_TABLE,
        )
        return entries
    return warehouse.table(CATALOG_TABLE).replace(entries, tag)


@scratch_scope()
def purge_expired(
    lake: Lake,
    warehouse: Warehouse,
    manifest: DataFrame,
    as_of: datetime,
    settings: Settings = DEFAULTS,
    dry_run: bool = True,
    tag: str | None = None,
) -> DataFrame:
    """Delete the manifest's expired objects using the lake's remover, and return counts per retention rule.

    Each object's outcome is recorded in `lake_deletions`. If a delete fails, `deleted` is less than `expired`.
    """
    expired = find_expired(manifest, settings.retention_days, as_of)
    deleted = expired.limit(0)
    if not dry_run:
        deletions_table = warehouse.table(DELETIONS_TABLE)
        outcomes = deletions_table.written(tag) or deletions_table.append(
            lake.expire(expired).withColumn("run_date", timestamp_literal(as_of)), tag
        )
        deleted = outcomes.where(F.col("outcome") == "deleted")

    summary = purge_summary(manifest, deleted, as_of, settings)
    rules = summary.collect()
    for rule in rules:
        log.info(
            "%s/: %d expired, %d deleted",
            rule["prefix"],
            rule["expired"],
            rule["deleted"],
        )
        if rule["backlog_warning"]:
            log.warning(
                "%d files in %s/ were deleted, perhaps without being ingested",
                rule["deleted"],
                rule["prefix"],
            )
        if not dry_run and rule["deleted"] < rule["expired"]:
            log.error(
                "some expired objects in %s/ were not deleted; see %s",
                rule["prefix"],
                DELETIONS_TABLE,
            )
    return create_local_df(warehouse.spark, rules, summary.schema)


def compliance_checks(warehouse: Warehouse) -> DataFrame:
    """Run the data-protection checks. The ledger is the record of processing activities, so it must be readable.

    The second rule is a static declaration that inspects no data; use `scan_personal_data` to verify it.
    """
    try:
        register_check, overall_status = (
            "OK",
            f"{warehouse.read(schemas.LEDGER_TABLE).count()} entrées",
        ), "COMPLIANT"
    except Exception as error:
        register_check, overall_status = (
            "VIOLATION",
            f"{type(error).__name__}: {error}",
        ), "NON_COMPLIANT"
    checks = [
        (REGISTER_RULE, *register_check, overall_status),
        (DECLARATION_RULE, "OK", DECLARATION, overall_status),
    ]
    return create_local_df(
        warehouse.spark,
        checks,
        "rule string, status string, detail string, overall_status string",
    )


def scan_personal_data(
    warehouse: Warehouse, columns: Iterable[tuple[str, str]] = FREE_TEXT_COLUMNS
) -> DataFrame:
    """Scan the (table, column) pairs for contact details, write the findings and return a scan summary."""
    columns = list(columns)
    tables = warehouse.read_all({name for name, _ in columns})
    findings = union_by_name(
        find_personal_data(tables[name], name, column) for name, column in columns
    )
    scan_counts = union_by_name(
        count_scanned(tables[name], name, column) for name, column in columns
    )
    return summarize_scan_results(
        scan_counts, warehouse.table(FINDINGS_TABLE).replace(findings)
    )
