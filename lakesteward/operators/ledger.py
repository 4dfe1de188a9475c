"""Maintain the audit ledgers and reconcile them with the lake and the metric tables."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakesteward.config import DEFAULTS, Settings
from lakesteward.frames import transform_tables, union_by_name, union_with_source
from lakesteward.functions.names import base_name, in_zone
from lakesteward.functions.times import (
    extract_date,
    days,
    timestamp_literal,
    month_start,
    seconds_between,
    truncate_to_seconds,
)
from lakesteward.functions.values import all_of, all_not_null, nulls_last_sort_keys
from lakesteward.operators.graphs import connected_components
from lakesteward.operators.ingestion import (
    dated_folder,
    resolve_destination_conflicts,
    filter_reports,
    with_path_columns,
)
from lakesteward.operators.ordered import exact_quantiles
from lakesteward.operators.skew import lookup
from lakesteward.sources.scratch import materialize


def compact_ledger(ledger: DataFrame) -> DataFrame:
    """Deduplicate the ledger by file hash, keeping the earliest entry, the entry count and the latest timestamp."""
    first_entry = F.min(
        F.struct(*nulls_last_sort_keys("processed_at", "collection_name", "file_name"))
    )
    return (
        ledger.where(all_not_null("file_hash"))
        .groupBy("file_hash")
        .agg(
            first_entry.alias("first"),
            F.count("*").alias("entries"),
            F.max("processed_at").alias("last_processed_at"),
        )
        .select(
            "file_hash",
            "first.collection_name",
            "first.file_name",
            "first.processed_at",
            "entries",
            "last_processed_at",
        )
    )


def rebuild_ledger(files: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Build a ledger row, including `path`, for each hashed report in the archive.

    Files are archived on registration, so `processed_at` is the creation time, falling back to the folder date.
    """
    relative_path = F.substr("name", F.lit(len(settings.archive_zone) + 2))
    folder_date = extract_date(
        relative_path, r"\A((?!0000)[0-9]{4})/([0-9]{2})/([0-9]{2})/"
    )
    archived_reports = filter_reports(
        files, settings.archive_zone, settings.report_suffix
    )
    return with_path_columns(archived_reports, settings.lake_uri).select(
        "path",
        F.lit(settings.collection).alias("collection_name"),
        "file_name",
        "file_hash",
        F.coalesce(
            truncate_to_seconds(F.col("created_at")), folder_date.cast("timestamp_ntz")
        ).alias("processed_at"),
    )


def union_company_ledgers(ledgers: Mapping[str, DataFrame]) -> DataFrame:
    """Union the per-company ledgers, tagging each row with its `company`."""
    return union_with_source(
        {company: ledger.drop("company") for company, ledger in ledgers.items()},
        "company",
    )


def union_ledgers(company_ledgers: DataFrame, central_ledger: DataFrame) -> DataFrame:
    """Union the company and central ledgers, adding `origin` and an `in_both` flag for hashes present in both."""
    combined = union_with_source(
        {"company": company_ledgers, "central": central_ledger}, "origin"
    )
    is_central = F.col("origin") == "central"
    shared_hashes = (
        combined.where(all_not_null("file_hash"))
        .groupBy("file_hash")
        .agg((F.bool_or(is_central) & F.bool_or(~is_central)).alias("in_both"))
        .where("in_both")
    )
    return lookup(combined, shared_hashes, ["file_hash"]).fillna({"in_both": False})


def reconcile_with_lake(
    ledger: DataFrame, files: DataFrame, as_of: datetime, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the reconciliation status of each file hash in the ledger or the archive.

    `status` is `unrecorded` (archived without a ledger row), `ok`, `unmoved` (still incoming), `expired` (old
    enough for retention to have deleted it) or `missing`.
    """
    is_archived, is_incoming = (
        in_zone(F.col("name"), zone)
        for zone in (settings.archive_zone, settings.incoming_zone)
    )
    lake_files = files.where(is_archived | is_incoming).select(
        "file_hash", is_archived.alias("archived"), is_incoming.alias("incoming")
    )
    ledger_entries = ledger.where(all_not_null("file_hash")).select(
        "file_hash", "processed_at", F.lit(True).alias("recorded")
    )
    counts = (
        union_by_name([lake_files, ledger_entries])
        .groupBy("file_hash")
        .agg(
            F.count_if("recorded").alias("ledger_rows"),
            F.count_if("archived").alias("archived_objects"),
            F.count_if("incoming").alias("incoming_objects"),
            F.max("processed_at").alias("last_recorded"),
        )
        .where((F.col("ledger_rows") > 0) | (F.col("archived_objects") > 0))
    )
    cutoff = timestamp_literal(as_of) - days(
        F.lit(settings.retention_days.get(settings.archive_zone))
    )
    status = (
        F.when(F.col("ledger_rows") == 0, "unrecorded")
        .when(F.col("archived_objects") > 0, "ok")
        .when(F.col("incoming_objects") > 0, "unmoved")
        .when(F.col("last_recorded") < cutoff, "expired")
        .otherwise("missing")
    )
    return counts.withColumn("status", status).drop("last_recorded")


def plan_repairs(
    ledger: DataFrame, files: DataFrame, as_of: datetime, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the planned `outcome`, source `name` and `destination` for each hash where ledger and archive differ.

    An unrecorded file is `recorded`, an unmoved one `moved`, and a missing one `restored` from a copy anywhere in the
    lake or else `lost`. An unoccupied destination is assigned to the source name that sorts first; all other moves
    are marked `conflict`.
    """
    name, status = F.col("name"), F.col("status")
    zone_by_status = {
        "unrecorded": settings.archive_zone,
        "unmoved": settings.incoming_zone,
    }
    # Each status maps to the first of these zones containing the hash, so pick the source by zone priority, then name.
    zone_priority = F.coalesce(
        *(
            F.when(in_zone(name, zone), index)
            for index, zone in enumerate(zone_by_status.values())
        ),
        F.lit(2),
    )
    sources = files.groupBy("file_hash").agg(
        F.min(F.struct(zone_priority, "name", "mtime")).alias("source")
    )
    mismatches = reconcile_with_lake(ledger, files, as_of, settings).where(
        status.isin(*zone_by_status, "missing")
    )
    destination = F.concat(
        F.lit(f"{dated_folder(settings.archive_zone, as_of)}/"), base_name(name)
    )
    repairs = mismatches.join(sources, "file_hash", "left").select(
        "file_hash", status, "source.name", "source.mtime"
    )
    repairs = repairs.withColumn(
        "destination", F.when(status != "unrecorded", destination)
    )
    outcome = (
        F.when(name.isNull(), "lost")
        .when(status == "unrecorded", "recorded")
        .when(
            F.col("moves"), F.when(status == "unmoved", "moved").otherwise("restored")
        )
        .otherwise("conflict")
    )
    resolved = repairs.where(name.isNotNull()).join(
        resolve_destination_conflicts(repairs, files), "name", "left"
    )
    return union_by_name([resolved, repairs.where(name.isNull())]).select(
        "file_hash", outcome.alias("outcome"), "name", "destination", "mtime"
    )


def document_lineage(
    ledger: DataFrame, metric_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Count rows per file hash in the ledger and each metric table, using the `metric_tables` keys as column names.

    `status` is `orphan` (metric rows without a ledger entry), `unextracted`, `complete` or `partial`.
    """
    registrations = ledger.select(
        "file_hash", "processed_at", F.lit("ledger_rows").alias("table_name")
    )
    metric_hashes = transform_tables(
        metric_tables, lambda table: table.select(F.col("hash").alias("file_hash"))
    )
    counts = [
        F.count_if(F.col("table_name") == name).alias(name)
        for name in ("ledger_rows", *metric_tables)
    ]
    status = (
        F.when(F.col("ledger_rows") == 0, "orphan")
        .when(all_of(F.col(name) == 0 for name in metric_tables), "unextracted")
        .when(all_of(F.col(name) > 0 for name in metric_tables), "complete")
        .otherwise("partial")
    )
    return (
        union_by_name([registrations, metric_hashes])
        .where(all_not_null("file_hash"))
        .groupBy("file_hash")
        .agg(F.min("processed_at").alias("registered_at"), *counts)
        .withColumn("status", status)
    )


def extraction_delay(
    ledger: DataFrame, metric_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Compute exact quantiles of the delay from registration to first load, per metric table and registration month."""
    registrations = ledger.select(F.col("file_hash").alias("hash"), "processed_at")
    loads = transform_tables(
        metric_tables, lambda table: table.select("hash", "processed_at")
    )

    def first_processed_at(table_name: str | None) -> Column:
        return F.min(
            F.when(F.col("table_name").eqNullSafe(table_name), F.col("processed_at"))
        )

    def build_delay_struct(table_name: str) -> Column:
        seconds = F.floor(
            seconds_between(first_processed_at(None), first_processed_at(table_name))
        ).cast("bigint")
        return F.struct(F.lit(table_name).alias("table_name"), seconds.alias("seconds"))

    delays = materialize(
        union_by_name([registrations, loads])
        .where(all_not_null("hash", "processed_at"))
        .groupBy("hash")
        .agg(
            month_start(first_processed_at(None)).alias("month_start"),
            F.array(*map(build_delay_struct, metric_tables)).alias("waits"),
        )
        .where(all_not_null("month_start"))
        .select("month_start", F.inline("waits"))
    )
    keys = ["table_name", "month_start"]
    quantiles = {
        "median_seconds": Fraction(1, 2),
        "p95_seconds": Fraction(95, 100),
        "max_seconds": Fraction(1),
    }
    return (
        delays.groupBy(*keys)
        .agg(F.count("*").alias("documents"), F.count("seconds").alias("extracted"))
        .join(
            exact_quantiles(delays, keys, "seconds", quantiles).drop("n"), keys, "left"
        )
    )


def report_families(ledger: DataFrame) -> DataFrame:
    """Group file hashes connected by shared file names, i.e. the versions and renamed copies of one report.

    `family_id` is the smallest hash in the group, and `latest_hash` is the most recently registered one.
    """
    entries = ledger.where(all_not_null("file_hash"))
    named_entries = entries.where(F.col("file_name") != "")
    components = connected_components(
        named_entries.select(
            F.col("file_name").alias("link"), F.col("file_hash").alias("node")
        )
    )
    members = materialize(
        entries.groupBy("file_hash")
        .agg(F.max("processed_at").alias("processed_at"))
        .join(components.withColumnRenamed("node", "file_hash"), "file_hash", "left")
        .withColumn("component", F.coalesce("component", "file_hash"))
    )
    families = members.groupBy("component").agg(
        F.min("file_hash").alias("family_id"),
        F.count("*").alias("family_size"),
        F.max(F.struct("processed_at", "file_hash"))["file_hash"].alias("latest_hash"),
    )
    return lookup(
        members.select("file_hash", "component"), families, ["component"]
    ).drop("component")
