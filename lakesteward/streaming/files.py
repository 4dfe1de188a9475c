"""Streaming jobs for incoming files and ledger rows."""

from __future__ import annotations

from collections.abc import Callable
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakesteward import schemas
from lakesteward.config import DEFAULTS, Settings
from lakesteward.frames import union_by_name
from lakesteward.functions.times import timestamp_literal
from lakesteward.functions.values import all_not_null
from lakesteward.operators.history import (
    GROUP_KEY,
    compute_issuer_stats,
    roll_up_issuers,
)
from lakesteward.operators.ingestion import fingerprint_files, filter_reports
from lakesteward.operators.inventory import daily_arrivals
from lakesteward.operators.skew import lookup
from lakesteward.plans.ingestion import register_files
from lakesteward.sources.scratch import materialize
from lakesteward.sources.warehouse import Warehouse
from lakesteward.streaming.runner import start
from lakesteward.streaming.sinks import KeyedTable

EXTRACTION_DEADLINE = timedelta(hours=24)


def register_arrivals(
    objects: DataFrame,
    warehouse: Warehouse,
    settings: Settings = DEFAULTS,
    clock: Callable[[], datetime] = lambda: datetime.now(UTC),
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Register incoming reports (`name`, `content`) whose hash is not in the ledger when their micro-batch starts.

    The ledger is the only state, so replays are idempotent: files that are already registered are skipped.
    """
    ledger = warehouse.table(schemas.LEDGER_TABLE)
    files = fingerprint_files(
        filter_reports(objects, settings.incoming_zone, settings.report_suffix)
    )

    def register_batch(batch: DataFrame, _: int) -> None:
        register_files(ledger, materialize(batch), settings.collection, clock())

    return start(
        files.select("name", "file_hash"),
        warehouse,
        "register_arrivals",
        register_batch,
        trigger_interval,
    )


def arrival_counts_table(warehouse: Warehouse) -> KeyedTable:
    """Return the output table of `count_arrivals`."""
    schema = "prefix string, created_day date, object_count bigint, pdf_count bigint, total_bytes bigint"
    return KeyedTable(
        warehouse.table("lake_arrivals"), ["prefix", "created_day"], schema
    )


def count_arrivals(
    objects: DataFrame,
    warehouse: Warehouse,
    settings: Settings = DEFAULTS,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain object counts and total bytes per top-level prefix and creation date."""
    counts = daily_arrivals(objects, settings.report_suffix)
    return start(
        counts,
        warehouse,
        "count_arrivals",
        arrival_counts_table(warehouse).apply,
        trigger_interval,
    )


def collection_figures(warehouse: Warehouse) -> KeyedTable:
    """Return the output table of `track_collections`."""
    schema = """collection_name string, company string, total_files bigint, total_companies bigint,
        last_hash string, last_processed_at timestamp_ntz"""
    return KeyedTable(warehouse.table("collection_figures"), GROUP_KEY, schema)


def track_collections(
    ledgers: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain collection statistics per company.

    Structured Streaming doesn't support exact distinct counts, so the stream aggregates per issuer and each
    micro-batch rolls up the affected groups.
    """
    schema = """collection_name string, company string, issuer string, files bigint,
        last_hash string, last_processed_at timestamp_ntz"""
    issuers = KeyedTable(
        warehouse.table("collection_issuers"), [*GROUP_KEY, "issuer"], schema
    )

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        group_key = F.struct(*GROUP_KEY).alias("group")
        affected_groups = issuers.apply(batch, batch_id).select(group_key).distinct()
        group_issuers = lookup(
            issuers.read().select("*", group_key),
            affected_groups,
            ["group"],
            "left_semi",
        )
        collection_stats = roll_up_issuers(
            group_issuers, F.max("last_processed_at").alias("last_processed_at")
        )
        collection_figures(warehouse).apply(collection_stats, batch_id)

    issuer_stats = compute_issuer_stats(
        ledgers, F.max("processed_at").alias("last_processed_at")
    )
    return start(
        issuer_stats, warehouse, "track_collections", upsert_batch, trigger_interval
    )


def _pending_extractions_table(warehouse: Warehouse) -> KeyedTable:
    schema = (
        "file_hash string, registered_at timestamp_ntz, first_loaded_at timestamp_ntz"
    )
    return KeyedTable(warehouse.table("awaited_extractions"), ["file_hash"], schema)


def watch_extractions(
    ledger: DataFrame,
    loads: DataFrame,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Track registered files with no metrics loaded by their deadline. A late-arriving row can retract an entry.

    Aggregating the union of both streams stores two timestamps per file, whereas a stream-stream join would have to
    keep every row in state.
    """
    events = union_by_name(
        [
            ledger.select(
                "file_hash", "processed_at", F.col("processed_at").alias("registered")
            ),
            loads.select(
                F.col("hash").alias("file_hash"),
                "processed_at",
                F.col("processed_at").alias("loaded"),
            ),
        ]
    )
    file_timestamps = (
        events.where(all_not_null("file_hash", "processed_at"))
        .groupBy("file_hash")
        .agg(
            F.min("registered").alias("registered_at"),
            F.min("loaded").alias("first_loaded_at"),
        )
        .where(all_not_null("registered_at"))
    )
    first_loaded_at = F.col("first_loaded_at")
    is_pending = first_loaded_at.isNull() | (
        first_loaded_at > F.col("registered_at") + F.lit(EXTRACTION_DEADLINE)
    )

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        _pending_extractions_table(warehouse).apply(batch, batch_id, keep=is_pending)

    return start(
        file_timestamps, warehouse, "watch_extractions", upsert_batch, trigger_interval
    )


def overdue_extractions(warehouse: Warehouse, as_of: datetime) -> DataFrame:
    """Return the files tracked by `watch_extractions` that are overdue at `as_of`, even if no new rows have arrived."""
    return (
        _pending_extractions_table(warehouse)
        .read()
        .where(F.col("registered_at") < timestamp_literal(as_of - EXTRACTION_DEADLINE))
    )
