"""Process new reports: store their pages, index their passages, and export and load their metrics."""

from __future__ import annotations

from datetime import datetime
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakesteward import schemas
from lakesteward.config import DEFAULTS, Settings
from lakesteward.frames import union_by_name, repartition_small_scan
from lakesteward.functions.times import timestamp_literal
from lakesteward.operators.documents import (
    Embedder,
    embed_words,
    extract_pages,
    split_passages,
)
from lakesteward.operators.extraction import (
    Reader,
    to_deliveries,
    extract_metric_rows,
    read_by_rules,
)
from lakesteward.operators.ingestion import dated_folder, select_new_contents
from lakesteward.plans.export import publish_sheets
from lakesteward.plans.ingestion import (
    files_archived,
    files_registered,
    inspect_incoming,
    run_ingestion,
)
from lakesteward.plans.loading import ENVIRONMENTAL, FINANCIALS, load_metrics
from lakesteward.sources.lake import Lake, readable
from lakesteward.sources.scratch import (
    materialize_in_parent_scope,
    materialize,
    scratch_scope,
)
from lakesteward.sources.warehouse import Table, Warehouse

PAGES_TABLE = "report_pages"
METRICS_TABLE = "report_metrics"
SHEETS_TABLE = "report_sheets"


@scratch_scope()
def run_daily_flow(
    lake: Lake,
    warehouse: Warehouse,
    as_of: datetime,
    settings: Settings = DEFAULTS,
    embed: Embedder = embed_words,
    read: Reader = read_by_rules,
) -> DataFrame:
    """Load incoming PDF reports into the warehouse, then register and archive them. Return the ingestion result.

    Both stages share one scan of the incoming zone, so no file is registered before its metrics are loaded.
    """
    incoming = inspect_incoming(lake, settings)
    read_new_reports(lake, warehouse, as_of, settings, embed, read, incoming)
    return materialize_in_parent_scope(
        run_ingestion(lake, warehouse, as_of, settings, incoming)
    )


@scratch_scope()
def read_new_reports(
    lake: Lake,
    warehouse: Warehouse,
    as_of: datetime,
    settings: Settings = DEFAULTS,
    embed: Embedder = embed_words,
    read: Reader = read_by_rules,
    incoming: DataFrame | None = None,
) -> DataFrame:
    """Index incoming reports that are not in the ledger, then export, load and return their metrics.

    Files are deduplicated by content hash before parsing. Every step is idempotent, so the job is safe to restart.
    """
    ledger = warehouse.table(schemas.LEDGER_TABLE).read(if_missing=schemas.LEDGER)
    # Materialize so that counting the partitions of the files to parse does not recompute the ledger join.
    new_files = materialize(
        select_new_contents(
            readable(incoming or inspect_incoming(lake, settings)), ledger
        )
    )
    pages = materialize(extract_pages(lake.read(new_files)))
    if pages.isEmpty():
        return materialize_in_parent_scope(extract_metric_rows(pages, read))
    store_pages(warehouse, pages)
    index_pages(warehouse, pages, settings.collection, embed)
    hashes = pages.select(pages["file_hash"].alias("hash")).distinct()
    metrics = materialize_in_parent_scope(
        extract_metrics(warehouse, pages, read).join(hashes, "hash", "left_semi")
    )

    sheets = warehouse.table(SHEETS_TABLE)
    tag = f"reports_{hashes.agg(F.bit_xor(F.xxhash64('hash'))).first()[0]}"
    if not sheets.find(tag):
        export_dir = f"{lake.store.uri}/{dated_folder(settings.export_zone, as_of)}/extracted-{uuid4().hex[:12]}"
        sheets.append(publish_sheets(metrics, METRICS_TABLE, export_dir), tag)
    load_metrics(warehouse, to_deliveries(metrics, as_of))
    return metrics


def audit_daily_flow(
    warehouse: Warehouse, as_of: datetime, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the carbon and revenue values and per-table row counts for each hash registered by the `as_of` run."""
    registered_hashes = (
        files_registered(warehouse, as_of).select("file_hash").distinct()
    )
    count_sources = {
        "page_count": warehouse.table(PAGES_TABLE)
        .read("file_hash string, status string")
        .where("status = 'ok'"),
        "ledger_rows": warehouse.table(schemas.LEDGER_TABLE).read(schemas.LEDGER),
        "archived_files": files_archived(warehouse),
        "passages": vector_index(warehouse, settings.collection).read(
            "file_hash string"
        ),
    }
    source_flags = union_by_name(
        df.select("file_hash", F.lit(True).alias(name))
        for name, df in count_sources.items()
    )
    counts = source_flags.groupBy("file_hash").agg(
        *(F.count(name).alias(name) for name in count_sources)
    )
    loaded_metrics = union_by_name(
        warehouse.table(target.table)
        .read(target.declared_schema)
        .where(
            (F.col("processed_at") == timestamp_literal(as_of))
            & F.col(measure).isNotNull()
        )
        .select("hash", F.lit(measure), "year", measure)
        .toDF("file_hash", "measure", "year", "loaded_value")
        for target, measure in (
            (ENVIRONMENTAL, "carbon_emissions"),
            (FINANCIALS, "revenue"),
        )
    )
    return registered_hashes.join(loaded_metrics, "file_hash", "left").join(
        counts, "file_hash"
    )


def store_pages(warehouse: Warehouse, pages: DataFrame) -> DataFrame:
    """Append the pages of reports not yet in `report_pages`, and return the full table."""
    table = warehouse.table(PAGES_TABLE)
    table.append(_exclude_loaded_reports(table, pages))
    return table.read()


def vector_index(warehouse: Warehouse, collection: str) -> Table:
    """Return the table that stores a collection's passage embeddings."""
    return warehouse.table(f"{collection}_vectors")


def index_pages(
    warehouse: Warehouse,
    pages: DataFrame,
    collection: str,
    embed: Embedder = embed_words,
    tag: str | None = None,
) -> DataFrame:
    """Embed and append the passages of reports not yet in the collection's index, and return the full index."""
    index = vector_index(warehouse, collection)
    index.append(
        embed(
            split_passages(
                _exclude_loaded_reports(
                    index, repartition_small_scan(pages, "file_hash", "page_number")
                )
            )
        ),
        tag,
    )
    return index.read()


def extract_metrics(
    warehouse: Warehouse, pages: DataFrame, read: Reader = read_by_rules
) -> DataFrame:
    """Extract and append the metrics of reports not yet in `report_metrics`, and return the full table."""
    table = warehouse.table(METRICS_TABLE)
    table.append(
        extract_metric_rows(_exclude_loaded_reports(table, pages, "hash"), read)
    )
    return table.read()


def _exclude_loaded_reports(
    table: Table, pages: DataFrame, hash_column: str = "file_hash"
) -> DataFrame:
    if not table.exists():
        return pages
    return pages.join(
        table.read().select(hash_column).toDF("file_hash").distinct(),
        "file_hash",
        "left_anti",
    )
