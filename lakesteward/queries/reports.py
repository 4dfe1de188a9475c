"""Queries on report text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesteward.config import DEFAULTS
from lakesteward.frames import union_by_name
from lakesteward.operators.documents import extract_pages, search_passages
from lakesteward.operators.extraction import extract_metric_rows
from lakesteward.operators.ingestion import (
    fingerprint_files,
    filter_reports,
    select_new_contents,
)
from lakesteward.operators.quality import verify_figures
from lakesteward.plans import reports
from lakesteward.queries.inputs import read_incoming_reports, open_warehouse, read
from lakesteward.sources.scratch import materialize, scratch_scope

_BACKFILL = "backfill"


def extract_report_text(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract the page text of every distinct report in the lake. An unreadable file yields one row, for page 0."""
    return reports.store_pages(
        open_warehouse(spark, data_dir, out_dir), _extract_all_pages(spark, data_dir)
    )


@scratch_scope()
def index_report_vectors(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Add passage embeddings for all new incoming reports to the collection's vector index, and return the index."""
    warehouse = open_warehouse(spark, data_dir, out_dir)
    return reports.index_pages(
        warehouse, _extract_new_pages(spark, data_dir), DEFAULTS.collection
    )


@scratch_scope()
def search_report_passages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    question: str = "How many tonnes of CO2e were emitted in 2024?",
    limit: int = 20,
) -> DataFrame:
    """Return the passages in the stored vector index that are most similar to `question`.

    The first search against an `out_dir` backfills the index with any missing incoming and archived reports.
    Later searches only read the index, and the daily flow keeps it up to date.
    """
    warehouse = open_warehouse(spark, data_dir, out_dir)
    index = reports.vector_index(warehouse, DEFAULTS.collection)
    if not index.find(_BACKFILL):
        objects = read(spark, data_dir, "lake_objects")
        zones = (DEFAULTS.incoming_zone, DEFAULTS.archive_zone)
        files = union_by_name(
            filter_reports(objects, zone, DEFAULTS.report_suffix) for zone in zones
        )
        pages = (
            _extract_pages_excluding_known(index.read(), files)
            if index.exists()
            else materialize(extract_pages(files))
        )
        reports.index_pages(warehouse, pages, DEFAULTS.collection, tag=_BACKFILL)
    return search_passages(index.read(), question, limit)


@scratch_scope()
def extract_report_metrics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract metrics with the rule-based reader, producing one row per new incoming report and fiscal year."""
    return reports.extract_metrics(
        open_warehouse(spark, data_dir, out_dir), _extract_new_pages(spark, data_dir)
    )


def verify_loaded_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile every carbon and revenue value extracted from the lake's reports against the warehouse."""
    extracted = materialize(
        extract_metric_rows(materialize(_extract_all_pages(spark, data_dir)))
    )
    measure_by_table = {"environmental": "carbon_emissions", "financials": "revenue"}
    return union_by_name(
        verify_figures(extracted, read(spark, data_dir, name), measure)
        for name, measure in measure_by_table.items()
    )


def _extract_all_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_pages(
        read(spark, data_dir, "lake_objects").where(
            F.col("name").endswith(DEFAULTS.report_suffix)
        )
    )


def _extract_new_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return _extract_pages_excluding_known(
        read(spark, data_dir, "file_hashes"), read_incoming_reports(spark, data_dir)
    )


def _extract_pages_excluding_known(
    known_hashes: DataFrame, files: DataFrame
) -> DataFrame:
    """Parse exactly one file per content hash, skipping hashes already in `known_hashes`."""
    new_file_names = materialize(
        select_new_contents(fingerprint_files(files), known_hashes).select("name")
    )
    return materialize(extract_pages(files.join(new_file_names, "name", "left_semi")))
