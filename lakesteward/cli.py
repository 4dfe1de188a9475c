"""Command-line interface with one subcommand per scheduled job and one for running queries."""

from __future__ import annotations

import argparse
import logging
import pkgutil
import signal
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from inspect import signature
from threading import Event

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesteward import schemas
from lakesteward.config import DEFAULTS, Settings
from lakesteward.frames import create_local_df
from lakesteward.functions.times import as_utc
from lakesteward.plans.cycle import run_cycle
from lakesteward.plans.export import export_company_metrics
from lakesteward.plans.governance import GovernanceFailed, run_governance
from lakesteward.plans.ingestion import run_ingestion
from lakesteward.plans.loading import load_metrics
from lakesteward.plans.maintenance import run_maintenance
from lakesteward.plans.repairs import (
    compact_tables,
    reclaim_space,
    repair_archive,
    unused_folders,
)
from lakesteward.plans.reports import read_new_reports, run_daily_flow
from lakesteward.queries import all_queries
from lakesteward.session import build_session
from lakesteward.sources.lake import InventoryLake, Lake
from lakesteward.sources.objects import ObjectStore
from lakesteward.sources.paths import SharedPath
from lakesteward.sources.scratch import scratch_scope
from lakesteward.sources.warehouse import MAIN_DATASET, Warehouse
from lakesteward.streaming.watcher import watch_uploads

JOURNAL_TABLE = "lake_journal"


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and print its result. Return 1 if a job reports a failed or partial step, otherwise 0."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if (
        args.run is _run_weekly_cycle or (args.run is _govern and not args.dry_run)
    ) and args.remover is None:
        parser.error(
            "applying retention needs --remover; to only see its effect, use govern --dry-run"
        )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("lakesteward").setLevel(logging.INFO)
    with scratch_scope():
        try:
            result_df = args.run(build_session(args.master), args)
        except GovernanceFailed as error:
            logging.getLogger(__name__).error("%s", error)
            error.report.show()
            return 1
        result_df.show(
            args.show, truncate=False if args.run is _handle_unused_folders else 80
        )
        has_job_status = args.run in (
            _run_daily,
            _ingest,
            _maintain,
            _run_weekly_cycle,
            _repair_archive,
        )
        return int(
            has_job_status
            and not result_df.where(F.col("status").isin("failed", "partial")).isEmpty()
        )


def _run_daily(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run read-reports and then ingest on the same files."""
    files_df = run_daily_flow(
        _build_lake(spark, args), _build_warehouse(spark, args), args.as_of, args.config
    )
    return files_df.groupBy("status").count()


def _watch(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Continuously record new uploads in the ledger until SIGTERM is received."""
    warehouse = _build_warehouse(spark, args)
    stop_event = Event()
    signal.signal(signal.SIGTERM, lambda *_: stop_event.set())
    watch_uploads(
        _build_lake(spark, args), warehouse, stop_event, args.every, args.config
    )
    return (
        warehouse.table(schemas.LEDGER_TABLE)
        .read(if_missing=schemas.LEDGER)
        .groupBy("collection_name")
        .count()
    )


def _repair_archive(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Reconcile the ledger and the archive."""
    outcomes_df = repair_archive(
        _build_lake(spark, args), _build_warehouse(spark, args), args.as_of, args.config
    )
    return outcomes_df.groupBy(F.col("outcome").alias("status")).count()


def _ingest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Record new incoming reports in the ledger and move them to the archive."""
    files_df = run_ingestion(
        _build_lake(spark, args), _build_warehouse(spark, args), args.as_of, args.config
    )
    return files_df.groupBy("status").count()


def _read_reports(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Index new incoming reports and load their metrics. Run this before ingest."""
    return read_new_reports(
        _build_lake(spark, args), _build_warehouse(spark, args), args.as_of, args.config
    )


def _load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Validate deliveries from the extraction service and append them to the metric tables."""
    return (
        load_metrics(_build_warehouse(spark, args), spark.read.parquet(args.deliveries))
        .groupBy("status")
        .count()
    )


def _export(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Export each company's metrics to the lake as CSV files."""
    return export_company_metrics(
        _build_lake(spark, args), _build_warehouse(spark, args), args.as_of, args.config
    )


def _maintain(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Validate, deduplicate, back up and version the warehouse."""
    return run_maintenance(_build_warehouse(spark, args), args.as_of, args.config)


def _govern(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Catalog the lake and the warehouse, apply retention and report on compliance."""
    return run_governance(
        _build_lake(spark, args),
        _build_warehouse(spark, args),
        args.as_of,
        args.config,
        args.dry_run,
    )


def _run_weekly_cycle(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run maintenance, governance and ingestion in the order of the Sunday schedule."""
    return run_cycle(
        _build_lake(spark, args),
        _build_warehouse(spark, args),
        as_utc(args.as_of).date(),
        args.config,
    )


def _compact(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Compact small files in the given tables (default: the ledger and the metric tables)."""
    warehouse = _build_warehouse(spark, args)
    default_tables = [
        name
        for name in (schemas.LEDGER_TABLE, *args.config.metric_tables)
        if warehouse.table(name).exists()
    ]
    return compact_tables(warehouse, args.tables or default_tables)


def _handle_unused_folders(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """List the dataset's superseded and incomplete table versions, or delete their files with --remover."""
    if args.remover:
        return (
            reclaim_space(_build_warehouse(spark, args), args.remover)
            .groupBy("outcome")
            .count()
        )
    return create_local_df(
        spark,
        [(uri,) for uri in unused_folders(_build_warehouse(spark, args))],
        "folder string",
    )


def _run_query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a query from lakesteward.queries on a folder of Parquet tables."""
    query = all_queries()[args.name]
    query_kwargs = {
        name: value
        for name in signature(query).parameters
        if (value := vars(args).get(name))
    }
    return query(spark, **query_kwargs)


def _load_settings(path: str) -> Settings:
    try:
        return Settings.from_toml(path)
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _build_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse, args.dataset, args.plain_dir)


def _build_lake(spark: SparkSession, args: argparse.Namespace) -> Lake:
    # As with the warehouse, a path without a scheme resolves against the default file system.
    store = ObjectStore(
        args.lake if "://" in args.lake else SharedPath(spark, args.lake).qualified(),
        args.remover,
    )
    if not (args.inventory or args.attributes):
        return Lake(spark, store)
    path, taken_at = args.inventory or args.attributes
    snapshot = spark.read.parquet(path), datetime.fromisoformat(taken_at)
    if args.inventory:
        return InventoryLake(
            spark, store, *snapshot, _build_warehouse(spark, args).table(JOURNAL_TABLE)
        )
    return Lake(spark, store, *snapshot)


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    common_parser.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="result rows to print"
    )

    job_parser = argparse.ArgumentParser(add_help=False, parents=[common_parser])
    job_parser.add_argument(
        "--warehouse", required=True, help="root folder or URI of the warehouse"
    )
    job_parser.add_argument("--dataset", default=MAIN_DATASET)
    job_parser.add_argument(
        "--plain-dir",
        help="folder of the <table>.parquet tables that the dataset starts from",
    )
    job_parser.add_argument(
        "--config", type=_load_settings, default=DEFAULTS, help="TOML file of settings"
    )
    job_parser.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        default=datetime.now(UTC),
        help="the run's time; repeat it to resume",
    )

    remover_parser = argparse.ArgumentParser(add_help=False, parents=[job_parser])
    remover_parser.add_argument(
        "--remover",
        type=pkgutil.resolve_name,
        metavar="MODULE:FUNCTION",
        help="your function that deletes an object",
    )

    lake_parser = argparse.ArgumentParser(add_help=False, parents=[remover_parser])
    lake_parser.add_argument(
        "--lake", required=True, help="root folder or URI of the lake"
    )
    listing_group = lake_parser.add_mutually_exclusive_group()
    snapshot_kwargs = {"nargs": 2, "metavar": ("PATH", "TAKEN_AT")}
    listing_group.add_argument(
        "--attributes",
        **snapshot_kwargs,
        help="Parquet table of true sizes and creation times",
    )
    listing_group.add_argument(
        "--inventory", **snapshot_kwargs, help="such a table, instead of listing"
    )

    parser = argparse.ArgumentParser(
        prog="lakesteward", description="Keep a report lake and its warehouse in order."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, parent_parser: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            parents=[parent_parser],
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command("daily", _run_daily, lake_parser)
    add_command("read-reports", _read_reports, lake_parser)
    add_command("ingest", _ingest, lake_parser)
    add_command("watch", _watch, lake_parser).add_argument(
        "--every", type=float, default=300, metavar="SECONDS"
    )
    add_command("load", _load, job_parser).add_argument(
        "--deliveries", required=True, help="Parquet table of deliveries"
    )
    add_command("export", _export, lake_parser)
    add_command("maintain", _maintain, job_parser)
    add_command("govern", _govern, lake_parser).add_argument(
        "--dry-run", action="store_true", help="delete nothing"
    )
    add_command("cycle", _run_weekly_cycle, lake_parser)
    add_command("repair-archive", _repair_archive, lake_parser)
    add_command("compact", _compact, job_parser).add_argument(
        "tables", nargs="*", metavar="TABLE"
    )
    add_command("unused-folders", _handle_unused_folders, remover_parser)
    query_parser = add_command("query", _run_query, common_parser)
    query_parser.add_argument(
        "name",
        choices=sorted(all_queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    query_parser.add_argument(
        "--data-dir", required=True, help="folder of <table>.parquet tables"
    )
    query_parser.add_argument(
        "--out-dir", help="where a query that writes tables keeps them"
    )
    query_parser.add_argument(
        "--as-of", type=datetime.fromisoformat, help="reporting time of a dated query"
    )
    return parser
