"""Streaming jobs for incoming deliveries and metric rows."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakesteward import schemas
from lakesteward.config import MEASURES, REPORT_KEY
from lakesteward.functions.values import all_not_null
from lakesteward.operators.revisions import (
    is_revision,
    get_latest_two_versions,
    value_at_rank,
)
from lakesteward.plans.loading import TARGETS, LoadTarget, load_metrics
from lakesteward.sources.warehouse import Warehouse
from lakesteward.streaming.runner import start
from lakesteward.streaming.sinks import KeyedTable, append_batch

KEYLESS_FINANCIALS_TABLE = "financials_without_key"


def load_deliveries(
    deliveries: DataFrame,
    warehouse: Warehouse,
    targets: Sequence[LoadTarget] = TARGETS,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Load or quarantine each delivery once. The batch loader's receipts make redeliveries and replays idempotent."""

    def load_batch(batch: DataFrame, _: int) -> None:
        load_metrics(warehouse, batch, targets)

    return start(deliveries, warehouse, "load_deliveries", load_batch, trigger_interval)


def deduplicate_stream(
    df: DataFrame,
    warehouse: Warehouse,
    table_name: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append the first occurrence of each distinct row to a table, dropping duplicates however late they arrive.

    Streaming `dropDuplicates` shuffles every duplicate of a row to one task, whereas an aggregation combines them
    before the shuffle. A row is new if and only if its first and last batch timestamps are equal.
    """
    deduplicated = (
        df.withColumn("_batch_time", F.current_timestamp())
        .groupBy(*df.columns)
        .agg((F.min("_batch_time") == F.max("_batch_time")).alias("_is_new"))
        .where("_is_new")
        .drop("_is_new")
    )
    append = partial(append_batch, warehouse.table(table_name))
    return start(
        deduplicated, warehouse, f"drop_repeats_{table_name}", append, trigger_interval
    )


def revisions_table(warehouse: Warehouse, measure: str) -> KeyedTable:
    """Return the output table of `track_revisions`."""
    schema = "hash string, year bigint, new_val double, old_val double, revised_at timestamp_ntz"
    return KeyedTable(warehouse.table(f"{measure}_revisions"), REPORT_KEY, schema)


def track_revisions(
    versions: DataFrame,
    warehouse: Warehouse,
    measure: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Upsert the keys whose latest two distinct rows differ in `measure`, and delete those that no longer do.

    Only those two rows are stored as state for each key. Each micro-batch ranks its own rows together with them.
    """
    row_type = versions.schema.simpleString()
    schema = f"hash string, year bigint, newest {row_type}, second {row_type}"
    state_table = KeyedTable(
        warehouse.table(f"{measure}_newest_versions"), REPORT_KEY, schema
    )
    row_struct = F.struct(*versions.columns)

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        previous_state = state_table.read(wanted=batch)
        candidates = batch.unionByName(
            previous_state.select(
                F.inline(F.array_compact(F.array("newest", "second")))
            )
        )
        latest_versions = (
            get_latest_two_versions(candidates.distinct(), measure)
            .groupBy(*REPORT_KEY)
            .agg(
                value_at_rank(1, row_struct).alias("newest"),
                value_at_rank(2, row_struct).alias("second"),
            )
        )
        changes = state_table.apply(latest_versions, batch_id).select(
            *REPORT_KEY,
            F.col("newest")[measure].alias("new_val"),
            F.col("second")[measure].alias("old_val"),
            F.col("newest.processed_at").alias("revised_at"),
        )
        is_revised = is_revision(F.col("new_val"), F.col("old_val"))
        revisions_table(warehouse, measure).apply(changes, batch_id, keep=is_revised)

    return start(
        versions,
        warehouse,
        f"track_revisions_{measure}",
        upsert_batch,
        trigger_interval,
    )


def current_financials(warehouse: Warehouse) -> KeyedTable:
    """Return the output table of `track_financials`."""
    return KeyedTable(
        warehouse.table("current_financials"), REPORT_KEY, schemas.FINANCIALS
    )


def track_financials(
    versions: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    """Upsert the latest version per report and year. Higher measure values break ties, regardless of arrival order."""
    version = F.struct("processed_at", *MEASURES["financials"], "currency", "company")
    latest = (
        versions.where(all_not_null(*REPORT_KEY))
        .groupBy(*REPORT_KEY)
        .agg(F.max(version).alias("version"))
    )
    upsert = current_financials(warehouse).apply
    return start(
        latest.select(*REPORT_KEY, "version.*"),
        warehouse,
        "track_financials",
        upsert,
        trigger_interval,
    )


def quarantine_keyless(
    df: DataFrame,
    warehouse: Warehouse,
    table_name: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append rows with a null report hash or year to a quarantine table, since they can't be upserted by key."""
    append = partial(append_batch, warehouse.table(table_name))
    return start(
        df.where(~all_not_null(*REPORT_KEY)),
        warehouse,
        f"quarantine_{table_name}",
        append,
        trigger_interval,
    )
