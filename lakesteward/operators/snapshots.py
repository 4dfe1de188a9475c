"""Diff a table against a dated snapshot, restore from it and check snapshot coverage."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakesteward.config import REPORT_KEY
from lakesteward.frames import union_by_name
from lakesteward.functions.times import as_utc, extract_date, timestamp_literal
from lakesteward.functions.values import all_not_null
from lakesteward.operators.skew import lookup

# A snapshot is named `<dataset>_snapshots.<table>_snap_<YYYYMMDD>`.
DATASET_SUFFIX = "_snapshots"
_DATE_SUFFIX = r"_snap_((?!0000)[0-9]{4})([0-9]{2})([0-9]{2})\z"


def snapshot_name(table_name: str, as_of: datetime) -> str:
    return f"{table_name}_snap_{as_utc(as_of):%Y%m%d}"


def _union_live_and_snapshot(live: DataFrame, snapshot: DataFrame) -> DataFrame:
    return union_by_name(
        [
            live.withColumn("_live", F.lit(True)),
            snapshot.withColumn("_live", F.lit(False)),
        ]
    )


def snapshot_diff(
    live: DataFrame, snapshot: DataFrame, keys: Sequence[str] = REPORT_KEY
) -> DataFrame:
    """Return the keys whose set of distinct rows was `added`, `removed` or `changed` since the snapshot."""
    combined = _union_live_and_snapshot(live, snapshot)
    in_live = F.col("_now")
    in_snapshot = F.col("_then")
    change_kind = (
        F.when(F.col("snapshot_rows") == 0, "added")
        .when(F.col("live_rows") == 0, "removed")
        .otherwise("changed")
    )
    return (
        combined.groupBy(*combined.drop("_live").columns)
        .agg(
            F.bool_or("_live").alias("_now"), F.bool_or(~F.col("_live")).alias("_then")
        )
        .groupBy(*keys)
        .agg(
            F.count_if(in_snapshot).alias("snapshot_rows"),
            F.count_if(in_live).alias("live_rows"),
            F.count_if(~in_snapshot).alias("rows_added"),
            F.count_if(~in_live).alias("rows_removed"),
        )
        .where(F.col("rows_added") + F.col("rows_removed") > 0)
        .withColumn("change_kind", change_kind)
    )


def find_keys_to_restore(
    live: DataFrame,
    snapshot: DataFrame,
    snapshot_time: datetime,
    keys: Sequence[str] = REPORT_KEY,
) -> DataFrame:
    """Return the snapshot's keys that have been deleted or overwritten in `live` since `snapshot_time`."""
    is_live = F.col("_live")
    is_overwritten = (
        F.count_if(
            is_live & (F.col("last_updated_at") > timestamp_literal(snapshot_time))
        )
        > 0
    )
    needs_restore = F.bool_or(~is_live) & (is_overwritten | ~F.bool_or(is_live))
    combined = _union_live_and_snapshot(live, snapshot).where(all_not_null(*keys))
    return (
        combined.groupBy(*keys)
        .agg(needs_restore.alias("damaged"))
        .where("damaged")
        .select(*keys)
    )


def restore_keys(
    live: DataFrame,
    snapshot: DataFrame,
    keys_to_restore: DataFrame,
    snapshot_time: datetime,
) -> DataFrame:
    """Restore the given keys from the snapshot and add a `restored` flag. Keeps rows loaded after the snapshot."""
    loaded_after_snapshot = F.coalesce(
        F.col("processed_at") > timestamp_literal(snapshot_time), F.lit(False)
    )
    flagged = lookup(
        live,
        keys_to_restore.withColumn("_damaged", F.lit(True)),
        keys_to_restore.columns,
    )
    retained = flagged.where(F.col("_damaged").isNull() | loaded_after_snapshot).drop(
        "_damaged"
    )
    restored = lookup(snapshot, keys_to_restore, keys_to_restore.columns, "left_semi")
    return union_by_name(
        [
            retained.withColumn("restored", F.lit(False)),
            restored.withColumn("restored", F.lit(True)),
        ]
    ).select(*live.columns, "restored")


def _listed_snapshots(metadata: DataFrame) -> DataFrame:
    """Return the snapshots in a table listing, with their `day` and their source table's `dataset` and `name`."""
    snapshots = metadata.where(F.col("dataset").endswith(DATASET_SUFFIX)).select(
        "table_id",
        F.left("dataset", F.length("dataset") - len(DATASET_SUFFIX)).alias("dataset"),
        F.regexp_replace("name", _DATE_SUFFIX, "").alias("name"),
        extract_date(F.col("name"), _DATE_SUFFIX).alias("day"),
        "size_bytes",
    )
    return snapshots.where(all_not_null("day"))


def expired_snapshots(
    metadata: DataFrame, as_of: datetime, retention_days: int = 30
) -> DataFrame:
    """Return the snapshots older than `retention_days`, excluding each table's latest and any used as a clone base."""
    snapshots = _listed_snapshots(metadata)
    join_keys = ["dataset", "name"]
    latest = snapshots.groupBy(*join_keys).agg(F.max("day").alias("newest_snapshot"))
    past_retention = snapshots.where(
        F.col("day") < as_utc(as_of).date() - timedelta(days=retention_days)
    )
    return (
        lookup(past_retention, latest, join_keys)
        .where(F.col("day") < F.col("newest_snapshot"))
        .join(
            metadata.select(F.col("base_table_id").alias("table_id")).distinct(),
            "table_id",
            "left_anti",
        )
        .select(
            "table_id",
            F.col("day").alias("snapshot_day"),
            "newest_snapshot",
            "size_bytes",
        )
    )


def snapshot_gaps(
    metadata: DataFrame,
    table_names: Iterable[str],
    as_of: datetime,
    retention_days: int = 30,
) -> DataFrame:
    """Report snapshot coverage, missing days and bytes past retention for the named tables in any dataset."""
    today, day = as_utc(as_of).date(), F.col("day")
    coverage = (
        _listed_snapshots(metadata)
        .groupBy("dataset", "name")
        .agg(
            F.count_distinct(day).alias("snapshot_days"),
            F.max(day).alias("last_snapshot"),
            (F.datediff(F.max(day), F.min(day)) + 1 - F.count_distinct(day)).alias(
                "missing_days"
            ),
            (F.max(day) >= today - timedelta(days=1)).alias("up_to_date"),
            F.sum(
                F.when(
                    day < today - timedelta(days=retention_days), F.col("size_bytes")
                )
            ).alias("old_bytes"),
        )
    )
    return (
        metadata.where(F.col("name").isin(*table_names))
        .select("table_id", "dataset", "name")
        .join(coverage, ["dataset", "name"], "left")
        .drop("dataset", "name")
        .fillna(
            {"snapshot_days": 0, "missing_days": 0, "up_to_date": False, "old_bytes": 0}
        )
    )
