"""Maintain the collection history, a type 2 slowly changing dimension (SCD2) of stats per collection and company."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakesteward.frames import union_by_name
from lakesteward.functions.names import issuer
from lakesteward.functions.times import days, timestamp_literal, seconds_between
from lakesteward.functions.values import all_not_null, nulls_last_sort_keys
from lakesteward.operators.intervals import ends_after, lookup_version_as_of
from lakesteward.operators.ordered import (
    OrderedGroups,
    lead_struct,
    lag_struct,
    running_sum,
)
from lakesteward.operators.skew import HotKeys, lookup
from lakesteward.sources.scratch import materialize

GROUP_KEY = ("collection_name", "company")
TRACKED_COLUMNS = ("total_files", "total_companies", "last_hash")

# Older runs closed a version and opened the next in separate statements, a few seconds apart.
GAP_TOLERANCE_SECONDS = 60


def compute_issuer_stats(ledgers: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate by group and issuer. This first stage of `compute_collection_stats` also supports streaming."""
    return ledgers.groupBy(*GROUP_KEY, issuer(F.col("file_name")).alias("issuer")).agg(
        F.count("*").alias("files"), F.max("file_hash").alias("last_hash"), *extra_aggs
    )


def roll_up_issuers(issuer_stats: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Roll up issuer stats to one row per group. This is the second stage of `compute_collection_stats`."""
    return issuer_stats.groupBy(*GROUP_KEY).agg(
        F.sum("files").alias("total_files"),
        F.count("issuer").alias("total_companies"),
        F.max("last_hash").alias("last_hash"),
        *extra_aggs,
    )


def compute_collection_stats(ledgers: DataFrame) -> DataFrame:
    """Compute the row count, distinct issuer count and maximum (not latest) digest per collection and company."""
    return roll_up_issuers(compute_issuer_stats(ledgers))


def get_rejected_groups(stats: DataFrame) -> DataFrame:
    """Return the groups rejected from the history because the required collection name is null."""
    return stats.where(F.col("collection_name").isNull())


def apply_scd2(
    history: DataFrame, stats: DataFrame, as_of: datetime, only_changed: bool = False
) -> DataFrame:
    """Return the history with its current versions closed and a new version opened for each group in `stats`.

    With `only_changed`, a current version whose tracked columns are unchanged stays open and is not replaced.
    """
    valid_stats = stats.where(all_not_null("collection_name")).select(
        *GROUP_KEY, *TRACKED_COLUMNS
    )
    if not only_changed:
        return union_by_name(
            [
                _close_versions(history, F.col("is_current"), as_of),
                _open_versions(valid_stats, as_of),
            ]
        )

    # A struct join key makes the comparison null-safe. Only current versions are joined.
    join_key = F.struct(*GROUP_KEY, *TRACKED_COLUMNS)
    is_current = F.col("is_current").eqNullSafe(True)
    current = history.where(is_current).withColumn("_state", join_key)
    valid_stats = valid_stats.withColumn("_state", join_key)
    compared = lookup(
        current, valid_stats.select("_state", F.lit(True).alias("_holds")), ["_state"]
    )
    changed = valid_stats.join(
        current.select("_state").distinct(), "_state", "left_anti"
    )
    versions = [
        history.where(~is_current),
        _close_versions(compared, F.col("_holds").isNull(), as_of),
        _open_versions(changed, as_of),
    ]
    return union_by_name(versions).drop("_state", "_holds")


def _close_versions(
    versions: DataFrame, condition: Column, as_of: datetime
) -> DataFrame:
    return versions.withColumns(
        {
            "valid_to": F.when(condition, timestamp_literal(as_of)).otherwise(
                F.col("valid_to")
            ),
            "is_current": F.when(condition, False).otherwise(F.col("is_current")),
        }
    )


def _open_versions(groups: DataFrame, as_of: datetime) -> DataFrame:
    return groups.withColumns(
        {"valid_from": timestamp_literal(as_of), "is_current": F.lit(True)}
    )


def backfill_history(ledgers: DataFrame, run_hour: int = 2) -> DataFrame:
    """Rebuild the history as if daily runs at `run_hour` UTC had written versions only for changed groups."""
    run_offset = F.make_dt_interval(hours=F.lit(run_hour))
    next_run = (
        (F.col("processed_at") - run_offset).cast("date").cast("timestamp_ntz")
        + days(1)
        + run_offset
    )
    issuer_stats = (
        ledgers.where(all_not_null("collection_name", "processed_at"))
        .groupBy(
            *GROUP_KEY,
            issuer(F.col("file_name")).alias("issuer"),
            next_run.alias("valid_from"),
        )
        .agg(F.count("*").alias("files"), F.max("file_hash").alias("top_hash"))
    )
    # In both windows, a partition has at most one row per calendar day, regardless of the group's file count.
    is_first_seen = F.col("valid_from") == F.min("valid_from").over(
        Window.partitionBy(*GROUP_KEY, "issuer")
    )
    run_stats = (
        issuer_stats.withColumn("debut", is_first_seen & F.col("issuer").isNotNull())
        .groupBy(*GROUP_KEY, "valid_from")
        .agg(
            F.sum("files").alias("files"),
            F.count_if("debut").alias("debuts"),
            F.max("top_hash").alias("top_hash"),
        )
    )
    group_window = Window.partitionBy(*GROUP_KEY).orderBy("valid_from")
    return run_stats.select(
        *GROUP_KEY,
        F.sum("files").over(group_window).alias("total_files"),
        F.sum("debuts").over(group_window).alias("total_companies"),
        F.max("top_hash").over(group_window).alias("last_hash"),
        "valid_from",
        F.lead("valid_from").over(group_window).alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())


def _follows_gap() -> Column:
    """Check whether the gap since the previous version (`before`) ended exceeds the tolerance."""
    gap_seconds = seconds_between(F.col("before.valid_to"), F.col("valid_from"))
    return F.coalesce(gap_seconds > GAP_TOLERANCE_SECONDS, F.lit(False))


def compact_history(history: DataFrame) -> DataFrame:
    """Merge contiguous versions with identical tracked values (gaps and islands), counting them in `merged_rows`."""
    versions = (
        history.groupBy(*GROUP_KEY, "valid_from")
        .agg(F.max(F.struct("valid_to", *TRACKED_COLUMNS, "is_current")).alias("kept"))
        .select(*GROUP_KEY, "valid_from", "kept.*")
        .withColumn("figures", F.struct(*TRACKED_COLUMNS))
    )
    is_island_start = (
        ~F.col("figures").eqNullSafe(F.col("before.figures")) | _follows_gap()
    )
    return (
        OrderedGroups.of(
            versions, GROUP_KEY, ["valid_from"], HotKeys.of(history, GROUP_KEY)
        )
        .annotate(before=lag_struct("figures", "valid_to"))
        .annotate(run=running_sum(is_island_start.cast("int")))
        .rows()
        .groupBy(*GROUP_KEY, "run", *TRACKED_COLUMNS)
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.max_by("valid_to", "valid_from").alias("valid_to"),
            F.max_by("is_current", "valid_from").alias("is_current"),
            F.count("*").alias("merged_rows"),
        )
        .drop("run")
    )


def audit_history(history: DataFrame) -> DataFrame:
    """Count inverted intervals, overlaps, gaps and current versions per group, and flag whether it is `healthy`."""
    intervals = history.select(*GROUP_KEY, "valid_from", "valid_to", "is_current")
    previous_end = F.col("before.valid_to")
    has_overlap = F.col("before").isNotNull() & (
        previous_end.isNull() | (previous_end > F.col("valid_from"))
    )
    violation_count = (
        F.col("inverted_rows") + F.col("overlap_count") + F.col("gap_count")
    )
    return (
        OrderedGroups.of(
            intervals, GROUP_KEY, nulls_last_sort_keys("valid_from", "valid_to")
        )
        .annotate(before=lag_struct("valid_to"))
        .rows()
        .groupBy(*GROUP_KEY)
        .agg(
            F.count("*").alias("versions"),
            F.count_if("is_current").alias("current_rows"),
            F.count_if(F.col("valid_to") < F.col("valid_from")).alias("inverted_rows"),
            F.count_if(has_overlap).alias("overlap_count"),
            F.count_if(_follows_gap()).alias("gap_count"),
        )
        .withColumn("healthy", (F.col("current_rows") <= 1) & (violation_count == 0))
    )


def join_history_as_of(
    events: DataFrame, time_column: str, history: DataFrame
) -> DataFrame:
    """Add `version_from` and `version_files` from the version of each event's group valid at `time_column`.

    If versions overlap, prefer the latest start, then the highest file count.
    """
    return lookup_version_as_of(
        events, time_column, history, GROUP_KEY, ["total_files"]
    ).select(
        *events.columns,
        F.col("version.valid_from").alias("version_from"),
        F.col("version.total_files").alias("version_files"),
    )


def build_history_timeline(history: DataFrame) -> DataFrame:
    """Split each group's history into disjoint periods with their `join_history_as_of` version, excluding gaps."""
    valid_versions = history.where(ends_after(F.col("valid_to"), F.col("valid_from")))
    boundaries = F.explode(F.array_compact(F.array("valid_from", "valid_to"))).alias(
        "valid_from"
    )
    periods = materialize(
        OrderedGroups.of(
            valid_versions.select(*GROUP_KEY, boundaries).distinct(),
            GROUP_KEY,
            ["valid_from"],
            HotKeys.of(history, GROUP_KEY),
        )
        .annotate(after=lead_struct("valid_from"))
        .rows()
        .select(*GROUP_KEY, "valid_from", F.col("after.valid_from").alias("valid_to"))
    )
    return join_history_as_of(periods, "valid_from", history).where(
        all_not_null("version_from")
    )
