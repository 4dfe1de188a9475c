"""Point-in-time lookups over possibly overlapping validity intervals, without a range join.

A range join compares every point in a group with every interval, which is too expensive for hot keys. Instead,
points and intervals are unioned and sorted by time, and each point takes the most recently started interval. If
that interval has expired, only one that ends after its successor can still cover the point. Such intervals are
usually rare, and are flattened into a fallback timeline that is included in the same union.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakesteward.frames import union_by_name
from lakesteward.functions.values import nulls_last_sort_keys
from lakesteward.operators.ordered import (
    OrderedGroups,
    lead_struct,
    last_non_null,
    running_sum,
)
from lakesteward.operators.skew import HotKeys, lookup
from lakesteward.sources.scratch import materialize


def ends_after(valid_to: Column, timestamp: Column) -> Column:
    """Check whether an interval ends after `timestamp`. `valid_to` is exclusive, and null if open-ended."""
    return valid_to.isNull() | (valid_to > timestamp)


def lookup_version_as_of(
    points: DataFrame,
    time_column: str,
    intervals: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Add a `version` struct with `valid_from` and `columns` of the group's interval covering `time_column`, or null.

    If several intervals match, prefer the latest start, then the largest values of `columns`.
    """
    start = F.col("valid_from")
    end = F.col("valid_to")
    valid_intervals = intervals.where(ends_after(end, start)).select(
        *keys, F.struct(start, *columns).alias("version"), end
    )
    hot_keys = HotKeys.of(
        union_by_name([points.select(*keys), valid_intervals.select(*keys)]), keys
    )

    starts = valid_intervals.select(
        *keys,
        F.col("version.valid_from").alias(time_column),
        F.struct(*_rank()).alias("_start"),
    )
    fallbacks = _flatten_intervals(
        _find_intervals_ending_after_next(valid_intervals, keys, hot_keys), keys
    ).select(
        *keys, F.col("since").alias(time_column), F.struct("version").alias("_fallback")
    )
    is_point = F.col("_start").isNull() & F.col("_fallback").isNull()
    latest_version = F.when(
        ends_after(F.col("_latest.valid_to"), F.col(time_column)),
        F.col("_latest.version"),
    )
    return (
        OrderedGroups.of(
            union_by_name([points, starts, fallbacks]),
            keys,
            [time_column, is_point, "_start"],
            hot_keys,
        )
        .annotate(
            _latest=last_non_null(F.col("_start")),
            _older=last_non_null(F.col("_fallback")),
        )
        .rows()
        .where(is_point)
        .select(
            *points.columns,
            F.coalesce(latest_version, "_older.version").alias("version"),
        )
    )


def _rank() -> list[Column]:
    """Return the sort keys that order intervals by increasing precedence."""
    return [F.col("version"), *nulls_last_sort_keys("valid_to")]


def _find_intervals_ending_after_next(
    intervals: DataFrame, keys: Sequence[str], hot_keys: HotKeys
) -> DataFrame:
    """Return intervals that end after the next in rank. Others are permanently superseded once the next starts."""
    next_end = F.col("after.valid_to")
    return materialize(
        OrderedGroups.of(intervals, keys, _rank(), hot_keys)
        .annotate(after=lead_struct("valid_to"))
        .rows()
        .where(next_end.isNotNull() & ends_after(F.col("valid_to"), next_end))
        .drop("after")
    )


def _flatten_intervals(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Split each group's timeline at interval boundaries; return each period's start (`since`) and maximum `version`.

    Boundaries are numbered. As in a segment tree, each interval decomposes into a few aligned blocks of 1, 2, 4, ...
    periods, and each period looks up its enclosing block at every level. The cost is O(n log n) regardless of overlap.
    """
    endpoints = intervals.withColumn(
        "since", F.explode(F.array("version.valid_from", "valid_to"))
    )
    boundaries = materialize(
        OrderedGroups.of(endpoints, keys, nulls_last_sort_keys("since"))
        .annotate(cut=running_sum(F.lit(1)), after=lead_struct("since"))
        .rows()
        .withColumn("group", F.struct(*keys))
        .drop(*keys)
    )
    has_duration = F.col("since").isNotNull() & ends_after(
        F.col("after.since"), F.col("since")
    )
    periods = boundaries.where(has_duration).select("group", "since", "cut")
    period_blocks = periods.withColumn(
        "level", _explode_levels(F.col("cut"))
    ).withColumn("block", _block_index(F.col("cut")))
    candidate_versions = lookup(
        period_blocks,
        _max_version_per_block(boundaries),
        ["group", "level", "block"],
        "inner",
    )
    return (
        union_by_name([periods, candidate_versions])
        .groupBy("group", "since")
        .agg(F.max("version").alias("version"))
        .select("group.*", "since", "version")
    )


def _max_version_per_block(boundaries: DataFrame) -> DataFrame:
    """Decompose each interval into the largest aligned blocks that fit, and return the maximum version per block."""
    low, high = F.col("low"), F.col("high")
    first = _block_index(low - 1) + 1
    last = _block_index(high) - 1
    unpaired_blocks = F.array_compact(
        F.array(F.when(first % 2 == 1, first), F.when(last % 2 == 0, last))
    )
    return (
        boundaries.groupBy("group", "version", "valid_to")
        .agg(F.min("cut").alias("low"), F.max("cut").alias("high"))
        .withColumn("level", _explode_levels(high - low))
        .where(first <= last)
        .withColumn("block", F.explode(unpaired_blocks))
        .groupBy("group", "level", "block")
        .agg(F.max("version").alias("version"))
    )


def _explode_levels(size: Column) -> Column:
    """Generate one row per level whose block size (2^level periods) is at most `size`."""
    return F.explode(F.sequence(F.lit(0), F.length(F.bin(size)) - 1))


def _block_index(boundary_index: Column) -> Column:
    return F.call_function("shiftright", boundary_index, F.col("level"))
