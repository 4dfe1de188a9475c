"""Skew-aware window functions for groups that may be too large for one task.

Regular groups use a standard window. Hot-key groups are range-partitioned into consecutive slices. The window
runs within each slice, and one summary row per slice propagates results across slice boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lakesteward.frames import get_default_partition_count
from lakesteward.operators.skew import SALT_BUCKETS_PER_TASK, HotKeys, row_salt
from lakesteward.sources.scratch import materialize

_FRAME_TO_CURRENT_ROW = (Window.unboundedPreceding, Window.currentRow)
_FRAME_BEFORE_CURRENT_ROW = (Window.unboundedPreceding, -1)
_FRAME_UNBOUNDED = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function decomposed into the steps needed to evaluate it over a sliced group.

    `within` evaluates it over a window of rows. `summary` aggregates a slice, given its sort column. `across`
    evaluates those summaries over a window of slices to get each slice's carry-over value. `combine` merges a
    row's within-slice value with that carry-over to produce the final result.
    """

    within: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    across: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column] = F.coalesce


def lag_struct(*columns: str) -> SlicedWindowFunction:
    """Select a struct of `columns` from the previous row, or null for a group's first row."""
    value = F.struct(*columns)
    return SlicedWindowFunction(
        within=F.lag(value).over,
        summary=lambda sort_key: F.max_by(value, sort_key),
        across=lambda summary, slice_window: F.lag(summary).over(slice_window),
    )


def lead_struct(*columns: str) -> SlicedWindowFunction:
    """Select a struct of `columns` from the next row, or null for a group's last row."""
    value = F.struct(*columns)
    return SlicedWindowFunction(
        within=F.lead(value).over,
        summary=lambda sort_key: F.min_by(value, sort_key),
        across=lambda summary, slice_window: F.lead(summary).over(slice_window),
    )


def last_non_null(value: Column) -> SlicedWindowFunction:
    """Forward-fill with the last non-null `value` up to and including the current row."""
    return SlicedWindowFunction(
        within=lambda row_window: F.last(value, ignorenulls=True).over(
            row_window.rowsBetween(*_FRAME_TO_CURRENT_ROW)
        ),
        summary=lambda sort_key: F.max_by(value, F.when(value.isNotNull(), sort_key)),
        across=lambda summary, slice_window: F.last(summary, ignorenulls=True).over(
            slice_window.rowsBetween(*_FRAME_BEFORE_CURRENT_ROW)
        ),
    )


def running_sum(value: Column) -> SlicedWindowFunction:
    """Sum `value` up to and including the current row. `value` must not be null."""
    return SlicedWindowFunction(
        within=lambda row_window: F.sum(value).over(
            row_window.rowsBetween(*_FRAME_TO_CURRENT_ROW)
        ),
        summary=lambda _: F.sum(value),
        across=lambda summary, slice_window: F.sum(summary).over(
            slice_window.rowsBetween(*_FRAME_BEFORE_CURRENT_ROW)
        ),
        combine=lambda local_sum, carry_over: local_sum
        + F.coalesce(carry_over, F.lit(0)),
    )


def group_sum(value: Column) -> SlicedWindowFunction:
    """Sum `value` over the whole group."""
    return SlicedWindowFunction(
        within=lambda row_window: F.sum(value).over(
            row_window.rowsBetween(*_FRAME_UNBOUNDED)
        ),
        summary=lambda _: F.sum(value),
        across=lambda summary, slice_window: F.sum(summary).over(
            slice_window.rowsBetween(*_FRAME_UNBOUNDED)
        ),
        combine=lambda _, carry_over: carry_over,
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by `keys` (using null-safe equality) and ordered within each group."""

    keys: tuple[str, ...]
    whole: DataFrame
    sliced: DataFrame | None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[Column | str],
        hot_keys: HotKeys | None = None,
    ) -> OrderedGroups:
        """Group by `keys` and sort by `order_by` ascending, nulls first.

        Pass `hot_keys` when skew can be detected more cheaply from another table.
        """
        hot_keys = hot_keys or HotKeys.of(df, keys)
        df = df.withColumn("_order", F.struct(*order_by))
        if not hot_keys.pieces:
            return cls(tuple(keys), df, None)
        num_slices = min(
            sum(hot_keys.pieces.values()),
            SALT_BUCKETS_PER_TASK * get_default_partition_count(df.sparkSession),
        )
        hot_rows = df.where(hot_keys.contains_row()).withColumn("_tie", row_salt(df))
        partitioned = hot_rows.repartitionByRange(
            num_slices, *keys, "_order", "_tie"
        ).drop("_tie")
        # Range boundaries are sampled, so materialize the slice IDs before anything depends on them.
        sliced = materialize(partitioned.withColumn("_slice", F.spark_partition_id()))
        return cls(tuple(keys), df.where(~hot_keys.contains_row()), sliced)

    def annotate(self, **columns: SlicedWindowFunction) -> OrderedGroups:
        """Add one column per window function."""
        window = Window.partitionBy(*self.keys).orderBy("_order")
        unsliced = self.whole.withColumns(
            {name: func.within(window) for name, func in columns.items()}
        )
        return replace(
            self,
            whole=unsliced,
            sliced=None if self.sliced is None else self._annotate_slices(columns),
        )

    def where(self, condition: Column) -> OrderedGroups:
        sliced = None if self.sliced is None else self.sliced.where(condition)
        return replace(self, whole=self.whole.where(condition), sliced=sliced)

    def rows(self) -> DataFrame:
        df = (
            self.whole
            if self.sliced is None
            else self.whole.unionByName(self.sliced.drop("_slice"))
        )
        return df.drop("_order")

    def _annotate_slices(
        self, columns: Mapping[str, SlicedWindowFunction]
    ) -> DataFrame:
        slice_key = F.struct(*self.keys, "_slice")
        row_window = Window.partitionBy(*self.keys, "_slice").orderBy("_order")
        slice_window = Window.partitionBy(*self.keys).orderBy("_slice")
        summaries = self.sliced.groupBy(*self.keys, "_slice").agg(
            *(
                func.summary(F.col("_order")).alias(name)
                for name, func in columns.items()
            )
        )
        carry_over = F.struct(
            *(
                func.across(F.col(name), slice_window).alias(name)
                for name, func in columns.items()
            )
        )
        # Safe to broadcast: at most one row per slice plus one per hot key, regardless of table size.
        carry_over_lookup = F.broadcast(
            summaries.select(slice_key.alias("_piece"), carry_over.alias("_carried"))
        )
        partial_results = self.sliced.withColumns(
            {name: func.within(row_window) for name, func in columns.items()}
        )
        combined = {
            name: func.combine(F.col(name), F.col("_carried")[name])
            for name, func in columns.items()
        }
        joined = partial_results.withColumn("_piece", slice_key).join(
            carry_over_lookup, "_piece"
        )
        return joined.withColumns(combined).drop("_piece", "_carried")


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Fraction],
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Return each group's non-null count `n` and, for each quantile q, the value at sorted position ceil(q * n)."""
    counts = df.where(F.col(value_col).isNotNull()).groupBy(*keys, value_col).count()
    weight = F.col("count")
    ranked = OrderedGroups.of(counts, keys, [value_col], hot_keys).annotate(
        reached=running_sum(weight), n=group_sum(weight)
    )
    quantile_exprs = [
        F.min(
            F.when(
                F.col("reached") * q.denominator >= F.col("n") * q.numerator,
                F.col(value_col),
            )
        ).alias(name)
        for name, q in quantiles.items()
    ]
    return ranked.rows().groupBy(*keys).agg(F.max("n").alias("n"), *quantile_exprs)
