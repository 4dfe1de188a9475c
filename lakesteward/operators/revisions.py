"""Detect revised values and either overwrite them (SCD Type 1) or keep their version history (SCD Type 2)."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakesteward.config import REPORT_KEY
from lakesteward.functions.names import company_key
from lakesteward.functions.times import timestamp_literal
from lakesteward.functions.values import UNAVAILABLE, all_not_null, is_valid_measure
from lakesteward.operators.ordered import (
    OrderedGroups,
    lead_struct,
    lag_struct,
    running_sum,
)
from lakesteward.operators.skew import HotKeys, deduplicate_salted, lookup


def get_latest_two_versions(
    versions: DataFrame, measure: str, keys: Sequence[str] = REPORT_KEY
) -> DataFrame:
    """Return the two latest rows per key with their `_rank`. On equal load times, the larger value ranks first.

    Spark applies the limit before the shuffle too, so even a hot key shuffles only two rows per task.
    """
    window = Window.partitionBy(*keys).orderBy(
        F.desc_nulls_last("processed_at"), F.desc_nulls_last(measure)
    )
    ranked = versions.where(all_not_null(*keys)).withColumn(
        "_rank", F.row_number().over(window)
    )
    return ranked.where(F.col("_rank") <= 2)


def value_at_rank(rank: int, value: Column) -> Column:
    """Build an aggregate that selects `value` at the given rank from the output of `get_latest_two_versions`."""
    return F.max(F.when(F.col("_rank") == rank, value))


def is_revision(new: Column, old: Column) -> Column:
    """Check whether a value changed. Changes to or from a null or unavailable value are not revisions."""
    return (new != old) & (new != UNAVAILABLE) & (old != UNAVAILABLE)


def compare_latest_versions(
    versions: DataFrame, measure: str, keys: Sequence[str] = REPORT_KEY
) -> DataFrame:
    """Detect revisions in rows that are already deduplicated. See `detect_revisions`."""
    return (
        get_latest_two_versions(versions, measure, keys)
        .groupBy(*keys)
        .agg(
            value_at_rank(1, F.col(measure)).alias("new_val"),
            value_at_rank(2, F.col(measure)).alias("old_val"),
        )
        .where(is_revision(F.col("new_val"), F.col("old_val")))
    )


def detect_revisions(
    table: DataFrame, measure: str, keys: Sequence[str] = REPORT_KEY
) -> DataFrame:
    """Return the keys whose latest value (`new_val`) differs from the previous one (`old_val`).

    Rows are deduplicated first so that a copy of the latest row cannot hide a revision. Older versions are ignored,
    so the sequence 10, -1, 12 is not a revision.
    """
    return compare_latest_versions(table.distinct(), measure, keys)


def detect_revisions_per_measure(
    table: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Detect revisions for several measures independently in a single pass. See `detect_revisions`.

    For any measure, a key's two latest rows are among those ranked first or second by load time, so only those
    are unpivoted. Hot keys are ranked per salt bucket, and each bucket contributes two rows per measure.
    """
    measure_structs = F.array(
        *(
            F.struct(
                F.lit(name).alias("measure"), F.col(name).cast("double").alias("figure")
            )
            for name in measures
        )
    )
    versions, hot_keys = deduplicate_salted(
        table.where(all_not_null(*REPORT_KEY)), REPORT_KEY
    )
    salted_keys = [*REPORT_KEY, "_piece"]
    recency_rank = F.rank().over(
        Window.partitionBy(*salted_keys).orderBy(F.desc_nulls_last("processed_at"))
    )
    recent_versions = versions.withColumn("_recency", recency_rank).where(
        F.col("_recency") <= 2
    )
    unpivoted = recent_versions.select(
        *salted_keys, "processed_at", F.inline(measure_structs)
    )
    if hot_keys.pieces:
        latest_per_bucket = get_latest_two_versions(
            unpivoted, "figure", [*salted_keys, "measure"]
        ).drop("_piece", "_rank")
        revisions = compare_latest_versions(
            latest_per_bucket, "figure", [*REPORT_KEY, "measure"]
        )
    else:
        revisions = compare_latest_versions(
            unpivoted, "figure", [*salted_keys, "measure"]
        )
    return revisions.select("measure", *REPORT_KEY, "new_val", "old_val")


def apply_scd1(
    table: DataFrame,
    revisions: DataFrame,
    measure: str,
    as_of: datetime,
    keys: Sequence[str] = REPORT_KEY,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Overwrite `measure` with the new value in all rows of each revised key, and set their `last_updated_at`."""
    is_revised = F.col("new_val").isNotNull()
    updates = {
        measure: F.coalesce("new_val", measure),
        "last_updated_at": F.when(is_revised, timestamp_literal(as_of)).otherwise(
            F.col("last_updated_at")
        ),
    }
    joined = lookup(table, revisions.select(*keys, "new_val"), keys, hot=hot_keys)
    return joined.withColumns(updates).drop("new_val").toDF(*table.columns)


def overwritten_rows(
    table: DataFrame,
    revisions: DataFrame,
    keys: Sequence[str] = REPORT_KEY,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Return the pre-update rows that `apply_scd1` changes, with `short_hash`, `old_val` and `new_val` prepended."""
    affected_rows = lookup(
        table, revisions.select(*keys, "old_val", "new_val"), keys, "inner", hot_keys
    )
    return affected_rows.select(
        F.substring("hash", 1, 8).alias("short_hash"),
        "old_val",
        "new_val",
        *table.columns,
    )


def figure_history(
    table: DataFrame, measure: str, keys: Sequence[str] = REPORT_KEY
) -> DataFrame:
    """Build an SCD Type 2 history with a numbered version and validity interval per change in a key's valid value."""
    valid_rows = table.where(
        all_not_null(*keys, "processed_at") & is_valid_measure(F.col(measure))
    )
    values_by_timestamp = valid_rows.groupBy(
        *keys, F.col("processed_at").alias("valid_from")
    ).agg(F.max(measure).alias(measure))
    versions = (
        OrderedGroups.of(
            values_by_timestamp, keys, ["valid_from"], HotKeys.of(valid_rows, keys)
        )
        .annotate(before=lag_struct(measure))
        .where(~F.col(measure).eqNullSafe(F.col("before")[measure]))
        .annotate(version_number=running_sum(F.lit(1)), after=lead_struct("valid_from"))
    )
    return versions.rows().select(
        *keys,
        "version_number",
        measure,
        "valid_from",
        F.col("after.valid_from").alias("valid_to"),
        F.col("after").isNull().alias("is_current"),
    )


def find_restatements(table: DataFrame, measure: str) -> DataFrame:
    """Return reports whose value for a company and year differs from that of the previously loaded report."""
    keys = ["company_key", "year"]
    valid_rows = table.where(
        all_not_null("company", "hash", "year", "processed_at")
        & is_valid_measure(F.col(measure))
    )
    valid_rows = valid_rows.withColumn("company_key", company_key(F.col("company")))
    reports = valid_rows.groupBy(*keys, "hash").agg(
        F.min("processed_at").alias("first_loaded"),
        F.max(F.struct("processed_at", measure))[measure].alias("new_val"),
    )
    return (
        OrderedGroups.of(
            reports, keys, ["first_loaded", "hash"], HotKeys.of(valid_rows, keys)
        )
        .annotate(before=lag_struct("hash", "new_val"))
        .rows()
        .where(F.col("new_val") != F.col("before.new_val"))
        .select(
            *keys,
            "hash",
            F.col("before.hash").alias("previous_hash"),
            F.col("before.new_val").alias("old_val"),
            "new_val",
            F.try_divide("new_val", "before.new_val").alias("ratio"),
        )
    )
