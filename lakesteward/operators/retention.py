"""Evaluate retention rules for lake objects: expiry, purge schedules and data loss risk."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakesteward.config import DEFAULTS, Settings
from lakesteward.frames import create_local_df, union_by_name
from lakesteward.functions.names import in_zone
from lakesteward.functions.rules import match_retention_rule
from lakesteward.functions.times import (
    DAY_SECONDS,
    days,
    timestamp_literal,
    periods_between,
)
from lakesteward.functions.values import all_not_null
from lakesteward.operators.inventory import total_bytes
from lakesteward.operators.skew import lookup


def with_rule(objects: DataFrame, rules: Mapping[str, int]) -> DataFrame:
    """Add the `prefix` and `max_days` of the retention rule that matches each object."""
    return objects.withColumns(match_retention_rule(F.col("name"), rules))


def with_expiry(manifest: DataFrame, rules: Mapping[str, int]) -> DataFrame:
    """Add `expires_at`, which is null for objects with no creation time or no matching rule."""
    max_days = match_retention_rule(F.col("name"), rules)["max_days"]
    return manifest.withColumn("expires_at", F.col("created_at") + days(max_days))


def is_expired(as_of: datetime) -> Column:
    """Check whether an object is strictly older than its retention period. False if it has no creation time or rule."""
    return F.coalesce(
        F.col("created_at") < timestamp_literal(as_of) - days(F.col("max_days")),
        F.lit(False),
    )


def find_expired(
    manifest: DataFrame, rules: Mapping[str, int], as_of: datetime
) -> DataFrame:
    """Return expired manifest rows with their retention rule. The filter is written to allow predicate pushdown."""
    expiry_conditions = (
        in_zone(F.col("name"), zone)
        & (F.col("created_at") < timestamp_literal(as_of) - days(max_days))
        for zone, max_days in rules.items()
    )
    return with_rule(
        manifest.where(reduce(or_, expiry_conditions, F.lit(False))), rules
    )


def purge_summary(
    manifest: DataFrame,
    deleted: DataFrame,
    as_of: datetime,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Count expired, deleted and remaining objects per rule, including rules that match no objects.

    `backlog_warning` marks deletions in the incoming zone, whose files may never have been ingested.
    """
    rules = settings.retention_days
    listed_objects = with_rule(manifest, rules).select(
        "prefix", is_expired(as_of).alias("is_expired")
    )
    deleted_objects = with_rule(deleted, rules).select(
        "prefix", F.lit(True).alias("is_deleted")
    )
    rule_prefixes = create_local_df(
        manifest.sparkSession, [(zone,) for zone in rules], "prefix string"
    )
    return (
        union_by_name([rule_prefixes, listed_objects, deleted_objects])
        .where(all_not_null("prefix"))
        .groupBy("prefix")
        .agg(
            F.count_if("is_expired").alias("expired"),
            F.count("is_deleted").alias("deleted"),
            (F.count("is_expired") - F.count("is_deleted")).alias("remaining"),
        )
        .withColumn(
            "backlog_warning",
            (F.col("prefix") == settings.incoming_zone) & (F.col("deleted") > 0),
        )
    )


def retention_schedule(
    manifest: DataFrame,
    rules: Mapping[str, int],
    first_purge: datetime,
    interval_days: int = 7,
) -> DataFrame:
    """Forecast the objects deleted, bytes freed and objects remaining for each rule and upcoming purge."""
    expiry = F.col("created_at") + days(F.col("max_days"))
    purge_index = (
        periods_between(
            timestamp_literal(first_purge), expiry, interval_days * DAY_SECONDS
        )
        + 1
    )
    purge_at = timestamp_literal(first_purge) + days(
        F.when(purge_index < 0, 0).otherwise(purge_index) * interval_days
    )
    # The window runs after aggregation, on one row per purge. Undated objects are never purged, so they rank as latest.
    purge_window = Window.partitionBy("prefix").orderBy(F.desc_nulls_first("purge_at"))
    return (
        with_rule(manifest, rules)
        .where(all_not_null("prefix"))
        .groupBy("prefix", purge_at.alias("purge_at"))
        .agg(F.count("*").alias("object_count"), total_bytes().alias("freed_bytes"))
        .withColumn(
            "remaining",
            F.sum("object_count").over(purge_window) - F.col("object_count"),
        )
        .where(all_not_null("purge_at"))
    )


def incoming_backlog(
    files: DataFrame, ledger: DataFrame, as_of: datetime, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report why each object is still in the incoming zone and whether the next purge would lose uningested content.

    `files` must be the hashed manifest of the whole lake, since a copy in any zone prevents data loss.
    """
    is_incoming = in_zone(F.col("name"), settings.incoming_zone)
    files = with_rule(files, settings.retention_days).withColumn(
        "expired", is_incoming & is_expired(as_of)
    )
    flags_by_hash = (
        union_by_name(
            [
                files.select("file_hash", "expired", is_incoming.alias("incoming")),
                ledger.select("file_hash"),
            ]
        )
        .groupBy("file_hash")
        .agg(
            F.bool_or("incoming").alias("incoming"),
            F.bool_or(F.col("incoming").isNull()).alias("known"),
            F.bool_and("expired").alias("doomed"),
        )
        .where("incoming")
    )
    backlog = files.where(is_incoming).select(
        "name", "created_at", "expired", "file_hash"
    )
    is_report = F.col("name").endswith(settings.report_suffix)
    return lookup(backlog, flags_by_hash, ["file_hash"]).select(
        "name",
        F.when(F.col("known"), "known")
        .when(is_report, "waiting")
        .otherwise("not_pdf")
        .alias("reason"),
        periods_between(
            F.col("created_at"), timestamp_literal(as_of), DAY_SECONDS
        ).alias("age_days"),
        "expired",
        (F.col("doomed") & ~F.col("known")).alias("at_risk"),
    )
