"""Compute data lake inventory statistics from a manifest with `name`, `size_bytes` and `created_at`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakesteward.functions.names import extension, parent_folder, top_folder
from lakesteward.functions.values import (
    BYTES_PER_MEGABYTE,
    to_megabytes,
    nulls_last_sort_keys,
    round_bytes,
)


def total_bytes() -> Column:
    """Sum `size_bytes`, returning 0 instead of null."""
    return F.coalesce(F.sum("size_bytes"), F.lit(0))


def usage_by_prefix(manifest: DataFrame) -> DataFrame:
    """Count objects and megabytes per top-level folder. Each size is rounded to three decimals before summing."""
    return manifest.groupBy(top_folder(F.col("name")).alias("prefix")).agg(
        F.count("*").alias("object_count"),
        (F.sum(round_bytes(F.col("size_bytes"), 3)) / BYTES_PER_MEGABYTE).alias(
            "size_mb"
        ),
    )


def file_type_counts(manifest: DataFrame) -> DataFrame:
    """Count objects per file extension."""
    return manifest.groupBy(extension(F.col("name")).alias("extension")).agg(
        F.count("*").alias("object_count")
    )


def lake_totals(manifest: DataFrame) -> DataFrame:
    """Return a single row with the object count, total size, and earliest and latest creation times."""
    return manifest.agg(
        F.count("*").alias("total_objects"),
        to_megabytes(total_bytes()).alias("total_size_mb"),
        F.min("created_at").alias("oldest_file"),
        F.max("created_at").alias("newest_file"),
    )


def daily_arrivals(manifest: DataFrame, report_suffix: str) -> DataFrame:
    """Count objects, reports and bytes per top-level folder and creation date. `manifest` may be a stream."""
    created_day = F.col("created_at").cast("date")
    return manifest.groupBy(
        top_folder(F.col("name")).alias("prefix"), created_day.alias("created_day")
    ).agg(
        F.count("*").alias("object_count"),
        F.count_if(F.col("name").endswith(report_suffix)).alias("pdf_count"),
        total_bytes().alias("total_bytes"),
    )


def folder_usage(manifest: DataFrame) -> DataFrame:
    """Compute recursive object counts, sizes and creation time ranges for every folder.

    Objects are pre-aggregated by parent folder, so only folder rows are exploded per ancestor.
    """
    parent_stats = manifest.groupBy(parent_folder(F.col("name")).alias("parent")).agg(
        F.count("*").alias("objects"),
        total_bytes().alias("size_bytes"),
        F.min("created_at").alias("oldest"),
        F.max("created_at").alias("newest"),
    )
    depths = F.sequence(F.lit(0), F.regexp_count("parent", F.lit("/")))
    leading_segments = F.call_function(
        "substring_index", F.col("parent"), F.lit("/"), F.col("depth")
    )
    ancestor = F.when(F.col("depth") == 0, "").otherwise(
        F.concat(leading_segments, F.lit("/"))
    )
    return (
        parent_stats.withColumn("depth", F.explode(depths))
        .withColumns({"folder": ancestor, "depth": F.col("depth").cast("bigint")})
        .groupBy("folder", "depth")
        .agg(
            F.sum("objects").alias("object_count"),
            F.sum(
                F.when(F.col("folder") == F.col("parent"), F.col("objects")).otherwise(
                    0
                )
            ).alias("direct_objects"),
            total_bytes().alias("total_bytes"),
            F.min("oldest").alias("oldest_file"),
            F.max("newest").alias("newest_file"),
        )
    )


def duplicate_content(files: DataFrame) -> DataFrame:
    """Find duplicates among fingerprinted files, returning the wasted bytes and oldest copy to keep per digest."""
    return (
        files.groupBy("file_hash")
        .agg(
            F.count("*").alias("copies"),
            F.max("size_bytes").alias("content_bytes"),
            (F.max("size_bytes") * (F.count("*") - 1)).alias("wasted_bytes"),
            F.min(F.struct(*nulls_last_sort_keys("created_at"), "name"))["name"].alias(
                "keep_name"
            ),
        )
        .where(F.col("copies") > 1)
    )


def refresh_manifest(
    listing: DataFrame, stored_manifest: DataFrame, moves: DataFrame
) -> DataFrame:
    """Resolve the actual creation time and `origin` of each listed object.

    An object that matches `stored_manifest` on `name` and `mtime` keeps its existing row. One that matches a move's
    `destination` and `mtime` is marked `archived` and takes that run's timestamp. All others are marked `uploaded`.
    """
    join_keys = ["name", "mtime"]
    existing = stored_manifest.select(
        *join_keys, F.struct("size_bytes", "created_at", "origin").alias("known")
    )
    archived = moves.groupBy(F.col("destination").alias("name"), "mtime").agg(
        F.min("run_date").alias("archived_at")
    )
    new_metadata = F.struct(
        "size_bytes",
        F.coalesce("archived_at", "created_at").alias("created_at"),
        F.when(F.col("archived_at").isNull(), "uploaded")
        .otherwise("archived")
        .alias("origin"),
    )
    joined = listing.join(existing, join_keys, "left").join(archived, join_keys, "left")
    return joined.withColumn("facts", F.coalesce("known", new_metadata)).select(
        "name", "facts.*", "mtime"
    )
