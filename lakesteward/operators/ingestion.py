"""Detect new incoming files, build their ledger rows and assign their archive destinations."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakesteward.functions.names import base_name, in_zone, object_uri
from lakesteward.functions.times import as_utc, timestamp_literal
from lakesteward.functions.values import digest
from lakesteward.operators.skew import lookup


def filter_reports(objects: DataFrame, zone: str, suffix: str) -> DataFrame:
    """Return objects under `zone` whose name ends with exactly `suffix`, including nested, empty and hidden ones."""
    return objects.where(in_zone(F.col("name"), zone) & F.col("name").endswith(suffix))


def fingerprint_files(objects: DataFrame) -> DataFrame:
    """Replace `content` with its digest, `file_hash`, to avoid shuffling file contents."""
    return objects.withColumn("file_hash", digest(F.col("content"))).drop("content")


def find_known_digests(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the distinct digests of `files` that are already in the ledger, in any collection.

    When the batch is small, Spark broadcasts it and filters the ledger during the scan.
    """
    return (
        ledger.select("file_hash")
        .distinct()
        .join(files.select("file_hash").distinct(), "file_hash", "left_semi")
    )


def flag_known_files(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Add a `known` flag indicating whether the file's digest is already in the ledger."""
    known_digests = find_known_digests(files, ledger).withColumn("known", F.lit(True))
    return lookup(files, known_digests, ["file_hash"]).fillna({"known": False})


def select_new_files(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return files whose digest is not in the ledger. Duplicates within the batch are retained."""
    return lookup(files, find_known_digests(files, ledger), ["file_hash"], "left_anti")


def select_new_contents(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return one row per digest not in the ledger, with its minimum `name` and number of `copies`."""
    deduplicated = files.groupBy("file_hash").agg(
        F.min("name").alias("name"), F.count("*").alias("copies")
    )
    return deduplicated.join(
        ledger.select("file_hash").distinct(), "file_hash", "left_anti"
    )


def with_path_columns(files: DataFrame, lake_uri: str) -> DataFrame:
    """Add each file's full `path` and its `file_name`."""
    return files.withColumns(
        {
            "path": object_uri(F.col("name"), lake_uri),
            "file_name": base_name(F.col("name")),
        }
    )


def ledger_rows(files: DataFrame, collection: str, as_of: datetime) -> DataFrame:
    """Build one audit row per file. Ledger timestamps are truncated to whole seconds."""
    return files.select(
        F.lit(collection).alias("collection_name"),
        base_name(F.col("name")).alias("file_name"),
        "file_hash",
        timestamp_literal(as_of.replace(microsecond=0)).alias("processed_at"),
    )


def dated_folder(zone: str, as_of: datetime) -> str:
    """Return the date-partitioned folder under `zone` for a run's files."""
    return f"{zone}/{as_utc(as_of):%Y/%m/%d}"


def resolve_destination_conflicts(
    files: DataFrame, existing_objects: DataFrame
) -> DataFrame:
    """Select the minimum `name` for each `destination` not in `existing_objects`, and flag it with `moves`."""
    return (
        files.where(F.col("destination").isNotNull())
        .groupBy("destination")
        .agg(F.min("name").alias("name"))
        .join(
            existing_objects.select(F.col("name").alias("destination")),
            "destination",
            "left_anti",
        )
        .select("name", F.lit(True).alias("moves"))
    )


def plan_archive(
    files: DataFrame, ledger: DataFrame, archived: DataFrame, folder: str
) -> DataFrame:
    """Assign each incoming file a `status` and, if it is new, a `destination` in the archive `folder`.

    The archive is flat, so destinations can collide. The file whose name sorts first is marked `archived`, unless
    the destination already exists in `archived`. The rest are marked `conflict` and, like `known` files, not moved.
    """
    file_name = base_name(F.col("name"))
    destination = F.when(~F.col("known"), F.concat(F.lit(f"{folder}/"), file_name))
    files = flag_known_files(files, ledger).withColumn("destination", destination)
    status = (
        F.when(F.col("known"), "known")
        .when(F.col("moves"), "archived")
        .otherwise("conflict")
    )
    return files.join(
        resolve_destination_conflicts(files, archived), "name", "left"
    ).select(
        "name",
        file_name.alias("file_name"),
        "file_hash",
        status.alias("status"),
        "destination",
        "mtime",
    )
