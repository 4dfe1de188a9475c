"""Validate deliveries from the extraction service and convert them to metric table rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from lakesteward.config import REPORT_KEY
from lakesteward.functions.payloads import (
    has_valid_key,
    is_number_or_null,
    parse_json_object,
)
from lakesteward.functions.values import all_of
from lakesteward.operators.skew import lookup

LOADED = "loaded"


def validate_deliveries(
    deliveries: DataFrame, target_schemas: Mapping[str, StructType]
) -> DataFrame:
    """Validate each delivery against the target schema for its sheet and add a `status` column.

    The status is `unknown_sheet`, `malformed`, `bad_key`, `bad_value` or `loaded`. Accepted deliveries keep their
    parsed `fields` as a string map; rejected ones keep their raw `payload`.
    """
    sheet = F.col("sheet")
    payload = F.col("payload")
    fields = F.col("fields")
    field_names = sorted(
        {name for schema in target_schemas.values() for name in schema.names}
    )
    has_valid_metrics = all_of(
        (sheet != sheet_name) | is_number_or_null(fields[column.name])
        for sheet_name, schema in target_schemas.items()
        for column in schema
        if isinstance(column.dataType, DoubleType)
    )
    status = (
        F.when(sheet.isNull() | ~sheet.isin(*target_schemas), "unknown_sheet")
        .when(fields.isNull(), "malformed")
        .when(~has_valid_key(payload, fields), "bad_key")
        .when(~has_valid_metrics, "bad_value")
        .otherwise(LOADED)
    )
    is_accepted = F.col("status") == LOADED
    field_map = F.map_from_arrays(
        F.lit(field_names), F.array(*(fields[name] for name in field_names))
    )
    return (
        deliveries.withColumn("fields", parse_json_object(payload, field_names))
        .withColumn("status", status)
        .withColumns(
            {
                "fields": F.when(is_accepted, field_map),
                "payload": F.when(~is_accepted, payload),
            }
        )
    )


def get_rejected_deliveries(validated_deliveries: DataFrame) -> DataFrame:
    """Return the deliveries to quarantine, with their raw payload and rejection reason."""
    return validated_deliveries.where(F.col("status") != LOADED).drop("fields")


def get_accepted_rows(
    validated_deliveries: DataFrame, sheet: str, schema: StructType
) -> DataFrame:
    """Return the accepted deliveries for `sheet` as `extract_id` and a `row` struct matching the target schema."""
    envelope_columns = {
        "processed_at": F.col("extracted_at"),
        "extract_id": F.col("extract_id"),
    }
    columns = [
        envelope_columns.get(column.name, F.col("fields")[column.name])
        .try_cast(column.dataType)
        .alias(column.name)
        for column in schema
    ]
    accepted = validated_deliveries.where(
        (F.col("status") == LOADED) & (F.col("sheet") == sheet)
    )
    return accepted.select("extract_id", F.struct(*columns).alias("row"))


def get_rows_to_upsert(target: DataFrame, accepted_rows: DataFrame) -> DataFrame:
    """Return the latest accepted row per report and year, unless `target` already has a strictly newer one."""
    latest_rows = accepted_rows.groupBy(
        *(F.col("row")[key].alias(key) for key in REPORT_KEY)
    ).agg(F.max_by("row", F.struct("row.processed_at", "extract_id")).alias("row"))
    target_timestamps = target.groupBy(*REPORT_KEY).agg(
        F.max("processed_at").alias("stored_at")
    )
    should_upsert = F.col("stored_at").isNull() | (
        F.col("stored_at") <= F.col("row.processed_at")
    )
    return (
        latest_rows.join(target_timestamps, list(REPORT_KEY), "left")
        .where(should_upsert)
        .select("row.*")
    )


def upsert_rows(target: DataFrame, updates: DataFrame) -> DataFrame:
    """Return `target` with `updates` upserted, replacing all existing rows for the same report and year."""
    return lookup(
        target, updates.select(*REPORT_KEY), REPORT_KEY, "left_anti"
    ).unionByName(updates)
