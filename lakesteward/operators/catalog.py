"""Build the data catalog, and use warehouse table metadata to classify sensitivity and detect schema drift."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakesteward import schemas
from lakesteward.config import DEFAULTS, Settings
from lakesteward.functions.rules import UNCLASSIFIED, lookup_sensitivity
from lakesteward.functions.times import timestamp_literal
from lakesteward.functions.values import to_megabytes
from lakesteward.operators.graphs import find_nearest_labelled_ancestor
from lakesteward.operators.skew import lookup


def classify_tables(metadata: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Return each table's sensitivity class and the statistics shown in the catalog."""
    return metadata.select(
        "table_id",
        "name",
        F.coalesce(lookup_sensitivity(F.col("name"), rules), F.lit(UNCLASSIFIED)).alias(
            "classification"
        ),
        "row_count",
        to_megabytes(F.col("size_bytes")).alias("size_mb"),
        F.coalesce(F.array_size("schema_columns"), F.lit(0))
        .cast("bigint")
        .alias("schema_fields"),
        "modified",
        F.coalesce("description", F.lit("")).alias("description"),
    )


def build_catalog(
    prefixes: DataFrame,
    tables: DataFrame,
    as_of: datetime,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build one catalog row per lake prefix (from `usage_by_prefix`) and per table (from `classify_tables`)."""
    prefix = F.col("prefix")
    # Downstream consumers of the catalog filter on these literal values.
    lake_entries = prefixes.withColumns(
        {
            "catalog_id": F.concat(F.lit("gcs_"), prefix),
            "layer": F.lit("DATA_LAKE"),
            "object_name": F.concat(F.lit(f"{settings.lake_uri}/"), prefix, F.lit("/")),
            "object_type": F.lit("GCS_PREFIX"),
            "classification": F.lit("PUBLIC"),
            "row_count": F.col("object_count"),
            "schema_fields": F.lit(0),
            "description": F.concat(F.lit("Dossier GCS — "), prefix),
        }
    )
    table_entries = tables.withColumns(
        {
            "catalog_id": F.concat(F.lit("bq_"), "name"),
            "layer": F.lit("DATA_WAREHOUSE"),
            "object_name": F.concat(F.lit(f"{settings.project}."), "table_id"),
            "object_type": F.lit("BIGQUERY_TABLE"),
        }
    )
    return (
        lake_entries.unionByName(table_entries, allowMissingColumns=True)
        .withColumns(
            {
                "last_updated": F.coalesce("modified", timestamp_literal(as_of)),
                "owner": F.lit(settings.owner),
            }
        )
        .to(StructType.fromDDL(schemas.CATALOG))
    )


def inherit_classification(metadata: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Classify each table, falling back to the class of the nearest classified ancestor in its clone lineage."""
    lineage = metadata.select(
        F.col("table_id").alias("node"),
        F.col("base_table_id").alias("parent"),
        lookup_sensitivity(F.col("name"), rules).alias("label"),
    )
    inherited = find_nearest_labelled_ancestor(lineage).select(
        F.col("node").alias("table_id"),
        F.col("label").alias("classification"),
        F.col("source").alias("source_table_id"),
        "hops",
    )
    return (
        metadata.select("table_id")
        .join(inherited, "table_id", "left")
        .fillna({"classification": UNCLASSIFIED})
    )


def normalize_fields(schema_columns: Column) -> Column:
    """Return a non-null array of (`name`, `type`) structs, lowercasing names and dropping fields with a null name."""
    fields = F.transform(
        F.filter(schema_columns, lambda field: field["field_name"].isNotNull()),
        lambda field: F.struct(
            F.lower(field["field_name"]).alias("name"),
            field["field_type"].alias("type"),
        ),
    )
    return F.coalesce(fields, F.array())


def detect_schema_drift(metadata: DataFrame, reference_dataset: str) -> DataFrame:
    """Return each table's `added`, `missing` or `retyped` fields versus the same-named table in `reference_dataset`."""
    fields = normalize_fields(F.col("schema_columns"))
    id_prefix = f"{reference_dataset}."
    reference_schemas = metadata.where(F.col("table_id").startswith(id_prefix)).select(
        F.substr("table_id", F.lit(len(id_prefix) + 1)).alias("name"),
        fields.alias("expected"),
    )
    tables = metadata.where(F.col("dataset") != reference_dataset).select(
        "table_id", "name", fields.alias("actual")
    )

    def find_field(schema_col: str) -> Column:
        return F.get(
            schema_col,
            (
                F.array_position(F.col(f"{schema_col}.name"), F.col("field_name")) - 1
            ).cast("int"),
        )

    expected = find_field("expected")
    actual = find_field("actual")
    drift = (
        F.when(expected.isNull(), "added")
        .when(actual.isNull(), "missing")
        .when(~expected["type"].eqNullSafe(actual["type"]), "retyped")
    )
    return (
        lookup(tables, reference_schemas, ["name"], "inner")
        .withColumn(
            "field_name", F.explode(F.array_union("expected.name", "actual.name"))
        )
        .select(
            "table_id",
            "field_name",
            drift.alias("drift"),
            expected["type"].alias("expected_type"),
            actual["type"].alias("actual_type"),
        )
        .where(F.col("drift").isNotNull())
    )
