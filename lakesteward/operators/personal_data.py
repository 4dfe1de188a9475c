"""Scan free text for contact details to check that the warehouse holds no personal data (PII)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Each regex matches the shortest text needed to detect its PII type.
PATTERNS = {
    "email": r"[A-Za-z0-9]@[A-Za-z0-9-]++\.[A-Za-z0-9]",
    "phone": r"\+[0-9](?:[ -]?[0-9]){8}",
}


def find_personal_data(table: DataFrame, table_name: str, column: str) -> DataFrame:
    """Return one finding per row and PII type detected in `column`, with the full `row` as JSON for review."""
    matched_types = F.array(
        *(
            F.when(F.col(column).rlike(pattern), pii_type)
            for pii_type, pattern in PATTERNS.items()
        )
    )
    return (
        table.where(F.col(column).contains("@") | F.col(column).contains("+"))
        .withColumn("_kind", F.explode(F.array_compact(matched_types)))
        .select(
            F.lit(f"{table_name}.{column}").alias("source_column"),
            F.col("_kind").alias("kind"),
            F.to_json(F.struct(*table.columns)).alias("row"),
        )
    )


def count_scanned(table: DataFrame, table_name: str, column: str) -> DataFrame:
    """Return the number of non-null values in `column`, repeated for each PII type."""
    return table.agg(F.count(column).alias("scanned_rows")).select(
        F.lit(f"{table_name}.{column}").alias("source_column"),
        F.explode(F.lit(list(PATTERNS))).alias("kind"),
        "scanned_rows",
    )


def summarize_scan_results(scanned_counts: DataFrame, findings: DataFrame) -> DataFrame:
    """Return the scanned row count, matching row count and status for each column and PII type."""
    keys = ["source_column", "kind"]
    return (
        scanned_counts.join(
            findings.groupBy(*keys).agg(F.count("*").alias("matching_rows")),
            keys,
            "left",
        )
        .fillna({"matching_rows": 0})
        .withColumn(
            "status", F.when(F.col("matching_rows") > 0, "VIOLATION").otherwise("OK")
        )
    )
