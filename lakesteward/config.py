"""Configuration and constants shared across jobs."""

from __future__ import annotations

import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import permutations
from pathlib import Path

# Retention period in days for each lake zone.
RETENTION_DAYS = {
    "incoming": 7,
    "processed/pdfs": 365,
    "processed/excel": 180,
    "snapshots": 30,
}

# Warehouse table names by sensitivity class.
PUBLIC_TABLES = (
    "FiscalYear",
    "Financials",
    "Region",
    "Environmental",
    "Social_DEI",
    "Governance",
    "Brands",
    "Sales_Drinks",
)
INTERNAL_TABLES = ("file_hashes", "maintenance_log")
TABLE_CLASSES = dict.fromkeys(PUBLIC_TABLES, "PUBLIC") | dict.fromkeys(
    INTERNAL_TABLES, "INTERNAL"
)

# Metrics are keyed by report digest and fiscal year.
REPORT_KEY = ("hash", "year")

# The numeric columns of each metric table.
MEASURES = {
    "environmental": ("carbon_emissions", "energy_mwh", "water_m3", "renewable_pct"),
    "financials": ("revenue", "net_income", "total_assets"),
    "social_dei": ("headcount", "women_pct"),
    "sales_drinks": ("volume_khl", "net_sales"),
}


def validate_retention_rules(rules: Mapping[str, int]) -> None:
    """Raise ValueError for malformed or overlapping zones and negative retention periods."""
    for zone, days in rules.items():
        if not zone or zone != zone.strip("/") or days < 0:
            raise ValueError(f"invalid retention rule: {zone!r} for {days} days")
    for outer, inner in permutations(rules, 2):
        if inner.startswith(f"{outer}/"):
            raise ValueError(
                f"retention rules overlap: {inner!r} lies inside {outer!r}"
            )


@dataclass(frozen=True)
class Settings:
    """Shared configuration for ingestion, maintenance and governance."""

    # Lake layout.
    incoming_zone: str = "incoming"
    archive_zone: str = "processed/pdfs"
    export_zone: str = "processed/excel"
    report_suffix: str = ".pdf"
    collection: str = "annual_reports"

    # Maintenance. If `company_datasets` is empty, the company ledgers are read from a single combined table.
    metric_tables: tuple[str, ...] = (
        "all_fiscal_years",
        "financials",
        "environmental",
        "social_dei",
        "sales_drinks",
    )
    gate_table: str = "all_fiscal_years"
    revised_table: str = "environmental"
    revised_measure: str = "carbon_emissions"
    company_datasets: tuple[str, ...] = ()
    version_changes_only: bool = False

    # Governance rules and catalog labels for the lake and the warehouse.
    retention_days: Mapping[str, int] = field(default_factory=RETENTION_DAYS.copy)
    table_classes: Mapping[str, str] = field(default_factory=TABLE_CLASSES.copy)
    lake_uri: str = "gs://raw-pdfs"
    project: str = "warehouse"
    owner: str = "data_engineering_team"

    def __post_init__(self) -> None:
        validate_retention_rules(self.retention_days)

    @classmethod
    def from_toml(cls, path: str) -> Settings:
        """Load settings from a TOML file whose keys match this class's fields."""
        values = tomllib.loads(Path(path).read_text(encoding="utf-8"))
        return cls(
            **{
                key: tuple(value) if isinstance(value, list) else value
                for key, value in values.items()
            }
        )


DEFAULTS = Settings()
