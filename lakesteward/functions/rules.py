"""Retention and classification rules, implemented as column expressions to avoid joins."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakesteward.config import validate_retention_rules
from lakesteward.functions.names import in_zone

UNCLASSIFIED = "UNKNOWN"


def match_retention_rule(name: Column, rules: Mapping[str, int]) -> dict[str, Column]:
    """Return `prefix` and `max_days` columns for the object's retention rule. Both are null if no rule matches."""
    validate_retention_rules(rules)
    prefixes = [F.when(in_zone(name, zone), zone) for zone in rules]
    retention_periods = [
        F.when(in_zone(name, zone), max_days) for zone, max_days in rules.items()
    ]
    return {
        "prefix": F.coalesce(*prefixes, F.lit(None).cast("string")),
        "max_days": F.coalesce(*retention_periods, F.lit(None).cast("bigint")),
    }


def lookup_sensitivity(table_name: Column, table_classes: Mapping[str, str]) -> Column:
    """Look up the sensitivity class by exact table name. Return null if there is no match."""
    matches = [
        F.when(table_name == name, label) for name, label in table_classes.items()
    ]
    return F.coalesce(*matches, F.lit(None).cast("string"))
