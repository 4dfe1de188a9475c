"""Column expressions for parsing object, file and company names. Object names are relative to the lake root."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def in_zone(name: Column, zone: str) -> Column:
    """Whether the object lies below the folder `zone`, at any depth. `incoming_old/x` is not in `incoming`."""
    return name.startswith(f"{zone}/")


def base_name(name: Column) -> Column:
    """Return the last path component."""
    return F.substring_index(name, "/", -1)


def parent_folder(name: Column) -> Column:
    """Return the parent path with its trailing slash, or an empty string for a root-level object."""
    return F.left(name, F.length(name) - F.length(base_name(name)))


def top_folder(name: Column) -> Column:
    """Return the top-level folder, or `root` for a root-level object."""
    return F.when(name.contains("/"), F.substring_index(name, "/", 1)).otherwise("root")


def extension(name: Column) -> Column:
    """Return the lowercased suffix after the last dot in the full object name, or `unknown` if there is no dot."""
    return F.when(
        name.contains("."), F.lower(F.substring_index(name, ".", -1))
    ).otherwise("unknown")


def object_uri(name: Column, lake_uri: str) -> Column:
    """Return the object's full URI, unescaped."""
    return F.concat(F.lit(f"{lake_uri}/"), name)


def issuer(file_name: Column) -> Column:
    """Return the prefix before the first underscore, which by convention is the company that issued the report."""
    return F.substring_index(file_name, "_", 1)


def company_key(company: Column) -> Column:
    """Normalize a company name to remove case and padding differences introduced by extraction."""
    return F.lower(F.trim(company))
