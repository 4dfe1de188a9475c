"""Helpers for text operators that use only native column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

ASCII_WHITE_SPACE = " \t\n\x0b\x0c\r"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and reuse it in `body`. Spark would otherwise recompute it per element inside a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def strip(text: Column) -> Column:
    return F.btrim(text, F.lit(ASCII_WHITE_SPACE))


def replace_matches(text: Column, pattern: str, replacements: Column) -> Column:
    """Replace successive matches of `pattern` with the corresponding elements of `replacements`."""
    segments = F.zip_with(
        F.split(text, pattern),
        replacements,
        lambda segment, value: F.concat_ws("", segment, value),
    )
    return F.array_join(segments, "")
