"""Predicates, conversions and sort keys for column values."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakesteward.functions.payloads import DIGEST_PATTERN

# Sentinel value that the extraction service writes when a metric is missing from a report.
UNAVAILABLE = -1

BYTES_PER_MEGABYTE = 1_000_000


def digest(content: Column) -> Column:
    """Return the lowercase hex SHA-256 digest of a file's content."""
    return F.sha2(content, 256)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine `conditions` with AND. Return true if there are none."""
    return reduce(and_, conditions, F.lit(True))


def all_not_null(*columns: str) -> Column:
    """Check whether all the given columns are non-null."""
    return all_of(F.col(column).isNotNull() for column in columns)


def is_finite(value: Column) -> Column:
    """Check whether `value` is neither NaN nor infinite."""
    return F.abs(value.cast("double")) < float("inf")


def is_positive(value: Column) -> Column:
    """Check whether `value` is finite and greater than zero."""
    return is_finite(value) & (value > 0)


def is_valid_measure(value: Column) -> Column:
    """Check whether `value` is finite and not the `UNAVAILABLE` sentinel."""
    return is_finite(value) & (value != UNAVAILABLE)


def round_bytes(size_bytes: Column, megabyte_decimals: int) -> Column:
    """Round a size half up to `megabyte_decimals` decimal places of a megabyte, treating null as 0.

    The result stays in integer bytes so that ties round exactly and sums are independent of row order.
    """
    return F.round(F.coalesce(size_bytes, F.lit(0)), megabyte_decimals - 6)


def to_megabytes(size_bytes: Column) -> Column:
    """Convert bytes to decimal megabytes, rounding half up to two decimal places and treating null as 0."""
    return round_bytes(size_bytes, 2) / BYTES_PER_MEGABYTE


def nulls_last_sort_keys(*columns: str) -> list[Column]:
    """Return struct fields that sort by `columns` ascending with nulls last. Structs sort nulls first by default."""
    return [
        sort_key
        for name in columns
        for sort_key in (F.col(name).isNull().alias(f"no_{name}"), F.col(name))
    ]


def pack_digest(text: Column) -> Column:
    """Losslessly encode any string as binary. Hex digests, which LZ4 can't compress, shrink to about half the size."""
    packed = F.concat(F.unhex(text), F.lit(b"\1"))
    return F.when(text.rlike(DIGEST_PATTERN), packed).otherwise(
        F.concat(text.cast("binary"), F.lit(b"\0"))
    )


def unpack_digest(packed: Column) -> Column:
    """Decode the output of `pack_digest` back to the original string."""
    payload = F.substring(packed, 1, F.length(packed) - 1)
    return F.when(
        F.substring(packed, -1, 1) == F.lit(b"\1"), F.lower(F.hex(payload))
    ).otherwise(payload.cast("string"))
