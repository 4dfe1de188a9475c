"""Strict parsing of JSON payloads from the extraction service."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructField, StructType

# Validation patterns for report digests, fiscal years and metric values.
DIGEST_PATTERN = r"\A[0-9a-f]{64}\z"
YEAR_PATTERN = r"\A[0-9]{4}\z"
NUMBER_PATTERN = r"\A *-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)? *\z"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}


def parse_json_object(payload: Column, field_names: Iterable[str]) -> Column:
    """Parse the named fields as strings. Return null unless the payload is exactly one JSON object.

    `from_json` ignores trailing content after the first value. To detect it, the payload is wrapped in an array
    and followed by a sentinel containing its checksum. The sentinel only matches if there is no trailing content.
    """
    field_names = list(field_names)
    element_schema = StructType(
        [StructField(name, StringType()) for name in (*field_names, "_checksum")]
    )
    envelope_schema = StructType(
        [
            StructField("pair", ArrayType(element_schema)),
            StructField("error", StringType()),
        ]
    )
    checksum = F.xxhash64(payload).cast("string")
    envelope_json = F.concat(
        F.lit('{"pair":['), payload, F.lit(',{"_checksum":'), checksum, F.lit("}]}")
    )

    def extract_fields_if_valid(parsed: Column) -> Column:
        is_valid = parsed["error"].isNull() & (
            F.get(parsed["pair"], 1)["_checksum"] == checksum
        )
        record = F.get(parsed["pair"], 0)
        parsed_fields = F.struct(
            *(
                _restore_overflowed_number(payload, name, record[name]).alias(name)
                for name in field_names
            )
        )
        return F.when(is_valid & record.isNotNull(), parsed_fields)

    return F.transform(
        F.array(F.from_json(envelope_json, envelope_schema, _STRICT_JSON_OPTIONS)),
        extract_fields_if_valid,
    )[0]


def has_valid_key(payload: Column, parsed_fields: Column) -> Column:
    """Check that the parsed fields contain a digest as a JSON string and a four-digit year. Never returns null."""
    report_hash = parsed_fields["hash"]
    is_string = report_hash.rlike("[a-f]") | ~_is_unquoted_number(payload, "hash")
    return F.coalesce(
        report_hash.rlike(DIGEST_PATTERN)
        & is_string
        & parsed_fields["year"].rlike(YEAR_PATTERN),
        F.lit(False),
    )


def is_number_or_null(value: Column) -> Column:
    """Check whether a parsed field is missing, null or a JSON number, optionally quoted and padded with spaces."""
    return value.isNull() | value.rlike(NUMBER_PATTERN)


def _is_unquoted_number(payload: Column, field_name: str) -> Column:
    """Check for a numeric JSON type, which is lost when parsing as a string. Reparses the payload, so use sparingly."""
    return F.from_json(payload, StructType([StructField(field_name, DoubleType())]))[
        field_name
    ].isNotNull()


def _restore_overflowed_number(
    payload: Column, field_name: str, value: Column
) -> Column:
    """Convert the quoted "Infinity" that Spark emits on double overflow back to a numeric literal."""
    is_overflow = value.isin('"Infinity"', '"-Infinity"') & _is_unquoted_number(
        payload, field_name
    )
    return F.when(
        is_overflow, F.regexp_replace(value, '"(-?)Infinity"', "$11e999")
    ).otherwise(value)
