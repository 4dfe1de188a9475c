"""PII formats, defined as column expressions that validate a value and convert it to and from mixed-radix numerals.

Each numeral has its own radix, chosen so that every combination of numerals encodes a valid value. Check digits are
excluded from the numerals and recomputed when a value is written.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakesteward.llm.expressions import let, replace_matches


@dataclass(frozen=True)
class PiiFormat:
    """A PII type with its regex `pattern`, its validator, and its conversions to and from numerals.

    `read` returns an array of (value, radix) structs. `write` takes the match and an array of new values.
    """

    kind: str
    pattern: str
    valid: Callable[[Column], Column]
    read: Callable[[Column], Column]
    write: Callable[[Column, Column], Column]


def _numeral(value: Column, radix: Column | int) -> Column:
    return F.struct(value.cast("int").alias("value"), F.lit(radix).alias("radix"))


def _extract_digits(match: Column) -> Column:
    return F.regexp_extract_all(match, F.lit(r"\d"), 0).cast("array<int>")


def _to_decimal_numerals(values: Column) -> Column:
    return F.transform(values, lambda value: _numeral(value, 10))


def _replace_last_digits(match: Column, values: Column) -> Column:
    original = _extract_digits(match)
    return replace_matches(
        match,
        r"\d",
        F.concat(F.slice(original, 1, F.size(original) - F.size(values)), values),
    )


def _luhn_check_digit(payload: Column) -> Column:
    """Compute the Luhn check digit for an array of digits."""
    weighted = F.transform(
        F.reverse(payload),
        lambda digit, i: F.when(i % 2 == 1, digit)
        .when(digit < 5, 2 * digit)
        .otherwise(2 * digit - 9),
    )
    return F.pmod(-F.aggregate(weighted, F.lit(0), lambda acc, digit: acc + digit), 10)


def _write_card(match: Column, values: Column) -> Column:
    payload = F.concat(F.slice(_extract_digits(match), 1, 1), values)
    return replace_matches(
        match, r"\d", F.array_append(payload, _luhn_check_digit(payload))
    )


# Preserve the first digit, which identifies the card network.
CARD = PiiFormat(
    "card",
    r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}",
    valid=lambda match: let(
        _extract_digits(match),
        lambda card_digits: _luhn_check_digit(
            F.slice(card_digits, 1, F.size(card_digits) - 1)
        )
        == F.element_at(card_digits, -1),
    ),
    read=lambda match: let(
        _extract_digits(match),
        lambda card_digits: _to_decimal_numerals(
            F.slice(card_digits, 2, F.size(card_digits) - 2)
        ),
    ),
    write=_write_card,
)


def _iban_check_digits(iban: Column) -> Column:
    """Compute the two IBAN check digits using ISO 7064 mod 97-10."""
    rotated = F.concat(F.substr(iban, F.lit(5)), F.substring(iban, 1, 2), F.lit("00"))
    values = F.transform(
        F.regexp_extract_all(rotated, F.lit(r"\w"), 0),
        lambda char: F.conv(char, 36, 10).cast("int"),
    )
    remainder = F.aggregate(
        values,
        F.lit(0),
        lambda acc, x: (acc * F.when(x < 10, 10).otherwise(100) + x) % 97,
    )
    return F.format_string("%02d", 98 - remainder)


def _write_iban(match: Column, values: Column) -> Column:
    return let(
        _replace_last_digits(match, values),
        lambda iban: F.overlay(iban, _iban_check_digits(iban), 3),
    )


# Preserve the country code and any other letters.
IBAN = PiiFormat(
    "iban",
    r"[A-Z]{2}\d{2}(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: \d[A-Z\d]{0,2})?)",
    valid=lambda match: _iban_check_digits(match) == F.substring(match, 3, 2),
    read=lambda match: _to_decimal_numerals(_extract_digits(F.substr(match, F.lit(5)))),
    write=_write_iban,
)


def _read_ssn(match: Column) -> Column:
    area, group, serial = (
        F.split(match, "-")[part].cast("int") - 1 for part in range(3)
    )
    return F.array(
        _numeral(area - (area >= 666).cast("int"), 898),
        _numeral(group, 99),
        _numeral(serial, 9999),
    )


def _write_ssn(_: Column, values: Column) -> Column:
    area, group, serial = (values[part] + 1 for part in range(3))
    return F.format_string(
        "%03d-%02d-%04d", area + (area >= 666).cast("int"), group, serial
    )


# Areas 000, 666 and 900-999, group 00 and serial 0000 are never issued.
SSN = PiiFormat(
    "ssn",
    r"\d{3}-\d{2}-\d{4}",
    valid=lambda match: ~match.rlike("^(000|666|9)|-00-|-0000"),
    read=_read_ssn,
    write=_write_ssn,
)


def _has_valid_area_code(match: Column) -> Column:
    """Check whether the area code of a North American number starts with 2-9."""
    return F.element_at(_extract_digits(match), -10) >= 2


def _read_north_american(match: Column) -> Column:
    first_digit = F.element_at(_extract_digits(match), -10)
    first_numeral = F.when(
        _has_valid_area_code(match), _numeral(first_digit - 2, 8)
    ).otherwise(_numeral(first_digit, 2))
    return F.array_prepend(
        _to_decimal_numerals(F.slice(_extract_digits(match), -9, 9)), first_numeral
    )


def _write_north_american(match: Column, values: Column) -> Column:
    first_digit = values[0] + 2 * _has_valid_area_code(match).cast("int")
    return _replace_last_digits(
        match, F.array_prepend(F.slice(values, 2, 9), first_digit)
    )


# A number without a country code must have a valid area code, and its pseudonym will have one too.
NORTH_AMERICAN_PHONE = PiiFormat(
    "phone",
    r"\+1[ .-]?(?:\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]?\d{4}|(?:1[.-])?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}",
    valid=lambda match: match.startswith("+") | _has_valid_area_code(match),
    read=_read_north_american,
    write=_write_north_american,
)

# E.164 allows up to 15 digits. Preserve the first two, which identify the country or region.
INTERNATIONAL_PHONE = PiiFormat(
    "phone",
    r"\+[2-9](?:[ .-]?\(?\d\)?){6,13}[ .-]?\d",
    valid=lambda _: F.lit(True),
    read=lambda match: _to_decimal_numerals(F.slice(_extract_digits(match), 3, 13)),
    write=_replace_last_digits,
)


def _parse_octets(match: Column) -> Column:
    """Parse each octet's `number`, plus the minimum (`least`) and `count` of valid octets with as many digits."""

    def parse_octet(octet: Column) -> Column:
        minimum, count = (
            F.element_at(F.lit(by_length), F.length(octet))
            for by_length in ([0, 10, 100], [10, 90, 156])
        )
        return F.struct(
            octet.cast("int").alias("number"),
            minimum.alias("least"),
            count.alias("count"),
        )

    return F.transform(F.split(match, r"\."), parse_octet)


def _write_ipv4(match: Column, values: Column) -> Column:
    return replace_matches(
        match,
        r"\d+",
        F.zip_with(
            _parse_octets(match), values, lambda octet, value: octet.least + value
        ),
    )


IPV4 = PiiFormat(
    "ipv4",
    r"\d{1,3}(?:\.\d{1,3}){3}",
    valid=lambda match: F.forall(
        _parse_octets(match), lambda octet: octet.number.between(octet.least, 255)
    ),
    read=lambda match: F.transform(
        _parse_octets(match),
        lambda octet: _numeral(octet.number - octet.least, octet.count),
    ),
    write=_write_ipv4,
)

# Two numerals encode the 73,049 days of the years 1900 to 2099.
_FIRST_DAY = date(1900, 1, 1)
_DAY_RADICES = (17, 4297)


def date_format(pattern: str, spark_format: str) -> PiiFormat:
    """Build a format for valid dates from 1900 to 2099 that match the regex `pattern` and parse with `spark_format`."""
    high_radix, low_radix = _DAY_RADICES

    def to_day_offset(match: Column) -> Column:
        return F.date_diff(F.try_to_date(match, spark_format), F.lit(_FIRST_DAY))

    return PiiFormat(
        "date",
        pattern,
        valid=lambda match: to_day_offset(match).between(0, high_radix * low_radix - 1),
        read=lambda match: F.array(
            _numeral(F.floor(to_day_offset(match) / low_radix), high_radix),
            _numeral(to_day_offset(match) % low_radix, low_radix),
        ),
        write=lambda _, values: F.date_format(
            F.date_add(F.lit(_FIRST_DAY), values[0] * low_radix + values[1]),
            spark_format,
        ),
    )


ISO_DATE = date_format(r"\d{4}-\d{2}-\d{2}", "yyyy-MM-dd")
DOTTED_DATE = date_format(r"\d{2}\.\d{2}\.\d{4}", "dd.MM.yyyy")
DAY_FIRST_DATE = date_format(r"\d{2}/\d{2}/\d{4}", "dd/MM/yyyy")
MONTH_FIRST_DATE = date_format(r"\d{2}/\d{2}/\d{4}", "MM/dd/yyyy")

_LOCAL_PART_CHAR_PATTERN = r"[A-Za-z\d](?=.*@)"


def _alphabet_of(char: Column) -> Column:
    return (
        F.when(char <= "9", digits)
        .when(char <= "Z", ascii_uppercase)
        .otherwise(ascii_lowercase)
    )


# ASCII letters map to letters of the same case, and digits to digits. Other characters and the domain are preserved.
EMAIL = PiiFormat(
    "email",
    r"[\p{L}\d][\p{L}\d._%+-]{0,63}+@(?:[\p{L}\d-]{1,63}\.){1,8}\p{L}{2,24}",
    valid=lambda _: F.lit(True),
    read=lambda match: F.transform(
        F.regexp_extract_all(match, F.lit(_LOCAL_PART_CHAR_PATTERN), 0),
        lambda char: _numeral(
            F.position(char, _alphabet_of(char)) - 1, F.length(_alphabet_of(char))
        ),
    ),
    write=lambda match, values: replace_matches(
        match,
        _LOCAL_PART_CHAR_PATTERN,
        F.zip_with(
            F.regexp_extract_all(match, F.lit(_LOCAL_PART_CHAR_PATTERN), 0),
            values,
            lambda char, value: F.substring(_alphabet_of(char), value + 1, 1),
        ),
    ),
)

FORMATS = (
    EMAIL,
    IBAN,
    CARD,
    NORTH_AMERICAN_PHONE,
    INTERNATIONAL_PHONE,
    SSN,
    IPV4,
    ISO_DATE,
    DOTTED_DATE,
    DAY_FIRST_DATE,
    MONTH_FIRST_DATE,
)
