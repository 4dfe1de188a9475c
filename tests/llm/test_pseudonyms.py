"""Pseudonymization is format-preserving, consistent and reversible. All numbers, addresses and keys are synthetic."""

from __future__ import annotations

import ipaddress
import random
import re
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from lakesteward.llm.personal_formats import DAY_FIRST_DATE, FORMATS
from lakesteward.llm.pseudonyms import feistel_permute, pseudonymize, restore
from lakesteward.llm.queries import PSEUDONYM_KEY_SETTING, pseudonymized_texts
from lakesteward.queries.inputs import read
from lakesteward.session import session_settings
from lakesteward.sources.scratch import materialize
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_corpus,
    get_executed_plan,
)

KEY = "a key for the tests"
VALUES = {
    "card": ["4111111111111111", "4111 1111 1111 1111", "3782-822463-10005"],
    "iban": ["GB82WEST12345698765432", "DE89 3704 0044 0532 0130 00"],
    "ssn": ["078-05-1120", "665-99-9999", "667-01-0001"],
    "phone": [
        "+1 (212) 555-0123",
        "212-555-0123",
        "(212) 555.0123",
        "+1 (017) 555-0199",
        "+33 1 23 45 67 89",
    ],
    "ipv4": ["192.0.2.255", "10.99.100.9"],
    "date": ["2024-02-29", "29.02.2024", "29/02/2024", "1900-01-01", "2099-12-31"],
    "email": ["Jo.Doe+7@mail3.example.com", "zoé.12@example.org"],
}
LOOK_ALIKES = [
    "4111111111111112",
    "x4111111111111111",
    "0.4111111111111111",
    "GB83WEST12345698765432",
    "666-05-1120 078-00-1120",
    "123-555-0123",
    "256.1.1.1 01.2.3.4 1.2.3.4.5",
    "2023-02-29 2024-13-01 1899-12-31 0000-00-00 99/99/9999",
    "version 4.0 at 12 @ 3",
]


def pseudonymize_texts(spark, texts, key: str = KEY) -> list[str]:
    return [
        row["text"]
        for row in collect_sorted_by_id(pseudonymize(make_corpus(spark, texts), key))
    ]


def shape(text: str) -> str:
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub("[0-9]", "9", text)))


def passes_luhn(number: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(number))
        )
        % 10
        == 0
    )


def test_every_format_preserves_shape_and_round_trips(spark):
    cases = [
        (kind, f"See ({value}), or {value}.")
        for kind, values in VALUES.items()
        for value in values
    ]
    docs = make_corpus(spark, [text for _, text in cases])
    pseudonymized_df = materialize(pseudonymize(docs, KEY))
    for (kind, text), row in zip(cases, collect_sorted_by_id(pseudonymized_df)):
        assert row["text"] != text and shape(row["text"]) == shape(text)
        assert re.fullmatch(r"See \((.*)\), or \1\.", row["text"])
        assert (row["n_pseudonyms"], row["pseudonym_kinds"]) == (2, [kind, kind])
    assert_same_rows(restore(pseudonymized_df, KEY).select(docs.columns), docs)


def test_look_alikes_and_edge_cases_are_unchanged(spark):
    texts = [*LOOK_ALIKES, *EDGE_CASE_TEXTS, "1" * 100_000, "a." * 100_000 + "@"]
    assert_same_rows(
        pseudonymize(make_corpus(spark, texts), KEY),
        [(doc_id, text, 0, []) for doc_id, text in enumerate(texts)],
    )


def test_pseudonyms_are_consistent_across_formats_and_differ_by_key(spark):
    texts = [
        *VALUES["card"][:2],
        *VALUES["phone"][:2],
        "2024-02-29T10:30",
        "02/29/2024",
        "x " * 200_000 + "29.02.2024",
    ]
    (
        plain_card,
        grouped_card,
        intl_phone,
        national_phone,
        iso_timestamp,
        us_date,
        dotted_date_text,
    ) = pseudonymize_texts(spark, texts)
    assert plain_card == grouped_card.replace(" ", "")
    assert re.sub(r"\D", "", intl_phone) == "1" + re.sub(r"\D", "", national_phone)
    day = date.fromisoformat(iso_timestamp.removesuffix("T10:30"))
    assert (us_date, dotted_date_text[-10:]) == (
        f"{day:%m/%d/%Y}",
        f"{day:%d.%m.%Y}",
    ) and day != date(2024, 2, 29)
    assert pseudonymize_texts(spark, texts[:1], "another key") != [plain_card]


def test_pseudonyms_are_valid_and_never_collide(spark):
    rng = random.Random(1)
    cards = [
        number
        for number in map(str, range(4 * 10**15, 4 * 10**15 + 3_000))
        if passes_luhn(number)
    ]
    dates = [str(date(1999, 1, 1) + timedelta(days)) for days in range(300)]
    ip_addresses = [str(ipaddress.IPv4Address(rng.getrandbits(32))) for _ in range(300)]
    ibans = [
        f"DE{98 - int(f'{number:018}131400') % 97:02}{number:018}"
        for number in range(300)
    ]
    pseudonyms = [
        text.split()
        for text in pseudonymize_texts(
            spark, map(" ".join, (cards, dates, ip_addresses, ibans))
        )
    ]
    assert [len(set(values)) for values in pseudonyms] == [300] * 4
    assert all(map(passes_luhn, pseudonyms[0])) and not set(pseudonyms[0]) & set(cards)
    assert all(map(date.fromisoformat, pseudonyms[1])) and all(
        map(ipaddress.IPv4Address, pseudonyms[2])
    )
    assert all(int(f"{iban[4:]}1314{iban[2:4]}") % 97 == 1 for iban in pseudonyms[3])


def test_grouped_values_are_detected_next_to_similar_tokens(spark):
    card = "4111 1111 1111 1111"
    iban = "BE68 5390 0754 7034"
    cases = [
        ("exp 12/2027 {}", [card]),
        ("{} 250 EUR", [iban]),
        ("2027 {}", [card.replace(" ", "-")]),
        ("31/02/2027 {}", [card]),
        ("AB13 {}", [iban]),
        ("{} {}", [iban, card]),
        ("{} {}", [iban, iban]),
        ("{} {}", [iban, "29/02/2024"]),
        ("{} {}", [card, "JO.Doe@example.com"]),
    ]
    values = sorted({value for _, originals in cases for value in originals})
    docs = make_corpus(
        spark,
        [*(template.format(*originals) for template, originals in cases), *values],
    )
    pseudonymized_df = materialize(pseudonymize(docs, KEY))
    rows = collect_sorted_by_id(pseudonymized_df)
    standalone_pseudonyms = {
        value: row["text"] for value, row in zip(values, rows[len(cases) :])
    }
    for (template, originals), row in zip(cases, rows):
        pseudonyms = re.fullmatch(
            template.format(*(f"(.{{{len(value)}}})" for value in originals)),
            row["text"],
        ).groups()
        # The second value gets a different pseudonym if its usual one would extend the preceding IBAN match.
        assert pseudonyms[0] == standalone_pseudonyms[originals[0]] and not set(
            pseudonyms
        ) & set(originals)
        assert row["n_pseudonyms"] == len(originals)
    assert_same_rows(restore(pseudonymized_df, KEY).select(docs.columns), docs)


def test_pseudonym_never_forms_a_false_match_with_preceding_digits(spark):
    numbers = filter(
        passes_luhn, map(str, range(4 * 10**15, 5 * 10**15, 499_999_999_979))
    )
    cards = [
        " ".join(re.findall("....", number))
        for number in numbers
        if not passes_luhn(f"2027{number[:12]}")
    ]
    cases = [
        *(("exp 12/2027 ", card, "") for card in cards),
        ("é😀 2026 2027 ", "4111 1111 1111 1111", " 123"),
    ]
    docs = make_corpus(spark, map("".join, cases))
    pseudonymized_df = materialize(pseudonymize(docs, KEY))
    assert len(cards) > 100
    for (prefix, card, suffix), row in zip(
        cases, collect_sorted_by_id(pseudonymized_df)
    ):
        pseudonym = re.fullmatch(f"{prefix}(.*){suffix}", row["text"])[1]
        assert pseudonym != card and passes_luhn(pseudonym.replace(" ", ""))
    assert_same_rows(restore(pseudonymized_df, KEY).select(docs.columns), docs)


def test_month_first_dates_are_restored_without_the_day_first_format(spark):
    formats = [fmt for fmt in FORMATS if fmt != DAY_FIRST_DATE]
    docs = make_corpus(spark, ["12/25/2020 03/04/1999"])
    assert_same_rows(
        restore(materialize(pseudonymize(docs, KEY, formats)), KEY, formats).select(
            docs.columns
        ),
        docs,
    )


def test_feistel_network_permutes_the_entire_domain(spark):
    values = F.expr("array(int(id % 3), int(id div 3 % 10), int(id div 30))")
    rows = (
        spark.range(210)
        .select(values, feistel_permute(values, F.lit([3, 10, 7]), F.lit(KEY)))
        .collect()
    )
    assert sorted(permuted for _, permuted in rows) == sorted(
        original for original, _ in rows
    )
    assert sum(original == permuted for original, permuted in rows) < 8


def test_empty_key_is_rejected(spark):
    with pytest.raises(ValueError, match="key"):
        pseudonymize(make_corpus(spark, []), "")


def test_pseudonymized_texts_query_replaces_pii_and_round_trips(spark, medium_dir):
    with session_settings(spark, {PSEUDONYM_KEY_SETTING: KEY}):
        query = pseudonymized_texts(spark, medium_dir)
    assert "Python" not in get_executed_plan(query)
    docs = read(spark, medium_dir, "documents").select("doc_id", "text")
    pseudonymized_df = materialize(query)
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+|\+1 \(\d+\) [\d-]+|(?:\d+\.){3}\d+|\b\d{16}\b"
    )
    before, after = (
        {value for row in df.collect() for value in pii_pattern.findall(row[1])}
        for df in (docs, pseudonymized_df)
    )
    assert len(before) == len(after) > 40
    assert all(value.isdigit() and not passes_luhn(value) for value in before & after)
    assert_same_rows(restore(pseudonymized_df, KEY).select(docs.columns), docs)
