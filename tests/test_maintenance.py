"""Tests for the maintenance job and its steps."""

from __future__ import annotations

from dataclasses import replace

import pytest

from lakesteward import schemas
from lakesteward.config import Settings
from lakesteward.frames import create_local_df
from lakesteward.operators import sieve
from lakesteward.operators.revisions import detect_revisions
from tests.comparison import assert_same_rows
from tests.support import NOW, ago, sha256

# A warehouse with capitalised names, an extra table and one dataset per company.
SETTINGS = Settings(
    metric_tables=("Environmental", "Brands"),
    revised_table="Environmental",
    company_datasets=("Acme", "Beta"),
)
EMISSIONS_SCHEMA = "Hash string, Year int, Carbon_emissions double, processed_at timestamp_ntz, last_updated_at timestamp_ntz"

# Emission values for each report, oldest first.
EMISSIONS_BY_REPORT = {
    "a": [10.0, 12.0],
    "b": [-1.0, 10.0, 12.0],
    "c": [9.0, 10.0, 10.0],
    "d": [10.0, -1.0],
    "e": [10.0, -1.0, 12.0],
    "f": [None, 12.0],
    "g": [10.0],
    None: [10.0, 12.0],
}
TIED_TIMESTAMP_ROWS = [
    ("tied", 2024, value, ago(days=1), None) for value in (11.0, 12.0)
]
DISTINCT_ROWS = TIED_TIMESTAMP_ROWS + [
    (report_hash, 2024, value, ago(days=9 - index), None)
    for report_hash, emissions in EMISSIONS_BY_REPORT.items()
    for index, value in enumerate(emissions)
]
EXPECTED_UPDATED_ROWS = [
    (*row[:2], 12.0, row[3], NOW) if row[0] in ("a", "b", "tied") else row
    for row in DISTINCT_ROWS
]

INITIAL_HISTORY = [
    ("c1", "Acme", 1, 1, "0a", ago(days=5), ago(days=2), False),
    ("c1", "Acme", 4, 2, "ff", ago(days=2), None, True),
    ("c2", "Acme", 1, 1, "0b", ago(days=2), None, True),
]
EXPECTED_HISTORY = [
    INITIAL_HISTORY[0],
    *((*row[:6], NOW, False) for row in INITIAL_HISTORY[1:]),
    ("c1", "Acme", 4, 2, "ff", NOW, None, True),
]

# Environmental has 21 rows across 8 reports; Brands has one row per report.
EXPECTED_LOG_ROW = ("maint_20260301_000000", NOW, 21 - 8, 3, 3, 2, 2, "completed")


@pytest.fixture
def filled(spark, warehouse):
    def write_table(dataset, name, rows, schema):
        dataset.table(name).replace(create_local_df(spark, rows, schema).coalesce(1))

    write_table(warehouse, "all_fiscal_years", [(2025,), (None,)], "Year int")
    write_table(
        warehouse, "Environmental", [*DISTINCT_ROWS, DISTINCT_ROWS[3]], EMISSIONS_SCHEMA
    )
    write_table(
        warehouse, "Brands", [("a", "Gin"), ("b", "Rum")], "Hash string, Brand string"
    )
    write_table(warehouse, schemas.HISTORY_TABLE, INITIAL_HISTORY, schemas.HISTORY)
    files = [
        ("acme_2024.pdf", "ff"),
        ("acme_2025.pdf", "0a"),
        ("beta.pdf", "0a"),
        (None, None),
    ]
    write_table(
        warehouse.sibling("Acme"),
        "file_hashes",
        [("c1", *file, None) for file in files],
        schemas.LEDGER,
    )
    write_table(
        warehouse.sibling("Beta"),
        "file_hashes",
        [(None, "x.pdf", "01", None)],
        schemas.LEDGER,
    )
    return warehouse


@pytest.mark.parametrize("most_words", [1, sieve.MOST_WORDS])
def test_prefilter_preserves_all_matches_and_rows_even_when_saturated(
    spark, split_hot_keys, monkeypatch, most_words
):
    monkeypatch.setattr(sieve, "MOST_WORDS", most_words)
    years_df = spark.range(3_000).selectExpr("id", "int(nullif(id % 1000, 7)) AS Year")
    input_df = years_df.selectExpr("*", "collate('a', 'UTF8_LCASE') AS Hash")
    keys_df = spark.range(0, 1_000, 4).selectExpr(
        "id AS year", "collate('A', 'UTF8_LCASE') AS hash"
    )
    candidates_df, unmatched_df = sieve.split_by_keys(
        input_df, keys_df, ["hash", "year"]
    )
    assert unmatched_df.where("year % 4 = 0").isEmpty()
    assert_same_rows(candidates_df.union(unmatched_df), input_df)
