"""Small random tables sampled from a few edge-case values to cover nulls, ties, duplicates and boundaries.

All data is synthetic, including the contact details and the corrupted payloads.
"""

from __future__ import annotations

import json
import random
from collections.abc import Sequence
from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from lakesteward import schemas
from tests.support import NOW, ago, build_text_commands, pdf, sha256

_REPORT_SCHEMA = "hash string, year bigint, company string"
SCHEMAS = {
    "lake_objects": schemas.LAKE_OBJECTS,
    "file_hashes": schemas.LEDGER,
    "company_ledgers": schemas.COMPANY_LEDGERS,
    "extracted_metrics": schemas.DELIVERIES,
    "environmental": schemas.ENVIRONMENTAL,
    "environmental_snap": schemas.ENVIRONMENTAL,
    "financials": schemas.FINANCIALS,
    "all_fiscal_years": f"{_REPORT_SCHEMA}, period_start date, period_end date, processed_at timestamp_ntz",
    "sales_drinks": f"""{_REPORT_SCHEMA}, brand string, category string, markets array<string>,
        volume_khl double, net_sales double, processed_at timestamp_ntz""",
    "social_dei": f"{_REPORT_SCHEMA}, headcount bigint, women_pct double, notes string, processed_at timestamp_ntz",
    "dim_collection_history": schemas.HISTORY,
    "table_metadata": schemas.TABLE_METADATA,
}

_TICK = timedelta(microseconds=1)
_CONTENTS = [
    b"",
    b"<html>",
    *(
        pdf(build_text_commands("Acme", f"In 2024 we emitted {n}.5 tonnes."))
        for n in range(12)
    ),
]
_DIGESTS = [
    *map(sha256, _CONTENTS[1:7]),
    sha256(_CONTENTS[7]).upper(),
    "f" * 64,
    "",
    None,
]
_COMPANIES = ["Acme", "ACME ", " acme", "acme\t", "Café", "Cafe\u0301", ""]
_COLLECTIONS = ["annual_reports", "annual_reports ", ""]
_FILE_NAMES = [
    "acme_2024.pdf",
    "acme_2025.pdf",
    "_x.pdf",
    "report.pdf",
    "\U0001f600_a.pdf",
    "～_a.pdf",
    "",
    None,
]
_FIGURES = [
    None,
    -1.0,
    0.0,
    -3.5,
    0.01,
    10.0,
    10.0,
    12.0,
    1000.0,
    12000.0,
    float("nan"),
    float("inf"),
    -float("inf"),
]
_NOTES = [
    None,
    "",
    "ask a@b.c",
    "a@.c @b.c",
    "+33 1 23-45 67 8",
    "+12345678",
    "+1234  56789",
    'say "hi",\nthen é',
]

# Job cutoffs, and times that DST transitions skip or repeat in some time zones.
_TIME_BOUNDARIES = [
    NOW,
    *(ago(days=days, hours=hours) for days in (7, 30, 180, 365) for hours in (0, -3)),
    ago(days=1),
    ago(days=364),
    datetime(2025, 9, 1, 2),
    datetime(2025, 9, 1, 2, 1),
    datetime(2025, 9, 2, 2),
    datetime(2025, 3, 30, 2, 30),
    datetime(2025, 10, 26, 2, 30),
    datetime(1969, 12, 31, 23, 59, 59),
]
_TIMES = [
    boundary + step * _TICK for boundary in _TIME_BOUNDARIES for step in (-1, 0, 1)
]

_FOLDERS = [
    *(
        "incoming/",
        "incoming/q1/",
        "incoming/_new/.deep/",
        "Incoming/",
        "incoming_old/",
        "",
        "root/",
        "v1.2/",
    ),
    *(
        "processed/pdfs/2026/03/01/",
        "processed/pdfs/2025/02/30/",
        "processed/pdfs/2025/03/30/",
        "processed/pdfs/",
    ),
    *(
        "processed/pdfs_backup/",
        "processed/excel/",
        "snapshots/",
        "/",
        "incoming//",
        "incoming/a.pdf/",
    ),
]
_BASE_NAMES = [
    "a.pdf",
    "b c.pdf",
    ".pdf",
    "_%20[x].pdf",
    "A.PDF",
    "é.pdf",
    "e\u0301.pdf",
    "dump",
    "x.",
    "y.É",
]

_TABLE_NAMES = [
    "Brands",
    "Region",
    "brands",
    "file_hashes",
    "tmp",
    "a.b",
    "Brands_snap_20260230",
    "Brands_snap_2026",
]
_TABLE_NAMES += [
    f"Brands_snap_{day}" for day in ("20260129", "20260130", "20260227", "20260228")
]


def generate_edge_case_rows(seed: int) -> dict[str, list[tuple]]:
    """Generate the rows for every table, keyed by table name."""
    rng = random.Random(seed)
    choice = rng.choice
    timestamps = [*_TIMES, *[None] * 6]

    def sample_rows(count: int, *domains: Sequence) -> list[tuple]:
        rows = [tuple(map(choice, domains)) for _ in range(count)]
        return rows + rng.choices(rows, k=count // 4)

    def sample_metric_rows(
        count: int, *metric_domains: Sequence, trailing_domains: Sequence[Sequence] = ()
    ) -> list[tuple]:
        tied_timestamps = [*rng.sample(_TIMES, 8), None]
        return sample_rows(
            count,
            _DIGESTS,
            [23, 2023, 2024, 2025, None],
            [*_COMPANIES, None],
            *metric_domains,
            tied_timestamps,
            *trailing_domains,
        )

    names = rng.sample(
        [folder + name for folder in _FOLDERS for name in _BASE_NAMES], 120
    )
    sizes = [None, 0, 499, 500, 1500, 4999, 5000, 1_005_000]
    ledger_domains = ([*_COLLECTIONS, None], _FILE_NAMES, _DIGESTS, timestamps)
    edition_chain = [
        (
            "editions",
            f"edition_{n // 2}.pdf",
            f"digest {(n + 1) // 2}",
            choice(timestamps),
        )
        for n in range(30)
    ]
    environmental = sample_metric_rows(
        300, *[_FIGURES] * 4, trailing_domains=[[*[None] * 200, *_TIMES]]
    )
    markets = [None, [], [None], ["FR", "UK"], ["UK", "FR"]]
    history_domains = (
        _COLLECTIONS,
        [*_COMPANIES[:2], None],
        [1, 1, 2, None],
        [1],
        ["f" * 64, "f" * 64, None],
        _TIMES,
        timestamps,
    )
    unchanged_row = ("steady", "Acme", 1, 0, None, ago(days=9), None, True)
    return {
        "lake_objects": [
            (
                name,
                choice(sizes),
                choice(timestamps),
                choice([*_CONTENTS, name.encode()]),
            )
            for name in names
        ],
        "file_hashes": sample_rows(25, *ledger_domains) + edition_chain,
        "company_ledgers": [
            *sample_rows(150, _COMPANIES[:4], *ledger_domains),
            ("Acme", "steady", None, None, None),
        ],
        "extracted_metrics": _generate_deliveries(rng),
        "environmental": environmental,
        "environmental_snap": environmental[:330]
        + sample_rows(
            20, ["gone", *_DIGESTS], [2024], *[[None]] * 5, timestamps, timestamps
        ),
        "financials": sample_metric_rows(
            200, ["EUR", "eur", "€", None], *[_FIGURES] * 3
        ),
        "all_fiscal_years": sample_metric_rows(
            25, [date(2024, 1, 1), None], [date(2024, 12, 31)]
        ),
        "sales_drinks": sample_metric_rows(
            60, ["Gin", " ", None], ["spirits"], markets, _FIGURES, [1.0]
        ),
        "social_dei": sample_metric_rows(120, [None, -1, 0, 7, 8], _FIGURES, _NOTES),
        "dim_collection_history": [
            *sample_rows(200, *history_domains, [True, False, None]),
            unchanged_row,
            unchanged_row,
        ],
        "table_metadata": _generate_table_listing(rng, sizes, timestamps),
    }


def _generate_deliveries(rng: random.Random) -> list[tuple]:
    choice = rng.choice
    numbers = [
        *[1, -1, 2.5, "3", " 4.5 ", "1e3", 1e20, None] * 4,
        "n/a",
        "1,250",
        "01",
        "5\n",
        True,
        "",
        [1],
        {"a": 1},
    ]
    domains = {
        "hash": [
            *_DIGESTS[:3] * 6,
            *_DIGESTS,
            _DIGESTS[0] + "\n",
            "1" * 64,
            int("1" * 64),
        ],
        "year": [
            *[2024, "2024", 2025] * 6,
            "0999",
            24,
            2024.0,
            "FY2024",
            " 2024",
            None,
        ],
        "company": [*_COMPANIES, None],
        "currency": ["EUR", None],
        "Revenue": ["n/a"],
        "source": [{"page": 3, "hash": None}, "+33 1 23 45 67 89"],
        **dict.fromkeys(
            ("carbon_emissions", "water_m3", "revenue", "net_income"), numbers
        ),
    }

    def generate_payload() -> str | None:
        text = json.dumps(
            {
                name: choice(values)
                for name, values in domains.items()
                if rng.random() < 0.9
            }
        )
        malformed = [
            None,
            "",
            "null",
            "7",
            text[:-9],
            f"[{text}]",
            f"{text} x",
            f"{text},{text}",
            text.replace('"', "'"),
        ]
        return choice([*[text] * 25, f" {text}\n", *malformed])

    sheets = [*["Environmental", "Financials"] * 6, "financials", "Brands", None]
    deliveries = [
        (delivery_id, choice(sheets), generate_payload(), choice(_TIMES[:9]))
        for delivery_id in range(300)
    ]
    return deliveries + rng.choices(deliveries, k=60)


def _generate_table_listing(
    rng: random.Random, sizes: Sequence, timestamps: Sequence
) -> list[tuple]:
    choice = rng.choice
    datasets = [
        "Reports",
        "Reports_snapshots",
        "Acme",
        "Acme_snapshots",
        "sandbox",
        "Beta",
        "Gamma",
        "Delta",
    ]
    tables = rng.sample(
        [(dataset, name) for dataset in datasets for name in _TABLE_NAMES], 80
    )
    base_tables = [*(".".join(table) for table in tables), "gone", None]
    fields = [
        None,
        *(
            (name, dtype)
            for name in ("Hash", "hash", "Year ", "year", "", None)
            for dtype in ("INT64", None)
        ),
    ]

    def sample_columns() -> list | None:
        return choice(
            [None, [], *(rng.choices(fields, k=count) for count in (1, 2, 4, 6))]
        )

    return [
        (
            ".".join(table),
            *table,
            choice(sizes),
            choice(sizes),
            sample_columns(),
            choice(timestamps),
            choice(_NOTES),
            choice(base_tables),
        )
        for table in tables
    ]
