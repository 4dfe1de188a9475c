"""Test the governance job, its steps and the weekly Sunday run against real files."""

from __future__ import annotations

import json

import pytest

from lakesteward import schemas
from lakesteward.config import Settings
from lakesteward.frames import create_local_df
from lakesteward.plans import governance
from lakesteward.plans.governance import CATALOG_TABLE
from lakesteward.queries.catalog import table_inventory
from lakesteward.queries.inputs import read
from tests.comparison import assert_same_rows
from tests.support import NOW, sha256

# Name, size in bytes and age in days.
OBJECTS = [
    ("incoming/a.pdf", 1_234_567, 8),
    ("processed/pdfs/c.pdf", 2_000_000, 366),
    ("incoming/b.PDF", 400, 7),
    ("processed/excel/d.xlsx", 10_000, 179),
    ("snapshots/v1.2/dump", 0, 0),
    ("NOTES", 900, 999),
]
RETAINED_OBJECT_NAMES = {name for name, _, _ in OBJECTS[2:]}
EXPECTED_REPORT_ROW = ("gov_20260301", NOW, 6, 3.25, 3, 2, "COMPLIANT", 0, 7)


def test_table_stats_are_collected_without_a_spark_job_per_table(spark, warehouse):
    for row_count in range(8):
        warehouse.table(f"table_{row_count}").replace(spark.range(row_count))
    spark.sparkContext.addJobTag("measuring")
    stats_df = governance.collect_table_stats(warehouse)
    spark.sparkContext.removeJobTag("measuring")
    assert (
        0
        < len(spark.sparkContext._jsc.sc().statusTracker().getJobIdsForTag("measuring"))
        <= 3
    )
    assert_same_rows(
        stats_df.select("name", "row_count"),
        [(f"table_{row_count}", row_count) for row_count in range(8)],
    )


@pytest.mark.parametrize(
    "rules",
    [
        {"processed": 1, "processed/pdfs": 2},
        {"": 1},
        {"incoming/": 1},
        {"incoming": -1},
    ],
)
def test_overlapping_and_malformed_rules_are_rejected(rules):
    with pytest.raises(ValueError, match="retention rule"):
        Settings(retention_days=rules)


def test_empty_inventory_leaves_the_catalog_unchanged(spark, warehouse):
    warehouse.table(CATALOG_TABLE).replace(spark.range(3))
    manifest_df = create_local_df(spark, [], schemas.MANIFEST)
    tables_df = create_local_df(spark, [], schemas.TABLE_METADATA)
    assert governance.refresh_catalog(warehouse, manifest_df, tables_df, NOW).isEmpty()
    assert warehouse.read(CATALOG_TABLE).count() == 3


def test_pii_scan_stores_matching_rows(spark, warehouse):
    # The contact details are synthetic.
    notes = [
        (1, "x" * 30_000 + " a@example.com, +33 1 23 45 67 89"),
        (2, "up +12% @ cost"),
        (3, None),
    ]
    warehouse.table("staff").replace(
        create_local_df(spark, notes, "id int, notes string")
    )
    scan_results_df = governance.scan_personal_data(warehouse, [("staff", "notes")])
    assert_same_rows(
        scan_results_df,
        [("staff.notes", kind, 2, 1, "VIOLATION") for kind in ("email", "phone")],
    )
    assert [
        json.loads(finding["row"])["id"]
        for finding in warehouse.read(governance.FINDINGS_TABLE).collect()
    ] == [1, 1]
