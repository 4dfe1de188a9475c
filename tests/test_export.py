"""Test that exported sheets round-trip to their source rows."""

from __future__ import annotations

import csv
from pathlib import Path

import pytest

from lakesteward.config import Settings
from lakesteward.frames import create_local_df
from lakesteward.plans.export import export_company_metrics, publish_sheets
from lakesteward.queries.inputs import read_all
from lakesteward.sources import sheets as sheets_module
from lakesteward.sources.sheets import read_sheet, write_sheets
from tests.comparison import connect
from tests.support import read_files_recursively

NOTES = "hash string, company string, note string"
NOTES_ONLY_SETTINGS = Settings(metric_tables=("notes",))


def test_only_sheets_exceeding_the_row_limit_are_split(spark, tmp_path, split_hot_keys):
    df = spark.range(210_000).selectExpr(
        "string(id) AS hash", "if(id < 60000, 'Large', 'Huge') AS company"
    )
    huge_sheet, large_sheet = sorted(
        publish_sheets(df, "notes", str(tmp_path), worksheet_rows=60_000).collect()
    )
    assert (
        large_sheet["parts"],
        len(list(Path(large_sheet["location"]).glob("*.csv"))),
    ) == (1, 1)
    parts = sorted(tmp_path.glob("notes/sheet=huge-*/*.csv"))
    assert [part.parent.name[-6:] for part in parts] == [
        "-part1",
        "-part2",
        "-part3",
    ] and huge_sheet["parts"] == 3
    assert all(len(part.read_text().splitlines()) <= 60_001 for part in parts)
    assert (
        read_sheet(spark, huge_sheet["location"], df.schema).distinct().count()
        == huge_sheet["exported_rows"]
        == 150_000
    )


def test_writes_one_deterministic_file_per_sheet(spark, tmp_path):
    rows = [("a", "2", " padded "), ("b", "3", None), ("a", "1", "")]
    expected = {
        "sheet=a/part-00000.csv": b'hash,note\n1,""\n2, padded \n',
        "sheet=b/part-00000.csv": b"hash,note\n3,\n",
    }
    for attempt, input_rows in {"first": rows, "second": rows[::-1]}.items():
        write_sheets(
            create_local_df(
                spark, input_rows, "sheet string, hash string, note string"
            ),
            str(tmp_path / attempt),
        )
        assert read_files_recursively(tmp_path / attempt) == expected


def test_write_limits_rows_per_file_and_rejects_existing_output(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sheets_module, "WORKSHEET_ROWS", 2)
    df = spark.range(5).selectExpr("id", "'a' AS sheet")
    write_sheets(df, str(tmp_path))
    with pytest.raises(FileExistsError):
        write_sheets(df.where("id > 2"), str(tmp_path))
    assert sorted(read_files_recursively(tmp_path).values()) == [
        b"id\n0\n1\n",
        b"id\n2\n3\n",
        b"id\n4\n",
    ]
