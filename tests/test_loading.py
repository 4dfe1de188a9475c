"""Tests for validating and loading deliveries. The corrupted payloads are synthetic."""

from __future__ import annotations

import json
import math
import random

import pytest
from pyspark.sql import functions as F

from lakesteward import schemas
from lakesteward.frames import create_local_df
from lakesteward.functions.payloads import parse_json_object
from lakesteward.plans.loading import (
    ENVIRONMENTAL,
    QUARANTINE_TABLE,
    RECEIPTS_TABLE,
    TARGETS,
    load_metrics,
    upsert_metrics,
)
from tests.comparison import assert_same_rows
from tests.support import NOW, ago, read_files_recursively, killed_while_writing

REPORT_HASH = "ab" * 32
EXISTING_ROW = (REPORT_HASH, 2024, "Acme", "EUR", 1.0, None, None, ago(days=1))
INCOMING_ROW = (REPORT_HASH, 2024, None, None, -1.0, None, None, NOW)


def payload(**fields) -> str:
    return json.dumps({"hash": REPORT_HASH, "year": "2024", **fields})


@pytest.fixture
def deliveries(spark, warehouse):
    warehouse.table("financials").append(
        create_local_df(spark, [EXISTING_ROW], schemas.FINANCIALS)
    )
    rows = [
        (
            1,
            "Environmental",
            payload(company="Acme", carbon_emissions=" 2.5 ", revenue="n/a"),
            NOW,
        ),
        (2, "Financials", payload(revenue=-1), NOW),
        (3, "Financials", payload(revenue="1,250"), NOW),
        (4, "financials", payload(), NOW),
    ]
    return create_local_df(spark, rows * 2, schemas.DELIVERIES)


def assert_loaded(warehouse):
    assert_same_rows(
        warehouse.read("environmental"),
        [(REPORT_HASH, 2024, "Acme", 2.5, None, None, None, NOW, None)],
    )
    assert_same_rows(warehouse.read("financials"), [EXISTING_ROW, INCOMING_ROW])
    quarantined_df = warehouse.read(QUARANTINE_TABLE).select(
        "extract_id", "payload", "status"
    )
    assert_same_rows(
        quarantined_df,
        [(3, payload(revenue="1,250"), "bad_value"), (4, payload(), "unknown_sheet")],
    )


def test_each_delivery_is_loaded_or_quarantined_once(warehouse, deliveries):
    load_metrics(warehouse, deliveries.where("extract_id IN (2, 3)"))
    assert load_metrics(warehouse, deliveries).count() == 4
    files_before = read_files_recursively(warehouse.root)
    load_metrics(warehouse, deliveries)
    assert read_files_recursively(warehouse.root) == files_before
    assert_loaded(warehouse)


def test_compacting_receipts_does_not_reload_deliveries(warehouse, deliveries):
    warehouse.table(RECEIPTS_TABLE).replace(load_metrics(warehouse, deliveries))
    load_metrics(warehouse, deliveries)
    assert_loaded(warehouse)


@pytest.mark.parametrize("table", [RECEIPTS_TABLE, "financials", QUARANTINE_TABLE])
def test_interrupted_load_resumes_on_next_run(warehouse, deliveries, table):
    with killed_while_writing(table):
        load_metrics(warehouse, deliveries)
    load_metrics(warehouse, deliveries)
    assert_loaded(warehouse)


def test_interrupted_load_resumes_when_next_run_targets_other_tables(
    warehouse, deliveries
):
    with killed_while_writing("financials"):
        load_metrics(warehouse, deliveries.where("extract_id > 1"))
    load_metrics(warehouse, deliveries.where("extract_id = 1"), [ENVIRONMENTAL])
    assert_loaded(warehouse)


@pytest.mark.parametrize("order", [1, -1])
def test_loads_for_different_targets_track_deliveries_independently(
    warehouse, deliveries, order
):
    copy_target = ENVIRONMENTAL._replace(table="environmental_copy")
    for targets in [[copy_target], TARGETS][::order]:
        assert load_metrics(warehouse, deliveries, targets).count() == 4
    assert_same_rows(warehouse.read(copy_target.table), warehouse.read("environmental"))
    assert_same_rows(warehouse.read("financials"), [EXISTING_ROW, INCOMING_ROW])


def test_values_are_validated_by_json_type(spark, warehouse):
    digits, json_prefix = "1" * 64, payload()[:-1]
    cases = [
        (json_prefix + ', "revenue": -1e999}', "loaded"),
        (json_prefix + ', "revenue": "1e999"}', "loaded"),
        (payload(revenue="Infinity"), "bad_value"),
        (payload(revenue='"Infinity"'), "bad_value"),
        (payload(hash=int(digits), company=digits), "bad_key"),
        (payload(hash=digits), "loaded"),
    ]
    rows = [
        (extract_id, "Financials", text, NOW)
        for extract_id, (text, _) in enumerate(cases)
    ]
    receipts_df = load_metrics(
        warehouse, create_local_df(spark, rows, schemas.DELIVERIES)
    )
    assert_same_rows(
        receipts_df.select("extract_id", "status"),
        enumerate(status for _, status in cases),
    )
    assert_same_rows(
        warehouse.read("financials").select("revenue"),
        [(-math.inf,), (math.inf,), (None,)],
    )


def test_upsert_is_atomic_and_idempotent(warehouse, deliveries):
    with killed_while_writing("financials"):
        upsert_metrics(warehouse, deliveries)
    assert_same_rows(warehouse.read("financials"), [EXISTING_ROW])
    for _ in range(2):
        upsert_metrics(warehouse, deliveries)
        assert_same_rows(warehouse.read("financials"), [INCOMING_ROW])
        assert_same_rows(
            warehouse.read(QUARANTINE_TABLE).select("extract_id", "status"),
            [(3, "bad_value")],
        )


def test_parse_json_object_accepts_only_a_single_valid_object(spark):
    def is_json_object(text: str) -> bool:
        try:
            return isinstance(json.loads(text, parse_constant=int), dict)
        except ValueError:
            return False

    rng = random.Random(5)
    valid_json = '{"a": 1.5, "b": [true, {"c": "x"}], "d": null}'
    tokens = [
        "",
        "",
        " ",
        ",",
        "]",
        "}",
        "{",
        "[",
        '"',
        ":",
        "0",
        "\\",
        "\t",
        "NaN",
        "{}",
        "/**/",
        "}]}",
    ]
    texts = []
    for _ in range(3_000):
        pos = rng.randrange(len(valid_json) + 1)
        texts.append(
            valid_json[:pos]
            + "".join(rng.choices(tokens, k=2))
            + valid_json[pos + rng.choice([0, 1, 60]) :]
        )
    parsed_df = create_local_df(
        spark, [(text,) for text in texts], "text string"
    ).select("text", parse_json_object(F.col("text"), ["a", "d"]).isNotNull())
    assert_same_rows(parsed_df, [(text, is_json_object(text)) for text in texts])
