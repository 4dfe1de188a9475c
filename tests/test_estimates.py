"""Test that sketches stay within their error bounds and models beat their baselines on held-out data."""

from __future__ import annotations

import math
from statistics import median

import pytest
from pyspark.sql import functions as F

from lakesteward import schemas
from lakesteward.config import TABLE_CLASSES
from lakesteward.frames import create_local_df
from lakesteward.models.emissions import EmissionsModel, get_latest_report_metrics
from lakesteward.models.sensitivity import SensitivityModel, extract_column_sets
from lakesteward.operators import sketches
from lakesteward.plans import summaries, training
from lakesteward.queries import estimates
from lakesteward.queries.inputs import read_combined_ledgers, open_warehouse, read
from tests.comparison import assert_same_rows, connect


@pytest.fixture(params=["medium_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def approx_count(count: int):
    return pytest.approx(count, rel=0.05, abs=2)


def test_incremental_monthly_update_matches_full_recompute(
    spark, medium_dir, warehouse
):
    ledger_df = read_combined_ledgers(spark, medium_dir)
    is_recent = F.col("processed_at") >= "2026-02-01"
    is_incremental = is_recent | (F.col("file_hash") < "1")
    summaries.rebuild_monthly_summaries(warehouse, ledger_df.where(~is_incremental))
    for _ in range(2):
        monthly_df = summaries.update_monthly_summaries(
            warehouse, ledger_df.where(is_incremental), "march"
        )
    recomputed_rows = estimates.approx_ledger_growth(spark, medium_dir).collect()
    expected = [
        (month, entries, approx_count(files), approx_count(cumulative))
        for month, entries, files, cumulative in sorted(recomputed_rows)
    ]
    assert sorted(sketches.ledger_growth(monthly_df).collect()) == expected


def test_hot_documents_are_detected_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = F.col("id") % 1_000
    report_hash = (
        F.when(bucket < 10, "hot")
        .when(bucket < 14, "warm")
        .otherwise(F.col("id").cast("string"))
    )
    hot_documents = sketches.approx_hot_documents(
        spark.range(500_000).select(report_hash.alias("hash"))
    ).collect()
    assert hot_documents == [("hot", pytest.approx(5_000, abs=2_500), 500_000)]


def test_large_ledger_bloom_filter_is_compact_with_few_false_positives(
    spark, warehouse
):
    files_df = spark.range(200_000).withColumn(
        "file_hash", F.sha2(F.col("id").cast("string"), 256)
    )
    warehouse.table(schemas.LEDGER_TABLE).append(files_df.where("id < 100000"))
    summaries.build_ledger_filter(warehouse)
    candidates_df = summaries.screen_against_ledger(warehouse, files_df).where(
        "maybe_known"
    )
    assert candidates_df.where("id < 100000").count() == 100_000
    assert candidates_df.where("id >= 100000").count() < 500
    assert (
        warehouse.table(summaries.BLOOM_FILTER_TABLE)
        .data_files()
        .groupBy()
        .sum("length")
        .first()[0]
        < 5 * 100_000
    )


def test_emissions_model_beats_median_baseline_and_reloads(spark, medium_dir, tmp_path):
    result_df = estimates.impute_emissions(spark, medium_dir, str(tmp_path))
    reported = result_df.dropna().collect()
    held_out = [row for row in reported if row["held_out"]]
    baseline = median(row["reported"] for row in reported if not row["held_out"])
    error = median(abs(row["estimate"] / row["reported"] - 1) for row in held_out)
    assert len(held_out) >= 100
    assert error <= median(abs(baseline / row["reported"] - 1) for row in held_out) / 2

    warehouse = open_warehouse(spark, medium_dir, str(tmp_path))
    assert warehouse.read(training.EMISSIONS_ERROR_TABLE).first() == (
        len(held_out),
        pytest.approx(error, abs=0.002),
    )
    model = EmissionsModel.load(warehouse.table(training.EMISSIONS_MODEL_TABLE))
    assert_same_rows(
        model.estimate(
            get_latest_report_metrics(warehouse.read("environmental"))
        ).select(result_df.columns),
        result_df,
    )


def test_estimates_are_independent_of_held_out_values_and_row_order(
    spark, medium_dir, warehouse
):
    carbon = F.when(F.col("hash").rlike("[012]$"), 7.0).otherwise(
        F.col("carbon_emissions")
    )
    modified_df = (
        read(spark, medium_dir, "environmental")
        .withColumn("carbon_emissions", carbon)
        .repartition(5)
    )
    warehouse.table("environmental").replace(modified_df)
    results = (
        training.train_emissions_model(warehouse),
        estimates.impute_emissions(spark, medium_dir),
    )
    actual, expected = (
        sorted(df.select("hash", "year", "estimate").collect()) for df in results
    )
    assert actual == expected


@pytest.mark.parametrize(
    ("carbon_by_report", "estimated"),
    [
        ({"a0": 5.0, "b": -1.0}, False),
        ({"a": 5.0, "b": None}, True),
        ({"a": 1e-300, "b": 1e300}, True),
    ],
)
def test_emissions_model_with_minimal_training_data(
    spark, warehouse, carbon_by_report, estimated
):
    rows = [
        (report, 2024, None, carbon, 20.0, None, None, None, None)
        for report, carbon in carbon_by_report.items()
    ]
    warehouse.table("environmental").replace(
        create_local_df(spark, rows, schemas.ENVIRONMENTAL)
    )
    predictions = [
        row["estimate"] for row in training.train_emissions_model(warehouse).collect()
    ]
    assert [value is not None and 0 < value < math.inf for value in predictions] == [
        estimated
    ] * 2


def test_sensitivity_model_classifies_unseen_schemas_of_held_out_tables(
    spark, medium_dir, warehouse
):
    tables_df = extract_column_sets(
        read(spark, medium_dir, "table_metadata"), TABLE_CLASSES
    )
    labelled_df = tables_df.where("label IS NOT NULL AND size(fields) > 0")
    is_held_out = F.xxhash64("table_id") % 3 == 0
    SensitivityModel.fit(labelled_df.where(~is_held_out)).save(warehouse.table("model"))
    test_df = labelled_df.where(is_held_out).withColumn(
        "fields", F.array_append("fields", "a column no table has")
    )
    predictions_df = SensitivityModel.load(warehouse.table("model")).suggest(
        test_df.withColumn("label", F.lit(None))
    )
    is_correct = (F.col("suggested") == F.col("label")).cast("int")
    accuracy = dict(
        predictions_df.join(test_df, "table_id")
        .groupBy("label")
        .agg(F.avg(is_correct))
        .collect()
    )
    assert accuracy["PUBLIC"] >= 0.95 and accuracy["INTERNAL"] >= 0.95


@pytest.mark.parametrize(
    ("known_fields", "suggested"), [(["hash"], "PUBLIC"), ([], None)]
)
def test_sensitivity_model_with_minimal_training_data(spark, known_fields, suggested):
    rows = [("a", known_fields, "PUBLIC"), ("b", ["other"], None)]
    tables_df = create_local_df(
        spark, rows, "table_id string, fields array<string>, label string"
    )
    assert (
        SensitivityModel.fit(tables_df).suggest(tables_df).first()["suggested"]
        == suggested
    )
