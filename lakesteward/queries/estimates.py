"""Approximate queries: sketches for low-cost monitoring, and model predictions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lakesteward.frames import transform_tables
from lakesteward.models.volume import forecast_volume
from lakesteward.operators import sketches
from lakesteward.plans import summaries, training
from lakesteward.queries.inputs import (
    AS_OF,
    read_combined_ledgers,
    incoming_fingerprints,
    open_warehouse,
    read,
    read_all,
)


def approx_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct report count and duplicate count of each metric table."""
    return transform_tables(read_all(spark, data_dir), sketches.approx_duplicate_report)


def approx_ledger_growth(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate monthly and cumulative counts of distinct registered files from stored monthly summaries."""
    warehouse = open_warehouse(spark, data_dir, out_dir)
    return sketches.ledger_growth(
        summaries.rebuild_monthly_summaries(
            warehouse, read_combined_ledgers(spark, data_dir)
        )
    )


def approx_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate object size quantiles for each top-level folder."""
    return sketches.approx_size_quantiles(read(spark, data_dir, "lake_objects"))


def approx_known_file_screen(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flag whether each incoming report may already be in the ledger, using a stored Bloom filter."""
    warehouse = open_warehouse(spark, data_dir, out_dir)
    summaries.build_ledger_filter(warehouse)
    return summaries.screen_against_ledger(
        warehouse, incoming_fingerprints(spark, data_dir)
    )


def approx_hot_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: reports that account for roughly 1% or more of a metric table's rows."""
    return transform_tables(read_all(spark, data_dir), sketches.approx_hot_documents)


def impute_emissions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict carbon emissions for every report and year with reported energy use."""
    predictions = training.train_emissions_model(
        open_warehouse(spark, data_dir, out_dir)
    )
    return predictions.select("hash", "year", "reported", "held_out", "estimate")


def suggest_classification(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict a sensitivity class for each table that no rule covers, training on the classified tables' columns."""
    return training.train_sensitivity_model(open_warehouse(spark, data_dir, out_dir))


def forecast_ingestion_volume(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Forecast the number of files registered per company in each of the next four weeks."""
    return forecast_volume(read(spark, data_dir, "company_ledgers"), as_of)
