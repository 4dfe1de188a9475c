"""Forecast how many files each company will register."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakesteward.functions.times import (
    WEEK_SECONDS,
    as_utc,
    timestamp_literal,
    periods_between,
)

_EPSILON = 1e-6


def forecast_volume(
    ledgers: DataFrame,
    as_of: datetime,
    lookback_weeks: int = 52,
    horizon_weeks: int = 4,
) -> DataFrame:
    """Forecast each company's weekly distinct file count from a least-squares linear trend.

    All companies share the same lookback window and empty weeks contribute zero, so the fit needs only two sums.
    """
    week = periods_between(
        timestamp_literal(as_of), F.col("processed_at"), WEEK_SECONDS
    )
    is_observed = week.between(-lookback_weeks, -1) & F.col("file_hash").isNotNull()
    mean_week = -(lookback_weeks + 1) / 2
    week_sum_of_squares = lookback_weeks * (lookback_weeks**2 - 1) / 12
    trends = (
        ledgers.select(
            "company",
            F.when(is_observed, week).alias("week"),
            F.when(is_observed, F.col("file_hash")),
        )
        .distinct()
        .groupBy("company")
        .agg(
            F.count("week").alias("observed_files"),
            (
                F.coalesce(F.sum(F.col("week") - mean_week), F.lit(0.0))
                / week_sum_of_squares
            ).alias("slope"),
        )
    )
    forecast = F.col("observed_files") / lookback_weeks + F.col("slope") * (
        F.col("week") - mean_week
    )
    return trends.withColumn(
        "week", F.explode(F.lit(list(range(horizon_weeks))))
    ).select(
        "company",
        F.date_add(F.lit(as_utc(as_of).date()), F.col("week") * 7).alias("week_start"),
        "observed_files",
        F.when(forecast < _EPSILON, 0.0).otherwise(forecast).alias("expected_files"),
    )
