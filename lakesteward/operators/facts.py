"""Build one current fact row per company and fiscal year, across all reports and versions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakesteward.frames import union_by_name
from lakesteward.functions.names import company_key
from lakesteward.functions.times import EPOCH, timestamp_literal
from lakesteward.functions.values import (
    all_not_null,
    is_valid_measure,
    nulls_last_sort_keys,
)


def company_year_facts(
    financials: DataFrame, environmental: DataFrame, social: DataFrame
) -> DataFrame:
    """Return the latest valid revenue, emissions and headcount, with carbon intensity and year-over-year trend."""
    common_columns = ("company", "year", "processed_at")
    metrics = union_by_name(
        [
            financials.select(*common_columns, "revenue", "currency"),
            environmental.select(*common_columns, "carbon_emissions"),
            social.select(*common_columns, "headcount"),
        ]
    )
    facts = (
        metrics.where(all_not_null("company", "year"))
        .groupBy(company_key(F.col("company")).alias("company_key"), "year")
        .agg(
            _latest_revenue().alias("sales"),
            _latest_valid_value("carbon_emissions").alias("carbon_emissions"),
            _latest_valid_value("headcount").alias("headcount"),
        )
        .select(
            "company_key",
            "year",
            "sales.revenue",
            "sales.currency",
            "carbon_emissions",
            "headcount",
        )
    )
    # The aggregation above guarantees one row per company and year.
    previous_row = F.lag(F.struct("year", "carbon_emissions")).over(
        Window.partitionBy("company_key").orderBy("year")
    )
    prior_year_emissions = F.when(
        previous_row["year"] + 1 == F.col("year"), previous_row["carbon_emissions"]
    )
    emissions = F.col("carbon_emissions")
    return facts.withColumns(
        {
            "carbon_intensity": _safe_ratio(emissions, F.col("revenue")),
            "carbon_trend": _safe_ratio(emissions, prior_year_emissions),
        }
    )


def _latest_valid_value(measure: str) -> Column:
    """Aggregate to the most recently loaded valid value, breaking ties by the largest value."""
    return F.max(
        F.when(is_valid_measure(F.col(measure)), F.struct("processed_at", measure))
    )[measure]


def _latest_revenue() -> Column:
    """Aggregate revenue like `_latest_valid_value`, with its currency. Break remaining ties by currency, ascending."""
    age = timestamp_literal(EPOCH) - F.col("processed_at")
    sort_key = F.struct(
        age.isNull(),
        age,
        -F.col("revenue"),
        *nulls_last_sort_keys("currency"),
        "revenue",
    )
    return F.min(F.when(is_valid_measure(F.col("revenue")), sort_key))


def _safe_ratio(value: Column, divisor: Column) -> Column:
    return F.when(divisor > 0, F.try_divide(value, divisor))
