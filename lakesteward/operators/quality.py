"""Data quality checks and profiling for the metric tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakesteward.config import REPORT_KEY
from lakesteward.frames import union_by_name
from lakesteward.functions.names import company_key
from lakesteward.functions.times import as_utc, days, timestamp_literal
from lakesteward.functions.values import (
    UNAVAILABLE,
    all_not_null,
    is_positive,
    is_valid_measure,
    pack_digest,
)
from lakesteward.operators.ordered import exact_quantiles
from lakesteward.operators.skew import HotKeys, lookup
from lakesteward.sources.scratch import materialize


def is_recent_year(year: Column, as_of: datetime, lag_years: int = 1) -> Column:
    """Check whether a fiscal year is recent, allowing a lag because reports are published the following year."""
    return year >= as_utc(as_of).year - lag_years


def quality_gates(
    fiscal_years: DataFrame, as_of: datetime, year_col: str = "year", lag_years: int = 1
) -> DataFrame:
    """Run the two pre-maintenance checks: at least one fiscal year is recent, and at least one is non-null."""
    checks = {
        "fiscalyear_freshness": is_recent_year(F.col(year_col), as_of, lag_years),
        "no_critical_nulls": F.col(year_col).isNotNull(),
    }
    return (
        fiscal_years.agg(
            *(F.count_if(condition).alias(name) for name, condition in checks.items())
        )
        .unpivot([], list(checks), "check_name", "matching_rows")
        .withColumn("passed", F.col("matching_rows") > 0)
    )


def check_not_null(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count null and non-null values per column.

    `passed` requires at least one non-null value; `passed_strict` also requires no nulls.
    """
    counts = [
        F.struct(
            F.lit(column).alias("column_name"),
            F.count(column).alias("non_null_rows"),
            F.count_if(F.col(column).isNull()).alias("null_rows"),
        )
        for column in columns
    ]
    passed = F.col("non_null_rows") > 0
    return (
        table.agg(F.array(*counts).alias("counts"))
        .select(F.inline("counts"))
        .withColumns(
            {"passed": passed, "passed_strict": passed & (F.col("null_rows") == 0)}
        )
    )


def load_health(table: DataFrame, as_of: datetime, recent_days: int = 7) -> DataFrame:
    """Summarize row count, last load time and freshness in one row. Future timestamps count as undated."""
    loaded_at = F.when(
        F.col("processed_at") <= timestamp_literal(as_of), F.col("processed_at")
    )
    return table.agg(
        F.count("*").alias("row_count"),
        F.max(loaded_at).alias("last_processed_at"),
        F.count_if(loaded_at >= timestamp_literal(as_of) - days(recent_days)).alias(
            "recent_rows"
        ),
        F.count_if(loaded_at.isNull()).alias("undated_rows"),
    ).withColumn("fresh", F.col("recent_rows") > 0)


def count_duplicates(table: DataFrame, key: str = "hash") -> DataFrame:
    """Return one row with the maintenance log's `duplicates_found` count. Zero guarantees no duplicate rows.

    The count is total rows minus distinct non-null keys, so it includes additional years and real revisions.
    """
    [(_, key_type)] = table.select(key).dtypes
    key_expr = pack_digest(F.col(key)) if key_type == "string" else F.col(key)
    return table.agg(
        (F.count("*") - F.count_distinct(key_expr)).alias("duplicates_found")
    )


def duplicate_report(table: DataFrame, key: str = "hash") -> DataFrame:
    """Return one row comparing the maintenance log's duplicate count with the number of exact duplicate rows."""
    distinct_rows = table.groupBy(*table.columns).agg(F.count("*").alias("_copies"))
    total = F.coalesce(F.sum("_copies"), F.lit(0))
    return distinct_rows.agg(
        total.alias("total_rows"),
        (total - F.count_distinct(key)).alias("duplicates_found"),
        (total - F.count("*")).alias("removable_rows"),
    )


def measure_profile(table: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Profile each measure by fiscal year: null and unavailable counts, and the min, max and mean of valid values."""

    def build_profile(measure: str) -> Column:
        value = F.col(measure)
        valid_value = F.when(is_valid_measure(value), value.cast("double"))
        return F.struct(
            F.lit(measure).alias("measure"),
            F.col("year"),
            F.count("*").alias("total_rows"),
            F.count_if(value.isNull()).alias("null_rows"),
            F.count_if(value == UNAVAILABLE).alias("unavailable_rows"),
            F.count(valid_value).alias("usable_rows"),
            F.min(valid_value).alias("min_value"),
            F.max(valid_value).alias("max_value"),
            F.avg(valid_value).alias("mean_value"),
        )

    return (
        table.groupBy("year")
        .agg(F.array(*map(build_profile, measures)).alias("profiles"))
        .select(F.inline("profiles"))
    )


def fiscal_year_coverage(
    fiscal_years: DataFrame, company_ledgers: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the fiscal year range, missing year count and freshness result for each company with metrics or files."""
    first_year = F.min("year")
    last_year = F.max("year")
    year_count = F.count("year")
    return (
        union_by_name(
            [fiscal_years.select("company", "year"), company_ledgers.select("company")]
        )
        .where(all_not_null("company"))
        .select(company_key(F.col("company")).alias("company_key"), "year")
        .distinct()
        .groupBy("company_key")
        .agg(
            year_count.alias("years_present"),
            first_year.alias("first_year"),
            last_year.alias("last_year"),
            F.coalesce(last_year - first_year - year_count + 1, F.lit(0)).alias(
                "missing_years"
            ),
            F.coalesce(is_recent_year(last_year, as_of), F.lit(False)).alias("passed"),
        )
    )


def verify_figures(stated: DataFrame, table: DataFrame, measure: str) -> DataFrame:
    """Compare each value `stated` in a report's text with the latest valid value for the same key in `table`.

    `status` is `confirmed`, `superseded` (only an older version matches), `contradicted` or `not_loaded`.
    """
    loaded_values = (
        table.where(all_not_null(*REPORT_KEY) & is_valid_measure(F.col(measure)))
        .groupBy(*REPORT_KEY, F.col(measure).alias("value"))
        .agg(
            F.max("processed_at").alias("processed_at"), F.lit(True).alias("is_loaded")
        )
    )
    stated_values = stated.where(all_not_null(measure)).select(
        *REPORT_KEY, F.col(measure).alias("value"), F.lit(True).alias("is_stated")
    )
    status = (
        F.when(F.col("loaded_value").isNull(), "not_loaded")
        .when(F.col("loaded_value") == F.col("stated_value"), "confirmed")
        .when(F.col("ever_agreed"), "superseded")
        .otherwise("contradicted")
    )
    return (
        loaded_values.join(stated_values, [*REPORT_KEY, "value"], "full")
        .groupBy(F.lit(measure).alias("measure"), *REPORT_KEY)
        .agg(
            F.max(F.when(F.col("is_stated"), F.col("value"))).alias("stated_value"),
            F.max(F.when(F.col("is_loaded"), F.struct("processed_at", "value")))[
                "value"
            ].alias("loaded_value"),
            F.bool_or(F.col("is_stated") & F.col("is_loaded")).alias("ever_agreed"),
        )
        .where(all_not_null("stated_value"))
        .withColumn("status", status)
        .drop("ever_agreed")
    )


def flag_unit_errors(
    table: DataFrame, measure: str, factor: float = 100, min_rows: int = 3
) -> DataFrame:
    """Return distinct rows whose value is more than `factor` times above or below their company-year median.

    Only groups whose max/min ratio exceeds `factor` can have outliers, so others are dropped before computing medians.
    """
    value = F.col(measure)
    median = F.col("median_value")
    keys = ["company_key", "year"]
    valid_rows = table.where(
        all_not_null("company", "year") & is_positive(value)
    ).withColumn("company_key", company_key(F.col("company")))
    ranges = valid_rows.groupBy(*keys).agg(
        (F.max(value) > F.min(value) * factor).alias("is_wide")
    )
    hot_keys = HotKeys.of(valid_rows, keys)
    candidates = lookup(
        valid_rows,
        materialize(ranges.where("is_wide").select(*keys)),
        keys,
        "left_semi",
        hot_keys,
    )
    deduplicated = materialize(
        candidates.distinct().select(*keys, "hash", "processed_at", measure)
    )
    medians = exact_quantiles(
        deduplicated, keys, measure, {"median_value": Fraction(1, 2)}, hot_keys
    )
    with_medians = lookup(
        deduplicated,
        medians.where(F.col("n") >= min_rows).drop("n"),
        keys,
        "inner",
        hot_keys,
    )
    return with_medians.where((value > median * factor) | (value * factor < median))
