"""Estimate a report's carbon emissions from its other environmental metrics.

Emissions are nearly proportional to energy use, so the model predicts log intensity (tonnes per MWh) using ridge
regression on the other metrics, plus a per-company offset that accounts for its energy mix.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import log

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakesteward.config import REPORT_KEY
from lakesteward.frames import create_local_df
from lakesteward.functions.names import company_key
from lakesteward.functions.values import all_not_null, is_positive
from lakesteward.operators.skew import lookup
from lakesteward.sources.warehouse import Table

# Reports whose hash ends in one of these digits are held out from training for evaluation.
HELD_OUT_HASH_SUFFIXES = ("0", "1", "2")

# Intensities that differ from the median by this factor or more are treated as unit errors and excluded from the fit.
_OUTLIER_FACTOR = 30

# exp() neither overflows nor underflows within this bound.
_MAX_EXPONENT = 700.0


def get_latest_report_metrics(environmental: DataFrame) -> DataFrame:
    """Return the latest valid value of each metric per report and year, with a `held_out` flag.

    Keys without a valid energy value are dropped.
    """

    def get_latest_valid(value: Column, is_valid: Column) -> Column:
        return F.max(F.when(is_valid, F.struct("processed_at", value.alias("value"))))[
            "value"
        ]

    carbon, energy, water, renewable = map(
        F.col, ("carbon_emissions", "energy_mwh", "water_m3", "renewable_pct")
    )
    return (
        environmental.where(all_not_null(*REPORT_KEY))
        .groupBy(*REPORT_KEY)
        .agg(
            get_latest_valid(carbon, is_positive(carbon)).alias("reported"),
            get_latest_valid(energy, is_positive(energy)).alias("energy_mwh"),
            get_latest_valid(water, is_positive(water)).alias("water_m3"),
            get_latest_valid(renewable, renewable.between(0, 100)).alias(
                "renewable_pct"
            ),
            get_latest_valid(
                company_key(F.col("company")), all_not_null("company")
            ).alias("company_key"),
        )
        .where(all_not_null("energy_mwh"))
        .withColumn("held_out", F.right("hash", F.lit(1)).isin(*HELD_OUT_HASH_SUFFIXES))
    )


@dataclass(frozen=True)
class EmissionsModel:
    """A ridge regression model of log emissions intensity with per-company offsets.

    `weights` holds the intercept followed by one coefficient per feature, or is empty if there was no training data.
    """

    weights: list[float]
    company_offsets: DataFrame

    @classmethod
    def fit(cls, metrics: DataFrame) -> EmissionsModel:
        """Train on the rows from `get_latest_report_metrics` that have a reported value and aren't held out."""
        training = metrics.where(
            all_not_null("reported") & ~F.col("held_out")
        ).withColumn("label", F.log("reported") - F.log("energy_mwh"))
        median_label = training.agg(_binned_median("label")).first()[0]
        if median_label is None:
            return cls(
                [],
                create_local_df(
                    metrics.sparkSession, [], "company_key string, offset double"
                ),
            )

        inliers = training.where(
            F.abs(F.col("label") - median_label) < log(_OUTLIER_FACTOR)
        )
        examples = inliers.select(
            "label", array_to_vector(F.array(*_build_features())).alias("features")
        )
        model = LinearRegression(solver="normal", regParam=0.01).fit(examples)
        # Round off floating-point noise caused by the nondeterministic order of partial aggregation.
        weights = [
            round(float(weight), 6) for weight in (model.intercept, *model.coefficients)
        ]

        residuals = inliers.withColumn(
            "residual", F.col("label") - _predict_log_intensity(weights)
        )
        shrinkage = F.count("*") / (F.count("*") + 1)
        offsets = residuals.groupBy("company_key").agg(
            (_binned_median("residual") * shrinkage).alias("offset")
        )
        return cls(weights, offsets.where(all_not_null("company_key")))

    @classmethod
    def load(cls, table: Table) -> EmissionsModel:
        return cls(table.last_note("weights"), table.read())

    def save(self, table: Table) -> EmissionsModel:
        """Save the model to `table` and return a copy backed by the saved data."""
        return EmissionsModel(
            self.weights, table.replace(self.company_offsets, weights=self.weights)
        )

    def estimate(self, metrics: DataFrame) -> DataFrame:
        """Add an `estimate` column, in tonnes, to the output of `get_latest_report_metrics`."""
        if not self.weights:
            return metrics.withColumn("estimate", F.lit(None).cast("double"))
        exponent = (
            F.log("energy_mwh")
            + _predict_log_intensity(self.weights)
            + F.coalesce("offset", F.lit(0.0))
        )
        estimate = F.exp(
            F.least(F.greatest(exponent, F.lit(-_MAX_EXPONENT)), F.lit(_MAX_EXPONENT))
        )
        return (
            lookup(metrics, self.company_offsets, ["company_key"])
            .withColumn("estimate", estimate)
            .drop("offset")
        )


def compute_held_out_error(estimates: DataFrame) -> DataFrame:
    """Return one row with the count and median relative error of held-out keys that have a reported value."""
    log_error = F.log1p(F.abs(F.col("estimate") / F.col("reported") - 1))
    errors = estimates.where(all_not_null("reported") & F.col("held_out")).select(
        log_error.alias("log_error")
    )
    return errors.agg(
        F.count("*").alias("held_out_keys"),
        F.expm1(_binned_median("log_error")).alias("median_relative_error"),
    )


def _build_features() -> list[Column]:
    log_water_per_mwh = F.log("water_m3") - F.log("energy_mwh")
    features = [F.log("energy_mwh")]
    for nullable_feature in (log_water_per_mwh, F.col("renewable_pct") / 100):
        features += [
            F.coalesce(nullable_feature, F.lit(0.0)),
            nullable_feature.isNull().cast("double"),
        ]
    return features


def _predict_log_intensity(weights: list[float]) -> Column:
    intercept, *coefs = weights
    return sum(
        (
            feature * coef
            for feature, coef in zip(_build_features(), coefs, strict=True)
        ),
        F.lit(intercept),
    )


def _binned_median(log_col: str) -> Column:
    """Return the lower median of a log-scale column, rounded to three decimals.

    Rounded logarithms have low cardinality, so the aggregation buffer stays small.
    """
    return F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY round({log_col}, 3))")
