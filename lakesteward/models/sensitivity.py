"""Predict a table's sensitivity class from its column names.

If a table's column set exactly matches that of any classified tables, it gets their majority class. Otherwise it is
scored by naive Bayes over its individual columns.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakesteward.functions.rules import lookup_sensitivity
from lakesteward.operators.catalog import normalize_fields
from lakesteward.operators.skew import lookup
from lakesteward.sources.warehouse import Table

_FEATURE_KEY = ("kind", "evidence")


def extract_column_sets(metadata: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Return each table's sorted, distinct, lowercase column names as `fields`, and its `label` if a rule matches."""
    fields = F.sort_array(
        F.array_distinct(normalize_fields(F.col("schema_columns"))["name"])
    )
    return metadata.select(
        "table_id",
        fields.alias("fields"),
        lookup_sensitivity(F.col("name"), rules).alias("label"),
    )


@dataclass(frozen=True)
class SensitivityModel:
    """Log odds of INTERNAL versus PUBLIC: a `prior` (None without training data) and per-feature `weights`."""

    prior: float | None
    weights: DataFrame

    @classmethod
    def fit(cls, tables: DataFrame) -> SensitivityModel:
        """Train on the labelled rows from `extract_column_sets`."""
        labelled = tables.where(
            F.col("label").isin("INTERNAL", "PUBLIC") & (F.size("fields") > 0)
        )
        count_exprs = [
            F.count_if(F.col("label") == label).alias(label.lower())
            for label in ("INTERNAL", "PUBLIC")
        ]
        total_internal, total_public = labelled.agg(*count_exprs).first()
        prior = (
            log((total_internal + 0.5) / (total_public + 0.5))
            if total_internal + total_public
            else None
        )

        internal = F.col("internal")
        public = F.col("public")
        # Smooth towards the pooled rate so that rare columns don't bias the score against the majority class.
        pooled_rate = F.try_divide(
            internal + public, F.lit(total_internal + total_public)
        )
        field_odds = ((internal + pooled_rate) / (total_internal + 1)) / (
            (public + pooled_rate) / (total_public + 1)
        )
        odds = F.when(F.col("kind") == "field", field_odds).otherwise(
            (internal + 0.5) / (public + 0.5)
        )
        counts = (
            labelled.select("label", _explode_features())
            .groupBy(*_FEATURE_KEY)
            .agg(*count_exprs)
        )
        # Decimal sums are order-independent, so identical column sets get identical scores.
        return cls(
            prior,
            counts.select(
                *_FEATURE_KEY, F.log(odds).cast("decimal(8,5)").alias("log_odds")
            ),
        )

    @classmethod
    def load(cls, table: Table) -> SensitivityModel:
        return cls(table.last_note("prior"), table.read())

    def save(self, table: Table) -> SensitivityModel:
        """Save the model to `table` and return a copy backed by the saved data."""
        return SensitivityModel(
            self.prior, table.replace(self.weights, prior=self.prior)
        )

    def suggest(self, tables: DataFrame) -> DataFrame:
        """Return the `suggested` class and its `confidence` for each unlabelled table.

        Both are null if the table has no columns or the model had no training data.
        """

        def sum_log_odds(kind: str) -> Column:
            return F.sum(F.when(F.col("kind") == kind, F.col("log_odds"))).cast(
                "double"
            )

        unlabelled = tables.where(F.col("label").isNull())
        features = (
            unlabelled.select("fields")
            .where(F.size("fields") > 0)
            .distinct()
            .select("fields", _explode_features())
        )
        log_odds = F.coalesce(
            sum_log_odds("schema"),
            F.lit(self.prior) + F.coalesce(sum_log_odds("field"), F.lit(0.0)),
        )
        scores = (
            lookup(features, self.weights, _FEATURE_KEY)
            .groupBy("fields")
            .agg(log_odds.alias("score"))
        )
        score = F.col("score")
        return lookup(unlabelled, scores, ["fields"]).select(
            "table_id",
            F.when(score >= 0, "INTERNAL").when(score < 0, "PUBLIC").alias("suggested"),
            (1 / (1 + F.exp(-F.abs(score)))).alias("confidence"),
        )


def _explode_features() -> Column:
    """Explode `fields` into one feature row for the whole schema and one per field."""

    def build_feature(kind: str, value: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), value.alias("evidence"))

    schema_feature = build_feature("schema", F.sha2(F.to_json("fields"), 256))
    return F.inline(
        F.concat(
            F.array(schema_feature),
            F.transform("fields", lambda name: build_feature("field", name)),
        )
    )
