"""Approximate metrics for monitoring between maintenance runs, computed from bounded-size sketches."""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakesteward.config import REPORT_KEY
from lakesteward.functions.names import top_folder
from lakesteward.functions.times import month_start
from lakesteward.functions.values import all_not_null

# 2^14 HyperLogLog registers take 8 KB and give a standard error of 0.8%.
_REGISTER_BITS = 14

# A quantile's rank error is at most the row count divided by this value.
_QUANTILE_ACCURACY = 2_000

# Per-partition sketches are large, so pre-merge them into this many groups to avoid sending them all to one task.
_SKETCH_MERGERS = 256


def _distinct_sketch(*columns: str) -> Column:
    # Hash first, because the sketch takes a single column and ignores empty strings.
    return F.hll_sketch_agg(
        F.when(all_not_null(*columns), F.xxhash64(*columns)), _REGISTER_BITS
    )


def approx_duplicate_report(table: DataFrame) -> DataFrame:
    """Return one row estimating the table's distinct reports, distinct keys and the log's duplicate count."""
    row_count = F.count("*")
    return table.agg(
        row_count.alias("total_rows"),
        F.least(F.hll_sketch_estimate(_distinct_sketch("hash")), row_count).alias(
            "distinct_hashes"
        ),
        F.least(F.hll_sketch_estimate(_distinct_sketch(*REPORT_KEY)), row_count).alias(
            "distinct_keys"
        ),
    ).withColumn("duplicates_found", F.col("total_rows") - F.col("distinct_hashes"))


def monthly_summaries(ledger: DataFrame) -> DataFrame:
    """Aggregate the ledger by registration month into a row count and a mergeable HLL sketch of file hashes."""
    return (
        ledger.where(all_not_null("file_hash", "processed_at"))
        .groupBy(month_start(F.col("processed_at")).alias("month_start"))
        .agg(
            F.count("*").alias("entries"),
            _distinct_sketch("file_hash").alias("digests"),
        )
    )


def merge_summaries(summaries: DataFrame) -> DataFrame:
    """Merge the summaries into one row per month."""
    return summaries.groupBy("month_start").agg(
        F.sum("entries").alias("entries"), F.hll_union_agg("digests").alias("digests")
    )


def ledger_growth(summaries: DataFrame) -> DataFrame:
    """Estimate monthly and cumulative distinct file counts. The unpartitioned window has only one row per month."""
    cumulative_sketch = F.hll_union_agg("digests").over(Window.orderBy("month_start"))
    return summaries.select(
        "month_start",
        "entries",
        F.hll_sketch_estimate("digests").alias("distinct_files"),
        F.hll_sketch_estimate(cumulative_sketch).alias("files_to_date"),
    )


def approx_size_quantiles(manifest: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile object size for each top-level folder."""
    percentiles = (50, 90, 99)
    sizes = F.percentile_approx(
        "size_bytes",
        [percentile / 100 for percentile in percentiles],
        _QUANTILE_ACCURACY,
    )
    return (
        manifest.where(all_not_null("size_bytes"))
        .groupBy(top_folder(F.col("name")).alias("prefix"))
        .agg(
            F.count("*").alias("sized_objects"),
            *(
                sizes[index].alias(f"p{percentile}_bytes")
                for index, percentile in enumerate(percentiles)
            ),
        )
    )


def approx_hot_documents(table: DataFrame, share: float = 0.01) -> DataFrame:
    """Return the reports that account for at least `share` of the rows. May include some just below the threshold."""
    cutoff = 0.75 * share
    # This many counters keeps the error in a report's row count below a tenth of the threshold.
    num_counters = ceil(40 / share)
    sketch = F.call_function(
        "approx_top_k_accumulate", F.col("hash"), F.lit(num_counters)
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), F.lit(num_counters)
    )
    top_k = F.call_function(
        "approx_top_k_estimate", merged_sketch, F.lit(ceil(1 / cutoff) * 2)
    )
    return (
        table.where(all_not_null("hash"))
        .withColumn("merger", F.spark_partition_id() % _SKETCH_MERGERS)
        .groupBy("merger")
        .agg(sketch.alias("sketch"), F.count("*").alias("rows"))
        # Group by a constant, because Spark can't combine an empty set of sketches.
        .groupBy(F.lit(True))
        .agg(top_k.alias("top"), F.sum("rows").alias("hashed_rows"))
        .select(F.inline("top").alias("hash", "estimated_rows"), "hashed_rows")
        .where(F.col("estimated_rows") >= F.col("hashed_rows") * cutoff)
    )
