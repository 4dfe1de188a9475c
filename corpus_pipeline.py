"""Corpus pipeline: quality filtering, boilerplate removal, near-deduplication, decontamination and tokenization.

Each stage takes (spark, docs, sf_dir), where `sf_dir` contains `documents.parquet` and `benchmark.parquet`. Every
stage except the last preserves its input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesteward.llm.boilerplate import remove_boilerplate
from lakesteward.llm.decontamination import drop_contaminated, find_contamination
from lakesteward.llm.near_duplicates import DEFAULT_SIMILARITY, drop_near_duplicates
from lakesteward.llm.quality import apply_quality_rules
from lakesteward.llm.queries import documents, tokenize
from lakesteward.llm.tables import workspace
from lakesteward.sources.scratch import materialize_in_parent_scope, materialize


def _pack_passthrough_columns(docs: DataFrame, *required_cols: str) -> DataFrame:
    """Select `required_cols` and pack the other columns into a struct so result columns cannot overwrite them."""
    passthrough_cols = (
        F.col("`{}`".format(name.replace("`", "``")))
        for name in docs.columns
        if name not in required_cols
    )
    return docs.select(*required_cols, F.struct(*passthrough_cols).alias("others"))


def _unpack_passthrough_columns(result_df: DataFrame, docs: DataFrame) -> DataFrame:
    """Restore the columns of `docs` from a result computed on `_pack_passthrough_columns(docs)`."""
    passthrough_cols = result_df.schema["others"].dataType.names
    return result_df.select(
        *(
            F.col("others")[name].alias(name) if name in passthrough_cols else name
            for name in docs.columns
        )
    )


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return _unpack_passthrough_columns(
        apply_quality_rules(_pack_passthrough_columns(docs, "text")).where("kept"), docs
    )


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources, drop boilerplate-only documents and update `n_chars`.

    Lines shared only among duplicates of a document are preserved so that the next stage can keep one copy.
    """
    stripped_df = remove_boilerplate(
        _pack_passthrough_columns(docs, "text", "source"), copies=DEFAULT_SIMILARITY
    )
    filtered_df = stripped_df.where(
        (F.col("n_removed_lines") == 0) | F.col("text").rlike(r"\S")
    )
    return _unpack_passthrough_columns(filtered_df, docs).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near-duplicates, keeping the lowest id per group. Documents with no words are always kept."""
    return _unpack_passthrough_columns(
        drop_near_duplicates(_pack_passthrough_columns(docs, "doc_id", "text")), docs
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item or contain a shorter item in full."""
    contamination_df = find_contamination(
        _pack_passthrough_columns(docs, "text"),
        spark.read.parquet(f"{sf_dir}/benchmark.parquet"),
    )
    return _unpack_passthrough_columns(drop_contaminated(contamination_df), docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, token count, and digests of the ids and the decoded text."""
    return tokenize(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", strip_boilerplate),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output as Parquet."""
    docs = documents(spark, sf_dir)
    *cleaning_stages, (_, final_stage) = STAGES
    with workspace(spark):
        for _, stage in cleaning_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return materialize_in_parent_scope(final_stage(spark, docs, sf_dir))
