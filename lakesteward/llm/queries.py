"""The corpus operators with their production settings, each called as `query(spark, data_dir)`.

`data_dir` contains `documents.parquet` (doc_id, text, lang, source, n_chars) and `benchmark.parquet` (item_id, text).
Every query returns one row per document. Large values, such as token ids, are reported as SHA-256 digests.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesteward.frames import estimate_size_bytes
from lakesteward.llm import bpe
from lakesteward.llm.boilerplate import remove_boilerplate
from lakesteward.llm.decontamination import find_contamination
from lakesteward.llm.language import fit_language_model, identify_language
from lakesteward.llm.near_duplicates import group_near_duplicates
from lakesteward.llm.ngram_scoring import score_documents
from lakesteward.llm.pseudonyms import pseudonymize
from lakesteward.llm.quality import apply_quality_rules
from lakesteward.llm.sharding import Shards, document_size, reshard
from lakesteward.llm.substrings import remove_repeated_substrings
from lakesteward.llm.tables import to_utf8_bytes
from lakesteward.queries.inputs import read
from lakesteward.sources.scratch import ScratchFolder

log = logging.getLogger(__name__)

VOCABULARY_FILE = "word_bpe_49k.json"
SHARD_COUNT = 40

# The Spark config entry for the pseudonymization secret. If it is unset, the public demo key below is used.
PSEUDONYM_KEY_SETTING = "spark.lakesteward.pseudonymSecret"
DEMONSTRATION_KEY = "demonstration only"

# Spark's default minimum file split size.
_MIN_SPLIT_BYTES = 4 << 20


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning it if it is too small to yield one split per core."""
    docs = read(spark, data_dir, "documents")
    parallelism = spark.sparkContext.defaultParallelism
    return (
        docs.repartition(parallelism)
        if estimate_size_bytes(docs) < parallelism * _MIN_SPLIT_BYTES
        else docs
    )


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are `held_out` of training to measure accuracy."""
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    docs = documents(spark, data_dir).withColumn("held_out", held_out)
    predictions = identify_language(
        docs, fit_language_model(docs.where("NOT held_out"))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "family_pred")


def tokenize(docs: DataFrame, vocabulary_path: str | None = None) -> DataFrame:
    """Return `doc_id`, `token_ids`, the token count, and digests of the ids and the decoded text.

    The vocabulary defaults to `VOCABULARY_FILE` in the directory set by the TOKENIZER_DIR environment variable.
    """
    vocabulary = bpe.Vocabulary.from_file(
        vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )
    return bpe.round_trip(docs, vocabulary).select(
        "doc_id",
        "token_ids",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2("token_bytes", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_digests(
    spark: SparkSession, data_dir: str, vocabulary_path: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and the digests of both forms."""
    return tokenize(documents(spark, data_dir), vocabulary_path).drop("token_ids")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quality metrics and rule results. `base_failed` flags documents that are too short or too repetitive."""
    quality_df = apply_quality_rules(documents(spark, data_dir))
    base_failed = F.arrays_overlap(
        "failed_rules", F.lit(["length", "repeated_phrases"])
    ).alias("base_failed")
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    failed_rules = F.array_join("failed_rules", ",").alias("failed_rules")
    return quality_df.select("doc_id", *metric_cols, base_failed, "kept", failed_rules)


def backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram backoff model of all other documents (leave-one-out)."""
    scores = score_documents(documents(spark, data_dir))
    count_names = ("n_unigram_words", "n_bigram_words", "n_trigram_words")
    match_counts = (
        F.col("n_matched")[i].alias(name) for i, name in enumerate(count_names)
    )
    return scores.select(
        "doc_id", "n_words", "log10_score", "perplexity", *match_counts
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that are covered by benchmark 10-grams, and summarize the matching items."""
    contamination_df = find_contamination(
        documents(spark, data_dir), read(spark, data_dir, "benchmark")
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("hit_items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics after removing all 200-byte substrings that occur more than once."""
    deduplicated_df = remove_repeated_substrings(
        documents(spark, data_dir).select("doc_id", "text")
    )
    n_bytes = F.length(to_utf8_bytes("text")).cast("bigint")
    return deduplicated_df.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more sources from each document."""
    docs = documents(spark, data_dir).select("doc_id", "text", "source")
    return remove_boilerplate(docs).drop("source")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the one to keep per group."""
    return group_near_duplicates(
        documents(spark, data_dir).select("doc_id", "text")
    ).drop("text")


def pseudonymized_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize the PII in each document, using the secret configured in `PSEUDONYM_KEY_SETTING`."""
    secret = spark.conf.get(PSEUDONYM_KEY_SETTING, None)
    if secret is None:
        log.warning(
            "%s is not set, so anyone can undo these pseudonyms", PSEUDONYM_KEY_SETTING
        )
    pseudonymized_df = pseudonymize(
        documents(spark, data_dir).select("doc_id", "text"), secret or DEMONSTRATION_KEY
    )
    return pseudonymized_df.withColumn(
        "pseudonym_kinds", F.array_join("pseudonym_kinds", ",")
    )


def balanced_shards(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Reshard the table from one shard per file into 40 equal-sized shards and return each document's location."""
    old_shards = Shards.of_table(read(spark, data_dir, "documents"))
    new_shards = reshard(
        spark,
        old_shards,
        [1] * SHARD_COUNT,
        out_dir or ScratchFolder(spark).qualified(),
    ).shards
    return new_shards.read(spark).select(
        "doc_id",
        document_size(F.col("text")).alias("size"),
        F.crc32(to_utf8_bytes("text")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
