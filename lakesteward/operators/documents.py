"""Text extraction, chunking, embedding and similarity search for report PDFs."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakesteward.frames import create_local_df, repartition_small_scan
from lakesteward.functions.pdf import page_texts
from lakesteward.functions.values import digest

# Adds an `embedding` column (a unit-norm float array) to a DataFrame with a `passage` column.
Embedder = Callable[[DataFrame], DataFrame]


def extract_pages(
    files: DataFrame, parse: Callable[[bytes], list[str]] = page_texts
) -> DataFrame:
    """Return one row per page of each distinct `content`, or a single page-0 row if it isn't a readable PDF.

    Files are parsed in the task that reads them, so only their text is shuffled. `parse` returns the text of each
    page, or an empty list for an unreadable file; pass a parser backed by a full PDF library for files that the
    default can't read. If `parse` raises, only that file is marked unreadable.
    """
    contents = repartition_small_scan(
        files.select(digest(F.col("content")).alias("file_hash"), "content"),
        "file_hash",
    )
    return (
        contents.mapInArrow(
            partial(_read_pages, parse), "file_hash string, pages array<string>"
        )
        .select("file_hash", F.posexplode_outer("pages").alias("index", "page_text"))
        .select(
            "file_hash",
            F.coalesce(F.col("index") + 1, F.lit(0))
            .cast("bigint")
            .alias("page_number"),
            F.when(F.col("index").isNull(), "unreadable")
            .otherwise("ok")
            .alias("status"),
            "page_text",
        )
        .distinct()
    )


def _read_pages(
    parse: Callable[[bytes], list[str]], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def try_parse(content: pa.Scalar) -> list[str]:
        try:
            return list(parse(content.as_py()))
        except Exception:
            return []

    for batch in batches:
        content_by_hash = dict(zip(batch["file_hash"].to_pylist(), batch["content"]))
        pages = pa.array(
            [try_parse(content) for content in content_by_hash.values()],
            pa.list_(pa.string()),
        )
        yield pa.record_batch(
            {"file_hash": pa.array(list(content_by_hash), pa.string()), "pages": pages}
        )


def split_passages(
    pages: DataFrame, max_words: int = 80, overlap: int = 20
) -> DataFrame:
    """Split each page into numbered passages of up to `max_words` words.

    Passages overlap to preserve sentences that cross a passage boundary.
    """
    stride = max_words - overlap
    passage_count = F.greatest(F.ceil((F.size("words") - overlap) / stride), F.lit(1))
    start = ((F.col("passage_number") - 1) * stride + 1).cast("int")
    return (
        pages.withColumn("words", F.regexp_extract_all("page_text", F.lit(r"\S+"), 0))
        .where(F.col("page_text").rlike(r"\S"))
        .withColumn("passage_number", F.explode(F.sequence(F.lit(1), passage_count)))
        .select(
            "file_hash",
            "page_number",
            "passage_number",
            F.array_join(F.slice("words", start, max_words), " ").alias("passage"),
        )
    )


def embed_words(passages: DataFrame, dimensions: int = 256) -> DataFrame:
    """Embed each passage as an L2-normalized binary bag-of-words vector using feature hashing.

    This is the default `Embedder` and needs no model files.
    """
    tokenized = passages.withColumn(
        "_words", F.regexp_extract_all(F.lower("passage"), F.lit(r"[\p{L}\p{N}]+"), 0)
    )
    hashed = HashingTF(
        inputCol="_words", outputCol="_counts", numFeatures=dimensions, binary=True
    ).transform(tokenized)
    normalized = Normalizer(inputCol="_counts", outputCol="_unit").transform(hashed)
    return normalized.select(
        *passages.columns, vector_to_array(F.col("_unit"), "float32").alias("embedding")
    )


def search_passages(
    index: DataFrame, query: str, limit: int = 10, embedder: Embedder = embed_words
) -> DataFrame:
    """Return the top `limit` indexed passages by cosine similarity (`score`) to `query`, using exact search."""
    query_vector = embedder(
        create_local_df(index.sparkSession, [(query,)], "passage string")
    ).first()["embedding"]
    products = F.zip_with(
        "embedding", F.lit(query_vector), lambda left, right: left * right
    )
    score = F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)
    scored = index.withColumn("score", score).drop("embedding")
    return scored.orderBy(
        F.desc("score"), "file_hash", "page_number", "passage_number"
    ).limit(limit)
