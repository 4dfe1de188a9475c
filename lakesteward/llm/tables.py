"""Shared helpers for corpus operators: content hashing, intermediate tables and joining results to documents."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesteward.operators.skew import lookup
from lakesteward.session import session_settings
from lakesteward.sources.scratch import scratch_scope

# A materialized step no longer needs its shuffle files, but by default Spark keeps them until garbage collection.
_LOW_DISK_USAGE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}

_open_workspaces: dict[SparkSession, tuple[int, ExitStack]] = {}
_workspace_lock = Lock()


@contextmanager
def workspace(spark: SparkSession) -> Iterator[None]:
    """Open a `scratch_scope` in which each corpus-sized step deletes its shuffle files once it is materialized.

    The required settings are session-wide, so they are restored only when the session's last open workspace exits.
    """
    with _workspace_lock:
        ref_count, settings_stack = _open_workspaces.get(spark, (0, ExitStack()))
        if not ref_count:
            settings_stack.enter_context(session_settings(spark, _LOW_DISK_USAGE_CONF))
        _open_workspaces[spark] = ref_count + 1, settings_stack
    try:
        with scratch_scope():
            yield
    finally:
        with _workspace_lock:
            ref_count, _ = _open_workspaces.pop(spark)
            if ref_count > 1:
                _open_workspaces[spark] = ref_count - 1, settings_stack
            else:
                settings_stack.close()


def to_utf8_bytes(text: Column | str) -> Column:
    """Encode text as UTF-8 bytes, treating null as an empty string."""
    return F.coalesce(text, F.lit("")).cast("binary")


def digest(value: Column) -> Column:
    """Return SHA-256 truncated to 128 bits, enough to resist collisions even in an adversarial corpus."""
    return F.unhex(F.substring(F.sha2(value, 256), 1, 32))


def text_key(text_col: str) -> Column:
    return digest(to_utf8_bytes(text_col)).alias("text_key")


def get_unused_column_name(docs: DataFrame, name: str) -> str:
    """Return `name`, with underscores appended until it doesn't collide with a column of `docs`."""
    existing_names = {column.lower() for column in docs.columns}
    while name in existing_names:
        name += "_"
    return name


def add_struct_fields(docs: DataFrame, struct_expr: Column) -> DataFrame:
    """Evaluate a struct once per document and add its fields as columns."""
    temp_col = get_unused_column_name(docs, "result")
    df = docs.withColumn(temp_col, struct_expr)
    return df.withColumns(
        {name: F.col(temp_col)[name] for name in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def join_by_text(
    docs: DataFrame, text_col: str, results: DataFrame
) -> tuple[DataFrame, str]:
    """Join `results` to `docs` on `text_key` as a struct column, and return the DataFrame and that column's name.

    The join key is a content hash, so null and duplicate ids are safe. Skewed keys are spread over several tasks.
    """
    result_col = get_unused_column_name(docs, "found")
    keyed_docs = docs.select(text_key(text_col), F.struct("*").alias("doc"))
    keyed_results = results.select(
        "text_key", F.struct(*results.drop("text_key").columns).alias(result_col)
    )
    return (
        lookup(keyed_docs, keyed_results, ["text_key"]).select("doc.*", result_col),
        result_col,
    )
