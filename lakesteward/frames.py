"""Small helpers for building and combining DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Grouping or sorting this many metric table rows takes a few hundred megabytes of memory per task.
ROWS_PER_TASK = 250_000

# Below this row count, a separate task or output file isn't worth the overhead.
_MIN_ROWS_PER_TASK = 10_000


def create_local_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from local rows, such as settings or run metrics, using Arrow to avoid a Python task."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_source(
    dfs: Mapping[str, DataFrame], source_col: str = "table_name"
) -> DataFrame:
    """Union DataFrames, prepending a `source_col` column with each one's name."""
    return union_by_name(
        df.select(F.lit(name).alias(source_col), "*") for name, df in dfs.items()
    )


def transform_tables(
    tables: Mapping[str, DataFrame], transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `transform` to each table and union the results with a leading `table_name` column."""
    return union_with_source({name: transform(df) for name, df in tables.items()})


def get_default_partition_count(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_partition_count(spark: SparkSession, row_count: int) -> int:
    """Estimate a partition count for `row_count` rows that keeps partition size bounded as the table grows."""
    base_partitions = min(
        get_default_partition_count(spark), row_count // _MIN_ROWS_PER_TASK
    )
    return max(1, base_partitions, ceil(row_count / ROWS_PER_TASK))


def estimate_size_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate for `df` without running a job. For a full table, this is its total file size."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def can_broadcast(df: DataFrame) -> bool:
    """Check whether the estimated size of `df` is within the session's broadcast join threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


def repartition_small_scan(df: DataFrame, *columns: str) -> DataFrame:
    """Repartition a scan that has fewer partitions than the cluster has cores. Larger inputs are unchanged."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, *columns)
        if df.rdd.getNumPartitions() < parallelism
        else df
    )
