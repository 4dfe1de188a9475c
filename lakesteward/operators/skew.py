"""Skew-resistant joins and deduplication, for data where one key accounts for a large share of the rows.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle. Most lookups in this
library have an aggregate on the join key as one side, which rules that out, so they salt hot keys instead.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from lakesteward.frames import (
    can_broadcast,
    get_default_partition_count,
    estimate_partition_count,
)
from lakesteward.functions.values import pack_digest, unpack_digest

# Session setting for the row count at or below which a key is not worth salting.
HOT_ROWS_SETTING = "spark.lakesteward.hotKeyRows"
DEFAULT_HOT_ROWS = 20_000

# Salt buckets are hash-partitioned, so using several per task evens out collisions.
SALT_BUCKETS_PER_TASK = 4

# Expected number of sampled rows for a key at the hot key threshold. Determines the sampling fraction.
_SAMPLES_PER_HOT_KEY = 400

_UNHASHABLE = re.compile(r"\b(map<|variant\b)")


@dataclass(frozen=True)
class HotKeys:
    """A table's most frequent keys, identified by hash, and the number of salt buckets for each.

    This only affects partitioning: results are the same regardless of which keys are listed.
    """

    columns: tuple[str, ...]
    pieces: dict[int, int]

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        columns: Sequence[str],
        max_rows: int | None = None,
        num_tasks: int | None = None,
    ) -> HotKeys:
        """Detect keys too large for one salt bucket, which is a fixed fraction of the average rows per task.

        The number of hot keys and the sample size therefore scale with the task count rather than the table size.
        Pass `max_rows`, a known upper bound on the row count, to skip counting. `num_tasks` overrides the
        session's default partition count.
        """
        spark = rows.sparkSession
        hot_key_threshold = int(spark.conf.get(HOT_ROWS_SETTING, str(DEFAULT_HOT_ROWS)))
        row_count = rows.count() if max_rows is None else max_rows
        if row_count <= hot_key_threshold:
            return cls(tuple(columns), {})
        max_buckets = SALT_BUCKETS_PER_TASK * (
            num_tasks or get_default_partition_count(spark)
        )
        bucket_rows = max(hot_key_threshold, ceil(row_count / max_buckets))
        bucket_samples = min(_SAMPLES_PER_HOT_KEY, bucket_rows)
        key_counts = (
            rows.select(*columns)
            .sample(bucket_samples / bucket_rows, seed=0)
            .groupBy(F.xxhash64(*columns))
            .count()
        )
        hot = key_counts.where(F.col("count") > bucket_samples).collect()
        return cls(
            tuple(columns),
            {key: min(ceil(count / bucket_samples), max_buckets) for key, count in hot},
        )

    @classmethod
    def against(
        cls, per_key: DataFrame, rows: DataFrame, columns: Sequence[str]
    ) -> HotKeys:
        """Detect the keys to salt for a join with `per_key`. Skips detection if `per_key` will be broadcast."""
        return (
            cls(tuple(columns), {}) if can_broadcast(per_key) else cls.of(rows, columns)
        )

    def contains_row(self) -> Column:
        return F.xxhash64(*self.columns).isin(*self.pieces)

    def pieces_of_row(self) -> Column:
        keys_by_count = defaultdict(list)
        for key, count in self.pieces.items():
            keys_by_count[count].append(key)
        bucket_counts = (
            F.when(F.xxhash64(*self.columns).isin(keys), count)
            for count, keys in keys_by_count.items()
        )
        return (
            F.when(self.contains_row(), F.coalesce(*bucket_counts, F.lit(1)))
            .otherwise(1)
            .cast("bigint")
        )


def row_salt(rows: DataFrame) -> Column:
    """Return a per-row salt that is stable across retries and differs for duplicates in different partitions."""
    hashable_cols = [
        name for name, dtype in rows.dtypes if not _UNHASHABLE.search(dtype)
    ]
    return F.xxhash64(F.spark_partition_id(), *(rows[name] for name in hashable_cols))


def content_hash(rows: DataFrame) -> Column:
    """Return a hash that matches for equal rows. Excludes collated strings, as equal values may hash differently."""
    uncollated_cols = [name for name, dtype in rows.dtypes if " collate " not in dtype]
    return F.xxhash64(
        F.lit(0), *(f"`{name.replace('`', '``')}`" for name in uncollated_cols)
    )


def deduplicate_salted(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, HotKeys]:
    """Return the distinct rows, partitioned by `keys` and an added `_piece` salt column, along with the hot keys.

    Only hot keys span multiple salt buckets. A single shuffle covers both deduplication and any later grouping by
    bucket. Partition size does not grow with the table.
    """
    row_count = rows.count()
    num_partitions = estimate_partition_count(rows.sparkSession, row_count)
    hot = HotKeys.of(
        rows,
        keys,
        row_count,
        max(num_partitions, get_default_partition_count(rows.sparkSession)),
    )
    salted = rows.withColumn("_piece", F.pmod(content_hash(rows), hot.pieces_of_row()))
    return salted.repartition(num_partitions, *keys, "_piece").distinct(), hot


def deduplicate_sorted(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the distinct rows, partitioned by the first key and sorted within partitions by `keys`.

    Keys missing from the table are ignored. A plain `distinct` scatters rows with the same key, which hurts
    compression in output files and later shuffles. Digests in the first key are packed as bytes for the shuffle.
    """
    sort_keys = [key for key in keys if key.lower() in map(str.lower, rows.columns)]
    if not sort_keys:
        return rows.distinct()
    [key_field] = (
        field for field in rows.schema if field.name.lower() == sort_keys[0].lower()
    )
    is_string = key_field.dataType == StringType()
    key = F.col(key_field.name)
    deduped, _ = deduplicate_salted(
        rows.withColumn(key_field.name, pack_digest(key)) if is_string else rows,
        [key_field.name],
    )
    if is_string:
        deduped = deduped.withColumn(key_field.name, unpack_digest(key)).withMetadata(
            key_field.name, key_field.metadata
        )
    return deduped.drop("_piece").sortWithinPartitions(*sort_keys)


def lookup(
    rows: DataFrame,
    per_key: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join `rows` to a lookup table with few rows per key, usually one; `how` is left, inner, left_semi or left_anti.

    Hot keys are salted, and their matching lookup rows are replicated for each salt value. Pass `hot` when the hot
    keys can be detected from a cheaper table than `rows`. The columns of `rows` come first, in their original order.
    """
    hot = hot or HotKeys.against(per_key, rows, keys)
    lookup_cols = (
        [] if how in ("left_semi", "left_anti") else per_key.drop(*keys).columns
    )
    if not hot.pieces:
        return rows.join(per_key, list(keys), how).select(*rows.columns, *lookup_cols)
    salted = rows.withColumn("_salt", F.pmod(row_salt(rows), hot.pieces_of_row()))
    # Align the join key types, because equal values only hash the same if their types match.
    aligned = per_key.withColumns(
        {
            key.name: F.col(key.name).try_cast(key.dataType)
            for key in rows.select(*keys).schema
        }
    )
    replicated = aligned.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), hot.pieces_of_row() - 1))
    )
    return salted.join(replicated, [*keys, "_salt"], how).select(
        *rows.columns, *lookup_cols
    )
