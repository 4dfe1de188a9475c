"""Pre-filter join input with a Bloom filter so that non-matching rows go straight from the scan to the write.

The bounded-size filter passes every row with a matching join key, plus some false positives. It only routes rows:
candidates still go through an exact join, so a saturated filter affects performance but not correctness.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakesteward.frames import can_broadcast
from lakesteward.operators.skew import content_hash
from lakesteward.sources.scratch import materialize

# The filter is a broadcast table of 64-bit words. Each key sets four bits in one word, with the bit positions read
# from its hash at `_BIT_OFFSETS`.
MOST_WORDS = 1 << 20
_KEYS_PER_WORD = 5
_BIT_OFFSETS = (40, 46, 52, 58)


def split_by_keys(
    table: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split a stored table into rows that may have a match in `lookup_df` and rows that definitely do not.

    If Spark will broadcast `lookup_df`, the join needs no shuffle, so all rows are returned as candidates.
    """
    if can_broadcast(lookup_df):
        return table, table.limit(0)
    table_keys = table.select(*keys)
    # Cast to the table's key types, since equal values only have the same hash if their types match.
    lookup_keys = lookup_df.select(
        *(
            F.col(field.name).try_cast(field.dataType).alias(field.name)
            for field in table_keys.schema
        )
    )
    word_index = F.pmod(
        "_mark", F.lit(min(MOST_WORDS, lookup_df.count() // _KEYS_PER_WORD + 1))
    )
    bitmask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(_mark, {offset}) & 63))"
            for offset in _BIT_OFFSETS
        )
    )
    key_hashes = lookup_keys.select(content_hash(table_keys).alias("_mark"))
    bloom_filter = materialize(
        key_hashes.groupBy(word_index.alias("_word")).agg(
            F.bit_or(bitmask).alias("_bits")
        )
    )

    probed = table.withColumn("_mark", content_hash(table_keys)).join(
        F.broadcast(bloom_filter), word_index == F.col("_word"), "left"
    )
    is_candidate = F.col("_bits").bitwiseAND(bitmask).eqNullSafe(bitmask)
    temp_columns = ("_mark", "_word", "_bits")
    return probed.where(is_candidate).drop(*temp_columns), probed.where(
        ~is_candidate
    ).drop(*temp_columns)
