"""A Bloom filter of the ledger's file hashes, stored as a table so that it can scale beyond one machine's memory.

Each hash sets a few bits in one 64-bit word. Three hashes share a word on average, so the filter uses about
four bytes per hash and has a false positive rate of about 0.2%.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakesteward.functions.values import all_not_null
from lakesteward.operators.skew import lookup

_DIGESTS_PER_WORD = 3
_BITS_PER_DIGEST = 7


def required_filter_words(ledger: DataFrame) -> int:
    """Estimate the number of 64-bit words needed for the ledger's Bloom filter."""
    return (
        ledger.agg(F.approx_count_distinct("file_hash")).first()[0] // _DIGESTS_PER_WORD
        + 1
    )


def build_bloom_filter(ledger: DataFrame, num_words: int) -> DataFrame:
    """Build the Bloom filter as one (`word`, `bits`) row per non-zero word."""
    entries = ledger.where(all_not_null("file_hash"))
    return entries.groupBy(_word(num_words).alias("word")).agg(
        F.bit_or(_bits()).alias("bits")
    )


def screen_files(
    files: DataFrame, bloom_filter: DataFrame, num_words: int
) -> DataFrame:
    """Add `maybe_known`. False means the file was definitely not in the ledger when the filter was built."""
    probed = lookup(files.withColumn("word", _word(num_words)), bloom_filter, ["word"])
    return probed.select(
        *files.columns,
        F.col("bits").bitwiseAND(_bits()).eqNullSafe(_bits()).alias("maybe_known"),
    )


def _word(num_words: int) -> Column:
    return F.pmod(F.xxhash64("file_hash"), num_words)


def _bits() -> Column:
    hash_value = F.xxhash64(F.lit("bits"), "file_hash")
    bit_positions = (
        F.shiftright(hash_value, 6 * index).bitwiseAND(63).cast("int")
        for index in range(_BITS_PER_DIGEST)
    )
    masks = (
        F.call_function("shiftleft", F.lit(1).cast("bigint"), position)
        for position in bit_positions
    )
    return reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)
