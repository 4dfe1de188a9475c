"""Cross-site boilerplate removal using only built-in Spark functions.

Lines repeated within one site count as content, while lines found on many sites are boilerplate (banners, licences,
menus). Each line's distinct site count is estimated with a HyperLogLog sketch, which has a fixed size regardless of
line frequency and merges before the shuffle. Exact counts are computed only for estimates close to the threshold.
"""

from __future__ import annotations

from math import sqrt
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakesteward.llm.expressions import let, strip
from lakesteward.llm.near_duplicates import SimilarityConfig
from lakesteward.llm.tables import digest, join_by_text, text_key, workspace
from lakesteward.operators.skew import HotKeys, lookup
from lakesteward.sources.scratch import materialize_in_parent_scope, materialize

MIN_SITES = 10
SKETCH_BITS = 12

# Skip the exact count only if the estimate is this many standard errors, plus one site, from the threshold.
_STANDARD_ERRORS = 6

# This many new words qualify as a document under the quality rules, regardless of the surrounding template's length.
_MIN_DOCUMENT_WORDS = 50

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def remove_boilerplate(
    docs: DataFrame,
    min_sites: int = MIN_SITES,
    sketch_bits: int = SKETCH_BITS,
    text_col: str = "text",
    site_col: str = "source",
    copies: SimilarityConfig | None = None,
) -> DataFrame:
    """Remove lines found on at least `min_sites` sites from each text, and add `n_lines` and `n_removed_lines`.

    Lines are split on line feeds and compared ignoring surrounding whitespace. Blank lines are always kept.
    Documents with a null site are cleaned too, but don't contribute to site counts. Null text stays null and has
    zero lines; boilerplate-only text becomes empty.

    If `copies` is set, a line must also appear in `min_sites` distinct documents, counting exact and near-duplicates
    under that similarity config as one. Widely republished documents thus keep their content and lose only boilerplate.
    """
    with workspace(docs.sparkSession):
        lines_df = materialize(split_lines(docs, text_col, site_col))
        shared_lines_df = materialize(
            find_shared_lines(lines_df, min_sites, sketch_bits).select("line_key")
        )
        matches_df = lookup(
            lines_df.drop("site"), shared_lines_df, ["line_key"], "left_semi"
        )
        if copies is not None:
            matches_df = _filter_by_document_frequency(
                materialize(matches_df.distinct()), docs, text_col, min_sites, copies
            )
        positions_df = materialize_in_parent_scope(_collect_positions(matches_df))
    joined_df, match_col = join_by_text(docs, text_col, positions_df)
    positions = F.col(match_col)["positions"]
    all_lines = F.split(text_col, "\n")
    result_cols = {
        text_col: F.when(positions.isNull(), F.col(text_col)).otherwise(
            _remove_lines(all_lines, positions)
        ),
        "n_lines": F.coalesce(F.array_size(all_lines), F.lit(0)).cast("bigint"),
        "n_removed_lines": F.coalesce(F.array_size(positions), F.lit(0)).cast("bigint"),
    }
    return joined_df.withColumns(result_cols).drop(match_col)


def split_lines(
    docs: DataFrame, text_col: str = "text", site_col: str = "source"
) -> DataFrame:
    """Return one row per non-blank line, with `text_key`, `site`, zero-based `position` and `line_key`."""
    keyed_df = docs.select(
        text_key(text_col),
        F.col(site_col).alias("site"),
        F.split(text_col, "\n").alias("lines"),
    )
    lines_df = keyed_df.select(
        "text_key", "site", F.posexplode("lines").alias("position", "line")
    )
    stripped_line = strip(F.col("line"))
    return lines_df.where(stripped_line != "").select(
        "text_key", "site", "position", digest(stripped_line).alias("line_key")
    )


def find_shared_lines(
    lines_df: DataFrame, min_sites: int = MIN_SITES, sketch_bits: int = SKETCH_BITS
) -> DataFrame:
    """Return `line_key`, the `sites` count and whether it is `exact` for lines on at least `min_sites` sites."""
    occurrences_df = lines_df.where(F.col("site").isNotNull()).select(
        "line_key", "site"
    )
    approx_site_count = F.hll_sketch_estimate(
        F.hll_sketch_agg(F.xxhash64("site"), sketch_bits)
    )
    error_margin = 1 + min_sites * _STANDARD_ERRORS * 1.04 / sqrt(2**sketch_bits)
    site_count = F.col("sites")
    estimates_df = materialize(
        occurrences_df.groupBy("line_key")
        .agg(approx_site_count.alias("sites"))
        .where(site_count >= min_sites - error_margin)
    )
    is_conclusive = site_count >= min_sites + error_margin
    borderline_df = lookup(
        occurrences_df,
        estimates_df.where(~is_conclusive).select("line_key"),
        ["line_key"],
        "left_semi",
    )
    exact_counts_df = (
        borderline_df.groupBy("line_key")
        .agg(F.count_distinct("site").alias("sites"))
        .where(site_count >= min_sites)
    )
    return (
        estimates_df.where(is_conclusive)
        .withColumn("exact", F.lit(False))
        .union(exact_counts_df.withColumn("exact", F.lit(True)))
    )


def _collect_positions(matches_df: DataFrame) -> DataFrame:
    return matches_df.groupBy("text_key").agg(
        F.collect_set("position").alias("positions")
    )


def _remove_lines(lines: Column, positions: Column) -> Column:
    remaining_lines = let(
        lines,
        lambda line_array: F.transform(
            F.array_except(F.sequence(F.lit(0), F.size(line_array) - 1), positions),
            lambda position: line_array[position],
        ),
    )
    return F.array_join(remaining_lines, "\n")


def _filter_by_document_frequency(
    matches_df: DataFrame,
    docs: DataFrame,
    text_col: str,
    min_docs: int,
    copies: SimilarityConfig,
) -> DataFrame:
    """Keep matches for lines in at least `min_docs` documents, counting exact and near-duplicates as one document."""
    with_originals_df = matches_df.join(
        materialize(
            _map_near_duplicates_to_originals(matches_df, docs, text_col, copies)
        ),
        "text_key",
        "left",
    )
    doc_counts_df = with_originals_df.groupBy("line_key").agg(
        F.count_distinct(F.coalesce("original", "text_key")).alias("documents")
    )
    frequent_lines_df = materialize(
        doc_counts_df.where(F.col("documents") >= min_docs).select("line_key")
    )
    return lookup(matches_df, frequent_lines_df, ["line_key"], "left_semi")


def _map_near_duplicates_to_originals(
    matches_df: DataFrame, docs: DataFrame, text_col: str, copies: SimilarityConfig
) -> DataFrame:
    """Map the `text_key` of each near-duplicate in `matches_df` to the key of its `original`.

    Texts that share a line are compared with one representative (`hub`) rather than pairwise. The representative has
    the lowest fraction of words in non-shared lines, since every edit to a copy creates such a line.
    """
    body = F.col("body")
    shingle_count = F.col("size")
    hub_shingle_count = F.col("hub.size")
    shingles = _shingle_hashes(body, copies.shingle_words)
    unshared_word_count = F.regexp_count(
        _remove_lines(F.split(body, "\n"), F.col("positions")), F.lit(_WORD_PATTERN)
    )
    distinct_texts_df = (
        docs.groupBy(text_key(text_col))
        .agg(F.first(text_col).alias("body"))
        .join(_collect_positions(matches_df), "text_key")
    )
    text_stats_df = materialize(
        distinct_texts_df.select(
            "text_key",
            body,
            F.size(shingles).alias("size"),
            unshared_word_count.alias("own_words"),
        )
    )

    sort_key = F.struct(
        (F.col("own_words") / shingle_count).alias("share"),
        (-shingle_count).alias("longest_first"),
        "text_key",
        shingle_count,
    )
    match_stats_df = matches_df.join(text_stats_df.drop("body"), "text_key")
    hubs_df = materialize(
        match_stats_df.groupBy("line_key").agg(F.min(sort_key).alias("hub"))
    )
    is_candidate = (F.col("text_key") != F.col("hub.text_key")) & copies.reached(
        F.least(shingle_count, hub_shingle_count), shingle_count, hub_shingle_count
    )
    candidates_df = lookup(match_stats_df, hubs_df, ["line_key"], "inner").where(
        is_candidate
    )
    pairs_df = materialize(
        candidates_df.select(
            "text_key", "hub", F.col("hub.text_key").alias("original")
        ).distinct()
    )

    hub_texts_df = text_stats_df.withColumnRenamed("text_key", "original").join(
        pairs_df.select("original").distinct(), "original"
    )
    hub_shingles_df = materialize(
        hub_texts_df.select("original", shingles.alias("hub_set"))
    )
    joined_pairs_df = lookup(
        pairs_df.join(text_stats_df, "text_key"),
        hub_shingles_df,
        ["original"],
        "inner",
        HotKeys.of(pairs_df, ["original"]),
    )

    def is_near_duplicate(overlap_count: Column) -> Column:
        has_unique_content = (shingle_count - overlap_count >= _MIN_DOCUMENT_WORDS) & (
            2 * (shingle_count - overlap_count) > F.col("own_words")
        )
        return (
            copies.reached(overlap_count, shingle_count, hub_shingle_count)
            & ~has_unique_content
        )

    duplicates_df = joined_pairs_df.where(
        let(F.size(F.array_intersect(shingles, "hub_set")), is_near_duplicate)
    )
    return duplicates_df.groupBy("text_key").agg(
        F.min("hub")["text_key"].alias("original")
    )


def _shingle_hashes(text: Column, shingle_size: int) -> Column:
    """Return distinct word shingle hashes after ASCII lowercasing. Text under `shingle_size` words is one shingle."""

    def hash_shingles(words: Column) -> Column:
        start_positions = F.sequence(
            F.lit(1), F.greatest(F.size(words) - shingle_size + 1, F.lit(1))
        )
        return F.array_distinct(
            F.transform(
                start_positions,
                lambda start: F.xxhash64(F.slice(words, start, shingle_size)),
            )
        )

    return let(
        F.regexp_extract_all(
            F.translate(text, ascii_uppercase, ascii_lowercase), F.lit(_WORD_PATTERN), 0
        ),
        hash_shingles,
    )
