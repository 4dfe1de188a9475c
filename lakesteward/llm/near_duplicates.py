"""Near-duplicate detection: MinHash LSH generates candidate pairs, and exact Jaccard similarity verifies them.

Exact duplicates are first collapsed into one node. Within a bucket, members are compared with a single hub instead of
pairwise, so the number of pairs is linear in the number of documents. This star topology can miss a match between two
members that are both dissimilar to the hub, so members of buckets that still span multiple components go through an
exact prefix filter on their rarest shingles.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakesteward.llm.components import connected_groups, merge_components
from lakesteward.llm.minhash import band_keys, compute_signatures
from lakesteward.llm.tables import (
    join_by_text,
    get_unused_column_name,
    text_key,
    to_utf8_bytes,
    workspace,
)
from lakesteward.llm.words import NON_BLANK, TokenizedTexts, chunk_texts, offsets
from lakesteward.operators.skew import HotKeys, lookup
from lakesteward.sources.scratch import materialize_in_parent_scope, materialize


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if the Jaccard similarity of their `shingle_words`-word shingle sets is at least `threshold`.

    A pair with similarity s shares no LSH bucket with probability (1 - s ** rows_per_band) ** bands. With the defaults,
    this false negative rate is two in a million at the threshold, and five in a billion at 0.8.
    """

    shingle_words: int = 5
    threshold: float = 0.75
    bands: int = 48
    rows_per_band: int = 5

    def reached(self, intersection: Column, size: Column, other_size: Column) -> Column:
        """Check the Jaccard threshold for the given intersection and set sizes, using integer arithmetic."""
        ratio = Fraction(str(self.threshold))
        return (
            intersection * ratio.denominator
            >= (size + other_size - intersection) * ratio.numerator
        )


DEFAULT_SIMILARITY = SimilarityConfig()


def group_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = DEFAULT_SIMILARITY,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Add `n_shingles`, `component_id` (the connected component's minimum id) and `kept` (true if the row has that id).

    Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than a shingle forms a single shingle. Null
    texts and texts without words never match. Matching depends only on the text, so duplicate rows get the same result.
    A null id is never the `component_id` of a component that has a non-null id.
    """
    with workspace(docs.sparkSession):
        nodes = materialize(_build_text_nodes(docs, similarity, doc_id, text))
        members = materialize(_find_shared_buckets(nodes))
        bodies = materialize(
            nodes.select("node", "data").join(members.select("node").distinct(), "node")
        )
        hot_keys = HotKeys.of(members, ["bucket"])
        groups = connected_groups(
            _confirm(
                _build_star_edges(members, hot_keys, similarity), bodies, similarity
            )
        )
        missed_edges = _confirm(
            _build_cross_group_edges(members, hot_keys, groups, bodies, similarity),
            bodies,
            similarity,
        )
        groups = merge_components(groups, missed_edges)
        min_ids = (
            groups.join(nodes, "node")
            .groupBy("group")
            .agg(F.min("first_id").alias("group_id"))
        )
        labelled = nodes.join(
            lookup(groups, materialize(min_ids), ["group"], "inner"), "node", "left"
        )
        text_labels = materialize_in_parent_scope(
            labelled.select(
                "text_key", "size", F.coalesce("group_id", "first_id").alias("least_id")
            )
        )
    joined, label_col = join_by_text(docs, text, text_labels)
    size = F.col(label_col)["size"]
    row_id = F.col(doc_id)
    component_id = F.when(size > 0, F.col(label_col)["least_id"]).otherwise(row_id)
    output_columns = {
        "n_shingles": size,
        "component_id": component_id,
        "kept": row_id.eqNullSafe(component_id),
    }
    return joined.withColumns(output_columns).drop(label_col)


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = DEFAULT_SIMILARITY,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the rows that `group_near_duplicates` marks as `kept`, deduplicated by id and text."""
    representatives = group_near_duplicates(docs, similarity, doc_id, text).where(
        "kept"
    )
    key_col = get_unused_column_name(representatives, "text_key")
    return (
        representatives.withColumn(key_col, text_key(text))
        .dropDuplicates([doc_id, key_col])
        .drop(key_col)
    )


def _compute_shingle_sets(
    texts: list[bytes], shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated distinct shingle hashes of each text, and the text index of each hash."""
    tokens = TokenizedTexts.of(texts, NON_BLANK)
    starts, _, hashes = tokens.shingles(shingle_words)
    text_indices = tokens.owners()[starts]
    for text_hashes in np.split(hashes, np.searchsorted(starts, tokens.first[1:-1])):
        text_hashes.sort()
    distinct_mask = np.ones(len(hashes), bool)
    distinct_mask[1:] = (hashes[1:] != hashes[:-1]) | (
        text_indices[1:] != text_indices[:-1]
    )
    return hashes[distinct_mask], text_indices[distinct_mask]


def _build_text_nodes(
    docs: DataFrame, similarity: SimilarityConfig, doc_id: str, text: str
) -> DataFrame:
    """Build one `node` per distinct text, with its bytes, `first_id`, shingle set `size` and LSH `buckets`."""
    shingle_words = similarity.shingle_words
    bands = similarity.bands
    num_bins = similarity.bands * similarity.rows_per_band

    @F.arrow_udf("size bigint, buckets array<bigint>")
    def sketch(texts: pa.Array) -> pa.Array:
        sizes = np.empty(len(texts), np.int64)
        keys = np.empty((len(texts), bands), np.int64)
        for start, chunk in chunk_texts(texts):
            shingles, text_indices = _compute_shingle_sets(chunk, shingle_words)
            sizes[start : start + len(chunk)] = np.bincount(
                text_indices, minlength=len(chunk)
            )
            keys[start : start + len(chunk)] = band_keys(
                compute_signatures(shingles, text_indices, len(chunk), num_bins), bands
            )
        buckets = pa.ListArray.from_arrays(
            offsets((sizes > 0) * bands), keys[sizes > 0].ravel()
        )
        return pa.StructArray.from_arrays([sizes, buckets], ["size", "buckets"])

    keyed_docs = docs.select(
        text_key(text), to_utf8_bytes(text).alias("data"), F.col(doc_id).alias("id")
    )
    distinct_texts = keyed_docs.groupBy("text_key").agg(
        F.first("data").alias("data"), F.min("id").alias("first_id")
    )
    sketched = distinct_texts.withColumn("sketch", sketch("data"))
    return sketched.select(
        *distinct_texts.columns,
        "sketch.*",
        F.monotonically_increasing_id().alias("node"),
    )


def _find_shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return the `node` and `size` of each member of a multi-member `bucket`, with the member count as `crowd`."""
    members = nodes.select("node", "size", F.explode("buckets").alias("bucket"))
    bucket_counts = materialize(
        members.groupBy("bucket").agg(F.count("*").alias("crowd")).where("crowd > 1")
    )
    return lookup(members, bucket_counts, ["bucket"], "inner")


def _build_star_edges(
    members: DataFrame, hot: HotKeys, similarity: SimilarityConfig
) -> DataFrame:
    """Build candidate edges from each bucket's hub (the member with the largest total bucket size) to the others.

    The hub is the most representative text of a cluster and is usually the same across bands, so few edges are distinct.
    """
    scored = members.withColumn(
        "company", F.sum("crowd").over(Window.partitionBy("node"))
    )
    hubs = scored.groupBy("bucket").agg(
        F.max(F.struct("company", "node", "size")).alias("best")
    )
    hubs = materialize(
        hubs.select(
            "bucket",
            F.col("best.node").alias("hub"),
            F.col("best.size").alias("hub_size"),
        )
    )
    size, hub_size = F.col("size"), F.col("hub_size")
    edges = lookup(members, hubs, ["bucket"], "inner", hot).where("node != hub")
    return edges.where(similarity.reached(F.least(size, hub_size), size, hub_size))


def _build_cross_group_edges(
    members: DataFrame,
    hot: HotKeys,
    groups: DataFrame,
    bodies: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Build candidate edges covering every match between two groups that share a bucket.

    Two texts are joined on their rarest shared shingle, and their overlap is bounded by the number of shingles either
    has from that position on in frequency order. Without a full comparison, this prunes texts that only quote the same
    passage, as well as near misses around a large cluster.
    """
    grouped = members.join(groups, "node", "left").withColumn(
        "group", F.coalesce("group", "node")
    )
    bucket_stats = grouped.groupBy("bucket").agg(
        _has_multiple_values("group").alias("mixed"), F.min("size").alias("least_size")
    )
    mixed_members = lookup(
        grouped, materialize(bucket_stats.where("mixed")), ["bucket"], "inner", hot
    )
    unresolved = mixed_members.groupBy("node", "group", "size").agg(
        F.min("least_size").alias("least_size")
    )
    size, max_overlap = F.col("size"), F.col("reach")
    can_match = similarity.reached(
        max_overlap, size, F.greatest("least_size", max_overlap)
    )
    candidates = materialize(
        _find_cross_group_shingles(
            unresolved.join(bodies, "node"), similarity.shingle_words
        ).where(can_match)
    )
    return _build_shingle_star_edges(candidates, similarity)


def _build_shingle_star_edges(
    candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build edges from the smaller to the larger of two texts that could match if `shingle` is the rarest they share.

    The smaller text's overlap bound (`reach`) must allow a match with a text of its own size (Xiao et al., 2008), and
    only such texts become hubs. This avoids a self-join of texts that could match a shorter text but not each other.
    The largest group for each shingle is never self-joined either.
    """
    size, max_overlap = F.col("size"), F.col("reach")

    def select_hubs(df: DataFrame) -> DataFrame:
        hub_columns = (
            F.col(name).alias(f"hub_{name}") for name in ("group", "size", "reach")
        )
        eligible = df.where(similarity.reached(max_overlap, size, size))
        return eligible.select("shingle", F.col("node").alias("hub"), *hub_columns)

    counts_by_shingle = (
        candidates.groupBy("shingle", "group").count().groupBy("shingle")
    )
    main_groups = counts_by_shingle.agg(
        F.max_by("group", "count").alias("main"),
        _has_multiple_values("group").alias("mixed"),
    )
    labelled = materialize(
        lookup(
            candidates,
            materialize(main_groups.where("mixed").drop("mixed")),
            ["shingle"],
            "inner",
        )
    )
    minority_rows = labelled.where("group != main")
    hot_keys = HotKeys.of(labelled, ["shingle"])
    minority_edges = lookup(
        labelled, select_hubs(minority_rows), ["shingle"], "inner", hot_keys
    )
    main_edges = lookup(
        select_hubs(labelled.where("group = main")),
        minority_rows,
        ["shingle"],
        "inner",
        hot_keys,
    )
    edges = minority_edges.unionByName(main_edges).where("group != hub_group")
    edges = edges.where("hub_size < size OR hub_size = size AND hub < node")
    return edges.where(
        similarity.reached(F.least(max_overlap, "hub_reach"), size, F.col("hub_size"))
    )


def _has_multiple_values(column: str) -> Column:
    return F.min(column) != F.max(column)


def _find_cross_group_shingles(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Return one row per text and cross-group `shingle`. `reach` is its rank in the text, most frequent first."""

    @F.arrow_udf("array<bigint>")
    def hash_shingles(data: pa.Array) -> pa.Array:
        hash_arrays = [pa.array([], pa.list_(pa.int64()))]
        for _, chunk in chunk_texts(data):
            hashes, text_indices = _compute_shingle_sets(chunk, shingle_words)
            list_offsets = offsets(np.bincount(text_indices, minlength=len(chunk)))
            hash_arrays.append(
                pa.ListArray.from_arrays(list_offsets, hashes.view(np.int64))
            )
        return pa.concat_arrays(hash_arrays)

    shingles = materialize(
        texts.withColumn("shingle", F.explode(hash_shingles("data"))).drop("data")
    )
    shingle_stats = shingles.groupBy("shingle").agg(
        F.count("*").alias("texts"), _has_multiple_values("group").alias("crosses")
    )
    shared_shingles = lookup(
        shingles,
        materialize(shingle_stats.where("crosses").drop("crosses")),
        ["shingle"],
        "inner",
    )
    frequency_window = Window.partitionBy("node").orderBy(F.desc("texts"), "shingle")
    return shared_shingles.withColumn("reach", F.row_number().over(frequency_window))


def _confirm(
    edges: DataFrame, bodies: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Materialize the distinct (`hub`, `node`) edges whose full, unhashed shingle sets meet the Jaccard threshold."""
    shingle_words = similarity.shingle_words

    def build_shingle_set(text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(
            zip(*(words[offset:] for offset in range(min(shingle_words, len(words)))))
        )

    @F.arrow_udf("bigint")
    def count_common(hub_texts: pa.Array, node_texts: pa.Array) -> pa.Array:
        counts = []
        cached_hub_text = None
        hub_shingles = set()
        for hub_text, node_text in zip(hub_texts, node_texts):
            if hub_text != cached_hub_text:
                cached_hub_text = hub_text
                hub_shingles = build_shingle_set(hub_text.as_py())
            counts.append(len(hub_shingles & build_shingle_set(node_text.as_py())))
        return pa.array(counts, pa.int64())

    pairs = materialize(edges.select("hub", "node", "hub_size", "size").distinct())
    hub_bodies = bodies.select(
        F.col("node").alias("hub"), F.col("data").alias("hub_data")
    )
    text_pairs = lookup(
        lookup(pairs, bodies, ["node"], "inner"),
        hub_bodies,
        ["hub"],
        "inner",
        HotKeys.of(pairs, ["hub"]),
    )
    is_match = similarity.reached(
        count_common("hub_data", "data"), F.col("size"), F.col("hub_size")
    )
    return materialize(text_pairs.where(is_match).select("hub", "node"))
