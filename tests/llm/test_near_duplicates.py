"""Test near-duplicate grouping against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from lakesteward.frames import create_local_df
from lakesteward.llm import near_duplicates
from lakesteward.llm.minhash import compute_signatures
from lakesteward.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    make_near_duplicate,
    generate_text,
)


def brute_force(texts: list[str | None]) -> list[tuple]:
    tokenized = [(text or "").encode().lower().split() for text in texts]
    shingles = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}
        for words in tokenized
    ]
    labels = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if shingles[i] and 4 * len(shingles[i] & shingles[j]) >= 3 * len(
            shingles[i] | shingles[j]
        ):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return [
        (doc_id, len(shingles[doc_id]), label, doc_id == label)
        for doc_id, label in enumerate(labels)
    ]


def assert_matches_brute_force(spark, texts: list[str | None]) -> None:
    assert_same_rows(
        group_near_duplicates(make_corpus(spark, texts)).drop("text"),
        brute_force(texts),
    )


def numbered_words(prefix: str, start: int, stop: int) -> str:
    return " ".join(f"{prefix}{i}" for i in range(start, stop))


def generate_edge_cases(rng: random.Random) -> list[str | None]:
    original = generate_text(rng, 200)
    passage = generate_text(rng, 60)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *[original] * 30,
        *(make_near_duplicate(rng, original, i % 9) for i in range(40)),
    ]
    texts += [f"{passage} {generate_text(rng, n_words)}" for n_words in range(5, 40)]
    texts += [
        numbered_words("chain", start, start + 100) for start in range(0, 300, 12)
    ]
    texts += [
        numbered_words("on", 0, 7),
        numbered_words("on", 0, 8),
        numbered_words("under", 0, 78),
        numbered_words("under", 0, 103),
    ]
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize("size", [4, 40, 4_000])
def test_minhash_signatures_estimate_jaccard_similarity(size):
    n_pairs, subset_size = 60, size * 3 // 4
    hashes = np.random.default_rng(size).integers(0, 2**64, (n_pairs, size), np.uint64)
    full_signatures = compute_signatures(
        hashes.ravel(), np.repeat(np.arange(n_pairs), size), n_pairs, 240
    )
    subset_signatures = compute_signatures(
        hashes[:, :subset_size].ravel(),
        np.repeat(np.arange(n_pairs), subset_size),
        n_pairs,
        240,
    )
    assert (full_signatures == subset_signatures).mean() == pytest.approx(
        0.75, abs=0.02
    )
    assert (
        full_signatures[-1]
        == compute_signatures(hashes[-1], np.zeros(size, int), 1, 240)
    ).all()


def test_groups_match_brute_force(spark, split_hot_keys):
    assert_matches_brute_force(spark, generate_edge_cases(random.Random(1)))


def test_groups_match_brute_force_with_single_lsh_bucket(spark, monkeypatch):
    monkeypatch.setattr(
        near_duplicates,
        "band_keys",
        lambda rows, bands: np.zeros((len(rows), bands), np.int64),
    )
    texts = generate_edge_cases(random.Random(2))
    groups = group_near_duplicates(
        make_corpus(spark, texts), near_duplicates.SimilarityConfig(bands=1)
    )
    assert_same_rows(groups.drop("text"), brute_force(texts))


def test_candidate_pairs_scale_linearly_for_near_duplicates_and_shared_passages(
    spark, monkeypatch
):
    rng = random.Random(3)
    original_confirm = near_duplicates._confirm
    pair_counts = []

    def confirm_spy(edges, *args):
        pair_counts.append(edges.select("hub", "node").distinct().count())
        return original_confirm(edges, *args)

    monkeypatch.setattr(near_duplicates, "_confirm", confirm_spy)
    original = generate_text(rng, 150)
    passage = generate_text(rng, 80)
    texts = [
        original,
        *(make_near_duplicate(rng, original, 1 + i % 6) for i in range(300)),
    ]
    texts += [f"{generate_text(rng, 30)} {passage}" for _ in range(300)]
    assert_matches_brute_force(spark, texts)
    assert sum(pair_counts) < 10 * len(texts)


def test_excerpt_of_widely_shared_passage_does_not_cause_join_explosion(
    spark, monkeypatch
):
    original_lookup = near_duplicates.lookup
    join_row_counts = []

    def lookup_spy(left, right, keys, *args):
        result = original_lookup(left, right, keys, *args)
        if {"shingle", "hub"} <= set(result.columns):
            join_row_counts.append(result.count())
        return result

    monkeypatch.setattr(near_duplicates, "lookup", lookup_spy)
    quoting_texts = [
        f"{numbered_words('quote', 0, 80)} {numbered_words(f'own{i}-', 0, 20)}"
        for i in range(400)
    ]
    assert_matches_brute_force(spark, [numbered_words("quote", 0, 70), *quoting_texts])
    assert join_row_counts and sum(join_row_counts) < 10 * len(quoting_texts)


def test_deduplication_keeps_one_row_per_group(spark):
    prefix = numbered_words("a", 0, 30_000)
    suffix = numbered_words("b", 0, 30_000)
    rows = [
        (2, prefix),
        (2, prefix),
        (None, prefix),
        (5, prefix + " x"),
        (3, f"{prefix} {suffix}"),
        (7, None),
        (8, None),
    ]
    deduplicated = drop_near_duplicates(
        create_local_df(spark, [*rows, (None, "alone")], "doc_id bigint, text string")
    )
    assert_same_rows(
        deduplicated.select("doc_id", "n_shingles"),
        [(2, 29_996), (3, 59_996), (7, 0), (8, 0), (None, 1)],
    )
