"""Test benchmark contamination detection against a brute-force n-gram search."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from lakesteward.frames import create_local_df
from lakesteward.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from lakesteward.llm.words import TokenizedTexts
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_corpus,
    get_executed_plan,
    generate_text,
)

ITEMS = "item_id bigint, text string"


def split_words(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force(text: str | None, items: list[tuple], window: int) -> tuple:
    words = split_words(text)
    hit_positions = set()
    hit_item_ids = set()
    for item_id, item_text in items:
        item_words = split_words(item_text)
        n = min(window, len(item_words))
        ngrams = {tuple(item_words[i : i + n]) for i in range(len(item_words) - n + 1)}
        for i in range(len(words) - n + 1):
            if n and tuple(words[i : i + n]) in ngrams:
                hit_positions.update(range(i, i + n))
                hit_item_ids.add(item_id)
    return len(words), len(hit_positions), sorted(map(str, hit_item_ids - {None}))


@pytest.fixture(scope="module")
def case() -> tuple[list[str | None], list[tuple]]:
    rng = random.Random(1)
    passages = [generate_text(rng, 25) for _ in range(3)]
    items = [
        *enumerate(passages, 9),
        (100, passages[0]),
        (9, "One, two"),
        (None, "la"),
        (5, None),
        (6, "?!"),
        (7, "É"),
    ]
    overlapping_texts = [
        f"{generate_text(rng, 5)} {' '.join(passage.split()[3 : 3 + length])} {generate_text(rng, 5)}"
        for passage in passages
        for length in (9, 10, 20)
    ]
    reformatted_text = passages[1].replace(" ", " -\n").replace("t", "T")
    long_text = f"{generate_text(rng, 100_000)} {passages[2]}"
    texts = [
        *EDGE_CASE_TEXTS,
        *overlapping_texts,
        reformatted_text,
        " ".join(passages),
        "é É",
        "ends with one",
        "two begins",
        long_text,
    ]
    return texts, items + items[:1]


@pytest.mark.parametrize("broadcast_bytes", [400, 10**6])
def test_hits_match_brute_force_regardless_of_broadcast_size(
    spark, case, broadcast_bytes
):
    texts, items = case
    result = find_contamination(
        make_corpus(spark, texts),
        create_local_df(spark, items, ITEMS),
        broadcast_bytes=broadcast_bytes,
    )
    expected = [
        (doc_id, *brute_force(text, items, 10)) for doc_id, text in enumerate(texts)
    ]
    assert_same_rows(result.select("doc_id", "n_words", "n_hit", "hit_items"), expected)


def test_hash_collisions_do_not_cause_false_positives(spark, monkeypatch):
    monkeypatch.setattr(
        TokenizedTexts, "hashes", lambda words: np.zeros(len(words.starts), np.uint64)
    )
    result = find_contamination(
        make_corpus(spark, ["x y z", "x a b"]),
        create_local_df(spark, [(1, "a b"), (2, "c d")], ITEMS),
    )
    assert [row["hit_items"] for row in collect_sorted_by_id(result)] == [[], ["1"]]


def test_ngrams_do_not_cross_document_boundaries(spark):
    docs = make_corpus(spark, ["x a", "b x"]).coalesce(1).sortWithinPartitions("doc_id")
    assert (
        find_contamination(docs, create_local_df(spark, [(1, "a b")], ITEMS))
        .where("n_hit > 0")
        .isEmpty()
    )


def test_removes_contaminated_spans_or_documents(spark):
    docs = make_corpus(spark, ["Été: A-b c! Fin, b c d", "a b clean", None])
    result = find_contamination(
        docs, create_local_df(spark, [(1, "a b c d")], ITEMS), window=3
    )
    assert [
        row["text"] for row in collect_sorted_by_id(remove_contaminated_spans(result))
    ] == ["Été: ! Fin, ", "a b clean", None]
    assert_same_rows(drop_contaminated(result), [(1, "a b clean"), (2, None)])


def test_empty_benchmark_produces_no_hits_and_no_shuffle(spark):
    result = find_contamination(
        spark.sql("SELECT 'a b' AS text"), create_local_df(spark, [], ITEMS)
    )
    assert "Exchange" not in get_executed_plan(result)
    assert_same_rows(result, [("a b", 2, 0, [], [])])
