"""Test Stupid Backoff scores against a recursive reference implementation."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from lakesteward.llm import ngram_scoring
from lakesteward.llm.ngram_scoring import count_ngrams, score_documents
from lakesteward.session import session_settings
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_corpus,
    generate_text,
)


def words_of(text: str | None) -> tuple[bytes, ...]:
    return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def expected_row(
    text: str | None, training_texts: list[str | None], order: int
) -> tuple:
    counts = Counter(
        words[i : i + n]
        for words in map(words_of, training_texts)
        for n in range(1, order + 1)
        for i in range(len(words) - n + 1)
    )
    counts[()] = max(
        sum(len(words_of(training_text)) for training_text in training_texts), 1
    )
    match_counts = [0] * order

    def score(ngram: tuple) -> float:
        if not ngram:
            return 1 / counts[()]
        if not counts[ngram]:
            return 0.4 * score(ngram[1:])
        match_counts[len(ngram) - 1] += 1
        return counts[ngram] / counts[ngram[:-1]]

    words = words_of(text)
    log10_score = math.fsum(
        math.log10(score(words[max(0, i + 1 - order) : i + 1]))
        for i in range(len(words))
    )
    return (
        len(words),
        log10_score,
        match_counts,
        10 ** (-log10_score / len(words)) if words else None,
    )


def sample_texts(seed: int) -> list[str | None]:
    rng = random.Random(seed)
    return [
        *EDGE_CASE_TEXTS,
        *(generate_text(rng, length, "a b") for length in range(40)),
        "twin text here",
        "twin text here",
    ]


@pytest.mark.parametrize("order", [1, 4])
def test_leave_one_out_scores_match_reference(spark, monkeypatch, order):
    monkeypatch.setattr(ngram_scoring, "_BLOCK_BYTES", 300)
    texts = sample_texts(1)
    expected = [
        (i, *expected_row(text, texts[:i] + texts[i + 1 :], order))
        for i, text in enumerate(texts)
    ]
    assert_same_rows(score_documents(make_corpus(spark, texts), order=order), expected)


def test_hot_ngram_is_counted_and_joined_in_bounded_batches(spark, monkeypatch):
    original_unpack = ngram_scoring.unpack
    batch_size = 7

    def unpack_with_size_check(column, *dtype_args):
        assert not dtype_args or len(column) <= batch_size
        return original_unpack(column, *dtype_args)

    monkeypatch.setattr(ngram_scoring, "unpack", unpack_with_size_check)
    monkeypatch.setattr(ngram_scoring, "_BLOCK_BYTES", 1)
    monkeypatch.setattr(ngram_scoring, "_PARTITION_NGRAMS", 10)
    texts = [f"all rights reserved {i % 7} own{i}" for i in range(90)]
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_size)}
    ):
        scores = score_documents(make_corpus(spark, texts))
    training_sets = (texts[:i] + texts[i + 1 :] for i in range(len(texts)))
    assert_same_rows(
        scores,
        [
            (i, *expected_row(texts[i], training_texts, 3))
            for i, training_texts in enumerate(training_sets)
        ],
    )


def test_documents_are_scored_against_another_corpus(spark):
    training_texts = sample_texts(2)[10:]
    texts = [*sample_texts(3), generate_text(random.Random(4), 100_000, "a b c")]
    scores = score_documents(
        make_corpus(spark, texts), count_ngrams(make_corpus(spark, training_texts))
    )
    assert_same_rows(
        scores,
        [(i, *expected_row(text, training_texts, 3)) for i, text in enumerate(texts)],
    )


def test_score_matches_hand_computed_value(spark):
    first_row, _ = collect_sorted_by_id(
        score_documents(make_corpus(spark, ["A, b c a z", "a b c a b d"]))
    )
    assert first_row["log10_score"] == pytest.approx(
        math.log10(2 / 6 * 2 / 2 * 1 / 2 * 1 / 1 * 0.4**3 / 6)
    )
    assert first_row["n_matched"] == [1, 1, 2]


def test_corpus_without_words(spark):
    assert_same_rows(
        score_documents(make_corpus(spark, [None, "?"])),
        [(i, 0, 0.0, [0, 0, 0], None) for i in (0, 1)],
    )
