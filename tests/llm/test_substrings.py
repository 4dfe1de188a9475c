"""Test repeated substring removal against a brute-force sliding window count."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakesteward.llm.queries import repeated_substrings
from lakesteward.llm.substrings import remove_repeated_substrings
from lakesteward.llm.suffixes import build_lcp_array, label_equal_windows
from lakesteward.queries.inputs import read
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_corpus,
    make_near_duplicate,
    generate_text,
)
from tests.support import sha256

REPETITIVE_BYTES = st.lists(
    st.sampled_from([b"a", b"b", b"\x00", b"\xff", b"a" * 40, b"ab" * 30]), max_size=20
).map(b"".join)


def brute_force(
    texts: list[str | None], length: int
) -> list[tuple[list[tuple[int, int]], bytes]]:
    encoded_texts = [(text or "").encode() for text in texts]
    counts = Counter(
        data[start : start + length]
        for data in encoded_texts
        for start in range(len(data) - length + 1)
    )
    results = []
    for data in encoded_texts:
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if counts[data[start : start + length]] > 1:
                duplicate_mask[start : start + length] = b"\x01" * length
        kept_bytes = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results.append(
            (
                [match.span() for match in re.finditer(b"\x01+", duplicate_mask)],
                kept_bytes,
            )
        )
    return results


@settings(deadline=None)
@given(st.text("abc", max_size=60), st.integers(1, 12))
def test_lcp_array_from_bwt_matches_direct_comparison(text, threshold):
    data = text.encode() + b"\x00"
    suffix_array = sorted(range(len(data)), key=lambda start: data[start:])
    expected_lcp = [
        len(os.path.commonprefix([data[left:], data[right:]]))
        for left, right in zip(suffix_array, suffix_array[1:])
    ]
    actual_lcp = build_lcp_array(
        np.array([data[start - 1] for start in suffix_array]), threshold
    )
    assert actual_lcp.tolist() == [
        0,
        *(min(length, threshold) for length in expected_lcp),
    ]


@settings(deadline=None)
@given(REPETITIVE_BYTES | st.binary(), st.integers(1, 70))
def test_positions_share_a_label_iff_their_windows_are_equal(data, length):
    pairs = {
        (data[start : start + length], label)
        for start, label in enumerate(label_equal_windows(data, length))
    }
    assert (
        len(pairs)
        == len({window for window, _ in pairs})
        == len({label for _, label in pairs})
    )


@pytest.mark.parametrize(
    ("length", "block_bytes"), [(200, 1 << 19), (200, 600), (8, 40), (50, 5_000)]
)
def test_removal_matches_brute_force(spark, split_hot_keys, length, block_bytes):
    rng = random.Random(length)
    original = generate_text(rng, 400)
    passage = generate_text(rng, 60)
    random_hex = rng.randbytes(200).hex()
    short_text = "tiny"
    texts = [
        *EDGE_CASE_TEXTS,
        short_text,
        short_text,
        original,
        original,
        *(make_near_duplicate(rng, original, edits) for edits in (1, 5, 30)),
    ]
    texts += [
        f"{generate_text(rng, 15)} {passage} {generate_text(rng, 15)}"
        for _ in range(40)
    ]
    texts += [
        f"{delimiter}{random_hex[:length]}{delimiter}{random_hex[-length + 1 :]}{delimiter}"
        for delimiter in "<>"
    ]
    texts += [
        "q" * length,
        "z" * (length + 1),
        "é" * length,
        generate_text(rng, 40) * 3,
        generate_text(rng, 30_000) + passage,
    ]
    rows = collect_sorted_by_id(
        remove_repeated_substrings(make_corpus(spark, texts), length, block_bytes)
    )
    assert [(row["removed_spans"], row["kept_bytes"]) for row in rows] == brute_force(
        texts, length
    )


def test_matches_never_cross_document_boundaries(spark):
    rows = remove_repeated_substrings(
        make_corpus(spark, ["abcdefghij", "12345abcde", "fghij67890"]), 8
    ).collect()
    assert not any(row["removed_spans"] for row in rows)


def test_repeated_substrings_query_matches_brute_force(spark, small_dir):
    docs = read(spark, small_dir, "documents").collect()
    expected = [
        (
            doc["doc_id"],
            len(doc["text"].encode()),
            len(doc["text"].encode()) - len(kept_bytes),
            len(spans),
            sha256(kept_bytes),
        )
        for doc, (spans, kept_bytes) in zip(
            docs, brute_force([doc["text"] for doc in docs], 200)
        )
    ]
    assert_same_rows(repeated_substrings(spark, small_dir), expected)
