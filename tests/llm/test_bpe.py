"""Test BPE encoding and decoding against the `tokenizers` library as a reference."""

from __future__ import annotations

import hashlib
import os
import random
import struct

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lakesteward.frames import create_local_df
from lakesteward.llm.bpe import Encoder, Vocabulary, decode, encode
from lakesteward.llm.merging import SHORT_WORD_LENGTH
from lakesteward.llm.queries import VOCABULARY_FILE, token_digests
from lakesteward.queries.inputs import read
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_corpus,
    get_executed_plan,
    generate_text,
)

TEXT_FRAGMENTS = st.characters(codec="utf-8") | st.sampled_from(
    [*"aaab '\n1ΣỊ̇́࢘\x85<|>", "'s", "'LL", "ing", "<|endoftext|>", "<|ENDOFTEXT|>"]
)


def tokenizer_file(name: str = VOCABULARY_FILE) -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("set TOKENIZER_DIR to the folder that holds the vocabulary files")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return Vocabulary.from_file(tokenizer_file())


@pytest.fixture(scope="module")
def encoder(vocabulary) -> Encoder:
    return Encoder(vocabulary)


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(tokenizer_file())


def reference_token_ids(
    tokenizer: Tokenizer, texts: list[str | None]
) -> list[list[int]]:
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@settings(deadline=None)
@given(st.lists(st.lists(TEXT_FRAGMENTS).map("".join)))
def test_token_ids_match_reference_for_arbitrary_text(encoder, library, texts):
    assert encoder.encode(
        pa.array(texts, pa.string())
    ).to_pylist() == reference_token_ids(library, texts)


def test_token_ids_match_reference_around_short_word_threshold(encoder, library):
    rng = random.Random(1)
    lengths = [*range(1, SHORT_WORD_LENGTH + 5), 20_000]
    texts = [
        "".join(rng.choices(letters, k=length))
        for length in lengths
        for letters in ("a", "ha", "ethin")
    ]
    assert encoder.encode(pa.array(texts)).to_pylist() == reference_token_ids(
        library, texts
    )


def test_encode_and_decode_match_reference_for_edge_cases_and_long_texts(
    spark, vocabulary, library
):
    texts = [
        *EDGE_CASE_TEXTS,
        "a<|startoftext|>b",
        generate_text(random.Random(2), 100_000),
    ]
    rows = collect_sorted_by_id(
        decode(encode(make_corpus(spark, texts), vocabulary), vocabulary)
    )
    expected = reference_token_ids(library, texts)
    assert [row["token_ids"] for row in rows] == expected
    assert [row["decoded"] for row in rows] == library.decode_batch(
        expected, skip_special_tokens=False
    )


def test_invalid_utf8_is_encoded_as_replacement_character(spark, vocabulary, library):
    # Synthetic corruption: a lone continuation byte between two letters.
    malformed_df = spark.sql("SELECT string(x'618062') AS text")
    assert (
        encode(malformed_df, vocabulary).first()["token_ids"]
        == reference_token_ids(library, ["a�b"])[0]
    )


def test_unknown_and_null_ids_are_skipped(spark, vocabulary):
    ids = create_local_df(
        spark,
        [(0, None), (1, []), (2, [0, None, 10**6, -1, 1])],
        "doc_id int, token_ids array<int>",
    )
    assert [
        row["decoded"] for row in collect_sorted_by_id(decode(ids, vocabulary))
    ] == ["", "", '! "']


def test_rejects_unsupported_vocabulary():
    with pytest.raises(ValueError, match="word ends"):
        Vocabulary.from_file(tokenizer_file("byte_bpe_50k.json"))


def test_token_digests_match_reference(spark, small_dir, library):
    docs = read(spark, small_dir, "documents").collect()
    expected = [
        (
            doc["doc_id"],
            len(ids),
            hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest(),
            hashlib.sha256(
                library.decode(ids, skip_special_tokens=False).encode()
            ).hexdigest(),
        )
        for doc, ids in zip(
            docs, reference_token_ids(library, [doc["text"] for doc in docs])
        )
    ]
    digests = token_digests(spark, small_dir)
    assert get_executed_plan(digests).count("EvalPython") == 1
    assert_same_rows(digests, expected)
