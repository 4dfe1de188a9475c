"""Byte-pair encoding (BPE) and decoding of text with a pretrained vocabulary that uses an end-of-word suffix."""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lakesteward.llm.merging import MergeTable
from lakesteward.llm.tables import add_struct_fields
from lakesteward.llm.words import offsets, concat_ranges

# Merges run once per distinct word in each batch of this size. The batch size also bounds task memory.
_BATCH_BYTES = 4 << 20

_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Terminates each non-whitespace run so all runs can be pre-tokenized in one call. Treated as a word with no ids.
_RUN_END = "\n"


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer file as arrays: `tokens` by id, `merges` by rank, and each byte's word-internal and word-final id."""

    tokens: list[str | None]
    merges: np.ndarray
    inner_ids: np.ndarray
    final_ids: np.ndarray
    special_ids: dict[str, int]
    # The tokenizer JSON with an empty model, used only for normalisation and pre-tokenization.
    splitter: str

    @classmethod
    def from_file(cls, path: str) -> Vocabulary:
        """Load a `tokenizers` JSON file. It must lowercase text, drop whitespace and use an end-of-word suffix."""
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        pre_tokenizers = (spec["pre_tokenizer"] or {}).get("pretokenizers", [{}])
        if (
            not model.get("end_of_word_suffix")
            or (spec["normalizer"] or {}).get("normalizers") != _NORMALIZERS
            or pre_tokenizers[0].get("pattern") != {"Regex": _WORD_PATTERN}
            or spec["decoder"]
        ):
            raise ValueError(
                f"{path} is not a lower-casing byte-pair vocabulary with word ends"
            )
        ids = model["vocab"]
        special_ids = {token["content"]: token["id"] for token in spec["added_tokens"]}
        id_to_token = {
            token_id: token for token, token_id in (ids | special_ids).items()
        }
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        return cls(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)],
            np.array(
                [(ids[left], ids[right], ids[left + right]) for left, right in pairs],
                np.int32,
            ),
            np.array([ids[char] for char in _bytes_to_unicode()], np.int32),
            np.array(
                [
                    ids[char + model["end_of_word_suffix"]]
                    for char in _bytes_to_unicode()
                ],
                np.int32,
            ),
            special_ids,
            json.dumps(
                spec
                | {"added_tokens": [], "model": model | {"vocab": {}, "merges": []}}
            ),
        )


def encode(docs: DataFrame, vocabulary: Vocabulary, text: str = "text") -> DataFrame:
    """Add `token_ids` for the full text, without inserting special tokens, padding or truncating. Does not shuffle.

    Special tokens that appear literally in the text map to their ids. Null or blank text yields an empty array, and
    invalid UTF-8 bytes are replaced with U+FFFD.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vars(vocabulary))

    @F.arrow_udf("array<int>")
    def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return Encoder(Vocabulary(**broadcast_vocab.value)).encode_all(batches)

    return docs.withColumn("token_ids", encode_texts(_sanitize_utf8(text)))


def decode(
    docs: DataFrame, vocabulary: Vocabulary, ids: Column | str = "token_ids"
) -> DataFrame:
    """Add `decoded`: the raw vocabulary tokens, including special tokens, joined with spaces.

    This is the defined behaviour for a tokenizer file with no decoder. Null and unknown ids are skipped, and a null
    array decodes to an empty string.
    """
    broadcast_tokens = docs.sparkSession.sparkContext.broadcast(vocabulary.tokens)

    @F.arrow_udf("string")
    def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = pa.array(broadcast_tokens.value, pa.string())
        for id_lists in batches:
            sizes = pc.multiply(pc.list_value_length(id_lists).fill_null(0), 4)
            yield from (
                _ids_to_token_strings(chunk, tokens)
                for chunk in _split_into_batches(id_lists, sizes)
            )

    return docs.withColumn("decoded", decode_ids(ids))


def round_trip(
    docs: DataFrame, vocabulary: Vocabulary, text: str = "text"
) -> DataFrame:
    """Encode and decode in one UDF. Uses one Python worker per task, whereas chaining `encode` and `decode` uses two.

    Also adds `token_bytes`: the ids packed as little-endian uint32, the format that training jobs read.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vars(vocabulary))

    @F.arrow_udf("token_ids array<int>, token_bytes binary, decoded string")
    def encode_and_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = pa.array(broadcast_vocab.value["tokens"], pa.string())
        for id_lists in Encoder(Vocabulary(**broadcast_vocab.value)).encode_all(
            batches
        ):
            packed = pa.array(
                [ids.values.to_numpy().astype("<u4").tobytes() for ids in id_lists],
                pa.binary(),
            )
            columns = [id_lists, packed, _ids_to_token_strings(id_lists, tokens)]
            yield pa.StructArray.from_arrays(
                columns, ["token_ids", "token_bytes", "decoded"]
            )

    return add_struct_fields(docs, encode_and_decode(_sanitize_utf8(text)))


class Encoder:
    """Executor-side batch encoder. Deduplicates text runs before pre-tokenizing, and words before applying merges."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._merges = MergeTable(vocabulary.merges)
        self._find_words = regex.compile(f"{_RUN_END}|{_WORD_PATTERN}").findall
        special_tokens = sorted(vocabulary.special_ids, key=len, reverse=True)
        self._split_specials = re.compile(
            f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
        ).split
        # Unicode libraries classify these characters consistently. Newer ones fall back to the file's pre-tokenizer.
        stable_chars = (
            char
            for char in map(chr, range(0x10000))
            if unicodedata.ucd_3_2_0.category(char) != "Cn"
        )
        self._find_recent = re.compile(f"[^{re.escape(''.join(stable_chars))}]").search
        self._splitter = Tokenizer.from_str(vocabulary.splitter)

    def encode_all(self, batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        """Yield token ids in input order, one chunk at a time, to avoid holding a whole batch's ids in memory."""
        return (
            self.encode(chunk)
            for texts in batches
            for chunk in _split_into_batches(texts, pc.binary_length(texts))
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return one id list per text. No word or special token spans whitespace, so runs are encoded independently."""
        runs = pc.ascii_split_whitespace(texts)
        distinct_runs = runs.flatten().dictionary_encode()
        words = pa.array(
            self._words(_RUN_END.join([*distinct_runs.dictionary.to_numpy(False), ""])),
            pa.string(),
        )
        run_offsets = np.append(0, np.flatnonzero(pc.equal(words, _RUN_END)) + 1)
        distinct_words = words.dictionary_encode()
        run_ids = _concat_lists(
            self._merge(distinct_words.dictionary).take(distinct_words.indices),
            run_offsets,
        )
        return _concat_lists(run_ids.take(distinct_runs.indices), runs.offsets)

    def _words(self, text: str) -> list[str]:
        """Pre-tokenize text into normalised words, special tokens and run terminators, preserving order."""
        segments = self._split_specials(text)
        if len(segments) == 1:
            if not self._find_recent(text):
                # The tokenizer lowercases each character independently, so capital sigma never becomes final sigma.
                return self._find_words(
                    unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
                )
            segments = re.split(f"({_RUN_END})", text)
        if len(segments) > 1:
            return [
                word
                for i, segment in enumerate(segments)
                for word in ([segment] if i % 2 else self._words(segment))
            ]
        normalized = self._splitter.normalizer.normalize_str(text)
        return [
            normalized[start:end]
            for _, (start, end) in self._splitter.pre_tokenizer.pre_tokenize_str(
                normalized
            )
        ]

    def _merge(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids. Special tokens mix letters and punctuation, so no regular word matches one."""
        lengths = pc.binary_length(words).to_numpy().astype(np.int64)
        word_offsets = offsets(lengths)
        data = np.frombuffer(words.buffers()[2], np.uint8, word_offsets[-1])
        symbols = self._vocabulary.inner_ids[data]
        symbols[word_offsets[1:] - 1] = self._vocabulary.final_ids[
            data[word_offsets[1:] - 1]
        ]
        for token, token_id in self._vocabulary.special_ids.items():
            special_indices = np.flatnonzero(pc.equal(words, token))
            symbols[word_offsets[special_indices]], lengths[special_indices] = (
                token_id,
                1,
            )
        lengths[np.flatnonzero(pc.equal(words, _RUN_END))] = 0
        ids, counts = self._merges.apply(
            symbols[concat_ranges(word_offsets[:-1], lengths)], lengths
        )
        return pa.ListArray.from_arrays(offsets(counts), ids)


def _sanitize_utf8(text_col: str) -> Column:
    return F.make_valid_utf8(F.coalesce(text_col, F.lit("")))


def _bytes_to_unicode() -> list[str]:
    """Map each byte to its vocabulary character: itself if visible, otherwise the next code point from U+0100."""
    substitutes = map(chr, range(0x100, 0x200))
    return [
        char if char.isprintable() and char != " " else next(substitutes)
        for char in map(chr, range(256))
    ]


def _split_into_batches(values: pa.Array, sizes: pa.Array) -> list[pa.Array]:
    """Split an array into one or more slices whose `sizes` each sum to roughly `_BATCH_BYTES`."""
    batch_ids = np.cumsum(sizes.to_numpy(), dtype=np.int64) // _BATCH_BYTES
    boundaries = [0, *(np.flatnonzero(np.diff(batch_ids)) + 1), len(values)]
    return [values[start:end] for start, end in zip(boundaries, boundaries[1:])]


def _concat_lists(lists: pa.Array, boundaries: pa.Array | np.ndarray) -> pa.Array:
    """Concatenate the lists between each pair of consecutive boundaries."""
    return pa.ListArray.from_arrays(lists.offsets.take(boundaries), lists.values)


def _ids_to_token_strings(id_lists: pa.Array, tokens: pa.Array) -> pa.Array:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    token_strings = tokens.take(pa.array(ids, mask=(ids < 0) | (ids >= len(tokens))))
    valid_offsets = offsets(token_strings.is_valid().to_numpy(False))
    row_offsets = valid_offsets[
        offsets(pc.list_value_length(id_lists).fill_null(0).to_numpy())
    ]
    return pc.binary_join(
        pa.ListArray.from_arrays(row_offsets, token_strings.drop_null()), " "
    )
