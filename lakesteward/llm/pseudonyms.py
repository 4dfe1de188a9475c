"""Format-preserving pseudonymization of PII, using only built-in Spark functions.

A keyed Feistel network permutes the numerals of a validated value, and its format writes them back in the original
layout. As a result, a pseudonym passes the same validation as the original, equal values get equal pseudonyms across
documents and layouts, distinct values never collide, and the mapping is reversible with the key.
See `pseudonymize` for the one case where reversibility takes precedence over consistent pseudonyms.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakesteward.llm.expressions import let, replace_matches
from lakesteward.llm.personal_formats import FORMATS, PiiFormat
from lakesteward.llm.tables import add_struct_fields

FEISTEL_ROUNDS = 10

# A value must not be part of a longer word or number. A date may be followed by a time of day.
_LEFT_BOUNDARY_PATTERN = r"(?<![\p{L}\p{N}_])(?<!\d[.-])"
_RIGHT_BOUNDARY_PATTERN = r"(?![\p{N}_]|(?!T\d\d:)\p{L}|(?<=\d)[.-]\d)"

# Every format contains a digit or "@", so most prose can skip the full regex search.
_PREFILTER_PATTERN = r"[0-9@]"

# In a sequence of digit groups, such as "12/2027 4111 1111 1111 1111", a value may start or end at any group.
_LEADING_GROUPS_PATTERN = r"(?:(?:\d\d/\d\d/)?[A-Z\d]{4,6}(?:-\d{4,6}){0,3} )*+"
_LAST_GROUP_PATTERN = r"(?:\d+-){0,2}[A-Z\d]+"

# About one step in ten makes an overlapping rejected candidate valid, so this limit is never reached in practice.
_MAX_CYCLE_WALK_STEPS = 64


def pseudonymize(
    docs: DataFrame,
    key: str,
    formats: Sequence[PiiFormat] = FORMATS,
    text: str = "text",
) -> DataFrame:
    """Replace the PII in each text and add `n_pseudonyms` and `pseudonym_kinds` (in text order), without a shuffle.

    Each match uses the first of `formats` that accepts it. Matches that fail validation, such as a card number with a
    wrong check digit, are left unchanged. Text length is preserved, and a null text stays null with no pseudonyms. A
    hash of `key` appears in the query plan and is equivalent to the key, so protect plans and event logs accordingly.

    When grouped numbers overlap, the leftmost-longest valid match is used. If its pseudonym would make a previously
    rejected candidate valid, it is permuted again (cycle walking), so that `restore` finds the same match. This is the
    only case in which a value's pseudonym depends on its context.
    """
    return _substitute(docs, key, formats, text, 1)


def restore(
    docs: DataFrame,
    key: str,
    formats: Sequence[PiiFormat] = FORMATS,
    text: str = "text",
) -> DataFrame:
    """Reverse `pseudonymize`. Month-first dates round-trip only if no day-first format comes earlier in `formats`."""
    return _substitute(docs, key, formats, text, -1)


def _substitute(
    docs: DataFrame, key: str, formats: Sequence[PiiFormat], text: str, direction: int
) -> DataFrame:
    if not key or not formats:
        raise ValueError("pseudonyms need a key and at least one format")
    secret = hashlib.sha256(key.encode()).hexdigest()
    candidate_pattern = f"(?:{'|'.join(dict.fromkeys(fmt.pattern for fmt in formats))}){_RIGHT_BOUNDARY_PATTERN}"
    segment_pattern = f"{_LEFT_BOUNDARY_PATTERN}(?={candidate_pattern}){_LEADING_GROUPS_PATTERN}(?:{candidate_pattern}|{_LAST_GROUP_PATTERN}{_RIGHT_BOUNDARY_PATTERN})?"
    original = F.col(text)

    def replace_segment(segment: Column) -> Column:
        candidate_spans = _resolve_candidate_spans(
            _find_candidates(segment, candidate_pattern, formats)
        )
        return let(
            candidate_spans,
            lambda spans: _rewrite_segment(segment, spans, formats, secret, direction),
        )

    def build_result(replacements: Column) -> Column:
        kinds = F.coalesce(
            F.flatten(replacements["kinds"]), F.array().cast("array<string>")
        )
        return F.struct(
            F.when(
                F.size(kinds) > 0,
                replace_matches(original, segment_pattern, replacements["value"]),
            )
            .otherwise(original)
            .alias(text),
            F.size(kinds).cast("bigint").alias("n_pseudonyms"),
            kinds.alias("pseudonym_kinds"),
        )

    segments = F.when(
        original.rlike(_PREFILTER_PATTERN),
        F.regexp_extract_all(original, F.lit(segment_pattern), 0),
    )
    return add_struct_fields(
        docs, let(F.transform(segments, replace_segment), build_result)
    )


def _find_candidates(
    segment: Column, candidate_pattern: str, formats: Sequence[PiiFormat]
) -> Column:
    """Return each match's offset from the previous match start (`gap`) and its whole-group prefixes (`ends`).

    Prefixes are ordered longest first, starting with the full match. Each has its `length` and `chosen` format, if any.
    """
    # The leading space makes the first gap 1-based and prevents `split` from dropping it.
    padded = F.concat(F.lit(" "), segment)
    start_pattern = f"{_LEFT_BOUNDARY_PATTERN}(?=({candidate_pattern}))"

    def classify_prefix(prefix: Column) -> Column:
        return F.struct(
            F.length(prefix).alias("length"),
            _find_matching_format(prefix, formats).alias("chosen"),
        )

    def build_candidate(match: Column, gap: Column) -> Column:
        groups = F.split(match, " ")
        prefixes = F.transform(
            F.sequence(F.size(groups), F.lit(1)),
            lambda n: F.array_join(F.slice(groups, 1, n), " "),
        )
        return F.struct(
            F.length(gap).alias("gap"),
            F.transform(prefixes, classify_prefix).alias("ends"),
        )

    matches = F.regexp_extract_all(padded, F.lit(start_pattern), 1)
    return let(
        F.split(padded, start_pattern),
        lambda gaps: F.transform(
            matches, lambda match, i: build_candidate(match, gaps[i])
        ),
    )


def _resolve_candidate_spans(candidates: Column) -> Column:
    """Return (`start`, `length`, `chosen`) spans in order, skipping any that start inside an earlier valid span."""

    def make_state(start: Column, next_free: Column, spans: Column) -> Column:
        return F.struct(
            start.alias("start"), next_free.alias("free"), spans.alias("spans")
        )

    def scan_prefix(acc: Column, prefix: Column) -> Column:
        span = F.struct(
            acc["start"].alias("start"),
            prefix["length"].alias("length"),
            prefix["chosen"].alias("chosen"),
        )
        next_free = F.when(prefix["chosen"].isNull(), acc["free"]).otherwise(
            acc["start"] + prefix["length"]
        )
        next_state = make_state(
            acc["start"], next_free, F.array_append(acc["spans"], span)
        )
        return F.when(acc["start"] < acc["free"], acc).otherwise(next_state)

    def scan_candidate(acc: Column, candidate: Column) -> Column:
        return F.aggregate(
            candidate["ends"],
            make_state(acc["start"] + candidate["gap"], acc["free"], acc["spans"]),
            scan_prefix,
        )

    empty_spans = F.array().cast("array<struct<start: int, length: int, chosen: int>>")
    return F.aggregate(
        candidates, make_state(F.lit(0), F.lit(0), empty_spans), scan_candidate
    )["spans"]


def _rewrite_segment(
    segment: Column,
    spans: Column,
    formats: Sequence[PiiFormat],
    secret: str,
    direction: int,
) -> Column:
    """Rewrite the valid `spans`, returning their `kinds` and the segment's new `value`.

    Cycle walking permutes each value until all rejected spans are still invalid. The walk is itself a permutation, and
    running it in reverse order inverts it.
    """

    def extract_span(text: Column, span: Column) -> Column:
        return F.substr(text, span["start"], span["length"])

    def make_state(value: Column, done: Column) -> Column:
        return F.struct(value.alias("value"), done.alias("done"))

    def cycle_walk(text: Column, span: Column) -> Column:
        def becomes_valid(new_text: Column, other: Column) -> Column:
            overlaps = (span["start"] - other["start"]).between(0, other["length"] - 1)
            return F.when(
                other["chosen"].isNull() & overlaps,
                _find_matching_format(extract_span(new_text, other), formats),
            ).isNotNull()

        def apply_step(acc: Column, _: Column) -> Column:
            replacement = let(
                extract_span(acc["value"], span),
                lambda match: _rewrite_match(
                    match, span["chosen"], formats, secret, direction
                ),
            )
            rewritten = F.overlay(
                acc["value"], replacement, span["start"], span["length"]
            )
            next_state = let(
                rewritten,
                lambda new_text: make_state(
                    new_text,
                    ~F.exists(spans, lambda other: becomes_valid(new_text, other)),
                ),
            )
            return F.when(acc["done"], acc).otherwise(next_state)

        return F.aggregate(
            F.sequence(F.lit(1), F.lit(_MAX_CYCLE_WALK_STEPS)),
            make_state(text, F.lit(False)),
            apply_step,
        )["value"]

    valid_spans = F.filter(spans, lambda span: span["chosen"].isNotNull())
    kinds = F.transform(
        valid_spans, lambda span: F.lit([fmt.kind for fmt in formats])[span["chosen"]]
    )
    value = F.aggregate(
        valid_spans if direction > 0 else F.reverse(valid_spans), segment, cycle_walk
    )
    return F.struct(kinds.alias("kinds"), value.alias("value"))


def _find_matching_format(match: Column, formats: Sequence[PiiFormat]) -> Column:
    """Return the index of the first format whose pattern and validator both accept `match`, or null."""
    checks = (
        F.when(match.rlike(f"^(?:{fmt.pattern})$"), fmt.valid(match)) for fmt in formats
    )
    return F.coalesce(
        *(F.when(is_valid, index) for index, is_valid in enumerate(checks))
    )


def _rewrite_match(
    match: Column,
    format_index: Column,
    formats: Sequence[PiiFormat],
    secret: str,
    direction: int,
) -> Column:
    """Return the replacement for a match accepted by the format at `format_index`."""

    def select_by_format(values: Sequence[Column | str]) -> Column:
        return F.coalesce(
            *(
                F.when(format_index == index, value)
                for index, value in enumerate(values)
            )
        )

    kind = select_by_format([fmt.kind for fmt in formats])
    numerals_expr = select_by_format([fmt.read(match) for fmt in formats])
    tweaked_secret = F.concat(F.lit(secret), kind)
    permuted = let(
        numerals_expr,
        lambda numerals: feistel_permute(
            numerals["value"], numerals["radix"], tweaked_secret, direction
        ),
    )
    return let(
        permuted,
        lambda values: select_by_format([fmt.write(match, values) for fmt in formats]),
    )


def feistel_permute(
    values: Column, radices: Column, secret: Column, direction: int = 1
) -> Column:
    """Apply a keyed permutation over integer arrays with `0 <= values[i] < radices[i]`; `direction` -1 inverts it.

    The even and odd positions form the two Feistel halves. Each round adds offsets to one half, modulo each radix,
    derived with SHA-256 from the secret and the other half. The domain is exact, so no cycle walking is needed here.
    """

    def apply_round(state: Column, round_index: Column) -> Column:
        other_half = F.filter(state, lambda _, i: i % 2 != round_index % 2)
        seed_expr = F.sha2(
            F.concat_ws(
                "|",
                secret,
                round_index,
                radices.cast("string"),
                other_half.cast("string"),
            ),
            256,
        )

        def shift_numeral(seed: Column, value: Column, i: Column) -> Column:
            shift = F.conv(
                F.substring(F.sha2(F.concat_ws("|", seed, i), 256), 1, 15), 16, 10
            ).cast("bigint")
            return F.when(
                i % 2 == round_index % 2, F.pmod(value + direction * shift, radices[i])
            ).otherwise(value)

        return let(
            seed_expr,
            lambda seed: F.transform(
                state, lambda value, i: shift_numeral(seed, value, i).cast("int")
            ),
        )

    return F.aggregate(
        F.lit(list(range(FEISTEL_ROUNDS))[::direction]), values, apply_round
    )
