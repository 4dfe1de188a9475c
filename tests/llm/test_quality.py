"""Test quality metrics against a pure Python reference, and check the rule thresholds."""

from __future__ import annotations

import random
import re
from collections import Counter

from lakesteward.llm.quality import ALL_STOP_WORDS, QualityRule, apply_quality_rules
from lakesteward.llm.queries import quality_verdicts
from lakesteward.queries.inputs import read
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_corpus,
    get_executed_plan,
    generate_text,
)

SPELLINGS = {
    form for word in ALL_STOP_WORDS for form in (word, word.capitalize(), word.upper())
}


def expected_metrics(text: str) -> dict[str, int]:
    words = [word.decode() for word in text.encode().split()]
    lines = [line for line in text.split("\n") if line.encode().split()]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text),
        "n_stop_words": sum(word in SPELLINGS for word in words),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {
                start + n
                for start, trigram in enumerate(trigrams)
                if counts[trigram] > 1
                for n in range(3)
            }
        ),
    }


def test_metrics_match_python_reference(spark):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(["a ", "b ", "The ", "#", "\n", "😀"], k=length))
        for length in range(80)
    ]
    # Include enough distinct trigrams to cause collisions in the short hash.
    texts += [*EDGE_CASE_TEXTS, " ".join(map(str, range(200_000)))]
    for row in apply_quality_rules(make_corpus(spark, texts)).collect():
        expected = expected_metrics(row["text"] or "")
        assert {name: row[name] for name in expected} == expected


def test_each_default_rule_rejects_matching_low_quality_text(spark):
    rng = random.Random(2)
    clean_text = generate_text(rng, 80)
    expected_failures = {
        clean_text: [],
        None: ["length"],
        generate_text(rng, 49): ["length"],
        generate_text(rng, 80, "abcdefgh ijklmnop qrstuvwx"): ["word_length"],
        clean_text + " #" * 3 + "$$$$$$": ["symbols"],
        " ".join(f"word{number}" for number in range(60)): ["stop_words"],
        clean_text + "\nmenu" * 4: ["repeated_lines"],
        f"{clean_text} {clean_text}": ["repeated_phrases"],
    }
    rows = collect_sorted_by_id(
        apply_quality_rules(make_corpus(spark, expected_failures))
    )
    assert [(row["failed_rules"], row["kept"]) for row in rows] == [
        (names, not names) for names in expected_failures.values()
    ]


def test_ratio_bounds_are_inclusive(spark):
    rules = [
        QualityRule("some", "n_symbols", per="n_words", at_least=0.07, at_most=0.29)
    ]
    docs = make_corpus(
        spark,
        [
            "# " * symbol_count + "x " * (100 - symbol_count)
            for symbol_count in (6, 7, 29, 30)
        ],
    )
    assert [
        row["kept"] for row in collect_sorted_by_id(apply_quality_rules(docs, rules))
    ] == [False, True, True, False]
    assert all(row["kept"] for row in apply_quality_rules(docs, [], []).collect())


def test_rules_run_as_a_projection_without_python_udfs(spark, small_dir):
    plan = get_executed_plan(apply_quality_rules(read(spark, small_dir, "documents")))
    assert not re.search("Exchange|Generate|Python", plan)
    assert plan.count("regexp_extract_all(coalesce") <= 2


def test_quality_verdicts_match_labels(spark, medium_dir):
    labelled_df = quality_verdicts(spark, medium_dir).join(
        read(spark, medium_dir, "labels"), "doc_id"
    )
    evaluated_rows = labelled_df.where("NOT base_failed").collect()
    assert (
        sum(row["kept"] == row["quality"] for row in evaluated_rows)
        >= 0.99 * len(evaluated_rows)
        > 100
    )
