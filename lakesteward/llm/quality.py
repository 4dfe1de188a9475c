"""Text quality rules: thresholds compiled into a single projection of built-in Spark functions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakesteward.llm.expressions import let, strip
from lakesteward.llm.tables import add_struct_fields


@dataclass(frozen=True)
class QualityRule:
    """Inclusive bounds on a metric, or on its ratio to the metric `per`. A ratio of 0/0 passes."""

    name: str
    measure: str
    per: str | None = None
    at_least: float | None = None
    at_most: float | None = None

    def holds(self, metrics: Column) -> Column:
        """Return whether the metrics satisfy the rule. Uses integer arithmetic so values exactly on a bound pass."""
        value = metrics[self.measure]
        denominator = metrics[self.per] if self.per else F.lit(1)
        condition = F.lit(True)
        for sign, bound in ((1, self.at_least), (-1, self.at_most)):
            if bound is not None:
                ratio = Fraction(str(bound))
                condition &= (
                    sign * (value * ratio.denominator - denominator * ratio.numerator)
                    >= 0
                )
        return condition


RULES = (
    QualityRule("length", "n_words", at_least=50),
    QualityRule("word_length", "word_chars", per="n_words", at_least=3, at_most=10),
    QualityRule("symbols", "n_symbols", per="n_words", at_most=0.1),
    QualityRule("stop_words", "n_stop_words", per="n_words", at_least=0.02),
    QualityRule("repeated_lines", "n_dup_lines", per="n_lines", at_most=0.5),
    QualityRule("repeated_phrases", "n_repeat_words", per="n_words", at_most=0.5),
)

# The most common function words in each language that the default rules target.
STOP_WORDS = {
    "en": "the of and to a in is that for it was with on as be have",
    "de": "der die und in den von zu das mit sich des auf für ist nicht ein",
    "fr": "de la le et les des en un du une que est pour qui dans par",
    "es": "de la que el en y los se del las un por con no una para",
}
ALL_STOP_WORDS = tuple(word for words in STOP_WORDS.values() for word in words.split())

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_PHRASE_WORDS = 3


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Iterable[str] = ALL_STOP_WORDS,
    text_col: str = "text",
) -> DataFrame:
    """Add quality metrics, `failed_rules` (names, in rule order) and `kept` (no rule failed), without a shuffle.

    Words are delimited by ASCII whitespace, and blank lines are ignored. The metrics are `n_words`,
    `word_chars` (code points in words), `n_symbols`, `n_stop_words` (as given, capitalised or in upper case),
    `n_lines`, `n_dup_lines` (duplicates of an earlier line) and `n_repeat_words` (words in a trigram that occurs
    more than once in the text). All are zero for a null or empty text.
    """

    def evaluate_rules(metrics: Column) -> Column:
        rule_names = F.array(
            *(F.when(~rule.holds(metrics), rule.name) for rule in rules)
        )
        failed_rules = F.array_compact(rule_names.cast("array<string>"))
        return metrics.withField("failed_rules", failed_rules).withField(
            "kept", F.size(failed_rules) == 0
        )

    return add_struct_fields(
        docs,
        let(
            _compute_quality_metrics(F.coalesce(text_col, F.lit("")), stop_words),
            evaluate_rules,
        ),
    )


def _compute_quality_metrics(text: Column, stop_words: Iterable[str]) -> Column:
    stop_word_variants = sorted(
        {
            form
            for word in stop_words
            for form in (word, word.capitalize(), word.upper())
        }
    )

    def build_metrics(parts: Column) -> Column:
        words, lines = parts["words"], parts["lines"]
        metrics = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOL_PATTERN)),
            "n_stop_words": F.size(
                F.filter(words, lambda word: word.isin(stop_word_variants))
            ),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": F.when(
                F.size(words) > _PHRASE_WORDS, _words_in_repeated_phrases(words)
            ).otherwise(0),
        }
        return F.struct(
            *(value.cast("bigint").alias(name) for name, value in metrics.items())
        )

    words = F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0)
    lines = F.filter(F.split(text, "\n"), lambda line: strip(line) != "")
    return let(F.struct(words.alias("words"), lines.alias("lines")), build_metrics)


def _words_in_repeated_phrases(words: Column) -> Column:
    """Count words in repeated n-grams. Sorts by a short hash to find candidates, then by text to rule out collisions."""

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(_PHRASE_WORDS)]

    starts = F.sequence(F.lit(0), F.size(words) - _PHRASE_WORDS)
    hash_and_start = F.transform(
        starts, lambda start: F.shiftleft(F.xxhash64(*get_ngram(start)), 32) + start
    )
    candidate_starts = F.transform(
        _filter_duplicate_entries(
            hash_and_start, lambda packed: F.shiftright(packed, 32)
        ),
        lambda packed: packed.bitwiseAND(0xFFFFFFFF).cast("int"),
    )
    candidate_ngrams = F.transform(
        candidate_starts,
        lambda start: F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("phrase"), start.alias("start")
        ),
    )
    repeated = _filter_duplicate_entries(
        candidate_ngrams, lambda entry: entry["phrase"]
    )
    word_positions = F.transform(
        repeated,
        lambda entry: F.sequence(entry["start"], entry["start"] + _PHRASE_WORDS - 1),
    )
    return F.size(F.array_distinct(F.flatten(word_positions)))


def _filter_duplicate_entries(
    entries: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the entries whose key occurs more than once. `key` must be the entries' leading sort key."""

    def filter_adjacent_duplicates(sorted_entries: Column) -> Column:
        return F.filter(
            sorted_entries,
            lambda entry, i: (key(entry) == key(F.get(sorted_entries, i - 1)))
            | (key(entry) == key(F.get(sorted_entries, i + 1))),
        )

    return let(F.sort_array(entries), filter_adjacent_duplicates)
