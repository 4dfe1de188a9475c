"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, Row, SparkSession

from lakesteward.frames import create_local_df

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    " \t\x0b\x0c\r\n",
    "a",
    "A",
    "123 456",
    "...!?",
    "\x00 nul\x00led",
    "no break line\x85next\x1cfield",
    "ÉCOLE école ÉCOLE İstanbul ΟΔΟΣ straße",
    "日本語のテキスト 😀😀 \U00010d50",
    "one two three four",
    "ONE  two\tthree\nFOUR",
    "one two three four five",
    "la la la la la la la la",
    "x" * 3_000,
    "ab" * 700,
    "line\r\nline\r\nline",
]


def generate_text(
    rng: random.Random, n_words: int, syllables: str = "ta ri no ke mu sa é lo vi the"
) -> str:
    """Generate random pseudo-words mixed with English stop words."""
    syllable_list = syllables.split()
    return " ".join(
        (
            rng.choice(["the", "of", "and"])
            if rng.random() < 0.2
            else "".join(rng.choices(syllable_list, k=3))
        )
        for _ in range(n_words)
    )


def make_near_duplicate(rng: random.Random, text: str, n_edits: int) -> str:
    """Return a copy of `text` with `n_edits` randomly chosen words replaced."""
    words = text.split(" ")
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def make_corpus(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a multi-partition DataFrame of documents with IDs starting at 0."""
    return create_local_df(
        spark, list(enumerate(texts)), "doc_id bigint, text string"
    ).repartition(3)


def collect_sorted_by_id(df: DataFrame) -> list[Row]:
    return sorted(df.collect(), key=lambda row: row["doc_id"])


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
