"""Extract metric rows from report pages.

A *reader* extracts numeric facts from page text. `create_llm_reader` uses a caller-supplied language model;
`read_by_rules` needs no model and matches units and keywords in English and French.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from datetime import datetime

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakesteward.config import MEASURES
from lakesteward.frames import union_by_name
from lakesteward.functions.times import timestamp_literal
from lakesteward.functions.values import all_not_null

# Maps pages to rows of `file_hash`, `page_number`, `place` (order within the page) and the FACT_SCHEMA fields.
Reader = Callable[[DataFrame], DataFrame]
FACT_SCHEMA = "struct<year: bigint, measure: string, value: double, currency: string>"

SHEET_MEASURES = {
    "Environmental": MEASURES["environmental"],
    "Financials": MEASURES["financials"],
}

_CURRENCY_PATTERN = r"(?-i:EUR|USD|GBP|CHF|JPY|CNY|CAD|AUD|SEK|DKK|NOK)"
_TONNES_PATTERN = r"(?:(?-i:[kM]?t)|tonnes?|tons?)(?:\b|(?=CO2))"
_MONEY_SCALE_PATTERN = r"(?:millions?|billions?|milliards?|mn|bn|m)\b"
_MONEY_PATTERN = rf"(?:(?-i:[A-Z]{{3}})\h)?{_MONEY_SCALE_PATTERN}(?:\h{_CURRENCY_PATTERN})?|(?-i:Md?[A-Z]{{3}})\b"

# Base-10 exponents for scale words and unit prefixes.
_SCALES = (
    (3, r"\b(?:thousand|mille|milliers|(?-i:kt|GWh))"),
    (6, r"\b(?:million|mn\b|m\b(?!³)|(?-i:Mt|M[A-Z]{3}\b))"),
    (9, r"\b(?:billion|milliard|bn\b|(?-i:Md[A-Z]{3}\b))"),
)

# Candidate measures and their keywords for each unit pattern. The closest keyword before a number takes precedence.
_UNIT_MEASURES = (
    (rf"{_TONNES_PATTERN}\h*(?:of\h|de\h)?CO2\w*", {"carbon_emissions": "^"}),
    (
        rf"{_TONNES_PATTERN}(?!\h(?:of|de)\b)",
        {"carbon_emissions": r"emitted|[eé]missions"},
    ),
    (r"[MG]Wh", {"energy_mwh": "^"}),
    (r"m3|m³|cubic met\w+", {"water_m3": r"water|\beau\b"}),
    (r"%", {"renewable_pct": r"renewable|renouvelable"}),
)
_MONEY_MEASURES = {
    "revenue": r"revenue|turnover|chiffre d['’]affaires",
    "net_income": r"net income|net profit|résultat net",
    "total_assets": r"total assets|total de l['’]actif",
}
_SCALE_WORD_PATTERN = (
    r"(?:(?:thousand|mille|milliers|millions?|billions?|milliards?)\h(?:de\h)?)?"
)
_UNIT_PATTERN = rf"{_SCALE_WORD_PATTERN}(?:{'|'.join(unit for unit, _ in _UNIT_MEASURES)}|{_TONNES_PATTERN})|{_MONEY_PATTERN}"

# Each lookbehind is preceded by a much cheaper lookahead that rejects nearly every position.
_NUMBER_PATTERN = r"(?=[-\d])(?<![\w.,])-?(?:\d{1,3}(?:[\h,.]\d{3})+|\d+)(?:[.,]\d+)?"
_QUANTITY_PATTERN = rf"(?iu)({_NUMBER_PATTERN})\h*({_UNIT_PATTERN})"

# Match years, excluding comparison baselines. The second pattern matches a year after a number in the same clause.
_YEAR_PATTERN = (
    r"(?=\d{4})(?<![\d.,]|compared with |compared to |than in |versus |since |par rapport à )"
    r"((?:19|20)\d\d)(?![.,]?\d)"
)
_FOLLOWING_YEAR_PATTERN = rf"\A(?:(?!\b(?:and|but|while|et|mais)\b)[^,;\d])*?(?:\b(?:in|for|en|pour)\h(?:FY\h?)?|\(){_YEAR_PATTERN}"

# A mid-sentence line break: after a token that can't end a sentence, or before one that can't start one.
_LINE_WRAP_PATTERN = (
    r"(?<=[,:]|\b(?:of|in|to|and|was|were|de|en|et))\h*\n\h*"
    rf"|(?<![.;!?\s])\h*\n\h*(?=[\p{{Ll}}\d]|CO2|[MG]Wh|(?:Md?)?{_CURRENCY_PATTERN})"
)

PROMPT = (
    "List the figures that this page of a company report states, as a JSON array of objects with the fields "
    "year, measure, value and currency. Use only these measures: {measures}. Give emissions in tonnes and money "
    "in millions. Answer with the array alone.\n\n"
)


def read_by_rules(pages: DataFrame) -> DataFrame:
    """Extract facts from sentences containing a number, unit and year, and from tables with year headers."""
    is_table_row = F.col("line").contains("|")
    sentences = F.posexplode(F.split("line", r"(?<=[.;])\h+")).alias("part", "sentence")
    prose = (
        _extract_lines_with_digits(pages).where(~is_table_row).select("*", sentences)
    )
    table_rows = _extract_lines_with_digits(
        pages.where(F.col("page_text").contains("|"))
    ).where(is_table_row)
    quantities = union_by_name([prose, _table_cells_to_sentences(table_rows)]).select(
        "*",
        F.posexplode(
            F.regexp_extract_all("sentence", F.lit(_QUANTITY_PATTERN), 0)
        ).alias("index", "quantity"),
    )
    segments = F.split("sentence", _QUANTITY_PATTERN)
    index = F.col("index")
    with_context = quantities.select(
        "file_hash",
        "page_number",
        F.array("position", "part", index).alias("place"),
        F.regexp_extract("quantity", _QUANTITY_PATTERN, 1).alias("figure"),
        F.regexp_extract("quantity", _QUANTITY_PATTERN, 2).alias("unit"),
        F.array_join(F.slice(segments, 1, index + 1), ";").alias("before"),
        F.array_join(F.slice(segments, index + 2, F.size(segments)), ";").alias(
            "after"
        ),
    )
    facts = with_context.select(
        "file_hash", "page_number", "place", F.inline(F.array(_parse_fact()))
    )
    return facts.where(all_not_null("year", "measure"))


def create_llm_reader(
    load_model: Callable[[], Callable[[list[str]], list[str]]],
    sheets: Mapping[str, Sequence[str]] = SHEET_MEASURES,
) -> Reader:
    """Create a reader that prompts a language model with the full text of each page.

    `load_model` is called once per task and returns a function that maps a batch of prompts to responses.
    Responses that aren't in the requested JSON format yield no facts.
    """
    prompt = PROMPT.format(
        measures=", ".join(name for names in sheets.values() for name in names)
    )

    @F.pandas_udf("string")
    def query_model(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        predict = load_model()
        for texts in batches:
            yield pd.Series(predict([prompt + text for text in texts]), dtype=object)

    def extract_facts(pages: DataFrame) -> DataFrame:
        responses = F.from_json(
            query_model.asNondeterministic()("page_text"), f"array<{FACT_SCHEMA}>"
        )
        facts = pages.where(F.col("page_text") != "").select(
            "*", F.posexplode(responses).alias("place", "statement")
        )
        return facts.select("file_hash", "page_number", "place", "statement.*")

    return extract_facts


def extract_metric_rows(
    pages: DataFrame,
    reader: Reader = read_by_rules,
    sheets: Mapping[str, Sequence[str]] = SHEET_MEASURES,
) -> DataFrame:
    """Pivot extracted facts to one row per report and year, taking the company from the cover page's first line.

    If a report gives a measure more than once for a year, the first occurrence is used.
    """
    measures = [name for names in sheets.values() for name in names]

    def first_value_where(condition: Column, column: str) -> Column:
        return F.min(
            F.when(condition, F.struct("page_number", "place", "value", "currency"))
        )[column]

    metrics = (
        reader(pages)
        .where(all_not_null("year", "value") & F.col("measure").isin(measures))
        .groupBy("file_hash", "year")
        .agg(
            first_value_where(F.col("currency").isNotNull(), "currency").alias(
                "currency"
            ),
            *(
                first_value_where(F.col("measure") == name, "value").alias(name)
                for name in measures
            ),
        )
    )
    title = F.trim(F.substring_index("page_text", "\n", 1))
    companies = pages.where(F.col("page_number") == 1).select(
        "file_hash", F.nullif(F.translate(title, " ", "_"), F.lit("")).alias("company")
    )
    return metrics.join(companies, "file_hash", "left").select(
        F.col("file_hash").alias("hash"), "year", "company", "currency", *measures
    )


def to_deliveries(
    metrics: DataFrame,
    as_of: datetime,
    sheets: Mapping[str, Sequence[str]] = SHEET_MEASURES,
) -> DataFrame:
    """Convert metric rows to the delivery format that the loader validates, with a deterministic `extract_id`."""
    payloads = union_by_name(
        metrics.where(F.coalesce(*measures).isNotNull()).select(
            F.lit(sheet).alias("sheet"),
            F.to_json(F.struct("hash", "year", "company", "currency", *measures)).alias(
                "payload"
            ),
        )
        for sheet, measures in sheets.items()
    )
    extract_id = F.xxhash64("sheet", "payload").alias("extract_id")
    return payloads.select(
        extract_id, "sheet", "payload", timestamp_literal(as_of).alias("extracted_at")
    )


def _extract_lines_with_digits(pages: DataFrame) -> DataFrame:
    """Rejoin wrapped sentences and return each `line` containing a digit, with its `position` on the page."""
    text = F.col("page_text")
    # Pad table rows with blank lines so they aren't merged into wrapped sentences.
    text = F.when(
        text.contains("|"), F.regexp_replace(text, r"(?m)^.*\|.*$", "\n$0\n")
    ).otherwise(text)
    text = F.regexp_replace(text, rf"(?=\h*\n)(?:{_LINE_WRAP_PATTERN})(?!\n)", " ")
    lines = pages.select(
        "file_hash",
        "page_number",
        F.posexplode(F.split(text, "\n")).alias("position", "line"),
    )
    return lines.where(F.col("line").rlike("[0-9]"))


def _parse_fact() -> Column:
    """Parse `figure` and `unit` into a fact struct, using the sentence context in `before` and `after`."""
    unit = F.col("unit")
    before = F.col("before")
    after = F.col("after")

    def extract_or_null(text: Column, pattern: str) -> Column:
        return F.nullif(F.regexp_extract(text, f"(?iu){pattern}", 1), F.lit(""))

    def match_measure(measures: Mapping[str, str]) -> Column:
        last_keyword = F.regexp_extract(
            before, rf"(?iu).*({'|'.join(measures.values())})", 1
        )
        return F.coalesce(
            *(
                F.when(last_keyword.rlike(f"(?iu){pattern}"), name)
                for name, pattern in measures.items()
            )
        )

    is_money = unit.rlike(rf"(?iu)\A(?:{_MONEY_PATTERN})\z")
    measure = F.coalesce(
        F.when(is_money, match_measure(_MONEY_MEASURES)),
        *(
            F.when(
                F.concat(unit, after).rlike(
                    rf"(?iu)\A{_SCALE_WORD_PATTERN}(?:{pattern})"
                ),
                match_measure(measures),
            )
            for pattern, measures in _UNIT_MEASURES
        ),
    )
    year = F.coalesce(
        extract_or_null(after, _FOLLOWING_YEAR_PATTERN),
        extract_or_null(before, f".*{_YEAR_PATTERN}"),
        extract_or_null(after, _YEAR_PATTERN),
    )
    # Monetary values are stored in millions. Scale via scientific notation to avoid float multiplication error.
    exponent = F.coalesce(
        *(F.when(unit.rlike(f"(?iu){pattern}"), power) for power, pattern in _SCALES),
        F.lit(0),
    )
    value = F.concat_ws(
        "e", _normalize_number(F.col("figure")), exponent - 6 * is_money.cast("int")
    )
    currency = F.coalesce(
        *(
            extract_or_null(text, rf".*(?<=\b|\bM|\bMd)({_CURRENCY_PATTERN})\b")
            for text in (unit, before, after)
        )
    )
    return F.struct(year, measure, value, F.when(is_money, currency)).try_cast(
        FACT_SCHEMA
    )


def _normalize_number(number: Column) -> Column:
    """Strip thousands separators. The last comma is a decimal separator unless it matches English digit grouping."""
    has_decimal_comma = number.rlike(r",\d+\z") & ~number.rlike(
        r"\A-?[1-9]\d{0,2}(,\d{3})+\z"
    )
    normalized_french = F.translate(F.regexp_replace(number, r"[\h.]", ""), ",", ".")
    return F.when(has_decimal_comma, normalized_french).otherwise(
        F.regexp_replace(number, r"[\h,]", "")
    )


def _table_cells_to_sentences(table_rows: DataFrame) -> DataFrame:
    """Convert each value cell of `label (unit) | 12.5 | ...` to a sentence with the year from its column header."""
    label = F.col("cells")[0]
    header = F.when(label.rlike(r"(?iu)\A(year|année|exercice)\z"), F.col("cells"))
    # Tables can span pages, so each window partition holds all table rows of one report.
    report_window = Window.partitionBy("file_hash").orderBy("page_number", "position")
    unit = F.regexp_extract(label, r"\((.*)\)", 1)
    return (
        table_rows.withColumn("cells", F.split(F.trim("line"), r"\h*\|\h*"))
        .withColumn("years", F.last(header, ignorenulls=True).over(report_window))
        .select("*", F.posexplode("cells").alias("part", "cell"))
        .where(F.col("part") > 0)
        .withColumn(
            "sentence",
            F.concat_ws(" ", label, F.get("years", "part"), F.lit(":"), "cell", unit),
        )
    )
