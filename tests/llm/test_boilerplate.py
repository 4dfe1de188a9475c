"""Test that a line is removed as boilerplate if and only if enough distinct sites share it."""

from __future__ import annotations

from lakesteward.frames import create_local_df
from lakesteward.llm.boilerplate import remove_boilerplate, find_shared_lines
from tests.comparison import assert_same_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, get_executed_plan

PAGES = "source string, text string"


def test_removes_lines_shared_across_sites(spark, split_hot_keys):
    unique_lines = [f"line {i}" for i in range(30_000)]
    cases = [
        ("a", "first\nBanner\n\npair\nBanner", "first\n\npair", 5, 2),
        ("b", " Banner\r\n\npair\nbanner", "\npair\nbanner", 4, 1),
        ("", "Banner", "", 1, 1),
        (None, "pair\nBanner\n", "pair\n", 3, 1),
        ("c", "\n\n", "\n\n", 3, 0),
        ("c", None, None, 0, 0),
        ("c", "\nBanner\n".join(unique_lines), "\n".join(unique_lines), 59_999, 29_999),
        *[("a", "own footer\nBanner", "own footer", 2, 1)] * 50,
    ]
    cleaned = remove_boilerplate(
        create_local_df(spark, [case[:2] for case in cases], PAGES), min_sites=3
    )
    assert "Python" not in get_executed_plan(cleaned)
    assert_same_rows(cleaned, [(site, *expected) for site, _, *expected in cases])


def test_texts_without_boilerplate_are_unchanged(spark):
    rows = [(site, text) for site in "ab" for text in EDGE_CASE_TEXTS]
    assert_same_rows(
        remove_boilerplate(create_local_df(spark, rows, PAGES), min_sites=3).select(
            "source", "text"
        ),
        rows,
    )


def test_site_threshold_is_exact_with_low_precision_sketches(spark):
    site_counts = [1, 50, *range(380, 420), 2_000]
    occurrences = [
        (str(n_sites), f"site {n_sites}/{site}")
        for n_sites in site_counts
        for site in range(n_sites)
    ]
    shared_lines = find_shared_lines(
        create_local_df(spark, occurrences * 2, "line_key string, site string"), 400, 8
    ).collect()
    assert sorted(int(row["line_key"]) for row in shared_lines) == [
        *range(400, 420),
        2_000,
    ]
    assert [row["line_key"] for row in shared_lines if not row["exact"]] == ["2000"]
    assert all(
        row["sites"] == int(row["line_key"]) for row in shared_lines if row["exact"]
    )
