"""Test CLI argument handling, output and exit codes."""

from __future__ import annotations

import pytest

from lakesteward.cli import main


@pytest.fixture
def job(spark, small_dir, tmp_path) -> list[str]:
    return [
        "--warehouse",
        f"{tmp_path}/warehouse",
        "--plain-dir",
        small_dir,
        "--as-of",
        "2026-03-01T01:00+01:00",
    ]


def test_failed_quality_gate_returns_exit_code_one(job):
    assert main(["maintain", *job, "--as-of", "2099-01-01"]) == 1


def test_usage_errors_print_a_hint(job, tmp_path, capsys):
    (tmp_path / "settings.toml").write_text('colection = "misspelt"')
    invalid_args_by_hint = {
        "--remover": ["govern", *job, "--lake", str(tmp_path)],
        "colection": ["maintain", *job, "--config", f"{tmp_path}/settings.toml"],
        "detect_revisions": ["query", "unknown", "--data-dir", str(tmp_path)],
    }
    for hint, arguments in invalid_args_by_hint.items():
        with pytest.raises(SystemExit):
            main(arguments)
        assert hint in capsys.readouterr().err


def test_query_result_is_printed(spark, small_dir, capsys):
    assert (
        main(
            ["query", "quality_gates", "--data-dir", small_dir, "--as-of", "2099-01-01"]
        )
        == 0
    )
    assert "false" in capsys.readouterr().out
