"""Tests for the command-line interface."""

import pandas as pd
import pytest

from panelrank.cli import main
from panelrank.jobs import discover_jobs
from tests.helpers import day


def test_runs_job_with_options(spark, odd_dir, tmp_path, caplog):
    options = [
        "--date",
        "2024-01-10",
        "--output-dir",
        str(tmp_path),
        "--save-result",
        f"{tmp_path}/rows",
    ]
    assert main(["last_day_top_ten", odd_dir, *options]) == 0
    assert set(pd.read_parquet(tmp_path / "rows").trade_date) == {day(9)}
    assert (tmp_path / "top_ten_champion").is_dir()
    assert "last_day_top_ten succeeded" in caplog.text


@pytest.mark.parametrize(
    "name", ["score_stream", "retrain_on_trigger", "merge_quote_batches"]
)
def test_stateful_job_requires_output_dir(name, capsys):
    with pytest.raises(SystemExit):
        main([name, "tables"])
    assert "required: --output-dir" in capsys.readouterr().err


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in discover_jobs())
