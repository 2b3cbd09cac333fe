"""Tests for training jobs: held-out accuracy, saved models, reports, resuming and retraining."""

import json
import logging
import shutil

import numpy as np
import pandas as pd
import pytest
from panelrank.plans import retraining
from panelrank.ranker.registry import ModelRegistry, load_ranker
from tests.brute_force import mean_ndcg
from tests.helpers import as_pandas, assert_same_rows, make_data_dir, run_sql


def gain_over_constant_scores(scored_pdf):
    return mean_ndcg(scored_pdf) - mean_ndcg(scored_pdf.assign(score=0))


def file_mtimes(directory):
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def run_retraining(spark, data_dir, output_dir, floor=1e9):
    return as_pandas(
        retraining.retrain_on_trigger(
            spark, data_dir, str(output_dir), sharpe_floor=floor, max_trees=2
        )
    )


def test_ranker_above_sharpe_floor_is_not_retrained(spark, odd_dir, tmp_path):
    assert set(run_retraining(spark, odd_dir, tmp_path, floor=-1e9).model_version) == {
        0
    }
    assert (
        load_ranker(spark, f"{tmp_path}/models").digest
        == load_ranker(spark, odd_dir).digest
    )
    assert (
        list(pd.read_parquet(tmp_path / "monthly_review").must_retrain) == [False] * 3
    )


def test_retrains_after_every_two_months_below_sharpe_floor(
    spark, medium_dir, tmp_path
):
    def make_input_dir(name, last_date, label_expr="return_7d"):
        select_sql = f"SELECT * REPLACE ({label_expr} AS return_7d) FROM feature_rows"
        sql = f"{select_sql} WHERE trade_date BETWEEN '2025-01-01' AND '{last_date}'"
        return make_data_dir(
            tmp_path / name, like=medium_dir, feature_rows=run_sql(medium_dir, sql)
        )

    def read_monthly_review():
        return pd.read_parquet(tmp_path / "out" / "monthly_review").sort_values(
            "month_start"
        )

    picks = run_retraining(
        spark, may_dir := make_input_dir("may", "2025-05-20"), tmp_path / "out"
    )
    assert list(picks.model_version) == [
        (date.month - 1) // 2 for date in picks.trade_date
    ]
    assert (
        picks.trade_date.nunique()
        == run_sql(may_dir, "SELECT DISTINCT trade_date FROM feature_rows").num_rows
    )
    initial_review = read_monthly_review()
    assert (list(initial_review.model_version), list(initial_review.must_retrain)) == (
        [0, 0, 1, 1],
        [False, True] * 2,
    )

    assert_same_rows(run_retraining(spark, may_dir, tmp_path / "out"), picks)
    assert_same_rows(read_monthly_review(), initial_review)
    resumed_picks = run_retraining(
        spark, make_input_dir("june", "2025-06-20"), tmp_path / "out"
    )
    assert_same_rows(
        resumed_picks[resumed_picks.trade_date <= max(picks.trade_date)], picks
    )
    assert len(resumed_picks) > len(picks) and list(
        read_monthly_review().model_version
    ) == [0, 0, 1, 1, 2]

    # Check for label leakage: labels for February's last seven trading days were not yet known at the first retraining.
    perturbed_label_expr = "if(trade_date >= '2025-02-20', -3, 1) * return_7d"
    run_retraining(
        spark,
        make_input_dir("other", "2025-03-20", perturbed_label_expr),
        tmp_path / "blind",
    )
    registries = [
        ModelRegistry(spark, f"{tmp_path}/{run}/models") for run in ("out", "blind")
    ]
    assert (
        len({registry.load(registry.published()[1]).digest for registry in registries})
        == 1
    )
