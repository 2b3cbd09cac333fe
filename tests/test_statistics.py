"""Test quantiles, row numbering and the normality test against NumPy."""

from statistics import NormalDist

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from panelrank.functions.normal import normal_quantile, normal_upper_tail
from panelrank.operators.columns import derive_columns
from panelrank.operators.distributions import shapiro_wilk
from panelrank.operators.ordering import number_rows
from panelrank.operators.quantiles import find_quantiles
from panelrank.plans import profiling
from tests import brute_force
from tests.helpers import (
    INF,
    NAN,
    assert_same_rows,
    column,
    run_sql_definition,
    capture_physical_plans,
    session_settings,
)


@pytest.mark.parametrize(("parts", "subcells"), [(4, 65_536), (10, 8)])
def test_exact_quantiles_of_edge_case_distributions(spark, parts, subcells):
    rng = np.random.default_rng(1)
    size = 3001
    samples = {
        "narrow": 1e9 + rng.normal(size=size),
        "mostly_zero": np.where(rng.random(size) < 0.6, -0.0, rng.normal(size=size)),
        "all_magnitudes": rng.choice([-1, 1], size)
        * 10.0 ** rng.uniform(-320, 300, size),
        "invalid mixed in": rng.choice([NAN, INF, -INF, 1.5, 2.5, 7.0], size),
        "single": np.array([3.0] + [NAN] * (size - 1)),
        "void": np.full(size, NAN),
    }
    actual = find_quantiles(
        spark.createDataFrame(pa.table(samples)),
        list(samples),
        parts,
        subcells=subcells,
    )
    assert list(actual) == list(samples)[:-1]
    for name, quantiles in actual.items():
        values = np.sort(samples[name][np.isfinite(samples[name])])
        assert quantiles.lower == tuple(
            values[k * (len(values) - 1) // parts] for k in range(1, parts)
        )
        assert quantiles.interpolated == pytest.approx(
            np.quantile(values, np.arange(1, parts) / parts), rel=1e-12, abs=0
        )


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(st.floats(-1e300, 1e300), min_size=1, max_size=40))
def test_exact_quartiles_of_any_values(spark, values):
    actual = find_quantiles(spark.createDataFrame(pa.table({"x": values})), ["x"], 4)[
        "x"
    ]
    assert actual.lower == tuple(
        sorted(values)[k * (len(values) - 1) // 4] for k in (1, 2, 3)
    )


def test_quantiles_stay_within_requested_rank_error(spark):
    rng = np.random.default_rng(14)
    samples = {"wide": rng.normal(size=2001), "narrow": 1e9 + rng.normal(size=2001)}
    for name, quantiles in find_quantiles(
        spark.createDataFrame(pa.table(samples)), list(samples), 10, 0.02
    ).items():
        rank_errors = np.arange(200, 2000, 200) - np.searchsorted(
            np.sort(samples[name]), quantiles.lower
        )
        assert ((rank_errors >= 0) & (rank_errors <= 40)).all()


def test_approximate_quantiles_stay_within_rank_error_bound(spark, medium_dir, odd_dir):
    for data_dir in (medium_dir, odd_dir):
        panel = run_sql_definition(data_dir, "distinct_features").to_pandas()
        estimates = profiling.approximate_feature_quantiles(spark, data_dir).collect()
        assert len(estimates) == 15 * 11
        for feature, level_pct, count, estimate in estimates:
            values = panel[feature].dropna()
            assert count == len(values)
            assert estimate in set(values) if count else estimate is None
            assert (values < estimate).sum() <= (level_pct / 100 + 0.001) * count + 1
            assert (values <= estimate).sum() >= (level_pct / 100 - 0.001) * count - 1


def test_rows_are_numbered_across_partitions(spark):
    pdf = pd.DataFrame(
        {
            "kind": np.arange(999) % 3 // 2,
            "value": np.random.default_rng(2).permutation(999),
        }
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_df = number_rows(
            spark.createDataFrame(pdf), order=["value"], within=["kind"]
        )
    expected = pdf.assign(
        row_count=pdf.groupby("kind").value.transform("size"),
        row_no=pdf.groupby("kind").value.rank().astype(int) - 1,
    )
    assert numbered_df.rdd.getNumPartitions() > 1
    assert_same_rows(numbered_df, expected)


def test_normal_distribution_functions(spark):
    levels = [1e-15, 1e-9, 0.001, 0.074, 0.076, 0.5, 0.8, 0.99, 1 - 1e-13]
    quantiles_df = derive_columns(
        spark.createDataFrame(pa.table({"p": levels})), *normal_quantile("p", "z")
    )
    assert column(quantiles_df, "z", "p") == pytest.approx(
        [NormalDist().inv_cdf(p) for p in levels], rel=1e-13
    )
    tails_df = quantiles_df.selectExpr("p", f"{normal_upper_tail('z')} AS tail")
    assert column(tails_df, "tail", "p") == pytest.approx(
        [1 - p for p in levels], abs=1e-7
    )


def test_normality_job_matches_reference_implementation(spark, data_dir):
    panel = run_sql_definition(data_dir, "distinct_features").to_pandas()
    _assert_normality(profiling.normality_test(spark, data_dir), panel, columns=5)


def test_shapiro_wilk_handles_small_sample_sizes(spark):
    rng = np.random.default_rng(3)
    panel = pd.DataFrame(
        {
            f"n{n}": pd.Series(1e6 + rng.normal(size=n))
            for n in (2, 3, 4, 5, 6, 11, 12, 6000)
        }
    )
    keyed_df = spark.createDataFrame(
        pa.table(panel.assign(ticker=panel.index, trade_date=0))
    )
    _assert_normality(shapiro_wilk(keyed_df, list(panel)), panel, columns=8)


def test_shapiro_wilk_matches_published_example(spark):
    """Check the eleven weights from Shapiro and Wilk (1965), for which W is 0.79 and p is below 0.01."""
    weights = [148, 154, 158, 160, 161, 162, 166, 170, 182, 195, 236]
    panel = spark.createDataFrame(
        pa.table({"ticker": weights, "trade_date": weights, "weight": weights})
    )
    result = shapiro_wilk(panel, ["weight"]).first()
    assert result.w_statistic == pytest.approx(0.79, abs=0.005)
    assert 0.001 < result.p_value < 0.01


def _assert_normality(result_df, panel, columns):
    rows = result_df.collect()
    assert len(rows) == columns
    for feature, count, w_statistic, p_value, is_normal in rows:
        values = panel[feature].dropna().to_numpy()
        expected_w, expected_p = brute_force.shapiro_wilk(values)
        assert count == len(values)
        if np.isnan(expected_w):
            assert (w_statistic, p_value, is_normal) == (None, None, None)
        else:
            assert (w_statistic, p_value, is_normal) == (
                pytest.approx(expected_w, abs=1e-9),
                pytest.approx(expected_p, abs=1e-5),
                expected_p > 0.05,
            )


def test_correlation_matrix_runs_single_query(spark, small_dir):
    assert (
        len(
            capture_physical_plans(
                spark, lambda: profiling.correlation_matrix(spark, small_dir)
            )
        )
        == 1
    )
