"""Test fitted transforms against NumPy, and check their saved statistics."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from panelrank.plans import features
from panelrank.sources.tables import read_features
from tests.brute_force import KEYS, yeo_johnson
from tests.helpers import assert_same_rows, column, run_sql_definition, read_csv_dataset


def test_power_transform_selects_optimal_exponent(spark, data_dir, tmp_path):
    clipped = (
        run_sql_definition(data_dir, "clip_outliers")
        .to_pandas()
        .drop(columns="sentiment")
    )
    expected = clipped[KEYS].join(clipped.drop(columns=KEYS).apply(yeo_johnson))
    assert_same_rows(features.power_transform(spark, data_dir, str(tmp_path)), expected)
    assert (
        list(read_csv_dataset(tmp_path / "transformed"))
        == read_features(spark, data_dir).columns
    )
