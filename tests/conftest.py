"""Shared fixtures for the Spark session and sample tables."""

import os
from pathlib import Path

import pytest

from panelrank.runtime import build_session
from tests.helpers import make_data_dir
from tests.odd_tables import make_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.checkpoint.dir": str(tmp_dir / "shared"),
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir():
    """Sample data for fourteen tickers over a few months."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    """Sample data for about fifty tickers over two years."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory, small_dir):
    """Edge-case tables with duplicates, gaps, invalid numbers and malformed JSON."""
    return make_data_dir(
        tmp_path_factory.mktemp("odd"), like=small_dir, **make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory, small_dir):
    """Empty tables, except for the lexicon and the saved rankers."""
    return make_data_dir(
        tmp_path_factory.mktemp("empty"),
        like=small_dir,
        **{name: [] for name in make_edge_case_tables()}
    )


@pytest.fixture(params=["small_dir", "odd_dir"])
def data_dir(request):
    """Parametrise a test over the sample tables and the edge-case tables."""
    return request.getfixturevalue(request.param)
