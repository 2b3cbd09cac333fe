"""Test helpers for building small tables and comparing results."""

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelrank.sources.tables import SCHEMAS
from panelrank.sql_definitions import load_definition

NAN, INF = float("nan"), float("inf")


def day(offset):
    """Return the date ``offset`` days after Monday, 1 January 2024."""
    return dt.date(2024, 1, 1) + dt.timedelta(days=int(offset))


def instant(hours):
    """Return the UTC timestamp ``hours`` after the start of 2024."""
    return dt.datetime(2024, 1, 1, tzinfo=dt.UTC) + dt.timedelta(hours=int(hours))


@contextmanager
def session_settings(spark, settings):
    """Temporarily override Spark session settings, restoring them on exit."""
    previous = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous.items():
            spark.conf.set(key, value)


def run_parametrised_cases(request, test, action):
    """Run ``action`` for each selected case of a parametrised test and return futures keyed by parameter values.

    Query planning dominates the runtime of jobs on small tables, so several run concurrently.
    """
    cases = [
        item.callspec.params for item in request.session.items if item.function is test
    ]
    with ThreadPoolExecutor(4) as pool:
        return {frozenset(case.values()): pool.submit(action, **case) for case in cases}


def run_sql(data_dir, sql):
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return pa.table(connection.sql(sql).arrow())


def run_sql_definition(data_dir, name):
    """Run a job's SQL definition to get its expected output."""
    return run_sql(data_dir, load_definition(name))


def arrow_table(name, rows):
    """Build an Arrow table from dictionaries using the named input table's schema. Omitted columns are null."""
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    )


def make_data_dir(folder, like=None, **tables):
    """Write the given tables (rows or Arrow tables) to ``folder`` and symlink the rest from ``like``."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        path = folder / f"{name}.parquet"
        if tables.get(name) is not None:
            pq.write_table(
                (
                    tables[name]
                    if isinstance(tables[name], pa.Table)
                    else arrow_table(name, tables[name])
                ),
                path,
            )
        elif like and name not in tables:
            path.symlink_to(Path(like) / path.name)
    return str(folder)


def capture_physical_plans(spark, action):
    """Run ``action`` and return the physical plans of the queries it executes."""

    def get_recent_plans():
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        store = spark._jsparkSession.sharedState().statusStore()
        recent = store.executionsList(max(store.executionsCount() - 100, 0), 100)
        return {
            run.executionId(): run.physicalPlanDescription()
            for run in map(recent.apply, range(recent.size()))
        }

    last_execution_id = max(get_recent_plans(), default=-1)
    action()
    return [
        plan
        for execution_id, plan in get_recent_plans().items()
        if execution_id > last_execution_id
    ]


def read_csv_dataset(path):
    """Read a CSV dataset's part files in filename order, as an external tool would."""
    parts = (
        pd.read_csv(part, keep_default_na=False, na_values=[""])
        for part in sorted(Path(path).glob("part-*.csv"))
    )
    return pd.concat([part for part in parts if len(part)], ignore_index=True)


def as_pandas(table):
    if isinstance(table, DataFrame):
        table = table.toArrow()
        float_cols = (
            values for values in table.columns if pa.types.is_floating(values.type)
        )
        assert not any(
            pc.any(pc.is_nan(values)).as_py() for values in float_cols
        ), "NaN must not stand in for null"
    return table.to_pandas() if isinstance(table, pa.Table) else table


def column(df, name, order_by="trade_date"):
    """Collect one column of a Spark DataFrame as a list, sorted by ``order_by``."""
    return [row[name] for row in df.orderBy(order_by).collect()]


def assert_same_rows(actual, expected, atol=1e-9, rtol=1e-9):
    """Assert equal columns and rows, ignoring row order. Floats may differ within tolerance; nulls must match."""
    actual, expected = as_pandas(actual), as_pandas(expected)
    assert list(actual.columns) == list(expected.columns)
    assert len(actual) == len(expected)
    float_cols = [
        name
        for name in actual
        if "f" in (actual[name].dtype.kind, expected[name].dtype.kind)
    ]
    sort_cols = [name for name in actual if name not in float_cols] + float_cols
    actual, expected = (
        table.sort_values(sort_cols, ignore_index=True) for table in (actual, expected)
    )
    for name in sort_cols:
        if name in float_cols:
            matches = np.isclose(
                actual[name].astype(float),
                expected[name].astype(float),
                rtol,
                atol,
                equal_nan=True,
            )
        else:
            matches = (actual[name] == expected[name]) | (
                actual[name].isna() & expected[name].isna()
            )
        display_cols = list(dict.fromkeys([*sort_cols[:2], name]))
        assert (
            matches.all()
        ), f"{name} differs:\n{actual.loc[~matches, display_cols].head()}\n{expected.loc[~matches, display_cols].head()}"
