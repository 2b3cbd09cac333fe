"""Check that each job with a SQL definition matches that query's result in DuckDB."""

import pytest

from panelrank.jobs import discover_jobs
from panelrank.sql_definitions import list_definition_names
from tests.helpers import assert_same_rows, run_sql_definition, run_parametrised_cases

JOBS = discover_jobs()


@pytest.fixture(scope="module")
def outcomes(request, spark, small_dir, odd_dir):
    def run_job_and_sql(name, tables):
        data_dir = {"sample": small_dir, "hand-made": odd_dir}[tables]
        return JOBS[name](spark, data_dir).toArrow(), run_sql_definition(data_dir, name)

    return run_parametrised_cases(
        request, test_job_matches_its_definition, run_job_and_sql
    )


@pytest.mark.parametrize("tables", ["sample", "hand-made"])
@pytest.mark.parametrize(
    "name", [name for name in list_definition_names() if name in JOBS]
)
def test_job_matches_its_definition(outcomes, name, tables):
    actual, expected = outcomes[frozenset([name, tables])].result()
    assert expected.num_rows > 0
    assert actual.schema.types == expected.schema.types
    assert [column.null_count for column in actual] == [
        column.null_count for column in expected
    ]
    assert_same_rows(actual, expected)
