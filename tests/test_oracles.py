"""Every job with expected-result SQL returns exactly the rows of that SQL, on regular and odd tables."""

import pytest

from roadhealth.plans import jobs
from roadhealth.plans.oracles import oracle_queries
from tests.compare import assert_same, duckdb_result, duckdb_types
from tests.conftest import data_dir

ORACLES = oracle_queries()


@pytest.mark.parametrize("name", sorted(ORACLES))
@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_job_matches_expected_sql(spark, name, tables):
    folder = f"{data_dir()}/{tables}"
    result = getattr(jobs, name)(spark, folder)
    assert_same(result, duckdb_result(folder, ORACLES[name]))


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_job_column_types_match_expected_sql(spark, name):
    folder = f"{data_dir()}/sf0.001"
    result = getattr(jobs, name)(spark, folder)
    assert [t for _, t in result.dtypes] == duckdb_types(folder, ORACLES[name])
