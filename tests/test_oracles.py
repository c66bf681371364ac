"""Spark jobs against DuckDB statements of the same rules, over the sf0.01 tables and over
the small tables with nulls, repeated rows and repeated keys."""

import os

import pytest

from compare import assert_same, duck
from tessera.plans import jobs
from tessera.plans.oracles import ORACLE_SQL


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


@pytest.fixture(scope="module")
def odd_folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.fixture(scope="module")
def odd_con(odd_folder):
    return duck(odd_folder)


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_matches_sql(name, spark, folder, con):
    result = getattr(jobs, name)(spark, folder)
    assert_same(result, con, ORACLE_SQL[name])


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_matches_sql_on_odd_rows(name, spark, odd_folder, odd_con):
    result = getattr(jobs, name)(spark, odd_folder)
    assert_same(result, odd_con, ORACLE_SQL[name])
