"""Test that every query with reference SQL returns the same schema and rows as that SQL."""

import importlib
import importlib.util
from functools import partial

import pytest

from chartspark.plans.catalog import discover_queries
from tests.support import assert_rows_equal, run_duckdb, submit_jobs


def _discover_reference_sql():
    for name, query in discover_queries().items():
        module_name = f"{query.__module__}_sql"
        if importlib.util.find_spec(module_name):
            if sql := getattr(importlib.import_module(module_name), name.upper(), None):
                yield name, sql


REFERENCE_SQL = dict(_discover_reference_sql())


@pytest.fixture(scope="module")
def results(spark, data_dir):
    def run_query(name):
        return discover_queries()[name](spark, data_dir).toArrow()

    return submit_jobs({name: partial(run_query, name) for name in REFERENCE_SQL})


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_query_matches_reference_sql(results, data_dir, name):
    actual = results[name].result()
    expected = run_duckdb(data_dir, REFERENCE_SQL[name])
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert expected.num_rows > 0
    assert_rows_equal(actual, expected)
