"""Check that every query with reference SQL returns the same result as that SQL, on sample and edge-case data."""

import importlib
import importlib.util

import pytest

from streetbook.cli import available_queries
from tests.helpers import assert_same_rows, run_sql


def _get_queries_with_reference_sql():
    for name, query in available_queries().items():
        if importlib.util.find_spec(f"{query.__module__}_sql"):
            sql = getattr(
                importlib.import_module(f"{query.__module__}_sql"), name.upper(), None
            )
            if sql:
                yield pytest.param(query, sql, id=name)


@pytest.mark.parametrize(("query", "sql"), list(_get_queries_with_reference_sql()))
def test_query_matches_reference_sql(result, data_dir, sql):
    expected = run_sql(data_dir, sql)
    assert sorted(result.column_names) == sorted(expected.column_names)
    assert expected.num_rows > 0
    assert_same_rows(result, expected.select(result.column_names))
