"""Test that every query with a SQL definition returns the same rows as that definition."""

import pytest

from shelfsight.plans.definitions import has_sql_definition
from shelfsight.plans.registry import QUERIES
from tests.support import assert_same_rows, run_sql_definition


@pytest.mark.parametrize("name", [name for name in QUERIES if has_sql_definition(name)])
def test_query_matches_sql_definition(answer, data_dir, name):
    assert_same_rows(answer(name, data_dir), run_sql_definition(data_dir, name))
