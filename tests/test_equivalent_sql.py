"""Compare reports with their equivalent SQL queries run in DuckDB."""

from importlib import resources

import pytest

from tests.support import assert_matches_sql
from topicmill import queries

SQL_QUERY_NAMES = sorted(
    file.name.removesuffix(".sql")
    for file in (resources.files(queries) / "sql").iterdir()
)


@pytest.mark.parametrize("name", SQL_QUERY_NAMES)
def test_report_matches_equivalent_sql(spark, data, name):
    assert_matches_sql(
        queries.get_reports()[name](spark, data.path),
        queries.get_equivalent_sql(name),
        data,
    )
