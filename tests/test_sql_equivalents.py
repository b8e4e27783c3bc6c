"""Tests that queries match their SQL equivalents on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from claimloom.catalog import discover_queries
from claimloom.sql import equivalent_sql, has_sql
from tests.support import assert_same_rows, connect

QUERIES = discover_queries()
SPARK_TYPE_NAMES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def to_spark_type(duckdb_type: object) -> str:
    type_name = str(duckdb_type).lower()
    return SPARK_TYPE_NAMES.get(type_name, type_name)


def from_spark_and_sql(spark, tables, name):
    """Return (columns, rows) for both the Spark query and its DuckDB SQL equivalent."""
    result_df = QUERIES[name](spark, tables)
    with connect(tables) as connection:
        cursor = connection.execute(equivalent_sql(name))
        columns = [
            (column[0], to_spark_type(column[1])) for column in cursor.description
        ]
        return (result_df.dtypes, result_df.collect()), (columns, cursor.fetchall())


@pytest.fixture(scope="module")
def results(request, spark, any_tables):
    """Yield a future per selected query, run concurrently because small jobs mostly wait."""
    selected = (item for item in request.session.items if item.module is request.module)
    names = dict.fromkeys(item.callspec.params["name"] for item in selected)
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        name: pool.submit(from_spark_and_sql, spark, any_tables, name) for name in names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", list(filter(has_sql, QUERIES)))
def test_query_matches_sql_equivalent(results, name):
    (columns, rows), (expected_columns, expected_rows) = results[name].result()
    assert columns == expected_columns
    assert_same_rows(rows, expected_rows)
