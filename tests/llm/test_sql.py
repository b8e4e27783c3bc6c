"""Tests that corpus queries with a SQL equivalent return the same rows as DuckDB."""

import duckdb
import pytest

from claimloom.llm.queries import nearest_vectors, url_verdicts
from claimloom.sql import equivalent_sql
from tests.support import assert_same_rows


@pytest.mark.parametrize("query", [nearest_vectors, url_verdicts])
def test_query_matches_equivalent_sql(spark, large_tables, query):
    with duckdb.connect() as connection:
        for table in ("pages", "embeddings"):
            connection.read_parquet(f"{large_tables}/{table}.parquet").to_table(table)
        expected = connection.execute(equivalent_sql(query.__name__)).fetchall()
    assert_same_rows(query(spark, large_tables).collect(), expected)
