"""Test helpers for comparing results, running equivalent SQL and simulating job failures."""

import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from pathlib import Path
from unittest.mock import patch

import duckdb
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from claimloom.dataset import INPUT_SCHEMAS
from claimloom.sql import equivalent_sql


class SimulatedInterruption(Exception):
    """Raised to simulate a job failing partway through."""


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return an in-process DuckDB connection with the input tables loaded."""
    connection = duckdb.connect()
    for name in INPUT_SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").to_table(name)
    return connection


def run_equivalent_sql(data_dir: str, query_name: str) -> list[tuple]:
    with connect(data_dir) as connection:
        return connection.execute(equivalent_sql(query_name)).fetchall()


def values(df: DataFrame, *columns: str) -> list:
    """Collect sorted rows (nulls first) as tuples, or as scalars if there is only one column."""
    rows = _sort_rows((df.select(*columns) if columns else df).collect())
    return [row[0] if len(row) == 1 else row for row in rows]


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Compare rows as multisets: floats with 1e-9 relative tolerance, other values exactly."""
    left = Counter(map(tuple, actual))
    right = Counter(map(tuple, expected))
    unexpected = _sort_rows((left - right).elements())
    missing = _sort_rows((right - left).elements())
    approx_missing = [
        tuple(
            pytest.approx(cell, rel=1e-9) if isinstance(cell, float) else cell
            for cell in row
        )
        for row in missing
    ]
    assert (
        unexpected == approx_missing
    ), f"unexpected {unexpected[:3]}, missing {missing[:3]}"


def list_parquet_files(directory: str | Path) -> set[Path]:
    return set(Path(directory).rglob("*.parquet"))


def run_in_parallel(
    request: pytest.FixtureRequest, job: Callable[..., object]
) -> Iterator[dict]:
    """Submit `job` with the parameters of each selected test that uses the requesting fixture.

    Small Spark jobs mostly wait, so several run concurrently. Yields futures keyed by test item.
    """
    selected = (
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    pool = ThreadPoolExecutor(max_workers=6)
    yield {item: pool.submit(job, **item.callspec.params) for item in selected}
    pool.shutdown(cancel_futures=True)


def get_final_plan(df: DataFrame) -> str:
    """Execute `df` and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_max_shuffle_rows(df: DataFrame) -> float:
    """Execute `df` and return the row count of its largest shuffle, to three significant digits."""
    df.collect()
    with redirect_stdout(StringIO()) as plan:
        df.explain("formatted")
    row_counts = re.findall(r"ShuffleQueryStage .*rowCount=([^)]+)", plan.getvalue())
    return max(map(float, row_counts), default=0)


@contextmanager
def settings(spark: SparkSession, changed: dict[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in changed}
    for key, value in changed.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def failing_writes(stops: Callable[[str], bool]) -> Iterator[None]:
    """Raise `SimulatedInterruption` on every write to a path for which `stops` returns true."""
    original_save = DataFrameWriter.save

    def save_or_raise(writer: DataFrameWriter, path: str) -> None:
        if stops(path):
            raise SimulatedInterruption(path)
        original_save(writer, path)

    with patch.object(DataFrameWriter, "save", save_or_raise):
        yield


@contextmanager
def stopping_at(path_part: str) -> Iterator[None]:
    """Fail writes to paths containing `path_part` and assert that the enclosed job raises."""
    with failing_writes(lambda path: path_part in path), pytest.raises(
        SimulatedInterruption
    ):
        yield


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    return sorted(
        map(tuple, rows), key=lambda row: [(cell is not None, cell) for cell in row]
    )
