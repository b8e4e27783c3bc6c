"""Small helpers for building and combining DataFrames."""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from claimloom.functions.periods import month_start


def union_all(dfs: Iterable[DataFrame], ragged: bool = False) -> DataFrame:
    """Union DataFrames by column name. If `ragged`, missing columns are filled with null."""
    return reduce(lambda acc, df: acc.unionByName(df, ragged), dfs)


def labelled(rows: DataFrame, **labels: str | int) -> DataFrame:
    """Prepend literal columns that identify the source of each row after a union."""
    return rows.select(
        *(F.lit(value).alias(name) for name, value in labels.items()), "*"
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame of metadata, such as file names or counts, without a Python worker."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def cluster_by_date(rows: DataFrame, date_col: str) -> DataFrame:
    """Cluster rows by date before writing, so date filters can skip files using min/max statistics.

    The rebalance hint splits large months across tasks and coalesces small ones.
    """
    rebalanced_df = rows.withColumn("_month", month_start(date_col)).hint(
        "rebalance", "_month"
    )
    return rebalanced_df.drop("_month").sortWithinPartitions(date_col)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within the context. Lineage is preserved, so lost blocks are recomputed.

    The cache is populated eagerly, because concurrent readers would otherwise each compute the rows.
    """
    rows.persist()
    try:
        rows.count()
        yield rows
    finally:
        rows.unpersist()
