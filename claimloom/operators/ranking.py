"""Running totals over groups too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimloom.scratch import materialize


def with_running_totals(
    df: DataFrame, group_col: str, order_by: Sequence[Column], measures: Sequence[str]
) -> DataFrame:
    """Add the cumulative sum `running_<measure>` and the group total `overall_<measure>`.

    `order_by` must be unique within a group and the measures non-null. A measure of 1 gives ranks.

    A plain window would sort a whole group in one task. Instead, the rows are range-partitioned,
    and each partition is summed independently and offset by the totals of the preceding ones. The
    partitions are materialized first because Spark samples their boundaries, which could otherwise
    differ between the two passes.
    """
    partitioned = df.repartitionByRange(F.col(group_col), *order_by)
    materialized = materialize(
        partitioned.withColumn("_range", F.spark_partition_id()), "ranges"
    )

    group_window = Window.partitionBy(group_col)
    preceding_window = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        materialized.groupBy(group_col, "_range")
        .agg(*(F.sum(name).alias(name) for name in measures))
        .select(
            F.struct(group_col, "_range").alias("_part"),
            *(
                F.sum(name).over(preceding_window).alias(f"_before_{name}")
                for name in measures
            ),
            *(
                F.sum(name).over(group_window).alias(f"overall_{name}")
                for name in measures
            ),
        )
    )

    running_window = (
        Window.partitionBy("_part")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        f"running_{name}": F.sum(name).over(running_window)
        + F.coalesce(f"_before_{name}", F.lit(0))
        for name in measures
    }
    return (
        materialized.withColumn("_part", F.struct(group_col, "_range"))
        .join(offsets, "_part")
        .withColumns(running_totals)
        .select(*df.columns, *running_totals, *(f"overall_{name}" for name in measures))
    )


def with_rank(
    df: DataFrame, group_col: str, score_col: str, rank_col: str
) -> DataFrame:
    """Add each row's rank by descending `score_col` within its group; ties share a rank.

    Only distinct scores are ranked, so any number of tied rows counts as one. `df` is read twice.
    """
    score_counts = df.groupBy(group_col, score_col).agg(F.count("*").alias("tied"))
    ranks = with_running_totals(
        score_counts, group_col, [F.desc(score_col)], ["tied"]
    ).select(
        F.struct(group_col, score_col).alias("_tie"),
        F.expr("running_tied - tied + 1").alias(rank_col),
    )
    return (
        df.withColumn("_tie", F.struct(group_col, score_col))
        .join(ranks, "_tie")
        .drop("_tie")
    )
