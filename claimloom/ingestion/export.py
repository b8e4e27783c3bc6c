"""Export flat tables as gzipped JSON Lines using each feed's nested schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.feeds import CLAIMS, COVERAGE, PATIENTS, PRIOR_AUTH, Feed
from claimloom.operators.documents import nest_fields
from claimloom.operators.frames import cached
from claimloom.session import map_concurrently
from claimloom.sources import filesystem
from claimloom.sources.warehouse import Warehouse

# Length of the coverage period, counted from the enrollment date.
COVERAGE_DAYS = 365

_FIRST_WORD_PATTERN = r"\P{IsWhite_Space}+"


def export_feed(warehouse: Warehouse, feed: Feed, df: DataFrame) -> DataFrame:
    """Overwrite `exports/<feed>` with one JSON document per row and read the result back.

    Documents contain the feed fields present in `df`, with explicit nulls. Previous exports are
    archived in `superseded_exports`.
    """
    spark = warehouse.spark
    export_dir = warehouse.path(f"exports/{feed.name}")
    fields = [field for field in feed.fields if field.name in df.columns]
    nested_df = nest_fields(df, fields)
    writer = nested_df.write.format("json").options(
        compression="gzip", ignoreNullFields=False
    )
    archive_dir = warehouse.path(f"superseded_exports/{feed.name}")
    filesystem.publish_folder(spark, export_dir, archive_dir, writer.save)
    exported_df = spark.read.schema(nested_df.schema).json(export_dir, mode="FAILFAST")
    return exported_df.selectExpr(
        *(f"{field.path} AS {field.name}" for field in fields)
    )


def export_feeds(
    warehouse: Warehouse,
    claims_df: DataFrame,
    members_df: DataFrame,
    prior_auth_df: DataFrame,
) -> dict[Feed, DataFrame]:
    """Export all four feeds, recomputing derived columns to keep them consistent.

    Line of business is the first word of the plan type, coverage dates are derived from the
    enrollment date, and member liability is the allowed amount minus the paid amount.
    """
    line_of_business = F.regexp_substr("plan_type", F.lit(_FIRST_WORD_PATTERN))
    with cached(
        members_df.withColumn("line_of_business", line_of_business)
    ) as patients_df:
        tables = {
            CLAIMS: claims_df.withColumn(
                "member_liability", F.col("allowed_amount") - F.col("paid_amount")
            ),
            PATIENTS: patients_df,
            COVERAGE: patients_df.select(
                "member_id",
                "plan_type",
                "line_of_business",
                F.col("enrollment_date").alias("coverage_start"),
                F.date_add("enrollment_date", COVERAGE_DAYS).alias("coverage_end"),
            ),
            PRIOR_AUTH: prior_auth_df,
        }
        exported_dfs = map_concurrently(
            warehouse.spark,
            tables,
            lambda feed: export_feed(warehouse, feed, tables[feed]),
        )
    return dict(zip(tables, exported_dfs))
