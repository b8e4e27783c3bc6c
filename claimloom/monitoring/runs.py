"""Reports on the audit log."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimloom.functions.numbers import count_total, count_where, percent
from claimloom.functions.periods import month_start
from claimloom.operators.joins import lookup_join
from claimloom.sources.audit import FAILED, SKIPPED, SUCCESS

RECENT_STEP_COUNT = 10

_SUCCESS_TIME = f"CASE WHEN status = '{SUCCESS}' THEN run_ts END"


def get_latest_steps(log_df: DataFrame, limit: int = RECENT_STEP_COUNT) -> DataFrame:
    """Return the most recent steps, numbered from newest to oldest."""
    newest_first = [F.desc("run_ts"), F.desc("log_id")]
    row_no = F.row_number().over(Window.orderBy(*newest_first)).alias("row_no")
    output_cols = (
        "step_name",
        "source",
        "rows_loaded",
        "rows_rejected",
        "status",
        "run_ts",
    )
    return log_df.orderBy(*newest_first).limit(limit).select(row_no, *output_cols)


def summarize_run_health(
    log_df: DataFrame, limit: int = RECENT_STEP_COUNT
) -> DataFrame:
    """Return one row of totals for the most recent steps."""
    return get_latest_steps(log_df, limit).agg(
        F.count("*").alias("runs"),
        count_where(f"status = '{SUCCESS}'").alias("successful_runs"),
        count_total("rows_loaded").alias("rows_loaded"),
        count_total("rows_rejected").alias("rows_rejected"),
    )


def monthly_history(log_df: DataFrame) -> DataFrame:
    """Aggregate runs, outcomes and row counts by step and month."""
    monthly_df = log_df.groupBy(
        "step_name", month_start("run_ts").alias("run_month")
    ).agg(
        F.count("*").alias("runs"),
        count_where(f"status = '{SUCCESS}'").alias("succeeded"),
        count_where(f"status = '{FAILED}'").alias("failed"),
        count_where(f"status = '{SKIPPED}'").alias("skipped"),
        count_total("rows_loaded").alias("rows_loaded"),
        count_total("rows_rejected").alias("rows_rejected"),
        F.expr(f"max({_SUCCESS_TIME}) AS last_success"),
    )
    reject_pct = percent("rows_rejected", "rows_loaded + rows_rejected", 2).alias(
        "reject_pct"
    )
    return monthly_df.select(*monthly_df.columns[:-1], reject_pct, "last_success")


def failures_with_recovery(log_df: DataFrame) -> DataFrame:
    """Return each failed step with `recovered_at`, the time at which that step next succeeded.

    The log has few distinct step names, so a window partitioned only by step would sort a step's
    entire history in one task. Instead, look for the next success on the day of the failure, then
    fall back to the first success on a later day.
    """
    log_df = log_df.withColumn("day", F.expr("CAST(run_ts AS date)"))
    run_times_df = (
        log_df.filter(F.col("status").isin(SUCCESS, FAILED) & F.isnotnull("step_name"))
        .groupBy("step_name", "day", "run_ts")
        .agg(F.expr(f"min({_SUCCESS_TIME}) AS success"))
    )
    daily_df = run_times_df.groupBy("step_name", "day").agg(
        F.min("success").alias("success")
    )

    def find_next_success(
        df: DataFrame, partition_cols: list[str], order_col: str, output_col: str
    ) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(F.desc(order_col))
        next_success = F.min("success").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return df.select("step_name", order_col, next_success.alias(output_col))

    same_day_df = find_next_success(
        run_times_df, ["step_name", "day"], "run_ts", "same_day"
    )
    later_day_df = find_next_success(daily_df, ["step_name"], "day", "later_day")
    failures_df = lookup_join(
        log_df.filter(F.col("status") == FAILED), same_day_df, ["step_name", "run_ts"]
    )
    return lookup_join(failures_df, later_day_df, ["step_name", "day"]).selectExpr(
        "log_id",
        "run_ts",
        "step_name",
        "source",
        "message",
        "coalesce(same_day, later_day) AS recovered_at",
    )
