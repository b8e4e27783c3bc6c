"""Tests for query plan properties that matter at scale but do not affect small-input results."""

import random
from datetime import date, datetime, timedelta
from itertools import accumulate
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from claimloom.catalog import discover_queries
from claimloom.dataset import Dataset
from claimloom.defaults import CUTOFF
from claimloom.feeds import CLAIMS
from claimloom.ingestion.landing import filter_landed_between
from claimloom.marts.model import Model
from claimloom.marts.refresh import find_affected_claim_ids
from claimloom.monitoring.queries import source_freshness
from claimloom.operators.frames import create_literal_df
from claimloom.operators.joins import covering_period_join, lookup_join
from claimloom.operators.ranking import with_running_totals, with_rank
from claimloom.sources.tables import KeyedTable
from claimloom.staging.merge import merge
from claimloom.staging.typed import stage
from tests.support import (
    assert_same_rows,
    get_final_plan,
    get_max_shuffle_rows,
    settings,
    values,
)

# Spark settings that make a small table behave like one that is too large to broadcast.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.shuffle.partitions": "32",
}


def test_skew_join_applies_between_aggregations_on_the_join_key(spark):
    df = spark.range(0, 30000, 1, 8).selectExpr(
        "if(id % 3 = 0, '1', string(id)) AS key", "id"
    )
    lookup_df = (
        spark.range(30000).groupBy(F.col("id").cast("string").alias("key")).count()
    )
    totals_df = (
        lookup_join(df, lookup_df, ["key"])
        .groupBy("key")
        .agg(F.sum("id"), F.sum("count"))
    )
    with settings(spark, LARGE_TABLE_CONF):
        assert "skew=true" in get_final_plan(totals_df)


@pytest.mark.parametrize(
    ("name", "raw_tables"),
    [
        ("dedup_latest", 1),
        ("claims_by_period", 1),
        ("claims_by_plan", 2),
        ("claims_period_to_date", 2),
        ("coverage_on_date", 1),
        ("fct_claims_as_of", 2),
        ("plan_attribution_shift", 2),
        ("pa_backlog", 2),
        ("layer_row_counts", 4),
    ],
)
def test_query_parses_each_raw_table_once_and_uses_equi_joins(
    spark, sample_tables, name, raw_tables
):
    plan = get_final_plan(discover_queries()[name](spark, sample_tables))
    assert plan.count("parseJson") == raw_tables
    assert not any(
        node in plan for node in ("CartesianProduct", "NestedLoopJoin", "EvalPython")
    )


def test_merge_uses_partial_aggregation_and_pushes_down_load_filter(
    spark, sample_tables
):
    earlier, later = Dataset(spark, sample_tables).two_runs(None, CUTOFF)
    applied_ids = {earlier.history(CLAIMS).batch_after(lambda batch_id: False).id}
    batch = later.history(CLAIMS).batch_after(applied_ids.__contains__)
    plan = get_final_plan(merge(stage(batch.rows, CLAIMS), CLAIMS))
    assert "partial_max" in plan and "Window" not in plan
    assert "GreaterThanOrEqual(loaded_at" in plan


def test_read_keys_filters_table_before_any_shuffle(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id")
    for size in (1000, 500):
        table.upsert(spark.range(size))
    plan = get_final_plan(table.read_keys(spark.range(3)))
    _, join_subtree = plan.split("LeftSemi")
    assert "Exchange" not in join_subtree.partition("FileScan")[0]
    assert "LessThanOrEqual(id,2)" in plan


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0], ids=["broadcast", "sieve"])
def test_reading_upserted_table_does_not_shuffle_unchanged_rows(
    spark, tmp_path, broadcast_bytes
):
    def make_df(count, value):
        return spark.range(0, 20_000, 20_000 // count).selectExpr(
            "string(id)", f"{value} AS value"
        )

    table = KeyedTable(spark, str(tmp_path), "id")
    table.upsert(make_df(20_000, 1).union(spark.sql("SELECT NULL, 1")))
    table.upsert(make_df(100, 2))
    table.upsert(make_df(10, 3).union(make_df(10, 4)))
    expected = [
        (str(id_), 1 if id_ % 200 else 2) for id_ in range(20_000) if id_ % 2000
    ]
    expected += [
        (str(id_), value) for id_ in range(0, 20_000, 2000) for value in (3, 4)
    ]
    with (
        settings(spark, LARGE_TABLE_CONF),
        patch("claimloom.operators.joins.BROADCAST_BYTES", broadcast_bytes),
        patch("claimloom.sources.tables._SMALL_UPSERT_BYTES", broadcast_bytes),
    ):
        full_df = table.read()
        subset_df = table.read_keys(make_df(200, 0))
        assert (
            0 < get_max_shuffle_rows(full_df) < 1000
            and 0 < get_max_shuffle_rows(subset_df) < 1000
        )
        assert_same_rows(full_df.collect(), [*expected, (None, 1)])
        assert_same_rows(
            subset_df.collect(), [row for row in expected if int(row[0]) % 100 == 0]
        )


def test_finding_affected_claims_does_not_shuffle_fact_table(spark, warehouse):
    def claims(start, end, name):
        return spark.range(start, end).selectExpr(
            *("string(id) AS claim_id", "string(id % 5000) AS provider_npi"),
            *(f"'{name}' AS provider_name", "string(NULL) AS provider_specialty"),
        )

    warehouse.fct_claims.upsert(
        claims(0, 20_000, "Old").withColumn("service_date", F.lit(CUTOFF))
    )
    warehouse.fct_claims.upsert(claims(5007, 5008, "New"))
    warehouse.dim_provider.upsert(
        claims(7, 8, "New").union(claims(8, 99, "Old")).drop("claim_id")
    )
    incoming_df = claims(20_007, 20_009, "New").withColumn(
        "rejection_reason", F.lit(None)
    )
    with (
        settings(spark, LARGE_TABLE_CONF),
        patch("claimloom.marts.refresh.materialize", lambda df, label: df),
    ):
        affected_df = find_affected_claim_ids(warehouse, Model(), incoming_df)
        assert get_max_shuffle_rows(affected_df) < 100
        assert values(affected_df) == ["10007", "15007", "20007", "20008", "7"]


def test_filtering_files_by_landing_time_does_not_shuffle_lines(spark):
    lines_df = spark.range(20_000).selectExpr(
        "string(id % 10) AS file_name",
        "make_timestamp_ntz(2026, 1, id % 10 + 1, 0, 0, 0) AS landed_at",
    )
    with settings(spark, LARGE_TABLE_CONF):
        filtered_df = filter_landed_between(
            lines_df, datetime(2026, 1, 2), datetime(2026, 1, 4)
        )
        assert get_max_shuffle_rows(filtered_df) < 1000
        assert values(filtered_df, "file_name") == ["1"] * 2000 + ["2"] * 2000


def test_marts_build_does_not_persist_dataframes(spark, awkward_tables):
    with patch.object(type(spark.range(1)), "persist", side_effect=AssertionError):
        discover_queries()["marts_build"](spark, awkward_tables)


def test_schema_drift_plan_has_no_sort(spark, sample_tables):
    assert "Sort" not in get_final_plan(
        discover_queries()["payload_schema_drift"](spark, sample_tables)
    )


@pytest.mark.parametrize("lengths", [(-1, 3), (0, 60), (0, 40_000)], ids=str)
def test_covering_period_join_handles_hot_key_without_row_explosion(spark, lengths):
    rng = random.Random(2)
    start_date = date(1950, 1, 1)
    days = [start_date + timedelta(offset) for offset in range(20_000)]
    periods = [("M", day, day + timedelta(rng.randint(*lengths))) for day in days[5::2]]
    expected = []
    open_periods = []
    end_by_start = {start: end for _, start, end in periods}
    for day in days:
        open_periods += [(day, end_by_start[day])] if day in end_by_start else []
        while open_periods and open_periods[-1][1] < day:
            open_periods.pop()
        expected.append(
            ("M", day, *(open_periods[-1] if open_periods else (None, None)))
        )

    df = create_literal_df(spark, [("M", day) for day in days], "key string, day date")
    periods_df = create_literal_df(spark, periods, "key string, first date, last date")
    assert (
        values(covering_period_join(df, periods_df, "key", "day", "first", "last"))
        == expected
    )


def test_source_freshness_prunes_payload_column(spark, sample_tables):
    assert "raw_data" not in get_final_plan(source_freshness(spark, sample_tables))


def test_running_totals_and_ranks_are_correct_across_range_partitions(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice(["a", "a", "b", None]), id_, rng.randrange(-3, 40))
        for id_ in range(400)
    ]
    df = create_literal_df(spark, rows, "team string, id int, score int")
    with settings(spark, LARGE_TABLE_CONF):
        totals = with_running_totals(df, "team", [F.asc("id")], ["score"]).collect()
        ranks = values(with_rank(df, "team", "score", "rank"), "id", "rank")

    teams = [[row for row in rows if row[0] == team] for team in ("a", "b", None)]
    assert_same_rows(
        totals,
        [
            (*row, running_total, sum(score for _, _, score in team))
            for team in teams
            for row, running_total in zip(
                team, accumulate(score for _, _, score in team)
            )
        ],
    )
    assert ranks == [
        (id_, 1 + sum(other[0] == team and other[2] > score for other in rows))
        for team, id_, score in rows
    ]
