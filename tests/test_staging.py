"""Tests for staging merges, incremental loads, rebuilds and error replay."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from claimloom.dataset import Dataset
from claimloom.defaults import CUTOFF
from claimloom.feeds import CLAIMS, COVERAGE, PATIENTS, PRIOR_AUTH
from claimloom.functions.payload import Field
from claimloom.functions.periods import loaded_before
from claimloom.operators.changes import apply_changes, compute_net_changes
from claimloom.operators.frames import cached
from claimloom.plans.build import build_star
from claimloom.staging.load import load_staging, rebuild_staging, replay_errors
from claimloom.staging.merge import sync_feed_schema, merge, merge_into, read_merged
from claimloom.staging.typed import stage
from tests.builders import (
    FEB,
    JAN,
    MAR,
    NOW,
    claim,
    coverage,
    load,
    patient,
    raw,
    request,
)
from tests.support import assert_same_rows, stopping_at, list_parquet_files, values


def reference_merge(rows: list[dict], feed) -> list[tuple]:
    """Merge in plain Python: for each load in order, upsert the last row per key."""
    sort_cols = ["source_file", *feed.field_names]
    table = {}
    for loaded_at in sorted({row["loaded_at"] for row in rows}):
        load_rows = [row for row in rows if row["loaded_at"] == loaded_at]
        load_rows.sort(
            key=lambda row: [(row[name] is not None, row[name]) for name in sort_cols]
        )
        for key, row in {row[feed.key]: row for row in load_rows}.items():
            existing = table.get(key, row)
            table[key] = row | {
                name: existing[name] for name in ("loaded_at", *feed.insert_only)
            }
    return [tuple(row.values()) for row in table.values()]


@pytest.mark.parametrize("feed", [CLAIMS, PRIOR_AUTH], ids=lambda feed: feed.name)
def test_out_of_order_batches_match_reference_merge(
    spark, awkward_tables, warehouse, feed
):
    table = warehouse.merged(feed)
    with cached(Dataset(spark, awkward_tables).staged(feed)) as staged_df:
        bucket = F.pmod(F.xxhash64(*staged_df.columns), F.lit(3))
        for batch_index, bucket_id in enumerate([0, 1, 2, 1]):
            merge_into(
                table,
                staged_df.filter(bucket == bucket_id),
                feed,
                f"batch-{batch_index}",
            )
        expected = reference_merge([row.asDict() for row in staged_df.collect()], feed)
    assert_same_rows(read_merged(table, feed).collect(), expected)


@pytest.mark.parametrize(
    ("feed", "last"), [(CLAIMS, "status"), (PRIOR_AUTH, "procedure_code")]
)
def test_pruning_trailing_fields_does_not_change_merge_result(
    spark, awkward_tables, feed, last
):
    dataset = Dataset(spark, awkward_tables)
    pruned_feed = feed.up_to(last)
    assert values(dataset.merged(pruned_feed)) == values(
        dataset.merged(feed), *pruned_feed.columns
    )


def test_claim_adjustment_overwrites_with_nulls_but_keeps_first_load_time(spark):
    raw_df = raw(
        spark, load(JAN, claim(paid=60)), load(FEB, claim(paid=None), file="b.json")
    )
    merged_df = merge(stage(raw_df, CLAIMS), CLAIMS)
    assert values(merged_df, "paid_amount", "source_file", "loaded_at") == [
        (None, "b.json", JAN)
    ]


def test_prior_auth_decision_preserves_insert_only_fields(spark):
    decision = request(status="denied", urgency="urgent", submitted_date="2025-02-01")
    raw_df = raw(spark, load(JAN, request()), load(FEB, decision))
    merged_df = merge(stage(raw_df, PRIOR_AUTH), PRIOR_AUTH)
    assert values(merged_df, "status", "urgency", "submitted_date") == [
        ("denied", None, date(2025, 1, 10))
    ]


def test_schema_evolution_adds_field_and_preserves_insert_only_fields(spark, warehouse):
    table = warehouse.merged(PRIOR_AUTH)
    new_feed = PRIOR_AUTH.plus(Field("channel"))
    first_df = raw(
        spark, load(JAN, request(urgency="routine"), request("A2", channel="fax"))
    )
    merge_into(table, stage(first_df, PRIOR_AUTH), PRIOR_AUTH, "first")
    sync_feed_schema(table, new_feed)
    merge_into(
        table,
        stage(raw(spark, load(FEB, request(channel="web"))), new_feed),
        new_feed,
        "second",
    )
    assert values(table.read(), "pa_id", "urgency", "channel") == [
        ("A1", "routine", "web"),
        ("A2", None, None),
    ]


def test_merge_keeps_latest_loaded_coverage_regardless_of_coverage_dates(spark):
    raw_df = raw(spark, load(JAN, coverage()), load(FEB, coverage(start="2020-01-01")))
    assert values(merge(stage(raw_df, COVERAGE), COVERAGE), "coverage_start") == [
        date(2020, 1, 1)
    ]


@pytest.mark.parametrize(
    ("stop", "logged_failures"),
    [("claims_errors", 1), ("merged_claims", 1), ("audit/run_log", 0)],
)
def test_restarted_load_is_idempotent(spark, warehouse, stop, logged_failures):
    first_df = raw(spark, load(JAN, claim("C1"), claim(None)))
    second_df = raw(
        spark, load(FEB, claim("C1", paid=5), claim("C2"), claim("C2"), None)
    )
    warehouse.raw(CLAIMS).append(first_df)
    load_staging(warehouse, [CLAIMS])
    warehouse.raw(CLAIMS).append(second_df)
    with stopping_at(stop):
        load_staging(warehouse, [CLAIMS])
    for expected_counts in [(4, 1, 1, 1), (0, 0, 0, 0)]:
        counts = values(load_staging(warehouse, [CLAIMS]))
        assert counts == [(name, *expected_counts, 2, 2) for name in ("all", "claims")]

    assert values(warehouse.merged(CLAIMS).read(), "claim_id", "paid_amount") == [
        ("C1", 5),
        ("C2", 60),
    ]
    assert values(warehouse.errors(CLAIMS).read(), "rejected_at") == [NOW, NOW]
    log_df = warehouse.audit.table.read()
    assert values(log_df, "status", "rows_loaded", "rows_rejected") == [
        *[("FAILED", 0, 0)] * logged_failures,
        ("SUCCESS", 1, 1),
        ("SUCCESS", 3, 1),
    ]


def test_rebuild_replaces_table_atomically(spark, warehouse):
    old = raw(spark, load(JAN, claim("C1")))
    new = raw(spark, load(FEB, claim("C2"), claim("C2")))
    rebuild_staging(warehouse, lambda feed: old, [CLAIMS])
    with stopping_at("stg_claims"):
        rebuild_staging(warehouse, lambda feed: new, [CLAIMS])
    assert values(warehouse.staged(CLAIMS).read(), "claim_id") == ["C1"]
    for _ in range(2):
        rebuild_staging(warehouse, lambda feed: new, [CLAIMS])
        assert values(warehouse.staged(CLAIMS).read(), "claim_id") == ["C2", "C2"]


def test_replay_merges_rows_as_if_never_rejected(spark, warehouse):
    raw_df = raw(
        spark,
        load(JAN, claim(None, claimId="C1", paid=1), claim("C2", paid=1)),
        load(
            FEB,
            claim("C2", "", memberId="M2", paid=2),
            claim(None, claimId="C3"),
            claim(None),
        ),
        load(MAR, claim("C1", paid=3), claim("C2", paid=3)),
    )
    warehouse.raw(CLAIMS).append(raw_df)
    load_staging(warehouse, [CLAIMS])
    with stopping_at("claims_errors/000003"):
        replay_errors(warehouse, CLAIMS)
    replay_df = replay_errors(warehouse, CLAIMS)
    assert values(replay_df, "claim_id", "was_new") == [
        ("C1", False),
        ("C2", False),
        ("C3", True),
    ]
    assert values(replay_df, "repaired_rows") == [1, 1, 1]
    files_before = list_parquet_files(warehouse.root)
    assert values(replay_errors(warehouse, CLAIMS)) == values(replay_df)
    assert list_parquet_files(warehouse.root) == files_before

    assert values(
        warehouse.merged(CLAIMS).read(), "claim_id", "paid_amount", "loaded_at"
    ) == [
        ("C1", 3, JAN),
        ("C2", 3, JAN),
        ("C3", 60, FEB),
    ]
    assert values(warehouse.errors(CLAIMS).read(), "rejection_reason") == [
        "null claim_id"
    ]


def test_replayed_members_appear_in_dim_member_history(spark, warehouse):
    valid = patient(plan="A")
    misnamed_key = patient(None, memberId="M1", plan="B")
    raw_df = raw(spark, load(JAN, valid), load(FEB, misnamed_key), load(MAR, valid))
    warehouse.raw(PATIENTS).append(raw_df)
    build_star(warehouse)
    replay_errors(warehouse, PATIENTS)
    build_star(warehouse)
    history_df = warehouse.dim_member.read()
    assert values(history_df, "valid_from", "plan_type") == [
        (JAN, "A"),
        (FEB, "B"),
        (MAR, "A"),
    ]


def test_applying_net_changes_reproduces_target_snapshot(spark, awkward_tables):
    staged_df = Dataset(spark, awkward_tables).staged(CLAIMS)
    before_df, after_df = (
        merge(staged_df.filter(condition), CLAIMS).select(*CLAIMS.field_names)
        for condition in (loaded_before(CUTOFF), ~loaded_before(CUTOFF))
    )
    changes_df = compute_net_changes(
        before_df, after_df, CLAIMS.key, CLAIMS.field_names[1:]
    )
    assert set(values(changes_df, "op")) == {"insert", "update", "delete"}
    result_df = apply_changes(
        before_df, changes_df.withColumn("step", F.lit(1)), CLAIMS.key, "step"
    )
    assert_same_rows(result_df.collect(), after_df.collect())
