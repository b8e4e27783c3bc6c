"""Tests for SCD2 member history, the claim fact, incremental loads and the authorization mart."""

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import functions as F

from claimloom.defaults import CALENDAR
from claimloom.feeds import CLAIMS, PATIENTS, PRIOR_AUTH
from claimloom.functions.periods import Calendar
from claimloom.marts.authorizations import (
    build_authorization_mart,
    aggregate_by_line_of_business,
)
from claimloom.marts.claims import claim_fact, claims_as_of_service
from claimloom.marts.dashboard import authorization_kpis
from claimloom.marts.dates import build_date_dimension
from claimloom.marts.incremental import (
    ColumnChanges,
    load_incremental_by_cursor,
    restate_period,
    upsert_with_schema_sync,
)
from claimloom.marts.members import update_member_history, member_versions
from claimloom.marts.providers import current_providers, extract_claim_providers
from claimloom.operators.frames import create_literal_df
from claimloom.sources.tables import KeyedTable, MonthlyTable
from claimloom.staging.merge import merge
from claimloom.staging.typed import stage
from tests.builders import APR, FEB, JAN, MAR, NOW, claim, load, patient, raw, request
from tests.support import stopping_at, values

DATED_SCHEMA = "key string, day date, value int"


def staged(spark, feed, *loads):
    return stage(raw(spark, *loads), feed)


def merged(spark, feed, *documents):
    return merge(staged(spark, feed, load(JAN, *documents)), feed)


def test_scd2_creates_versions_only_for_tracked_column_changes(spark):
    staged_df = staged(
        spark,
        PATIENTS,
        load(JAN, patient(), patient("M2")),
        load(FEB, patient(gender="unknown")),
        load(MAR, patient(zip_code=None)),
        load(APR, patient(), patient()),
    )
    history_df = member_versions(staged_df)
    assert values(
        history_df, "member_id", "valid_from", "valid_to", "zip_code", "gender"
    ) == [
        ("M1", JAN, MAR, "01234", "other"),
        ("M1", MAR, APR, None, "other"),
        ("M1", APR, None, "01234", "other"),
        ("M2", JAN, None, "01234", "other"),
    ]
    assert len(set(values(history_df, "scd_id"))) == 4


def test_scd2_handles_late_arriving_data_and_retries_after_failure(spark, warehouse):
    on_time_df = staged(
        spark, PATIENTS, load(JAN, patient(plan="A")), load(MAR, patient(plan="A"))
    )
    late_df = staged(spark, PATIENTS, load(FEB, patient(plan="B")))
    update_member_history(warehouse, on_time_df, "first")
    (first_id,) = values(warehouse.dim_member.read(), "scd_id")
    with stopping_at("dim_member"):
        update_member_history(warehouse, late_df, "second")
    for batch_id in ("second", "second", "sent-again"):
        update_member_history(warehouse, late_df, batch_id)

    history_df = warehouse.dim_member.read()
    assert values(history_df, "valid_from", "valid_to", "plan_type") == [
        (JAN, FEB, "A"),
        (FEB, MAR, "B"),
        (MAR, None, "A"),
    ]
    assert first_id in values(history_df, "scd_id")


def test_as_of_join_uses_member_version_valid_at_start_of_service_date(spark):
    plans = {JAN: "A", datetime(2025, 2, 1): "B", datetime(2025, 3, 1, 0, 0, 1): "C"}
    loads = (load(loaded_at, patient(plan=plan)) for loaded_at, plan in plans.items())
    history_df = member_versions(staged(spark, PATIENTS, *loads))
    days = [None, "2025-01-01", "2025-01-31", "2025-02-01", "2025-03-01", "2025-03-02"]
    claims_df = merged(
        spark, CLAIMS, *(claim(f"C{day}", service_date=day) for day in days)
    )
    joined_df = claims_as_of_service(claims_df, history_df)
    rows_by_date = values(joined_df, "service_date", "match_kind", "member_plan_type")
    assert [row[1:] for row in rows_by_date] == [
        ("none", None),
        ("backdated", "A"),
        ("in_force", "A"),
        ("in_force", "B"),
        ("in_force", "B"),
        ("in_force", "C"),
    ]


def test_claim_fact_has_one_row_per_claim_with_measures(spark):
    raw_claims_df = raw(
        spark,
        load(JAN, claim("C1", billed=3, allowed=2.5, paid=2), claim("C2", billed=0)),
        load(
            JAN,
            claim(
                "C3", "stranger", paid=None, service_date="2026-01-01", provider=None
            ),
        ),
        load(FEB, claim(None, provider={"npi": "P1", "name": "Renamed"})),
    )
    fact_df = claim_fact(
        merge(stage(raw_claims_df, CLAIMS), CLAIMS),
        merged(spark, PATIENTS, patient(), patient()),
        current_providers(extract_claim_providers(raw_claims_df)),
        CALENDAR,
    )
    assert values(
        fact_df, "claim_id", "line_of_business", "provider_name", "date_key"
    ) == [
        ("C1", "Gold", "Renamed", date(2025, 1, 15)),
        ("C2", "Gold", "Renamed", date(2025, 1, 15)),
        ("C3", None, None, None),
    ]
    measures = ("contractual_adjustment", "write_off_amount", "payment_rate_pct")
    assert values(fact_df, "claim_id", *measures) == [
        ("C1", Decimal("0.5"), Decimal("0.5"), Decimal("66.67")),
        ("C2", 20, -80, 0),
        ("C3", None, 20, None),
    ]


def test_incremental_load_upserts_only_rows_after_cursor(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "key")
    day = date(2025, 3, 1)
    load_incremental_by_cursor(table, create_literal_df(spark, [], DATED_SCHEMA), "day")
    load_incremental_by_cursor(
        table,
        create_literal_df(spark, [("a", day, 1), ("b", day, 1)], DATED_SCHEMA),
        "day",
    )
    updates = [("a", day, 2), ("b", date(2025, 3, 2), 2), ("c", day, 2), ("d", None, 2)]
    for _ in range(2):
        load_incremental_by_cursor(
            table, create_literal_df(spark, updates, DATED_SCHEMA), "day"
        )
        assert values(table.read(), "key", "value") == [("a", 1), ("b", 2)]


def test_restatement_handles_rows_moving_into_and_out_of_period(spark, tmp_path):
    january = date(2025, 1, 9)
    february = date(2025, 2, 9)
    april = date(2025, 4, 9)
    table = MonthlyTable(
        spark, str(tmp_path), f"{DATED_SCHEMA}, written_by string", "day"
    )
    existing_rows = [
        ("stays", january, 1),
        ("enters", february, 1),
        ("leaves", april, 1),
    ]
    table.replace_months(
        create_literal_df(spark, existing_rows, DATED_SCHEMA).withColumn(
            "written_by", F.lit("old")
        )
    )
    january_partition = table.months()["2025-01"]

    days = {"stays": january, "enters": april, "leaves": None, "new": january}
    source_rows = [(key, day, 2) for key, day in days.items()]
    period = Calendar(date(2025, 4, 1), date(2025, 6, 30))
    for batch_id in ("first", "first", "second"):
        restate_period(
            table,
            create_literal_df(spark, source_rows, DATED_SCHEMA),
            "key",
            period,
            batch_id,
        )
        assert values(table.read()) == [
            ("enters", april, 2, batch_id),
            ("leaves", None, 2, "first"),
            ("stays", january, 1, "old"),
        ]
    assert table.months()["2025-01"] == january_partition


def test_upsert_evolves_table_schema_to_match_source(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "key")
    table.replace(
        create_literal_df(spark, [("a", None, 1), ("b", None, 1)], DATED_SCHEMA)
    )
    source_df = create_literal_df(
        spark, [("b", 2**40, "x")], "key string, value bigint, note string"
    )
    assert upsert_with_schema_sync(table, source_df, "first") == ColumnChanges(
        ["note"], ["day"], ["value"]
    )
    assert upsert_with_schema_sync(table, source_df, "second") == ColumnChanges(
        [], [], []
    )
    assert values(KeyedTable(spark, str(tmp_path), "key").read()) == [
        ("a", 1, None),
        ("b", 2**40, "x"),
    ]


def test_date_dimension_derives_weekends_and_iso_weeks(spark):
    dates_df = build_date_dimension(
        spark, Calendar(date(2024, 12, 28), date(2024, 12, 30))
    )
    assert values(
        dates_df, "day_of_month", "day_name", "is_weekend", "week_of_year"
    ) == [
        (28, "Sat", True, 52),
        (29, "Sun", True, 52),
        (30, "Mon", False, 1),
    ]


def test_authorization_rates_include_all_requests(spark):
    requests_df = merged(
        spark,
        PRIOR_AUTH,
        request("A1", status="approved", decision_days=2, appeal_outcome="overturned"),
        request("A2", status="appealed", decision_days=7, denial_reason="b"),
        request("A3", status="Denied", decision_days=99, denial_reason="a"),
        *(request(f"P{i}", appeal_outcome="upheld") for i in range(13)),
        request("U1", "M2", status="denied", decision_days=10),
        request("U2", "stranger"),
    )
    members_df = merged(spark, PATIENTS, patient(), patient("M2", line="Unknown"))
    columns = (
        "line_of_business",
        "total_requests",
        "approval_rate_pct",
        "denial_rate_pct",
        "avg_decision_days",
        "appeal_overturn_rate_pct",
        "most_common_denial_reason",
    )
    assert values(build_authorization_mart(requests_df, members_df, NOW), *columns) == [
        ("Gold", 16, Decimal("6.3"), 0, Decimal("4.5"), 100, "a"),
        ("Unknown", 2, 0, 50, 10, None, None),
    ]
    kpis_df = authorization_kpis(aggregate_by_line_of_business(requests_df, members_df))
    assert values(kpis_df) == [(18, 1, 1, Decimal("7.3"), Decimal("6.3"))]
