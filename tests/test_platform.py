"""End-to-end tests for successive platform runs and the CLI."""

import json
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from claimloom.catalog import discover_queries
from claimloom.cli import main
from claimloom.feeds import CLAIMS, FEEDS, PATIENTS
from claimloom.functions.periods import Calendar
from claimloom.governance.views import get_governed_marts
from claimloom.marts.model import Model
from claimloom.operators.frames import create_literal_df
from claimloom.plans.build import build_star, compact_tables, parse_feed, stage_feed
from claimloom.plans.platform import run_platform
from claimloom.plans.queries import (
    MODEL_WITH_PROCEDURES,
    nightly_operations,
    platform_run,
)
from claimloom.plans.reports import line_summary
from claimloom.plans.withdrawal import withdraw_claims
from claimloom.quality.gate import ChecksFailed, Gate
from claimloom.sources.warehouse import GRANT_SCHEMA, Warehouse
from claimloom.sql import equivalent_sql
from claimloom.staging.deliveries import Deliveries
from tests.builders import (
    FEB,
    JAN,
    MAR,
    claim,
    coverage,
    write_landing_file,
    load,
    patient,
    raw,
    request,
    write_tables,
)
from tests.support import (
    assert_same_rows,
    connect,
    stopping_at,
    list_parquet_files,
    values,
)

# Writes to inject failures into, ordered so that each is still pending after the previous failure.
FAILURE_POINTS = ("raw/claims", "typed_claims", "merged_claims", "marts/fct_claims/")


def land_first_batch(landing):
    other_provider = {"npi": "P2", "name": "South Clinic"}
    claims = claim("C1"), claim("C2", "M2"), claim("C3", "M3", provider=other_provider)
    write_landing_file(
        landing, "claims-1.json.gz", *claims, claim("C4", "M4"), claim(None)
    )
    write_landing_file(
        landing, "patients-1.json", patient("M1"), patient("M2"), patient("M3")
    )
    write_landing_file(landing, "prior_auth-1.json", request(status="approved"))


def test_platform_run_matches_sql_over_raw_and_landed_rows(spark, any_tables):
    with connect(any_tables) as connection:
        connection.execute(f"CREATE TABLE landed AS {equivalent_sql('loadable_lines')}")
        for name in (feed.name for feed in FEEDS):
            new_rows_sql = f"SELECT * EXCLUDE (feed) FROM landed WHERE feed = '{name}'"
            connection.execute(f"INSERT INTO raw_{name} BY NAME {new_rows_sql}")
        expected = connection.execute(equivalent_sql("line_summary")).fetchall()
    assert_same_rows(platform_run(spark, any_tables).collect(), expected)


def test_run_resumes_from_each_failure_point(spark, warehouse, landing):
    land_first_batch(landing)
    write_landing_file(landing, "coverage-1.json", coverage(start=None))
    for failure_point in FAILURE_POINTS:
        with stopping_at(failure_point):
            run_platform(Warehouse(spark, warehouse.root), landing)
    for _ in range(2):
        run_platform(warehouse, landing)
        assert values(line_summary(warehouse, "engineer")) == [
            ("Gold", 3, 3, 3, 180, 1, 1),
            ("Unknown", 0, 0, 1, 60, 0, 0),
        ]

    assert warehouse.raw(CLAIMS).read().count() == 5
    assert warehouse.errors(CLAIMS).read().count() == 1
    assert len(warehouse.fct_claims.writes()) == 1
    failed_checks_df = warehouse.check_results.read().filter("NOT passed")
    assert values(failed_checks_df, "column_name") == ["coverage_start"]
    log_df = warehouse.audit.table.read()
    failed_steps = values(log_df.filter("status = 'FAILED'"), "step_name")
    assert failed_steps == [
        "marts.fct_claims",
        "raw.claims",
        "staging.claims",
        "staging.claims",
    ]
    succeeded_df = log_df.filter(
        "status = 'SUCCESS' AND step_name <> 'monitoring.freshness'"
    )
    succeeded_steps = values(succeeded_df, "step_name")
    assert len(succeeded_steps) == len(set(succeeded_steps)) == 16


def test_incremental_run_rewrites_only_affected_fact_rows(spark, warehouse, landing):
    land_first_batch(landing)
    run_platform(Warehouse(spark, warehouse.root, clock=lambda: JAN), landing)
    late_claim = claim(
        "C5", service_date="2024-01-01", provider={"npi": "P2", "name": "Renamed"}
    )
    write_landing_file(landing, "claims-2.json", late_claim)
    write_landing_file(
        landing,
        "patients-2.json",
        patient("M1"),
        patient("M2", line="Silver"),
        patient("M4"),
    )
    run_platform(Warehouse(spark, warehouse.root, clock=lambda: FEB), landing)

    fact_table = warehouse.fct_claims
    assert values(
        fact_table.read(), "claim_id", "line_of_business", "provider_name"
    ) == [
        ("C1", "Gold", "North Clinic"),
        ("C2", "Silver", "North Clinic"),
        ("C3", "Gold", "Renamed"),
        ("C4", "Gold", "North Clinic"),
        ("C5", "Gold", "Renamed"),
    ]
    rewritten_df = fact_table.read_batches(fact_table.newest_batch_id())
    assert values(rewritten_df, "claim_id") == ["C2", "C3", "C4", "C5"]

    warehouse.grants.replace(
        create_literal_df(spark, [("analyst", "Silver")], GRANT_SCHEMA)
    )
    marts = get_governed_marts(warehouse, "analyst")
    assert values(marts["dim_member"], "member_id", "dob", "valid_from") == [
        ("M2", None, FEB)
    ]
    assert marts["pa_metrics_mart"].isEmpty()
    assert values(marts["fct_claim_diagnoses"]) == [("C2", None)]


def test_new_claim_writes_one_fact_row_before_and_after_compaction(spark, warehouse):
    def load_and_build(*claim_ids, model=Model()):
        warehouse.raw(CLAIMS).append(raw(spark, load(JAN, *map(claim, claim_ids))))
        build_star(warehouse, model)
        return values(fact_table.read_batches(fact_table.newest_batch_id()), "claim_id")

    fact_table = warehouse.fct_claims
    assert load_and_build("C1", "C2") == ["C1", "C2"]
    assert load_and_build("C3") == ["C3"]
    compact_tables(warehouse)
    assert load_and_build("C4") == ["C4"]
    assert [write.is_full for write in fact_table.writes()] == [
        True,
        False,
        True,
        False,
    ]

    new_calendar_model = Model(calendar=Calendar(date(2026, 1, 1), date(2026, 1, 31)))
    assert load_and_build(model=new_calendar_model) == ["C1", "C2", "C3", "C4"]
    assert values(fact_table.read(), "date_key") == [None] * 4


def test_blocked_run_leaves_marts_unchanged_and_next_run_catches_up(spark, warehouse):
    warehouse.raw(CLAIMS).append(
        raw(spark, load(JAN, claim(paid=101), claim("C2", paid=101)))
    )
    run_platform(warehouse)
    mart_files = list_parquet_files(warehouse.path("marts"))

    warehouse.raw(CLAIMS).append(
        raw(spark, load(FEB, claim(paid=99, provider={"npi": "P2"})))
    )
    warehouse.raw(PATIENTS).append(
        raw(spark, load(FEB, patient(), patient("M2", gender="?")))
    )
    with pytest.raises(ChecksFailed, match="3 rows"):
        run_platform(warehouse, gate=Gate.BLOCK)
    assert list_parquet_files(warehouse.path("marts")) == mart_files
    failures_df = warehouse.audit.table.read().filter("status = 'FAILED'")
    assert values(failures_df, "step_name", "rows_rejected") == [("quality.gate", 3)]

    assert run_platform(warehouse, gate=Gate.SET_ASIDE).rows_set_aside == 3
    run_platform(warehouse, gate=Gate.BLOCK)
    assert values(warehouse.fct_claims.read(), "paid_amount", "loaded_at") == [
        (99, FEB)
    ]
    assert values(warehouse.dim_provider.read(), "provider_npi") == ["P2"]
    assert values(warehouse.dim_member.read(), "member_id") == ["M1"]
    assert values(
        warehouse.set_aside(PATIENTS).read(), "member_id", "failed_checks"
    ) == [("M2", ["accepted_values(gender)"])]


def test_new_field_is_added_to_existing_warehouse_and_backfilled_once(spark, warehouse):
    def run_and_get_codes(**options):
        run_platform(Warehouse(spark, warehouse.root), model=model, **options)
        return values(
            Warehouse(spark, warehouse.root).fct_claims.read(), "procedure_code"
        )

    model = MODEL_WITH_PROCEDURES
    warehouse.raw(CLAIMS).append(
        raw(spark, load(JAN, claim(procedure=[{"code": "X"}]), None))
    )
    run_platform(warehouse)
    assert run_and_get_codes() == [None]
    assert "place_of_service" not in warehouse.fct_claims.read().columns
    assert run_and_get_codes(backfill=[model.claims]) == ["X"]
    files = [
        list_parquet_files(warehouse.path(layer)) for layer in ("staging", "marts")
    ]
    assert run_and_get_codes(backfill=[model.claims]) == ["X"]
    assert [
        list_parquet_files(warehouse.path(layer)) for layer in ("staging", "marts")
    ] == files
    assert warehouse.errors(CLAIMS).read().count() == 1


def test_backfill_reparses_only_rows_missing_the_field_without_duplicates(
    spark, warehouse
):
    def stage_and_get_codes(feed, *loads, backfill=()):
        if loads:
            warehouse.raw(CLAIMS).append(raw(spark, *loads))
        parse_feed(warehouse, feed, backfill)
        stage_feed(warehouse, feed)
        return feed is new_feed and values(
            merged.read(), "claim_id", "procedure_code", "loaded_at"
        )

    def claim_with_code(claim_id, code):
        return claim(claim_id, procedure=[{"code": code}])

    new_feed = MODEL_WITH_PROCEDURES.claims
    merged = warehouse.merged(CLAIMS)
    stage_and_get_codes(
        CLAIMS, load(JAN, claim_with_code("C1", "A"), claim_with_code("C2", "Z"))
    )
    expected = [("C1", "A", JAN), ("C2", "B", JAN), ("C3", "C", FEB)]
    later_load = load(FEB, claim_with_code("C2", "B"), claim_with_code("C3", "C"))
    assert stage_and_get_codes(new_feed, later_load) == [
        ("C1", None, JAN),
        *expected[1:],
    ]
    assert stage_and_get_codes(new_feed, backfill=[new_feed]) == expected
    typed = Deliveries(warehouse, new_feed).table
    assert values(typed.read_batches(typed.newest_batch_id()), "procedure_code") == [
        "A",
        "Z",
    ]
    assert merged.writes()[-1].is_full

    # Reverting to the old schema drops the column for every claim.
    stage_and_get_codes(CLAIMS)
    assert stage_and_get_codes(new_feed, backfill=[new_feed]) == expected


def test_withdrawn_file_is_rolled_back_and_ignored_on_reload(
    spark, warehouse, tmp_path
):
    def collect_star_tables(target):
        tables = target.fct_claims, target.fct_claim_diagnoses, target.dim_provider
        return [values(table.read()) for table in (*tables, target.dim_diagnosis)]

    good = load(
        JAN, claim("C1", diagnosis=[{"code": "A", "display": "b"}]), claim("C2"), None
    )
    renamed = {"provider": {"npi": "P1", "name": "Wrong"}, "diagnosis": [{"code": "B"}]}
    new_provider = {
        "provider": {"npi": "P9"},
        "diagnosis": [{"code": "A", "display": "a"}],
    }
    bad = load(
        FEB,
        claim("C2", paid=1, **renamed),
        claim("C3", **new_provider),
        None,
        file="bad",
    )
    later = load(MAR, claim("C4", provider=None))
    baseline = Warehouse(spark, str(tmp_path / "spared"))
    baseline.raw(CLAIMS).append(raw(spark, good, later))
    build_star(baseline)

    warehouse.raw(CLAIMS).append(raw(spark, good, bad))
    build_star(warehouse)
    with stopping_at("marts/fct_claims/"):
        withdraw_claims(warehouse, "bad")
    for file_name in ("bad", "bad", "unknown"):
        withdraw_claims(warehouse, file_name)
    warehouse.raw(CLAIMS).append(raw(spark, bad, later))
    build_star(warehouse)
    assert collect_star_tables(warehouse) == collect_star_tables(baseline)
    assert values(warehouse.errors(CLAIMS).read(), "loaded_at") == [JAN]
    withdrawals_df = warehouse.audit.table.read().filter(
        "step_name = 'staging.withdraw_claims'"
    )
    assert values(withdrawals_df, "status") == [
        "FAILED",
        "SKIPPED",
        "SKIPPED",
        "SUCCESS",
    ]


def test_inactive_feed_becomes_stale_across_nightly_runs(spark, tmp_path):
    first = datetime(2026, 1, 17, 2)
    second = datetime(2026, 1, 18, 2)
    files = [
        ("claims-1.json", claim("C2"), datetime(2026, 1, 16)),
        ("patients-1.json", patient(), datetime(2026, 1, 16)),
        ("claims-2.json.gz", claim("C2"), first),
        ("coverage-1.json", coverage(), second),
    ]
    tables = write_tables(
        tmp_path,
        landing_lines=[
            (name, 1, json.dumps(doc), landed_at) for name, doc, landed_at in files
        ],
        raw_claims=load(JAN, claim()),
        raw_prior_auth=load(pa_loaded_at := datetime(2026, 1, 16, 20), request()),
    )
    for _ in range(2):
        report_df = nightly_operations(
            spark, tables, str(tmp_path / "warehouse"), [first, second]
        )
        assert values(report_df) == [
            (first, "claims", 1, 2, 2, first, "pass"),
            (first, "coverage", 0, 0, None, None, "error"),
            (first, "patients", 1, 1, 1, first, "pass"),
            (first, "prior_auth", 0, 1, 1, pa_loaded_at, "warn"),
            (second, "claims", 1, 2, 2, second, "pass"),
            (second, "coverage", 0, 0, None, None, "error"),
            (second, "patients", 0, 1, 1, first, "error"),
            (second, "prior_auth", 0, 1, 1, pa_loaded_at, "error"),
        ]


def test_cli_runs_end_to_end_from_landing_to_dashboard(
    warehouse, landing, tmp_path, capsys
):
    land_first_batch(landing)
    assert main(["validate", landing.folder]) == 0
    # Add a synthetic trailer line that is not valid JSON.
    write_landing_file(landing, "coverage-1.json", coverage(), "TRAILER")
    assert main(["validate", landing.folder]) == 1
    assert main(["ingest", warehouse.root, landing.folder, "--atomic"]) == 1
    assert (
        "coverage: FAILED, 0 rows; refused coverage-1.json" in capsys.readouterr().out
    )

    grants_path = Path(tmp_path, "grants.csv")
    grants_path.write_text("role_name,line_of_business\r\nanalyst,Gold\r\n")
    assert (
        main(["run", warehouse.root, landing.folder, "--grants", str(grants_path)]) == 0
    )
    assert "The coverage feed is stale" in capsys.readouterr().out
    for role, has_access in (("analyst", True), ("guest", False)):
        assert main(["dashboard", warehouse.root, role]) == 0
        output = capsys.readouterr().out
        assert ("Gold Open" in output) == has_access and "Feed freshness" in output

    main(["sql", warehouse.root, "engineer", "SELECT zip_code FROM stg_patients"])
    assert "01234" in capsys.readouterr().out
    main(["sql", warehouse.root, "analyst", "SELECT zip_code FROM dim_member"])
    assert "012**" in capsys.readouterr().out
    with pytest.raises(AnalysisException, match="TABLE_OR_VIEW_NOT_FOUND"):
        main(["sql", warehouse.root, "analyst", "SELECT zip_code FROM stg_patients"])

    assert main(["compact", warehouse.root]) == 0
    assert main(["withdraw", warehouse.root, "claims-1.json.gz"]) == 0
    assert warehouse.fct_claims.read().isEmpty()
    write_landing_file(landing, "claims-2.json", claim(paid=101))
    assert main(["run", warehouse.root, landing.folder, "--gate", "block"]) == 1


def test_cli_lists_and_runs_queries(spark, awkward_tables, tmp_path, capsys):
    main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == len(discover_queries())
    output_path = str(tmp_path / "result")
    main(["query", awkward_tables, "recent_runs", "--output", output_path])
    assert spark.read.parquet(output_path).count() == 10
