"""Tests that a rerun on changed input matches a fresh run, for both file and folder layouts."""

import os
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from claimloom.catalog import discover_queries
from claimloom.dataset import INPUT_SCHEMAS, Dataset
from claimloom.feeds import CLAIMS
from claimloom.sources.warehouse import Warehouse
from claimloom.staging.deliveries import Deliveries
from tests.builders import (
    FEB,
    JAN,
    claim,
    coverage,
    load,
    patient,
    request,
    write_tables,
)
from tests.support import (
    assert_same_rows,
    run_in_parallel,
    run_equivalent_sql,
    list_parquet_files,
    values,
)

QUERIES = discover_queries()
AUG = datetime(2025, 8, 1)
SEP = datetime(2025, 9, 1)
INCREMENTAL_QUERIES = (
    *(
        "merge_claims",
        "merge_prior_auth",
        "dim_member_scd2",
        "dead_letters",
        "dead_letter_replay",
    ),
    *("marts_build", "fct_claims_refresh", "fct_month_restate", "cdc_stream_to_fact"),
    *(
        "stream_staging",
        "stream_member_history",
        "stream_pa_metrics",
        "stream_plan_totals",
    ),
    "stream_failure_alerts",
)


def make_failure_log_row(log_id: int, run_ts: datetime) -> tuple:
    return log_id, run_ts, "load", None, 0, 0, "FAILED", None, None, None


def change(change_id: int, op: str, claim_id: str) -> tuple:
    return change_id, op, SEP, claim_id, "M1", *[None] * 13


# The second batch adds a new load, a late-arriving load, and more rows for a first-batch file.
FIRST_BATCH = {
    "raw_claims": load(JAN, claim("C1"), None)
    + load(AUG, claim("C2"), claim(None, claimId="C5")),
    "raw_patients": load(JAN, patient()) + load(AUG, patient()),
    "raw_coverage": load(JAN, coverage()),
    "raw_prior_auth": load(FEB, request()),
    "claim_changes": [change(5, "insert", "C9")],
    "run_log": [
        make_failure_log_row(1, JAN),
        make_failure_log_row(3, JAN + timedelta(hours=2)),
    ],
}
SECOND_BATCH = {
    "raw_claims": load(JAN, claim("C3", service_date="2025-05-05"), None, None)
    + load(SEP, claim("C1", paid=7), claim("C5"), claim(None, claimId="C6")),
    "raw_patients": load(FEB, patient(plan="Silver", line="Silver"))
    + load(SEP, patient("M2")),
    "raw_prior_auth": load(JAN, request(urgency="urgent"))
    + load(SEP, request(status="denied")),
    "claim_changes": [change(4, "delete", "C9"), change(6, "delete", "C2")],
    "run_log": [make_failure_log_row(2, JAN + timedelta(hours=1))],
}


def deliver(folder: Path, layout: str, *batches: dict) -> str:
    """Rewrite each input file with all batches, or add the last batch as a new file per folder."""
    folder.mkdir(exist_ok=True)
    if layout == "file":
        rows = {
            name: sum((batch.get(name, []) for batch in batches), [])
            for name in INPUT_SCHEMAS
        }
        return write_tables(folder, **rows)
    batch_dir = folder / str(len(batches))
    batch_dir.mkdir()
    for file in Path(write_tables(batch_dir, **batches[-1])).iterdir():
        (folder / file.name).mkdir(exist_ok=True)
        pq.write_table(
            pq.read_table(file), folder / file.name / f"{batch_dir.name}.parquet"
        )
    return str(folder)


@pytest.fixture(scope="module")
def second_runs(request, spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("growth")

    def run_twice(name: str, layout: str) -> tuple[list, list]:
        folder = root / f"{name} {layout}"
        for batches in ([FIRST_BATCH], [FIRST_BATCH, SECOND_BATCH]):
            tables = deliver(folder, layout, *batches)
            rows = QUERIES[name](spark, tables, str(folder / "warehouse")).collect()
        return rows, run_equivalent_sql(tables, name)

    yield from run_in_parallel(request, run_twice)


@pytest.mark.parametrize("layout", ["file", "folder"])
def test_platform_rerun_picks_up_new_history_and_retains_ingested_rows(
    spark, tmp_path, layout
):
    landing_rows = {
        "landing_lines": [("claims-1.json", 1, load(JAN, claim("C7"))[0][0], JAN)]
    }
    for batches in (
        [FIRST_BATCH | landing_rows],
        [FIRST_BATCH | landing_rows, SECOND_BATCH],
    ):
        tables = deliver(tmp_path / "input", layout, *batches)
        QUERIES["platform_run"](spark, tables, str(tmp_path / "warehouse"))
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    assert values(warehouse.fct_claims.read(), "claim_id") == [
        "C1",
        "C2",
        "C3",
        "C5",
        "C7",
    ]
    assert values(warehouse.errors(CLAIMS).read(), "loaded_at") == [
        JAN,
        JAN,
        JAN,
        AUG,
        SEP,
    ]


@pytest.mark.parametrize("layout", ["file", "folder"])
def test_new_and_appended_loads_are_logged_with_total_row_counts(
    spark, tmp_path, layout
):
    for batches in ([FIRST_BATCH], [FIRST_BATCH, SECOND_BATCH]):
        tables = deliver(tmp_path / "input", layout, *batches)
        log_df = QUERIES["audit_log"](spark, tables, str(tmp_path / "warehouse"))
    expected = run_equivalent_sql(tables, "staged_load_counts")
    assert_same_rows(log_df.drop("log_id", "message", "warehouse").collect(), expected)


def test_rerun_parses_only_new_files_and_ignores_unrelated_tables(
    spark, warehouse, tmp_path
):
    for batches in ([FIRST_BATCH], [FIRST_BATCH, SECOND_BATCH]):
        tables = deliver(tmp_path / "input", "folder", *batches)
        report_df = QUERIES["staging_load"](spark, tables, warehouse.root)
    counts = values(report_df.filter("feed = 'claims'").drop("feed"))
    assert counts == [(1, 3, 1, 0, 2, 3, 4), (2, 3, 1, 1, 1, 4, 5)]
    assert Deliveries(warehouse, CLAIMS).read().count() == 10

    files_before = list_parquet_files(warehouse.root)
    log_dir = Path(Dataset(spark, tables).path("run_log"))
    pq.write_table(pq.read_table(log_dir / "1.parquet"), log_dir / "3.parquet")
    assert values(QUERIES["staging_load"](spark, tables, warehouse.root)) == values(
        report_df
    )
    assert list_parquet_files(warehouse.root) == files_before


def test_modified_file_with_same_size_is_reprocessed(spark, warehouse, tmp_path):
    sizes = set()
    for paid in (62, 61):
        tables = deliver(
            tmp_path / "input", "file", {"raw_claims": load(JAN, claim(paid=paid))}
        )
        sizes.add(os.path.getsize(Dataset(spark, tables).path("raw_claims")))
        merged_df = QUERIES["merge_claims"](spark, tables, warehouse.root)
        assert values(merged_df, "paid_amount") == [paid]
    assert len(sizes) == 1


def test_input_rollback_is_not_skipped_as_already_processed(spark, warehouse, tmp_path):
    batches = [{"raw_claims": load(JAN, claim(claim_id))} for claim_id in ("C1", "C2")]
    for count in (1, 2):
        tables = deliver(tmp_path / "input", "folder", *batches[:count])
        merged_df = QUERIES["merge_claims"](spark, tables, warehouse.root)
    assert values(merged_df, "claim_id") == ["C1", "C2"]

    Path(Dataset(spark, tables).path("raw_claims"), "2.parquet").unlink()
    assert values(
        QUERIES["merge_claims"](spark, tables, warehouse.root), "claim_id"
    ) == ["C1"]
    files_before = list_parquet_files(warehouse.root)
    QUERIES["merge_claims"](spark, tables, warehouse.root)
    assert list_parquet_files(warehouse.root) == files_before


@pytest.mark.parametrize(
    ("name", "final_rows"),
    [("gated_publish", "attempt = 2"), ("fct_month_restate", "true")],
)
def test_overwritten_tables_reflect_input_rollback(spark, tmp_path, name, final_rows):
    def run_query() -> list:
        return values(
            QUERIES[name](spark, tables, str(tmp_path / "warehouse")).filter(final_rows)
        )

    batches = [{"raw_claims": load(JAN, claim(claim_id))} for claim_id in ("C1", "C2")]
    tables = deliver(tmp_path / "input", "folder", batches[0])
    initial_rows = run_query()
    deliver(tmp_path / "input", "folder", *batches)
    assert run_query() != initial_rows
    for second_file in Path(tables).glob("*.parquet/2.parquet"):
        second_file.unlink()
    assert run_query() == initial_rows


def test_incremental_load_parses_each_raw_claim_once(spark, awkward_tables, warehouse):
    QUERIES["fct_claims_incremental"](spark, awkward_tables, warehouse.root)
    typed_table = Deliveries(warehouse, CLAIMS).table
    assert [write.is_full for write in typed_table.writes()] == [True, False]
    assert (
        typed_table.read().count() == Dataset(spark, awkward_tables).raw(CLAIMS).count()
    )
