"""Tests for the audit log and data freshness checks."""

from datetime import timedelta
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import pytest

from claimloom.dataset import Dataset
from claimloom.monitoring.deliveries import freshness
from claimloom.monitoring.queries import audit_log
from claimloom.operators.frames import create_literal_df
from claimloom.session import map_concurrently
from claimloom.sources import filesystem
from claimloom.sources.audit import LOG_SCHEMA, StepMetrics
from claimloom.sources.warehouse import Warehouse
from tests.builders import NOW
from tests.support import assert_same_rows, run_equivalent_sql, values


def test_each_load_is_appended_after_existing_log_entries(spark, any_tables):
    appended_df = audit_log(spark, any_tables)
    comparable_df = appended_df.drop("log_id", "message", "warehouse")
    assert_same_rows(
        comparable_df.collect(), run_equivalent_sql(any_tables, "staged_load_counts")
    )

    existing_ids = values(Dataset(spark, any_tables).table("run_log"), "log_id")
    ids = existing_ids + [
        log_id for _, log_id in values(appended_df, "run_ts", "log_id")
    ]
    assert ids == sorted(set(ids))


def test_failed_step_is_logged_with_error_message(warehouse):
    with pytest.raises(OSError), warehouse.audit.step("export", "marts", "nightly"):
        raise OSError("disk full")
    log_df = warehouse.audit.table.read()
    assert values(log_df, "step_name", "status", "message", "run_by", "run_ts") == [
        ("export", "FAILED", "OSError: disk full", "engineer", NOW)
    ]
    assert not warehouse.audit.has_finished("export", "nightly")


def test_log_ids_stay_unique_across_threads_and_restarts(spark, warehouse):
    map_concurrently(
        spark, "abcd", lambda name: warehouse.audit.record(StepMetrics(name, "test"))
    )
    Warehouse(spark, warehouse.root).audit.record(StepMetrics("e", "test"))
    warehouse.audit.record(StepMetrics("f", "test"))
    assert values(warehouse.audit.table.read(), "log_id") == [1, 2, 3, 4, 5, 6]


def test_log_ids_stay_unique_as_imported_log_grows(spark, warehouse):
    for size in (1, 2, 3):
        external_rows = [
            (log_id, NOW, "outside", *[None] * 7) for log_id in range(1, size + 1)
        ]
        warehouse.audit.adopt(
            create_literal_df(spark, external_rows, LOG_SCHEMA), str(size)
        )
        warehouse.audit.record(StepMetrics(f"own-{size}", "test"))
    ids, names = zip(*values(warehouse.audit.table.read(), "log_id", "step_name"))
    assert len(set(ids)) == 6
    assert names == ("outside", "outside", "outside", "own-1", "own-2", "own-3")


def test_filesystem_calls_per_step_do_not_grow_with_log_size(spark, tmp_path):
    def count_filesystem_calls(num_prior_writes: int) -> int:
        root = str(tmp_path / str(num_prior_writes))
        folders = [
            Path(root, f"audit/run_log/{n:06d}.part.{n}")
            for n in range(num_prior_writes)
        ]
        for folder in folders:
            folder.mkdir(parents=True)
        Warehouse(spark, root).audit.record(StepMetrics("last", "test"))
        for folder in folders:
            (folder / "_SUCCESS").touch()
        with patch.object(
            filesystem, "_locate", wraps=filesystem._locate
        ) as locate_spy:
            with Warehouse(spark, root).audit.step("next", "test", "batch"):
                pass
        return locate_spy.call_count

    assert count_filesystem_calls(4000) == count_filesystem_calls(1)


def test_buffered_steps_are_flushed_in_a_single_write(warehouse):
    with warehouse.audit.together():
        for name in "abc":
            with warehouse.audit.step(name, "test", "batch"):
                assert not warehouse.audit.has_finished("a", "batch")
    assert len(warehouse.audit.table.writes()) == 1
    assert values(warehouse.audit.table.read(), "log_id", "step_name") == [
        *enumerate("abc", 1)
    ]
    assert warehouse.audit.has_finished("a", "batch")


@pytest.mark.parametrize(
    ("age", "hours", "status"),
    [
        (timedelta(seconds=-18), "-0.01", "pass"),
        (timedelta(seconds=18, microseconds=-1), "0.00", "pass"),
        (timedelta(hours=12), "12.00", "pass"),
        (timedelta(hours=12, microseconds=1), "12.00", "warn"),
        (timedelta(hours=24), "24.00", "warn"),
        (timedelta(days=200), "4800.00", "error"),
    ],
)
def test_freshness_status_uses_unrounded_age(spark, age, hours, status):
    df = create_literal_df(spark, [(NOW - age,)], "loaded_at timestamp_ntz")
    assert values(freshness(df, NOW)) == [(NOW - age, Decimal(hours), status)]
