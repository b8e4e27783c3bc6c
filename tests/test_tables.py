"""Tests for table storage and scratch paths."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from claimloom.operators.frames import create_literal_df
from claimloom.scratch import CHECKPOINT_DIR_KEY, new_scratch_path
from claimloom.sources import filesystem
from claimloom.sources.tables import (
    AppendTable,
    KeyedTable,
    MonthlyTable,
    SnapshotTable,
)
from tests.support import values

KEY_VALUE_SCHEMA = "key string, value int"
DATED_SCHEMA = "key string, day date"


def test_failed_write_preserves_previous_snapshot_and_can_be_retried(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path))
    table.replace(spark.range(2))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(9).filter(F.assert_true(F.col("id") < 8).isNull()), "second"
        )
    assert values(table.read()) == [0, 1]
    assert not table.has("second")
    assert values(table.replace(spark.range(3), "second")) == [0, 1, 2]


def test_overwriting_table_from_itself_preserves_snapshot_isolation(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path))
    original_df = table.replace(spark.range(2))
    table.replace(original_df.selectExpr("id + 10 AS id"))
    assert values(original_df) == [0, 1]
    assert values(SnapshotTable(spark, str(tmp_path)).read()) == [10, 11]


def test_append_is_idempotent_and_incremental_read_returns_unapplied_batches(
    spark, tmp_path
):
    table = AppendTable(spark, str(tmp_path), "id bigint")
    for index, batch_id in enumerate("aabc"):
        table.append(spark.range(index, index + 1), batch_id)
    assert table.batch_ids() == ["a", "b", "c"]
    assert values(table.read()) == [0, 2, 3]
    batch_df, *batch_metadata = table.batch_after({"a"}.__contains__)
    assert (values(batch_df), batch_metadata) == ([2, 3], ["c", False])
    assert values(table.read_applied({"b"}.__contains__)) == [0, 2]
    assert table.batch_after({"c"}.__contains__) is None

    table.append(spark.range(1), "d", afresh=True)
    batch_df, *batch_metadata = table.batch_after({"a"}.__contains__)
    assert (values(batch_df), batch_metadata) == ([0], ["d", True])


def test_unwritten_table_reads_as_empty_only_if_schema_is_known(spark, tmp_path):
    assert AppendTable(spark, str(tmp_path), KEY_VALUE_SCHEMA).read().collect() == []
    with pytest.raises(FileNotFoundError):
        SnapshotTable(spark, str(tmp_path)).read()


def test_append_rejects_path_traversal_in_batch_id(spark, tmp_path):
    with pytest.raises(ValueError):
        AppendTable(spark, str(tmp_path)).append(spark.range(1), "../elsewhere")


def test_upserts_write_deltas_and_are_compacted_on_demand(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "key")
    batches = [
        [("a", 1), ("b", 1), ("b", 2)],
        [("b", 3), ("c", 3)],
        [("c", 4), ("c", 5)],
    ]
    for index, rows in enumerate(batches):
        table.upsert(create_literal_df(spark, rows, KEY_VALUE_SCHEMA), f"batch-{index}")
    assert values(table.read()) == [("a", 1), ("b", 3), ("c", 4), ("c", 5)]
    assert values(table.read_batches("batch-2")) == batches[2]

    for _ in range(2):
        table.compact()
    table.upsert(create_literal_df(spark, [("a", 6)], KEY_VALUE_SCHEMA))
    table.upsert(create_literal_df(spark, batches[1], KEY_VALUE_SCHEMA), "batch-1")
    assert [write.is_full for write in table.writes()] == [
        True,
        False,
        False,
        True,
        False,
    ]
    assert values(table.read()) == [("a", 6), ("b", 3), ("c", 4), ("c", 5)]


def test_small_upserts_do_not_rewrite_large_table(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id")
    for size in (100_000, 3, 2, 1):
        table.upsert(spark.range(size, numPartitions=1).withColumn("size", F.lit(size)))
    assert [write.is_full for write in table.writes()] == [True, False, False, False]
    assert values(table.read().filter("id < 4"), "size") == [1, 2, 3, 100_000]


def test_replace_months_overwrites_and_clears_only_affected_partitions(spark, tmp_path):
    table = MonthlyTable(spark, str(tmp_path), DATED_SCHEMA, "day")
    initial_rows = [("a", date(2025, 1, 5)), ("b", date(2025, 2, 5)), ("c", None)]
    table.replace_months(create_literal_df(spark, initial_rows, DATED_SCHEMA))
    january_partition = table.months()["2025-01"]

    table.replace_months(
        create_literal_df(spark, [("b", date(2025, 3, 1))], DATED_SCHEMA), ["2025-02"]
    )
    assert values(table.read()) == [
        initial_rows[0],
        ("b", date(2025, 3, 1)),
        initial_rows[2],
    ]
    assert table.months()["2025-01"] == january_partition
    assert values(table.read_months(["undated", "2025-02"])) == [("c", None)]


def test_list_names_preserves_special_characters(spark, tmp_path):
    directory = tmp_path / "a, {b} 100%"
    directory.mkdir()
    assert filesystem.list_names(spark, str(directory)) == []
    names = [",", "a,b", "x y%20", "}"]
    for name in names:
        Path(directory, name).touch()
    assert filesystem.list_names(spark, f"{directory}/") == names


def make_fake_session(master: str, conf: dict[str, str]) -> SimpleNamespace:
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_scratch_paths_are_unique_and_under_configured_checkpoint_dir():
    cluster_session = make_fake_session("yarn", {CHECKPOINT_DIR_KEY: "hdfs:///shared/"})
    assert new_scratch_path(cluster_session, "job").startswith(
        "hdfs:///shared/claimloom/job-"
    )
    assert new_scratch_path(cluster_session, "job") != new_scratch_path(
        cluster_session, "job"
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        new_scratch_path(make_fake_session("yarn", {}), "job")
