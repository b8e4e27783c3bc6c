"""Tests for landing, ingesting and exporting files. The malformed lines are synthetic."""

import gzip
import hashlib
import json
import os
from dataclasses import replace
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from claimloom.feeds import CLAIMS, COVERAGE, PATIENTS
from claimloom.ingestion.export import export_feed
from claimloom.ingestion.landing import LINES_PER_BLOCK
from claimloom.ingestion.lines import malformed_lines
from claimloom.ingestion.loader import FeedLoadResult, ingest
from claimloom.ingestion.queries import feed_export, landing_upload, raw_validate
from claimloom.operators.frames import create_literal_df
from claimloom.sources.warehouse import Warehouse
from claimloom.staging.typed import stage
from tests.builders import (
    JAN,
    NOW,
    claim,
    coverage,
    write_landing_file,
    load,
    patient,
    raw,
    write_tables,
)
from tests.support import (
    assert_same_rows,
    settings,
    run_equivalent_sql,
    stopping_at,
    values,
)

LINE_SCHEMA = "file_name string, line_no bigint, line_text string"


def test_manifest_matches_stored_files(spark, any_tables):
    manifest_df = landing_upload(spark, any_tables)
    expected = run_equivalent_sql(any_tables, "landing_manifest")
    assert_same_rows(manifest_df.drop("stored_bytes").collect(), expected)
    assert manifest_df.filter("missing <> (stored_bytes IS NULL)").isEmpty()


def test_dry_run_reports_every_malformed_line(spark, any_tables):
    report_df = raw_validate(spark, any_tables)
    assert_same_rows(
        report_df.drop("problem").collect(),
        run_equivalent_sql(any_tables, "malformed_lines"),
    )
    assert all(values(report_df, "problem"))


@pytest.mark.parametrize(
    "name",
    [
        "claims-1.json",
        "claims-1 (2).json.gz",
        "claims-10:00.gz",
        "_notes",
        "claims-1.GZ",
    ],
)
def test_multi_block_file_is_written_and_read_in_line_order(spark, landing, name):
    lines = [(name, i, f"é {i}" * (i % 3)) for i in range(1, 3 * LINES_PER_BLOCK)]
    content = "".join(f"{text}\n" for _, _, text in lines).encode()
    landing.upload(create_literal_df(spark, [(name, 1, "to be replaced")], LINE_SCHEMA))
    assert landing.upload(create_literal_df(spark, reversed(lines), LINE_SCHEMA)) == 1

    file_bytes = Path(landing.folder, name).read_bytes()
    assert (
        gzip.decompress(file_bytes) if name.endswith(".gz") else file_bytes
    ) == content
    manifest_df = landing.manifest().filter("NOT missing")
    assert values(
        manifest_df, "file_name", "size_bytes", "content_md5", "stored_bytes"
    ) == [(name, len(content), hashlib.md5(content).hexdigest(), len(file_bytes))]
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        assert values(landing.numbered_lines([name])) == lines


def test_large_gzip_file_is_repartitioned_and_keeps_line_numbers(spark, landing):
    write_landing_file(landing, "claims-large.json.gz", *range(1, 2001))
    write_landing_file(landing, "claims-small.json.gz", 1, 2)
    low_threshold_landing = replace(landing, large_gzip_bytes=1000)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        partitions_df = low_threshold_landing.read_lines(
            low_threshold_landing.file_names()
        ).select("file_name", F.spark_partition_id())
        assert values(
            partitions_df.distinct().groupBy("file_name").count(), "count"
        ) == [1, 8]
    lines = values(
        low_threshold_landing.numbered_lines(low_threshold_landing.file_names()),
        "line_no",
        "line_text",
    )
    assert lines == sorted((i, str(i)) for i in (1, 2, *range(1, 2001)))


def test_upload_rejects_path_traversal_in_file_name(spark, landing):
    with pytest.raises(PySparkException, match="not a plain file name"):
        landing.upload(
            create_literal_df(spark, [("../claims-1.json", 1, "{}")], LINE_SCHEMA)
        )


def test_file_is_loaded_once_unless_forced(spark, warehouse, landing):
    write_landing_file(landing, "claims-1.json", claim(), " \t", claim(), [claim()])
    write_landing_file(landing, "encounters-1.json", claim())
    assert ingest(warehouse, landing, [CLAIMS]) == [
        FeedLoadResult("claims", "SUCCESS", 1, 3)
    ]

    restarted = Warehouse(spark, warehouse.root, clock=warehouse.clock)
    assert ingest(restarted, landing, [CLAIMS]) == [FeedLoadResult("claims", "SKIPPED")]
    write_landing_file(landing, "claims-2.json.gz", claim())
    write_landing_file(landing, "claims-blank.json", "")
    write_landing_file(landing, "claims-empty.json")
    assert ingest(restarted, landing, [CLAIMS]) == [
        FeedLoadResult("claims", "SUCCESS", 1, 1)
    ]
    assert ingest(restarted, landing, [CLAIMS]) == [FeedLoadResult("claims", "SKIPPED")]
    assert ingest(restarted, landing, [CLAIMS], force=[CLAIMS])[0].rows_loaded == 4
    assert values(warehouse.raw(CLAIMS).read(), "loaded_at") == [NOW] * 8


def test_malformed_file_is_rejected_entirely_until_fixed(warehouse, landing):
    write_landing_file(landing, "claims-1.json", claim())
    write_landing_file(landing, "claims-2.json.gz", claim(), '{"cut": ')
    assert values(
        malformed_lines(landing.numbered_lines(landing.file_names())), "line_no"
    ) == [2]
    (result,) = ingest(warehouse, landing, [CLAIMS])
    assert result == FeedLoadResult("claims", "SUCCESS", 1, 1, 2, ("claims-2.json.gz",))
    assert "claims-2.json.gz" in values(warehouse.audit.table.read(), "message")[0]

    write_landing_file(landing, "claims-2.json.gz", claim())
    ingest(warehouse, landing, [CLAIMS])
    assert values(warehouse.raw(CLAIMS).read(), "source_file") == landing.file_names()


def test_atomic_load_fails_only_the_feed_with_a_malformed_file(warehouse, landing):
    write_landing_file(landing, "claims-1.json", claim())
    write_landing_file(landing, "claims-2.json", "TRAILER")
    write_landing_file(landing, "patients-1.json", patient())
    results = ingest(warehouse, landing, [CLAIMS, PATIENTS, COVERAGE], atomic=True)
    assert [result.status for result in results] == ["FAILED", "SUCCESS", "SKIPPED"]
    assert warehouse.raw(CLAIMS).read().isEmpty()
    assert values(warehouse.file_loads(CLAIMS).read(), "status") == [
        "held back",
        "refused",
    ]
    assert values(warehouse.audit.table.read(), "status") == [
        "FAILED",
        "SKIPPED",
        "SUCCESS",
    ]


def test_failure_before_raw_write_does_not_mark_files_as_loaded(warehouse, landing):
    write_landing_file(landing, "claims-1.json", claim())
    with stopping_at("raw/claims"):
        ingest(warehouse, landing, [CLAIMS])
    assert ingest(warehouse, landing, [CLAIMS])[0].rows_loaded == 1
    assert warehouse.raw(CLAIMS).read().count() == 1


def test_directory_matching_file_pattern_does_not_bypass_validation(warehouse, landing):
    Path(landing.folder, "claims-1").mkdir()
    write_landing_file(landing, "claims-1/part-0.json", "TRAILER")
    with pytest.raises(IsADirectoryError):
        ingest(warehouse, landing, [CLAIMS])
    assert warehouse.raw(CLAIMS).read().isEmpty()


def test_file_modified_after_validation_is_not_loaded(warehouse, landing):
    def overwrite_file_and_return_now():
        write_landing_file(landing, "claims-1.json", "TRAILER")
        os.utime(path, (new_mtime, new_mtime))
        return NOW

    write_landing_file(landing, "claims-1.json", claim())
    path = Path(landing.folder, "claims-1.json")
    new_mtime = path.stat().st_mtime + 60
    with patch.object(warehouse, "clock", overwrite_file_and_return_now):
        with pytest.raises(PySparkException, match="changed during the load"):
            ingest(warehouse, landing, [CLAIMS])
    assert warehouse.raw(CLAIMS).read().isEmpty()


def test_export_writes_nested_json_keeps_nulls_and_overwrites_previous(
    spark, warehouse
):
    def export_coverage(member_id):
        staged_df = stage(
            raw(spark, load(JAN, coverage(member_id, end=None))), COVERAGE
        )
        period_df = staged_df.select("member_id", "coverage_start", "coverage_end")
        return export_feed(warehouse, COVERAGE, period_df)

    export_coverage("M1")
    exported_df = export_coverage(' "M2" é ')
    assert values(exported_df, "member_id") == [' "M2" é ']
    files = Path(warehouse.path("exports")).rglob("*.gz")
    content = b"".join(gzip.decompress(file.read_bytes()) for file in files)
    assert list(map(json.loads, content.splitlines())) == [
        {"member_id": ' "M2" é ', "period": {"start": "2025-01-01", "end": None}}
    ]


def test_derived_values_round_trip_through_export(spark, tmp_path):
    plans = {"M1": "null Plus", "M2": " \u2003Gold\tOpen", "M3": "\u00a0"}
    max_date_member = patient("M4", enrollment={"enrollment_date": "9999-12-31"})
    members = load(
        JAN,
        max_date_member,
        *(patient(member_id, plan=plan) for member_id, plan in plans.items()),
    )
    exported_df = feed_export(spark, write_tables(tmp_path, raw_patients=members))
    coverage_df = exported_df.filter("feed = 'coverage'").withColumn(
        "end", F.expr("string(end_date)")
    )
    assert values(coverage_df, "record_key", "line_of_business", "end") == [
        ("M1", "null", "2024-05-31"),
        ("M2", "Gold", "2024-05-31"),
        ("M3", None, "2024-05-31"),
        ("M4", None, "+10000-12-30"),
    ]


def test_dry_run_and_load_both_reject_byte_order_mark(spark, warehouse, landing):
    bom_files = ("claims-1.json", "claims-2.json.gz")
    lines_df = create_literal_df(
        spark, [(name, 1, "\ufeff{}") for name in bom_files], LINE_SCHEMA
    )
    landing.upload(lines_df)
    write_landing_file(landing, "claims-3.json.gz", "1")
    for input_df in (lines_df, landing.numbered_lines(landing.file_names())):
        assert tuple(values(malformed_lines(input_df), "file_name")) == bom_files
    assert ingest(warehouse, landing, [CLAIMS]) == [
        FeedLoadResult("claims", "SUCCESS", 1, 1, 2, bom_files)
    ]
