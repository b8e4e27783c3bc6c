"""Tests for row-level security, column masking, extracts and grants, using synthetic members."""

from datetime import date
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from claimloom.governance.grants import export_grants, load_grants
from claimloom.governance.policies import (
    MEMBER_POLICY,
    get_distinct_roles,
    apply_policy,
    apply_policy_per_role,
    write_extracts,
)
from claimloom.operators.frames import create_literal_df
from claimloom.sources.warehouse import GRANT_SCHEMA
from tests.support import assert_same_rows, values

BIRTH_DATE = date(1980, 2, 29)
MEMBERS = [
    ("M1", "Gold", BIRTH_DATE, "01234"),
    ("M2", "Gold", BIRTH_DATE, "7"),
    ("M3", "Gold", None, None),
    ("M4", "gold", BIRTH_DATE, "01234"),
    ("M5", None, BIRTH_DATE, "01234"),
]
GRANTS = [
    ("analyst", "Gold"),
    ("analyst", "Gold"),
    ("analyst", None),
    ("Analyst", "gold"),
    ("sly", "*"),
    ("admin", "Gold"),
    (None, "Gold"),
]
ROLES = ("engineer", "admin", "analyst", "Analyst", "sly", "guest")


@pytest.fixture
def members(spark):
    schema = "member_id string, line_of_business string, dob date, zip_code string"
    return create_literal_df(spark, MEMBERS, schema)


@pytest.fixture
def grants(spark):
    return create_literal_df(spark, GRANTS, GRANT_SCHEMA)


def test_restricted_role_sees_only_granted_rows_with_masking(members, grants):
    assert values(apply_policy(members, MEMBER_POLICY, grants, "analyst")) == [
        ("M1", "Gold", None, "012**"),
        ("M2", "Gold", None, "7**"),
        ("M3", "Gold", None, None),
    ]
    assert values(apply_policy(members, MEMBER_POLICY, grants, "admin")) == MEMBERS
    assert values(apply_policy(members, MEMBER_POLICY, grants, "guest")) == []


def test_filter_cannot_leak_masked_values(members, grants):
    masked_df = apply_policy(members, MEMBER_POLICY, grants, "analyst")
    assert masked_df.dtypes == members.dtypes
    assert masked_df.filter("zip_code = '01234' OR dob IS NOT NULL").isEmpty()


def test_multi_role_policy_matches_single_role_results(members, grants):
    all_roles_df = apply_policy_per_role(
        members, MEMBER_POLICY, grants, ["engineer", "guest"]
    )
    expected = [
        (role, *row)
        for role in ROLES
        for row in values(apply_policy(members, MEMBER_POLICY, grants, role))
    ]
    assert_same_rows(all_roles_df.collect(), expected)


def test_repeated_extract_writes_keep_one_folder_per_role(members, grants, tmp_path):
    visible_df = apply_policy_per_role(members, MEMBER_POLICY, grants)
    for _ in range(2):
        written_df = write_extracts(
            visible_df, get_distinct_roles(grants), str(tmp_path / "out")
        )
    assert values(written_df) == values(visible_df)
    folders = list(Path(tmp_path, "out", "current").glob("extract=*"))
    reader = members.sparkSession.read.schema(visible_df.schema)
    roles = [
        set(values(reader.parquet(str(folder)), "role_name")) for folder in folders
    ]
    assert sorted(map(sorted, roles)) == [[], ["Analyst"], ["admin"], ["analyst"]]
    assert len({folder.name.lower() for folder in folders}) == 4


def test_grants_csv_round_trip_is_lossless(spark, warehouse, tmp_path):
    role_names = [
        " a ",
        'b, "c"',
        "#d",
        "e\\",
        "é\n😀",
        "f\r\ng",
        "h\ri",
        "null",
        '""',
        "role_name",
    ]
    grants = create_literal_df(
        spark, [(role, "line_of_business") for role in role_names], GRANT_SCHEMA
    )
    export_grants(grants, str(tmp_path / "csv"))
    for _ in range(2):
        assert values(load_grants(warehouse, str(tmp_path / "csv"))) == values(grants)


def test_csv_with_swapped_columns_fails_and_leaves_grants_unchanged(
    warehouse, grants, tmp_path
):
    warehouse.grants.replace(grants)
    Path(tmp_path, "swapped.csv").write_text("line_of_business,role_name\nGold,guest\n")
    with pytest.raises(Py4JJavaError, match="CSV header does not conform"):
        load_grants(warehouse, str(tmp_path / "swapped.csv"))
    assert warehouse.grants.read().filter(F.col("role_name") == "analyst").count() == 3
