"""Tests for parsing fields from JSON payloads. The malformed payloads are synthetic."""

import json
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from claimloom.dataset import Dataset
from claimloom.feeds import CLAIMS, FEEDS, PRIOR_AUTH
from claimloom.functions.payload import (
    BOOLEAN,
    DATE,
    INTEGER,
    MONEY,
    TEXT,
    TIMESTAMP,
    Field,
)
from claimloom.operators.documents import flatten, nest_fields, shred
from claimloom.operators.frames import create_literal_df
from claimloom.staging.typed import classify_rows, stage, unpack_bundles
from tests.builders import JAN, claim, load, raw, request
from tests.support import assert_same_rows, values

PARSE_CASES = {
    TEXT: [
        (" Ab ", " Ab "),
        ("Null", "Null"),
        (" ", " "),
        (9001, "9001"),
        (True, "true"),
        ([1, "a"], '[1,"a"]'),
        *((null_like, None) for null_like in (None, "", "null", "NULL")),
    ],
    DATE: [
        ("2024-02-29", date(2024, 2, 29)),
        ("9999-12-31", date(9999, 12, 31)),
        *(
            (bad, None)
            for bad in ("2025-02-29", "2024", "2024-2-9", "2024-02-09\n", "0000-01-01")
        ),
    ],
    TIMESTAMP: [
        ("2024-09-08T00:30:00", datetime(2024, 9, 8, 0, 30)),
        ("2024-01-01T10:00:00.25", datetime(2024, 1, 1, 10, 0, 0, 250000)),
        *(
            (bad, None)
            for bad in ("2024-01-01", "2024-01-01T10:00:00Z", "2024-01-01T10:61:00")
        ),
    ],
    MONEY: [
        (1.005, Decimal("1.01")),
        ("-1.005", Decimal("-1.01")),
        ("1e2", Decimal("100.00")),
        ("9999999999.994", Decimal("9999999999.99")),
        *(
            (bad, None)
            for bad in ("9999999999.995", "$5", "1,000", " 5", "NaN", True, [5])
        ),
    ],
    INTEGER: [
        (7.5, 8),
        ("12", 12),
        (-2.5, -3),
        (99999, 99999),
        (100000, None),
        ("n/a", None),
    ],
    BOOLEAN: [(True, True), ("false", False), ("True", None), (1, None), ("yes", None)],
}


def read(spark, payloads, field):
    df = create_literal_df(spark, enumerate(payloads), "place int, raw_data string")
    return [
        value for _, value in values(shred(df, [field], ["place"]), "place", field.name)
    ]


@pytest.mark.parametrize("kind", PARSE_CASES, ids=lambda kind: kind.sql_type)
def test_values_are_cast_only_when_format_matches_exactly(spark, kind):
    inputs, expected = zip(*PARSE_CASES[kind])
    payloads = [json.dumps({"a": [{"b": value}]}) for value in inputs]
    assert read(spark, payloads, Field("value", kind, "a[0].b")) == list(expected)


def test_fields_are_parsed_only_from_a_single_valid_json_object(spark):
    invalid = [
        None,
        "",
        '"a"',
        '[{"a": 1}]',
        '{"A": 1}',
        '{"a": 1',
        '{"a": 1,}',
        "{'a': 1}",
        '{"a": 1, "b": NaN}',
        '{"a": 1} trailing',
        '{"a": 1}{"a": 1}',
        '{"a": 1}, {"a": 1}',
        '{"a": 1}]',
        '{"a": 1, "b": [{"c": 1, "c": 2}]}',
    ]
    assert read(spark, [' {"a": 1}\t', *invalid], Field("a")) == ["1"] + [None] * len(
        invalid
    )


@pytest.mark.parametrize("path", ["[0].a", "a..b", "a[x]", "a'b"])
def test_field_rejects_invalid_json_path(path):
    with pytest.raises(ValueError):
        Field("value", path=path)


def test_strict_field_raises_only_for_staged_rows(spark):
    strict_feed = CLAIMS.with_field("requires_prior_auth", strict=True)
    tolerated = load(
        JAN, claim(requires_prior_auth="NULL"), claim(None, requires_prior_auth="?")
    )
    assert values(stage(raw(spark, tolerated), strict_feed), "requires_prior_auth") == [
        None
    ]

    invalid_df = raw(spark, load(JAN, claim(requires_prior_auth="maybe")))
    assert values(stage(invalid_df, CLAIMS), "requires_prior_auth") == [None]
    with pytest.raises(PySparkException, match="requires_prior_auth"):
        stage(invalid_df, strict_feed).collect()


def test_rejection_reason_lists_only_missing_keys(spark):
    raw_df = raw(
        spark, load(JAN, request(" "), request(""), request("A1", "null"), None)
    )
    assert values(classify_rows(raw_df, PRIOR_AUTH), "rejection_reason") == [
        None,
        "null member_id",
        "null pa_id",
        "null pa_id and member_id",
    ]


def test_flatten_keeps_parents_without_elements(spark):
    arrays = {
        "A": [{"code": "x"}, None, {"code": "x"}],
        "B": [],
        "C": None,
        "D": {"code": "x"},
    }
    df = raw(
        spark,
        load(JAN, *({"id": key, "items": items} for key, items in arrays.items())),
    )
    flattened_df = flatten(df, "items", [Field("code")], [Field("id")])
    assert values(flattened_df, "id", "position", "code") == [
        ("A", 0, "x"),
        ("A", 1, None),
        ("A", 2, "x"),
        *((key, None, None) for key in "BCD"),
    ]


def test_bundles_are_unpacked_one_level_deep(spark):
    entries = [{"resource": claim(None)}, {"resource": claim("C2")}, claim("C3")]
    bundles = [
        {"resourceType": "Bundle", "entry": entries},
        [claim("C4"), [claim("C5")]],
    ]
    raw_df = raw(spark, load(JAN, claim("C1"), {"entry": entries}, *bundles))
    assert values(
        unpack_bundles(raw_df, CLAIMS), "wrapper", "entry_no", "claim_id"
    ) == [
        ("array", 0, "C4"),
        ("bundle", 1, "C2"),
    ]


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)
def test_nest_fields_and_shred_round_trip(spark, awkward_tables, feed):
    staged_df = Dataset(spark, awkward_tables).staged(feed).select(*feed.field_names)
    json_df = nest_fields(staged_df, feed.fields).select(
        F.to_json(F.struct("*")).alias("raw_data")
    )
    assert_same_rows(shred(json_df, feed.fields).collect(), staged_df.collect())
