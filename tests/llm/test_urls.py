"""Tests for Bloom filter cascade exactness and longest-match URL rule precedence."""

import pytest

from claimloom.llm.bloom import build_cascade
from claimloom.llm.queries import URL_RULES
from claimloom.llm.urls import RULE_SCHEMA, apply_url_rules
from claimloom.operators.frames import create_literal_df
from tests.llm.corpora import with_clashing_columns
from tests.support import assert_same_rows, get_final_plan, values

PAGE_SCHEMA = "page_id long, url string"
EXTRA_RULES = [
    ("allow", "Both.test", None),
    ("block", "both.test", ""),
    ("allow", "a.b", "/c"),
    ("block", "b", "/cde"),
    ("block", None, "/"),
    ("block", "or", "g/"),
]
LONG_HOST = "a." * 50_000 + "net"
CASES = {
    "ftp://WWW.Example.com/en/a?b#c": (
        "www.example.com",
        "/en/a",
        "www.example.com/en/",
        "allow",
    ),
    "http://m.example.com/en/": ("m.example.com", "/en/", "example.com/en/", "block"),
    "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
    "http://example.com/en": ("example.com", "/en", "com/", "allow"),
    "http://example.com?/en/": ("example.com", "", None, "review"),
    "a/b://net/fr/x://y\nz": ("net", "/fr/x://y\nz", "net/fr/", "block"),
    "http://x.net:80/es/": ("x.net:80", "/es/", None, "review"),
    "http://ÉX.org/": ("Éx.org", "/", None, "review"),
    "http://both.test#x": ("both.test", "", "both.test", "block"),
    "http://a.b/cde": ("a.b", "/cde", "a.b/c", "allow"),
    f"http://{LONG_HOST}/es/": (LONG_HOST, "/es/", "net/es/", "block"),
    "example.com/en/": ("", "", None, "review"),
    "": ("", "", None, "review"),
    None: ("", "", None, "review"),
}


def test_later_cascade_levels_correct_every_false_positive(spark):
    universe_df = spark.range(60_000).selectExpr("concat('é', id % 40000) AS key")
    members_df = spark.range(0, 40_000, 4).selectExpr("concat('é', id) AS key")
    cascade = build_cascade(members_df, universe_df)
    assert len(cascade.levels) >= 2
    is_member = cascade.lists([f"é{number}" for number in range(40_000)])
    assert is_member.tolist() == [number % 4 == 0 for number in range(40_000)]
    with pytest.raises(ValueError, match="more than 1000 bytes"):
        build_cascade(members_df, universe_df, max_bytes=1000)


def test_edge_case_urls_are_classified_without_join_or_shuffle(spark):
    rows = [(None, url) for url in CASES] * 2
    pages_df = with_clashing_columns(create_literal_df(spark, rows, PAGE_SCHEMA))
    rules_df = create_literal_df(spark, [*URL_RULES, *EXTRA_RULES], RULE_SCHEMA)
    result_df = apply_url_rules(pages_df, rules_df, "review").select(
        "url", "host", "path", "rule", "verdict"
    )
    assert_same_rows(
        result_df.collect(), [(url, *expected) for url, expected in CASES.items()] * 2
    )
    assert not any(node in get_final_plan(result_df) for node in ("Join", "Exchange"))


def test_oversized_cascade_falls_back_to_join_with_same_verdicts(spark):
    rows = [(None, url) for url in CASES] * 2
    pages_df = with_clashing_columns(create_literal_df(spark, rows, PAGE_SCHEMA))
    rules_df = create_literal_df(spark, [*URL_RULES, *EXTRA_RULES], RULE_SCHEMA)
    result_df = apply_url_rules(pages_df, rules_df, "review", max_bytes=1)
    assert result_df.columns == [*pages_df.columns, "path", "verdict"]
    verdicts = result_df.select(
        "url", "host", "path", "rule", "verdict", "keys"
    ).collect()
    assert_same_rows(
        verdicts, [(url, *expected, "mine") for url, expected in CASES.items()] * 2
    )


def test_handles_empty_pages_and_empty_rules(spark):
    pages_df = create_literal_df(spark, [(1, "http://a.com/")], PAGE_SCHEMA)
    rules_df = create_literal_df(spark, URL_RULES[:1], RULE_SCHEMA)
    assert apply_url_rules(pages_df.limit(0), rules_df).collect() == []
    assert values(apply_url_rules(pages_df, rules_df.limit(0)), "rule", "verdict") == [
        (None, "allow")
    ]
