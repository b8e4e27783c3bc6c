"""Tests that the trigram index has no false negatives. All credentials are fake."""

import re
from hashlib import sha256

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from claimloom.llm.queries import leaked_secrets
from claimloom.llm.secret_scan import (
    RULES,
    SecretRule,
    build_index,
    find_secrets,
    search_index,
)
from claimloom.llm.trigrams import (
    MATCH_ALL,
    AllOf,
    AnyOf,
    Postings,
    build_trigram_query,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    collect_span_rows,
    read_stored_rows,
    with_clashing_columns,
)
from tests.support import assert_same_rows

ASSIGNMENT_PATTERN = (
    r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
REFERENCE_RULES = (
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
)
EXAMPLES = {
    "assign": "API_Key' = 'made-up",
    "access": "AKIA" + "Q" * 16,
    "hex": "ab12" * 6,
    "private_key": "-----BEGIN MADE UP PRIVATE KEY-----\nxyz",
    "forge_token": "ghp_" + "x" * 36,
    "chat_token": "xoxb-" + "x" * 10,
    "payment_key": "sk_live_" + "x" * 16,
    "web_token": "eyJxxxxxxxx.eyJxxxxxxxx.xxxxxxxx",
    "bearer": "Authorization: Bearer " + "x" * 16,
    "url_login": "://nobody:nothing@",
}

REGEX_ATOMS = st.sampled_from(
    ["a", "B", "é", "abc", "ca", "[ab]", "[a-c]", "[^a]", ".", r"\b", "(?=a)"]
)
REGEX_PATTERNS = st.recursive(
    REGEX_ATOMS,
    lambda parts: (
        st.lists(parts, min_size=2, max_size=4).map("".join)
        | st.builds("(?:{}|{})".format, parts, parts)
        | st.builds(
            "({}){}".format,
            parts,
            st.sampled_from(["?", "{0,3}", "{2}", "{1,2}", "{4}"]),
        )
        | st.builds("(?i:{})".format, parts)
    ),
    max_leaves=7,
)


@settings(deadline=None, max_examples=400, database=None)
@given(
    REGEX_PATTERNS,
    st.lists(st.lists(st.sampled_from([*"abcABé ", "abc"])).map("".join), min_size=1),
)
def test_every_matching_text_is_a_candidate(pattern, texts):
    candidates = Postings.of(pa.array(texts, pa.string())).matching(
        build_trigram_query(pattern)
    )
    assert {n for n, text in enumerate(texts) if re.search(pattern, text, re.A)} <= set(
        candidates
    )


def test_queries_contain_required_trigrams():
    alternation = AnyOf(frozenset([b"xyz", b"uvw"]))
    assert build_trigram_query(r"AKIA\w+(xyz|uvw)") == AllOf(
        frozenset([b"aki", b"kia", alternation])
    )
    assert [
        rule.kind for rule in RULES if build_trigram_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]


def test_postings_prune_candidates_and_respect_text_boundaries():
    postings = Postings.of(
        pa.array(["a TOKEN", "to", "ken", "", "broken toke", "tok en"])
    )
    assert postings.matching(build_trigram_query("token")).tolist() == [0, 4]


def test_each_rule_detects_its_secret_directly_and_from_persisted_index(
    spark, tmp_path
):
    near_misses = [
        "token:token :abcdefgh",
        "AKIA" + "Q" * 15,
        "a" * 23,
        "ſecret=abcdefgh",
    ]
    clean_rows = EDGE_CASE_ROWS + list(enumerate(near_misses * 200, 1000))
    secret_rows = [
        (100 + n, f"é😀 {secret} .") for n, secret in enumerate(EXAMPLES.values())
    ]
    expected = [(doc_id, ()) for doc_id, _ in clean_rows] + [
        (doc_id, ((kind, 3, len(text) - 2),))
        for kind, (doc_id, text) in zip(EXAMPLES, secret_rows)
    ]
    docs_df = with_clashing_columns(documents(spark, clean_rows + secret_rows))
    assert_same_rows(collect_span_rows(find_secrets(docs_df)), expected)
    assert find_secrets(docs_df.limit(0)).collect() == []

    build_index(docs_df).write.parquet(str(tmp_path / "index"))
    index_df = spark.read.parquet(str(tmp_path / "index"))
    assert_same_rows(collect_span_rows(search_index(index_df)), expected)
    new_rule_df = search_index(index_df, [SecretRule("word", "naïve")]).filter(
        "size(spans) > 0"
    )
    assert collect_span_rows(new_rule_df) == [(7, (("word", 0, 5),))]


def test_report_matches_full_scan(spark, sample_tables):
    expected = []
    for doc_id, text in read_stored_rows(sample_tables, "documents", "doc_id", "text"):
        spans = sorted(
            (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
            for rule_index, (kind, pattern, group, min_length) in enumerate(
                REFERENCE_RULES
            )
            for match in re.finditer(pattern, text)
            if len(match[group]) >= min_length
        )
        serialized = ",".join(span for _, _, span in spans)
        counts = (
            sum(span[1] == rule_index for span in spans) for rule_index in range(3)
        )
        expected.append(
            (doc_id, *counts, sha256(serialized.encode()).hexdigest(), serialized)
        )
    assert_same_rows(leaked_secrets(spark, sample_tables).collect(), expected)
