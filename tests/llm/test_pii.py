"""Tests for regex-based PII seeds and context bootstrapping. All personal data is synthetic."""

import random
import re
from hashlib import sha256

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from claimloom.llm import pii
from claimloom.llm.batches import ARROW_BATCH_BYTES_CONF
from claimloom.llm.pii import BootstrapConfig, find_pii, redact_pii
from claimloom.llm.pii_seeds import SEED_KINDS, find_rule_based_spans, find_seed_spans
from claimloom.llm.queries import personal_data
from claimloom.llm.spans import Span, redact_text
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    collect_span_rows,
    read_stored_rows,
    with_clashing_columns,
)
from tests.support import assert_same_rows, get_final_plan, values
from tests.support import settings as session_settings

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"@.-+_ ()a0é😀٣\n",
    "1.",
    "256",
    "b.c",
    "0000",
    "4111 1111 1111 1111",
    "+1 555",
]

TEXTS = [
    *(
        f"{generate_text(n, 12)} 😀 Reach me via user{n}@example.org today"
        for n in range(8)
    ),
    *(
        f"{generate_text(n + 10, 12)} reach me via (handle_{n}), today"
        for n in range(5)
    ),
    *(f"{generate_text(n + 20, 12)} Posted by handle_{n} today" for n in range(5)),
    "Posted by night_owl77 today",
    "Reach me via post",
    *(
        f"{generate_text(n + 30)} in the house, in the host{n}@example.org"
        for n in range(6)
    ),
    "We ordered in the part-88213 and a copy",
    "Once only: lone@example.org",
    "Once only: serial_4471",
    *(f"Reach me via 192.0.2.{n}" for n in range(12)),
]
ROWS = EDGE_CASE_ROWS + list(enumerate(TEXTS, 100))


def is_valid(kind: str, match: str) -> bool:
    digits = [int(char) for char in reversed(match) if char.isdigit()]
    luhn_sum = sum(
        sum(divmod(digit * (1 + pos % 2), 10)) for pos, digit in enumerate(digits)
    )
    if kind == "ip":
        return all(int(octet) <= 255 for octet in match.split("."))
    if kind == "card":
        return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def reference_spans(text: str) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(kind, match.group())
    ]
    return sorted(spans, key=lambda span: (span[1], SEED_KINDS.index(span[0])))


def reference_known_spans(text: str) -> list[tuple]:
    """Match seeds, then unseparated card numbers, then seeds again, masking earlier matches."""

    def mask_spans(spans: list[tuple]) -> str:
        covered = {pos for _, start, end in spans for pos in range(start, end)}
        return "".join(
            "\n" if pos in covered else char for pos, char in enumerate(text)
        )

    found = reference_spans(text)
    numbers = re.finditer("[0-9]{13,}", mask_spans(found))
    found += [
        ("number", *match.span())
        for match in numbers
        if is_valid("card", match.group())
    ]
    found += [("number", *span[1:]) for span in reference_spans(mask_spans(found))]
    return sorted(found, key=lambda span: span[1])


def listed(spans: list[tuple]) -> str:
    return ",".join(":".join(map(str, span)) for span in spans)


def discovered(spark, config: BootstrapConfig) -> list[str]:
    span_rows = collect_span_rows(
        find_pii(with_clashing_columns(documents(spark, ROWS)), config)
    )
    assert_same_rows((row[:1] for row in span_rows), (row[:1] for row in ROWS))
    assert all(doc_id >= 100 for doc_id, spans in span_rows if spans)
    return sorted(
        TEXTS[doc_id - 100][start:end]
        for doc_id, spans in span_rows
        for kind, start, end in spans
        if kind not in SEED_KINDS
    )


@settings(deadline=None, max_examples=1000, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join))
@example(
    "a@b.c_d@e.f @b.c@d.e a@b@c.d 1.2.3.4.5.6.7.8 0001.2.3.4 999.1.1.1.1 +1 (555) 010-9999."
)
def test_seed_spans_match_reference_patterns(text):
    assert find_seed_spans(text) == reference_spans(text)
    assert [
        span for span in find_rule_based_spans(text) if span.kind in SEED_KINDS
    ] == reference_spans(text)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("call +1 (555) 010-9999 192.0.2.100 now", "call [NUMBER] [IP] now"),
        ("from 192.0.2.1 4111111111111111.", "from [IP] [NUMBER]."),
        ("+1 555 010 9999 4111111111111111", "[NUMBER] [NUMBER]"),
        ("4111 1111 1111 1111 4111-1111-1111-1111", "[NUMBER] [NUMBER]"),
        (
            "order 4111111111111112 2024 of 12 34",
            "order 4111111111111112 2024 of 12 34",
        ),
    ],
)
def test_adjacent_numbers_are_redacted_separately(text, expected):
    assert redact_text(text, find_rule_based_spans(text)) == expected


@pytest.mark.parametrize("unit", ["a", "1", "@a.b ", "1.", "+1 "])
def test_very_long_runs_are_searched_in_linear_time(unit):
    text = unit * 200_000 + "\n1 2 me@example.org"
    assert (
        find_seed_spans(text)[-1].kind
        == find_rule_based_spans(text)[-1].kind
        == "email"
    )


def test_bootstrapping_propagates_through_patterns_but_not_common_words(spark):
    handles = [f"handle_{n}" for n in range(5)]
    assert discovered(spark, BootstrapConfig(iterations=1)) == handles
    assert discovered(spark, BootstrapConfig()) == sorted(
        [*handles, *handles, "night_owl77"]
    )


def test_join_fallback_finds_same_identifiers_as_broadcast(spark):
    join_config = BootstrapConfig(iterations=1, broadcast_patterns=0)
    assert discovered(spark, join_config) == [f"handle_{n}" for n in range(5)]


def test_pattern_count_rows_grow_at_most_linearly_with_corpus_size(spark, monkeypatch):
    row_counter = spark.sparkContext.accumulator(0)
    original_uses = pii._uses

    def spy_uses(batches, wanted):
        for batch in original_uses(batches, wanted):
            row_counter.add(len(batch))
            yield batch

    def count_emitted_rows(num_docs: int) -> int:
        # Word frequencies follow Zipf's law, so more distinct words precede an email as docs grow.
        rng = random.Random(num_docs)
        initial_count = row_counter.value
        texts = [
            " ".join(f"w{int(9999 ** rng.random())}" for _ in range(20))
            for _ in range(num_docs)
        ]
        texts[::10] = [
            f"{text} user{n}@example.org" for n, text in enumerate(texts[::10])
        ]
        with session_settings(spark, {ARROW_BATCH_BYTES_CONF: "128k"}):
            pii.discover_identifiers(documents(spark, enumerate(texts)))
        return row_counter.value - initial_count

    monkeypatch.setattr(pii, "_uses", spy_uses)
    assert 0 < count_emitted_rows(100_000) <= 5 * count_emitted_rows(20_000)


def test_chunked_counting_finds_same_identifiers(spark):
    handles = [f"handle_{n}" for n in range(5)]
    expected = sorted([*handles, *handles, "night_owl77"])
    assert discovered(spark, BootstrapConfig(first_share=1)) == expected


@pytest.mark.parametrize(
    ("ordinary", "expected"), [(18, "[IDENTIFIER]"), (19, "night_owl77")]
)
def test_confidence_threshold_counts_non_pii_uses_in_every_chunk(
    spark, ordinary, expected
):
    # Confidence is 30 / (30 + 0.25 + ordinary + 1): 0.609 with 18 non-PII uses, 0.597 with 19.
    texts = [
        "ping night_owl77",
        *(f"ping user{n}@example.org" for n in range(30)),
        *(f"ping {generate_text(n // 2, 3)}" for n in range(ordinary)),
    ]
    redacted_df = redact_pii(
        documents(spark, enumerate(texts)), BootstrapConfig(first_share=1)
    )
    assert dict(values(redacted_df, "doc_id", "text"))[0] == f"ping {expected}"


def test_redaction_changes_only_detected_spans(spark):
    docs_df = with_clashing_columns(documents(spark, ROWS))
    redacted_df = redact_pii(docs_df, BootstrapConfig(iterations=1))
    assert redacted_df.columns == docs_df.columns
    texts = values(redacted_df, "doc_id", "text")
    assert_same_rows(texts[: len(EDGE_CASE_ROWS)], EDGE_CASE_ROWS)
    assert dict(texts)[100] == f"{generate_text(0, 12)} 😀 Reach me via [EMAIL] today"
    assert (
        dict(texts)[108]
        == f"{generate_text(10, 12)} reach me via ([IDENTIFIER]), today"
    )
    assert not any(node in get_final_plan(redacted_df) for node in ("Join", "Exchange"))


def test_overlapping_spans_are_fully_redacted():
    assert (
        redact_text("ab123456cd", [Span("card", 4, 8), Span("phone", 2, 6)])
        == "ab[PHONE]cd"
    )


def test_empty_input_returns_no_rows(spark):
    assert find_pii(documents(spark, [])).collect() == []


def test_report_matches_reference_counts_and_digests(spark, sample_tables):
    expected = []
    for doc_id, text in read_stored_rows(sample_tables, "documents", "doc_id", "text"):
        spans = reference_spans(text)
        digest = sha256(listed(spans).encode()).hexdigest()
        counts = (sum(span[0] == kind for span in spans) for kind in SEED_KINDS)
        expected.append((doc_id, *counts, digest, listed(reference_known_spans(text))))
    assert_same_rows(personal_data(spark, sample_tables).collect(), expected)
