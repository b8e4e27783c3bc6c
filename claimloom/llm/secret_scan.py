"""Secret scanning for keys, tokens and passwords using a trigram index.

The index is partitioned by document: each row is a segment containing a few hundred texts and their
postings. A rule's trigram query selects candidates from the postings, and its regex runs only on
those candidates. No shuffle is needed, and posting list size is independent of corpus size.
"""

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from claimloom.llm.batches import Batches, python_values, split_batches
from claimloom.llm.corpus import select_id_and_text
from claimloom.llm.spans import SPANS_TYPE, Span, by_start, build_span_array
from claimloom.llm.trigrams import SEGMENT_TEXTS, Postings, build_trigram_query

INDEX_SCHEMA = (
    "doc_ids array<long>, texts array<string>, "
    "trigrams array<int>, bounds array<long>, postings binary"
)

_RESULT_SCHEMA = f"doc_id long, spans {SPANS_TYPE}"


@dataclass(frozen=True)
class SecretRule:
    """A regex rule, matched with `re.ASCII`, whose `group` must have at least `min_length` characters."""

    kind: str
    pattern: str
    min_length: int = 0
    group: int = 0

    def find(self, text: str) -> Iterator[Span]:
        """Yield the leftmost non-overlapping matches. Too-short matches are skipped, not retried."""
        for match in re.finditer(self.pattern, text, re.ASCII):
            if match.end(self.group) - match.start(self.group) >= self.min_length:
                yield Span(self.kind, *match.span())


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=6,
        group=2,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# The published formats of widely used credentials.
FORMAT_RULES = (
    SecretRule(
        "private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\r\n]*"
    ),
    SecretRule("forge_token", r"\b(?:gh[pousr]_|glpat-)[\w-]{20,}"),
    SecretRule("chat_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("payment_key", r"\b[sr]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("bearer", r"(?i)\bauthorization: bearer [\w.~+/=-]{16,}"),
    SecretRule("url_login", r"://[^\s:/@]+:[^\s:/@]+@"),
)

RULES = BASE_RULES + FORMAT_RULES


def find_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Return `doc_id` and the secret `spans` in each row's full text, sorted by start, then rule order.

    Each segment is indexed and searched in the task that reads it. Null or empty texts have no
    spans. Returns one row per input row, even for null or duplicate ids. Other columns are ignored.
    """
    search = _make_search_task(rules)
    return select_id_and_text(docs).mapInArrow(
        lambda batches: search(_build_segments(batches)), _RESULT_SCHEMA
    )


def build_index(docs: DataFrame) -> DataFrame:
    """Build index segments that can be stored and searched again whenever the rules change."""
    return select_id_and_text(docs).mapInArrow(_build_segments, INDEX_SCHEMA)


def search_index(index: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Search a prebuilt index, returning the same result as `find_secrets` on the indexed documents."""
    return index.mapInArrow(_make_search_task(rules), _RESULT_SCHEMA)


def _build_segments(batches: Batches) -> Batches:
    def to_single_row(values: pa.Array | np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays([0, len(values)], values)

    for batch in split_batches(batches, "text"):
        for start in range(0, len(batch), SEGMENT_TEXTS):
            docs = batch[start : start + SEGMENT_TEXTS]
            postings = Postings.of(docs["text"])
            segment = {
                "doc_ids": to_single_row(docs["doc_id"]),
                "texts": to_single_row(docs["text"]),
                "trigrams": to_single_row(postings.trigrams),
                "bounds": to_single_row(postings.bounds),
                "postings": [postings.texts.tobytes()],
            }
            yield pa.record_batch(segment)


def _make_search_task(rules: Sequence[SecretRule]) -> Callable[[Batches], Batches]:
    queries = [build_trigram_query(rule.pattern) for rule in rules]

    def search(batches: Batches) -> Batches:
        for segment in (row for batch in batches for row in batch.to_struct_array()):
            texts = segment["texts"].values
            postings = Postings(
                segment["trigrams"].values.to_numpy(),
                segment["bounds"].values.to_numpy(),
                np.frombuffer(segment["postings"].as_py(), np.uint8),
                len(texts),
            )
            spans_by_text: list[list[Span]] = [[] for _ in range(len(texts))]
            for rule, query in zip(rules, queries):
                candidates = postings.matching(query)
                for text_index, text in zip(
                    candidates, python_values(texts.take(candidates))
                ):
                    spans_by_text[text_index] += rule.find(text)
            spans = build_span_array(list(map(by_start, spans_by_text)))
            yield pa.record_batch({"doc_id": segment["doc_ids"].values, "spans": spans})

    return search
