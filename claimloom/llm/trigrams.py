"""A trigram inverted index, and translation of regular expressions into Boolean trigram queries.

Texts and queries are both ASCII-lowercased. A query is only a prefilter: a text that fails it
cannot match the regex, and one that passes must still be verified.
"""

import re
from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial, reduce
from re import _parser as syntax

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from claimloom.llm.batches import flatten_to_bytes

SEGMENT_TEXTS = 256

_MAX_EXACT_STRINGS = 64
_MAX_CHAR_CLASS_SIZE = 8
_REPEAT_OPS = ("MAX_REPEAT", "MIN_REPEAT", "POSSESSIVE_REPEAT")
_ZERO_WIDTH_OPS = ("AT", "ASSERT", "ASSERT_NOT")


@dataclass(frozen=True)
class AllOf:
    parts: frozenset["Query"]


@dataclass(frozen=True)
class AnyOf:
    parts: frozenset["Query"]


Query = bytes | AllOf | AnyOf

MATCH_ALL = AllOf(frozenset())


@dataclass(frozen=True)
class Postings:
    """Posting lists for the sorted `trigrams`, stored as slices of `texts` at offsets `bounds`."""

    trigrams: np.ndarray
    bounds: np.ndarray
    texts: np.ndarray
    size: int

    @classmethod
    def of(cls, texts: pa.Array) -> "Postings":
        """Index at most `SEGMENT_TEXTS` non-null texts, so that a posting fits in one byte."""
        content, text_offsets = flatten_to_bytes(pc.ascii_lower(texts))
        text_idx = np.repeat(
            np.arange(len(texts)).astype(np.uint8), np.diff(text_offsets)
        )
        entries = np.stack(
            [text_idx[:-2], content[2:], content[1:-1], content[:-2]], axis=1
        )
        entries = np.sort(entries.view("<u4").ravel()[text_idx[:-2] == text_idx[2:]])
        entries = entries.compress(_run_start_mask(entries))
        starts = np.flatnonzero(_run_start_mask(entries >> 8))
        trigrams = (entries[starts] >> 8).astype(np.int32)
        return cls(
            trigrams,
            np.append(starts, len(entries)),
            entries.astype(np.uint8),
            len(texts),
        )

    def matching(self, query: Query) -> np.ndarray:
        """Return the indices of the texts that satisfy `query`."""
        if isinstance(query, bytes):
            code = int.from_bytes(query)
            start, end = np.searchsorted(self.trigrams, np.int32([code, code + 1]))
            return self.texts[self.bounds[start] : self.bounds[end]]
        posting_lists = map(self.matching, query.parts)
        if isinstance(query, AnyOf):
            return reduce(np.union1d, posting_lists)
        return reduce(
            partial(np.intersect1d, assume_unique=True),
            posting_lists,
            np.arange(self.size),
        )


def build_trigram_query(pattern: str) -> Query:
    """Build the query a text must satisfy to match `pattern` under `re.ASCII`.

    Returns `MATCH_ALL` if the pattern requires no trigrams.
    """
    return _analyze_sequence(syntax.parse(pattern, re.ASCII))[1]


# The exact strings a subexpression can match (None if unknown or too many), and its trigram query.
_RegexInfo = tuple[set[bytes] | None, Query]


def _analyze_sequence(items: Iterable[tuple]) -> _RegexInfo:
    """Concatenate adjacent nodes' exact strings up to the limit, adding each run to the query."""
    run, is_exact, conjuncts = {b""}, True, []
    for opcode, argument in items:
        exact_strings, query = _analyze_node(opcode.name, argument)
        if exact_strings and len(run) * len(exact_strings) <= _MAX_EXACT_STRINGS:
            run = {prefix + suffix for prefix in run for suffix in exact_strings}
        else:
            conjuncts += _query_from_strings(run), query
            run, is_exact = exact_strings or {b""}, False
    return run if is_exact else None, _all_of([*conjuncts, _query_from_strings(run)])


def _analyze_node(opcode: str, argument: object) -> _RegexInfo:
    if opcode == "LITERAL":
        return {_lowercase_bytes(argument)}, MATCH_ALL
    if opcode == "IN":
        return _members(argument), MATCH_ALL
    if opcode in _ZERO_WIDTH_OPS:
        return {b""}, MATCH_ALL
    if opcode == "SUBPATTERN" and not argument[1] & re.UNICODE:
        return _analyze_sequence(argument[-1])
    if opcode == "BRANCH":
        exact_strings, queries = zip(*map(_analyze_sequence, argument[-1]))
        return set().union(*exact_strings) if all(exact_strings) else None, _any_of(
            queries
        )
    if opcode in _REPEAT_OPS:
        min_repeats, max_repeats, body = argument
        if (min_repeats, max_repeats) == (0, 1):
            exact_strings, _ = _analyze_sequence(body)
            return exact_strings and exact_strings | {b""}, MATCH_ALL
        # Three repetitions already contain every trigram that further repetitions would require.
        exact_strings, query = _analyze_sequence(list(body) * min(min_repeats, 3))
        return exact_strings if min_repeats == max_repeats <= 3 else None, query
    return None, MATCH_ALL


def _members(character_class: Iterable[tuple]) -> set[bytes] | None:
    code_points: list[int] = []
    for opcode, argument in character_class:
        if opcode.name == "LITERAL":
            code_points.append(argument)
        elif (
            opcode.name == "RANGE" and argument[1] - argument[0] < _MAX_CHAR_CLASS_SIZE
        ):
            code_points += range(argument[0], argument[1] + 1)
        else:
            return None
    return (
        set(map(_lowercase_bytes, code_points))
        if len(code_points) <= _MAX_CHAR_CLASS_SIZE
        else None
    )


def _lowercase_bytes(code: int) -> bytes:
    return chr(code).encode(errors="surrogatepass").lower()


def _query_from_strings(strings: set[bytes]) -> Query:
    return _any_of(
        _all_of(text[i : i + 3] for i in range(len(text) - 2)) for text in strings
    )


def _all_of(queries: Iterable[Query]) -> Query:
    parts = frozenset().union(
        *(query.parts if isinstance(query, AllOf) else {query} for query in queries)
    )
    return next(iter(parts)) if len(parts) == 1 else AllOf(parts)


def _any_of(queries: Iterable[Query]) -> Query:
    parts = frozenset(queries)
    if MATCH_ALL in parts:
        return MATCH_ALL
    return next(iter(parts)) if len(parts) == 1 else AnyOf(parts)


def _run_start_mask(sorted_values: np.ndarray) -> np.ndarray:
    is_start = np.ones(len(sorted_values), bool)
    is_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return is_start
