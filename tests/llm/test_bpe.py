"""Test the backtracking BPE encoder and the decoder against the reference tokenizer."""

import os
import struct
from hashlib import sha256
from itertools import product
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from claimloom.llm import bpe
from claimloom.llm.queries import token_round_trip
from claimloom.operators.frames import create_literal_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    read_stored_rows,
    with_clashing_columns,
)
from tests.support import assert_same_rows, values

REFERENCE_TOKENIZER = Tokenizer.from_file(bpe.resolve_vocabulary_path())
FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0\u2003\u3000.,'=-0éßà×漢😀a",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
]


def pack_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def library_ids(text: str | None) -> bytes:
    return pack_token_ids(
        REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids
    )


@pytest.fixture(scope="module")
def codec():
    tokenizer_json = Path(bpe.resolve_vocabulary_path()).read_text(encoding="utf-8")
    encoder = bpe.TextEncoder(tokenizer_json, bpe.BacktrackingEncoder(tokenizer_json))
    return encoder, bpe.OffsetTable(tokenizer_json)


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1)
)
@example(
    ["=" * 1001, " " * 300 + "a", "ab" * 500, "ÃÂ" * 99, "0" * 77, "-" * 129 + "="]
)
@example(["\n\n", "0", "a", "|", ""])
def test_encoding_matches_reference_and_round_trips(codec, texts):
    encoder, decoder = codec
    encoded = encoder.encode(pa.array(texts, pa.string()))
    assert encoded.to_pylist() == list(map(library_ids, texts))
    assert decoder.decode(encoded).to_pylist() == texts


def test_adjacent_vocabulary_token_pairs_match_reference(codec):
    texts = [
        REFERENCE_TOKENIZER.decode([token_id, token_id + 1])
        for token_id in range(0, REFERENCE_TOKENIZER.get_vocab_size(), 2)
    ]
    assert codec[0].encode(pa.array(texts)).to_pylist() == list(map(library_ids, texts))


def test_letter_punctuation_and_whitespace_boundaries_match_reference(codec):
    fragments = [*" \n\xa0!'|7sZé×÷", "<|endoftext|>"]
    texts = list(map("".join, product(fragments, repeat=4)))
    assert codec[0].encode(pa.array(texts)).to_pylist() == list(map(library_ids, texts))


def test_edge_case_rows_round_trip(spark):
    docs_df = with_clashing_columns(documents(spark, EDGE_CASE_ROWS))
    expected = [
        (doc_id, library_ids(text), text or "") for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_same_rows(bpe.decode(bpe.encode(docs_df)).collect(), expected)
    assert bpe.round_trip(docs_df.limit(0)).collect() == []


def test_decoding_truncated_utf8_and_unknown_ids_matches_reference(spark):
    ids = REFERENCE_TOKENIZER.encode("a😀").ids[:-1] + [99_999, 50_256]
    encoded_df = create_literal_df(
        spark, [(1, pack_token_ids(ids)), (2, None)], "doc_id long, ids binary"
    )
    assert values(bpe.decode(encoded_df), "doc_id", "text") == [
        (1, REFERENCE_TOKENIZER.decode(ids, skip_special_tokens=False)),
        (2, ""),
    ]


def test_rejects_normalizing_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.encode(
            documents(spark, []), f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
        )


def test_round_trip_report_hashes_every_document(spark, sample_tables):
    expected = [
        (
            doc_id,
            len(ids) // 4,
            sha256(ids).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for doc_id, text in read_stored_rows(
            sample_tables, "documents", "doc_id", "text"
        )
        for ids in [library_ids(text)]
    ]
    assert_same_rows(token_round_trip(spark, sample_tables).collect(), expected)
