"""Test minimum bin slack packing plans and the resulting token sequences."""

import struct
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from claimloom.llm import packing
from claimloom.llm.bpe import resolve_vocabulary_path
from claimloom.llm.queries import packed_pieces
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    read_stored_rows,
    with_clashing_columns,
)
from tests.support import assert_same_rows

REFERENCE_TOKENIZER = Tokenizer.from_file(resolve_vocabulary_path())


def expected_pieces(rows, capacity):
    for doc_id, text in rows:
        ids = [*REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids, 1]
        for start in range(0, len(ids), capacity):
            piece = ids[start : start + capacity]
            yield doc_id, start, len(piece), len(ids), struct.pack(
                f"<{len(piece)}I", *piece
            )


def check_contiguous_sequence_lengths(pieces) -> list[int]:
    spans_by_sequence = defaultdict(list)
    for piece in pieces:
        spans_by_sequence[piece.sequence_id].append((piece.offset, piece.length))
    assert sorted(spans_by_sequence) == list(range(len(spans_by_sequence)))
    sequence_lengths = []
    for spans in spans_by_sequence.values():
        offsets, lengths = zip(*sorted(spans))
        *expected_offsets, total_length = accumulate(lengths, initial=0)
        assert list(offsets) == expected_offsets
        sequence_lengths.append(total_length)
    return sequence_lengths


@settings(deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 30), st.integers(0, 7), max_size=4),
    st.integers(0, 70),
)
def test_subset_sum_solution_is_optimal(histogram, capacity):
    count_combinations = product(*(range(count + 1) for count in histogram.values()))
    subset_sums = (
        int(np.dot(list(histogram), counts)) for counts in count_combinations
    )
    selected = packing.solve_subset_sum(histogram, capacity)
    assert selected <= Counter(histogram)
    assert sum(selected.elements()) == max(
        total for total in subset_sums if total <= capacity
    )


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 10**12)))
def test_plan_assigns_each_piece_once_with_bounded_pattern_count(histogram):
    patterns = packing.plan_windows(histogram, 40)
    assigned_counts = Counter()
    for piece_counts, num_windows in patterns:
        assert sum(length * count for length, count in piece_counts.items()) <= 40
        assigned_counts.update(
            {length: count * num_windows for length, count in piece_counts.items()}
        )
    assert assigned_counts == histogram
    assert len(patterns) <= 6 * len(histogram)


def test_plan_fills_windows_where_first_fit_decreasing_leaves_slack():
    assert packing.plan_windows({5: 1, 4: 1, 3: 3, 2: 1}, 10) == [
        ({5: 1, 3: 1, 2: 1}, 1),
        ({4: 1, 3: 2}, 1),
    ]


def test_rejects_piece_longer_than_window():
    with pytest.raises(ValueError):
        packing.plan_windows({11: 1}, 10)


def test_packs_and_assembles_edge_case_rows_with_skewed_lengths(spark):
    rows = EDGE_CASE_ROWS + [(100 + i, generate_text(0, 9)) for i in range(200)]
    docs_df = with_clashing_columns(documents(spark, rows))
    packed_df = packing.pack_documents(docs_df, capacity=256, end_id=1)
    pieces = packed_df.collect()
    assert_same_rows((piece[:5] for piece in pieces), expected_pieces(rows, 256))
    assert max(check_contiguous_sequence_lengths(pieces)) == 256

    assembled_rows = packing.assemble_sequences(
        packed_df, capacity=256, pad_id=7
    ).collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4") for row in assembled_rows
    }
    for piece in pieces:
        assert (
            sequences[piece.sequence_id][piece.offset :][: piece.length].tobytes()
            == piece.ids
        )
    for row in assembled_rows:
        assert sequences[row.sequence_id][row.n_tokens :].tolist() == [7] * (
            256 - row.n_tokens
        )


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 100), st.integers(1, 10**9), max_size=8))
def test_splitting_bounds_padding_for_any_histogram(histogram):
    splits = packing.plan_splits(histogram, 100, max_padding=0.02)
    split_histogram = Counter()
    for length, count in histogram.items():
        assert sum(splits[length]) == length
        split_histogram.update(
            {
                split_length: count * occurrences
                for split_length, occurrences in Counter(splits[length]).items()
            }
        )
    num_windows = sum(
        pattern.windows for pattern in packing.plan_windows(split_histogram, 100)
    )
    assert 98 * (num_windows - 1) <= sum(
        length * count for length, count in histogram.items()
    )


def test_splits_documents_just_over_half_capacity_to_fill_windows(spark):
    ids = [
        *REFERENCE_TOKENIZER.encode(generate_text(0, 60), add_special_tokens=False).ids,
        1,
    ]
    capacity = 2 * len(ids) - 20
    docs_df = documents(
        spark, [(doc_id, generate_text(0, 60)) for doc_id in range(300)]
    )
    pieces = packing.pack_documents(docs_df, capacity, end_id=1).collect()

    lengths = check_contiguous_sequence_lengths(pieces)
    assert max(lengths) <= capacity and np.mean(lengths) > 0.98 * capacity
    reconstructed_ids = defaultdict(list)
    for piece in sorted(pieces):
        assert piece.start == len(reconstructed_ids[piece.doc_id])
        reconstructed_ids[piece.doc_id] += struct.unpack(f"<{piece.length}I", piece.ids)
    assert reconstructed_ids == dict.fromkeys(range(300), ids)


def test_empty_input_returns_no_pieces(spark):
    assert (
        packing.pack_documents(documents(spark, []), capacity=8, end_id=1).collect()
        == []
    )


def test_sample_corpus_packs_with_low_padding(spark, sample_tables):
    pieces = packed_pieces(spark, sample_tables).collect()
    rows = read_stored_rows(sample_tables, "documents", "doc_id", "text")
    expected = [
        (*doc_span, zlib.crc32(ids), doc_length)
        for *doc_span, doc_length, ids in expected_pieces(rows, 2048)
    ]
    assert_same_rows((piece[:5] for piece in pieces), expected)
    lengths = check_contiguous_sequence_lengths(pieces)
    assert max(lengths) == 2048 and np.mean(lengths) > 0.99 * 2048
