"""Pack documents into training sequences using the minimum bin slack heuristic.

Documents are split into pieces: full context windows plus a remainder. Planning uses only the
histogram of piece lengths, which has at most `capacity` entries regardless of corpus size. Each
window starts with the longest remaining piece, a bitset subset-sum solver picks the lengths that
best fill it, and that pattern is repeated as often as the histogram allows. Each piece is then
assigned to a window by its rank among pieces of the same length.

Remainders are kept intact unless that would require too much padding, such as when most are just
over half a window. In that case, only the lengths that pack poorly are split further.
"""

from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from claimloom.llm.batches import (
    Batches,
    to_binary_array,
    lengths_to_offsets,
    flatten_to_bytes,
    materialize_in_small_batches,
    ranges,
    split_batches,
)
from claimloom.llm.bpe import ID_TYPE, WordEncoder, broadcast_encoder
from claimloom.llm.corpus import select_id_and_text
from claimloom.operators.frames import create_literal_df

PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
MAX_PADDING = 0.01

_SLOT_SCHEMA = "length long, first_rank long, per_window long, windows long, first_window long, at long"


class PackingPattern(NamedTuple):
    """Piece counts by length for one window, and the number of windows that use this pattern."""

    pieces: dict[int, int]
    windows: int

    def tokens(self) -> int:
        """Return the number of tokens in one window with this pattern."""
        return sum(length * count for length, count in self.pieces.items())


def pack_documents(
    docs: DataFrame, capacity: int, end_id: int, vocabulary: str | None = None
) -> DataFrame:
    """Tokenize and pack documents, returning each piece's `ids`, `sequence_id` and `offset`."""
    return place_pieces(
        tokenize_and_split(docs, capacity, end_id, vocabulary), capacity
    )


def tokenize_and_split(
    docs: DataFrame, capacity: int, end_id: int, vocabulary: str | None = None
) -> DataFrame:
    """Tokenize each full text, append `end_id`, and split every `capacity` tokens.

    A null or empty text produces only `end_id`. Each row is treated as a separate document, even if
    its id is null or duplicated. Other columns are ignored.
    """
    get_encoder = broadcast_encoder(
        docs.sparkSession, vocabulary, _build_native_word_encoder
    )
    end_token_bytes = np.array([end_id], ID_TYPE).tobytes()

    def tokenize_batches(batches: Batches) -> Batches:
        for batch in split_batches(batches, "text"):
            encoded = pc.binary_join_element_wise(
                get_encoder().encode(batch["text"]), end_token_bytes, b""
            )
            ids, byte_offsets = flatten_to_bytes(encoded)
            doc_tokens = np.diff(byte_offsets) // ID_TYPE.itemsize
            piece_counts = -(-doc_tokens // capacity)
            doc_indices = np.repeat(np.arange(len(batch)), piece_counts)
            starts = capacity * ranges(np.zeros_like(piece_counts), piece_counts)
            lengths = np.minimum(doc_tokens[doc_indices] - starts, capacity)
            columns = {
                "doc_id": batch["doc_id"].take(doc_indices),
                "start": starts,
                "length": lengths,
                "doc_tokens": doc_tokens[doc_indices],
                "ids": to_binary_array(
                    ids, lengths_to_offsets(lengths) * ID_TYPE.itemsize
                ),
            }
            yield pa.record_batch(columns)

    return select_id_and_text(docs).mapInArrow(tokenize_batches, PIECE_SCHEMA)


def place_pieces(
    pieces: DataFrame,
    capacity: int,
    max_padding: float = MAX_PADDING,
    carry: Callable[[Column], Column] = lambda ids: ids,
) -> DataFrame:
    """Add `sequence_id` and `offset` to `tokenize_and_split` output, splitting further if needed.

    Excluding one window, padding is at most the fraction `max_padding` of total window capacity.
    `carry` transforms each piece's `ids` before their single shuffle, so pass a checksum function
    if only the layout is needed. The layout depends only on the pieces, not on their partitioning.
    """
    materialized = materialize_in_small_batches(pieces, "pieces")
    input_histogram = dict(
        materialized.groupBy(F.least("length", F.lit(capacity + 1))).count().collect()
    )
    splits = plan_splits(input_histogram, capacity, max_padding)
    parts = _split_pieces(materialized, splits).withColumn("ids", carry(F.col("ids")))
    histogram = _apply_splits_to_histogram(input_histogram, splits)
    # There are fewer than capacity * log(capacity) patterns, regardless of the number of pieces.
    slots = _iter_slots(plan_windows(histogram, capacity))
    placed_piece = (
        F.col("piece")
        .withField("sequence_id", F.expr("first_window + nth div per_window"))
        .withField("offset", F.expr("at + nth % per_window * length"))
    )
    return (
        _rank_within_length(
            parts.select("length", F.struct("*").alias("piece")), histogram
        )
        .join(
            F.broadcast(create_literal_df(pieces.sparkSession, slots, _SLOT_SCHEMA)),
            "length",
        )
        .withColumn("nth", F.expr("rank - first_rank"))
        .filter("nth >= 0 AND nth < per_window * windows")
        .select(placed_piece.alias("piece"))
        .select("piece.*")
    )


def assemble_sequences(
    placed_pieces: DataFrame, capacity: int, pad_id: int
) -> DataFrame:
    """Return each sequence's `n_tokens`, piece `offsets`, and `ids` padded to `capacity`."""
    padding = F.lit(np.array([pad_id], ID_TYPE).tobytes())
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        placed_pieces.groupBy("sequence_id")
        .agg(
            F.sum("length").alias("n_tokens"),
            F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"),
        )
        .select(
            "sequence_id",
            "n_tokens",
            F.col("pieces.offset").alias("offsets"),
            F.rpad(concatenated_ids, capacity * ID_TYPE.itemsize, padding).alias("ids"),
        )
    )


def plan_splits(
    histogram: Mapping[int, int], capacity: int, max_padding: float = MAX_PADDING
) -> dict[int, list[int]]:
    """Map each piece length to the part lengths it is split into; unsplit lengths have one part.

    While padding exceeds `max_padding`, split 1/2, 1/4 or a smaller power-of-two fraction of a
    window off the longest piece in each underfilled window, because those sizes pack without slack.
    """
    splits = {length: [length] for length in histogram}
    total_tokens = sum(length * count for length, count in histogram.items())
    min_fill = (1 - max_padding) * capacity
    while True:
        patterns = plan_windows(_apply_splits_to_histogram(histogram, splits), capacity)
        lengths_to_split = {
            max(pattern.pieces) for pattern in patterns if pattern.tokens() < min_fill
        } - {1}
        if (
            not lengths_to_split
            or (sum(pattern.windows for pattern in patterns) - 1) * min_fill
            <= total_tokens
        ):
            return splits
        new_splits = {
            length: _split_length(length, capacity) for length in lengths_to_split
        }
        splits = {
            length: [
                subpart for part in parts for subpart in new_splits.get(part, [part])
            ]
            for length, parts in splits.items()
        }


def plan_windows(histogram: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Return packing patterns that cover a histogram of piece lengths, greedily minimizing slack."""
    if not all(0 < length <= capacity for length in histogram):
        raise ValueError(f"Pieces must be 1 to {capacity} tokens long")
    remaining = dict(sorted(histogram.items(), reverse=True))
    patterns = []
    while remaining:
        longest = next(iter(remaining))
        remaining[longest] -= 1
        piece_counts = solve_subset_sum(remaining, capacity - longest)
        remaining[longest] += 1
        piece_counts[longest] += 1

        num_windows = min(
            remaining[length] // count for length, count in piece_counts.items()
        )
        for length, count in piece_counts.items():
            remaining[length] -= count * num_windows
            if not remaining[length]:
                del remaining[length]
        patterns.append(PackingPattern(dict(piece_counts), num_windows))
    return patterns


def solve_subset_sum(available: Mapping[int, int], max_sum: int) -> Counter[int]:
    """Return the multiset of available lengths with the largest sum not exceeding `max_sum`.

    Bit s of `reachable` is set if the sum s is reachable. Copies of a length are added in groups of
    1, 2, 4 and so on (binary decomposition). Lengths are tried in the given order until `max_sum`
    is reached exactly, so listing the longest first saves short pieces for windows that need them.
    """
    mask = (1 << max_sum + 1) - 1
    reachable, steps = 1, []
    for length, count in available.items():
        if length > max_sum:
            continue
        remaining = min(count, max_sum // length)
        group_size = 1
        while remaining:
            num_copies = min(group_size, remaining)
            steps.append((reachable, length, num_copies))
            reachable |= (reachable << length * num_copies) & mask
            remaining = remaining - num_copies
            group_size = 2 * group_size
        if reachable >> max_sum:
            break

    selected = Counter()
    target = reachable.bit_length() - 1
    for prev_reachable, length, num_copies in reversed(steps):
        if not prev_reachable >> target & 1:
            selected[length] += num_copies
            target -= length * num_copies
    return selected


def _split_length(length: int, capacity: int) -> list[int]:
    head = capacity
    while head >= length:
        head //= 2
    return [head, length - head]


def _apply_splits_to_histogram(
    histogram: Mapping[int, int], splits: Mapping[int, Sequence[int]]
) -> Counter[int]:
    split_histogram = Counter()
    for length, count in histogram.items():
        for part in splits[length]:
            split_histogram[part] += count
    return split_histogram


def _split_pieces(pieces: DataFrame, splits: Mapping[int, Sequence[int]]) -> DataFrame:
    """Split each piece into one row per part.

    The broadcast lookup table is bounded by the window capacity, not by the corpus size.
    """
    rows = [
        (length, offset, part)
        for length, parts in splits.items()
        for offset, part in zip(accumulate(parts, initial=0), parts)
    ]
    splits_df = create_literal_df(
        pieces.sparkSession, rows, "length long, skipped int, part int"
    )
    return pieces.join(F.broadcast(splits_df), "length").selectExpr(
        "doc_id",
        "start + skipped AS start",
        "CAST(part AS long) AS length",
        "doc_tokens",
        f"substring(ids, skipped * {ID_TYPE.itemsize} + 1, part * {ID_TYPE.itemsize}) AS ids",
    )


def _rank_within_length(pieces: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Add each piece's zero-based `rank` among pieces of the same length.

    The n pieces of a length are salted into buckets (`lane`) of about n^(1/3) rows. Each window sort
    covers only one bucket or the bucket counts, so any amount of skew in piece length is tolerated.
    """
    salt_counts = [
        (length, round(count ** (2 / 3))) for length, count in histogram.items()
    ]
    salted = pieces.join(
        F.broadcast(
            create_literal_df(
                pieces.sparkSession, salt_counts, "length long, lanes long"
            )
        ),
        "length",
    ).withColumn("lane", F.pmod(F.xxhash64("piece.doc_id", "piece.start"), "lanes"))
    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("lane")
    ) - F.col("count")
    bucket_offsets = (
        salted.groupBy("length", "lane").count().withColumn("before", preceding_count)
    )
    rank_in_bucket = F.row_number().over(
        Window.partitionBy("length", "lane").orderBy(F.xxhash64("piece"))
    )
    return salted.join(bucket_offsets, ["length", "lane"]).withColumn(
        "rank", F.col("before") + rank_in_bucket - 1
    )


def _iter_slots(patterns: list[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """Yield the assigned rank range, windows and start offset for each length in each pattern."""
    next_rank, first_window = Counter(), 0
    for piece_counts, num_windows in patterns:
        offset = 0
        for length, count in sorted(piece_counts.items(), reverse=True):
            yield length, next_rank[length], count, num_windows, first_window, offset
            next_rank[length] += count * num_windows
            offset += count * length
        first_window += num_windows


def _build_native_word_encoder(definition: str) -> WordEncoder:
    """Build an encoder from the `tokenizers` BPE model, the fastest way to encode a single word."""
    model = Tokenizer.from_str(definition).model
    return lambda word: [token.id for token in model.tokenize(word)]
