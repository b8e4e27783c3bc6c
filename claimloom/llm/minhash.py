"""Executor-side steps of the Jaccard join: MinHash signatures, pruning and exact verification."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa

from claimloom.llm.batches import lengths_to_offsets, ranges, chunk_by_size
from claimloom.llm.words import extend_ngram_hashes, split_words

Pairs = tuple[np.ndarray, np.ndarray]

_VALUES_PER_PRUNING_ROUND = 32
_RANDOM_MATCH_PROBABILITY = 1 / 256
_SHINGLE_BATCH_SIZE = 1 << 16
_PAIR_BATCH_SIZE = 1 << 18
_BITSET_WIDTH = 1 << 13
_BITSET_BATCH_WORDS = 1 << 17


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and the LSH parameters that control recall.

    Two texts are linked if their sets of `shingle_words`-word shingles have a Jaccard similarity
    of at least `threshold`. They become candidates by matching on all `band_size` MinHash values in
    one of the `bands`, and are pruned once the posterior probability that they meet the threshold
    is below `tolerance`. With the defaults, the false negative rate is a few per million for pairs
    exactly at the threshold, and far lower for more similar pairs. There are no false positives.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_size: int = 5
    tolerance: float = 1e-6

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 1 <= self.band_size <= 8):
            raise ValueError(
                "The threshold must lie in (0, 1], and a band holds 1 to 8 values"
            )

    @property
    def values(self) -> int:
        """Signature length, with one byte stored per MinHash value."""
        return self.bands * self.band_size

    @cached_property
    def agreements_needed(self) -> dict[int, int]:
        """Minimum matches a pair needs to pass pruning, keyed by the number of values compared.

        Under a uniform prior, m matches in n values give the match rate a Beta(m + 1,
        n - m + 1) posterior. Its mass above a given rate equals the probability of at most m
        successes in n + 1 trials at that rate.
        """
        match_rate = self.threshold + (1 - self.threshold) * _RANDOM_MATCH_PROBABILITY
        min_matches = {}
        for compared in (
            *range(_VALUES_PER_PRUNING_ROUND, self.values, _VALUES_PER_PRUNING_ROUND),
            self.values,
        ):
            posteriors = accumulate(
                math.comb(compared + 1, matches)
                * match_rate**matches
                * (1 - match_rate) ** (compared + 1 - matches)
                for matches in range(compared)
            )
            min_matches[compared] = sum(
                posterior < self.tolerance for posterior in posteriors
            )
        return min_matches


def compute_signatures(texts: pa.Array, similarity: SimilarityConfig) -> np.ndarray:
    """Return a MinHash signature over all shingles of each non-null text, as a row of bytes."""
    words = split_words(texts)
    columns, offsets = _shingle_columns(
        words.hashes(), words.bounds, similarity.shingle_words
    )
    shingles = next(columns)
    for column in columns:
        shingles = extend_ngram_hashes(shingles, column)
    shingles = (shingles >> np.uint64(32)).astype(np.uint32)

    # Multiplying by an odd number permutes the 32-bit values.
    multipliers = (
        np.random.RandomState(0).randint(1 << 32, size=similarity.values, dtype="u4")
        | 1
    )
    min_hashes = np.empty((similarity.values, len(texts)), np.uint32)
    for chunk in chunk_by_size(np.diff(offsets), _SHINGLE_BATCH_SIZE):
        chunk_shingles = shingles[offsets[chunk.start] : offsets[chunk.stop]]
        starts = offsets[chunk] - offsets[chunk][0]
        permuted = np.empty_like(chunk_shingles)
        for multiplier, row in zip(multipliers, min_hashes):
            np.minimum.reduceat(
                np.multiply(chunk_shingles, multiplier, out=permuted),
                starts,
                out=row[chunk],
            )
    return np.ascontiguousarray(
        (min_hashes * multipliers[::-1, None] >> 24).T, np.uint8
    )


def generate_candidate_pairs(
    signatures: np.ndarray,
    bands: np.ndarray,
    partner_ranges: Pairs,
    similarity: SimilarityConfig,
) -> Iterator[Pairs]:
    """Yield the pairs of row indices that pass Bayesian pruning.

    `partner_ranges` holds the start index and count of the rows to compare each row with, and
    `bands` holds the band in which they were bucketed together. A pair is assigned to the first
    band on which it matches, so it is scored, verified and counted only once in the whole job.
    """
    padded = np.zeros((similarity.bands, len(signatures), 8), np.uint8)
    by_band = signatures.reshape(len(signatures), similarity.bands, -1).swapaxes(0, 1)
    padded[:, :, : similarity.band_size] = by_band
    band_keys = padded.view(np.uint64)[:, :, 0]

    starts, counts = partner_ranges
    for chunk in chunk_by_size(counts, _PAIR_BATCH_SIZE):
        left = np.repeat(np.arange(chunk.start, chunk.stop), counts[chunk])
        right = ranges(starts[chunk], counts[chunk])
        is_first_match = np.zeros(len(left), bool)
        pending = np.arange(len(left))
        for band, keys in enumerate(band_keys[: bands[chunk].max() + 1]):
            rows = left[pending]
            is_match = keys[rows] == keys[right[pending]]
            is_bucket_band = bands[rows] == band
            is_first_match[pending[is_match & is_bucket_band]] = True
            pending = pending[~(is_match | is_bucket_band)]

        left = left[is_first_match]
        right = right[is_first_match]
        matches = 0
        compared = 0
        for round_end, min_matches in similarity.agreements_needed.items():
            values = signatures[:, compared:round_end]
            matches = matches + (values[left] == values[right]).sum(
                axis=1, dtype=np.int16
            )
            keep_mask = matches >= min_matches
            compared = round_end
            left = left[keep_mask]
            right = right[keep_mask]
            matches = matches[keep_mask]
        yield left, right


def meets_jaccard_threshold(
    texts: pa.Array, pairs: Pairs, similarity: SimilarityConfig
) -> np.ndarray:
    """Return whether each pair meets the threshold, comparing the actual words rather than hashes.

    Shingles that occur in multiple texts are encoded in bitsets, so intersection size is a popcount.
    """
    words = split_words(texts)
    codes = words.codes.astype(np.int64) + 1
    columns, offsets = _shingle_columns(codes, words.bounds, similarity.shingle_words)
    shingles = next(columns)
    radix = len(words.spellings) + 1
    for column in columns:
        shingles = _rank_encode_if_overflow(shingles, radix) * radix + column
    text_indices = np.repeat(np.arange(len(texts)), np.diff(offsets))
    postings = np.sort(
        _rank_encode_if_overflow(shingles, len(texts)) * len(texts) + text_indices
    )
    shingles, text_indices = np.divmod(
        postings[np.diff(postings, prepend=-1) > 0], len(texts)
    )
    set_sizes = np.bincount(text_indices, minlength=len(texts))

    is_boundary = np.diff(shingles, prepend=-1, append=-1) != 0
    is_shared = ~(is_boundary[:-1] & is_boundary[1:])
    bit_indices = np.cumsum(is_boundary[:-1][is_shared]) - 1
    intersection_sizes = _count_intersections(
        text_indices[is_shared], bit_indices, len(texts), pairs
    )
    union_sizes = set_sizes[pairs[0]] + set_sizes[pairs[1]] - intersection_sizes
    threshold = Fraction(similarity.threshold).limit_denominator(10**6)
    return (
        intersection_sizes * threshold.denominator >= union_sizes * threshold.numerator
    )


def _count_intersections(
    text_indices: np.ndarray, bit_indices: np.ndarray, num_texts: int, pairs: Pairs
) -> np.ndarray:
    """Count the bits set in both texts of each pair, working in chunks to bound memory.

    `bit_indices` must be sorted in ascending order.
    """
    left, right = pairs
    intersection_sizes = np.zeros(len(left), np.int64)
    for first_bit in range(0, bit_indices.max(initial=-1) + 1, _BITSET_WIDTH):
        start, stop = np.searchsorted(
            bit_indices, [first_bit, first_bit + _BITSET_WIDTH]
        )
        local_bits = (bit_indices[start:stop] - first_bit).astype(np.uint64)
        bitsets = np.zeros((num_texts, int(local_bits[-1]) // 64 + 1), np.uint64)
        np.add.at(
            bitsets,
            (text_indices[start:stop], local_bits >> 6),
            np.uint64(1) << (local_bits & 63),
        )
        batch_size = max(1, _BITSET_BATCH_WORDS // bitsets.shape[1])
        for i in range(0, len(left), batch_size):
            shared_bits = (
                bitsets[left[i : i + batch_size]] & bitsets[right[i : i + batch_size]]
            )
            intersection_sizes[i : i + batch_size] += np.bitwise_count(shared_bits).sum(
                axis=1, dtype=np.int16
            )
    return intersection_sizes


def _rank_encode_if_overflow(values: np.ndarray, radix: int) -> np.ndarray:
    """Replace values with their dense ranks if appending a base-`radix` digit could overflow."""
    if values.max() < (1 << 62) // radix:
        return values
    return np.unique(values, return_inverse=True)[1]


def _shingle_columns(
    words: np.ndarray, word_offsets: np.ndarray, width: int
) -> tuple[Iterator[np.ndarray], np.ndarray]:
    """Return all shingles as one column per word position, and each text's shingle offsets.

    A text with fewer than `width` words produces a single zero-padded shingle.
    """
    lengths = np.diff(word_offsets)
    padded = np.insert(
        words, np.repeat(word_offsets[1:], np.maximum(width - lengths, 0)), 0
    )
    padded_lengths = np.maximum(lengths, width)
    shingle_counts = padded_lengths - width + 1
    starts = ranges(lengths_to_offsets(padded_lengths)[:-1], shingle_counts)
    return (padded[position:][starts] for position in range(width)), lengths_to_offsets(
        shingle_counts
    )
