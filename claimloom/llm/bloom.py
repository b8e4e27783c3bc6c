"""Bloom filters built with Spark and probed in tasks, and a filter cascade for exact membership."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.llm.batches import Batches, python_values
from claimloom.scratch import materialize

MAX_BYTES = 64 << 20

_SPARK_HASH_SEED = 42
_MIN_BITS = 1 << 10
_MAX_PROBES = 16
_LOW_32_BITS_MASK = 0xFFFFFFFF
_MAX_ERROR_RATE = 1 / 64


class CascadeTooLargeError(ValueError):
    """Raised when a filter cascade would exceed its size limit."""


@dataclass(frozen=True)
class BloomFilter:
    """A set of 64-bit hashes with no false negatives and a low false positive rate."""

    words: np.ndarray
    probes: int

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the unsigned hashes that may be in the set."""
        indices = np.arange(len(hashes))
        for probe in range(self.probes):
            bit = ((hashes & _LOW_32_BITS_MASK) + probe * (hashes >> 32 | 1)) & (
                64 * len(self.words) - 1
            )
            hits = np.flatnonzero(
                self.words[(bit >> 6).view(np.int64)] >> (bit & 63) & 1
            )
            indices, hashes = indices[hits], hashes[hits]
        return indices


@dataclass(frozen=True)
class BloomFilterCascade:
    """An exact membership test for every key in the universe that it was built for.

    Level 0 holds the member keys, level 1 the false positives of level 0, level 2 the members that
    match level 1, and so on until there are no false positives. A key is a member if it matches an
    odd number of consecutive levels, starting at level 0.
    """

    levels: tuple[BloomFilter, ...]

    def lists(self, keys: Sequence[str]) -> np.ndarray:
        """Return a boolean mask of the keys that are members."""
        is_member, candidates = np.zeros(len(keys), bool), np.arange(len(keys))
        for depth, level in enumerate(self.levels):
            candidates = candidates[
                level.holds(_hash_keys_for_level([keys[i] for i in candidates], depth))
            ]
            is_member[candidates] = depth % 2 == 0
        return is_member


def build_bloom_filter(
    hashes_df: DataFrame, count: int, error_rate: float, max_bytes: int = MAX_BYTES
) -> BloomFilter:
    """Build a Bloom filter of at most `max_bytes` from the `count` values in the `hash` column.

    Only the filter's bit array is collected to the driver. A filter capped by `max_bytes` has a
    higher false positive rate.
    """
    num_bits = min(
        _required_num_bits(count, error_rate), 1 << (8 * max_bytes).bit_length() - 1
    )
    max_probes = min(_MAX_PROBES, math.ceil(-math.log2(error_rate)))
    num_probes = max(1, min(max_probes, round(num_bits / max(count, 1) * math.log(2))))
    bit_sql = f"((hash & {_LOW_32_BITS_MASK}) + probe * (shiftrightunsigned(hash, 32) | 1)) & {num_bits - 1}"
    nonzero_words = (
        hashes_df.selectExpr("hash", f"explode(sequence(0, {num_probes - 1})) AS probe")
        .selectExpr(f"{bit_sql} AS bit")
        .groupBy(F.expr("bit div 64").alias("word"))
        .agg(F.expr("bit_or(shiftleft(1L, CAST(bit % 64 AS int))) AS bits"))
        .toArrow()
    )
    words = np.zeros(num_bits // 64, np.int64)
    words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return BloomFilter(words.view(np.uint64), num_probes)


def build_cascade(
    members_df: DataFrame, universe_df: DataFrame, max_bytes: int = MAX_BYTES
) -> BloomFilterCascade:
    """Build a cascade that separates the keys in `members_df` from the rest of `universe_df`.

    Both need a string `key` column, which may contain duplicates. Only the few keys of the
    universe that match level 0 are shuffled. The cascade grows linearly with the member count and
    logarithmically with the universe. Raises `CascadeTooLargeError` before building a level that
    would take the cascade over `max_bytes`.
    """
    included_df = materialize(members_df.select("key").distinct(), "listed")
    count = included_df.count()
    error_rate = min(_MAX_ERROR_RATE, max(count, 1) / max(universe_df.count(), 1))
    excluded_df = universe_df
    levels = []
    remaining_bytes = max_bytes
    while count:
        depth = len(levels)
        remaining_bytes = remaining_bytes - _required_num_bits(count, error_rate) // 8
        if remaining_bytes < 0:
            raise CascadeTooLargeError(
                f"The list needs a cascade of more than {max_bytes} bytes"
            )
        hashes_df = included_df.select(
            F.xxhash64(F.concat(F.lit(f"{depth}:"), "key")).alias("hash")
        )
        levels.append(build_bloom_filter(hashes_df, count, error_rate, max_bytes))
        false_positives_df = (
            _filter_matching_keys(excluded_df, levels[-1], depth)
            .distinct()
            .join(included_df, "key", "left_anti")
        )
        included_df, excluded_df = (
            materialize(false_positives_df, "mistaken"),
            included_df,
        )
        count = included_df.count()
        error_rate = _MAX_ERROR_RATE
    return BloomFilterCascade(tuple(levels))


def _filter_matching_keys(
    keys_df: DataFrame, level: BloomFilter, depth: int
) -> DataFrame:
    def filter_batches(batches: Batches) -> Batches:
        for batch in batches:
            distinct_keys = batch["key"].unique()
            indices = level.holds(
                _hash_keys_for_level(python_values(distinct_keys), depth)
            )
            yield pa.record_batch({"key": distinct_keys.take(indices)})

    return keys_df.select("key").mapInArrow(filter_batches, "key string")


def _hash_keys_for_level(keys: Sequence[str], depth: int) -> np.ndarray:
    """Hash keys like Spark's `xxhash64`, salted by depth so collisions do not span levels."""
    hashes = (
        xxhash.xxh64_intdigest(f"{depth}:{key}".encode(), _SPARK_HASH_SEED)
        for key in keys
    )
    return np.fromiter(hashes, np.uint64, len(keys))


def _required_num_bits(count: int, error_rate: float) -> int:
    """Return the smallest power-of-two bit count that achieves `error_rate` for `count` keys."""
    optimal_bits = -count * math.log(error_rate) / math.log(2) ** 2
    return 1 << math.ceil(math.log2(max(optimal_bits, _MIN_BITS)))
