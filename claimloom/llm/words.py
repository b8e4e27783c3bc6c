"""Tokenize batches of text on ASCII whitespace and encode the words as integers."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from claimloom.llm.batches import lengths_to_offsets, python_values

WHITE_SPACE = " \t\n\v\f\r"

# An odd constant with well-distributed bits: 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class TokenizedTexts(NamedTuple):
    """Flattened words as `codes` into the `spellings` vocabulary, with text offsets in `bounds`."""

    codes: np.ndarray
    spellings: pa.Array
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word. Unlike codes, hashes are stable across batches."""
        vocab = python_values(self.spellings.cast(pa.binary()))
        vocab_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab), np.uint64, len(vocab)
        )
        return vocab_hashes[self.codes]


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split non-null texts into words. A blank text yields a single empty word."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(texts))
    encoded = word_lists.flatten().dictionary_encode()
    offsets = lengths_to_offsets(word_lists.value_lengths().to_numpy())
    return TokenizedTexts(encoded.indices.to_numpy(), encoded.dictionary, offsets)


def extend_ngram_hashes(
    ngram_hashes: np.ndarray, word_hashes: np.ndarray
) -> np.ndarray:
    """Combine each n-gram hash with the next word's hash to give the (n+1)-gram hash."""
    mixed = ngram_hashes * _HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    mixed += word_hashes
    return mixed
