"""Byte-level BPE: a linear-time backtracking encoder, and a decoder that uses an offset table.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is compatible,
meaning that encoding the pair's text yields the same two tokens. The encoder therefore never
applies the merges. It takes the longest matching token at each position and backtracks when that
token is incompatible with the previous one.

Token ids are serialized as one binary value per text, as little-endian unsigned 32-bit integers.
"""

import codecs
import json
import math
import os
import re
import struct
from collections.abc import Callable, Hashable
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from tokenizers.pre_tokenizers import ByteLevel

from claimloom.llm.batches import (
    Batches,
    to_binary_array,
    lengths_to_offsets,
    flatten_to_bytes,
    broadcast_lazy_singleton,
    python_values,
    ranges,
    split_batches,
)
from claimloom.llm.corpus import select_id_and_text

WordEncoder = Callable[[str], list[int]]

ID_TYPE = np.dtype("<u4")
DEFAULT_VOCABULARY = "byte_bpe_50k.json"

_ENCODED_SCHEMA = "doc_id long, ids binary"
_DECODED_SCHEMA = f"{_ENCODED_SCHEMA}, text string"
_MAX_CACHE_ENTRIES = 500_000
_CHUNK_MEMO_BYTES = 12 << 20
_MAX_CACHED_CHUNK_LENGTH = 64
_DECODE_BYTES = 1 << 20
# Matches a single UTF-8 word of ASCII and Latin-1 letters, which can skip pre-tokenization.
_LATIN_WORD_PATTERN = re.compile(rb" ?(?:[A-Za-z]++|\xc3[^\x97\xb7])++")


def resolve_vocabulary_path(path: str | None = None) -> str:
    """Return `path` if given, otherwise the default tokenizer file under TOKENIZER_DIR."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)


def broadcast_encoder(
    spark: SparkSession, path: str | None, word_encoder: Callable[[str], WordEncoder]
) -> Callable[[], "TextEncoder"]:
    """Broadcast a tokenizer file, so tasks need not read it, and return its encoder's getter."""
    definition = _load_tokenizer_definition(path)
    return broadcast_lazy_singleton(
        spark, definition, lambda text: TextEncoder(text, word_encoder(text))
    )


def encode(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Tokenize each row's full text without a shuffle, returning `doc_id` and the token `ids`.

    A null or empty text yields no ids, and the literal text of a special token is encoded as that
    token. Each input row produces one output row, even if its `doc_id` is null or duplicated.
    Other columns are ignored.
    """
    return select_id_and_text(docs).mapInArrow(
        _make_encode_task(docs.sparkSession, vocabulary), _ENCODED_SCHEMA
    )


def decode(encoded_df: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Decode each row's token ids, returning `doc_id`, `ids` and `text`.

    Null ids decode to an empty string, out-of-vocabulary ids are skipped, and invalid UTF-8 is
    replaced with U+FFFD. Other columns are ignored.
    """
    ids_df = encoded_df.selectExpr("CAST(doc_id AS long)", "coalesce(ids, X'') AS ids")
    return ids_df.mapInArrow(
        _make_decode_task(encoded_df.sparkSession, vocabulary), _DECODED_SCHEMA
    )


def round_trip(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Encode and then decode in one Python worker per task, to verify that encoding is lossless."""
    spark = docs.sparkSession
    encode_task = _make_encode_task(spark, vocabulary)
    decode_task = _make_decode_task(spark, vocabulary)
    return select_id_and_text(docs).mapInArrow(
        lambda batches: decode_task(encode_task(batches)), _DECODED_SCHEMA
    )


def _make_encode_task(
    spark: SparkSession, vocabulary: str | None
) -> Callable[[Batches], Batches]:
    get_encoder = broadcast_encoder(spark, vocabulary, BacktrackingEncoder)

    def encode_batches(batches: Batches) -> Batches:
        for batch in split_batches(batches, "text"):
            ids = get_encoder().encode(batch["text"])
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids})

    return encode_batches


def _make_decode_task(
    spark: SparkSession, vocabulary: str | None
) -> Callable[[Batches], Batches]:
    get_offset_table = broadcast_lazy_singleton(
        spark, _load_tokenizer_definition(vocabulary), OffsetTable
    )

    def decode_batches(batches: Batches) -> Batches:
        for batch in split_batches(batches, "ids", _DECODE_BYTES):
            yield batch.append_column("text", get_offset_table().decode(batch["ids"]))

    return decode_batches


def _load_tokenizer_definition(path: str | None) -> str:
    definition = Path(resolve_vocabulary_path(path)).read_text(encoding="utf-8")
    _validate_byte_level_bpe(json.loads(definition))
    return definition


class OffsetTable:
    """A decoding table: the concatenated bytes of all tokens and each token id's start offset."""

    def __init__(self, definition: str) -> None:
        config = json.loads(definition)
        char_to_byte = _byte_alphabet()
        bytes_by_id = {
            token: bytes(map(char_to_byte.__getitem__, token_text))
            for token_text, token in config["model"]["vocab"].items()
        } | {added["id"]: added["content"].encode() for added in config["added_tokens"]}
        self._unknown = max(bytes_by_id) + 1
        token_bytes = [
            bytes_by_id.get(token, b"") for token in range(self._unknown + 1)
        ]
        self._bytes, self._offsets = flatten_to_bytes(pa.array(token_bytes))

    def decode(self, encoded: pa.Array) -> pa.Array:
        """Decode each binary value of packed token ids to text."""
        data, offsets = flatten_to_bytes(encoded)
        if np.any(offsets % ID_TYPE.itemsize):
            raise ValueError(f"Token ids take {ID_TYPE.itemsize} bytes each")
        ids = np.minimum(data.view(ID_TYPE), self._unknown)
        starts = self._offsets[ids]
        lengths = self._offsets[ids + 1] - starts
        decoded_bytes = to_binary_array(
            self._bytes[ranges(starts, lengths)],
            lengths_to_offsets(lengths)[offsets // ID_TYPE.itemsize],
        )
        texts = [text.decode(errors="replace") for text in python_values(decoded_bytes)]
        return pa.array(texts, pa.string())


class BacktrackingEncoder:
    """Encodes one word, given in the byte-level alphabet, to the same tokens as standard BPE."""

    def __init__(self, definition: str) -> None:
        model = json.loads(definition)["model"]
        vocab = model["vocab"]
        self._merge_rank: dict[tuple[int, int], int] = {}
        self._made_by: dict[int, tuple[int, int, int]] = {}
        reachable = {
            token_text: token
            for token_text, token in vocab.items()
            if len(token_text) == 1
        }
        for rank, merge in enumerate(model["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair = vocab[left], vocab[right]
            # Skip merges whose two tokens can never be adjacent, since they never apply.
            if (
                left in reachable
                and right in reachable
                and self._survives_merging(pair)
            ):
                reachable[left + right] = vocab[left + right]
                self._merge_rank[pair] = rank
                self._made_by[vocab[left + right]] = (rank, *pair)

        self._length = {
            token: len(token_text) for token_text, token in reachable.items()
        }
        self._next_shorter = {
            token: _longest_proper_prefix(token_text, reachable)
            for token_text, token in reachable.items()
        }
        self._compatible = _BoundedCache(self._survives_merging)
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for token_text, token in reachable.items():
            self._automaton.add_word(token_text, token)
        self._automaton.make_automaton()

    def __call__(self, word: str) -> list[int]:
        """Return the word's token ids. Runs in linear time, as no position is entered twice."""
        token_lengths = self._length
        compatible = self._compatible
        word_length = len(word)
        longest_match: list[int | None] = [None] * (word_length + 1)
        for end_index, token in self._automaton.iter(word):
            longest_match[end_index + 1 - token_lengths[token]] = token

        tokens: list[int] = []
        dead_end = bytearray(word_length + 1)
        pos, token = 0, longest_match[0]
        while pos < word_length:
            if token is None:
                dead_end[pos] = True
                pos -= token_lengths[tokens[-1]]
                token = self._next_shorter[tokens.pop()]
            elif dead_end[pos + token_lengths[token]] or (
                tokens and not compatible[tokens[-1], token]
            ):
                token = self._next_shorter[token]
            else:
                tokens.append(token)
                pos += token_lengths[token]
                token = longest_match[pos]
        return tokens

    def _survives_merging(self, pair: tuple[int, int]) -> bool:
        """Return whether BPE would keep `pair` as two adjacent tokens.

        Undoes both tokens' merges, latest first, checking that no merge across their boundary
        would have applied earlier. Ties go to the leftmost merge, hence the `+ 1` on the right.
        """
        (left, right), rank_limit = pair, math.inf
        while self._merge_rank.get((left, right), math.inf) >= rank_limit:
            left_rank, _, left_tail = self._made_by.get(left, (-1, left, left))
            right_rank, right_head, _ = self._made_by.get(right, (-1, right, right))
            if left_rank == right_rank == -1:
                return True
            if left_rank > right_rank:
                left, rank_limit = left_tail, left_rank
            else:
                right, rank_limit = right_head, right_rank + 1
        return False


class TextEncoder:
    """Encodes a batch of texts, deduplicating words so that each is encoded only once."""

    def __init__(self, definition: str, encode_word: WordEncoder) -> None:
        added_tokens = json.loads(definition)["added_tokens"]
        self._encode_word = encode_word
        self._letters = "".join(sorted(_byte_alphabet(), key=_byte_alphabet().get))
        self._special = {added["content"]: added["id"] for added in added_tokens}
        special_patterns = map(re.escape, sorted(self._special, key=len, reverse=True))
        self._around_special = re.compile(
            f"({'|'.join(special_patterns) or '(?!)'})"
        ).split
        self._words = ByteLevel(add_prefix_space=False).pre_tokenize_str
        self._chunk_ids = _ChunkCache(self._encode_chunk)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each non-null text to a binary value of packed token ids."""
        data, text_offsets = flatten_to_bytes(texts)
        chunk_offsets = _find_safe_split_points(
            data, text_offsets, "".join(self._special).encode()
        )
        chunks = to_binary_array(data, chunk_offsets).dictionary_encode()
        ids, id_offsets = flatten_to_bytes(
            self._chunk_ids(chunks.dictionary).take(chunks.indices)
        )
        # Arrow's allocator would otherwise retain earlier copies of the cache, even when idle.
        pa.default_memory_pool().release_unused()
        return to_binary_array(
            ids, id_offsets[np.searchsorted(chunk_offsets, text_offsets)]
        )

    def _encode_chunk(self, chunk: bytes) -> bytes:
        if _LATIN_WORD_PATTERN.fullmatch(chunk):
            tokens = self._encode_word(
                codecs.charmap_decode(chunk, "strict", self._letters)[0]
            )
        else:
            parts = self._around_special(chunk.decode(errors="replace"))
            tokens = [token for part in parts for token in self._encode_part(part)]
        return struct.pack(f"<{len(tokens)}I", *tokens)

    def _encode_part(self, part: str) -> list[int]:
        if part in self._special:
            return [self._special[part]]
        return [
            token for word, _ in self._words(part) for token in self._encode_word(word)
        ]


class _ChunkCache:
    """Caches the token ids of short chunks in Arrow arrays, using a quarter of a dict's memory.

    The cache lasts for the worker's lifetime. When full, it evicts all but the current chunks.
    """

    def __init__(self, encode_chunk: Callable[[bytes], bytes]) -> None:
        self._encode_chunk = encode_chunk
        self._entries = self._encoded(pa.array([], pa.binary()))

    def __call__(self, chunks: pa.Array) -> pa.Array:
        """Return the packed token ids of each chunk. The chunks must be distinct."""
        # `index_in` builds a hash table only for its value set, so pass the smaller side there.
        indices = pc.index_in(self._entries["chunk"], chunks)
        hits = self._entries.filter(indices.is_valid())
        hit_indices = indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(chunks)), hit_indices)
        misses = self._encoded(chunks.take(miss_indices))

        cacheable = misses.filter(
            pc.less_equal(pc.binary_length(misses["chunk"]), _MAX_CACHED_CHUNK_LENGTH)
        )
        has_capacity = self._entries.nbytes + cacheable.nbytes <= _CHUNK_MEMO_BYTES
        self._entries = pa.concat_batches(
            [self._entries if has_capacity else hits, cacheable]
        )
        order = np.argsort(np.concatenate([hit_indices, miss_indices]))
        return pa.concat_arrays([hits["ids"], misses["ids"]]).take(order)

    def _encoded(self, chunks: pa.Array) -> pa.RecordBatch:
        ids = pa.array(
            list(map(self._encode_chunk, python_values(chunks))), pa.binary()
        )
        return pa.record_batch({"chunk": chunks, "ids": ids})


class _BoundedCache(dict):
    """A dict that computes missing values on demand and is cleared when it reaches capacity."""

    def __init__(self, compute: Callable) -> None:
        self._compute = compute

    def __missing__(self, key: Hashable) -> object:
        value = self._compute(key)
        if len(self) >= _MAX_CACHE_ENTRIES:
            self.clear()
        self[key] = value
        return value


def _find_safe_split_points(
    data: np.ndarray, bounds: np.ndarray, special_bytes: bytes
) -> np.ndarray:
    """Return the `bounds` of UTF-8 texts plus the offsets where the pre-tokenizer always splits.

    Splits occur before a space or newline that follows visible text, around a newline that precedes
    visible text, and between a Latin letter and a digit or punctuation. The last two apply only if
    the next byte is not in `special_bytes`, to keep special tokens intact. The only two-byte
    whitespace characters have the lead byte 0xC2.
    """
    is_split = np.zeros(len(data) + 1, bool)
    is_split[bounds] = True

    def find_boundaries(before: np.ndarray, after: np.ndarray) -> np.ndarray:
        positions = np.flatnonzero(before[:-1] & after[1:] & ~is_split[1:-1]) + 1
        return positions[~np.isin(data[positions], list(special_bytes))]

    is_visible_ascii = (data > 0x20) & (data < 0x7F)
    is_lead_byte = (data > 0xC2) & (data < 0xE0)
    lowercased = data | 0x20
    is_newline = data == ord("\n")
    is_letter = (lowercased >= ord("a")) & (lowercased <= ord("z"))
    is_letter[1:] |= (data[:-1] == 0xC3) & (lowercased[1:] != 0xB7)
    line_starts = find_boundaries(is_newline, is_visible_ascii | is_lead_byte)
    word_ends = find_boundaries(is_letter, is_visible_ascii & ~is_letter)
    is_split[line_starts] = is_split[line_starts - 1] = is_split[word_ends] = True

    is_visible = is_visible_ascii | np.roll(is_lead_byte, 1)
    is_whitespace = is_newline | (data == ord(" "))
    is_split[1:-1] |= is_visible[:-1] & is_whitespace[1:]
    return np.flatnonzero(is_split)


def _longest_proper_prefix(token_text: str, vocab: dict[str, int]) -> int | None:
    prefixes = (token_text[:length] for length in range(len(token_text) - 1, 0, -1))
    return next((vocab[prefix] for prefix in prefixes if prefix in vocab), None)


def _byte_alphabet() -> dict[str, int]:
    """Map the byte-level alphabet to bytes. Non-printable bytes use code points from U+0100 up."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    non_printable = [byte for byte in range(256) if byte not in printable]
    remapped = {chr(256 + i): byte for i, byte in enumerate(non_printable)}
    return {chr(byte): byte for byte in printable} | remapped


def _validate_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    special_tokens_supported = all(
        not (added["lstrip"] or added["rstrip"] or added["single_word"])
        and set(added["content"]).isdisjoint(" \n,.")
        for added in config["added_tokens"]
    )
    if not (
        (model["type"], pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (config["normalizer"] or pre_tokenizer["add_prefix_space"])
        and not any(map(model.get, unsupported_options))
        and special_tokens_supported
    ):
        raise ValueError(
            "Only plain byte-level BPE tokenizers without a normalizer are supported"
        )
