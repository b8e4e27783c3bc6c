"""PII detection using format rules and bootstrapped context patterns.

Emails, IP addresses, card numbers and phone numbers are the seeds. The one or two words preceding a
mention are its context patterns; patterns and mentioned values form a bipartite graph. A pattern's
confidence, computed over the whole corpus, rises when trusted values follow it and falls when
ordinary words do. High-confidence patterns propagate trust to values with no known format, which
may support more patterns in the next iteration. For example, "reach me at" is learned and detects
chat handles, while "of the" is rejected even though it also precedes many emails.
"""

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.llm.batches import (
    Batches,
    materialize_in_small_batches,
    python_values,
    split_batches,
)
from claimloom.llm.bloom import BloomFilter, build_bloom_filter
from claimloom.llm.corpus import text_digest, text_or_empty, unique_column_name
from claimloom.llm.pii_seeds import find_rule_based_spans
from claimloom.llm.spans import (
    SPANS_TYPE,
    Span,
    by_start,
    redact_text,
    build_span_array,
)
from claimloom.llm.words import WHITE_SPACE, extend_ngram_hashes, split_words
from claimloom.scratch import materialize

DISCOVERED_KIND = "identifier"

_IDENTIFIER_CHAR_CLASS = "[0-9@_]"
_IDENTIFIER_TAIL_PATTERN = re.compile(f"{_IDENTIFIER_CHAR_CLASS}[^{WHITE_SPACE}]*")
_EDGE_PUNCTUATION = "\"'()[]{}<>.,;:!?"
_MIN_IDENTIFIER_LENGTH = 6
_NO_PATTERN = 0
_SPLIT_GROWTH_FACTOR = 32
_MENTION_SCHEMA = (
    "digest binary, start long, end long, is_seed boolean, value long, pattern long"
)


@dataclass(frozen=True)
class BootstrapConfig:
    """Acceptance thresholds and execution settings for pattern bootstrapping.

    A pattern is accepted once it has `min_support` distinct trusted values and reaches
    `min_confidence`. An untrusted identifier-like value counts as negative evidence with weight
    `doubt`, an ordinary word with weight 1. Trust is multiplied by `decay` at each hop from the
    seeds to limit semantic drift.

    Accepted patterns (eight bytes each) are broadcast if there are at most `broadcast_patterns`.
    Pattern usage is counted over corpus splits of increasing size, starting with about `first_share`
    texts. These two settings affect only the execution plan, never the result.
    """

    iterations: int = 4
    min_support: int = 3
    min_confidence: float = 0.6
    doubt: float = 0.25
    decay: float = 0.95
    broadcast_patterns: int = 4_000_000
    first_share: int = 16_384


def find_pii(
    docs: DataFrame, settings: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Return `doc_id` and the `spans` of seeds and discovered identifiers in each row's full text.

    A card or phone number that merges with an adjacent number is reported with kind `number` instead
    of a seed kind. Null or empty texts have no spans. Returns one row per input row, even for null
    or duplicate ids, and identical texts get identical spans. Other columns are ignored.
    """

    def detect_spans(batches: Batches) -> Batches:
        for batch in split_batches(batches, "text"):
            spans_by_row = dict(
                _all_spans(batch["text"], batch["discovered"], patterns.value)
            )
            spans = build_span_array(
                [spans_by_row.get(row, ()) for row in range(len(batch))]
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "spans": spans})

    joined_df, discovered, patterns = _with_discovered_spans(docs, settings)
    input_df = joined_df.select(
        F.col("doc_id").cast("long"),
        text_or_empty().alias("text"),
        discovered.alias("discovered"),
    )
    return input_df.mapInArrow(detect_spans, f"doc_id long, spans {SPANS_TYPE}")


def redact_pii(
    docs: DataFrame, settings: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Replace each span that `find_pii` detects in `text` with a tag such as `[EMAIL]`.

    Texts without spans, including nulls, and all other columns are left unchanged.
    """

    @F.arrow_udf("string")
    def redact_batch(texts: pa.Array, discovered: pa.Array) -> pa.Array:
        redacted: list[str | None] = [None] * len(texts)
        for row, spans in _all_spans(texts, discovered, patterns.value):
            redacted[row] = redact_text(texts[row].as_py(), spans)
        return pa.array(redacted, pa.string())

    joined_df, discovered, patterns = _with_discovered_spans(docs, settings)
    text = F.coalesce(redact_batch(text_or_empty(), discovered), "text")
    return joined_df.withColumn("text", text).drop(discovered)


def discover_identifiers(
    docs: DataFrame, settings: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Return the non-seed `spans` matched by accepted patterns, keyed by text `digest`."""
    return _collect_spans_by_digest(*_bootstrap_patterns(docs, settings))


def _bootstrap_patterns(
    docs: DataFrame, settings: BootstrapConfig
) -> tuple[DataFrame, DataFrame]:
    """Return all mentions in the corpus and the patterns accepted by bootstrapping."""
    texts = docs.select(text_or_empty().alias("text"))
    candidate_df = texts.filter(F.col("text").rlike(_IDENTIFIER_CHAR_CLASS)).withColumn(
        "digest", text_digest()
    )
    extracted_df = candidate_df.mapInArrow(
        partial(_extract_mentions, "digest"), _MENTION_SCHEMA
    )
    mentions = materialize_in_small_batches(extracted_df, "mentions")
    return mentions, _select_accepted_patterns(
        *_build_pattern_graph(mentions, texts, settings), settings
    )


def _collect_spans_by_digest(
    mentions: DataFrame, accepted_patterns: DataFrame
) -> DataFrame:
    span = F.struct(F.lit(DISCOVERED_KIND).alias("kind"), "start", "end")
    matched_df = mentions.filter("NOT is_seed").join(
        accepted_patterns, "pattern", "left_semi"
    )
    return materialize(
        matched_df.groupBy("digest").agg(F.collect_set(span).alias("spans")), "spans"
    )


def _with_discovered_spans(
    docs: DataFrame, settings: BootstrapConfig
) -> tuple[DataFrame, Column, Broadcast]:
    """Return `docs` with a discovered-spans column, that column, and the patterns still to apply.

    Spans scale with corpus size, but accepted patterns only with vocabulary size. Patterns are
    therefore broadcast when their count is within the limit, which avoids shuffling the texts.
    Above the limit, the spans are joined instead.
    """
    join_key = unique_column_name(docs, "digest")
    spans_col = unique_column_name(docs, "discovered")
    mentions, accepted_patterns = _bootstrap_patterns(docs, settings)
    if accepted_patterns.count() <= settings.broadcast_patterns:
        patterns = np.sort(
            accepted_patterns.select("pattern").toArrow()["pattern"].to_numpy()
        )
        joined_df = docs.withColumn(spans_col, F.lit(None).cast(SPANS_TYPE))
    else:
        patterns = np.empty(0, np.int64)
        spans_df = _collect_spans_by_digest(mentions, accepted_patterns).toDF(
            join_key, spans_col
        )
        joined_df = (
            docs.withColumn(join_key, text_digest())
            .join(spans_df, join_key, "left")
            .drop(join_key)
        )
    return (
        joined_df,
        F.col(spans_col),
        docs.sparkSession.sparkContext.broadcast(patterns),
    )


def _build_pattern_graph(
    mentions: DataFrame, texts: DataFrame, settings: BootstrapConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the pattern-value edges of all candidate patterns, and the seed values.

    Each edge has its `mentions` count and `uses`, how often its pattern precedes any word in the corpus.

    In a large corpus every common word precedes some mention, and counting them all would emit one
    row per word per batch. Additional uses can only lower confidence, so after each split we prune
    patterns that would miss the threshold even if all their mentions were trusted. The remaining
    patterns have few uses per mention, so the next split's counts scale only with the mentions.
    """
    by_edge = mentions.groupBy("pattern", "value")
    edges = materialize(
        by_edge.agg(F.count("*").alias("mentions"), F.max("is_seed").alias("is_seed")),
        "edges",
    )
    supported_df = (
        edges.filter(F.col("pattern") != _NO_PATTERN)
        .groupBy("pattern")
        .agg(F.count("*").alias("support"), F.sum("mentions").alias("mentions"))
        .filter(F.col("support") >= settings.min_support)
    )
    candidates = materialize(
        supported_df.selectExpr("pattern", "mentions", "0L AS uses"), "patterns"
    )
    max_trust = max(1.0, settings.decay) ** settings.iterations
    can_reach_threshold = max_trust * F.col(
        "mentions"
    ) >= settings.min_confidence * F.col("uses")
    for split_df in _iter_growing_splits(texts, settings.first_share):
        remaining_df = _add_usage_counts(candidates, split_df).filter(
            can_reach_threshold
        )
        candidates = materialize_in_small_batches(remaining_df, "uses")
    usage_df = candidates.select("pattern", "uses")
    return materialize(edges.join(usage_df, "pattern"), "graph"), edges.filter(
        "is_seed"
    ).select("value")


def _iter_growing_splits(texts: DataFrame, initial_size: int) -> Iterator[DataFrame]:
    """Hash all texts into disjoint splits that grow geometrically from about `initial_size` rows."""
    num_texts = texts.count()
    bucket = F.pmod(F.xxhash64("text"), F.lit(num_texts))
    start, end = 0, max(1, initial_size)
    while start < num_texts:
        yield texts.filter(bucket.between(start, end - 1))
        start, end = end, end * _SPLIT_GROWTH_FACTOR


def _add_usage_counts(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    """Add occurrences in `texts` to the `uses` of the materialized candidates, keeping `mentions`.

    Tasks count only patterns that pass a size-bounded Bloom filter. False positives have no
    mentions and are dropped.
    """
    hashes = candidates.selectExpr("pattern AS hash")
    bloom_filter = build_bloom_filter(hashes, candidates.count(), error_rate=0.001)
    counts_df = texts.mapInArrow(
        lambda batches: _uses(batches, bloom_filter), "pattern long, uses long"
    )
    return (
        candidates.unionByName(counts_df, allowMissingColumns=True)
        .groupBy("pattern")
        .agg(F.sum("mentions").alias("mentions"), F.sum("uses").alias("uses"))
        .filter(F.col("mentions").isNotNull())
    )


def _select_accepted_patterns(
    graph: DataFrame, seeds: DataFrame, settings: BootstrapConfig
) -> DataFrame:
    """Alternately score values and patterns until no new pattern is accepted or iterations run out."""
    untrusted_mentions = F.sum(
        F.when(F.isnull("trust"), F.col("mentions")).otherwise(0)
    )
    weighted_uses = F.max("uses") - (1 - settings.doubt) * untrusted_mentions + 1
    confidence = F.expr("sum(mentions * trust)") / weighted_uses
    accepted_df = graph.selectExpr("pattern", "0d AS confidence").limit(0)
    accepted_count = 0
    for _ in range(settings.iterations):
        propagated_df = graph.join(accepted_df, "pattern").select(
            "value", (settings.decay * F.col("confidence")).alias("trust")
        )
        trusted_df = (
            seeds.withColumn("trust", F.lit(1.0))
            .union(propagated_df)
            .groupBy("value")
            .max("trust")
        )
        scored_df = (
            graph.join(
                materialize(trusted_df.toDF("value", "trust"), "trusted"),
                "value",
                "left",
            )
            .groupBy("pattern")
            .agg(F.count("trust").alias("support"), confidence.alias("confidence"))
            .filter(F.col("support") >= settings.min_support)
            .filter(F.col("confidence") >= settings.min_confidence)
        )
        accepted_df = materialize(scored_df, "believed")
        accepted_count, previous_count = accepted_df.count(), accepted_count
        if accepted_count == previous_count:
            break
    return accepted_df


def _hash_context_patterns(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return hashes of the unigram and bigram preceding each word, and each text's word offsets."""
    words = split_words(pc.ascii_lower(texts))
    hashes = words.hashes()
    text_starts = words.bounds[:-1]
    patterns = np.zeros((2, len(hashes) + 1), np.uint64)
    patterns[0, 1:] = hashes
    patterns[1, 2:] = extend_ngram_hashes(hashes[:-1], hashes[1:])
    patterns[:, text_starts] = patterns[1, text_starts + 1] = _NO_PATTERN
    return patterns[:, :-1], words.bounds


def _uses(batches: Batches, wanted: BloomFilter) -> Batches:
    for batch in split_batches(batches, "text"):
        all_patterns = _hash_context_patterns(batch["text"])[0].ravel()
        patterns, counts = np.unique(
            all_patterns[wanted.holds(all_patterns)], return_counts=True
        )
        counts_batch = pa.record_batch(
            {"pattern": patterns.view(np.int64), "uses": counts}
        )
        yield counts_batch.filter(patterns != _NO_PATTERN)


def _extract_mentions(key: str, batches: Batches) -> Batches:
    """Emit one row per context pattern for each word that starts a seed or is identifier-like."""
    for batch in split_batches(batches, "text"):
        mentions = [
            (
                row,
                word_index,
                start,
                end,
                kind != DISCOVERED_KIND,
                _hash_value(text[start:end]),
            )
            for row, text in enumerate(python_values(batch["text"]))
            for word_index, (kind, start, end) in _iter_indexed_mentions(text)
        ]
        if not mentions:
            continue
        rows, word_indices, starts, ends, is_seed, values = map(
            np.array, zip(*mentions)
        )
        patterns, bounds = _hash_context_patterns(batch["text"])
        for pattern in patterns[:, bounds[rows] + word_indices]:
            columns = batch[key].take(rows), starts, ends, is_seed, values
            yield pa.record_batch(
                [*columns, pattern.astype(np.int64)],
                [key, "start", "end", "is_seed", "value", "pattern"],
            )


def _iter_indexed_mentions(text: str) -> Iterator[tuple[int, Span]]:
    """Yield `(word_index, span)` pairs, with at most one mention per word.

    A word is identifier-like if it overlaps no seed, contains a digit, `@` or `_`, and meets the
    minimum length after surrounding punctuation is stripped.
    """
    code_points = np.frombuffer(f" {text}".encode("utf-32-le"), "<u4")
    is_space = (code_points == ord(" ")) | (
        (code_points >= ord("\t")) & (code_points <= ord("\r"))
    )
    word_starts = np.flatnonzero(is_space[:-1] & ~is_space[1:])

    def get_word_index(offset: int) -> int:
        return int(word_starts.searchsorted(offset, "right")) - 1

    seed_word_indices: set[int] = set()
    for span in find_rule_based_spans(text):
        first_index = get_word_index(span.start)
        if first_index not in seed_word_indices:
            yield first_index, span
        seed_word_indices.update(range(first_index, get_word_index(span.end - 1) + 1))
    for tail in _IDENTIFIER_TAIL_PATTERN.finditer(text):
        word_index = get_word_index(tail.start())
        word = text[word_starts[word_index] : tail.end()].lstrip(_EDGE_PUNCTUATION)
        start = tail.end() - len(word)
        length = len(word.rstrip(_EDGE_PUNCTUATION))
        if word_index not in seed_word_indices and length >= _MIN_IDENTIFIER_LENGTH:
            yield word_index, Span(DISCOVERED_KIND, start, start + length)


def _hash_value(value: str) -> int:
    return xxhash.xxh3_64_intdigest(value.encode()) >> 1


def _find_identifiers_by_pattern(
    texts: pa.Array, rows: pa.Array, patterns: np.ndarray
) -> dict[int, set[Span]]:
    """Find identifiers in the given `rows` that follow one of `patterns`, which must be sorted."""
    if not len(patterns):
        return {}
    spans_by_row = defaultdict(set)
    for mentions in _extract_mentions(
        "row", [pa.record_batch({"row": rows, "text": texts.take(rows)})]
    ):
        non_seeds = mentions.filter(pc.invert(mentions["is_seed"]))
        mention_patterns = non_seeds["pattern"].to_numpy()
        is_accepted = (
            patterns.take(patterns.searchsorted(mention_patterns), mode="clip")
            == mention_patterns
        )
        for mention in non_seeds.filter(is_accepted).to_pylist():
            spans_by_row[mention["row"]].add(
                Span(DISCOVERED_KIND, mention["start"], mention["end"])
            )
    return spans_by_row


def _all_spans(
    texts: pa.Array, discovered: pa.Array, patterns: np.ndarray
) -> Iterator[tuple[int, list[Span]]]:
    """Yield `(row, spans)` for each row that has rule-based or discovered spans."""
    candidate_rows = pc.indices_nonzero(
        pc.match_substring_regex(texts, _IDENTIFIER_CHAR_CLASS)
    )
    matches = _find_identifiers_by_pattern(texts, candidate_rows, patterns)
    for row in candidate_rows.to_pylist():
        joined_spans = (Span(**span) for span in discovered[row].as_py() or ())
        if spans := by_start(
            [
                *find_rule_based_spans(texts[row].as_py()),
                *joined_spans,
                *matches.get(row, ()),
            ]
        ):
            yield row, spans
