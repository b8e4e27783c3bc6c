"""Apply URL allow and block rules to pages, using Bloom filter cascades instead of a join.

A rule is a host and a path prefix. A URL can only match rules made of a suffix of its host and a
prefix of its path, so those combinations are its candidate keys. One cascade, built over the keys
of the whole corpus, tests exactly which keys are rules; a second tests which rules block. Each page
then needs only a few map-side bit tests, regardless of rule count or host skew.
"""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.llm.batches import python_values
from claimloom.llm.bloom import (
    MAX_BYTES,
    BloomFilterCascade,
    CascadeTooLargeError,
    build_cascade,
)
from claimloom.llm.corpus import text_or_empty, unique_column_name
from claimloom.operators.joins import lookup_join
from claimloom.scratch import materialize

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "verdict string, host string, path string"

_URL_PATTERN = "://([^/?#]*)([^?#]*)([^#]*)"


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host: the text after the first `://` up to `/`, `?` or `#`."""
    return _ascii_lower(F.regexp_extract(url, _URL_PATTERN, 1))


def url_path(url: Column) -> Column:
    """Extract the path: the text after the host up to `?` or `#`."""
    return F.regexp_extract(url, _URL_PATTERN, 2)


def url_query(url: Column) -> Column:
    """Extract the query string: the text after the path up to `#`, including the leading `?`."""
    return F.regexp_extract(url, _URL_PATTERN, 3)


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, max_bytes: int = MAX_BYTES
) -> DataFrame:
    """Add the `host` and `path` of each page's `url`, the matching `rule` and its `verdict`.

    A rule matches its host and all subdomains when its path is a prefix of the URL's path. The
    longest rule wins, with ties going to the longer host; a rule listed as both allow and block
    blocks. If no rule matches, `rule` is null and the verdict is `default`. A rule without a host
    is ignored, one without a path matches every path, and one whose path does not start with `/`
    never matches.

    A null URL, or one without `://`, has an empty host and path. Each input row yields one output
    row and keeps its columns, except any overwritten by the four new ones. `pages` is scanned
    several times and must be deterministic, because a cascade is exact only for the keys it was
    built from.

    If a cascade would exceed `max_bytes`, this falls back to a join with the same result.
    """
    valid_rules = _prepare_rules(rules)
    url = text_or_empty("url")
    parsed_pages = pages.withColumns({"host": url_host(url), "path": url_path(url)})
    keys = _candidate_rule_keys(valid_rules)

    try:
        rule_filter = build_cascade(
            valid_rules, parsed_pages.select(F.explode(keys).alias("key")), max_bytes
        )
        block_filter = build_cascade(
            valid_rules.filter("blocks"), valid_rules, max_bytes
        )
    except CascadeTooLargeError:
        return _match_rules_by_join(parsed_pages, keys, valid_rules, default)

    @F.arrow_udf("rule string, verdict string")
    def match_rules_udf(keys: pa.Array) -> pa.Array:
        return _match_rules(keys, rule_filter, block_filter, default)

    rule_match = match_rules_udf(keys)
    return parsed_pages.withColumns(
        {"rule": rule_match["rule"], "verdict": rule_match["verdict"]}
    )


def _prepare_rules(rules: DataFrame) -> DataFrame:
    host = _ascii_lower(F.col("host"))
    path = text_or_empty("path")
    valid_rules = rules.filter(
        (host != "") & ~host.contains("/") & path.rlike(r"\A(/|\z)")
    )
    keyed_rules = valid_rules.select(
        F.concat(host, path).alias("key"),
        F.col("verdict").eqNullSafe(BLOCK).alias("blocks"),
        F.size(F.split(host, r"\.")).alias("labels"),
        F.length(path).alias("path_length"),
    )
    return materialize(keyed_rules, "rules")


def _candidate_rule_keys(rules: DataFrame) -> Column:
    """Build a URL's candidate keys, one per distinct rule shape, longest host first.

    A shape is a (host label count, path length) pair, so there are few even for large rule sets.
    """
    shapes = sorted(
        rules.select("labels", "path_length").distinct().collect(), reverse=True
    )

    def build_key(shape: Column) -> Column:
        host = F.call_function("substring_index", F.col("host"), F.lit("."), -shape[0])
        return F.concat(host, F.left("path", shape[1]))

    return F.transform(
        F.lit(list(map(list, shapes))).cast("array<array<int>>"), build_key
    )


def _match_rules(
    keys: pa.Array,
    rule_filter: BloomFilterCascade,
    block_filter: BloomFilterCascade,
    default: str,
) -> pa.Array:
    encoded = keys.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    distinct_keys = python_values(encoded.dictionary)
    row_idx = np.repeat(np.arange(len(keys)), keys.value_lengths().to_numpy())

    match_idx = np.flatnonzero(rule_filter.lists(distinct_keys)[codes])
    lengths = pc.utf8_length(encoded.dictionary).to_numpy()[codes[match_idx]]
    longest_first = match_idx[np.argsort(-lengths, kind="stable")]
    matched_rows, first_idx = np.unique(row_idx[longest_first], return_index=True)
    best_codes = np.full(len(keys), -1)
    best_codes[matched_rows] = codes[longest_first[first_idx]]

    rule_idx = pa.array(best_codes, mask=best_codes < 0)
    verdicts = pc.if_else(pa.array(block_filter.lists(distinct_keys)), BLOCK, ALLOW)
    fields = encoded.dictionary.take(rule_idx), verdicts.take(rule_idx).fill_null(
        default
    )
    return pa.StructArray.from_arrays(fields, ["rule", "verdict"])


def _match_rules_by_join(
    pages: DataFrame, keys: Column, rules: DataFrame, default: str
) -> DataFrame:
    """Match rules with a join, deduplicating key lists first to reduce skew from hot hosts."""
    distinct_keys = pages.select(keys.alias("keys")).distinct()
    candidates = distinct_keys.select(
        "keys", F.posexplode("keys").alias("place", "key")
    )
    unique_rules = rules.groupBy("key").agg(F.max("blocks").alias("blocks"))
    precedence = F.struct(F.length("key"), -F.col("place"), "key", "blocks")
    best_matches = (
        lookup_join(candidates, unique_rules, ["key"], "inner")
        .groupBy("keys")
        .agg(F.max(precedence))
    )

    keys_col = unique_column_name(pages, "keys")
    match_col = unique_column_name(pages, "best")
    verdict = (
        F.when(F.isnull(match_col), default)
        .when(F.col(match_col)["blocks"], BLOCK)
        .otherwise(ALLOW)
    )
    return (
        pages.withColumn(keys_col, keys)
        .join(
            materialize(best_matches.toDF(keys_col, match_col), "winners"),
            keys_col,
            "left",
        )
        .withColumns({"rule": F.col(match_col)["key"], "verdict": verdict})
        .drop(keys_col, match_col)
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
