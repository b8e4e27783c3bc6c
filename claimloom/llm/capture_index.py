"""A two-level index from URLs to the byte ranges of their archived records.

Captures are sorted by a key that starts with the reversed host, so a site and its subdomains are
adjacent. Each task writes its key range as compressed blocks, followed by a sparse index with one
entry per block. A lookup binary-searches the sparse index, range-reads the few blocks that may
contain its keys, and binary-searches those. A manifest records the location of each sparse index.
"""

import json
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from functools import lru_cache, partial
from itertools import islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from claimloom.llm.batches import Batches, python_values
from claimloom.llm.member_files import MemberReader, GzipMemberWriter
from claimloom.llm.urls import url_host, url_path, url_query
from claimloom.sources import filesystem

CAPTURES_PER_BLOCK = 1000

_LOCATION_FIELDS = {"file": pa.string(), "offset": pa.int64(), "length": pa.int64()}
_CAPTURE_SCHEMA = pa.schema({"key": pa.string(), **_LOCATION_FIELDS})
_INDEX_ENTRY_SCHEMA = pa.schema(
    {"first_key": pa.string(), "last_key": pa.string(), **_LOCATION_FIELDS}
)
_PROBE_SCHEMA = pa.schema({"low": pa.string(), "high": pa.string(), **_LOCATION_FIELDS})
_ROWS_PER_BATCH = 10_000


def url_key(url: Column) -> Column:
    """Build the SURT-style key `com,example,www)/path?query`, without scheme or fragment."""
    return F.concat(
        _reverse_host(url_host(url)), F.lit(")"), url_path(url), url_query(url)
    )


def url_range(url: Column) -> list[Column]:
    """Return the `low` and `high` bounds of the key range that matches exactly one URL."""
    return [
        url_key(url).alias("low"),
        F.concat(url_key(url), F.lit("\0")).alias("high"),
    ]


def domain_ranges(domain: Column) -> Column:
    """Generate rows of `low` and `high` key bounds for a lowercase host and its subdomains."""

    def build_prefix_range(delimiter: str) -> Column:
        bounds = (
            F.concat(_reverse_host(domain), F.lit(chr(ord(delimiter) + step)))
            for step in (0, 1)
        )
        return F.struct(
            *(bound.alias(name) for bound, name in zip(bounds, ("low", "high")))
        )

    return F.inline(F.array(build_prefix_range(")"), build_prefix_range(",")))


def write_index(
    captures: DataFrame, folder: str, block_captures: int = CAPTURES_PER_BLOCK
) -> None:
    """Write an index of materialized `key`, `file`, `offset` and `length` rows to a new folder.

    The location is part of the sort order, so a hot key's captures spread across partitions.
    """
    spark = captures.sparkSession
    sort_columns = _CAPTURE_SCHEMA.names
    filesystem.make_folder(spark, folder)
    write_partition = partial(
        _write_blocks, filesystem.qualified_uri(spark, folder), block_captures
    )
    sorted_df = (
        captures.select(sort_columns)
        .repartitionByRange(*sort_columns)
        .sortWithinPartitions(*sort_columns)
    )
    sorted_df.mapInArrow(
        write_partition, from_arrow_schema(_INDEX_ENTRY_SCHEMA)
    ).write.parquet(f"{folder}/manifest")


def lookup_captures(ranges_df: DataFrame, folder: str) -> DataFrame:
    """Return the captures with keys in [`low`, `high`), once per distinct matching range.

    Block reads are repartitioned across tasks, so a range may span any number of blocks.
    """
    spark = ranges_df.sparkSession
    folder_uri = filesystem.qualified_uri(spark, folder)
    # The manifest has one row per task that wrote the index, so it is small enough to collect.
    manifest_df = spark.read.schema(from_arrow_schema(_INDEX_ENTRY_SCHEMA)).parquet(
        f"{folder}/manifest"
    )
    files = sorted(map(tuple, manifest_df.collect()))
    return (
        ranges_df.select("low", "high")
        .distinct()
        .repartitionByRange("low")
        .sortWithinPartitions("low")
        .mapInArrow(
            partial(_find_blocks, folder_uri, files), from_arrow_schema(_PROBE_SCHEMA)
        )
        .repartition("file", "offset")
        .sortWithinPartitions("file", "offset")
        .mapInArrow(
            partial(_search_blocks, folder_uri), from_arrow_schema(_CAPTURE_SCHEMA)
        )
    )


def _reverse_host(host: Column) -> Column:
    return F.array_join(F.reverse(F.split(host, r"\.")), ",")


def _write_blocks(folder_uri: str, block_captures: int, batches: Batches) -> Batches:
    captures = _batches_to_tuples(batches)
    sparse_index = []
    writer = None
    while block := list(islice(captures, block_captures)):
        writer = writer or GzipMemberWriter(folder_uri)
        sparse_index.append(
            (block[0][0], block[-1][0], *writer.append(_to_json_line(block)))
        )
    if writer:
        byte_range = writer.append(_to_json_line(sparse_index))
        manifest_entry = (
            sparse_index[0][0],
            sparse_index[-1][1],
            writer.finish(".index.gz"),
            *byte_range,
        )
        yield from _tuples_to_batches(iter([manifest_entry]), _INDEX_ENTRY_SCHEMA)


def _find_blocks(folder_uri: str, files: Sequence[tuple], batches: Batches) -> Batches:
    with MemberReader(folder_uri) as reader:
        read_sparse_index = lru_cache(maxsize=2)(
            lambda *location: json.loads(reader.read(*location))
        )
        probes = (
            (low, high, file, *block[2:])
            for low, high in _batches_to_tuples(batches)
            for _, _, file, *byte_range in _find_overlapping_entries(files, low, high)
            for block in _find_overlapping_entries(
                read_sparse_index(file, *byte_range), low, high
            )
        )
        yield from _tuples_to_batches(probes, _PROBE_SCHEMA)


def _search_blocks(folder_uri: str, batches: Batches) -> Batches:
    with MemberReader(folder_uri) as reader:
        read_block = lru_cache(maxsize=1)(
            lambda *location: json.loads(reader.read(*location))
        )
        captures = (
            capture
            for low, high, *location in _batches_to_tuples(batches)
            for capture in _find_overlapping_entries(
                read_block(*location), low, high, last_key=0
            )
        )
        yield from _tuples_to_batches(captures, _CAPTURE_SCHEMA)


def _find_overlapping_entries(
    entries: Sequence, low: str, high: str, last_key: int = 1
) -> Sequence:
    """Binary-search sorted entries for those whose key range overlaps [`low`, `high`).

    Each entry has its first key at index 0 and its last key at index `last_key`.
    """
    start = bisect_left(entries, low, key=itemgetter(last_key))
    return entries[start : bisect_left(entries, high, start, key=itemgetter(0))]


def _to_json_line(rows: Sequence[tuple]) -> bytes:
    return json.dumps(rows, separators=(",", ":")).encode() + b"\n"


def _batches_to_tuples(batches: Batches) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*map(python_values, batch.columns))


def _tuples_to_batches(rows: Iterator[Sequence], schema: pa.Schema) -> Batches:
    while batch_rows := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.record_batch(list(zip(*batch_rows)), schema=schema)
