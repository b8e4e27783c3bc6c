"""Store pages as WARC files with deduplicated payloads and a capture index for random access."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from claimloom.llm import capture_index
from claimloom.llm.batches import SLICE_BYTES, Batches, split_batches
from claimloom.llm.corpus import broadcast_if_small, text_or_empty
from claimloom.llm.member_files import MemberReader, GzipMemberWriter
from claimloom.llm.warc_records import Record, format_record, parse_record
from claimloom.scratch import materialize
from claimloom.sources import filesystem

FILE_BYTES = 128 << 20

_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "html": pa.string(),
    }
)
_READ_CHUNK_BYTES = 1 << 17


@dataclass(frozen=True)
class WarcArchive:
    """A folder with `.warc.gz` files under `records` and their capture index under `index`."""

    spark: SparkSession
    folder: str

    def write(
        self,
        pages: DataFrame,
        captured_at: datetime | None = None,
        file_bytes: int = FILE_BYTES,
        block_captures: int = capture_index.CAPTURES_PER_BLOCK,
    ) -> None:
        """Write each row's `page_id`, `url` and `html` to the archive, which must not exist yet.

        Among pages with identical payloads, the one with the lowest id becomes the response record
        and the others become revisit records. Rows that tie on that id are all responses, and null
        ids sort last. Null html is an empty payload. A null URL is stored as null and indexed as
        the empty string. Other columns are ignored, and empty input produces an empty archive.
        """
        records_dir = f"{self.folder}/records"
        if filesystem.exists(self.spark, records_dir):
            raise FileExistsError(f"{self.folder} already holds an archive")
        filesystem.make_folder(self.spark, records_dir)

        payload = text_or_empty("html").cast("binary")
        rows = pages.select(
            capture_index.url_key(text_or_empty("url")).alias("key"),
            F.col("page_id").cast("long"),
            F.col("url").cast("string"),
            payload.alias("payload"),
            F.unhex(F.sha2(payload, 256)).alias("digest"),
        )
        duplicates = (
            rows.groupBy("digest")
            .agg(F.min("page_id").alias("original_id"), F.count("*").alias("copies"))
            .where("copies > 1")
        )
        originals = broadcast_if_small(
            materialize(duplicates.drop("copies"), "originals")
        )
        date = (
            f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
        )
        write_partition = partial(_write_files, self._uri("records"), date, file_bytes)
        captures = (
            rows.join(originals, "digest", "left")
            .drop("digest")
            .mapInArrow(
                write_partition, "key string, offset long, length long, file string"
            )
        )
        materialized_captures = materialize(captures, "captures")
        capture_index.write_index(
            materialized_captures, f"{self.folder}/index", block_captures
        )

    def fetch(self, urls: DataFrame) -> DataFrame:
        """Return the distinct records matching the `url` column, ignoring scheme and fragment."""
        return self._read(urls.select(capture_index.url_range(text_or_empty("url"))))

    def fetch_domains(self, domains: DataFrame) -> DataFrame:
        """Return the distinct records for the hosts in the `domain` column and their subdomains."""
        key_ranges = domains.select(
            capture_index.domain_ranges(F.lower(text_or_empty("domain")))
        )
        return self._read(key_ranges)

    def _read(self, key_ranges: DataFrame) -> DataFrame:
        """Range-read the records found in the index. Each task reads its chunks in offset order."""
        # Fix the partition count, or AQE would coalesce based on the small size of the index rows.
        num_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        return (
            capture_index.lookup_captures(key_ranges, f"{self.folder}/index")
            .selectExpr(
                "file", "offset", "length", f"offset div {_READ_CHUNK_BYTES} AS stretch"
            )
            .repartition(num_partitions, "file", "stretch")
            .distinct()
            .sortWithinPartitions("file", "offset")
            .mapInArrow(
                partial(_read_records, self._uri("records")),
                from_arrow_schema(_RECORD_SCHEMA),
            )
        )

    def _uri(self, subdir: str) -> str:
        return filesystem.qualified_uri(self.spark, f"{self.folder}/{subdir}")


def _write_files(
    folder_uri: str, date: str, file_bytes: int, batches: Batches
) -> Batches:
    pages = (
        page
        for batch in split_batches(batches, "payload")
        for page in batch.to_pylist()
    )
    for first_page in pages:
        writer = GzipMemberWriter(folder_uri)
        captures = []
        for page in chain([first_page], pages):
            captures.append(
                (page.pop("key"), *writer.append(format_record(**page, date=date)))
            )
            if writer.size >= file_bytes:
                break
        file_names = pa.repeat(writer.finish(".warc.gz"), len(captures))
        yield pa.record_batch(
            [*zip(*captures), file_names], ["key", "offset", "length", "file"]
        )


def _read_records(folder_uri: str, batches: Batches) -> Batches:
    with MemberReader(folder_uri) as reader:
        for batch in batches:
            locations = zip(
                *(batch[name].to_pylist() for name in ("file", "offset", "length"))
            )
            for chunk in _chunk_by_size(
                parse_record(reader.read(*location)) for location in locations
            ):
                yield pa.record_batch(list(zip(*chunk)), schema=_RECORD_SCHEMA)


def _chunk_by_size(records: Iterable[Record]) -> Iterator[list[Record]]:
    chunk, chunk_bytes = [], 0
    for record in records:
        chunk.append(record)
        chunk_bytes += record.payload_bytes
        if chunk_bytes >= SLICE_BYTES:
            yield chunk
            chunk, chunk_bytes = [], 0
    if chunk:
        yield chunk
