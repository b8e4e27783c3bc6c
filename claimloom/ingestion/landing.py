"""Upload, list and read files in the landing zone before they are loaded."""

import re
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimloom.feeds import FEEDS, Feed
from claimloom.functions.periods import timestamp_ntz_literal
from claimloom.ingestion import file_tasks
from claimloom.operators.frames import create_literal_df
from claimloom.operators.joins import range_pruned_semi_join, lookup_join
from claimloom.scratch import materialize
from claimloom.sources import filesystem
from claimloom.sources.warehouse import Warehouse

LINES_PER_BLOCK = 1024

# File names that Spark's file sources would skip, fail to parse, or read with the wrong codec.
_UNSAFE_FILE_NAME_PATTERN = re.compile(
    r"^[._]|:|\.(?!gz$)(?i:gz|gzip|bz2|deflate|lz4|snappy|zstd?)$"
)
_FILE_STATS_SCHEMA = (
    "file_name string, size_bytes bigint, content_md5 string, stored_bytes bigint, "
    "modified_at timestamp_ntz"
)


def get_file_arrival_times(lines_df: DataFrame) -> DataFrame:
    """Return each file's arrival time, defined as the latest `landed_at` of its lines."""
    return lines_df.groupBy("file_name").agg(F.max("landed_at").alias("landed_at"))


def filter_landed_between(
    lines_df: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Return the lines of files that landed between `start` (inclusive) and `end` (exclusive)."""
    landed_at = F.col("landed_at")
    in_range = (landed_at >= timestamp_ntz_literal(start)) & (
        landed_at < timestamp_ntz_literal(end)
    )
    return range_pruned_semi_join(
        lines_df, get_file_arrival_times(lines_df).filter(in_range), "file_name"
    )


@dataclass(frozen=True)
class Landing:
    """A shared directory of JSON Lines files. The name before the first hyphen is a file's feed."""

    spark: SparkSession
    folder: str
    large_gzip_bytes: int = 32 << 20

    @classmethod
    def inside(cls, warehouse: Warehouse) -> "Landing":
        """Return the warehouse's internal landing zone, for uploads rather than external drops."""
        return cls(warehouse.spark, warehouse.path("landing"))

    def upload(self, lines_df: DataFrame) -> int:
        """Write rows of `file_name`, `line_no` and `line_text` to files and return the file count.

        Files ending in .gz are gzipped, and existing files are overwritten. Lines are concatenated
        and compressed in blocks across the cluster regardless of file size, so the task that writes
        a file only copies finished blocks.
        """
        filesystem.make_folder(
            self.spark, f"{self.folder}/{file_tasks.TEMP_UPLOAD_FOLDER}"
        )
        sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "line_text")))[
            "line_text"
        ]
        content = F.concat(F.array_join(sorted_lines, "\n"), F.lit("\n")).cast("binary")
        block_id = F.expr(f"line_no DIV {LINES_PER_BLOCK} AS block")
        blocks_df = lines_df.groupBy("file_name", block_id).agg(
            content.alias("content")
        )
        return (
            blocks_df.mapInArrow(file_tasks.compress_blocks, blocks_df.schema)
            .repartition("file_name")
            .sortWithinPartitions("file_name", "block")
            .mapInArrow(
                partial(file_tasks.write_files, self._uri()), "file_name string"
            )
            .count()
        )

    def file_names(self, feed: Feed | None = None) -> list[str]:
        """List the names of landed files, optionally filtered to one feed."""
        if not filesystem.exists(self.spark, self.folder):
            raise FileNotFoundError(f"The landing folder {self.folder} does not exist")
        names = filesystem.list_names(self.spark, self.folder)
        if feed is None:
            return [name for name in names if name != file_tasks.TEMP_UPLOAD_FOLDER]
        return [name for name in names if name.partition("-")[0] == feed.name]

    def read_lines(self, names: Sequence[str], may_be_marked: bool = True) -> DataFrame:
        """Read the named files into rows of `line_text` with `file_name` and position metadata.

        A leading byte order mark (BOM) makes a line malformed, but Spark's text source would strip
        it. Files with a BOM therefore fall back to the PyArrow reader, as do files with unsafe
        names. Set `may_be_marked` to False to skip BOM detection.
        """
        fallback_names = set(filter(_UNSAFE_FILE_NAME_PATTERN.search, names))
        if may_be_marked:
            bom_files_df = self._per_file(
                names, file_tasks.marked_files, "file_name string"
            )
            fallback_names.update(row.file_name for row in bom_files_df.collect())
        df = self._scan([name for name in names if name not in fallback_names])
        if fallback_names:
            df = df.unionByName(
                self._per_file(fallback_names, file_tasks.read_files, df.schema)
            )
        return df

    def numbered_lines(self, names: Sequence[str]) -> DataFrame:
        """Read the named files with a 1-based `line_no`. This is the inverse of `upload`.

        The line number is the position within a split plus the line count of all preceding splits,
        so large files are numbered with the same parallelism as they are read.
        """
        lines_df = self.read_lines(names)
        splits_df = lines_df.groupBy("file_name", "split").agg(
            F.count("*").alias("lines"), F.max("place").alias("last_place")
        )
        last_line_no = F.sum("lines").over(
            Window.partitionBy("file_name").orderBy("split")
        )
        offsets_df = splits_df.withColumn("shift", last_line_no - F.col("last_place"))
        joined_df = lookup_join(lines_df, offsets_df, ["file_name", "split"])
        return joined_df.selectExpr(
            "file_name", "place + shift AS line_no", "line_text"
        )

    def manifest(
        self,
        arrivals_df: DataFrame | None = None,
        expected_feeds: Sequence[Feed] = FEEDS,
    ) -> DataFrame:
        """List each file's size and checksum, and flag expected feeds `missing` on a landing day.

        The landing day comes from `landed_at` in `arrivals_df`, falling back to the file's
        modification time.
        """
        stats_df = self._per_file(
            self.file_names(), file_tasks.measure_files, _FILE_STATS_SCHEMA
        )
        files_df = materialize(stats_df, "manifest")
        landed_at = F.col("modified_at")
        if arrivals_df is not None:
            files_df = files_df.join(arrivals_df, "file_name", "left")
            landed_at = F.coalesce("landed_at", landed_at)
        manifest_df = files_df.select(
            landed_at.cast("date").alias("landing_day"),
            F.substring_index("file_name", "-", 1).alias("feed"),
            "file_name",
            "size_bytes",
            "content_md5",
            "stored_bytes",
            F.lit(False).alias("missing"),
        )
        expected_feed = F.explode(
            F.array(*(F.lit(feed.name) for feed in expected_feeds))
        )
        missing_df = (
            manifest_df.select("landing_day")
            .distinct()
            .withColumns({"feed": expected_feed, "missing": F.lit(True)})
            .join(
                manifest_df.select("landing_day", "feed").distinct(),
                ["landing_day", "feed"],
                "anti",
            )
        )
        return manifest_df.unionByName(missing_df, allowMissingColumns=True)

    def _scan(self, names: Sequence[str]) -> DataFrame:
        """Read files with Spark's text source.

        Gzip is not splittable, so a single task decompresses each file. Lines from large gzip files
        are repartitioned immediately so that parsing and writing do not bottleneck on that task.
        """
        paths = [
            filesystem.without_wildcards(f"{self.folder}/{name}") for name in names
        ]
        text_df = self.spark.read.text(paths)
        is_gzipped = F.col("_metadata.file_name").endswith(file_tasks.GZIP_SUFFIX)
        is_large_gzip = is_gzipped & (
            F.col("_metadata.file_size") > self.large_gzip_bytes
        )
        repartitioned_df = _with_file_metadata(
            text_df.filter(is_large_gzip)
        ).repartition("place")
        return _with_file_metadata(text_df.filter(~is_large_gzip)).unionByName(
            repartitioned_df
        )

    def _per_file(
        self, names: Collection[str], task: Callable, schema: StructType | str
    ) -> DataFrame:
        """Run a `file_tasks` function over the named files, distributed across all cores."""
        names_df = create_literal_df(
            self.spark, [(name,) for name in names], "file_name string"
        )
        return names_df.mapInArrow(partial(task, self._uri()), schema)

    def _uri(self) -> str:
        return filesystem.qualified_uri(self.spark, self.folder)


def _with_file_metadata(text_df: DataFrame) -> DataFrame:
    """Add the file name, `modified` time, `split` offset and a monotonically increasing `place`."""
    # Spark URI-encodes the file name. Escape literal plus signs so they are not decoded as spaces.
    return text_df.selectExpr(
        "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name",
        "value AS line_text",
        "unix_millis(_metadata.file_modification_time) AS modified",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS place",
    )
