"""Executor-side I/O for landed files. Each task streams one block at a time to limit memory use."""

import codecs
import gzip
import hashlib
import io
import sys
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSystem, FileType
from pyspark import cloudpickle

TEMP_UPLOAD_FOLDER = "_uploading"
GZIP_SUFFIX = ".gz"

_GZIP_LEVEL = 6
_READ_BUFFER_BYTES = 1 << 22

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def compress_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Gzip the `content` of blocks that belong to a .gz file.

    Concatenated gzip streams form a valid stream, so blocks can be compressed independently.
    """
    for batch in batches:
        contents = [
            (
                gzip.compress(content, _GZIP_LEVEL, mtime=0)
                if name.endswith(GZIP_SUFFIX)
                else content
            )
            for name, content in _iter_blocks(batch)
        ]
        column_index = batch.schema.get_field_index("content")
        yield batch.set_column(
            column_index, "content", pa.array(contents, batch["content"].type)
        )


def write_files(
    folder_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write blocks, presorted by file and position, to their files and yield the file names.

    Each file is written to a temporary path and renamed on completion, so failed or retried tasks
    never publish a partial file.
    """
    fs, folder = resolve_filesystem(folder_uri)
    blocks = (block for batch in batches for block in _iter_blocks(batch))
    for name, file_blocks in groupby(blocks, key=itemgetter(0)):
        if "/" in name or name in ("", ".", "..", TEMP_UPLOAD_FOLDER):
            raise ValueError(f"{name!r} is not a plain file name")
        temp_path = f"{folder}/{TEMP_UPLOAD_FOLDER}/{uuid4().hex}"
        with fs.open_output_stream(temp_path, compression=None) as stream:
            for _, content in file_blocks:
                stream.write(content)
        fs.move(temp_path, f"{folder}/{name}")
        yield pa.RecordBatch.from_pylist([{"file_name": name}])


def measure_files(
    folder_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each file's stored size and modification time, and its uncompressed size and MD5."""
    for file_info, stream in _open_input_streams(folder_uri, batches):
        digest = hashlib.md5(usedforsecurity=False)
        size = 0
        while chunk := stream.read(_READ_BUFFER_BYTES):
            digest.update(chunk)
            size += len(chunk)
        stats = {
            "file_name": file_info.base_name,
            "size_bytes": size,
            "content_md5": digest.hexdigest(),
            "stored_bytes": file_info.size,
            "modified_at": file_info.mtime.replace(tzinfo=None),
        }
        yield pa.RecordBatch.from_pylist([stats])


def marked_files(
    folder_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the names of files that start with a UTF-8 byte order mark (BOM)."""
    for file_info, stream in _open_input_streams(folder_uri, batches):
        if file_info.size and stream.read(len(codecs.BOM_UTF8)) == codecs.BOM_UTF8:
            yield pa.RecordBatch.from_pylist([{"file_name": file_info.base_name}])


def read_files(
    folder_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the lines of each file, treating the whole file as a single split."""
    for file_info, stream in _open_input_streams(folder_uri, batches):
        reader = io.TextIOWrapper(stream, encoding="utf-8", errors="replace")
        line_offset = 0
        while lines := reader.readlines(_READ_BUFFER_BYTES):
            columns = {
                "file_name": pa.repeat(file_info.base_name, len(lines)),
                "line_text": [line.removesuffix("\n") for line in lines],
                "modified": pa.repeat(file_info.mtime_ns // 10**6, len(lines)),
                "split": pa.repeat(0, len(lines)),
                "place": range(line_offset, line_offset + len(lines)),
            }
            yield pa.record_batch(columns)
            line_offset += len(lines)


def _open_input_streams(
    folder_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[FileInfo, pa.NativeFile]]:
    """Yield each file's metadata and an open, decompressed input stream, skipping directories."""
    fs, folder = resolve_filesystem(folder_uri)
    for name in (name for batch in batches for name in batch["file_name"].to_pylist()):
        file_info = fs.get_file_info(f"{folder}/{name}")
        if file_info.type != FileType.Directory:
            codec = "gzip" if name.endswith(GZIP_SUFFIX) else None
            with fs.open_input_stream(file_info.path, compression=codec) as stream:
                yield file_info, stream


def _iter_blocks(batch: pa.RecordBatch) -> Iterator[tuple[str, bytes]]:
    for name, content in zip(batch["file_name"], batch["content"]):
        yield name.as_py(), content.as_py()


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a directory URI to a PyArrow filesystem and path."""
    scheme, _, location = uri.partition(":")
    return FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}:{location}")
