"""Multi-member gzip files that tasks write once and then read by byte range.

Tasks access storage through PyArrow, so they need PyArrow credentials rather than Hadoop's.
"""

import hashlib
import zlib
from typing import NamedTuple
from uuid import uuid4

from claimloom.ingestion.file_tasks import resolve_filesystem

_GZIP_WBITS = 31
_COMPRESSION_LEVEL = 3


class Extent(NamedTuple):
    """Byte range of a gzip member within its file."""

    offset: int
    length: int


class GzipMemberWriter:
    """Writes gzip members to a temporary file and renames it on completion.

    The final name is a content hash. A failed task leaves no partial file under a final name, and
    a retried task can never write different bytes to a name that an index already references.
    """

    def __init__(self, folder_uri: str) -> None:
        self._system, self._folder = resolve_filesystem(folder_uri)
        self._unfinished = f"{self._folder}/_unfinished-{uuid4().hex}"
        self._file = self._system.open_output_stream(
            self._unfinished, None, buffer_size=1 << 20
        )
        self._digest = hashlib.sha256()
        self.size = 0

    def append(self, content: bytes) -> Extent:
        """Append `content` as a separate gzip member and return its byte range."""
        member = zlib.compress(content, _COMPRESSION_LEVEL, _GZIP_WBITS)
        self._file.write(member)
        self._digest.update(member)
        self.size += len(member)
        return Extent(self.size - len(member), len(member))

    def finish(self, suffix: str) -> str:
        """Close the file, rename it to its content hash plus `suffix`, and return that name."""
        self._file.close()
        file_name = self._digest.hexdigest()[:32] + suffix
        self._system.move(self._unfinished, f"{self._folder}/{file_name}")
        return file_name


class MemberReader:
    """Reads individual gzip members from a folder's files, keeping the most recent file open."""

    def __init__(self, folder_uri: str) -> None:
        self._system, self._folder = resolve_filesystem(folder_uri)
        self._name = self._file = None

    def __enter__(self) -> "MemberReader":
        return self

    def __exit__(self, *_: object) -> None:
        self._close()

    def read(self, file_name: str, offset: int, length: int) -> bytes:
        """Fetch one member with a single range read and return its decompressed content."""
        if file_name != self._name:
            self._close()
            self._name, self._file = file_name, self._system.open_input_file(
                f"{self._folder}/{file_name}"
            )
        return zlib.decompress(self._file.read_at(length, offset), _GZIP_WBITS)

    def _close(self) -> None:
        if self._file:
            self._file.close()
