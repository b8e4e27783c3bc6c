"""Metadata operations on any Hadoop-compatible file system. File contents are never accessed."""

import re
from collections.abc import Callable
from uuid import uuid4

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession

_GLOB_CHARS = re.compile(r"[\\*?\[\]{}]")


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def stored_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files in a directory."""
    fs, hadoop_path = _locate(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and any missing parents."""
    fs, hadoop_path = _locate(spark, path)
    fs.mkdirs(hadoop_path)


def publish_folder(
    spark: SparkSession, folder: str, archive: str, write: Callable[[str], None]
) -> None:
    """Replace the contents of `folder` with the output of `write`.

    `write` receives a temporary path, which is renamed to `folder` once the write completes.
    The previous contents are moved under `archive`.
    """
    archive_path = f"{archive}/{uuid4().hex}"
    write(f"{archive_path}.unfinished")
    make_folder(spark, f"{folder}/..")
    if exists(spark, folder):
        _rename(spark, folder, archive_path)
    _rename(spark, f"{archive_path}.unfinished", folder)


def without_wildcards(path: str) -> str:
    """Escape glob characters so that Spark readers treat the path literally."""
    return _GLOB_CHARS.sub(r"\\\g<0>", path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's direct children, or an empty list if it is missing."""
    fs, hadoop_path = _locate(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    paths = _get_java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(hadoop_path)
    )
    if not len(paths):
        return []
    # Fetch the listing as one string, "{path,path}", to avoid several Py4J calls per file.
    listing = _get_java_class(spark, "org.apache.commons.lang3.ArrayUtils").toString(
        paths
    )[1:-1]
    parent = paths[0].getParent().toString().rstrip("/")
    return sorted(f",{listing}".split(f",{parent}/")[1:])


def qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI, so that the path resolves identically on every node."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def _rename(spark: SparkSession, path: str, new_path: str) -> None:
    fs, hadoop_path = _locate(spark, path)
    if not fs.rename(hadoop_path, _locate(spark, new_path)[1]):
        raise OSError(f"Could not rename {path} to {new_path}")


def _locate(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _get_java_class(spark: SparkSession, class_name: str) -> JavaClass:
    return getattr(spark._jvm, class_name)
