"""Small-file utilities built on the Hadoop FileSystem API, so they support any path Spark can read."""

from __future__ import annotations

import json
import re
from typing import Any
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI for ``path``, with the scheme and host Spark would use."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toString()


def resolve_arrow_path(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Spark URI to an Arrow file system and path, since Python workers cannot access the Hadoop API."""
    return FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", uri), safe="%/:@"))


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_directory(spark: SparkSession, path: str) -> list[str]:
    """Return the names of a directory's entries, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return [entry.getPath().getName() for entry in entries]


def move_files(spark: SparkSession, source: str, target: str) -> None:
    """Move all files from ``source`` into ``target``, creating the target directory if needed."""
    fs, target_dir = _resolve_hadoop_path(spark, target)
    make_folder(spark, target)
    for name in list_directory(spark, source):
        if not fs.rename(
            _resolve_hadoop_path(spark, f"{source}/{name}")[1], target_dir
        ):
            raise OSError(f"{source}/{name} could not be moved to {target}")


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a regular file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def validate_overwrite_path(
    spark: SparkSession, path: str, entries: str = "part-*"
) -> str:
    """Return ``path`` after checking that it contains nothing but previous output matching the ``entries`` globs.

    Spark's overwrite mode deletes any existing content, so a mistyped path could cause data loss.
    """
    fs, hadoop_path = _resolve_hadoop_path(spark, path)

    def count_matches(pattern: str) -> int:
        return len(
            fs.globStatus(
                _resolve_hadoop_path(spark, f"{escape_glob(path)}/{pattern}")[1]
            )
            or []
        )

    if fs.exists(hadoop_path) and (
        fs.isFile(hadoop_path)
        or count_matches("*") > count_matches(f"{{_*,.*,{entries}}}")
    ):
        raise FileExistsError(
            f"{path} holds something other than an earlier output, so it is not replaced"
        )
    return path


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark treats ``path`` literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        fs.mkdirs(hadoop_path)


def make_temp_folder(spark: SparkSession, path: str) -> None:
    """Create a new directory that is deleted when the application exits."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)


def delete_path(spark: SparkSession, path: str) -> None:
    """Recursively delete a file or directory. Use only on paths the caller created during the current run."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.delete(hadoop_path, True)


def write_json(spark: SparkSession, path: str, record: Any) -> None:
    """Write a small single-line JSON document, overwriting any existing file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(bytearray(json.dumps(record) + "\n", "utf-8"))
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a document written by ``write_json``, or return None if it is missing or truncated."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        content = bytes(stream.readAllBytes())
    finally:
        stream.close()
    return json.loads(content) if content.endswith(b"\n") else None
