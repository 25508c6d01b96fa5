"""Small-file I/O and directory listings on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import math
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from holdfast.errors import MissingInput


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a path exists or a glob pattern has any matches."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return bool(fs.globStatus(hadoop_path))


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether a path is a file rather than a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of the files under a path or glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    statuses = fs.globStatus(hadoop_path) or []
    return sum(
        fs.getContentSummary(status.getPath()).getLength() for status in statuses
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, which is independent of the working directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def require_path(spark: SparkSession, path: str, what: str) -> None:
    """Raise `MissingInput` if a path does not exist. `what` names the input in the message."""
    if not exists(spark, path):
        raise MissingInput(f"there is no {what} at {path}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a UTF-8 text file, overwriting any existing file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a UTF-8 text file, as written by `write_text`."""
    require_path(spark, path, "document")
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def read_start(spark: SparkSession, path: str, length: int) -> bytes:
    """Read up to the first `length` bytes of a file, decompressing as Spark's text reader does."""
    codecs = getattr(
        spark._jvm, "org.apache.spark.sql.execution.datasources.CodecStreams"
    )
    stream = codecs.createInputStream(
        spark._jsc.hadoopConfiguration(), _get_fs_and_path(spark, path)[1]
    )
    try:
        return bytes(stream.readNBytes(length))
    finally:
        stream.close()


def to_json(document) -> str:
    """Serialize to standard JSON, with dates as strings and NaN and infinities as null."""

    def sanitize(value):
        if isinstance(value, dict):
            return {key: sanitize(item) for key, item in value.items()}
        if isinstance(value, (list, tuple)):
            return [sanitize(item) for item in value]
        return None if isinstance(value, float) and not math.isfinite(value) else value

    return json.dumps(sanitize(document), indent=2, default=str)


def write_json(spark: SparkSession, path: str, document) -> None:
    """Write a JSON document, overwriting any existing file."""
    write_text(spark, path, to_json(document) + "\n")


def read_json(spark: SparkSession, path: str):
    """Read a JSON document. A partial write from an interrupted job is treated as missing."""
    try:
        return json.loads(read_text(spark, path))
    except json.JSONDecodeError as error:
        raise MissingInput(f"the document at {path} is incomplete") from error


def timestamp() -> str:
    """Return the current UTC time in ISO 8601 format."""
    return datetime.now(UTC).isoformat()
