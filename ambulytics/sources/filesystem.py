"""File operations using the Hadoop FileSystem API, which supports any path Spark can read."""

import re
from collections.abc import Iterator
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# By default, a file stream silently skips files more than a week older than the newest file.
NO_FILE_AGE_LIMIT_OPTIONS = {"maxFileAge": "36500d"}


def locate(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    filesystem, hadoop_path = locate(spark, path)
    return filesystem.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether the path is an existing folder."""
    filesystem, hadoop_path = locate(spark, path)
    return (
        filesystem.exists(hadoop_path)
        and filesystem.getFileStatus(hadoop_path).isDirectory()
    )


def list_matching_names(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the names in a folder that match a glob pattern. Filtering happens in the JVM."""
    filesystem, hadoop_path = locate(spark, f"{escape_glob(folder)}/{pattern}")
    return [
        status.getPath().getName()
        for status in filesystem.globStatus(hadoop_path) or []
    ]


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted non-hidden names in a folder, or an empty list if it does not exist."""
    return sorted(name for name, _ in _iter_file_statuses(spark, folder))


def get_modification_times(spark: SparkSession, folder: str) -> dict[str, int]:
    """Map each non-hidden name in a folder to its modification time."""
    return {
        name: status.getModificationTime()
        for name, status in _iter_file_statuses(spark, folder)
    }


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files in a folder."""
    filesystem, hadoop_path = locate(spark, path)
    return filesystem.getContentSummary(hadoop_path).getLength()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def claim(spark: SparkSession, folder: str, name: str) -> bool:
    """Atomically create a folder containing the empty marker file ``name``; return True on success.

    Exactly one concurrent caller succeeds. The folder is staged under a hidden name and renamed,
    which, unlike file creation, is atomic on both local disks and HDFS. A caller that loses the race
    leaves its hidden staging folder inside the target folder.
    """
    staging_folder = f"{folder.rpartition('/')[0]}/.{name}"
    write_bytes(spark, f"{staging_folder}/{name}", b"")
    filesystem, target = locate(spark, folder)
    filesystem.rename(locate(spark, staging_folder)[1], target)
    return exists(spark, f"{folder}/{name}")


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    filesystem, hadoop_path = locate(spark, path)
    with closing(filesystem.create(hadoop_path, False)) as stream:
        stream.write(content)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read the entire contents of a small file."""
    filesystem, hadoop_path = locate(spark, path)
    with closing(filesystem.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def _iter_file_statuses(
    spark: SparkSession, folder: str
) -> Iterator[tuple[str, JavaObject]]:
    filesystem, hadoop_path = locate(spark, folder)
    for status in (
        filesystem.listStatus(hadoop_path) if filesystem.exists(hadoop_path) else []
    ):
        name = status.getPath().getName()
        if not name.startswith((".", "_")):
            yield name, status
