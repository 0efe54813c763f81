"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

import uuid
from datetime import UTC, datetime

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified URI, including the file system scheme."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def modified_at(spark: SparkSession, path: str) -> datetime | None:
    """Return a file's modification time as a naive UTC datetime, or None if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    mtime_ms = fs.getFileStatus(hadoop_path).getModificationTime()
    return datetime.fromtimestamp(mtime_ms / 1000, UTC).replace(tzinfo=None)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted non-hidden names in a directory, or an empty list if it is missing."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    if len(statuses) == 0:
        return []
    # Fetch all paths as one string, "{<folder>/a,<folder>/b}", to save several JVM calls per path.
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    listing = getattr(spark._jvm, "org.apache.commons.lang3.ArrayUtils").toString(paths)
    parent = paths[0].getParent().toString().rstrip("/")
    names = f",{listing[1:-1]}".split(f",{parent}/")[1:]
    return sorted(name for name in names if not name.startswith(("_", ".")))


def folder_size_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def write_text(spark: SparkSession, folder: str, name: str, text: str) -> None:
    """Create a small text file atomically by writing a temporary file and renaming it."""
    fs, temp_path = _get_filesystem_and_path(spark, f"{folder}/_{name}")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if not fs.rename(temp_path, _get_filesystem_and_path(spark, f"{folder}/{name}")[1]):
        raise OSError(f"Could not write {folder}/{name}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read the full contents of a small text file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def change_file_extensions(
    spark: SparkSession, folder: str, old: str, new: str
) -> None:
    """Change the extension of Spark output files from ``old`` to ``new`` to match their format."""
    for name in list_names(spark, folder):
        fs, source_path = _get_filesystem_and_path(spark, f"{folder}/{name}")
        _, target_path = _get_filesystem_and_path(
            spark, f"{folder}/{name.removesuffix(old)}{new}"
        )
        if name.endswith(old) and not fs.rename(source_path, target_path):
            raise OSError(f"Could not rename {folder}/{name}")


def make_temporary_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named directory in ``parent`` that is deleted on application exit."""
    path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"Could not create {path}")
    fs.deleteOnExit(hadoop_path)
    return path
