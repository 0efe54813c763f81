"""Read and write many individually named text files on executors.

Spark's writer can only name outputs by creating a partition directory for each. It then commits and
lists those directories serially in one process, which dominates the runtime for thousands of files.
Here, tasks access their files directly through Arrow, and a table serves as the manifest. Spark's
writer is used only as a fallback for file systems that Arrow does not support.
"""

import uuid
from collections.abc import Callable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlake.storage import filesystem

# Maps Hadoop URI schemes to Arrow schemes for the file systems that both support.
ARROW_SCHEMES = {"file": "file", "hdfs": "hdfs", "s3": "s3", "s3a": "s3", "gs": "gs"}


def is_accessible_from_executors(spark: SparkSession, folder: str) -> bool:
    """Return whether executors can open files in ``folder`` directly through Arrow."""
    return filesystem.qualify_path(spark, folder).partition(":")[0] in ARROW_SCHEMES


def make_file_opener() -> Callable[[str], pa.NativeFile]:
    """Return an executor-side function that opens a qualified path, decompressing by extension."""

    def open_file(path: str) -> pa.NativeFile:
        scheme, _, rest = path.partition(":")
        fs, file_path = FileSystem.from_uri(
            f"{ARROW_SCHEMES[scheme]}:{quote(rest, '/:@')}"
        )
        return fs.open_input_stream(file_path)

    return open_file


def write_files(files_df: DataFrame, folder: str) -> DataFrame:
    """Write each row's non-null ``body`` to the file ``name`` in ``folder``.

    Returns the rows without ``body``; the files are only guaranteed to exist once that result is
    evaluated. Each write is atomic and overwrites any existing file, so task retries are
    idempotent. If executors cannot access ``folder`` directly, it must not already exist.
    """
    uri = _arrow_uri(files_df, folder)
    if uri is None:
        contents_df = files_df.filter(F.col("body").isNotNull()).select("body", "name")
        contents_df.write.partitionBy("name").text(folder)
        return files_df.drop("body")

    # Task functions are nested so that executors do not need this package installed.
    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        fs.create_dir(root)
        for batch in batches:
            for name, body in zip(batch["name"].to_pylist(), batch["body"]):
                if body.is_valid:
                    temp_path = f"{root}/_{uuid.uuid4().hex}"
                    with fs.open_output_stream(temp_path, compression=None) as stream:
                        stream.write(body.as_buffer())
                    fs.move(temp_path, f"{root}/{quote(name, safe='')}")
            yield batch.drop_columns(["body"])

    return files_df.mapInArrow(write_partition, files_df.drop("body").schema)


def read_files(manifest_df: DataFrame, folder: str) -> DataFrame:
    """Add a ``body`` column with the contents that `write_files` wrote for each row's ``name``."""
    uri = _arrow_uri(manifest_df, folder)
    spark = manifest_df.sparkSession
    null_body_df = manifest_df.withColumn("body", F.lit(None).cast("string"))
    if uri is None:
        if manifest_df.isEmpty():
            return null_body_df
        contents_df = spark.read.schema("body string, name string").text(
            folder, wholetext=True
        )
        return manifest_df.join(contents_df, "name")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)

        def read_body(name: str) -> bytes:
            with fs.open_input_stream(f"{root}/{quote(name, safe='')}", None) as stream:
                return stream.read()

        for batch in batches:
            # Yield one file at a time, since the total size of a batch's files is unbounded.
            for i, name in enumerate(batch["name"].to_pylist()):
                yield batch.slice(i, 1).append_column(
                    "body", pa.array([read_body(name)], pa.string())
                )

    return manifest_df.mapInArrow(read_partition, null_body_df.schema)


def _arrow_uri(df: DataFrame, folder: str) -> str | None:
    scheme, _, rest = filesystem.qualify_path(df.sparkSession, folder).partition(":")
    return f"{ARROW_SCHEMES[scheme]}:{rest}" if scheme in ARROW_SCHEMES else None
