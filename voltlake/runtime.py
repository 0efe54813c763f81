"""Helpers for running jobs: shared scratch space, concurrent actions and small DataFrames."""

import tempfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import Any, TypeVar

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark import StorageLevel, inheritable_thread_target
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from voltlake.storage import filesystem

Item = TypeVar("Item")
Result = TypeVar("Result")

# Exceptions caused by storage failures or bad data when reading or computing a table.
DATA_ERRORS = (PySparkException, Py4JJavaError, LookupError, OSError)

MAX_CONCURRENT_JOBS = 16
MAX_BROADCAST_BYTES = 10 * 1024**2
TEXT_BYTES_PER_TASK = 128 * 1024


def summarize_error(error: BaseException) -> str:
    """Return the first line of an error message, without the stack trace or query plan."""
    message = (
        error.java_exception.toString()
        if isinstance(error, Py4JJavaError)
        else str(error)
    )
    return message.strip().partition("\n")[0]


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new folder under ``spark.checkpoint.dir`` that lasts until the application ends."""
    return filesystem.make_temporary_folder(spark, _get_checkpoint_root(spark), purpose)


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    temp_dir_uri = Path(tempfile.gettempdir()).as_uri()
    sc.setCheckpointDir(
        filesystem.make_temporary_folder(spark, temp_dir_uri, "voltlake")
    )
    return sc.getCheckpointDir()


def materialize(rows: DataFrame, partition_by: Iterable[str] = ()) -> DataFrame:
    """Write ``rows`` to shared scratch space and read them back.

    The result is computed once, survives executor loss, and has accurate size statistics, which
    Spark uses to decide whether to broadcast it.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_dir(spark, 'stage')}/rows"
    rows.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def checkpoint_rows(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows``; unlike `materialize`, supports column names and types Parquet rejects."""
    sc = rows.sparkSession.sparkContext
    root = _get_checkpoint_root(rows.sparkSession)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    # Checkpointing evaluates its input twice. The projection forces a new plan that uses the cache.
    with cached(rows) as cached_df:
        return cached_df.toDF(*cached_df.columns).checkpoint()


def truncate_plan(rows: DataFrame) -> DataFrame:
    """Truncate the logical plan to a single node so loops do not re-plan earlier iterations.

    Nothing is written and the RDD lineage is preserved, so lost partitions can be recomputed.
    """
    spark, jdf = rows.sparkSession, rows._jdf
    return DataFrame(
        spark._jsparkSession.createDataFrame(jdf.rdd(), jdf.schema()), spark
    )


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint to a join input if it is small, even if derived from a large table.

    If Spark's estimate exceeds the threshold, the input is materialized to get its actual size.
    Small inputs are broadcast to avoid shuffling the other side. Large inputs feed the join
    directly from a shuffle, the plan shape adaptive query execution needs to split skewed keys.
    """
    if estimate_size_bytes(rows) > MAX_BROADCAST_BYTES:
        rows = materialize(rows)
    return (
        F.broadcast(rows) if estimate_size_bytes(rows) <= MAX_BROADCAST_BYTES else rows
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block; a no-op if already persisted."""
    if rows.storageLevel != StorageLevel.NONE:
        yield rows
        return
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one independent Spark action per item concurrently and return results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        # Wrap the action per item so each thread gets its own copy of the job's local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_together(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return results in argument order."""
    return run_concurrently(spark, lambda action: action(), actions)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few precomputed rows on the driver, such as one row per check."""
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(struct_type)), struct_type
    )


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes for a table scan."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def repartition_if_few_files(rows: DataFrame) -> DataFrame:
    """Repartition a table with few input files to parallelize expensive per-row text processing.

    A table with at least as many files as there are cores is returned unchanged.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(parallelism, estimate_size_bytes(rows) // TEXT_BYTES_PER_TASK)
    return (
        rows.repartition(num_partitions)
        if 0 < len(rows.inputFiles()) < num_partitions
        else rows
    )
