"""Helpers for checkpointing, staging and repartitioning intermediate results."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pipmill.keys import Keys

T = TypeVar("T")

# Directories created within this thread's innermost ``scratch_scope``.
_scoped_paths: ContextVar[list[str]] = ContextVar("made")


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which all executors can reach.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if configured_dir is None and sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="pipmill-"))
    return sc.getCheckpointDir()


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a new unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def new_scoped_temp_dir(spark: SparkSession, prefix: str) -> str:
    """Return a scratch path that is deleted when the enclosing ``scratch_scope``, if any, exits."""
    path = new_scratch_dir(spark, prefix)
    _scoped_paths.get([]).append(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the intermediate tables that the library created within the block.

    Operators return lazy results that may read these tables, so write or collect them inside the
    block. Tables created outside it, or by other threads, are not affected.
    """
    created_paths: list[str] = []
    token = _scoped_paths.set(created_paths)
    try:
        yield
    finally:
        _scoped_paths.reset(token)
        for path in map(spark._jvm.org.apache.hadoop.fs.Path, created_paths):
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory, so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    checkpointed = df.checkpoint()
    if _scoped_paths.get(None) is not None:
        _scoped_paths.get().append(
            checkpointed._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
        )
    return checkpointed


def stage_as_parquet(
    df: DataFrame, partition_by: Keys = (), reader: SparkSession | None = None
) -> DataFrame:
    """Materialize ``df`` as Parquet, for wide tables where each consumer reads only a subset.

    The result is bound to the ``reader`` session, which defaults to the session of ``df``.
    """
    spark = reader or df.sparkSession
    path = new_scoped_temp_dir(spark, "staged")
    df.write.partitionBy(list(partition_by)).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that predicate pushdown cannot evaluate them twice.

    A filter on a projected column is pushed down with a copy of its expression. The output of a
    single-row generator is never inlined, while filters on other columns are still pushed down.
    """
    fields = [column.alias(name) for name, column in columns.items()]
    return df.select("*", F.inline(F.array(F.struct(*fields))))


def ensure_parallelism(df: DataFrame, *unique_key: str) -> DataFrame:
    """Repartition a scan by ``unique_key`` if it would leave at least half of the cores idle."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(cores, *unique_key)
        if 2 * df.rdd.getNumPartitions() <= cores
        else df
    )


def repartition_fixed(df: DataFrame, keys: Keys) -> DataFrame:
    """Repartition by ``keys`` before a step that is expensive relative to its input size.

    An explicit partition count stops Spark from coalescing small partitions.
    """
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
