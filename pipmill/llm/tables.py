"""Materialize intermediate tables to shared storage, so they survive executor loss."""

import threading
from collections.abc import Iterator
from contextlib import contextmanager
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pipmill.plans.staging import new_scratch_dir, new_scoped_temp_dir

ROW_NO = "_row_no"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Maps each session with writes in progress to its write count and original cleanup setting.
_active_writes: dict[SparkSession, tuple[int, str]] = {}
_active_writes_lock = threading.Lock()


class ScratchTables:
    """Writes temporary tables and tracks them for cleanup."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._paths: list[str] = []

    def save(self, rows: DataFrame, large_rows: bool = False) -> DataFrame:
        """Materialize ``rows`` and clean up the shuffle files used to compute them.

        With ``large_rows``, Parquet checks the size of its buffers after every row, not every 100.
        """
        self._paths.append(new_scratch_dir(self._spark, "corpus"))
        return _write_and_reload(rows, self._paths[-1], large_rows)

    def delete_saved(self) -> None:
        """Delete only the directories created by ``save``."""
        while self._paths:
            path = self._spark._jvm.org.apache.hadoop.fs.Path(self._paths.pop())
            path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(
                path, True
            )


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[ScratchTables]:
    """Yield scratch tables that are deleted on exit. Results used afterwards must go through ``saved``."""
    scratch = ScratchTables(spark)
    try:
        yield scratch
    finally:
        scratch.delete_saved()


def saved(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to a table that is retained until the caller's ``scratch_scope`` ends."""
    return _write_and_reload(rows, new_scoped_temp_dir(rows.sparkSession, "corpus"))


def stage_with_row_ids(docs: DataFrame) -> DataFrame:
    """Materialize ``docs`` with ``ROW_NO``, a unique, non-null join key with no skew."""
    return saved(docs.withColumn(ROW_NO, F.monotonically_increasing_id()))


def collect_per_row(spans: DataFrame, name: str) -> DataFrame:
    """Collect the other columns into one list per ``ROW_NO``, bounded in size by the text length."""
    fields = [column for column in spans.columns if column != ROW_NO]
    return spans.groupBy(ROW_NO).agg(F.collect_list(F.struct(*fields)).alias(name))


def join_on_row_id(
    texts: DataFrame, annotations: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join on ``ROW_NO`` with a sort-merge join, which can spill, as both sides grow with the corpus."""
    return texts.join(annotations.hint("merge"), ROW_NO, how)


def compute_shard_count(spark: SparkSession, total: int, per_shard: int) -> int:
    """Return a shard count large enough to respect ``per_shard`` and keep every core busy."""
    return max(ceil(total / per_shard), 4 * spark.sparkContext.defaultParallelism)


def _write_and_reload(
    rows: DataFrame, path: str, large_rows: bool = False
) -> DataFrame:
    options = {"parquet.block.size": 1 << 25}
    if large_rows:
        options |= {
            f"parquet.page.size.row.check.{bound}": 1 for bound in ("min", "max")
        }
    with _shuffle_cleanup_enabled(rows.sparkSession):
        rows.write.options(**options).parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup, which does not affect results.

    The last concurrent write to finish restores the original setting.
    """
    with _active_writes_lock:
        n_writes, original_value = _active_writes.get(spark) or (
            0,
            spark.conf.get(_SHUFFLE_CLEANUP_KEY),
        )
        _active_writes[spark] = n_writes + 1, original_value
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        with _active_writes_lock:
            n_writes, original_value = _active_writes.pop(spark)
            if n_writes > 1:
                _active_writes[spark] = n_writes - 1, original_value
            else:
                spark.conf.set(_SHUFFLE_CLEANUP_KEY, original_value)
