"""Spark session creation and library configuration."""

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHUNK_ROWS_KEY = "spark.pipmill.chunkRows"
GROUP_ROWS_KEY = "spark.pipmill.groupRows"
TASK_ROWS_KEY = "spark.pipmill.taskRows"

# These settings do not affect results: every operator also works in an externally built session.
RECOMMENDED_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_settings_lock = threading.RLock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``."""
    builder = SparkSession.builder.appName("pipmill").config(
        map=RECOMMENDED_SETTINGS | dict(settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_chunk_rows(spark: SparkSession) -> int:
    """Return the chunk size, in rows, for ordered computations over one run or order."""
    return int(spark.conf.get(CHUNK_ROWS_KEY, "16384"))


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the maximum row count of a group that may be sorted in a single task."""
    return int(spark.conf.get(GROUP_ROWS_KEY, "100000"))


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the target number of narrow rows, such as ticks, per sort task."""
    return int(spark.conf.get(TASK_ROWS_KEY, "1000000"))


@contextmanager
def scoped_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply SQL settings while building a plan, then restore the previous values.

    The scope holds a lock that blocks other threads, so do not run or await jobs inside it.
    """
    with _settings_lock:
        previous_settings = {name: spark.conf.get(name, None) for name in settings}
        try:
            for name, value in settings.items():
                spark.conf.set(name, value)
            yield
        finally:
            for name, value in previous_settings.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)
