"""Summarize a tester folder from file names and sizes alone, before running any job on it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pipmill.keys import RUN_KEYS
from pipmill.sources import reports, tracker_logs


def classify_files(files: DataFrame) -> DataFrame:
    """Add ``job_kind`` and the run keys to listed files; those that no job reads are ``other``."""
    as_reports = reports.with_run_keys(files)
    as_logs = tracker_logs.with_run_keys(files).withColumn(
        "job_kind", F.lit("validation")
    )
    return as_reports.filter(
        F.isnull(tracker_logs.run_keys()["period_end"])
    ).unionByName(as_logs)


def build_inventory(files: DataFrame) -> DataFrame:
    """Summarize files, runs, empty files, sizes and test dates per job kind and strategy."""
    length = F.col("length")
    run_stats = (
        classify_files(files)
        .groupBy("job_kind", *RUN_KEYS)
        .agg(
            F.count("*").alias("n_files"),
            F.count_if(length == 0).alias("n_empty"),
            F.sum(length).alias("n_bytes"),
            F.max(length).alias("largest_file"),
        )
    )
    return run_stats.groupBy("job_kind", "strategy").agg(
        F.count("period_end").alias("n_runs"),
        *[F.sum(name).alias(name) for name in ("n_files", "n_empty", "n_bytes")],
        F.max("largest_file").alias("largest_file"),
        F.min("period_end").alias("first_period_end"),
        F.max("period_end").alias("last_period_end"),
    )
