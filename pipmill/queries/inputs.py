"""Shared query inputs derived from an archive's tables."""

from pyspark.sql import DataFrame, SparkSession

from pipmill.operators import ledger, sweeps
from pipmill.plans.staging import ensure_parallelism
from pipmill.sources import set_files
from pipmill.sources.tables import read_table

# A query's output directory. If None, a new one is created under the shared scratch directory.
OutputPath = str | None


def load_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load trades from the order events, one row per order."""
    return ledger.build_trades(read_table(spark, data_dir, "order_events"))


def load_closings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the closing event of each order."""
    return ledger.get_closing_events(read_table(spark, data_dir, "order_events"))


def swept_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each strategy's swept parameter names."""
    return set_files.get_swept_names(read_table(spark, data_dir, "set_files"))


def load_swept_passes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load deduplicated passes that have a numeric value for every swept parameter."""
    passes_df = ensure_parallelism(
        read_table(spark, data_dir, "sweep_passes"), *sweeps.PASS_KEY
    )
    return sweeps.get_swept_passes(passes_df, swept_names(spark, data_dir))
