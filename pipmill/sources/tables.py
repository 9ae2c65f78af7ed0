"""Schemas and readers for the Parquet tables of an archive."""

from pyspark.sql import DataFrame, SparkSession

_RUN_SCHEMA = "strategy string, symbol string, timeframe string, period_end date"
_VERSION_SCHEMA = "file_id bigint, file_path string, modified_at timestamp_ntz"

SCHEMAS = {
    "instruments": (
        "symbol string, base_currency string, quote_currency string, digits int, "
        "pip_size double, pip_value double"
    ),
    "experiments": (
        "experiment_id bigint, job_kind string, strategy string, test_model string, "
        "timeframes array<string>, symbols array<string>, date_from date, date_to date, "
        "period_months int"
    ),
    "set_files": "file_name string, body string",
    "test_runs": f"run_id bigint, job_kind string, {_RUN_SCHEMA}, initial_deposit double",
    "order_events": (
        "run_id bigint, event_no bigint, event_time timestamp_ntz, event_type string, "
        "order_no bigint, lots double, price double, stop_loss double, take_profit double, "
        "profit double, balance double"
    ),
    "sweep_passes": (
        f"{_RUN_SCHEMA}, pass_no bigint, params string, profit double, total_trades bigint, "
        "profit_factor double, expected_payoff double, drawdown double, drawdown_pct double"
    ),
    "tracker_ticks": "run_id bigint, order_no bigint, shift int, tick_epoch bigint, pl double",
    "tracker_logs": f"{_VERSION_SCHEMA}, body string",
    "report_files": f"{_VERSION_SCHEMA}, charset_name string, body binary",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table within an archive folder."""
    return f"{data_dir}/{name}.parquet"


def read_with_schema(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read the Parquet data at ``path`` with the schema of the named table."""
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table from the archive in ``data_dir``."""
    return read_with_schema(spark, table_path(data_dir, name), name)
