"""Queries over the archive's settings, reports, parameter files and logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pipmill.functions.times import wall_clock
from pipmill.keys import RUN_KEYS
from pipmill.operators import audits, experiments, ledger, sweeps, versions
from pipmill.plans.staging import materialize, new_scratch_dir, stage_as_parquet
from pipmill.queries.inputs import OutputPath, swept_names
from pipmill.sinks.quarantine import quarantine_lines, quarantine_reports
from pipmill.sinks.store import ResultStore
from pipmill.sources import files, headers, reports, set_files, tracker_logs
from pipmill.sources.tables import read_table, table_path


def _read_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.read_reports(spark, table_path(data_dir, "report_files"))


def _parse_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.parse_reports(_read_reports(spark, data_dir))


def _read_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracker_logs.read_logs(spark, table_path(data_dir, "tracker_logs"))


def experiment_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each experiment's settings and parameter file, reporting the first error if any."""
    param_names = swept_names(spark, data_dir)
    return experiments.validate_experiments(
        read_table(spark, data_dir, "experiments"), param_names
    )


def sweep_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each sweep's date range into test periods."""
    return experiments.build_sweep_periods(read_table(spark, data_dir, "experiments"))


def run_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every run that the experiments require."""
    return experiments.build_run_grid(read_table(spark, data_dir, "experiments"))


def swept_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parameters that each strategy's file marks for optimization, in file order."""
    path = table_path(data_dir, "set_files")
    return set_files.swept_parameters(set_files.read_set_files(spark, path))


def report_run_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current version of each archive file, with the run keys parsed from its path."""
    return reports.with_run_keys(
        files.build_version_index(read_table(spark, data_dir, "report_files"))
    )


def report_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cell text of every table row in the current reports."""
    return reports.scan_rows(_read_reports(spark, data_dir))


def report_quarantine(
    spark: SparkSession, data_dir: str, output: OutputPath = None
) -> DataFrame:
    """Return each archive file's validation result and write rejected files to a quarantine table."""
    output = output or new_scratch_dir(spark, "report-check")
    validation_results = materialize(
        _parse_reports(spark, data_dir).drop("header", "detail")
    )
    quarantine_reports(validation_results, output)
    return validation_results.select("file_path", "file_id", "verdict", "n_rows")


def backtest_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 39 typed header metrics of each accepted backtest report."""
    return headers.backtest_headers(_parse_reports(spark, data_dir))


def backtest_header_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each backtest header into 39 rows of metric and value."""
    return headers.header_sheet(backtest_headers(spark, data_dir))


def report_order_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order events parsed from the accepted backtest reports."""
    return reports.order_events(_parse_reports(spark, data_dir))


def report_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full trade table for every accepted backtest report."""
    return ledger.build_trade_table(
        materialize(report_order_events(spark, data_dir)), RUN_KEYS
    )


def backtest_version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which trades were added, removed or changed by each backtest rerun."""
    reruns = reports.get_redelivered_reports(
        read_table(spark, data_dir, "report_files"), "backtest"
    )
    valid_reports = stage_as_parquet(
        reports.filter_valid_reports(reports.parse_reports(reruns), "backtest").drop(
            "header"
        )
    )
    return versions.diff_trade_versions(
        valid_reports, reports.order_events(valid_reports, ["file_id"])
    )


def sweep_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the test conditions from the header of each accepted sweep report."""
    return headers.sweep_headers(_parse_reports(spark, data_dir))


def report_sweep_passes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the passes parsed from the accepted sweep reports of all periods."""
    return reports.sweep_passes(_parse_reports(spark, data_dir))


def report_sweep_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the passes of all accepted sweep reports with their swept values and test period."""
    passes = report_sweep_passes(spark, data_dir)
    param_names = swept_names(spark, data_dir)
    return sweeps.build_sweep_detail(
        sweeps.with_param_values(passes, param_names), sweep_periods(spark, data_dir)
    )


def tracker_log_ticks(
    spark: SparkSession, data_dir: str, output: OutputPath = None
) -> DataFrame:
    """Return the ticks of all current tracker logs in UTC and quarantine invalid lines."""
    output = output or new_scratch_dir(spark, "log-check")
    lines = stage_as_parquet(
        _read_log_lines(spark, data_dir).drop("block_start", "line_index")
    )
    quarantine_lines(lines, output)
    tick_time = wall_clock(F.col("tick_epoch")).alias("tick_time")
    return tracker_logs.ticks(lines).select(
        *RUN_KEYS, "order_no", "shift", tick_time, "pl"
    )


def header_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each backtest's reported trade count, profit and balance with its detail rows."""
    valid_reports = materialize(
        reports.filter_valid_reports(_parse_reports(spark, data_dir), "backtest")
    )
    return audits.reconcile_headers(
        headers.backtest_headers(valid_reports), reports.order_events(valid_reports)
    )


def run_coverage(
    spark: SparkSession, data_dir: str, output: OutputPath = None
) -> DataFrame:
    """Classify each run as loaded, ready, rejected or missing, and write the rerun list."""
    output = output or new_scratch_dir(spark, "coverage")
    coverage = materialize(
        audits.run_coverage(
            run_grid(spark, data_dir),
            read_table(spark, data_dir, "test_runs"),
            read_table(spark, data_dir, "sweep_passes"),
            _parse_reports(spark, data_dir),
            _read_log_lines(spark, data_dir),
        )
    )
    store = ResultStore(spark, output)
    store.overwrite({"rerun_list": audits.rerun_list(coverage)})
    return coverage
