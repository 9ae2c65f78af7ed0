"""Queries that measure the edge of entry signals from the loaded tracker ticks. Cohorts are in UTC."""

from pyspark.sql import DataFrame, SparkSession

from pipmill.keys import RUN_ID_KEYS
from pipmill.operators import (
    audits,
    cohorts,
    drift,
    edge,
    excursions,
    exits,
    floating,
    moves,
    resampling,
    signals,
    sketches,
)
from pipmill.plans.staging import materialize, new_scratch_dir
from pipmill.queries.inputs import OutputPath
from pipmill.sinks import matrices
from pipmill.sinks.sheets import pivot_edge_ratios
from pipmill.sinks.store import ResultStore
from pipmill.sources.tables import read_table


def _load_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tracker_ticks")


def _load_ticks_and_entries(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load ticks and order entries, materializing the entries because operators reuse them."""
    ticks_df = _load_ticks(spark, data_dir)
    return ticks_df, materialize(cohorts.get_order_entries(ticks_df))


def order_entries(
    spark: SparkSession, data_dir: str, zone: str = "Asia/Tokyo"
) -> DataFrame:
    """Return each tracked order's entry time in the trader's time zone."""
    return cohorts.get_order_entries(_load_ticks(spark, data_dir), zone=zone)


def cohort_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's entry years, entry hours and shift range."""
    ticks_df = _load_ticks(spark, data_dir)
    return cohorts.cohort_domain(ticks_df, cohorts.get_order_entries(ticks_df))


def cohort_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders in each cohort of the three edge matrices."""
    return edge.sheet_sizes(cohorts.get_order_entries(_load_ticks(spark, data_dir)))


def cohort_ticks(
    spark: SparkSession, data_dir: str, names: tuple[str, ...] = ("Y2021", "H09")
) -> DataFrame:
    """Return all ticks for orders in the named entry-year and entry-hour cohorts."""
    ticks_df = _load_ticks(spark, data_dir)
    return cohorts.select_cohort_ticks(
        ticks_df, cohorts.get_order_entries(ticks_df), names
    )


def order_excursions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's running maximum and minimum unrealized profit at each step after entry."""
    return excursions.compute_excursions(_load_ticks(spark, data_dir))


def horizon_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per order and horizon of its run, with excursions where observed."""
    return excursions.build_horizon_grid(*_load_ticks_and_entries(spark, data_dir))


def edge_ratio_year_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the edge ratio at every horizon by entry year and hour."""
    return edge.edge_ratios(
        *_load_ticks_and_entries(spark, data_dir), edge.YEAR_AND_HOUR
    )


def edge_ratio_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the edge ratio at every horizon by entry year."""
    return edge.edge_ratios(*_load_ticks_and_entries(spark, data_dir), ["entry_year"])


def edge_ratio_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the edge ratio at every horizon by entry hour."""
    return edge.edge_ratios(*_load_ticks_and_entries(spark, data_dir), ["entry_hour"])


def edge_matrix(
    spark: SparkSession, data_dir: str, output: OutputPath = None
) -> DataFrame:
    """Return each cohort's edge ratios as an array, and write each run's wide-format matrices."""
    output = output or new_scratch_dir(spark, "edge")
    matrix_df = materialize(edge.edge_matrix(*_load_ticks_and_entries(spark, data_dir)))
    files_df = matrices.matrix_files(edge.listed_cells(matrix_df), RUN_ID_KEYS, output)
    ResultStore(spark, output).overwrite({matrices.INDEX: files_df})
    return matrix_df


def edge_matrix_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edge matrices in wide spreadsheet format, with one column per shift."""
    return pivot_edge_ratios(
        materialize(edge.edge_matrix(*_load_ticks_and_entries(spark, data_dir)))
    )


def edge_across_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each strategy's edge across its symbols at every horizon."""
    runs_df = read_table(spark, data_dir, "test_runs")
    return edge.edge_across_symbols(_load_ticks(spark, data_dir), runs_df)


def entry_hour_walk_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether entry hours with an edge in prior years retain it in the following year."""
    return edge.hour_walk_forward(*_load_ticks_and_entries(spark, data_dir))


def edge_ratio_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 90% bootstrap confidence interval for each run's edge ratio ten bars after entry."""
    excursions_df = excursions.excursions_at_horizon(
        _load_ticks(spark, data_dir), excursions.DEFAULT_HORIZON
    )
    return resampling.bootstrap_edge_ratio(excursions_df)


def move_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of unrealized profit at each step after entry."""
    return moves.move_distribution(_load_ticks(spark, data_dir))


def move_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of unrealized profit at each step by entry year."""
    return moves.cohort_distribution(
        *_load_ticks_and_entries(spark, data_dir), ["entry_year"]
    )


def move_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of unrealized profit at each step by entry hour."""
    return moves.cohort_distribution(
        *_load_ticks_and_entries(spark, data_dir), ["entry_hour"]
    )


def move_distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect drift from the previous entry year in each step's unrealized profit distribution."""
    return drift.detect_yearly_drift(*_load_ticks_and_entries(spark, data_dir))


def floating_equity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's daily equity, drawdown and unrealized loss, marked to market at every tick."""
    return floating.daily_floating_equity(_load_ticks(spark, data_dir))


def approx_move_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate unrealized profit quantiles per market and horizon across runs, within 1% rank error."""
    runs_df = read_table(spark, data_dir, "test_runs")
    return sketches.market_move_quantiles(_load_ticks(spark, data_dir), runs_df)


def best_exit_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the holding period that maximizes the mean profit of each run's entries."""
    return exits.find_best_horizon(_load_ticks(spark, data_dir))


def stop_target_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate sixteen stop-loss and take-profit pairs against each run's recorded paths."""
    return exits.evaluate_stop_target_grid(_load_ticks(spark, data_dir))


def entry_overlap_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of runs on the same market that share at least half of their entry minutes."""
    runs_df = read_table(spark, data_dir, "test_runs")
    return signals.find_overlapping_pairs(
        cohorts.get_order_entries(_load_ticks(spark, data_dir)), runs_df
    )


def signal_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster runs into connected components linked by near-identical entry signals."""
    runs_df = read_table(spark, data_dir, "test_runs")
    return signals.cluster_runs(
        cohorts.get_order_entries(_load_ticks(spark, data_dir)), runs_df
    )


def tracker_path_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each run's profit paths for gaps, duplicates and early exits."""
    return audits.audit_path_quality(_load_ticks(spark, data_dir))
