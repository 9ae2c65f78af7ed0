"""Parameter robustness queries over the loaded sweep passes."""

from pyspark.sql import DataFrame, SparkSession

from pipmill.operators import experiments, parameter_grid, selection, sketches, sweeps
from pipmill.operators.grid_coverage import compute_grid_coverage
from pipmill.plans.staging import new_scratch_dir
from pipmill.queries.inputs import OutputPath, load_swept_passes
from pipmill.sinks.store import ResultStore
from pipmill.sources import set_files
from pipmill.sources.tables import read_table


def pass_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per pass and parameter name, with the string and numeric value."""
    return sweeps.explode_pass_parameters(read_table(spark, data_dir, "sweep_passes"))


def sweep_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the passes from all periods with their swept values and test period."""
    periods_df = experiments.build_sweep_periods(
        read_table(spark, data_dir, "experiments")
    )
    return sweeps.build_sweep_detail(load_swept_passes(spark, data_dir), periods_df)


def sweep_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each parameter set's count, total profit, stability and ranges across all periods."""
    return sweeps.build_sweep_summary(load_swept_passes(spark, data_dir))


def sweep_grid_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sweep period's coverage of its declared grid and whether its best pass is on a boundary."""
    ranges_df = set_files.get_ranges_by_strategy(
        read_table(spark, data_dir, "set_files")
    )
    return compute_grid_coverage(read_table(spark, data_dir, "sweep_passes"), ranges_df)


def sweep_top_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sweep's five most stable sets among those tested in at least half of its periods."""
    return selection.select_most_stable_sets(load_swept_passes(spark, data_dir))


def sweep_pareto_front(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sweep's Pareto-optimal parameter sets for profit and drawdown."""
    return selection.pareto_front(load_swept_passes(spark, data_dir))


def cross_market_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each strategy's parameter sets by their worst-market performance."""
    return selection.rank_across_markets(load_swept_passes(spark, data_dir))


def walk_forward_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each period's out-of-sample profit for the best set from the previous six periods."""
    return selection.walk_forward(load_swept_passes(spark, data_dir))


def sweep_overfit_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how often each sweep's best in-sample set ranks below the median out of sample."""
    return selection.estimate_overfit_probability(load_swept_passes(spark, data_dir))


def sweep_persistence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well parameter set rankings persist between consecutive periods of a sweep."""
    return selection.measure_persistence(load_swept_passes(spark, data_dir))


def parameter_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sensitivity of profit to each swept parameter individually."""
    parameters_df = set_files.swept_parameters(read_table(spark, data_dir, "set_files"))
    return sweeps.compute_sensitivity(load_swept_passes(spark, data_dir), parameters_df)


def parameter_plateaus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each parameter set's profit with that of its grid neighbours."""
    return parameter_grid.compute_neighbourhood_profit(
        load_swept_passes(spark, data_dir)
    )


def profitable_parameter_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected regions of profitable parameter sets in each sweep's grid."""
    return parameter_grid.find_profitable_regions(load_swept_passes(spark, data_dir))


def approx_pass_profile(
    spark: SparkSession, data_dir: str, output: OutputPath = None
) -> DataFrame:
    """Estimate candidate counts and profit quantiles per symbol and year from stored monthly sketches."""
    output = output or new_scratch_dir(spark, "pass-sketches")
    store = ResultStore(spark, output, ["symbol", "month"])
    passes_df = read_table(spark, data_dir, "sweep_passes")
    store.upsert("months", sketches.build_monthly_pass_sketches(passes_df))
    return sketches.merge_pass_sketches(store.read("months"))
