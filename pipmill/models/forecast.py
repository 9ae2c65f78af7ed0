"""Predict each parameter set's profit in a sweep's latest period."""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pipmill.keys import PARAMETER_SET_KEYS, RUN_KEYS, SWEEP_KEYS, Keys
from pipmill.models.training import feature_vector, fit_and_apply
from pipmill.operators import parameter_grid, selection, sweeps
from pipmill.plans import scans
from pipmill.plans.joins import lookup_join
from pipmill.plans.sizes import Sizes, partitioned_lookup_join
from pipmill.plans.staging import materialize
from pipmill.sinks.store import ResultStore

# Prior strength: a history of this many periods has a shrinkage factor of 0.5.
_PRIOR_PERIODS = 3

# A row with sweep and parameter set keys uses about as much memory as this many narrow rows.
_ROW_WEIGHT = 4


def train_next_period(
    sweep_results: DataFrame, output: str, min_periods: int = 4
) -> ResultStore:
    """Predict the latest period of each sweep with at least ``min_periods`` periods.

    The baseline is a parameter set's historical mean profit. A single linear model for all sweeps
    learns how far to shrink it towards the history of the whole sweep and of the sets that share a
    parameter value. Earlier periods are the training examples, each with features computed only
    from preceding periods. Writes the ``scores`` and ``quality`` tables.
    """
    profits = materialize(sweeps.period_profits(sweep_results))
    is_latest = F.col("period_no") == F.col("n_periods") - 1
    baseline = F.zeroifnull("own_mean")
    examples = materialize(
        _with_history_features(profits)
        .filter(F.col("period_no") > 0)
        .select(
            *RUN_KEYS,
            "param_values",
            F.col("profit").alias("actual_profit"),
            baseline.alias("baseline_profit"),
            (F.col("profit") - baseline).alias("label"),
            _correction_features().alias("features"),
            (is_latest & (F.col("n_periods") >= min_periods)).alias("held_out"),
        )
    )
    # Light regularization keeps the system solvable when features are collinear.
    estimator = LinearRegression(fitIntercept=False, regParam=1.0, solver="normal")
    training = examples.filter(~F.col("held_out"))
    held_out = examples.filter("held_out")
    scores = fit_and_apply(
        estimator, training, held_out, F.col("prediction"), output
    ).withColumn("predicted_profit", F.col("baseline_profit") + F.col("answer"))

    def compute_rmse(prediction_col: str) -> Column:
        return F.sqrt(F.avg((F.col(prediction_col) - F.col("actual_profit")) ** 2))

    metrics = scores.groupBy("model_path").agg(
        F.count("*").alias("n_held_out"),
        compute_rmse("predicted_profit").alias("rmse"),
        compute_rmse("baseline_profit").alias("baseline_rmse"),
    )
    set_indices = sweeps.with_set_index(profits.select(*PARAMETER_SET_KEYS).distinct())
    indexed_scores = scores.join(set_indices, list(PARAMETER_SET_KEYS)).select(
        *RUN_KEYS,
        "idx",
        "param_values",
        "actual_profit",
        "baseline_profit",
        "predicted_profit",
    )
    store = ResultStore(sweep_results.sparkSession, output)
    store.overwrite({"scores": indexed_scores, "quality": metrics})
    return store


def _over_prior_periods(statistic: Column, keys: Keys) -> Column:
    """Compute a statistic over a group's earlier periods. The calendar bounds the window size."""
    return statistic.over(
        scans.cumulative_window(keys, ["period_end"], inclusive=False)
    )


def _with_history_features(profits: DataFrame) -> DataFrame:
    """Add features from earlier periods for each set. ``lead`` is profit minus the period mean."""
    sweep_mean = _over_prior_periods(F.avg("field_mean"), SWEEP_KEYS)
    periods = materialize(
        selection.number_periods(profits).withColumn("sweep_mean", sweep_mean)
    )
    excess_profits = lookup_join(profits, periods, RUN_KEYS).withColumn(
        "lead", F.col("profit") - F.col("field_mean")
    )
    level_keys = [*parameter_grid.AXIS_KEY, "value"]
    # Cast to string because Spark would reshuffle the partitions for a floating-point join key.
    value = F.col("value").cast("string")
    coordinates = parameter_grid.explode_coordinates(excess_profits).withColumn(
        "value", value
    )
    level_excess = (
        coordinates.groupBy(*level_keys, "period_end")
        .agg(F.avg("lead").alias("lead"))
        .select(
            *level_keys,
            "period_end",
            _over_prior_periods(F.avg("lead"), level_keys).alias("level_lead"),
        )
    )
    set_levels = coordinates.select(*level_keys, "period_end", "param_values")
    similar_set_excess = (
        partitioned_lookup_join(
            set_levels,
            level_excess,
            [*level_keys, "period_end"],
            _estimate_coordinate_sizes(profits),
        )
        .groupBy(*PARAMETER_SET_KEYS, "period_end")
        .agg(F.sum("level_lead").alias("similar_lead"))
    )
    history_cols = {
        "own_periods": _over_prior_periods(F.count("*"), PARAMETER_SET_KEYS),
        "own_mean": _over_prior_periods(F.avg("profit"), PARAMETER_SET_KEYS),
        "own_lead": _over_prior_periods(F.avg("lead"), PARAMETER_SET_KEYS),
    }
    return excess_profits.withColumns(history_cols).join(
        similar_set_excess, [*PARAMETER_SET_KEYS, "period_end"]
    )


def _estimate_coordinate_sizes(profits: DataFrame) -> Sizes:
    """Estimate group sizes, bounding each parameter value by its period's total coordinate count."""
    counts = profits.groupBy(*RUN_KEYS).agg(
        F.sum(F.size("param_values")).alias("n_coordinates")
    )
    largest, total = Sizes.of(counts, "n_coordinates")
    return Sizes(largest, _ROW_WEIGHT * total)


def _correction_features() -> Column:
    """Build the baseline correction features. Each is downweighted as its history grows."""

    def shrinkage_factor(count_col: str) -> Column:
        return _PRIOR_PERIODS / (F.col(count_col) + _PRIOR_PERIODS)

    set_excess = F.zeroifnull("own_lead")
    return feature_vector(
        F.col("sweep_mean") * shrinkage_factor("period_no"),
        set_excess * shrinkage_factor("own_periods"),
        (F.col("similar_lead") - set_excess) * shrinkage_factor("own_periods"),
    )
