"""Compute equal risk contribution (risk parity) weights for the runs of each strategy.

The covariance matrix of the runs is never built. A run's exposure depends only on its own series
and the combined series, so Newton's method solves for the latter. It has one unknown per month
regardless of the number of runs, and each iteration needs only sums over the runs.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pipmill.functions.statistics import round_money
from pipmill.operators.portfolio import named
from pipmill.operators.timelines import aggregate_monthly_results
from pipmill.plans.joins import lookup_join
from pipmill.plans.sizes import dispatch_by_group_size
from pipmill.plans.staging import with_columns_evaluated_once, materialize

# Pickle the solver by value so executors don't need this module installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Shrinkage multiplier for off-diagonal covariances. A value below 1 guarantees unique weights.
_TRUST = 0.9
_MAX_ITERATIONS = 200
_STRATEGY_KEY = ["strategy"]
_SOLUTION_SCHEMA = "strategy string, combined array<double>"
_SEARCH_STATE_SCHEMA = (
    f"{_SOLUTION_SCHEMA}, retreat array<double>, ceiling double, settled boolean"
)


def equal_risk_weights(closings: DataFrame, runs: DataFrame) -> DataFrame:
    """Return each listed run's ``weight`` in its strategy and the portfolio standard deviation.

    A run's series is its monthly profit from the strategy's first closing to its last, including
    inactive months. Runs with a constant series carry no risk and are omitted.
    """
    series = materialize(_standardize_series(closings, runs))
    shapes = series.select("strategy", "shape")
    solutions = dispatch_by_group_size(
        shapes, _STRATEGY_KEY, _solve_in_one_task, _solve_distributed
    )
    covariance = _TRUST * _array_sum(
        F.zip_with("shape", "combined", lambda a, b: a * b)
    )
    exposure = (
        F.exp(-F.asinh(covariance / (2 * (1 - _TRUST) ** 0.5))) / (1 - _TRUST) ** 0.5
    )
    positions = materialize(
        lookup_join(series, solutions, _STRATEGY_KEY, "left")
        .withColumn("size", exposure / F.col("month_std"))
        .drop("shape", "combined")
    )
    totals = positions.groupBy("strategy").agg(
        F.sum("size").alias("total"), F.count("*").alias("n")
    )
    # Before normalization, each run contributes exactly 1 to the portfolio variance.
    allocation_cols = {
        "weight": F.col("size") / F.col("total"),
        "portfolio_std": F.sqrt("n") / F.col("total"),
    }
    weighted = lookup_join(positions, totals, _STRATEGY_KEY, "left").withColumns(
        allocation_cols
    )
    return weighted.select(
        "run_id", "strategy", "n_months", "month_mean", "month_std", *allocation_cols
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _standardize_series(closings: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the mean, standard deviation and ``shape`` of each non-constant run.

    ``shape`` is the mean-centred, L2-normalized profit series. Months in which the whole strategy
    is inactive are identical, so they are collapsed into its last component.
    """
    profits = F.map_from_entries(
        F.collect_list(F.struct("month", "month_profit"))
    ).alias("profits")
    run_profits = materialize(
        named(aggregate_monthly_results(closings).groupBy("run_id").agg(profits), runs)
    )
    calendars = (
        run_profits.select("strategy", F.explode(F.map_keys("profits")).alias("month"))
        .groupBy("strategy")
        .agg(
            F.sort_array(F.collect_set("month")).alias("months"),
            (F.max("month") - F.min("month") + 1).cast("int").alias("n_months"),
        )
    )
    n_months = F.col("n_months")
    mean = F.col("month_mean")
    n_inactive = n_months - F.size("months")
    aligned = with_columns_evaluated_once(
        lookup_join(run_profits, calendars, _STRATEGY_KEY, "left"),
        values=F.transform(
            "months", lambda month: F.zeroifnull(F.try_element_at("profits", month))
        ),
        month_mean=_array_sum(F.map_values("profits")) / n_months,
    )
    all_values = F.when(n_inactive > 0, F.array_append("values", 0.0)).otherwise(
        F.col("values")
    )
    non_constant = aligned.where(
        round_money(F.array_max(all_values) - F.array_min(all_values)) > 0
    )
    deviations = F.array_append(
        F.transform("values", lambda x: x - mean), -mean * F.sqrt(n_inactive)
    )
    norm = F.sqrt(_array_sum(F.transform(deviations, lambda x: x * x)))
    return with_columns_evaluated_once(non_constant, length=norm).select(
        "run_id",
        "strategy",
        "n_months",
        "month_mean",
        (F.col("length") / F.sqrt(n_months - 1)).alias("month_std"),
        F.transform(deviations, lambda x: x / F.col("length")).alias("shape"),
    )


def _compute_partial_sums(shapes: np.ndarray, combined: np.ndarray) -> np.ndarray:
    """Return these runs' contributions to the objective, gradient and Hessian as a flat vector."""
    covariance = _TRUST * shapes @ combined
    shrinkage = 1 - _TRUST
    # Numerically stable positive root of exposure * (covariance + shrinkage * exposure) = 1.
    exposure = np.exp(-np.arcsinh(covariance / (2 * shrinkage**0.5))) / shrinkage**0.5
    hessian = shapes.T * (exposure / np.sqrt(covariance**2 + 4 * shrinkage)) @ shapes
    objective = np.sum(np.log(exposure) + shrinkage * exposure**2 / 2)
    return np.concatenate([[objective], exposure @ shapes, hessian.ravel()])


def _newton_step(
    sums: np.ndarray, combined: np.ndarray, previous: np.ndarray, max_objective: float
) -> tuple[np.ndarray, np.ndarray, float, bool]:
    """Return the next solver state, halving the last step if it exceeded ``max_objective``."""
    n = len(combined)
    objective = sums[0] + _TRUST * combined @ combined / 2
    if objective > max_objective:
        return (combined + previous) / 2, previous, max_objective, False
    residual = combined - sums[1 : n + 1]
    step = np.linalg.solve(np.eye(n) + _TRUST * sums[n + 1 :].reshape(n, n), residual)
    decrement = _TRUST * residual @ step
    # Skip backtracking near the solution: full steps are safe, and rounding could mask progress.
    return (
        combined - step,
        combined,
        objective if decrement > 0.01 else np.inf,
        decrement < 1e-12,
    )


def _solve_in_one_task(shapes: DataFrame) -> DataFrame:
    def solve(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        matrix = np.stack(group["shape"])
        combined = previous = np.zeros(matrix.shape[1])
        max_objective = np.inf
        for _ in range(_MAX_ITERATIONS):
            sums = _compute_partial_sums(matrix, combined)
            combined, previous, max_objective, converged = _newton_step(
                sums, combined, previous, max_objective
            )
            if converged:
                return pd.DataFrame([(*key, combined)])
        raise ArithmeticError(f"The weights of {key[0]} did not settle.")

    return shapes.groupBy("strategy").applyInPandas(solve, _SOLUTION_SCHEMA)


def _solve_distributed(shapes: DataFrame) -> DataFrame:
    """Run Newton's method for all oversized strategies at once, aggregating the sums in Spark."""

    def emit_partial_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for strategy, group in batch.groupby("strategy"):
                sums = _compute_partial_sums(
                    np.stack(group["shape"]), group["combined"].iloc[0]
                )
                yield pd.DataFrame(
                    {"strategy": strategy, "place": range(len(sums)), "term": sums}
                )

    def update_states(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame(
                (
                    row.strategy,
                    *_newton_step(row.sums, row.combined, row.retreat, row.ceiling),
                )
                for row in batch.itertuples()
            )

    zeros = F.array_repeat(F.lit(0.0), F.max(F.size("shape")))
    unconverged = shapes.groupBy("strategy").agg(
        zeros.alias("combined"), zeros.alias("retreat"), F.lit(np.inf).alias("ceiling")
    )
    solutions = shapes.sparkSession.createDataFrame([], _SOLUTION_SCHEMA)
    for _ in range(_MAX_ITERATIONS):
        sums = (
            lookup_join(
                shapes, unconverged.select("strategy", "combined"), _STRATEGY_KEY
            )
            .mapInPandas(emit_partial_sums, "strategy string, place int, term double")
            .groupBy("strategy", "place")
            .agg(F.sum("term").alias("term"))
            .groupBy("strategy")
            .agg(
                F.sort_array(F.collect_list(F.struct("place", "term")))["term"].alias(
                    "sums"
                )
            )
        )
        states = materialize(
            unconverged.join(sums, "strategy").mapInPandas(
                update_states, _SEARCH_STATE_SCHEMA
            )
        )
        solutions = solutions.union(
            states.where("settled").select("strategy", "combined")
        )
        unconverged = states.where("NOT settled")
        if unconverged.isEmpty():
            return solutions
    raise ArithmeticError("The weights of a large strategy did not settle.")
