"""Fit a profit response surface per sweep and propose untested parameter sets to run next.

The surface is a quadratic in the swept parameters, each scaled to [-1, 1]. Spark aggregates the
normal equations, so the per-sweep solver receives a small matrix instead of the individual sets.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pipmill.functions.text import evaluate_once
from pipmill.keys import PARAMETER_SET_KEYS, SWEEP_KEYS
from pipmill.operators import sweeps
from pipmill.operators.parameter_grid import (
    AXIS_KEY,
    get_axis_steps,
    explode_coordinates,
    replace_element_at,
)
from pipmill.plans import scans
from pipmill.plans.joins import lookup_join
from pipmill.plans.staging import (
    with_columns_evaluated_once,
    repartition_fixed,
    materialize,
)

# Shrinks coefficients towards 0 when the tested sets leave them underdetermined.
_RIDGE_PENALTY = 0.1

_SURFACE_SCHEMA = (
    "strategy string, symbol string, timeframe string, "
    "coefficients array<double>, covariance array<array<double>>, r_squared double"
)


def propose_sets(
    sweep_results: DataFrame, places: int = 5, exploration: float = 1.0
) -> DataFrame:
    """Return each sweep's top ``places`` untested parameter sets by upper confidence bound.

    The bound is ``predicted_profit`` plus ``exploration`` standard errors. Each candidate changes
    one parameter of a tested set: to fill a gap in the grid, halfway to the next value, or one step
    beyond the tested range. ``r_squared`` reports the surface's goodness of fit.
    """
    param_sets = materialize(
        sweeps.aggregate_set_statistics(sweep_results, ["cnt", "profit_mean"])
    )
    value = F.col("value")
    axes = materialize(
        explode_coordinates(param_sets)
        .groupBy(*AXIS_KEY)
        .agg(
            F.min(value).alias("lowest"),
            F.max(value).alias("highest"),
            F.every(value == F.rint(value)).alias("is_whole"),
        )
    )
    ranges = axes.groupBy(*SWEEP_KEYS).agg(
        F.sort_array(F.collect_list(F.struct("position", "lowest", "highest"))).alias(
            "ranges"
        )
    )
    best_profits = param_sets.groupBy(*SWEEP_KEYS).agg(
        F.max("profit_mean").alias("best_tested_profit")
    )
    surfaces = _fit_response_surface(
        with_columns_evaluated_once(
            lookup_join(param_sets, ranges, SWEEP_KEYS), terms=_quadratic_terms()
        )
    )

    terms = F.col("terms")
    variance = _dot(terms, F.transform("covariance", lambda row: _dot(row, terms)))
    fitted = materialize(
        ranges.join(surfaces, list(SWEEP_KEYS)).join(best_profits, list(SWEEP_KEYS))
    )
    candidates = lookup_join(
        repartition_fixed(_candidates(param_sets, axes), PARAMETER_SET_KEYS),
        fitted,
        SWEEP_KEYS,
    )
    scored = with_columns_evaluated_once(candidates, terms=_quadratic_terms()).select(
        *PARAMETER_SET_KEYS,
        "move",
        _dot(terms, F.col("coefficients")).alias("predicted_profit"),
        F.sqrt(F.greatest(variance, F.lit(0.0))).alias("standard_error"),
        "best_tested_profit",
        "r_squared",
    )
    upper_bound = F.round(
        F.col("predicted_profit") + exploration * F.col("standard_error"), 6
    )
    ranked = scans.top_k_per_group(
        scored, SWEEP_KEYS, [upper_bound.desc(), F.asc("param_values")], places
    )
    return ranked.select(*SWEEP_KEYS, "place", *scored.columns[len(SWEEP_KEYS) :])


def _dot(left: Column, right: Column) -> Column:
    products = F.zip_with(left, right, lambda a, b: a * b)
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)


def _quadratic_terms() -> Column:
    """Build the intercept, the scaled ``param_values``, and their squares and interaction terms."""

    def scale(value: Column, axis: Column) -> Column:
        axis_min = axis["lowest"]
        axis_max = axis["highest"]
        return F.zeroifnull(
            F.try_divide(2 * value - axis_min - axis_max, axis_max - axis_min)
        )

    def expand_polynomial(z: Column) -> Column:
        products = F.transform(
            z,
            lambda a, index: F.transform(
                F.slice(z, index + 1, F.size(z)), lambda b: a * b
            ),
        )
        return F.concat(F.array(F.lit(1.0)), z, F.flatten(products))

    return evaluate_once(F.zip_with("param_values", "ranges", scale), expand_polynomial)


def _fit_response_surface(param_sets: DataFrame) -> DataFrame:
    """Fit a ridge regression of mean profit on ``terms``, weighting each set by its pass count."""
    keys, ridge = list(SWEEP_KEYS), _RIDGE_PENALTY

    def solve(sums: pa.Table) -> pa.Table:
        i, j = sums["i"].to_numpy(), sums["j"].to_numpy()
        moments = np.zeros((j.max() + 1, j.max() + 1))
        moments[i, j] = moments[j, i] = sums["moment"].to_numpy()
        gram = moments[:-1, :-1]
        xty = moments[:-1, -1]
        yty = moments[-1, -1]
        inverse = np.linalg.pinv(
            gram + ridge * np.diag(np.arange(len(gram)) > 0), hermitian=True
        )
        coefficients = inverse @ xty
        ss_residual = max(yty - coefficients @ (2 * xty - gram @ coefficients), 0)
        ss_total = yty - xty[0] ** 2 / gram[0, 0]
        residual_dof = max(sums["n_sets"][0].as_py() - np.trace(inverse @ gram), 1)
        r_squared = 1 - ss_residual / ss_total if ss_total > 1e-12 * yty else None
        return pa.table(
            {key: sums[key][:1] for key in keys}
            | {
                "coefficients": [coefficients.tolist()],
                "covariance": [(inverse * ss_residual / residual_dof).tolist()],
                "r_squared": pa.array([r_squared], pa.float64()),
            }
        )

    sums = (
        param_sets.select(
            *SWEEP_KEYS,
            "cnt",
            F.array_append("terms", F.col("profit_mean")).alias("row"),
        )
        .select("*", F.posexplode("row").alias("i", "left"))
        .select("*", F.posexplode("row").alias("j", "right"))
        .filter(F.col("i") <= F.col("j"))
        .groupBy(*SWEEP_KEYS, "i", "j")
        .agg(
            F.sum(F.col("cnt") * F.col("left") * F.col("right")).alias("moment"),
            F.count("*").alias("n_sets"),
        )
    )
    return (
        repartition_fixed(sums, SWEEP_KEYS)
        .groupBy(*SWEEP_KEYS)
        .applyInArrow(solve, _SURFACE_SCHEMA)
    )


def _candidates(param_sets: DataFrame, axes: DataFrame) -> DataFrame:
    """Generate untested neighbours of tested sets, preserving integrality and positivity."""
    low = F.col("below")
    high = F.col("value")
    axis_min = F.col("lowest")
    midpoint = F.when(F.col("is_whole"), F.rint((low + high) / 2)).otherwise(
        (low + high) / 2
    )
    step_below = F.round(2 * low - high, 9)
    step_above = F.round(2 * high - low, 9)
    moves = [
        (low, high, "fill"),
        (high, low, "fill"),
        (low, F.round(midpoint, 9), "refine"),
        (high, F.when(high == F.col("highest"), step_above), "extend"),
        (
            low,
            F.when((low == axis_min) & ((step_below > 0) | (axis_min < 0)), step_below),
            "extend",
        ),
    ]
    move_structs = F.array(
        *[
            F.struct(
                origin.alias("value"), target.alias("target"), F.lit(move).alias("move")
            )
            for origin, target, move in moves
        ]
    )
    steps = (
        get_axis_steps(param_sets)
        .join(axes, list(AXIS_KEY))
        .select(*AXIS_KEY, F.inline(move_structs))
        .dropna()
    )
    candidate_values = replace_element_at(
        F.col("param_values"), F.col("position"), F.col("target")
    )
    return (
        explode_coordinates(param_sets)
        .join(steps, [*AXIS_KEY, "value"])
        .groupBy(*SWEEP_KEYS, candidate_values.alias("param_values"))
        .agg(F.min("move").alias("move"))
        .join(param_sets, list(PARAMETER_SET_KEYS), "left_anti")
    )
