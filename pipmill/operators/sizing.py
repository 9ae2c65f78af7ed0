"""Compute the fraction of capital to risk per trade that maximizes historical account growth.

With x = profit / |largest loss|, growth at the fraction f is the mean of ln(1 + f x). Evaluating
this directly would scan the trades once per solver iteration. Instead the trades are aggregated
once. They are bucketed into narrow bands of 1 + x, and within a band around the centre c

    ln(1 + f x) = ln(1 + f c) + ln(1 + q u),  q = f (1 + c) / (1 + f c),  u = (x - c) / (1 + c).

Since 0 <= q <= 1 and |u| < 0.022, the first eight power sums of u give the last term to double
precision for every f. The bands are logarithmic, so their count is bounded by the range of a
double rather than by the number of trades in a run.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pipmill.functions.text import evaluate_once
from pipmill.keys import RUN_ID_KEYS, Keys
from pipmill.plans.joins import lookup_join
from pipmill.plans.staging import repartition_fixed

_BANDS_PER_DOUBLING = 16
_POWERS = range(1, 9)
_BISECTION_STEPS = 48


def optimal_risk_fraction(
    closings: DataFrame, run_keys: Keys = RUN_ID_KEYS
) -> DataFrame:
    """Return the optimal ``risk_fraction`` and its per-trade ``log_growth`` for runs with a loss.

    Both are 0 for an unprofitable run, where the optimum is to risk nothing.
    """
    totals = closings.groupBy(*run_keys).agg(
        F.count("*").alias("n_trades"),
        F.min("profit").alias("largest_loss"),
        (F.sum("profit") > 0).alias("earns"),
    )
    runs_with_loss = totals.filter(F.col("largest_loss") < 0)
    run_bands = _aggregate_bands(
        lookup_join(closings, runs_with_loss, run_keys), totals.columns, run_keys
    )
    bands = F.col("bands")
    fraction = F.col("risk_fraction")
    optimal_fraction = F.when(F.col("earns"), _find_slope_root(bands)).otherwise(0.0)
    return run_bands.withColumn("risk_fraction", optimal_fraction).select(
        *run_keys,
        "n_trades",
        "largest_loss",
        fraction,
        (_total_growth(bands, fraction) / F.col("n_trades")).alias("log_growth"),
    )


def _aggregate_bands(trades: DataFrame, group_keys: Keys, run_keys: Keys) -> DataFrame:
    """Collect each band's ``centre``, count ``n`` and power sums of u into one array per run."""
    wealth = 1 - F.try_divide("profit", "largest_loss")
    # The largest loss has a wealth of 0, whose log is null, so it gets its own band with u = 0.
    midpoint = F.pow(
        2.0, F.rint(F.log2(wealth) * _BANDS_PER_DOUBLING) / _BANDS_PER_DOUBLING
    )
    banded_trades = trades.select(
        *group_keys,
        (F.zeroifnull(midpoint) - 1).alias("centre"),
        F.zeroifnull(wealth / midpoint - 1).alias("u"),
    )
    power_sums = {f"u{power}": F.sum(F.pow("u", power)) for power in _POWERS}
    bands = banded_trades.groupBy(*group_keys, "centre").agg(
        F.count("*").alias("n"),
        *[expr.alias(name) for name, expr in power_sums.items()],
    )
    band = F.struct("centre", "n", *power_sums)
    return (
        repartition_fixed(bands, run_keys)
        .groupBy(*group_keys)
        .agg(F.sort_array(F.collect_list(band)).alias("bands"))
    )


def _power_series(q: Column, coefficients: list[Column]) -> Column:
    """Evaluate the sum of ``coefficients[k] * (-q) ** k`` using Horner's method."""

    def evaluate_polynomial(q_value: Column) -> Column:
        acc = coefficients[-1]
        for coefficient in reversed(coefficients[:-1]):
            acc = coefficient - q_value * acc
        return acc

    return evaluate_once(q, evaluate_polynomial)


def _total_growth(bands: Column, fraction: Column) -> Column:
    def add_band_growth(acc: Column, band: Column) -> Column:
        gain = fraction * band["centre"]
        q = (fraction + gain) / (1 + gain)
        correction = q * _power_series(
            q, [band[f"u{power}"] / power for power in _POWERS]
        )
        return acc + band["n"] * F.log1p(gain) + correction

    return F.aggregate(bands, F.lit(0.0), add_band_growth)


def _total_slope(bands: Column, fraction: Column) -> Column:
    def add_band_slope(acc: Column, band: Column) -> Column:
        centre = band["centre"]
        wealth = 1 + fraction * centre
        weight = (1 + centre) / wealth
        correction = weight * _power_series(
            fraction * weight, [band[f"u{power}"] for power in _POWERS]
        )
        return acc + (band["n"] * centre + correction) / wealth

    return F.aggregate(bands, F.lit(0.0), add_band_slope)


def _find_slope_root(bands: Column) -> Column:
    """Maximize growth by bisection. It is concave, so accept steps while the slope stays >= 0."""

    def apply_step(fraction: Column, step: Column) -> Column:
        candidate = fraction + step
        return F.when(_total_slope(bands, candidate) >= 0, candidate).otherwise(
            fraction
        )

    steps = F.transform(
        F.sequence(F.lit(1), F.lit(_BISECTION_STEPS)), lambda k: F.pow(0.5, k)
    )
    return F.aggregate(steps, F.lit(0.0), apply_step)
