"""Trading statistics as aggregate expressions. Undefined values are null, never NaN."""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F


def round_money(amount: Column) -> Column:
    """Round a monetary amount to six decimal places so that summation order cannot affect ties."""
    return F.rint(amount * 1e6) / 1e6


def sum_or_zero(value: Column) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return F.zeroifnull(F.sum(value))


def share(condition: Column) -> Column:
    """Return the fraction of rows where the condition is true, excluding rows where it is null."""
    return F.avg(condition.cast("double"))


def win_indicator(profit: Column) -> Column:
    """Return 1 for a win, 0 for a loss and null for a break-even trade."""
    return F.when(profit > 0, 1).when(profit < 0, 0)


def gross_profit(profit: Column) -> Column:
    """Sum the profits of winning trades."""
    return sum_or_zero(F.when(profit > 0, profit))


def gross_loss(profit: Column) -> Column:
    """Sum the losses. The result is zero or negative."""
    return sum_or_zero(F.when(profit < 0, profit))


def profit_factor(total_gain: Column, total_loss: Column) -> Column:
    """Return gross profit divided by absolute gross loss, or null if there are no losses."""
    return F.try_divide(total_gain, F.abs(total_loss))


def edge_ratio(favourable: Column, adverse: Column) -> Column:
    """Return the favourable-to-adverse excursion ratio, from sums or means over the same orders."""
    return F.abs(F.try_divide(favourable, adverse))


def correlation(x: Column, y: Column) -> Column:
    """Return the Pearson correlation, or null if either column is constant."""
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return F.when(
        both_vary, F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    )


def sharpe_ratio(value: Column, window: WindowSpec | None = None) -> Column:
    """Return the Sharpe ratio (mean / sample stddev), with no risk-free rate or annualization.

    Constant input or a single value yields null. Constant input is detected by comparing min and
    max, since floating-point error can make its computed standard deviation nonzero.
    """
    min_value, max_value, mean, stddev = (
        agg_func(value) if window is None else agg_func(value).over(window)
        for agg_func in (F.min, F.max, F.avg, F.stddev_samp)
    )
    return F.when(min_value < max_value, F.try_divide(mean, stddev))


def student_t_sf(t: Column, degrees_of_freedom: Column) -> Column:
    """Return the Student's t survival function, ``P(T > t)``, or null for null input."""

    def incomplete_beta(x: Column, a: Column, b: Column) -> Column:
        # Spark has no built-in incomplete beta function, but ships with Commons Math.
        method = (
            F.lit("org.apache.commons.math3.special.Beta"),
            F.lit("regularizedBeta"),
        )
        return F.reflect(*method, x, a, b).cast("double")

    t_squared = t * t
    half = F.lit(0.5)
    shape = degrees_of_freedom / 2
    # To avoid precision loss, use the first form near 0 and the second for large |t|.
    p_small_t = 1 - incomplete_beta(
        t_squared / (degrees_of_freedom + t_squared), half, shape
    )
    p_large_t = incomplete_beta(
        degrees_of_freedom / (degrees_of_freedom + t_squared), shape, half
    )
    tail_prob = F.when(t_squared < 1, p_small_t).otherwise(p_large_t) / 2
    return F.when(t >= 0, tail_prob).when(t < 0, 1 - tail_prob)
