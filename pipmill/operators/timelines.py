"""Daily and monthly time series of each run's results, including periods without trades.

Closings are first aggregated by day or month, so window sizes are bounded by the date range.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pipmill.functions import statistics, times
from pipmill.keys import RUN_ID_KEYS, Keys
from pipmill.plans import scans


def daily_equity(closings: DataFrame, run_keys: Keys = RUN_ID_KEYS) -> DataFrame:
    """Compute realized profit and drawdown for every day from a run's first closing to its last."""
    daily_totals = closings.groupBy(
        *run_keys, F.col("event_time").cast("date").alias("trade_day")
    ).agg(F.count("*").alias("n_trades"), F.sum("profit").alias("day_profit"))
    running_window = scans.cumulative_window(run_keys, ["trade_day"])
    peak = F.greatest(F.max("cum_profit").over(running_window), F.lit(0.0))
    equity_curve = daily_totals.withColumn(
        "cum_profit", F.sum("day_profit").over(running_window)
    ).withColumn("drawdown", peak - F.col("cum_profit"))
    return _forward_fill_gaps(
        equity_curve, run_keys, "trade_day", ["n_trades", "day_profit"]
    )


def aggregate_monthly_results(
    closings: DataFrame, run_keys: Keys = RUN_ID_KEYS
) -> DataFrame:
    """Compute trade count, net profit and gross profit and loss per ``month`` index with closings."""
    profit = F.col("profit")
    return closings.groupBy(
        *run_keys, times.month_index(F.col("event_time")).alias("month")
    ).agg(
        F.count("*").alias("month_trades"),
        F.sum(profit).alias("month_profit"),
        statistics.gross_profit(profit).alias("won"),
        statistics.gross_loss(profit).alias("lost"),
    )


def trailing_performance(
    closings: DataFrame, run_keys: Keys = RUN_ID_KEYS, months: int = 12
) -> DataFrame:
    """Return each month's profit with rolling metrics over the ``months`` months ending with it."""
    sum_columns = ["month_trades", "month_profit", "won", "lost"]
    trailing_window = (
        Window.partitionBy(*run_keys).orderBy("month").rowsBetween(1 - months, 0)
    )

    def trailing_sum(name: str) -> Column:
        return F.sum(name).over(trailing_window)

    return _forward_fill_gaps(
        aggregate_monthly_results(closings, run_keys), run_keys, "month", sum_columns
    ).select(
        *run_keys,
        times.month_label(times.month_start(F.col("month"))).alias("close_month"),
        "month_profit",
        F.count("*").over(trailing_window).cast("int").alias("n_months"),
        trailing_sum("month_trades").alias("n_trades"),
        trailing_sum("month_profit").alias("net_profit"),
        statistics.profit_factor(trailing_sum("won"), trailing_sum("lost")).alias(
            "profit_factor"
        ),
        statistics.sharpe_ratio(F.col("month_profit"), trailing_window).alias("sr"),
    )


def _forward_fill_gaps(
    df: DataFrame, run_keys: Keys, period_column: str, zero_columns: Keys
) -> DataFrame:
    """Forward-fill missing periods in each run, setting ``zero_columns`` to 0 in the added rows."""
    next_period = F.lead(period_column).over(
        Window.partitionBy(*run_keys).orderBy(period_column)
    )
    exploded = df.withColumn(
        "_until", F.coalesce(next_period - 1, period_column)
    ).withColumn("_step", F.explode(F.sequence(period_column, "_until")))
    is_original = F.col("_step") == F.col(period_column)
    zero_filled = {
        name: F.when(is_original, F.col(name)).otherwise(0) for name in zero_columns
    }
    return exploded.withColumns({**zero_filled, period_column: F.col("_step")}).drop(
        "_until", "_step"
    )
