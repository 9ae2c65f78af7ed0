"""Measure how order execution affects a run's results."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pipmill.functions import statistics
from pipmill.functions.times import seconds_between
from pipmill.keys import RUN_ID_KEYS, Keys

PENDING_TYPES = ("buy limit", "sell limit", "buy stop", "sell stop")


def summarize_pending_fills(
    ledger: DataFrame, run_keys: Keys = RUN_ID_KEYS
) -> DataFrame:
    """Summarize trigger rate, time to fill and profit per run and pending order type."""
    wait_seconds = seconds_between(F.col("open_time"), F.col("fill_time"))
    return (
        ledger.filter(F.col("open_type").isin(*PENDING_TYPES))
        .groupBy(*run_keys, "open_type")
        .agg(
            F.count("*").alias("n_placed"),
            F.count("fill_time").alias("n_triggered"),
            F.count_if(F.col("filled") == 0).alias("n_deleted"),
            statistics.share(F.col("fill_time").isNotNull()).alias("trigger_rate"),
            (F.avg(wait_seconds) / 3600).alias("mean_wait_hours"),
            F.sum("profit").alias("profit_sum"),
        )
    )


def compute_cost_sensitivity(
    trades: DataFrame,
    run_keys: Keys = RUN_ID_KEYS,
    extra_pips: Sequence[float] = (0, 0.5, 1, 2, 4),
) -> DataFrame:
    """Recompute each run's results with ``extra_pips`` of added spread or slippage per closed trade.

    ``trades`` must include ``pip_value``. ``break_even_pips`` is the extra cost that would
    reduce the run's profit to zero, and is negative for a run that already has a net loss.
    """
    cost_per_pip = F.col("lots") * F.col("pip_value")
    net = F.col("net")
    return (
        trades.filter("closed")
        .withColumn(
            "extra_pips", F.explode(F.lit([float(pips) for pips in extra_pips]))
        )
        .withColumn(
            "net",
            statistics.round_money(
                F.col("profit") - F.col("extra_pips") * cost_per_pip
            ),
        )
        .groupBy(*run_keys, "extra_pips")
        .agg(
            F.sum(net).alias("net_profit"),
            F.avg(statistics.win_indicator(net)).alias("win_rate"),
            statistics.profit_factor(
                statistics.gross_profit(net), statistics.gross_loss(net)
            ).alias("profit_factor"),
            F.try_divide(F.sum("profit"), F.sum(cost_per_pip)).alias("break_even_pips"),
        )
    )
