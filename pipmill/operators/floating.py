"""Mark-to-market equity per run, including the unrealized profit that closed balances omit.

Each tick changes equity by the delta from its order's previous tick, so equity is a running sum
and needs no range join between orders and timestamps. The sum is computed within each day and
then over one row per day, so every window is bounded by the length of a day or the number of days.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pipmill.keys import RUN_ID_KEYS, Keys
from pipmill.plans import scans
from pipmill.plans.staging import materialize

_SECONDS_PER_DAY = 86_400


def daily_floating_equity(ticks: DataFrame, run_keys: Keys = RUN_ID_KEYS) -> DataFrame:
    """Compute closing and lowest equity, drawdown, open loss and open orders per UTC day with ticks.

    An order is open from its first tick with a non-null ``pl`` to its last, after which its last
    value is carried forward. Its ticks are deduplicated by timestamp, keeping the highest shift and
    then the lowest ``pl``. Drawdown is measured from the running equity peak, floored at 0.
    """
    day_keys = [*run_keys, "tick_day"]
    epoch = F.col("tick_epoch")
    intraday_window = scans.cumulative_window(day_keys, ["tick_epoch"])
    prior_days_window = scans.cumulative_window(run_keys, day_keys, inclusive=False)

    def sum_over_open_orders(added_column: str, removed_column: str) -> Column:
        """Return the intraday running total, still including orders at their closing timestamp."""
        return F.sum(F.col(added_column) - F.col(removed_column)).over(
            intraday_window
        ) + F.col(removed_column)

    def sum_over_prior_days(delta_column: str) -> Column:
        return F.zeroifnull(F.sum(delta_column).over(prior_days_window))

    # Intraday values are relative to the start of the day.
    daily_stats = (
        _aggregate_by_timestamp(ticks, run_keys)
        .withColumn(
            "tick_day", F.date_from_unix_date(F.floor(epoch / _SECONDS_PER_DAY))
        )
        .withColumns(
            {
                "equity": F.sum("change").over(intraday_window),
                "open_pl": sum_over_open_orders("change", "settled"),
                "n_open": sum_over_open_orders("n_opened", "n_closed"),
            }
        )
        .withColumn("peak", F.max("equity").over(intraday_window))
        .groupBy(*day_keys)
        .agg(
            F.sum("change").alias("gain"),
            F.sum(F.col("change") - F.col("settled")).alias("open_gain"),
            F.sum(F.col("n_opened") - F.col("n_closed")).alias("n_added"),
            F.max("equity").alias("high"),
            F.min("equity").alias("low"),
            F.max(F.col("peak") - F.col("equity")).alias("fall"),
            F.min("open_pl").alias("open_low"),
            F.max("n_open").alias("n_most"),
        )
        .withColumn("start", sum_over_prior_days("gain"))
    )
    equity_open = F.col("start")
    equity_low = F.col("start") + F.col("low")
    previous_peak = F.greatest(
        F.max(equity_open + F.col("high")).over(prior_days_window), F.lit(0.0)
    )
    return daily_stats.select(
        *day_keys,
        (equity_open + F.col("gain")).alias("equity_close"),
        equity_low.alias("equity_low"),
        F.greatest("fall", previous_peak - equity_low).alias("max_drawdown"),
        (sum_over_prior_days("open_gain") + F.col("open_low")).alias("worst_open_pl"),
        (sum_over_prior_days("n_added") + F.col("n_most")).alias("peak_open_orders"),
    )


def _aggregate_by_timestamp(ticks: DataFrame, run_keys: Keys) -> DataFrame:
    """Aggregate equity ``change``, orders opened and closed, and ``settled`` profit per timestamp."""
    order_keys = [*run_keys, "order_no"]
    pl = F.col("pl")
    tiebreaker = F.struct(-F.col("shift").cast("bigint"), pl)
    deduplicated = materialize(
        ticks.filter(pl.isNotNull())
        .groupBy(*order_keys, "tick_epoch")
        .agg(F.min(tiebreaker)["pl"].alias("pl"))
    )
    previous_pl = scans.running_last(pl, inclusive=False)
    deltas = scans.scan_sorted(
        deduplicated, order_keys, ["tick_epoch"], previous=previous_pl
    ).select(
        *run_keys,
        "tick_epoch",
        (pl - F.zeroifnull("previous")).alias("change"),
        F.isnull("previous").cast("int").alias("n_opened"),
    )
    closings = deduplicated.groupBy(*order_keys).agg(
        F.max("tick_epoch").alias("tick_epoch"),
        F.max_by(pl, "tick_epoch").alias("settled"),
        F.lit(1).alias("n_closed"),
    )
    sums = [
        F.zeroifnull(F.sum(name)).alias(name)
        for name in ("change", "n_opened", "settled", "n_closed")
    ]
    return (
        deltas.unionByName(closings, allowMissingColumns=True)
        .groupBy(*run_keys, "tick_epoch")
        .agg(*sums)
    )
