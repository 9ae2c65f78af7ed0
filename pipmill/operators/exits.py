"""Evaluate alternative exit rules against the recorded profit paths."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pipmill.functions.statistics import share
from pipmill.keys import RUN_ID_KEYS, Keys
from pipmill.operators.excursions import mean_profit_by_shift
from pipmill.plans import scans

DEFAULT_LEVELS = (50, 100, 200, 400)


def find_best_horizon(
    ticks: DataFrame, run_keys: Keys = RUN_ID_KEYS, min_coverage: float = 0.5
) -> DataFrame:
    """Return the shift with the highest mean profit for each run.

    Only shifts observed in at least a ``min_coverage`` fraction of the run's orders are eligible.
    """
    horizons = (
        mean_profit_by_shift(ticks, run_keys)
        .groupBy(*run_keys, F.col("shift").alias("best_shift"))
        .agg(
            F.count("*").alias("n_observed"),
            F.avg("value").alias("pl_mean"),
            share(F.col("value") > 0).alias("positive_share"),
        )
    )
    order_counts = (
        ticks.filter(F.col("pl").isNotNull())
        .groupBy(*run_keys)
        .agg(F.count_distinct("order_no").alias("n_orders"))
    )
    eligible = horizons.join(order_counts, list(run_keys)).filter(
        F.col("n_observed") >= F.col("n_orders") * min_coverage
    )
    best = scans.top_k_per_group(
        eligible, run_keys, [F.round("pl_mean", 6).desc(), F.asc("best_shift")], 1
    )
    return best.select(
        *run_keys, "n_orders", "best_shift", "n_observed", "pl_mean", "positive_share"
    )


def evaluate_stop_target_grid(
    ticks: DataFrame,
    run_keys: Keys = RUN_ID_KEYS,
    stops: Sequence[int] = DEFAULT_LEVELS,
    targets: Sequence[int] = DEFAULT_LEVELS,
) -> DataFrame:
    """For each stop and target pair, count orders by the level hit first and compute mean profit.

    A single aggregation finds the first tick at which an order hits each level. The pairs are
    then evaluated on one row per order instead of on every tick.
    """
    pl = F.col("pl")
    tick = F.struct("shift", "tick_epoch", "pl")

    def first_hit(level: int, condition: Column) -> Column:
        return F.struct(
            F.lit(level).alias("level"), F.min(F.when(condition, tick)).alias("tick")
        )

    orders = (
        ticks.filter(pl.isNotNull())
        .groupBy(*run_keys, "order_no")
        .agg(
            F.array(*[first_hit(level, pl <= -level) for level in stops]).alias(
                "stops"
            ),
            F.array(*[first_hit(level, pl >= level) for level in targets]).alias(
                "targets"
            ),
            F.max(tick).alias("last_tick"),
        )
    )
    exit_tick = F.least("stop_tick", "target_tick", "last_tick")
    hit_stop = exit_tick.eqNullSafe(F.col("stop_tick"))
    hit_target = exit_tick == F.col("target_tick")
    return (
        orders.select("*", F.inline("stops").alias("stop_level", "stop_tick"))
        .select("*", F.inline("targets").alias("target_level", "target_tick"))
        .groupBy(*run_keys, "stop_level", "target_level")
        .agg(
            F.count_if(hit_stop).alias("n_stopped"),
            F.count_if(hit_target & ~hit_stop).alias("n_reached"),
            F.count_if(F.coalesce("stop_tick", "target_tick").isNull()).alias(
                "n_timed_out"
            ),
            F.avg(exit_tick["pl"]).alias("result_mean"),
        )
    )
