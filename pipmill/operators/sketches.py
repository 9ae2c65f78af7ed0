"""Approximate aggregates from bounded-size, mergeable sketches, for archive-wide groups."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pipmill.functions.times import year_label
from pipmill.keys import MARKET_KEYS
from pipmill.operators.portfolio import named
from pipmill.operators.sweeps import PASS_KEY

MOVE_QUANTILES = {
    "pl_p05": 0.05,
    "pl_p25": 0.25,
    "pl_p50": 0.5,
    "pl_p75": 0.75,
    "pl_p95": 0.95,
}

# A standard error of 0.6% for distinct counts, and a rank error of about 0.4% for quantiles.
_HLL_BITS = 15
_KLL_SIZE = 800


def market_move_quantiles(
    ticks: DataFrame, runs: DataFrame, rank_error: float = 0.01
) -> DataFrame:
    """Estimate open-profit quantiles per market and shift across runs. Count, min and max are exact."""
    # Reserve half of the error budget for merging the per-task summaries.
    accuracy = round(2 / rank_error)
    quantiles = F.percentile_approx("pl", list(MOVE_QUANTILES.values()), accuracy)
    return (
        named(ticks.filter(F.col("pl").isNotNull()), runs)
        .groupBy(*MARKET_KEYS, "shift")
        .agg(
            F.count("*").alias("n_ticks"),
            F.min("pl").alias("pl_min"),
            *[
                quantiles[index].alias(name)
                for index, name in enumerate(MOVE_QUANTILES)
            ],
            F.max("pl").alias("pl_max"),
        )
    )


def build_monthly_pass_sketches(passes: DataFrame) -> DataFrame:
    """Build the pass count, candidate HLL sketch and profit KLL sketch per symbol and ``month``.

    A candidate is a combination of strategy, timeframe and parameter string.
    """
    candidate_hash = F.xxhash64("strategy", "timeframe", "params")
    return (
        passes.select(*PASS_KEY, candidate_hash.alias("candidate"), "profit")
        .distinct()
        .groupBy("symbol", F.trunc("period_end", "month").alias("month"))
        .agg(
            F.count("*").alias("n_passes"),
            F.hll_sketch_agg("candidate", _HLL_BITS).alias("candidates"),
            F.kll_sketch_agg_double("profit", _KLL_SIZE).alias("profits"),
        )
    )


def merge_pass_sketches(sketches: DataFrame, spans: Column | None = None) -> DataFrame:
    """Merge monthly sketches into one row per symbol and span, without rescanning the passes.

    ``spans`` is an array of the labels that each ``month`` rolls up to. It defaults to the year
    and ``all``.
    """
    if spans is None:
        spans = F.array(year_label(F.col("month")), F.lit("all"))
    profit_sketch = F.kll_merge_agg_double("profits", _KLL_SIZE)
    return (
        sketches.withColumn("span", F.explode(spans))
        .groupBy("symbol", "span")
        .agg(
            F.sum("n_passes").alias("n_passes"),
            F.hll_sketch_estimate(F.hll_union_agg("candidates")).alias("n_candidates"),
            F.kll_sketch_get_quantile_double(profit_sketch, F.lit(0.5)).alias(
                "profit_p50"
            ),
            F.kll_sketch_get_quantile_double(profit_sketch, F.lit(0.95)).alias(
                "profit_p95"
            ),
        )
    )
