"""Select parameter sets from a sweep and validate the selection out of sample."""

from collections.abc import Iterable
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pipmill.functions.statistics import correlation, round_money, share, sum_or_zero
from pipmill.keys import PARAMETER_SET_KEYS, RUN_KEYS, SWEEP_KEYS
from pipmill.operators import sweeps
from pipmill.plans import scans
from pipmill.plans.joins import lookup_join
from pipmill.plans.staging import repartition_fixed, materialize


def select_most_stable_sets(
    sweep_results: DataFrame, places: int = 5, min_coverage: float = 0.5
) -> DataFrame:
    """Return each sweep's top parameter sets by ``sr``, among those with enough period coverage."""
    passes = materialize(
        sweep_results.select(*PARAMETER_SET_KEYS, "period_end", "profit")
    )
    period_counts = passes.groupBy(*SWEEP_KEYS).agg(
        F.count_distinct("period_end").alias("n_possible")
    )
    param_sets = sweeps.aggregate_set_statistics(
        passes, ["n_periods", "profit_sum", "sr"]
    )
    eligible_sets = lookup_join(param_sets, period_counts, SWEEP_KEYS).filter(
        F.col("sr").isNotNull()
        & (F.col("n_periods") >= F.col("n_possible") * min_coverage)
    )
    order_by = [F.round("sr", 9).desc(), F.asc("param_values")]
    return scans.top_k_per_group(eligible_sets, SWEEP_KEYS, order_by, places).select(
        *SWEEP_KEYS, "place", "param_values", "n_periods", "profit_sum", "sr"
    )


def pareto_front(sweep_results: DataFrame) -> DataFrame:
    """Return each sweep's non-dominated parameter sets by mean profit and worst drawdown.

    A scan in ascending drawdown order avoids pairwise comparisons: a set is on the front if it has
    the highest mean profit at its drawdown and earns more than every set with a lower drawdown.
    """
    param_sets = sweeps.build_sweep_summary(
        sweep_results, ["profit_mean", "worst_drawdown"]
    )
    best_per_drawdown = param_sets.groupBy(*SWEEP_KEYS, "worst_drawdown").agg(
        F.max("profit_mean").alias("profit_mean")
    )
    preceding_max = scans.running_max(F.col("profit_mean"), inclusive=False)
    front = scans.scan_sorted(
        best_per_drawdown, SWEEP_KEYS, ["worst_drawdown"], safer_best=preceding_max
    ).filter(
        F.col("safer_best").isNull() | (F.col("profit_mean") > F.col("safer_best"))
    )
    non_dominated = lookup_join(
        param_sets, front, [*SWEEP_KEYS, "worst_drawdown", "profit_mean"], "left_semi"
    )
    return non_dominated.select(*param_sets.columns)


def rank_across_markets(sweep_results: DataFrame) -> DataFrame:
    """Rank each strategy's parameter sets by market count, then by worst-market mean profit."""
    cross_market_stats = (
        sweeps.aggregate_set_statistics(sweep_results, ["profit_mean"])
        .groupBy("strategy", "param_values")
        .agg(
            F.count("*").alias("n_markets"),
            F.count_if(F.col("profit_mean") > 0).alias("n_profitable"),
            F.min("profit_mean").alias("worst_mean"),
            F.avg("profit_mean").alias("overall_mean"),
        )
    )
    descending_keys = {
        "fewer_markets": -F.col("n_markets"),
        "worst_loss": 0 - F.col("worst_mean"),
    }
    ranked = scans.with_row_number(
        cross_market_stats.withColumns(descending_keys),
        ["strategy"],
        [*descending_keys, "param_values"],
        "place",
        1,
    )
    return ranked.select("strategy", "place", *cross_market_stats.columns[1:])


def number_periods(profits: DataFrame) -> DataFrame:
    """Return each sweep's periods with a zero-based ``period_no``, ``n_periods`` and ``field_mean``.

    ``field_mean`` is the period's mean profit across parameter sets. Window partitions hold one row
    per date, so their size is bounded by the date range.
    """
    sweep_window = Window.partitionBy(*SWEEP_KEYS)
    periods = profits.groupBy(*RUN_KEYS).agg(F.avg("profit").alias("field_mean"))
    return periods.withColumns(
        {
            "period_no": F.row_number().over(sweep_window.orderBy("period_end")) - 1,
            "n_periods": F.count("*").over(sweep_window),
        }
    )


def walk_forward(sweep_results: DataFrame, training_periods: int = 6) -> DataFrame:
    """For each period, return the best set of the preceding training window and its test profit.

    To avoid a range join, each period's profit is exploded into a test row for that period and
    training rows for the next ``training_periods``. The data is repartitioned by parameter set
    first, so the exploded rows are never shuffled.
    """
    profits = materialize(sweeps.period_profits(sweep_results))
    periods = number_periods(profits)
    offset, profit = F.col("ahead"), F.col("profit")
    candidates = (
        repartition_fixed(lookup_join(profits, periods, RUN_KEYS), PARAMETER_SET_KEYS)
        .withColumn("ahead", F.explode(F.sequence(F.lit(0), F.lit(training_periods))))
        .filter(F.col("period_no") + offset < F.col("n_periods"))
        .groupBy(*PARAMETER_SET_KEYS, (F.col("period_no") + offset).alias("period_no"))
        .agg(
            F.sum(F.when(offset > 0, profit)).alias("train_profit"),
            F.sum(F.when(offset == 0, profit)).alias("test_profit"),
        )
        .filter(F.col("train_profit").isNotNull())
    )
    best_sets = candidates.groupBy(*SWEEP_KEYS, "period_no").agg(
        _best_in_sample_set().alias("winner")
    )
    return best_sets.join(periods, [*SWEEP_KEYS, "period_no"]).select(
        *RUN_KEYS,
        "winner.param_values",
        "winner.train_profit",
        "winner.test_profit",
        "field_mean",
    )


def estimate_overfit_probability(
    sweep_results: DataFrame, n_blocks: int = 6
) -> DataFrame:
    """Estimate how often the best in-sample parameter set falls below the out-of-sample median.

    Uses the combinatorially symmetric cross-validation (CSCV) of Bailey et al. (2017), which trains
    on half of a sweep's periods and tests on the other half. The median is never computed: a value
    in a list is below the median if and only if at least half of the list is greater.
    """
    block_profits = materialize(_aggregate_block_profits(sweep_results, n_blocks))
    splits = _explode_train_test_splits(n_blocks)
    winners = (
        block_profits.select("*", splits)
        .groupBy(*SWEEP_KEYS, "halving")
        .agg(_best_in_sample_set()["test_profit"].alias("test_profit"))
        .groupBy(*SWEEP_KEYS)
        .agg(
            F.sort_array(F.collect_list(F.struct("halving", "test_profit"))).alias(
                "winners"
            )
        )
    )
    winner_test_profit = F.get("winners", "halving")["test_profit"]
    split_results = (
        lookup_join(block_profits, winners, SWEEP_KEYS)
        .select("*", splits)
        .groupBy(*SWEEP_KEYS, "n_periods", "halving")
        .agg(
            F.count("*").alias("n_sets"),
            F.count_if(
                round_money(F.col("test_profit") - winner_test_profit) > 0
            ).alias("n_better"),
            F.min(winner_test_profit).alias("winner_test"),
        )
    )
    return (
        split_results.filter(F.col("n_sets") >= 2)
        .groupBy(*SWEEP_KEYS, "n_sets", "n_periods")
        .agg(
            share(2 * F.col("n_better") >= F.col("n_sets")).alias("overfit_share"),
            F.avg("winner_test").alias("winner_test_mean"),
        )
    )


def measure_persistence(sweep_results: DataFrame) -> DataFrame:
    """Measure whether parameter sets that outperform in one period also outperform in the next.

    ``lead`` is a set's excess profit over the period mean, and ``n_steps`` counts the pairs of
    consecutive periods in which a set was tested. A ``lead_correlation`` near 0 and a
    ``kept_lead_share`` near 0.5 over these pairs indicate that optimizing the sweep only fits noise.
    """
    profits = materialize(sweeps.period_profits(sweep_results))
    set_window = Window.partitionBy(*PARAMETER_SET_KEYS).orderBy("period_no")
    excess_profit = F.col("lead")
    previous_excess = F.col("earlier_lead")
    return (
        lookup_join(profits, number_periods(profits), RUN_KEYS)
        .withColumn("lead", round_money(F.col("profit") - F.col("field_mean")))
        .withColumn("earlier_lead", F.lag(excess_profit).over(set_window))
        .withColumn("gap", F.col("period_no") - F.lag("period_no").over(set_window))
        .filter(F.col("gap") == 1)
        .groupBy(*SWEEP_KEYS)
        .agg(
            F.count("*").alias("n_steps"),
            correlation(previous_excess, excess_profit).alias("lead_correlation"),
            share(F.when(previous_excess > 0, excess_profit > 0)).alias(
                "kept_lead_share"
            ),
        )
    )


def _aggregate_block_profits(sweep_results: DataFrame, n_blocks: int) -> DataFrame:
    """Sum each set's profit over equal blocks of consecutive periods, as ``block_<n>`` columns."""
    profits = materialize(sweeps.period_profits(sweep_results))
    periods = number_periods(profits).filter(F.col("n_periods") >= n_blocks)
    period_block = F.floor(F.col("period_no") * n_blocks / F.col("n_periods"))
    block_sums = [
        sum_or_zero(F.when(period_block == block_id, F.col("profit"))).alias(
            f"block_{block_id}"
        )
        for block_id in range(n_blocks)
    ]
    return (
        lookup_join(profits, periods, RUN_KEYS)
        .groupBy(*PARAMETER_SET_KEYS, "n_periods")
        .agg(*block_sums)
    )


def _explode_train_test_splits(n_blocks: int) -> Column:
    """Generate a row with ``train_profit`` and ``test_profit`` per block split (``halving``)."""

    def sum_blocks(block_ids: Iterable[int]) -> Column:
        return F.expr(" + ".join(f"block_{block_id}" for block_id in block_ids))

    splits = [
        F.struct(
            F.lit(split_id).alias("halving"),
            sum_blocks(train_blocks).alias("train_profit"),
            sum_blocks(b for b in range(n_blocks) if b not in train_blocks).alias(
                "test_profit"
            ),
        )
        for split_id, train_blocks in enumerate(
            combinations(range(n_blocks), n_blocks // 2)
        )
    ]
    return F.inline(F.array(*splits))


def _best_in_sample_set() -> Column:
    """Aggregate to the set with the highest ``train_profit``; ties go to the lowest ``param_values``."""
    negated_profit = 0 - round_money(F.col("train_profit"))
    return F.min(
        F.struct(negated_profit, "param_values", "train_profit", "test_profit")
    )
