"""Check sketches, resampling and the solver against brute force, within their stated error."""

import itertools
import math
from collections import defaultdict

import numpy as np
import pytest

from pipmill.operators import ledger, resampling, sizing
from pipmill.queries import backtests, entries, parameters
from pipmill.session import CHUNK_ROWS_KEY
from tests.support import builders
from tests.support.compare import (
    assert_rows_equal,
    connect_duckdb,
    collect_rows,
    select,
)


def read_closing_profits(data_dir: str) -> dict[int, np.ndarray]:
    profits_by_run = defaultdict(list)
    for run_id, _, profit in sorted(
        select(data_dir, "closings", "run_id, event_no, profit")
    ):
        profits_by_run[run_id].append(profit)
    return {run_id: np.array(values) for run_id, values in profits_by_run.items()}


def max_drawdowns(profit_sequences: np.ndarray) -> np.ndarray:
    equity = profit_sequences.cumsum(axis=-1)
    return (np.maximum.accumulate(np.maximum(equity, 0), axis=-1) - equity).max(axis=-1)


def is_between_quantiles(
    value: float | None, population: np.ndarray, low: float, high: float
) -> bool:
    if len(population) == 0:
        return value is None
    lower, upper = np.quantile(population, [low, high], method="inverted_cdf")
    return lower - 1e-9 <= value <= upper + 1e-9


def assert_rank_error(
    estimate: float, sorted_values: list[float], p: float, max_error: float
) -> None:
    n = len(sorted_values)
    ranks = math.floor((p - max_error) * n), math.ceil((p + max_error) * n) + 1
    low, high = (sorted_values[min(max(rank, 1), n) - 1] for rank in ranks)
    assert low <= estimate <= high


def find_kelly_fraction(profits: np.ndarray) -> tuple[float, float]:
    returns = profits / -profits.min()
    low = 0.0
    high = 1.0
    for _ in range(50 if profits.sum() > 0 else 0):
        mid = (low + high) / 2
        low, high = (
            (mid, high) if (returns / (1 + mid * returns)).sum() > 0 else (low, mid)
        )
    return low, float(np.log1p(low * returns).mean())


def test_move_quantiles_are_within_one_percent_rank_error(spark, data_dir):
    with connect_duckdb(data_dir) as connection:
        groups = connection.sql(
            "SELECT symbol, timeframe, shift, list(pl ORDER BY pl) "
            "FROM tracker_ticks JOIN test_runs USING (run_id) WHERE pl IS NOT NULL GROUP BY ALL"
        ).fetchall()
    actual = {
        row[:3]: row[3:]
        for row in collect_rows(entries.approx_move_quantiles(spark, data_dir))
    }
    assert len(actual) == len(groups)
    for *key, values in groups:
        n_ticks, min_pl, *estimates, max_pl = actual[tuple(key)]
        assert (n_ticks, min_pl, max_pl) == (len(values), values[0], values[-1])
        assert estimates == sorted(estimates)
        for p, estimate in zip((0.05, 0.25, 0.5, 0.75, 0.95), estimates, strict=True):
            assert_rank_error(estimate, values, p, 0.01)


def test_pass_profile_is_close_to_exact_counts_and_quantiles(spark, data_dir):
    with connect_duckdb(data_dir) as connection:
        groups = connection.sql(
            "SELECT symbol, coalesce(year, 'all'), count(DISTINCT (strategy, timeframe, params)), "
            "list(profit ORDER BY profit) "
            "FROM (SELECT DISTINCT *, strftime(period_end, '%Y') AS year FROM sweep_passes) "
            "GROUP BY symbol, ROLLUP (year)"
        ).fetchall()
    actual = {
        row[:2]: row[2:]
        for row in collect_rows(parameters.approx_pass_profile(spark, data_dir))
    }
    assert len(actual) == len(groups)
    for symbol, period, n_candidates, profits in groups:
        n_passes, approx_candidates, median, p95 = actual[symbol, period]
        assert n_passes == len(profits)
        assert abs(approx_candidates - n_candidates) <= max(2, 0.05 * n_candidates)
        assert_rank_error(median, profits, 0.5, 0.02)
        assert_rank_error(p95, profits, 0.95, 0.02)


def test_risk_fraction_matches_bisection_search(spark, data_dir):
    expected = [
        (run_id, len(profits), float(profits.min()), *find_kelly_fraction(profits))
        for run_id, profits in read_closing_profits(data_dir).items()
        if profits.min() < 0
    ]
    assert_rows_equal(backtests.optimal_risk_fraction(spark, data_dir), expected)


def test_risk_fraction_for_known_and_extreme_cases(spark):
    profits_by_run = {
        1: [200, -100],
        2: [0.002, -0.001],
        3: [100, -100, 0],
        4: [5, 0],
        5: [1e9] * 3000 + [-1, -0.999999, 1e-9],
        6: [100.0001, -100],
    }
    events = [
        row
        for run_id, profits in profits_by_run.items()
        for row in builders.make_close_events(profits, run_id)
    ]
    closings_df = ledger.get_closing_events(
        builders.make_df(spark, "order_events", events)
    )
    actual_df = sizing.optimal_risk_fraction(closings_df)
    coin_toss_log_growth = (math.log(1.5) + math.log(0.75)) / 2
    expected = [
        (1, 2, -100.0, 0.25, coin_toss_log_growth),
        (2, 2, -0.001, 0.25, coin_toss_log_growth),
        (3, 3, -100.0, 0.0, 0.0),
        (5, 3003, -1.0, *find_kelly_fraction(np.array(profits_by_run[5]))),
        (6, 2, -100.0, *find_kelly_fraction(np.array(profits_by_run[6]))),
    ]
    assert_rows_equal(actual_df, expected)


def test_simulated_drawdowns_match_numpy_permutations(spark, data_dir):
    profits_by_run = read_closing_profits(data_dir)
    rng = np.random.default_rng(1)
    actual = collect_rows(backtests.reshuffled_drawdown(spark, data_dir))
    assert_rows_equal(
        [row[:3] for row in actual],
        [(r, len(p), float(max_drawdowns(p))) for r, p in profits_by_run.items()],
    )
    within_tolerance = []
    for run_id, _, _, median, p95 in actual:
        reference = max_drawdowns(
            rng.permuted(np.tile(profits_by_run[run_id], (4000, 1)), axis=1)
        )
        assert median <= p95
        within_tolerance.append(
            is_between_quantiles(median, reference, 0.4, 0.6)
            and is_between_quantiles(p95, reference, 0.89, 0.99)
        )
    assert np.mean(within_tolerance) >= 0.95


def test_simulated_drawdowns_of_short_run_match_exhaustive_permutations(spark):
    profits = [30, -10, -20, 0, -40, 25]
    reference = max_drawdowns(np.array(list(itertools.permutations(profits)), float))
    closings_df = ledger.get_closing_events(
        builders.make_df(spark, "order_events", builders.make_close_events(profits))
    )
    [(_, _, observed_drawdown, median, p95)] = collect_rows(
        resampling.simulate_drawdowns(closings_df)
    )
    assert observed_drawdown == 70
    assert is_between_quantiles(median, reference, 0.4, 0.6)
    assert is_between_quantiles(p95, reference, 0.89, 0.99)


def test_edge_ratio_intervals_match_numpy_bootstrap(spark, data_dir):
    orders_by_run = defaultdict(list)
    rng = np.random.default_rng(1)
    for run_id, _, shift, mfe, mae in select(data_dir, "order_excursions"):
        if shift == 10 and mfe is not None:
            orders_by_run[run_id].append((mfe, mae))
    actual = collect_rows(entries.edge_ratio_confidence(spark, data_dir))
    assert {row[0] for row in actual} == {
        run for run, orders in orders_by_run.items() if len(orders) >= 20
    }
    within_tolerance = []
    for run_id, n_observed, ratio, low, high in actual:
        orders = np.array(orders_by_run[run_id])
        assert n_observed == len(orders)
        assert ratio == pytest.approx(abs(orders[:, 0].sum() / orders[:, 1].sum()))
        mfe, mae = (
            orders[rng.integers(len(orders), size=(5000, len(orders)))].sum(axis=1).T
        )
        reference = np.abs(mfe[mae != 0] / mae[mae != 0])
        within_tolerance.append(
            is_between_quantiles(low, reference, 0.02, 0.09)
            and is_between_quantiles(high, reference, 0.91, 0.98)
        )
    assert np.mean(within_tolerance) >= 0.95


def test_edge_ratio_interval_is_null_without_adverse_excursion(spark):
    orders_df = spark.createDataFrame(
        [(1, order_no, 5.0, 0.0) for order_no in range(20)],
        "run_id long, order_no long, mfe double, mae double",
    )
    assert_rows_equal(
        resampling.bootstrap_edge_ratio(orders_df), [(1, 20, None, None, None)]
    )


def test_resampling_is_independent_of_row_order_and_partitioning(spark):
    profits = np.random.default_rng(2).integers(-99, 99, 60)
    events_df = builders.make_df(
        spark, "order_events", builders.make_close_events(profits)
    )
    results = []
    for df in (events_df.coalesce(1), events_df.orderBy("profit").repartition(5)):
        orders_df = df.selectExpr(
            "run_id", "order_no", "profit + 100 AS mfe", "profit - 100 AS mae"
        )
        drawdowns_df = resampling.simulate_drawdowns(ledger.get_closing_events(df))
        results.append(
            collect_rows(drawdowns_df)
            + collect_rows(resampling.bootstrap_edge_ratio(orders_df))
        )
    assert results[0] == results[1]


def test_resampling_is_independent_of_chunk_size(spark, configure):
    profits = np.random.default_rng(2).integers(-99, 99, 90)
    events_df = builders.make_df(
        spark, "order_events", builders.make_close_events(profits)
    )
    orders_df = events_df.selectExpr(
        "run_id", "order_no", "profit + 100 AS mfe", "profit - 100 AS mae"
    )
    results = []
    for chunk_size in ("1000", "7"):
        configure({CHUNK_ROWS_KEY: chunk_size})
        drawdowns_df = resampling.simulate_drawdowns(
            ledger.get_closing_events(events_df)
        )
        results.append(
            collect_rows(drawdowns_df)
            + collect_rows(resampling.bootstrap_edge_ratio(orders_df))
        )
    assert results[0] == results[1]


def test_block_draw_counts_follow_multinomial_distribution():
    block_starts = range(0, 46, 10)
    counts = np.array(
        [
            resampling.count_block_draws(5, 46, start, 10, 20_000)
            for start in block_starts
        ]
    )
    probabilities = np.array([10, 10, 10, 10, 6]) / 46
    assert (counts.sum(axis=0) == 46).all()
    assert counts.mean(axis=1) == pytest.approx(46 * probabilities, abs=0.1)
    covariance = 46 * (np.diag(probabilities) - np.outer(probabilities, probabilities))
    assert np.cov(counts) == pytest.approx(covariance, abs=0.3)


def test_single_order_blocks_match_numpy_bootstrap(spark):
    columns = ["1 AS run_id", "id AS order_no", "1d * id AS mfe", "-1d AS mae"]
    orders_df = spark.range(25).selectExpr(*columns)
    [(*_, low, high)] = collect_rows(
        resampling.bootstrap_edge_ratio(orders_df, block_orders=1)
    )
    reference = np.random.default_rng(1).integers(25, size=(5000, 25)).mean(axis=1)
    assert is_between_quantiles(low, reference, 0.02, 0.09) and is_between_quantiles(
        high, reference, 0.91, 0.98
    )
