"""Test account position limits against a sequential, trade-by-trade reference simulation."""

from datetime import timedelta
from itertools import accumulate, groupby
from random import Random

from pipmill.operators import position_limits
from pipmill.queries import backtests
from pipmill.sinks.store import ResultStore
from tests.support import builders
from tests.support.compare import assert_rows_equal, select

CANDIDATE_TRADE_SCHEMA = (
    "strategy string, run_id bigint, order_no bigint, fill_time timestamp_ntz, "
    "close_time timestamp_ntz, profit double"
)


def simulate_position_limits(
    candidates: list[tuple],
) -> tuple[list[tuple], list[tuple]]:
    """Return the accept/skip decision for each trade and a summary per strategy and limit."""
    decisions, summaries = [], []
    sorted_trades = sorted(
        candidates, key=lambda trade: (trade[0], trade[3], trade[1], trade[2])
    )
    for strategy, group in groupby(sorted_trades, lambda trade: trade[0]):
        trades = list(group)
        for limit in position_limits.DEFAULT_POSITION_LIMITS:
            accepted, skipped = [], []
            for trade in trades:
                within_limit = (
                    sum(prior_trade[4] > trade[3] for prior_trade in accepted) < limit
                )
                (accepted if within_limit else skipped).append(trade)
                decisions.append((*trade, limit, within_limit))
            closes_by_time = groupby(
                sorted(trade[4:] for trade in accepted), lambda close: close[0]
            )
            balances = [
                0,
                *accumulate(
                    sum(profit for _, profit in closes) for _, closes in closes_by_time
                ),
            ]
            max_drawdown = max(
                peak - balance
                for peak, balance in zip(accumulate(balances, max), balances)
            )
            profits = [
                sum(trade[5] for trade in subset) for subset in (accepted, skipped)
            ]
            summaries.append(
                (strategy, limit, len(accepted), len(skipped), *profits, max_drawdown)
            )
    return decisions, summaries


def test_archive_replay_matches_reference_simulation(spark, data_dir, tmp_path):
    strategy_by_run = {
        run["run_id"]: run["strategy"] for run in builders.load(data_dir, "test_runs")
    }
    ledger = select(data_dir, "trade_ledger", "run_id, order_no, close_time, profit")
    close_by_order = {row[:2]: row[2:] for row in ledger}
    fills = select(data_dir, "trade_measures_corrected", "run_id, order_no, fill_time")
    decisions, summaries = simulate_position_limits(
        [
            (strategy_by_run[fill[0]], *fill, *close_by_order[fill[:2]])
            for fill in fills
            if fill[0] in strategy_by_run
        ]
    )
    assert_rows_equal(
        backtests.position_limit_replay(spark, data_dir, str(tmp_path)), summaries
    )
    assert_rows_equal(
        ResultStore.open(spark, str(tmp_path)).read("decisions"), decisions
    )


def test_handles_tied_fill_times_and_closes_at_or_before_fill(
    spark, configure, as_if_huge
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    rng, rows = Random(5), []
    for order_no in range(900):
        fill_time = builders.START + timedelta(days=rng.randrange(60))
        close_time = fill_time + timedelta(days=rng.choice([-1, 0, 0, 1, 2, 9]))
        profit = float(rng.randint(-9, 9))
        rows.append(
            (
                rng.choice("AAab"),
                rng.randrange(4),
                order_no,
                fill_time,
                close_time,
                profit,
            )
        )
    decisions_df = position_limits.apply_position_limits(
        spark.createDataFrame(rows, CANDIDATE_TRADE_SCHEMA)
    )
    assert_rows_equal(decisions_df, simulate_position_limits(rows)[0])
    assert_rows_equal(
        position_limits.summarize_account_results(decisions_df),
        simulate_position_limits(rows)[1],
    )
