"""Backtest performance queries over the loaded order events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pipmill.operators import (
    allocation,
    audits,
    drawdowns,
    execution,
    ledger,
    portfolio,
    position_limits,
    resampling,
    significance,
    sizing,
    summaries,
    sweeps,
    timelines,
)
from pipmill.operators.excursions import DEFAULT_HORIZON, excursions_at_horizon
from pipmill.plans.staging import materialize, new_scratch_dir
from pipmill.queries.inputs import (
    OutputPath,
    load_closings,
    load_swept_passes,
    load_trades,
)
from pipmill.sinks.store import ResultStore
from pipmill.sources.tables import read_table


def _summarize_trades(
    spark: SparkSession, data_dir: str, by: summaries.Period
) -> DataFrame:
    return summaries.period_summary(
        ledger.with_measures(load_trades(spark, data_dir)), by
    )


def _load_trades_with_pip_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.with_pip_values(
        load_trades(spark, data_dir),
        read_table(spark, data_dir, "test_runs"),
        read_table(spark, data_dir, "instruments"),
    )


def trade_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one trade per order with its open and close legs, modifications and fill status."""
    return load_trades(spark, data_dir).select(
        "run_id", "order_no", *ledger.LEDGER_COLUMNS
    )


def trade_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trade's pips, risk, R multiple, outcome, holding period and calendar keys."""
    measures_df = ledger.with_measures(load_trades(spark, data_dir))
    return measures_df.select("run_id", "order_no", *ledger.MEASURE_COLUMNS)


def trade_measures_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute closed-trade measures using the symbol's pip value, actual side and fill time."""
    return ledger.compute_corrected_measures(
        _load_trades_with_pip_values(spark, data_dir)
    )


def trade_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the account balance at each trade, forward-filled across deleted orders."""
    balances_df = load_trades(spark, data_dir).select(
        "run_id", "order_no", "filled", "balance"
    )
    forward_filled_df = ledger.forward_fill_balance(materialize(balances_df))
    return forward_filled_df.select(
        "run_id", "order_no", (F.col("filled") == 0).alias("deleted"), "balance"
    )


def summary_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trade statistics by run and close year."""
    return _summarize_trades(spark, data_dir, "year")


def summary_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trade statistics by run and close month."""
    return _summarize_trades(spark, data_dir, "month")


def summary_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trade statistics by run and open hour."""
    return _summarize_trades(spark, data_dir, "hour")


def summary_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trade statistics by run and open weekday."""
    return _summarize_trades(spark, data_dir, "weekday")


def performance_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's profit, profit factor, win rates, and largest and average trade results."""
    return summaries.performance_totals(load_trades(spark, data_dir))


def r_multiple_by_exit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each run's trades by exit type, with returns in multiples of initial risk."""
    return summaries.exit_summary(load_trades(spark, data_dir))


def pending_order_fills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fill counts and wait times for each run's limit and stop orders."""
    return execution.summarize_pending_fills(load_trades(spark, data_dir))


def cost_tolerance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's profit sensitivity to wider spreads and its break-even point."""
    return execution.compute_cost_sensitivity(
        _load_trades_with_pip_values(spark, data_dir)
    )


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's maximum drawdown from a balance peak and from its initial deposit."""
    runs_df = read_table(spark, data_dir, "test_runs")
    return drawdowns.max_drawdown(load_closings(spark, data_dir), runs_df)


def drawdown_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every drawdown episode with its depth and recovery time."""
    return drawdowns.find_drawdown_episodes(load_closings(spark, data_dir))


def win_loss_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's longest and average winning and losing streaks."""
    return drawdowns.summarize_streaks(load_closings(spark, data_dir))


def daily_equity_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's realized profit and drawdown for every calendar day."""
    return timelines.daily_equity(load_closings(spark, data_dir))


def rolling_year_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's trailing twelve-month performance to reveal strategy decay."""
    return timelines.trailing_performance(load_closings(spark, data_dir))


def reshuffled_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate each run's drawdown under permutations of its trade order."""
    return resampling.simulate_drawdowns(load_closings(spark, data_dir))


def optimal_risk_fraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the fraction of capital risked per trade that would have maximized each account's growth."""
    return sizing.optimal_risk_fraction(load_closings(spark, data_dir))


def run_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each run's profit for significance, correcting for multiple testing across the archive."""
    return significance.compute_run_significance(load_closings(spark, data_dir))


def run_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten runs per market by profit-to-drawdown ratio."""
    runs_df = read_table(spark, data_dir, "test_runs")
    return portfolio.leaderboard(load_closings(spark, data_dir), runs_df)


def archive_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up trade totals by strategy, by market and overall."""
    return portfolio.rollup(
        load_closings(spark, data_dir), read_table(spark, data_dir, "test_runs")
    )


def peak_open_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each strategy's peak concurrent positions and lots."""
    events_df = read_table(spark, data_dir, "order_events")
    return portfolio.peak_exposure(events_df, read_table(spark, data_dir, "test_runs"))


def position_limit_replay(
    spark: SparkSession, data_dir: str, output: OutputPath = None
) -> DataFrame:
    """Summarize each strategy with at most 1, 2 or 5 open positions, and write per-trade decisions."""
    store = ResultStore(spark, output or new_scratch_dir(spark, "position-limits"))
    runs_df = read_table(spark, data_dir, "test_runs")
    candidates_df = position_limits.get_candidate_trades(
        load_trades(spark, data_dir), runs_df
    )
    store.overwrite({"decisions": position_limits.apply_position_limits(candidates_df)})
    return position_limits.summarize_account_results(store.read("decisions"))


def run_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate monthly profits between a strategy's runs that share at least six months."""
    runs_df = read_table(spark, data_dir, "test_runs")
    return portfolio.run_correlations(load_closings(spark, data_dir), runs_df)


def portfolio_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute equal risk contribution weights for each strategy's runs from monthly results."""
    runs_df = read_table(spark, data_dir, "test_runs")
    return allocation.equal_risk_weights(load_closings(spark, data_dir), runs_df)


def strategy_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine backtest, sweep and entry validation results per strategy and market."""
    return portfolio.scorecard(
        load_closings(spark, data_dir),
        sweeps.aggregate_set_statistics(
            load_swept_passes(spark, data_dir), ["profit_sum", "sr"]
        ),
        excursions_at_horizon(
            read_table(spark, data_dir, "tracker_ticks"), DEFAULT_HORIZON
        ),
        read_table(spark, data_dir, "test_runs"),
    )


def ledger_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each run for missing, duplicate and out-of-order events."""
    return audits.audit_ledger_integrity(read_table(spark, data_dir, "order_events"))
