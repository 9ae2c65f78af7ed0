"""Tests for backtest queries on synthetic runs with hand-calculated expected results."""

from datetime import date, datetime, timedelta
from statistics import stdev

from pipmill.queries import backtests
from tests.support.builders import (
    START,
    make_close_events,
    make_event,
    make_run,
    make_path_ticks,
    make_sweep_pass,
)
from tests.support.compare import assert_rows_equal


def hour(offset: int) -> datetime:
    return START + timedelta(hours=offset)


def make_priced_event(
    run_id, event_no, order_no, event_type, lots, price, stop_loss, profit=None
) -> tuple:
    return (
        run_id,
        event_no,
        hour(event_no),
        event_type,
        order_no,
        lots,
        price,
        stop_loss,
        0.0,
        profit,
        None,
    )


ORDERS = {
    "order_events": [
        make_priced_event(1, 1, 1, "buy limit", 0.2, 100, 98),
        make_priced_event(1, 2, 2, "sell", 0.2, 100, 0),
        make_priced_event(1, 3, 1, "buy", 0.2, 100, 98),
        make_priced_event(1, 4, 2, "close", 0.2, 101, 0, -300),
        make_priced_event(1, 5, 3, "buy limit", 0.2, 100, 98),
        make_priced_event(1, 6, 3, "delete", 0.2, 100, 98),
        make_priced_event(1, 7, 1, "t/p", 0.2, 104, 99, 600),
        make_priced_event(1, 8, 4, "sell", 0, 100, 101),
        make_priced_event(1, 9, 4, "t/p", 0, 95, 101, 0),
        make_priced_event(9, 1, 1, "buy", 0.2, 100, 100),
        make_priced_event(9, 2, 1, "close", 0.2, 101, 100, 100),
    ],
    "test_runs": [make_run(1, symbol="EURUSD")],
    "instruments": [("EURUSD", "EUR", "USD", 5, 0.0001, 1500.0)],
}


def test_corrected_measures_use_pip_value_side_and_fill_time(ask):
    expected = [
        (1, 1, "EURUSD", "long", 1500, 2, 4, 2, hour(3), 7200, 14400),
        (1, 2, "EURUSD", "short", 1500, -1, -1, None, hour(2), 0, 7200),
        (1, 4, "EURUSD", "short", 1500, None, 5, 5, hour(8), 0, 3600),
        (9, 1, None, "long", 1000, 0.5, 1, None, hour(1), 0, 3600),
    ]
    assert_rows_equal(ask(backtests.trade_measures_corrected, **ORDERS), expected)


def test_exits_without_initial_risk_are_counted_with_null_r_multiple(ask):
    expected = [
        (1, "t/p", 2, 2 / 3, 600, 2, 3.5, 2, 3.5, 5),
        (1, "close", 1, 1 / 3, -300, 0, None, None, None, None),
        (9, "close", 1, 1, 100, 0, None, None, None, None),
    ]
    assert_rows_equal(ask(backtests.r_multiple_by_exit, **ORDERS), expected)


def test_wait_time_excludes_deleted_pending_orders(ask):
    result_df = ask(backtests.pending_order_fills, **ORDERS)
    assert_rows_equal(result_df, [(1, "buy limit", 2, 1, 1, 0.5, 2, 600)])


def test_net_profit_is_zero_at_break_even_cost(ask):
    expected = [
        (1, 0, 300, 0.5, 2, 0.5),
        (1, 0.5, 0, 0.5, 1, 0.5),
        (1, 1, -300, 0.5, 0.5, 0.5),
        (1, 2, -900, 0, 0, 0.5),
        (1, 4, -2100, 0, 0, 0.5),
    ]
    assert_rows_equal(
        ask(backtests.cost_tolerance, **ORDERS).filter("run_id = 1"), expected
    )


def test_daily_equity_curve_starts_from_zero_and_fills_date_gaps(ask):
    events = [
        make_event(1, 1, "close", -10.0, time=datetime(2021, 1, 1)),
        *[make_event(2, 2, "close", 4.0, time=datetime(2021, 1, 1, 12))] * 2,
        make_event(3, 3, "close", 999.0, time=datetime(2021, 1, 2)),
        make_event(4, 3, "close", 20.0, time=datetime(2021, 1, 3, 23, 59)),
        make_event(5, 4, "close", -5.0, time=datetime(2021, 1, 4)),
        make_event(6, 5, "buy", time=datetime(2021, 1, 9)),
    ]
    daily_metrics = [(2, -6, -6, 6), (0, 0, -6, 6), (1, 20, 14, 0), (1, -5, 9, 5)]
    expected = [
        (1, date(2021, 1, day), *row) for day, row in enumerate(daily_metrics, 1)
    ]
    assert_rows_equal(ask(backtests.daily_equity_curve, order_events=events), expected)


def test_rolling_year_uses_trailing_twelve_month_window(ask):
    profits = {
        datetime(2020, 1, 1): -10.0,
        datetime(2020, 2, 1): 30.0,
        datetime(2021, 1, 1): 6.0,
    }
    events = [
        make_event(n, n, "close", profits[time], time=time)
        for n, time in enumerate(profits)
    ]
    monthly_df = ask(backtests.rolling_year_performance, order_events=events).drop(
        "run_id"
    )
    expected = [
        ("2020-01", -10, 1, 1, -10, 0, None),
        ("2020-02", 30, 2, 2, 20, 3, 10 / stdev([-10, 30])),
        ("2020-12", 0, 12, 2, 20, 3, 20 / 12 / stdev([-10, 30] + [0] * 10)),
        ("2021-01", 6, 12, 2, 36, None, 3 / stdev([30, 6] + [0] * 10)),
    ]
    actual = sorted(monthly_df.collect())
    assert_rows_equal([*actual[:2], *actual[11:]], expected)


def test_leaderboard_breaks_ties_by_run_id_and_requires_drawdown(ask):
    profits_by_run = {
        run_id: [-10, 10 + run_id // 2 * 10] for run_id in range(1, 13)
    } | {20: [500], 99: [-1, 500]}
    events = [
        row
        for run_id, profits in profits_by_run.items()
        for row in make_close_events(profits, run_id)
    ]
    runs = [make_run(run_id) for run_id in profits_by_run if run_id != 99]
    leaderboard_df = ask(backtests.run_leaderboard, order_events=events, test_runs=runs)
    expected = [
        ("USDJPY", "H1", rank, run_id, "S", 2, run_id // 2 * 10, 10, run_id // 2)
        for rank, run_id in enumerate([12, 10, 11, 8, 9, 6, 7, 4, 5, 2], 1)
    ]
    assert_rows_equal(leaderboard_df, expected)


def test_rollup_does_not_count_break_even_as_win_or_profitable_run(ask):
    events = (
        make_close_events([10, -4, 0], 1)
        + make_close_events([0], 2)
        + make_close_events([4, -4], 3)
        + make_close_events([7], 9)
    )
    runs = [
        make_run(1, "A"),
        make_run(2, "A", "EURUSD"),
        make_run(3, "B", timeframe="M5"),
    ]
    run1_metrics = (1, 1, 3, 6, 0.5, 2.5)
    run2_metrics = (1, 0, 1, 0, None, None)
    run3_metrics = (1, 0, 2, 0, 0.5, 1)
    expected = [
        ("strategy_symbol", "A", "USDJPY", "*", *run1_metrics),
        ("strategy_symbol", "A", "EURUSD", "*", *run2_metrics),
        ("strategy_symbol", "B", "USDJPY", "*", *run3_metrics),
        ("strategy", "A", "*", "*", 2, 1, 4, 6, 0.5, 2.5),
        ("strategy", "B", "*", "*", *run3_metrics),
        ("market", "*", "USDJPY", "H1", *run1_metrics),
        ("market", "*", "EURUSD", "H1", *run2_metrics),
        ("market", "*", "USDJPY", "M5", *run3_metrics),
        ("symbol", "*", "USDJPY", "*", 2, 1, 5, 6, 0.5, 1.75),
        ("symbol", "*", "EURUSD", "*", *run2_metrics),
        ("all", "*", "*", "*", 3, 1, 6, 6, 0.5, 1.75),
    ]
    assert_rows_equal(
        ask(backtests.archive_rollup, order_events=events, test_runs=runs), expected
    )


def test_open_exposure_treats_close_time_as_exclusive(ask):
    events = [
        make_event(1, 1, "buy", lots=1.0),
        make_event(3, 1, "close", 1.0),
        make_event(3, 1, "sell", run_id=2, lots=0.5),
        make_event(5, 2, "buy", run_id=2, lots=0.2),
        make_event(6, 2, "close", 1.0, run_id=2),
        make_event(7, 3, "buy", run_id=2, lots=9.0),
        make_event(8, 3, "close", 1.0, run_id=2, time=hour(7)),
        make_event(9, 4, "buy", run_id=2),
        make_event(10, 5, "buy limit", run_id=2),
    ]
    runs = [make_run(1), make_run(2, symbol="EURUSD")]
    result_df = ask(backtests.peak_open_exposure, order_events=events, test_runs=runs)
    assert_rows_equal(result_df, [("S", 4, 2, hour(5), 1)])


def test_correlations_require_same_strategy_and_six_overlapping_months(ask):
    base_profits = [1, -2, 3, -4, 5, -6]
    profits_by_run = {
        1: [*base_profits, 70],
        2: [2 * p for p in base_profits],
        3: [-1] * 6,
        4: base_profits[:5],
        5: base_profits,
    }
    events = [
        make_event(
            month,
            month,
            "close",
            float(profit),
            run_id=run_id,
            time=datetime(2021, month, 1),
        )
        for run_id, profits in profits_by_run.items()
        for month, profit in enumerate(profits, 1)
    ]
    runs = [
        make_run(run_id, "Other" if run_id == 5 else "S", f"PAIR{run_id}")
        for run_id in profits_by_run
    ]
    expected = [(1, 2, "S", 6, 1, 3), (1, 3, "S", 6, None, 3), (2, 3, "S", 6, None, 3)]
    assert_rows_equal(
        ask(backtests.run_correlations, order_events=events, test_runs=runs), expected
    )


def test_scorecard_returns_null_for_missing_metrics(ask):
    result_df = ask(
        backtests.strategy_scorecard,
        order_events=make_close_events([10, -4]),
        tracker_ticks=make_path_ticks(2, 1, [-2, 6] + [0] * 8)
        + make_path_ticks(2, 2, [50] * 9),
        test_runs=[make_run(1), make_run(2, "V")],
        sweep_passes=[
            make_sweep_pass(0, 1, "a=1", 1),
            make_sweep_pass(1, 1, "a=1", 3),
            make_sweep_pass(0, 2, "a=2", 0),
        ],
        set_files=[("S.set", "a,F=1")],
    )
    expected = [
        ("S", "USDJPY", "H1", 2, 6, 2, 0.5, 2**0.5, None, None),
        ("V", "USDJPY", "H1", None, None, None, None, None, 1, 3),
    ]
    assert_rows_equal(result_df, expected)


def test_integrity_audit_counts_each_violation_type(ask):
    events = [
        make_event(1, 1, "buy"),
        *[make_event(2, 1, "close", 5.0, 105.0)] * 2,
        make_event(3, 2, "close", 1.0, 106.004, time=hour(1)),
        make_event(4, 3, "sell stop"),
        make_event(5, 3, "delete", time=hour(4)),
        make_event(6, 4, "Buy"),
        make_event(7, 5, "buy"),
        make_event(8, 5, "close", 1.0, 107.02),
    ]
    result_df = ask(backtests.ledger_integrity_audit, order_events=events)
    assert_rows_equal(result_df, [(1, 8, 1, 1, 2, 1, 1)])
