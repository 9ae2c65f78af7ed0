"""Test ledger and drawdown operators against hand-calculated results, including a six-order run."""

from datetime import datetime

import pytest

from pipmill.operators import drawdowns, ledger
from tests.support import builders
from tests.support.compare import assert_rows_equal

# Events for a synthetic run: time, type, order, lots, price, stop, target, profit, balance.
EVENTS = [
    ("2021-12-30 09:00", "buy", 1, 0.1, 115.00, 114.5, 116.0, None, None),
    ("2021-12-30 10:00", "modify", 1, 0.1, 115.00, 114.8, 116.0, None, None),
    ("2021-12-30 11:00", "sell", 2, 0.2, 115.20, 115.6, 114.0, None, None),
    ("2021-12-30 17:00", "s/l", 2, 0.2, 115.60, 115.6, 114.0, -8000, 92000),
    ("2021-12-31 09:00", "buy stop", 3, 0.1, 116.50, 116.0, 0, None, None),
    ("2021-12-31 12:00", "delete", 3, 0.1, 116.50, 116.0, 0, None, None),
    ("2022-01-03 09:30", "t/p", 1, 0.1, 116.00, 114.8, 116.0, 10000, 102000),
    ("2022-01-04 09:00", "buy limit", 4, 0.1, 115.50, 115.0, 0, None, None),
    ("2022-01-04 10:00", "buy", 4, 0.1, 115.50, 115.0, 0, None, None),
    ("2022-01-04 15:00", "close", 4, 0.1, 115.75, 115.0, 0, 2500, 104500),
    ("2022-01-05 11:00", "sell", 5, 0.1, 116.00, 116.0, 0, None, None),
    ("2022-01-05 12:00", "close", 5, 0.1, 116.00, 116.0, 0, 0, 104500),
    ("2022-02-01 09:00", "buy", 6, 0.1, 115.00, 0, 0, None, None),
]


@pytest.fixture(scope="module")
def events(spark):
    rows = [
        (1, n, datetime.fromisoformat(t), *rest)
        for n, (t, *rest) in enumerate(EVENTS, 1)
    ]
    return builders.make_df(spark, "order_events", rows[::-1] + rows[:4])


def make_closings_df(spark, profits):
    return ledger.get_closing_events(
        builders.make_df(spark, "order_events", builders.make_close_events(profits))
    )


def test_trade_table(events):
    columns = "order_no n_modify filled pips risk price_move r win hold_seconds balance".split()
    expected = [
        (1, 1, 1, 100, 0.5, 1, 2, 1, 347400, 102000),
        (2, 0, 1, -40, 0.4, -0.4, -1, 0, 21600, 92000),
        (3, 0, 0, 0, 0.5, 0, 0, None, 10800, 92000),
        (4, 0, 1, 25, 0.5, -0.25, -0.5, 1, 21600, 104500),
        (5, 0, 1, 0, 0, 0, None, None, 3600, 104500),
        (6, 0, 1, 0, 115, 0, 0, None, 0, 0),
    ]
    assert_rows_equal(ledger.build_trade_table(events).select(*columns), expected)


def test_pip_value_and_pending_order_direction_are_configurable(events):
    trades_df = ledger.with_measures(
        ledger.build_trades(events), pip_value=500, direction="prefix"
    )
    assert_rows_equal(trades_df.filter("order_no = 4").select("pips", "r"), [(50, 0.5)])


def test_streaks_prefer_earliest_on_ties_and_ignore_zero_profits(spark):
    streaks_df = drawdowns.summarize_streaks(
        make_closings_df(spark, [1, 0, 2, -5, 30, 40, -6])
    )
    assert_rows_equal(streaks_df, [(1, 2, 3, 1, -5, 2, 1)])


def test_drawdown_recovery_is_detected_with_fractional_profits(spark):
    episodes_df = drawdowns.find_drawdown_episodes(
        make_closings_df(spark, [-0.1, -0.2, 0.3, -1])
    )
    actual_df = episodes_df.selectExpr(
        "episode_no", "n_trades", "depth", "recovery_time IS NOT NULL"
    )
    assert_rows_equal(actual_df, [(1, 2, 0.3, True), (2, 1, 1, False)])
