"""Tests for risk parity weights, checked against the full covariance matrix."""

from collections import defaultdict
from datetime import datetime

import numpy as np
import pytest

from pipmill.queries.backtests import portfolio_allocation
from pipmill.session import GROUP_ROWS_KEY
from tests.support.builders import make_event, make_run, load, write_archive
from tests.support.compare import assert_rows_equal, select


def make_monthly_closings(run_id: int, profits: dict[int, float]) -> list[tuple]:
    """Build one close event per month from profits keyed by month offset from January 2020."""
    return [
        make_event(
            n,
            n,
            "close",
            float(p),
            run_id=run_id,
            time=datetime(2020 + n // 12, n % 12 + 1, 9),
        )
        for n, p in profits.items()
    ]


def assert_equal_risks(spark, data_dir: str) -> None:
    strategy_by_run = {
        run["run_id"]: run["strategy"] for run in load(data_dir, "test_runs")
    }
    profits_by_strategy = defaultdict(dict)
    columns = "run_id, year(month) * 12 + month(month), month_profit"
    for run_id, month, profit in select(data_dir, "monthly_profits", columns):
        if run_id in strategy_by_run:
            profits_by_strategy[strategy_by_run[run_id]][run_id, month] = profit
    allocations = {
        row.run_id: row for row in portfolio_allocation(spark, data_dir).collect()
    }
    assert allocations
    for profits in profits_by_strategy.values():
        run_ids, months = zip(*profits, strict=True)
        month_range = range(min(months), max(months) + 1)
        series = {
            run: [profits.get((run, month), 0) for month in month_range]
            for run in set(run_ids)
        }
        rows = [
            allocations.pop(run)
            for run, values in series.items()
            if np.ptp(values) > 1e-6
        ]
        if not rows:
            continue
        profit_matrix = np.array([series[row.run_id] for row in rows])
        covariance = np.cov(profit_matrix) * (0.9 + 0.1 * np.eye(len(rows)))
        weights = np.array([row.weight for row in rows])
        risk_contributions = weights * (covariance @ weights)
        assert weights.min() > 0 and weights.sum() == pytest.approx(1)
        assert risk_contributions == pytest.approx(risk_contributions.mean(), rel=1e-9)
        for row, values in zip(rows, profit_matrix, strict=True):
            expected = (
                len(month_range),
                values.mean(),
                values.std(ddof=1),
                risk_contributions.sum() ** 0.5,
            )
            actual = (row.n_months, row.month_mean, row.month_std, row.portfolio_std)
            assert actual == pytest.approx(expected)
    assert not allocations


def test_sample_runs_have_equal_risk_contributions(spark, sample_archive):
    assert_equal_risks(spark, sample_archive)


@pytest.mark.parametrize("largest_group", ["100000", "50"])
def test_risk_parity_with_more_runs_than_months_in_one_or_many_tasks(
    spark, configure, tmp_path, largest_group
):
    configure(
        {
            GROUP_ROWS_KEY: largest_group,
            "spark.sql.execution.arrow.maxRecordsPerBatch": "70",
        }
    )
    rng = np.random.default_rng(5)
    trend = rng.normal(size=8)
    profits = (
        rng.choice([1, 1, -1], (400, 1)) * trend + rng.normal(size=(400, 8)) / 5
    ) * 99
    events = [
        row
        for run, series in enumerate(profits)
        for row in make_monthly_closings(run, dict(enumerate(series)))
    ]
    runs = [make_run(run, "big" if run > 9 else "small") for run in range(400)]
    assert_equal_risks(
        spark, write_archive(tmp_path, order_events=events, test_runs=runs)
    )


def test_zero_variance_run_extends_month_range_but_gets_no_weight(ask):
    events = (
        make_monthly_closings(1, {0: 8})
        + make_monthly_closings(2, {3: 0})
        + make_monthly_closings(3, {5: 7})
        + make_monthly_closings(4, {9: 1})
    )
    runs = [make_run(1), make_run(2, symbol="EURUSD"), make_run(3, "one month")]
    weights_df = ask(portfolio_allocation, order_events=events * 2, test_runs=runs)
    assert_rows_equal(weights_df, [(1, "S", 4, 2.0, 4.0, 1.0, 4.0)])
