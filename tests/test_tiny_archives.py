"""Jobs, streams and models handle archives with empty tables or constant values."""

import pytest

from pipmill.queries import archive, backtests, entries, live, parameters
from tests.support import builders


@pytest.fixture(scope="module")
def empty_archive(spark, tmp_path_factory) -> str:
    return builders.write_archive(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def uniform_archive(spark, tmp_path_factory) -> str:
    """Write an archive with zero-variance results.

    It has eight trades with equal profit, eight identical tick paths, and two parameter sets
    with equal profit across five periods.
    """
    return builders.write_archive(
        tmp_path_factory.mktemp("uniform"),
        test_runs=[(1, "backtest", "S", "USDJPY", "H1", builders.END, None)],
        set_files=[("S.set", "a,F=1")],
        order_events=builders.make_close_events([5] * 8),
        tracker_ticks=[
            tick
            for n in range(8)
            for tick in builders.make_path_ticks(1, n, [5.0] * 12)
        ],
        sweep_passes=[
            builders.make_sweep_pass(period, a, f"a={a}", 5)
            for period in range(5)
            for a in (1, 2)
        ],
    )


@pytest.mark.parametrize(
    "query",
    [
        archive.backtest_version_diff,
        backtests.portfolio_allocation,
        backtests.run_significance,
        entries.edge_matrix,
        entries.signal_families,
        parameters.sweep_summary,
        live.stream_drawdown_alerts,
    ],
)
def test_empty_archive_returns_empty_result(spark, empty_archive, query):
    assert query(spark, empty_archive).isEmpty()
