"""Check per-run t-tests against closed forms and a reference Benjamini-Hochberg correction."""

from math import atan, cos, pi, sin, sqrt

import pytest
from pyspark.sql import functions as F

from pipmill.functions.statistics import student_t_sf
from pipmill.queries.backtests import run_significance
from tests.support.builders import make_close_events
from tests.support.compare import assert_rows_equal, select


def exact_t_tail_probability(t: float, dof: int) -> float:
    """Return P(T > t) using the finite trigonometric series for integer degrees of freedom."""
    angle, is_odd = atan(t / sqrt(dof)), dof % 2
    term, series = cos(angle) ** is_odd, 0.0
    for power in range(is_odd, dof - 1, 2):
        series += term
        term *= cos(angle) ** 2 * (power + 1) / (power + 2)
    central_prob = (
        (angle + sin(angle) * series) * 2 / pi if is_odd else sin(angle) * series
    )
    return (1 - central_prob) / 2


def test_student_t_sf_is_accurate_near_zero_and_at_extremes(spark):
    cases = [
        (t, n)
        for t in (-40.0, -1.0, 0.0, 1e-7, 0.999, 2.5, 1e9)
        for n in (1, 2, 7, 20000)
    ]
    df = spark.createDataFrame(cases, "t double, n long")
    df = df.withColumn("p", student_t_sf(F.col("t"), F.col("n")))
    assert_rows_equal(df, [(*case, exact_t_tail_probability(*case)) for case in cases])


def test_applies_multiple_testing_correction_across_all_runs(spark, data_dir):
    profits_by_run = {}
    for run_id, profit in select(data_dir, "closings", "run_id, profit"):
        profits_by_run.setdefault(run_id, []).append(profit)
    rows = run_significance(spark, data_dir).collect()
    p_values = sorted(row.p_value for row in rows if row.p_value is not None)
    assert p_values and len(rows) == len(profits_by_run)
    for row in rows:
        profits = profits_by_run[row.run_id]
        n, mean = len(profits), sum(profits) / len(profits)
        expected = (None, None, None, False)
        if len(set(profits)) > 1:
            t = mean / sqrt(
                sum((profit - mean) ** 2 for profit in profits) / (n - 1) / n
            )
            q = min(
                len(p_values) * p / rank
                for rank, p in enumerate(p_values, 1)
                if p >= row.p_value
            )
            expected = (t, exact_t_tail_probability(t, n - 1), q, q <= 0.1)
        assert_rows_equal([row], [(row.run_id, n, mean, *expected)])


def test_tied_runs_share_q_value_and_zero_variance_runs_are_excluded(ask):
    profits_by_run = {1: [99, 101], 2: [99, 101], 3: [-1, 1], 4: [0.1] * 3, 5: [7]}
    events = [
        row
        for run_id, profits in profits_by_run.items()
        for row in make_close_events(profits, run_id)
    ]
    actual = {
        row.run_id: row
        for row in ask(run_significance, order_events=events * 2).collect()
    }
    tied_q = 1.5 * exact_t_tail_probability(100, 1)
    assert [actual[run].q_value for run in profits_by_run] == pytest.approx(
        [tied_q, tied_q, 0.5, None, None]
    )
    assert [run for run in profits_by_run if actual[run].significant] == [1, 2]
