"""Test that models match baseline performance on holdout data, avoid target leakage, and recover
known patterns in synthetic data."""

import itertools
from pathlib import Path
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from pipmill.models import forecast, outcomes, proposals
from pipmill.operators import sweeps
from pipmill.queries import inputs
from pipmill.sources.set_files import get_swept_names
from pipmill.sources.tables import read_table
from tests.support import builders
from tests.support.compare import assert_rows_equal, connect_duckdb, select

ORDER_KEY = ["run_id", "order_no"]


def run_sql(data_dir: str, statement: str) -> pd.DataFrame:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(statement).df()


def split(pdf: pd.DataFrame, order_by: list[str]) -> tuple[pd.DataFrame, pd.DataFrame]:
    pdf = pdf.sort_values(order_by, ascending=False)
    by_run = pdf.groupby("run_id")
    is_holdout = by_run.cumcount() < by_run["order_no"].transform("size") // 4
    return pdf[~is_holdout], pdf[is_holdout]


def auc(labels: pd.Series, scores: pd.Series) -> float:
    margins = scores[labels == 1].to_numpy()[:, None] - scores[labels == 0].to_numpy()
    return (np.sign(margins).mean() + 1) / 2


def test_early_outcome_model(spark, sample_archive, tmp_path):
    orders_pdf = run_sql(
        sample_archive,
        "SELECT run_id, order_no, min(tick_epoch) AS entry, avg(pl) FILTER (shift = 4) AS early, "
        "(avg(pl) FILTER (shift = 12) > 0)::DOUBLE AS label FROM tracker_ticks GROUP BY ALL",
    )
    train_pdf, holdout_pdf = split(orders_pdf.dropna(), ["entry", "order_no"])
    ticks_df = read_table(spark, sample_archive, "tracker_ticks")
    store = outcomes.train_early_outcome(ticks_df, str(tmp_path))
    scores_df = store.read("scores")
    metrics = store.read("quality").first()
    scored_pdf = holdout_pdf.merge(scores_df.toPandas(), on=[*ORDER_KEY, "label"])

    assert len(scored_pdf) == len(holdout_pdf) == scores_df.count() >= 500
    assert (
        auc(scored_pdf.label, scored_pdf.probability)
        >= auc(scored_pdf.label, scored_pdf.early) - 0.02
    )
    assert metrics.auc == pytest.approx(
        auc(scored_pdf.label, scored_pdf.probability), abs=1e-3
    )
    expected_mse = np.mean((scored_pdf.label - scored_pdf.probability) ** 2)
    assert metrics.mean_squared_error == pytest.approx(expected_mse)
    assert metrics.mean_squared_error < np.mean(
        (scored_pdf.label - train_pdf.label.mean()) ** 2
    )
    assert Path(metrics.model_path).is_dir()

    is_future_holdout_tick = F.col("label").isNotNull() & (F.col("shift") > 4)
    perturbed_df = ticks_df.join(scores_df, ORDER_KEY, "left").withColumn(
        "pl", F.when(is_future_holdout_tick, -7 * F.col("pl")).otherwise(F.col("pl"))
    )
    rescored_df = outcomes.train_early_outcome(perturbed_df, str(tmp_path)).read(
        "scores"
    )
    assert_rows_equal(rescored_df.drop("label"), scores_df.drop("label"))


def test_trade_filter_model(spark, sample_archive, tmp_path):
    trades_pdf = run_sql(
        sample_archive,
        "SELECT run_id, order_no, max(event_no) AS last, "
        "hour(arg_min(event_time, event_no)) AS hour, "
        "(arg_max(profit, event_no) > 0)::INTEGER AS label FROM order_events "
        "GROUP BY ALL HAVING arg_max(profit, event_no) <> 0",
    )
    train_pdf, holdout_pdf = split(trades_pdf, ["last"])
    trades_df = inputs.load_trades(spark, sample_archive)
    runs_df = read_table(spark, sample_archive, "test_runs")
    scores_df = outcomes.train_trade_filter(trades_df, runs_df, str(tmp_path)).read(
        "scores"
    )
    scored_pdf = holdout_pdf.merge(scores_df.toPandas(), on=[*ORDER_KEY, "label"])
    hourly_baseline = scored_pdf.hour.map(
        train_pdf.groupby("hour").label.mean()
    ).fillna(0.5)

    assert len(scored_pdf) == len(holdout_pdf) == scores_df.count() >= 500
    assert scored_pdf.probability.between(0, 1).all()
    assert (
        auc(scored_pdf.label, scored_pdf.probability)
        >= auc(scored_pdf.label, hourly_baseline) - 0.03
    )

    factor = F.when(F.col("label").isNull(), 1).otherwise(-3)
    perturbed_df = trades_df.join(scores_df, ORDER_KEY, "left").withColumns(
        {name: F.col(name) * factor for name in ("profit", "balance", "close_price")}
    )
    rescored_df = outcomes.train_trade_filter(
        perturbed_df, runs_df, str(tmp_path)
    ).read("scores")
    assert_rows_equal(rescored_df.drop("label"), scores_df.drop("label"))


def test_next_period_model(spark, sample_archive, tmp_path):
    passes_df = inputs.load_swept_passes(spark, sample_archive)
    store = forecast.train_next_period(passes_df, str(tmp_path))
    scores_df = store.read("scores")
    metrics = store.read("quality").first()

    history, holdout_dates = {}, {}
    for *sweep_key, day, values, profit, period_no in sorted(
        select(sample_archive, "period_profits")
    ):
        history.setdefault((*sweep_key, *values), []).append((day, profit))
        holdout_dates[*sweep_key] = day if period_no >= 3 else None
    expected = []
    param_sets = select(
        sample_archive,
        "sweep_summary",
        "strategy, symbol, timeframe, idx, param_values",
    )
    for *sweep_key, idx, values in param_sets:
        *prior_periods, (day, profit) = history[*sweep_key, *values]
        if day == holdout_dates[*sweep_key]:
            baseline = float(np.mean([amount for _, amount in prior_periods] or 0))
            expected.append((*sweep_key, day, idx, values, profit, baseline))
    assert_rows_equal(scores_df.drop("predicted_profit"), expected)
    assert metrics.n_held_out == len(expected) >= 200
    assert metrics.rmse <= 1.05 * metrics.baseline_rmse

    join_keys = scores_df.columns[:4]
    holdout_factors_df = scores_df.select(
        *join_keys, F.lit(-9).alias("factor")
    ).distinct()
    perturbed_df = passes_df.join(holdout_factors_df, join_keys, "left").withColumn(
        "profit", F.col("profit") * F.coalesce("factor", F.lit(1))
    )
    rescored_df = forecast.train_next_period(perturbed_df, str(tmp_path)).read("scores")
    assert_rows_equal(
        rescored_df.drop("actual_profit"), scores_df.drop("actual_profit")
    )


def test_proposals_find_untested_optimum_and_extrapolate_linear_trend(spark):
    quadratic_passes = [
        builders.make_sweep_pass(
            0, n, f"a={a}; b={b}", 5000 - 30 * (a - 6) ** 2 - 900 * (b - 1.5) ** 2
        )
        for n, (a, b) in enumerate(
            itertools.product(range(2, 12, 2), (0.5, 1, 1.5, 2, 2.5))
        )
        if (a, b) != (6, 1.5)
    ]
    linear_passes = [
        builders.make_sweep_pass(0, a, f"a={a}", 100 * a, strategy="Slope")
        for a in (1, 2, 3, 4)
    ]
    single_pass = [builders.make_sweep_pass(0, 1, "a=1", 5, strategy="Lone")]
    files = [("S.set", "a,F=1\nb,F=1"), ("Slope.set", "a,F=1"), ("Lone.set", "a,F=1")]
    passes_df = sweeps.get_swept_passes(
        builders.make_df(
            spark, "sweep_passes", quadratic_passes + linear_passes + single_pass
        ),
        get_swept_names(builders.make_df(spark, "set_files", files)),
    )
    actual = {
        (row.strategy, row.place): row
        for row in proposals.propose_sets(passes_df).collect()
    }

    assert sorted(actual) == [
        ("S", 1),
        ("S", 2),
        ("S", 3),
        ("S", 4),
        ("S", 5),
        ("Slope", 1),
    ]
    assert (actual["S", 1].param_values, actual["S", 1].move) == ([6, 1.5], "fill")
    assert actual["S", 1].predicted_profit == pytest.approx(5000, rel=0.01)
    assert actual["S", 1].r_squared > 0.99
    assert (actual["Slope", 1].param_values, actual["Slope", 1].move) == ([5], "extend")


def test_proposals_fit_saddle_interaction_with_seven_parameters(spark):
    grid = itertools.product(*[(1, 2, 3)] * 2, *[(1, 2)] * 5)
    passes = [
        builders.make_sweep_pass(0, n, text, 300 * (values[0] - 2) * (values[1] - 2))
        for n, values in enumerate(grid)
        for text in ["; ".join(map("{}={}".format, "abcdefg", values))]
    ]
    files = [("S.set", "\n".join(f"{name},F=1" for name in "abcdefg"))]
    passes_df = sweeps.get_swept_passes(
        builders.make_df(spark, "sweep_passes", passes),
        get_swept_names(builders.make_df(spark, "set_files", files)),
    )
    best = proposals.propose_sets(passes_df, places=1).first()
    assert best.r_squared > 0.99 and best.predicted_profit == pytest.approx(
        600, rel=0.01
    )
