"""Predict the probability that an order is profitable from features available at or near entry.

Both models train on the first three quarters of every run and are evaluated on the rest.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pipmill.keys import RUN_ID_KEYS, Keys
from pipmill.models.training import (
    feature_vector,
    train_classifier,
    with_group_effect,
    with_holdout,
)
from pipmill.plans.joins import lookup_join
from pipmill.plans.staging import materialize
from pipmill.sinks.store import ResultStore


def train_early_outcome(
    ticks: DataFrame,
    output: str,
    run: Keys = RUN_ID_KEYS,
    feature_shift: int = 4,
    label_shift: int = 12,
) -> ResultStore:
    """Train on order paths up to ``feature_shift`` to predict profitability at ``label_shift``.

    The probability that a random walk keeps its sign depends on its distance from 0 relative to
    the remaining volatility, so profits are scaled by their run's RMS subsequent move. The mean
    drift per run and per entry hour, and the path's own range, refine the estimate.
    """
    shift, pl = F.col("shift"), F.col("pl")
    early_pl, late_pl = F.col("early"), F.col("late")
    orders = ticks.groupBy(*run, "order_no").agg(
        F.min("tick_epoch").alias("entry_epoch"),
        F.avg(F.when(shift == feature_shift, pl)).alias("early"),
        F.avg(F.when(shift == label_shift, pl)).alias("late"),
        F.max(F.when(shift <= feature_shift, pl)).alias("mfe"),
        F.min(F.when(shift <= feature_shift, pl)).alias("mae"),
    )
    orders = orders.dropna(subset=["early", "late"])
    orders = materialize(with_holdout(orders, run, ["entry_epoch", "order_no"]))
    scales = (
        orders.filter(~F.col("held_out"))
        .groupBy(*run)
        .agg(F.sqrt(F.avg((late_pl - early_pl) ** 2)).alias("scale"))
    )

    def normalize(amount: Column) -> Column:
        return F.asinh(F.coalesce(F.try_divide(amount, "scale"), amount))

    examples = lookup_join(orders, scales, run).withColumns(
        {
            "hour": F.pmod(F.floor(F.col("entry_epoch") / 3600), 24),
            "drift": normalize(late_pl - early_pl),
        }
    )
    examples = with_group_effect(examples, run, F.col("drift"), "run_drift", 30)
    examples = with_group_effect(examples, ["hour"], F.col("drift"), "hour_drift", 100)
    features = feature_vector(
        normalize(early_pl),
        normalize(F.col("mfe") + F.col("mae") - early_pl),
        F.col("run_drift"),
        F.col("hour_drift"),
    )
    labelled = examples.withColumns(
        {"label": (late_pl > 0).cast("int"), "features": features}
    )
    return train_classifier(labelled, [*run, "order_no"], output)


def train_trade_filter(ledger: DataFrame, runs: DataFrame, output: str) -> ResultStore:
    """Train a win/loss classifier on each trade's first event and the history of similar trades."""
    price = F.col("open_price")

    def distance_to(level_col: str) -> Column:
        return F.when(F.col(level_col) != 0, F.abs(F.col(level_col) - price))

    stop_distance = distance_to("stop_loss")
    target_distance = distance_to("take_profit")
    trades = ledger.filter(F.col("profit") != 0).select(
        "run_id",
        "order_no",
        "close_event_no",
        (F.col("profit") > 0).cast("int").alias("label"),
        F.hour("open_time").alias("hour"),
        "is_long",
        stop_distance.isNull().alias("lacks_stop"),
        target_distance.isNull().alias("lacks_target"),
        (stop_distance == 0).alias("stop_at_entry"),
        # This ratio is the probability that a driftless random walk hits the target before the stop.
        (F.try_divide(stop_distance, stop_distance + target_distance) - 0.5).alias(
            "room"
        ),
    )
    split_trades = with_holdout(trades, RUN_ID_KEYS, ["close_event_no"])
    examples = materialize(
        lookup_join(
            split_trades, runs.select("run_id", "strategy"), RUN_ID_KEYS, "left"
        )
    )
    base_rate = examples.filter(~F.col("held_out")).agg(F.avg("label")).first()[0]
    residual = F.col("label") - F.lit(base_rate)
    examples = with_group_effect(examples, ["hour"], residual, "hour_effect", 20)
    examples = with_group_effect(
        examples, ["strategy"], residual, "strategy_effect", 100
    )
    feature_cols = (
        "hour_effect",
        "strategy_effect",
        "is_long",
        "lacks_stop",
        "lacks_target",
        "stop_at_entry",
        "room",
    )
    assembled = examples.withColumn(
        "features", feature_vector(*[F.col(name) for name in feature_cols])
    )
    return train_classifier(assembled, ["run_id", "order_no"], output)
