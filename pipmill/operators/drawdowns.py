"""Drawdown and streak metrics, which depend on the order of a run's closing events.

Runs can be arbitrarily long, so no metric puts all of a run's events in one window partition.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pipmill.functions.statistics import round_money
from pipmill.keys import RUN_ID_KEYS, Keys
from pipmill.plans import scans
from pipmill.plans.joins import lookup_join
from pipmill.plans.staging import materialize

# Drawdown alert thresholds, as percentages of the peak balance.
ALERT_LEVELS = (5, 10, 20)


def max_drawdown(
    closings: DataFrame, deposits: DataFrame, run_keys: Keys = RUN_ID_KEYS
) -> DataFrame:
    """Compute each run's maximum drawdown from a peak and absolute drawdown below the deposit.

    ``deposits`` holds the ``initial_deposit`` of the runs that have one. Only closed balances are
    used, so the result can be smaller than a drawdown that includes open positions.
    """
    balance = F.col("balance")
    deposit = F.col("initial_deposit")
    balances = closings.filter(balance.isNotNull()).select(
        *run_keys, "event_no", "balance"
    )
    with_peak = scans.scan_by_sequence(
        balances, run_keys, "event_no", best_balance=scans.running_max(balance)
    )
    peak = F.greatest("best_balance", deposit)
    trough = F.min(
        F.struct((balance - peak).alias("change"), "event_no", peak.alias("peak"))
    )
    drawdown = F.abs(trough["change"])
    shortfall = F.max(deposit - balance)
    return (
        lookup_join(with_peak, deposits.select(*run_keys, deposit), run_keys, "left")
        .groupBy(*run_keys)
        .agg(
            drawdown.alias("max_drawdown"),
            F.when(trough["peak"] > 0, drawdown / trough["peak"]).alias(
                "max_drawdown_ratio"
            ),
            trough["event_no"].alias("trough_event_no"),
            F.when(shortfall < 0, 0.0).otherwise(shortfall).alias("abs_drawdown"),
        )
    )


def find_first_breaches(
    events: DataFrame,
    run_keys: Keys = RUN_ID_KEYS,
    thresholds: Sequence[int] = ALERT_LEVELS,
) -> DataFrame:
    """Return the first event in each run whose drawdown reaches each ``level_pct`` threshold."""
    balance, peak = F.col("balance"), F.col("peak")
    balances = events.filter(balance.isNotNull()).select(
        *run_keys, "event_no", "event_time", balance
    )
    breaches = (
        scans.scan_by_sequence(
            balances.distinct(), run_keys, "event_no", peak=scans.running_max(balance)
        )
        .withColumn("level_pct", F.explode(F.lit(list(thresholds))))
        .filter((peak > 0) & (100 * (peak - balance) >= F.col("level_pct") * peak))
    )
    return keep_earliest_breaches(breaches, run_keys)


def keep_earliest_breaches(
    breaches: DataFrame, run_keys: Keys = RUN_ID_KEYS
) -> DataFrame:
    """Deduplicate breaches by run and threshold, keeping the lowest ``event_no``."""
    return breaches.groupBy(*run_keys, "level_pct").agg(
        F.min("event_no").alias("event_no"),
        *[
            F.min_by(name, "event_no").alias(name)
            for name in ("event_time", "balance", "peak")
        ],
    )


def summarize_profit_curves(
    closings: DataFrame, run_keys: Keys = RUN_ID_KEYS
) -> DataFrame:
    """Return trade count, net profit and maximum drawdown of each run's profit curve, starting at 0."""
    chunked = scans.chunk_by_sequence(closings, "event_no")
    segments = summarize_curve_segments(
        chunked, [*run_keys, scans.CHUNK_COLUMN], "event_no"
    )
    return merge_curve_segments(segments, run_keys, [scans.CHUNK_COLUMN]).select(
        *run_keys,
        "n_trades",
        F.col("gain").alias("net_profit"),
        F.col("fall").alias("max_fall"),
    )


def summarize_curve_segments(
    profits: DataFrame, segment_keys: Keys, order_by: str
) -> DataFrame:
    """Summarize the cumulative ``profit`` of each bounded-size segment, sorted by ``order_by``."""
    running_window = scans.cumulative_window(segment_keys, [order_by])
    return (
        profits.withColumn("level", F.sum("profit").over(running_window))
        .withColumn("peak", F.greatest(F.max("level").over(running_window), F.lit(0.0)))
        .groupBy(*segment_keys)
        .agg(
            F.count("*").alias("n_trades"),
            F.max_by("level", order_by).alias("gain"),
            F.max("peak").alias("high"),
            F.min("level").alias("low"),
            F.max(F.col("peak") - F.col("level")).alias("fall"),
        )
    )


def merge_curve_segments(
    segments: DataFrame, group_keys: Keys, order_by: Keys
) -> DataFrame:
    """Merge consecutive profit curve segments into one per group.

    Each segment has ``n_trades``, its own maximum drawdown (``fall``) and, relative to its
    start, its final ``gain``, its ``high`` (at least 0) and its ``low``.
    """
    preceding_window = scans.cumulative_window(group_keys, order_by, inclusive=False)
    high = F.col("start") + F.col("high")
    low = F.col("start") + F.col("low")
    return (
        segments.withColumn("start", F.zeroifnull(F.sum("gain").over(preceding_window)))
        .withColumn("earlier_high", F.max(high).over(preceding_window))
        .groupBy(*group_keys)
        .agg(
            F.sum("n_trades").alias("n_trades"),
            F.sum("gain").alias("gain"),
            F.max(high).alias("high"),
            F.min(low).alias("low"),
            F.max(F.greatest("fall", F.col("earlier_high") - low)).alias("fall"),
        )
    )


def find_drawdown_episodes(
    closings: DataFrame, run_keys: Keys = RUN_ID_KEYS
) -> DataFrame:
    """Return each period during which a run's profit curve was below its previous peak.

    Closings that share the same previous peak form one episode: those in drawdown, followed by
    the one that recovers to the peak, if any.
    """
    profits = closings.select(*run_keys, "event_no", "event_time", "profit")
    curve = scans.scan_by_sequence(
        profits, run_keys, "event_no", level=scans.total(F.col("profit"))
    )
    curve = materialize(
        curve.withColumn("level", round_money(F.col("level"))).drop("profit")
    )

    previous_peak = scans.running_max(F.struct("level", "event_no"), inclusive=False)
    initial_peak = F.struct(
        F.lit(0.0).alias("level"), F.lit(None).cast("bigint").alias("event_no")
    )
    peak = F.greatest("peak", initial_peak)
    with_depth = scans.scan_by_sequence(
        curve, run_keys, "event_no", peak=previous_peak
    ).withColumns(
        {"peak_event_no": peak["event_no"], "depth": peak["level"] - F.col("level")}
    )
    in_drawdown = F.col("depth") > 0
    candidates = with_depth.groupBy(*run_keys, "peak_event_no").agg(
        F.min("event_no").alias("start_event_no"),
        F.min_by("event_time", "event_no").alias("start_time"),
        F.min_by("event_time", F.struct("level", "event_no")).alias("trough_time"),
        F.min(F.when(~in_drawdown, F.col("event_time"))).alias("recovery_time"),
        F.count_if(in_drawdown).alias("n_trades"),
        F.max("depth").alias("depth"),
    )
    episodes = candidates.filter(in_drawdown)
    return scans.with_row_number(
        episodes, run_keys, ["start_event_no"], "episode_no", start=1
    ).select(
        *run_keys,
        "episode_no",
        "start_time",
        "trough_time",
        "recovery_time",
        "n_trades",
        "depth",
    )


def summarize_streaks(closings: DataFrame, run_keys: Keys = RUN_ID_KEYS) -> DataFrame:
    """Compute each run's longest and mean winning and losing streaks, ignoring zero profits.

    The running loss count is constant within a winning streak, and vice versa, so the two
    running counts identify every streak.
    """
    sign = F.col("sign")
    with_counts = scans.scan_by_sequence(
        closings.select(
            *run_keys,
            "event_no",
            "profit",
            F.signum("profit").cast("int").alias("sign"),
        ),
        run_keys,
        "event_no",
        wins=scans.total((sign > 0).cast("int")),
        losses=scans.total((sign < 0).cast("int")),
    )
    streak_no = F.when(sign > 0, F.col("losses")).when(sign < 0, F.col("wins"))
    streaks = with_counts.groupBy(*run_keys, "sign", streak_no.alias("streak_no")).agg(
        F.count("*").alias("length"), F.sum("profit").alias("amount")
    )

    def longest_streak(condition: Column, field: str) -> Column:
        sort_key = F.struct("length", (-F.col("streak_no")).alias("age"), "amount")
        return F.zeroifnull(F.max(F.when(condition, sort_key))[field])

    return streaks.groupBy(*run_keys).agg(
        longest_streak(sign > 0, "length").alias("max_win_streak"),
        longest_streak(sign > 0, "amount").alias("max_win_streak_amount"),
        longest_streak(sign < 0, "length").alias("max_loss_streak"),
        longest_streak(sign < 0, "amount").alias("max_loss_streak_amount"),
        F.avg(F.when(sign > 0, F.col("length"))).alias("avg_win_streak"),
        F.avg(F.when(sign < 0, F.col("length"))).alias("avg_loss_streak"),
    )
