"""Simulate a strategy whose runs share one account with a limit on open positions.

Whether a trade is taken depends on all earlier decisions, so each account must be simulated
sequentially. However, only the first few candidate trades in any minute can occupy a position. The
simulation processes only those, as one row per calendar minute regardless of how many runs and
trades a strategy has. The resulting account states are then joined back to all trades.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pipmill.functions.statistics import sum_or_zero
from pipmill.functions.times import month_index
from pipmill.operators.drawdowns import summarize_curve_segments, merge_curve_segments
from pipmill.operators.portfolio import named
from pipmill.plans import scans
from pipmill.plans.joins import lookup_join
from pipmill.plans.staging import repartition_fixed, materialize

DEFAULT_POSITION_LIMITS = (1, 2, 5)

_FILL_TIME_KEY = ("strategy", "fill_time")


def get_candidate_trades(ledger: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the closed trades of ``runs``, with ``fill_time`` falling back to ``open_time``."""
    fill_time = F.coalesce("fill_time", "open_time").alias("fill_time")
    closed_trades = named(ledger.filter("closed"), runs)
    return closed_trades.select(
        "strategy", "run_id", "order_no", fill_time, "close_time", "profit"
    )


def apply_position_limits(
    candidates: DataFrame, limits: Sequence[int] = DEFAULT_POSITION_LIMITS
) -> DataFrame:
    """Return one row per candidate trade and ``max_open`` limit, with a ``taken`` flag.

    Trades from ``get_candidate_trades`` are ordered by ``fill_time``, ``run_id`` and ``order_no``.
    A trade is taken if fewer than ``max_open`` previously taken trades close after its fill time.
    Skipped trades do not count towards the limit.
    """
    if not limits or min(limits) < 1:
        raise ValueError("An account must be allowed at least one position")
    candidates, limits = materialize(candidates), sorted(set(limits))
    order_key = F.struct("run_id", "order_no")
    occupies_slot = F.col("close_time") > F.col("fill_time")
    queue_entry = F.when(occupies_slot, F.struct(order_key.alias("turn"), "close_time"))
    fill_queues = (
        scans.top_k_per_group(
            candidates, _FILL_TIME_KEY, [occupies_slot.desc(), order_key], limits[-1]
        )
        .groupBy(*_FILL_TIME_KEY)
        .agg(F.sort_array(F.collect_list(queue_entry)).alias("queue"))
    )

    def simulate_accounts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        current_strategy, open_positions = None, []
        for batch in batches:
            free_slots = []
            for strategy, fill_time, queue in zip(
                *(c.to_pylist() for c in batch.columns), strict=True
            ):
                if strategy != current_strategy:
                    current_strategy, open_positions = strategy, [[] for _ in limits]
                open_positions = [
                    [t for t in close_times if t > fill_time]
                    for close_times in open_positions
                ]
                free_slots.append(
                    [
                        limit - len(close_times)
                        for limit, close_times in zip(limits, open_positions)
                    ]
                )
                for close_times, n_free in zip(
                    open_positions, free_slots[-1], strict=True
                ):
                    close_times += [trade["close_time"] for trade in queue[:n_free]]
            yield batch.append_column(
                "vacancies", pa.array(free_slots, pa.list_(pa.int32()))
            )

    schema = fill_queues.withColumn("vacancies", F.lit(None).cast("array<int>")).schema
    sorted_queues = repartition_fixed(fill_queues, ["strategy"]).sortWithinPartitions(
        *_FILL_TIME_KEY
    )
    account_states = sorted_queues.mapInArrow(simulate_accounts, schema)
    # The trade that fills the last free slot, if any, is the cutoff: later trades are skipped.
    n_free = F.col("n_free")
    cutoff_key = F.coalesce(F.get("queue", n_free - 1)["turn"], order_key)
    return (
        lookup_join(candidates, account_states, _FILL_TIME_KEY)
        .select("*", F.posexplode("vacancies").alias("which", "n_free"))
        .select(
            *candidates.columns,
            F.get(F.lit(limits), F.col("which")).alias("max_open"),
            ((n_free > 0) & (order_key <= cutoff_key)).alias("taken"),
        )
    )


def summarize_account_results(decisions: DataFrame) -> DataFrame:
    """Summarize taken and skipped trades, their profit and max drawdown per strategy and limit."""
    account_keys = ["strategy", "max_open"]
    taken = F.col("taken")
    profit = F.col("profit")
    totals = decisions.groupBy(*account_keys).agg(
        F.count_if(taken).alias("n_taken"),
        F.count_if(~taken).alias("n_skipped"),
        sum_or_zero(F.when(taken, profit)).alias("taken_profit"),
        sum_or_zero(F.when(~taken, profit)).alias("skipped_profit"),
    )
    realized_profits = (
        decisions.filter(taken)
        .groupBy(*account_keys, "close_time")
        .agg(F.sum(profit).alias("profit"))
    )
    with_month = realized_profits.withColumn("month", month_index(F.col("close_time")))
    monthly_segments = summarize_curve_segments(
        with_month, [*account_keys, "month"], "close_time"
    )
    drawdowns = merge_curve_segments(monthly_segments, account_keys, ["month"])
    return totals.join(
        drawdowns.select(*account_keys, F.col("fall").alias("max_drawdown")),
        account_keys,
    )
