"""Aggregate order events into trades.

Events within a run are ordered by ``event_no`` alone. Every aggregate here is insensitive to
duplicate events, so no separate deduplication shuffle is needed: duplicates collapse in the partial
aggregation before the shuffle by order.
"""

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pipmill.functions import times
from pipmill.functions.statistics import win_indicator
from pipmill.keys import RUN_ID_KEYS, Keys
from pipmill.plans import scans
from pipmill.plans.joins import lookup_join
from pipmill.plans.staging import stage_as_parquet

# JPY per pip per lot, for a JPY pair in a JPY account.
DEFAULT_PIP_VALUE = 1000.0

LEDGER_COLUMNS = (
    "open_type",
    "lots",
    "open_time",
    "open_price",
    "stop_loss",
    "take_profit",
    "close_type",
    "close_time",
    "close_price",
    "profit",
    "closed",
    "n_modify",
    "filled",
)
MEASURE_COLUMNS = (
    "pips",
    "risk",
    "price_move",
    "r",
    "win",
    "hold_seconds",
    "hold_label",
    "close_year",
    "close_month",
    "open_hour",
    "open_weekday",
)


def at_first_event(value: Column | str, condition: Column | None = None) -> Column:
    """Aggregate to ``value`` at the earliest event, optionally filtered by ``condition``."""
    return F.min_by(
        value, "event_no" if condition is None else F.when(condition, F.col("event_no"))
    )


def at_last_event(value: Column | str, condition: Column | None = None) -> Column:
    """Aggregate to ``value`` at the latest event, optionally filtered by ``condition``."""
    return F.max_by(
        value, "event_no" if condition is None else F.when(condition, F.col("event_no"))
    )


def last_non_null(column: str) -> Column:
    """Aggregate to the last non-null value of a column."""
    return at_last_event(column, F.col(column).isNotNull())


def is_fill() -> Column:
    """Return whether an event is a market order or the fill of a pending order."""
    return F.col("event_type").isin("buy", "sell")


def open_leg_aggregates() -> list[Column]:
    """Return aggregates for an order's first event, which for a pending order is its placement."""
    return [
        at_first_event("event_type").alias("open_type"),
        at_first_event("lots").alias("lots"),
        at_first_event("event_time").alias("open_time"),
        at_first_event("price").alias("open_price"),
        at_first_event("stop_loss").alias("stop_loss"),
        at_first_event("take_profit").alias("take_profit"),
        at_first_event(F.col("event_type").startswith("buy")).alias("is_long"),
    ]


def close_leg_aggregates() -> list[Column]:
    """Return aggregates for an order's last event and result. Profit and balance default to 0."""
    return [
        at_last_event("event_type").alias("close_type"),
        at_last_event("event_time").alias("close_time"),
        at_last_event("price").alias("close_price"),
        F.max("event_no").alias("close_event_no"),
        F.zeroifnull(last_non_null("profit")).alias("profit"),
        F.zeroifnull(last_non_null("balance")).alias("balance"),
        last_non_null("profit").isNotNull().alias("closed"),
        at_last_event(F.col("event_type") != "delete").cast("int").alias("filled"),
    ]


def count_modifications(events: DataFrame, run_keys: Keys = RUN_ID_KEYS) -> DataFrame:
    """Count distinct modify events per order as ``n_modify``. Unmodified orders are omitted."""
    modify_events = events.filter(F.col("event_type") == "modify")
    return modify_events.groupBy(*run_keys, "order_no").agg(
        F.count_distinct("event_no").alias("n_modify")
    )


def build_trades(
    events: DataFrame, run_keys: Keys = RUN_ID_KEYS, has_duplicates: bool = True
) -> DataFrame:
    """Build one row per order with both legs, its modification count and its ``fill_time``, if any.

    ``is_long`` and ``filled`` are aggregated as flags instead of being derived from the type
    columns, so queries that drop those two string columns get Spark's hash aggregation.
    Modifications are counted separately to keep the leg columns out of the extra shuffle that a
    distinct count requires. Spark eliminates that join when ``n_modify`` is unused. Events without
    duplicates, such as those parsed directly from reports, need neither the distinct count nor the
    join and are scanned only once.
    """
    order_keys = [*run_keys, "order_no"]
    fill_time = at_first_event("event_time", is_fill()).alias("fill_time")
    leg_aggs = [*open_leg_aggregates(), *close_leg_aggregates(), fill_time]
    if not has_duplicates:
        n_modify = F.count_if(F.col("event_type") == "modify").alias("n_modify")
        return events.groupBy(*order_keys).agg(*leg_aggs, n_modify)
    trades = (
        events.groupBy(*order_keys)
        .agg(*leg_aggs)
        .join(count_modifications(events, run_keys), order_keys, "left")
    )
    return trades.withColumn("n_modify", F.zeroifnull("n_modify"))


def get_closing_events(events: DataFrame, run_keys: Keys = RUN_ID_KEYS) -> DataFrame:
    """Return each order's last event with a non-null profit. Orders without one are omitted."""
    return (
        events.filter(F.col("profit").isNotNull())
        .groupBy(*run_keys, "order_no")
        .agg(
            F.max("event_no").alias("event_no"),
            *[
                at_last_event(name).alias(name)
                for name in ("event_time", "profit", "balance")
            ],
        )
    )


def profit_in_pips(pip_value: Column | float = DEFAULT_PIP_VALUE) -> Column:
    """Return a trade's profit in pips, or null if its lot size is zero."""
    return F.try_divide("profit", F.col("lots") * pip_value)


def price_move(is_long: Column) -> Column:
    """Return the price change from open to close, positive when in the trade's favour."""
    open_price = F.col("open_price")
    close_price = F.col("close_price")
    return F.when(is_long, close_price - open_price).otherwise(open_price - close_price)


def stop_distance() -> Column:
    """Return the distance from a trade's open price to its initial stop loss."""
    return F.abs(F.col("open_price") - F.col("stop_loss"))


def true_r_multiple() -> Column:
    """Return the R multiple using the trade's actual direction, or null without a stop loss."""
    risk = F.when(F.col("stop_loss") != 0, stop_distance())
    return F.try_divide(price_move(F.col("is_long")), risk)


def with_measures(
    ledger: DataFrame,
    pip_value: Column | float = DEFAULT_PIP_VALUE,
    direction: Literal["exact", "prefix"] = "exact",
) -> DataFrame:
    """Add pips, risk, R multiple, outcome, holding period and calendar keys to trades.

    The defaults follow the conventions of the result sheets: all symbols share one pip value, an
    unset stop loss is treated as a price of 0, and a trade is long only if its ``open_type`` is
    exactly ``buy``. ``direction="prefix"`` also treats ``buy limit`` and ``buy stop`` as long.
    """
    is_long = {"exact": F.col("open_type") == "buy", "prefix": F.col("is_long")}[
        direction
    ]
    open_time = F.col("open_time")
    close_time = F.col("close_time")
    move = price_move(is_long)
    risk = stop_distance()
    hold_seconds = times.seconds_between(open_time, close_time)
    return ledger.withColumns(
        {
            "pips": profit_in_pips(pip_value),
            "risk": risk,
            "price_move": move,
            "r": F.try_divide(move, risk),
            "win": win_indicator(F.col("profit")),
            "hold_seconds": hold_seconds,
            "hold_label": times.duration_label(hold_seconds),
            "close_year": times.year_label(close_time),
            "close_month": times.month_label(close_time),
            "open_hour": times.pad_two_digits(F.hour(open_time)),
            "open_weekday": times.weekday_label(open_time),
        }
    )


def forward_fill_balance(ledger: DataFrame, run_keys: Keys = RUN_ID_KEYS) -> DataFrame:
    """Forward-fill each deleted order's balance from the last non-deleted order by ``order_no``.

    The scan reads ``ledger`` twice, so it should be staged first.
    """
    balance_if_filled = F.when(F.col("filled") == 1, F.col("balance"))
    return scans.scan_by_sequence(
        ledger, run_keys, "order_no", balance=scans.running_last(balance_if_filled)
    )


def build_trade_table(events: DataFrame, run_keys: Keys = RUN_ID_KEYS) -> DataFrame:
    """Build the full trade table: legs, measures, calendar keys and forward-filled balance."""
    return to_trade_table(stage_as_parquet(build_trades(events, run_keys)), run_keys)


def to_trade_table(ledger: DataFrame, run_keys: Keys = RUN_ID_KEYS) -> DataFrame:
    """Build the same table as ``build_trade_table`` from trades that are already staged."""
    enriched = with_measures(forward_fill_balance(ledger, run_keys))
    return enriched.select(
        *run_keys,
        "order_no",
        *LEDGER_COLUMNS,
        *MEASURE_COLUMNS,
        (F.col("filled") == 0).alias("deleted"),
        "balance",
    )


def with_pip_values(
    ledger: DataFrame, runs: DataFrame, instruments: DataFrame
) -> DataFrame:
    """Add each trade's ``symbol`` and ``pip_value``, falling back to ``DEFAULT_PIP_VALUE``."""
    run_instruments = lookup_join(
        runs.select("run_id", "symbol"), instruments, ["symbol"], "left"
    )
    enriched = lookup_join(
        ledger,
        run_instruments.select("run_id", "symbol", "pip_value"),
        RUN_ID_KEYS,
        "left",
    )
    return enriched.fillna({"pip_value": DEFAULT_PIP_VALUE})


def compute_corrected_measures(trades: DataFrame) -> DataFrame:
    """Compute measures for closed trades using their own ``pip_value``, direction and fill time."""
    fill_time = F.coalesce("fill_time", "open_time")
    return trades.filter("closed").select(
        "run_id",
        "order_no",
        "symbol",
        F.when(F.col("is_long"), "long").otherwise("short").alias("side"),
        "pip_value",
        profit_in_pips(F.col("pip_value")).alias("pips"),
        price_move(F.col("is_long")).alias("price_move"),
        true_r_multiple().alias("r"),
        fill_time.alias("fill_time"),
        times.seconds_between(F.col("open_time"), fill_time).alias("wait_seconds"),
        times.seconds_between(fill_time, F.col("close_time")).alias("hold_seconds"),
    )
