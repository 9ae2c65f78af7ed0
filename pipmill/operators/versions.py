"""Diff a backtest's trades between consecutive versions of its report."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pipmill.keys import RUN_KEYS
from pipmill.operators import ledger
from pipmill.plans import scans
from pipmill.plans.joins import lookup_join

_VERSION_KEY = ["file_id"]
_COMPARISON_KEY = (*RUN_KEYS, "file_id", "previous_file_id")
_ENTRY_KEY = ("open_time", "open_type")
_COMPARED_COLUMNS = (
    *("lots", "open_price", "stop_loss", "take_profit"),
    *("close_type", "close_time", "close_price", "profit"),
)


def diff_trade_versions(versions: DataFrame, events: DataFrame) -> DataFrame:
    """Classify trades as added, removed, changed or same between consecutive report versions.

    ``versions`` lists the accepted reports with their run keys, and ``events`` holds their rows by
    ``file_id``. A rerun renumbers its orders, so trades are matched on open time, open type and
    ``entry_no``, the row number among the version's trades with that time and type. Versions
    without trades are still compared, and a run with a single version produces no rows.
    """
    # Each window partition is bounded by the trades of one report, which already fit in one row.
    entry_window = Window.partitionBy(*_VERSION_KEY, *_ENTRY_KEY).orderBy("order_no")
    trades = ledger.build_trades(events, _VERSION_KEY).select(
        F.col("file_id").alias("version"),
        *_ENTRY_KEY,
        F.row_number().over(entry_window).cast("bigint").alias("entry_no"),
        F.struct("order_no", F.struct(*_COMPARED_COLUMNS).alias("terms")).alias(
            "trade"
        ),
    )
    exploded_pairs = _pair_consecutive_versions(versions).select(
        "*", F.explode(F.array("previous_file_id", "file_id")).alias("version")
    )
    old_trade, new_trade = (
        F.max(F.when(F.col("version") == F.col(id_column), F.col("trade")))
        for id_column in ("previous_file_id", "file_id")
    )
    status = (
        F.when(old_trade.isNull(), "added")
        .when(new_trade.isNull(), "removed")
        .when(old_trade["terms"] == new_trade["terms"], "same")
        .otherwise("changed")
    )
    return (
        lookup_join(trades, exploded_pairs, ["version"])
        .groupBy(*_COMPARISON_KEY, *_ENTRY_KEY, "entry_no")
        .agg(
            status.alias("status"),
            old_trade["order_no"].alias("old_order_no"),
            new_trade["order_no"].alias("new_order_no"),
            old_trade["terms"]["profit"].alias("old_profit"),
            new_trade["terms"]["profit"].alias("new_profit"),
        )
    )


def _pair_consecutive_versions(versions: DataFrame) -> DataFrame:
    order_by = ["modified_at", "file_id"]
    previous_id = scans.running_last(F.col("file_id"), inclusive=False)
    run_versions = versions.select(*RUN_KEYS, *order_by)
    pairs = scans.scan_sorted(
        run_versions, RUN_KEYS, order_by, previous_file_id=previous_id
    )
    return pairs.filter(F.col("previous_file_id").isNotNull()).select(*_COMPARISON_KEY)
