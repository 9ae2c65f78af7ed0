"""Live tables maintained by Spark's stateful deduplication and aggregation.

Each micro-batch emits only the groups that changed, and these are upserted.
"""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pipmill.functions.statistics import sum_or_zero
from pipmill.functions.times import month_label
from pipmill.keys import PARAMETER_SET_KEYS, RUN_ID_KEYS, Keys
from pipmill.operators import ledger, sweeps
from pipmill.plans.joins import enrich_stream
from pipmill.sinks.store import ResultStore
from pipmill.streaming.runner import AVAILABLE_NOW, StreamOptions, start

_EVENT_KEY = ["run_id", "event_no"]
_EVENT_VALUE_COLUMNS = ["event_time", "event_type", "profit"]
_SET_STATISTICS = (
    "cnt",
    "last_period_end",
    "profit_sum",
    "profit_min",
    "profit_max",
    "sr",
)


def deduplicate_stream(df: DataFrame, keys: Keys, value_columns: Keys) -> DataFrame:
    """Keep the first row to arrive for each key, selecting only ``keys`` and ``value_columns``.

    Spark's streaming deduplication has no map-side step. Exact duplicates are therefore dropped
    within each Arrow batch before the shuffle, so that a heavily duplicated row causes no skew.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.column_names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    projected = df.select(*keys, *value_columns)
    return projected.mapInArrow(deduplicate_batches, projected.schema).dropDuplicates(
        list(keys)
    )


def get_trade_store(spark: SparkSession, output: str) -> ResultStore:
    """Return the store for the live ``trades`` table."""
    return ResultStore(spark, output, ["run_id", "order_no"])


def maintain_trades(
    events: DataFrame, output: str, options: StreamOptions = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain one row per order with its ``status``. A late opening event updates the row."""
    store = get_trade_store(events.sparkSession, output)
    last_type = ledger.at_last_event("event_type")
    profit = ledger.last_non_null("profit")
    status = F.when(last_type == "delete", "deleted").when(profit.isNotNull(), "closed")
    trades = (
        deduplicate_stream(
            events, _EVENT_KEY, ["order_no", "lots", *_EVENT_VALUE_COLUMNS]
        )
        .groupBy(*store.keys)
        .agg(
            ledger.at_first_event("event_type").alias("open_type"),
            ledger.at_first_event("event_time").alias("open_time"),
            ledger.at_first_event("lots").alias("lots"),
            last_type.alias("last_type"),
            ledger.at_last_event("event_time").alias("last_time"),
            F.zeroifnull(profit).alias("profit"),
            F.count("*").alias("n_events"),
            F.count_if(F.col("event_type") == "modify").alias("n_modify"),
            status.otherwise("open").alias("status"),
        )
    )
    return start(trades, store, partial(store.upsert, "trades"), options)


def get_activity_store(spark: SparkSession, output: str) -> ResultStore:
    """Return the store for the live ``months`` table."""
    return ResultStore(spark, output, ["strategy", "event_month"])


def maintain_monthly_activity(
    events: DataFrame,
    runs: DataFrame,
    output: str,
    options: StreamOptions = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain event counts and realized profit per strategy and month, for the static ``runs``."""
    store = get_activity_store(events.sparkSession, output)
    event_type = F.col("event_type")
    profit = F.col("profit")
    deduplicated = deduplicate_stream(events, _EVENT_KEY, _EVENT_VALUE_COLUMNS)
    strategies = runs.select("run_id", "strategy")
    monthly_activity = (
        enrich_stream(deduplicated, strategies, RUN_ID_KEYS, _EVENT_KEY)
        .groupBy("strategy", month_label(F.col("event_time")).alias("event_month"))
        .agg(
            F.count("*").alias("n_events"),
            F.count_if(ledger.is_fill()).alias("n_fills"),
            F.count_if(event_type == "modify").alias("n_modify"),
            F.count_if(event_type == "delete").alias("n_deleted"),
            F.count_if(profit > 0).alias("n_wins"),
            F.count_if(profit < 0).alias("n_losses"),
            sum_or_zero(profit).alias("profit_sum"),
        )
    )
    return start(monthly_activity, store, partial(store.upsert, "months"), options)


def get_set_store(spark: SparkSession, output: str) -> ResultStore:
    """Return the store for the live ``sets`` table."""
    return ResultStore(spark, output, PARAMETER_SET_KEYS)


def maintain_set_statistics(
    passes: DataFrame,
    swept_names: DataFrame,
    output: str,
    options: StreamOptions = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain statistics for each parameter set.

    A new set would renumber its whole sweep, so ``sweeps.with_set_index`` adds ``idx`` on read.
    """
    store = get_set_store(passes.sparkSession, output)
    deduplicated = deduplicate_stream(passes, sweeps.PASS_KEY, ["params", "profit"])
    enriched = enrich_stream(
        deduplicated,
        sweeps.build_swept_markers(swept_names),
        ["strategy"],
        sweeps.PASS_KEY,
    )
    set_stats = sweeps.aggregate_set_statistics(
        sweeps.parse_param_values(enriched), _SET_STATISTICS
    )
    return start(set_stats, store, partial(store.upsert, "sets"), options)
