"""Streaming result tables in which one late row can change many later results.

These results depend on a run's history, which is too large for per-key streaming state. Each
micro-batch is appended to a history table, and the affected keys are recomputed with the batch
operators. Those operators ignore duplicate rows, so replaying a batch after a failure is safe.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pipmill.keys import RUN_ID_KEYS
from pipmill.operators import drawdowns, edge
from pipmill.operators.excursions import compute_excursions
from pipmill.plans.joins import lookup_join
from pipmill.plans.staging import run_concurrently, materialize
from pipmill.sinks.store import ResultStore
from pipmill.streaming.runner import AVAILABLE_NOW, StreamOptions, start

# Trackers write orders sequentially, so a batch affects few blocks even in a very long run.
_ORDERS_PER_BLOCK = 1024

# History is partitioned into ranges of this many run IDs. Each stops growing once its runs end.
_RUNS_PER_BUCKET = 256


def get_ratio_store(spark: SparkSession, output: str) -> ResultStore:
    """Return the store for the ``ratios`` table and the ``block_sums`` it is aggregated from."""
    return ResultStore(spark, output, ["run_id", "block"], partition_by=["bucket"])


def maintain_edge_ratios(
    ticks: DataFrame, output: str, options: StreamOptions = AVAILABLE_NOW
) -> StreamingQuery:
    """Start a query that maintains the mean excursions and edge ratio per run and shift."""
    store = get_ratio_store(ticks.sparkSession, output)

    def process_batch(batch_df: DataFrame) -> None:
        blocks = batch_df.select(*store.keys).distinct()
        affected_keys, buckets, history = _append_to_history(store, batch_df, blocks)
        excursions = compute_excursions(history, store.keys).withColumn(
            "bucket", _run_bucket()
        )
        sums = updated_sums = materialize(
            edge.excursion_sums(excursions, [*store.keys, "bucket", "shift"])
        )
        if store.table_names():
            bucket_sums = store.read("block_sums").filter(F.col("bucket").isin(buckets))
            run_sums = lookup_join(bucket_sums, affected_keys, RUN_ID_KEYS, "left_semi")
            sums = updated_sums.unionByName(
                run_sums.join(affected_keys, store.keys, "left_anti")
            )
        ratios = sums.groupBy("run_id", "shift").agg(
            F.sum("n_observed").alias("n_observed"),
            F.try_divide(F.sum("mfe_sum"), F.sum("n_observed")).alias("mfe_mean"),
            F.try_divide(F.sum("mae_sum"), F.sum("n_observed")).alias("mae_mean"),
            edge.pooled_ratio().alias("edge_ratio"),
        )
        store.replace(affected_keys, {"block_sums": updated_sums, "ratios": ratios})

    block = F.expr(f"order_no div {_ORDERS_PER_BLOCK}").alias("block")
    return start(
        ticks.select("run_id", block, "order_no", "shift", "pl"),
        store,
        process_batch,
        options,
    )


def get_alert_store(spark: SparkSession, output: str) -> ResultStore:
    """Return the store for the ``alerts`` table."""
    return ResultStore(spark, output, RUN_ID_KEYS)


def maintain_drawdown_alerts(
    events: DataFrame,
    output: str,
    levels: Sequence[int] = drawdowns.ALERT_LEVELS,
    options: StreamOptions = AVAILABLE_NOW,
) -> StreamingQuery:
    """Start a query that maintains one alert per run and breached level.

    A late event may move an alert or change its peak, but alerts before a run's earliest new event
    stay valid. Only the maximum balance of those earlier events matters, so they are aggregated
    into one row before the shuffle.
    """
    store = get_alert_store(events.sparkSession, output)

    def process_batch(batch_df: DataFrame) -> None:
        first_new_events = batch_df.groupBy("run_id").agg(
            F.min("event_no").alias("first_new")
        )
        affected_keys, _, history = _append_to_history(
            store, batch_df, first_new_events
        )
        clamped_event_no = F.greatest("event_no", F.col("first_new") - 1).alias(
            "event_no"
        )
        recent_events = history.groupBy("run_id", clamped_event_no).agg(
            F.max("event_time").alias("event_time"), F.max("balance").alias("balance")
        )
        alerts = drawdowns.find_first_breaches(recent_events, RUN_ID_KEYS, levels)
        if store.table_names():
            prior_alerts = (
                store.read("alerts")
                .join(affected_keys, "run_id")
                .filter("event_no < first_new")
            )
            alerts = drawdowns.keep_earliest_breaches(
                alerts.unionByName(prior_alerts.drop("first_new"))
            )
        store.replace(affected_keys, {"alerts": alerts})

    balances = events.select("run_id", "event_no", "event_time", "balance").dropna()
    return start(balances, store, process_batch, options)


def _run_bucket() -> Column:
    return F.expr(f"run_id div {_RUNS_PER_BUCKET}")


def _append_to_history(
    store: ResultStore, batch_df: DataFrame, batch_keys: DataFrame
) -> tuple[DataFrame, list[int], DataFrame]:
    """Append a batch to the history table; return its keys, their buckets and their full history.

    Only the bucket partitions affected by the batch are listed and read.
    """
    path = f"{store.root}/history"
    bucketed_df = batch_df.withColumn("bucket", _run_bucket()).sortWithinPartitions(
        "bucket", *store.keys
    )
    _, affected_keys = run_concurrently(
        store.spark,
        lambda: bucketed_df.write.mode("append").partitionBy("bucket").parquet(path),
        lambda: materialize(batch_keys),
    )
    buckets = affected_keys.agg(F.collect_set(_run_bucket())).first()[0]
    partition_paths = [f"{path}/bucket={bucket}" for bucket in buckets]
    history = store.spark.read.schema(batch_df.schema).parquet(*partition_paths)
    return affected_keys, buckets, lookup_join(history, affected_keys, store.keys)
