"""Read landing directories as streams and start the queries that consume them."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pipmill.plans.staging import scratch_scope
from pipmill.session import scoped_settings
from pipmill.sinks.store import ResultStore
from pipmill.sources.tables import SCHEMAS

# Without a watermark, state grows with the input, so it is kept on disk instead of on the heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamOptions:
    """Trigger, state and compaction options for a streaming query.

    ``interval`` sets a processing-time trigger such as ``"1 minute"``; without one, the query
    processes the available data and stops. ``state_partitions`` is fixed at the first start and
    defaults to the session's shuffle partitions. Whenever the output exceeds ``max_batches``
    batches, the latest ones are compacted.
    """

    interval: str | None = None
    state_partitions: int | None = None
    max_batches: int = 64


AVAILABLE_NOW = StreamOptions()


def read_stream(
    spark: SparkSession, path: str, table: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files recursively from ``path``, using the named table's schema."""
    reader = spark.readStream.schema(SCHEMAS[table]).option(
        "recursiveFileLookup", "true"
    )
    if max_files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader.parquet(path)


def start(
    df: DataFrame,
    store: ResultStore,
    process_batch: Callable[[DataFrame], None],
    options: StreamOptions,
) -> StreamingQuery:
    """Start a query that passes each micro-batch's new or updated rows to ``process_batch``.

    The callback is responsible for updating ``store``.
    """
    spark = df.sparkSession

    def on_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with scratch_scope(spark):
            process_batch(batch_df)
        store.compact(options.max_batches)

    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    writer = (
        df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{store.root}/checkpoint")
        .trigger(**trigger)
        .foreachBatch(on_batch)
    )
    partitions = options.state_partitions or spark.conf.get(
        "spark.sql.shuffle.partitions"
    )
    with scoped_settings(
        spark,
        _ROCKSDB_STATE_SETTINGS | {"spark.sql.shuffle.partitions": str(partitions)},
    ):
        return writer.start()
