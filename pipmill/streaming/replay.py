"""Backfill a live table by replaying a stored table in batches."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pipmill.folders import Folder
from pipmill.plans.staging import new_scratch_dir
from pipmill.sources.tables import read_table
from pipmill.streaming.runner import read_stream


def replay_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    start_query: Callable[[DataFrame], StreamingQuery],
    n_batches: int = 3,
    seed: int = 0,
) -> None:
    """Stream all rows of a stored table, unchanged, through the query from ``start_query``.

    Rows are randomly split into batches. The query is restarted for each batch and resumes from
    its checkpoint, as it would when run periodically by a scheduler.
    """
    staging = Folder(spark, new_scratch_dir(spark, "deliveries"))
    landing = Folder(spark, new_scratch_dir(spark, "landing"))
    batched = read_table(spark, data_dir, table).withColumn(
        "delivery", F.floor(F.rand(seed) * n_batches)
    )
    batched.write.partitionBy("delivery").parquet(staging.qualified)
    partitions = [name for name in staging.names() if name.startswith("delivery=")]
    if not partitions:
        batched.write.parquet(f"{staging.qualified}/empty")
    for partition in partitions or ["empty"]:
        staging.move(partition, landing)
        start_query(read_stream(spark, landing.qualified, table)).awaitTermination()
