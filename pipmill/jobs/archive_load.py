"""Resumable, incremental load of the full backtest archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pipmill.jobs.backtest import trade_sheets
from pipmill.jobs.scope import report_outcomes
from pipmill.keys import RUN_KEYS
from pipmill.plans.staging import materialize, scratch_scope, stage_as_parquet
from pipmill.sinks.store import ResultStore
from pipmill.sources import reports


def load_backtests(
    spark: SparkSession,
    archive: str,
    output: str,
    n_portions: int = 8,
    stop_after: int | None = None,
) -> ResultStore:
    """Store the trades (``trans``) and yearly summary (``y``) of every current backtest report.

    Pending reports are hash-partitioned by path into ``n_portions`` batches, each committed along
    with its rows in ``finished``. That table tracks processed file versions, including rejected
    reports and those with no trades, and is the only checkpoint needed to resume. An interruption
    loses at most one batch of work. ``stop_after`` limits the number of batches, to fit the load
    into a time window. Report bodies are fetched only when their batch is loaded.
    """
    store = ResultStore(spark, output, RUN_KEYS)
    batch_col = F.pmod(F.xxhash64("file_path"), n_portions)
    pending_files = stage_as_parquet(_find_pending_files(store, archive))
    batch_ids = pending_files.agg(F.sort_array(F.collect_set(batch_col))).first()[0]
    if not batch_ids and not store.table_names():
        # Create the tables even if the archive has no backtests, so readers need no special case.
        batch_ids = [0]
    for batch_id in batch_ids[:stop_after]:
        files = reports.fetch_reports(
            pending_files.filter(batch_col == batch_id), archive
        )
        _load_batch(
            store,
            reports.filter_by_job_kind(files, "backtest").filter(batch_col == batch_id),
        )
    return store


def _load_batch(store: ResultStore, files: DataFrame) -> None:
    with scratch_scope(store.spark):
        parsed = materialize(reports.parse_reports(files).drop("header"))
        tables = trade_sheets(
            reports.order_events(parsed), RUN_KEYS, ["year"], has_copies=False
        )
        store.replace(parsed, {**tables, "finished": report_outcomes(parsed)})


def _find_pending_files(store: ResultStore, archive: str) -> DataFrame:
    files = reports.filter_by_job_kind(
        reports.list_reports(store.spark, archive), "backtest"
    )
    if "finished" not in store.table_names():
        return files
    return files.join(store.read("finished"), ["file_path", "file_id"], "left_anti")
