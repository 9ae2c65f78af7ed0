"""Incrementally upsert new tester files and reruns into the event, pass and tick stores.

A rerun replaces its whole run. A merge writes only the incoming runs and never rewrites the store.
The ``runs`` table lists the runs that have rows, with their ``origin``: ``kept`` from the initial
load, ``replaced`` or ``added``. The ``merged`` table tracks the file versions last merged for each
run, so merging the same versions again reads no file contents and writes nothing.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pipmill.functions.statistics import sum_or_zero
from pipmill.keys import RUN_KEYS, RUN_ID_KEYS, SWEEP_KEYS
from pipmill.operators import sweeps
from pipmill.plans.joins import lookup_join
from pipmill.plans.staging import materialize, stage_as_parquet
from pipmill.sinks.quarantine import quarantine_lines, quarantine_reports
from pipmill.sinks.sheets import sort_partitions_by_keys
from pipmill.sinks.store import ResultStore, Tables
from pipmill.sources import reports, tracker_logs
from pipmill.sources.files import VERSION_COLUMNS

STORED_STATISTICS = ("cnt", "n_periods", "last_period_end", "profit_sum", "sr")


def open_store(spark: SparkSession, output: str) -> ResultStore:
    """Open the event, pass or tick store at ``output``. The store may be empty."""
    return ResultStore(spark, output, RUN_KEYS)


def seed_events(store: ResultStore, events: DataFrame, runs: DataFrame) -> None:
    """Initialize the ``events`` table with the deduplicated events of the backtests in ``runs``."""
    backtest_runs = _filter_runs_with_rows(runs, "backtest", events)
    keyed_events = lookup_join(events.distinct(), backtest_runs, RUN_ID_KEYS).drop(
        "run_id"
    )
    _seed_store(
        store,
        backtest_runs,
        {"events": sort_partitions_by_keys(keyed_events, *RUN_KEYS, "event_no")},
    )


def seed_ticks(store: ResultStore, ticks: DataFrame, runs: DataFrame) -> None:
    """Initialize the ``ticks`` table for the validation runs in ``runs``, keeping duplicates."""
    validation_runs = _filter_runs_with_rows(runs, "validation", ticks)
    _seed_store(
        store,
        validation_runs,
        {"ticks": lookup_join(ticks, validation_runs, RUN_ID_KEYS).drop("run_id")},
    )


def seed_passes(store: ResultStore, passes: DataFrame, swept_names: DataFrame) -> None:
    """Initialize the ``passes`` and ``summary`` tables from the deduplicated passes."""
    unique_passes = stage_as_parquet(
        sort_partitions_by_keys(passes.distinct(), *RUN_KEYS)
    )
    _seed_store(
        store,
        unique_passes,
        {
            "passes": unique_passes,
            "summary": _summarize_passes(unique_passes, swept_names),
        },
    )


def merge_backtest_reports(store: ResultStore, archive: str) -> None:
    """Replace the events of each run with a valid new report. Rejected reports replace nothing."""
    if (parsed := _parse_new_reports(store, archive, "backtest")) is None:
        return
    incoming_runs = reports.filter_valid_reports(parsed, "backtest")
    _replace_runs(
        store, parsed, incoming_runs, "events", {"events": reports.order_events(parsed)}
    )


def merge_sweep_reports(
    store: ResultStore, archive: str, swept_names: DataFrame
) -> None:
    """Replace the passes of each period with a valid new report and recompute its sweep summary."""
    if (parsed := _parse_new_reports(store, archive, "sweep")) is None:
        return
    incoming_runs = reports.filter_valid_reports(parsed, "sweep").select(*RUN_KEYS)
    new_passes = affected_passes = reports.sweep_passes(parsed).drop("row_no")
    if store.table_names():
        existing_passes = lookup_join(
            store.read("passes"), incoming_runs, SWEEP_KEYS, "left_semi"
        )
        affected_passes = new_passes.unionByName(
            lookup_join(existing_passes, incoming_runs, RUN_KEYS, "left_anti")
        )
    tables = {
        "passes": new_passes,
        "summary": _summarize_passes(affected_passes, swept_names),
    }
    _replace_runs(store, parsed, incoming_runs, "passes", tables)


def merge_tracker_logs(store: ResultStore, logs_dir: str) -> None:
    """Replace each run's ticks with its valid log lines. Runs with no valid lines are unchanged."""
    if (
        files := _find_unmerged_files(
            store, tracker_logs.list_logs(store.spark, logs_dir)
        )
    ) is None:
        return
    lines = stage_as_parquet(tracker_logs.fetch_lines(files, logs_dir))
    quarantine_lines(lines, store.root)
    ticks = tracker_logs.ticks(lines).select(*RUN_KEYS, *tracker_logs.TICK_COLUMNS)
    _replace_runs(store, files, ticks, "ticks", {"ticks": ticks})


def get_event_inventory(store: ResultStore) -> DataFrame:
    """Return the origin and summary statistics of each run with stored events."""
    return _build_inventory(
        store,
        "events",
        F.count("*").alias("n_events"),
        F.count_distinct("order_no").alias("n_orders"),
        sum_or_zero(F.col("profit")).alias("profit_sum"),
        F.max("event_time").alias("last_event_time"),
    )


def get_tick_inventory(store: ResultStore) -> DataFrame:
    """Return the origin and summary statistics of each run with stored ticks."""
    return _build_inventory(
        store,
        "ticks",
        F.count("*").alias("n_rows"),
        F.count_distinct("order_no").alias("n_orders"),
        F.max("shift").alias("max_shift"),
        sum_or_zero(F.col("pl")).alias("pl_sum"),
    )


def _filter_runs_with_rows(runs: DataFrame, job_kind: str, df: DataFrame) -> DataFrame:
    """Return the ids and run keys of the ``job_kind`` runs that have rows in ``df``."""
    matching_runs = runs.filter(F.col("job_kind") == job_kind).select(
        "run_id", *RUN_KEYS
    )
    return materialize(
        matching_runs.join(df.select("run_id").distinct(), "run_id", "left_semi")
    )


def _summarize_passes(passes: DataFrame, swept_names: DataFrame) -> DataFrame:
    return sweeps.build_sweep_summary(
        sweeps.with_param_values(passes, swept_names), STORED_STATISTICS
    )


def _seed_store(store: ResultStore, runs: DataFrame, tables: Tables) -> None:
    if store.table_names():
        raise FileExistsError(f"{store.root} has been started already")
    origins = runs.select(*RUN_KEYS).distinct().withColumn("origin", F.lit("kept"))
    store.overwrite({**tables, "runs": origins})


def _compute_run_signatures(files: DataFrame) -> DataFrame:
    """Hash each run's file versions into one signature for change detection."""
    return files.groupBy(*RUN_KEYS).agg(
        F.bit_xor(F.xxhash64(*VERSION_COLUMNS)).alias("signature")
    )


def _find_unmerged_files(store: ResultStore, listing: DataFrame) -> DataFrame | None:
    """Return all listed files of new or changed runs, or None if the merge would be a no-op."""
    if "merged" not in store.table_names():
        return stage_as_parquet(listing)
    changed_runs = _compute_run_signatures(listing).join(
        store.read("merged"), [*RUN_KEYS, "signature"], "left_anti"
    )
    files = stage_as_parquet(lookup_join(listing, changed_runs, RUN_KEYS, "left_semi"))
    return None if files.isEmpty() else files


def _parse_new_reports(
    store: ResultStore, archive: str, job_kind: str
) -> DataFrame | None:
    """Parse the unmerged reports, if any, and quarantine the invalid ones."""
    listing = reports.filter_by_job_kind(
        reports.list_reports(store.spark, archive), job_kind
    )
    if (unmerged_files := _find_unmerged_files(store, listing)) is None:
        return None
    files = reports.filter_by_job_kind(
        reports.fetch_reports(unmerged_files, archive), job_kind
    )
    parsed = materialize(reports.parse_reports(files).drop("header"))
    quarantine_reports(parsed, store.root)
    return parsed


def _replace_runs(
    store: ResultStore,
    files: DataFrame,
    incoming_runs: DataFrame,
    main_table: str,
    tables: Tables,
) -> None:
    nonempty_runs = tables[main_table].select(*RUN_KEYS).distinct()
    origins = nonempty_runs.withColumn("origin", F.lit("added"))
    if store.table_names():
        existing_runs = store.read("runs").withColumn("origin", F.lit("replaced"))
        origins = nonempty_runs.join(existing_runs, list(RUN_KEYS), "left").fillna(
            {"origin": "added"}
        )
    store.replace(
        incoming_runs,
        {**tables, "runs": origins, "merged": _compute_run_signatures(files)},
    )


def _build_inventory(store: ResultStore, table: str, *aggregates: Column) -> DataFrame:
    return store.read("runs").join(
        store.read(table).groupBy(*RUN_KEYS).agg(*aggregates), list(RUN_KEYS)
    )
