"""Incrementally update the entry validation tables as trackers write to their folder.

A log may be appended to, overwritten by a rerun, or rolled over to new files. In each case its run
is recomputed from the full contents of the run's folder, and no other run is read or rewritten.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pipmill.jobs.scope import JobScope
from pipmill.jobs.validation import validate_runs
from pipmill.keys import RUN_KEYS
from pipmill.plans.staging import materialize, stage_as_parquet
from pipmill.sinks.store import ResultStore
from pipmill.sources import tracker_logs
from pipmill.streaming.followed import FollowedSettings
from pipmill.streaming.runner import AVAILABLE_NOW, StreamOptions, start
from pipmill.streaming.watch import changed_versions


def watch_logs(
    experiments: DataFrame,
    folder: str,
    output: str,
    zone: str = "UTC",
    options: StreamOptions = AVAILABLE_NOW,
) -> StreamingQuery:
    """Start a query that keeps ``output`` equal to what ``run_entry_validation_job`` would write.

    Strategies whose settings or ``zone`` changed since the last start are recomputed. The query is
    safe to stop at any point. Deleting a file does not by itself trigger a recompute of its run.
    """
    spark = experiments.sparkSession
    settings = materialize(experiments.filter(F.col("job_kind") == "validation"))
    full_scope = JobScope.of(settings, "validation", None)
    store = ResultStore(spark, output, RUN_KEYS)
    settings_state = FollowedSettings(settings.withColumn("zone", F.lit(zone)), output)

    def process_batch(batch: DataFrame) -> None:
        affected_runs = stage_as_parquet(
            tracker_logs.with_run_keys(batch).select(*RUN_KEYS), reader=spark
        )
        stale_runs = None
        affected_strategies = affected_runs.select("strategy")
        if settings_state.is_pending:
            affected_runs = affected_runs.union(
                settings_state.outdated(full_scope.grid).select(*RUN_KEYS)
            )
            affected_strategies = affected_strategies.union(
                settings_state.outdated(settings).select("strategy")
            )
            stale_runs = (
                settings_state.outdated(JobScope.published(store))
                if store.table_names()
                else None
            )
        grid = materialize(
            full_scope.grid.join(affected_runs, list(RUN_KEYS), "left_semi")
        )
        if not settings_state.is_pending and grid.isEmpty():
            return
        affected_settings = full_scope.settings.join(
            affected_strategies, "strategy", "left_semi"
        )
        scope = JobScope(
            affected_settings.select(*full_scope.settings.columns), grid, stale_runs
        )
        logs = tracker_logs.list_run_logs(grid, folder)
        validate_runs(scope, scope.fetch_logs(logs, folder), store, zone)
        if settings_state.is_pending:
            settings_state.record()

    return start(changed_versions(spark, folder), store, process_batch, options)
