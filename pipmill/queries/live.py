"""Replay a full table through a streaming query, with restarts, and return the sink table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pipmill.operators import sweeps
from pipmill.plans.staging import new_scratch_dir
from pipmill.queries.inputs import swept_names
from pipmill.sources.tables import read_table
from pipmill.streaming import aggregates, ingest, revisions
from pipmill.streaming.replay import replay_table


def stream_report_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all report versions and return each report's stored version, status and profit."""
    output = new_scratch_dir(spark, "live-reports")
    replay_table(
        spark, data_dir, "report_files", partial(ingest.maintain_reports, output=output)
    )
    return ingest.file_inventory(ingest.report_store(spark, output))


def stream_trade_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all events, including out-of-order and duplicate ones, and return the trade table."""
    output = new_scratch_dir(spark, "live-trades")
    replay_table(
        spark,
        data_dir,
        "order_events",
        partial(aggregates.maintain_trades, output=output),
    )
    return aggregates.get_trade_store(spark, output).read("trades")


def stream_monthly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all events and return order activity and realized profit per strategy and month."""
    output = new_scratch_dir(spark, "live-activity")
    runs_df = read_table(spark, data_dir, "test_runs")
    start_query = partial(
        aggregates.maintain_monthly_activity, runs=runs_df, output=output
    )
    replay_table(spark, data_dir, "order_events", start_query)
    return aggregates.get_activity_store(spark, output).read("months")


def stream_sweep_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all passes and return statistics per parameter set, indexed after the replay."""
    output = new_scratch_dir(spark, "live-sets")
    names_df = swept_names(spark, data_dir)
    start_query = partial(
        aggregates.maintain_set_statistics, swept_names=names_df, output=output
    )
    replay_table(spark, data_dir, "sweep_passes", start_query)
    return sweeps.with_set_index(aggregates.get_set_store(spark, output).read("sets"))


def stream_edge_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all ticks and return each run's edge ratio at every horizon."""
    output = new_scratch_dir(spark, "live-edge")
    replay_table(
        spark,
        data_dir,
        "tracker_ticks",
        partial(revisions.maintain_edge_ratios, output=output),
    )
    return revisions.get_ratio_store(spark, output).read("ratios")


def stream_drawdown_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all events and return those where each run's drawdown first reached 5%, 10% and 20%."""
    output = new_scratch_dir(spark, "live-alerts")
    start_query = partial(revisions.maintain_drawdown_alerts, output=output)
    replay_table(spark, data_dir, "order_events", start_query)
    return revisions.get_alert_store(spark, output).read("alerts")
