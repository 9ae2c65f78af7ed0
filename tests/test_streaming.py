"""Streaming tables are correct after each micro-batch despite late data, duplicates or failures."""

from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from pipmill import cli
from pipmill.sinks.store import ResultStore
from pipmill.streaming import aggregates, revisions
from pipmill.streaming.runner import StreamOptions, read_stream
from tests.support import builders
from tests.support.builders import make_delivery, make_event
from tests.support.compare import assert_rows_equal


class StreamFeeder:
    """Write files to a landing directory, restarting the streaming query for each one."""

    def __init__(self, spark, folder: Path, table: str, start_query):
        self.spark = spark
        self.table = table
        self.maintain = start_query
        self.landing = folder / "landing"
        self.output = str(folder / "output")
        self.landing.mkdir()

    def deliver(self, *rows: tuple) -> None:
        name = f"{len(list(self.landing.iterdir()))}.parquet"
        pq.write_table(builders.make_arrow_table(self.table, rows), self.landing / name)
        self.catch_up()

    def catch_up(self) -> None:
        stream_df = read_stream(self.spark, str(self.landing), self.table)
        self.maintain(stream_df, output=self.output).awaitTermination()

    def read(self, name: str, *columns: str):
        return ResultStore.open(self.spark, self.output).read(name).select(*columns)


@pytest.fixture
def feed(spark, tmp_path):
    return partial(StreamFeeder, spark, tmp_path)


@pytest.fixture
def deliver_twice(monkeypatch):
    """Fail a micro-batch after its results are written so that it is replayed on restart."""

    def inject_failure(*_):
        raise OSError("stopped on purpose")

    def fail_and_replay(feeder: StreamFeeder, *rows: tuple) -> None:
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(ResultStore, "compact", inject_failure)
            feeder.deliver(*rows)
        feeder.catch_up()

    return fail_and_replay


def test_late_open_event_updates_trade_and_duplicates_are_ignored(feed, deliver_twice):
    options = StreamOptions(state_partitions=2, max_batches=2)
    feeder = feed("order_events", partial(aggregates.maintain_trades, options=options))
    columns = ("order_no", "open_type", "profit", "n_events", "status")
    feeder.deliver(make_event(3, 1, "close", 50.0), make_event(4, 2, "sell"))
    expected = [(1, "close", 50, 1, "closed"), (2, "sell", 0, 1, "open")]
    assert_rows_equal(feeder.read("trades", *columns), expected)
    deliver_twice(feeder, make_event(1, 1, "buy"), make_event(3, 1, "close", 50.0))
    assert_rows_equal(
        feeder.read("trades", *columns), [(1, "buy", 50, 2, "closed"), expected[1]]
    )
    assert (
        len(aggregates.get_trade_store(feeder.spark, feeder.output).live_batches()) == 1
    )


def test_late_tick_updates_subsequent_shifts_for_its_order(feed, deliver_twice):
    feeder = feed("tracker_ticks", revisions.maintain_edge_ratios)
    columns = ("run_id", "shift", "n_observed", "edge_ratio")
    feeder.deliver((1, 1, 2, 0, 4.0), (1, 5000, 2, 0, 2.0), (2, 1, 1, 0, None))
    assert_rows_equal(feeder.read("ratios", *columns), [(1, 2, 2, 1), (2, 1, 0, None)])
    deliver_twice(feeder, (1, 1, 1, 0, -4.0))
    assert_rows_equal(
        feeder.read("ratios", *columns), [(1, 1, 1, 1), (1, 2, 2, 3), (2, 1, 0, None)]
    )


def test_micro_batch_prunes_unaffected_history_buckets(feed):
    feeder = feed("order_events", revisions.maintain_drawdown_alerts)
    feeder.deliver(
        *[
            make_event(1, 1, "close", 0.0, 100.0, run_id=run_id)
            for run_id in (1, 5120, 10**9)
        ]
    )
    # Corrupt the middle run's history bucket so that the test fails if it is scanned.
    Path(feeder.output, "history", "bucket=20", "unreadable.parquet").write_text("junk")
    feeder.deliver(
        *[make_event(2, 2, "close", 0.0, 94.0, run_id=run_id) for run_id in (1, 10**9)]
    )
    assert_rows_equal(feeder.read("alerts", "run_id", "peak"), [(1, 100), (10**9, 100)])


def test_state_partitions_default_to_shuffle_partitions(feed, configure):
    configure({"spark.sql.shuffle.partitions": "3"})
    feeder = feed("order_events", aggregates.maintain_trades)
    feeder.deliver(make_event(1, 1, "buy"))
    assert (
        len(list(Path(feeder.output, "checkpoint", "state", "0").glob("[0-9]*"))) == 3
    )


def test_late_peak_updates_alert_without_duplicating_it(feed, deliver_twice):
    feeder = feed("order_events", revisions.maintain_drawdown_alerts)
    columns = ("level_pct", "event_no", "peak")
    feeder.deliver(
        make_event(2, 2, "close", 0.0, 100.0), make_event(3, 3, "close", 0.0, 95.0)
    )
    feeder.deliver(make_event(9, 9, "buy"))
    assert_rows_equal(feeder.read("alerts", *columns), [(5, 3, 100)])
    deliver_twice(feeder, make_event(1, 1, "close", 0.0, 110.0))
    assert_rows_equal(feeder.read("alerts", *columns), [(5, 2, 110), (10, 3, 110)])


def test_cli_processes_backlog_in_micro_batches(spark, odd_archive, tmp_path):
    landing_dir = str(tmp_path / "landing")
    output_dir = str(tmp_path / "output")
    events_df = builders.make_df(
        spark, "order_events", builders.make_close_events([5, -2]) * 2
    )
    events_df.repartition(2).write.parquet(landing_dir)
    path_args = [
        "--landing",
        landing_dir,
        "--output",
        output_dir,
        "--tables",
        odd_archive,
    ]
    cli.main(["watch", "activity", *path_args, "--files-per-batch", "1"])
    store = aggregates.get_activity_store(spark, output_dir)
    assert len(store.live_batches()) == 2
    assert_rows_equal(store.read("months"), [("Plain", "2021-01", 2, 0, 0, 0, 1, 1, 3)])
