"""Test that task count scales with rows, not the shuffle partition setting, with identical results."""

import re
import uuid
from collections.abc import Callable
from datetime import date
from itertools import product
from random import Random

import pytest

from pipmill.keys import RUN_KEYS
from pipmill.models import forecast
from pipmill.plans.sizes import dispatch_by_group_size
from pipmill.queries import entries
from pipmill.session import GROUP_ROWS_KEY, TASK_ROWS_KEY
from pipmill.sources.tables import read_table
from tests.support.builders import make_df, write_archive
from tests.support.compare import assert_rows_equal, collect_rows, select

N_PORTIONS = 20


@pytest.fixture(scope="module")
def ticks() -> list[tuple]:
    """Generate multi-year tick paths with ties, nulls, duplicates, a large run and a long-lived order."""
    rng, rows = Random(3), []
    for run_id, n_orders in ((1, 150), (2, 30), (3, 1)):
        for order_no in range(n_orders):
            entry_epoch = rng.choice((0, 400, 1200)) * 86400 + rng.randrange(3) * 3600
            for shift in range(70 if run_id == 3 else rng.randint(1, 5)):
                pl = rng.choice((None, -0.0, *map(float, range(-4, 7))))
                rows += [
                    (run_id, order_no, shift, entry_epoch + shift, pl)
                ] * rng.choice((1, 1, 2))
    return rows


@pytest.fixture(scope="module")
def tick_archive(ticks, tmp_path_factory) -> str:
    return write_archive(
        tmp_path_factory.mktemp("ticks") / "archive", tracker_ticks=ticks
    )


@pytest.fixture
def portioned(spark, configure, ticks):
    """Return a helper that collects a query and asserts some stage has at least N_PORTIONS tasks."""

    def run_query(
        query: Callable, archive: str, n_rows: int = len(ticks)
    ) -> list[tuple]:
        configure(
            {
                "spark.sql.shuffle.partitions": "2",
                TASK_ROWS_KEY: str(n_rows // N_PORTIONS),
            }
        )
        sc = spark.sparkContext
        job_group_id = uuid.uuid4().hex
        sc.setLocalProperty("spark.jobGroup.id", job_group_id)
        try:
            rows = collect_rows(query(spark, archive))
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        tracker = sc.statusTracker()
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
        stages = filter(
            None,
            (
                tracker.getStageInfo(stage_id)
                for job in jobs
                for stage_id in job.stageIds
            ),
        )
        assert max(stage.numTasks for stage in stages) >= N_PORTIONS
        return rows

    return run_query


def test_entry_hour_walk_forward_scales_partitions(portioned, tick_archive):
    actual = portioned(entries.entry_hour_walk_forward, tick_archive)
    assert_rows_equal(actual, select(tick_archive, "entry_hour_walk_forward"))


@pytest.mark.parametrize("largest_group", ["100000", "60"])
def test_distribution_drift_scales_partitions(
    portioned, tick_archive, configure, largest_group
):
    configure({GROUP_ROWS_KEY: largest_group})
    actual = portioned(entries.move_distribution_drift, tick_archive)
    assert_rows_equal(actual, select(tick_archive, "move_distribution_drift"))


@pytest.mark.parametrize("largest_group", ["100000", "60"])
def test_quartile_computation_scales_partitions(
    portioned, tick_archive, configure, largest_group
):
    configure({GROUP_ROWS_KEY: largest_group})
    assert_rows_equal(
        portioned(entries.move_all, tick_archive), select(tick_archive, "move_all")
    )


def test_oversized_groups_are_flagged_without_shuffle_or_sort(spark, configure):
    configure({GROUP_ROWS_KEY: "60"})
    df = spark.range(200, numPartitions=1).selectExpr(
        "if(id % 2 = 0, -1, id) AS key", "id"
    )
    actual_df = dispatch_by_group_size(
        df,
        ["key"],
        lambda small_df: small_df,
        lambda large_df: large_df.filter("id < 10"),
    )
    [staged_path] = actual_df.inputFiles()
    assert [row.id for row in spark.read.parquet(staged_path).collect()] == list(
        range(200)
    )
    assert_rows_equal(actual_df, df.filter("key > 0 OR id < 10"))


@pytest.mark.parametrize("largest_group", ["100000", "40"])
def test_move_by_hour_scales_partitions(
    portioned, tick_archive, configure, largest_group
):
    configure({GROUP_ROWS_KEY: largest_group})
    assert_rows_equal(
        portioned(entries.move_by_hour, tick_archive),
        select(tick_archive, "move_by_hour"),
    )


def test_similar_parameter_set_search_scales_partitions(spark, portioned, tmp_path):
    rng = Random(4)
    passes = [
        (
            "S",
            symbol,
            "H1",
            date(2021, month, 1),
            [fast / 10, float(slow)],
            rng.gauss(fast, 3),
        )
        for symbol, month, fast, slow in product("AB", range(1, 6), range(5), range(4))
    ]
    passes_df = spark.createDataFrame(
        passes, [*RUN_KEYS, "param_values", "profit"]
    ).coalesce(1)

    def train_and_score(_, output):
        return forecast.train_next_period(passes_df, output).read("scores")

    expected = collect_rows(train_and_score(spark, str(tmp_path / "whole")))
    assert len(expected) == 40
    assert_rows_equal(
        portioned(train_and_score, str(tmp_path / "portioned"), 8 * len(passes)),
        expected,
    )
