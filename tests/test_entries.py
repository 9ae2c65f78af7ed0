"""Tests for edge ratios, distributions and signal overlap on small, hand-checkable P&L paths."""

import itertools
from random import Random

import pytest

from pipmill.operators import cohorts, signals
from pipmill.queries import entries
from tests.support import builders
from tests.support.compare import assert_matches_sql, assert_rows_equal, select

# Order 2 ends early. Order 3 has no tick at shift 1 and two at shift 2.
TICKS = [
    (1, 1, 1, 1609750800, -2),
    (1, 1, 2, 1609754400, 4),
    (1, 1, 3, 1609758000, 1),
    (1, 2, 1, 1609837200, 2),
    (1, 2, 2, 1609840800, -6),
    (1, 3, 2, 1641308400, 3),
    (1, 3, 2, 1641308460, -1),
    (1, 3, 3, 1641312000, 5),
]


@pytest.fixture(scope="module")
def ticks(spark):
    return builders.make_df(spark, "tracker_ticks", TICKS)


def make_entries_and_runs(spark, entry_minutes: dict[int, set[int]]):
    ticks = [
        (run, minute, 0, 60 * minute + 59, None)
        for run in entry_minutes
        for minute in entry_minutes[run]
    ]
    runs = [
        (run, "validation", "S", "USDJPY", "H1", builders.END, None)
        for run in entry_minutes
    ]
    entries_df = cohorts.get_order_entries(
        builders.make_df(spark, "tracker_ticks", ticks)
    )
    return entries_df, builders.make_df(spark, "test_runs", runs)


def test_edge_matrix_pivots_a_day_of_minute_bars_to_one_row_per_cohort(ask):
    ticks = builders.make_path_ticks(1, 1, [-1, *range(2, 1501)])
    wide_pdf = ask(entries.edge_matrix_wide, tracker_ticks=ticks).toPandas()
    assert list(wide_pdf.columns[4:]) == [str(shift) for shift in range(1, 1501)]
    assert wide_pdf.iloc[:, 3:].values.tolist() == [[1, *range(1, 1501)]] * 3


@pytest.mark.parametrize(
    "query", [entries.order_excursions, entries.horizon_grid, entries.edge_ratio_hour]
)
def test_single_window_edge_case_paths_match_sql(spark, odd_archive, query):
    assert_matches_sql(query(spark, odd_archive), odd_archive, query.__name__)


def test_entry_is_earliest_tick_unless_log_order_is_given(spark):
    ticks_df = builders.make_df(
        spark, "tracker_ticks", [(1, 1, 1, 7200, 0), (1, 1, 2, 3600, 0)]
    )
    assert cohorts.get_order_entries(ticks_df).first().entry_hour == 1
    assert (
        cohorts.get_order_entries(ticks_df, log_order=["shift"], zone="Asia/Tokyo")
        .first()
        .entry_hour
        == 11
    )


@pytest.mark.parametrize("min_overlap", [0.2, 0.5, 0.8])
def test_overlapping_pairs_match_brute_force(spark, min_overlap):
    rng = Random(3)
    entry_minutes = {
        run: {0, *rng.sample(range(1, 12), rng.randint(0, 9))} for run in range(70)
    }
    overlaps = [
        (
            a,
            b,
            len(entry_minutes[a] & entry_minutes[b])
            / len(entry_minutes[a] | entry_minutes[b]),
        )
        for a, b in itertools.combinations(entry_minutes, 2)
    ]
    pairs_df = signals.find_overlapping_pairs(
        *make_entries_and_runs(spark, entry_minutes), min_overlap
    )
    expected = [pair for pair in overlaps if pair[2] >= min_overlap]
    assert_rows_equal(pairs_df.select("run_a", "run_b", "overlap"), expected)


@pytest.mark.usefixtures("as_if_huge")
def test_pairs_of_identical_runs_are_spread_across_partitions(spark):
    pairs_df = signals.find_overlapping_pairs(
        *make_entries_and_runs(spark, dict.fromkeys(range(2000), {1, 2}))
    )
    pairs_pdf = (
        pairs_df.selectExpr("run_a", "run_b", "spark_partition_id() AS task")
        .toArrow()
        .to_pandas()
    )
    assert (pairs_pdf.run_a < pairs_pdf.run_b).all()
    assert (
        len(pairs_pdf)
        == (pairs_pdf.run_a * 2000 + pairs_pdf.run_b).nunique()
        == 2000 * 1999 // 2
    )
    assert pairs_pdf.task.value_counts(normalize=True).max() < 0.25


def test_clustering_is_transitive_and_counts_duplicate_runs(spark):
    chain = {40 - step: {step, step + 1, step + 2} for step in range(30)}
    duplicates = dict.fromkeys(range(100, 400), chain[40])
    clusters_df = signals.cluster_runs(
        *make_entries_and_runs(spark, {**chain, **duplicates, 7: {500}})
    )
    degrees = {
        **dict.fromkeys(chain, 2),
        11: 1,
        39: 302,
        40: 301,
        **dict.fromkeys(duplicates, 301),
    }
    assert_rows_equal(
        clusters_df, [(7, 7, 1, 0), *((run, 11, 330, n) for run, n in degrees.items())]
    )
