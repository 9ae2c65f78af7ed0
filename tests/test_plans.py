"""Test that shared plan helpers return correct results and split skewed keys across tasks."""

import os
from random import Random
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pipmill.operators import ledger
from pipmill.plans import scans, staging
from pipmill.plans.components import label_components
from pipmill.plans.joins import enrich_stream, lookup_join
from pipmill.queries import archive, backtests, entries, inputs, parameters
from pipmill.session import scoped_settings
from pipmill.sources.tables import read_table, table_path
from tests.support.compare import assert_rows_equal


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode: str = "simple") -> str:
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture(scope="module")
def values() -> list[tuple]:
    rng = Random(5)
    return [
        (
            rng.choice("aaaabc"),
            serial,
            rng.choice((None, None, float(rng.randint(-9, 9)))),
        )
        for serial in rng.sample(range(-200, 400), 300)
    ] + [("single", 10**15, 1.0), ("nulls", 0, None)]


@pytest.mark.parametrize("by_range", [False, True])
def test_running_aggregates_match_window_functions(spark, as_if_huge, values, by_range):
    df = spark.createDataFrame(values, "key string, serial long, x double")
    x = F.col("x")
    aggregates = {
        "total": scans.total(F.zeroifnull(x)),
        "best": scans.running_max(x),
        "worst": scans.running_min(x),
        "earlier_best": scans.running_max(x, inclusive=False),
        "last": scans.running_last(x),
        "previous": scans.running_last(x, inclusive=False),
    }
    if by_range:
        actual_df = scans.scan_sorted(df, ["key"], ["serial"], **aggregates)
    else:
        actual_df = scans.scan_by_sequence(df, ["key"], "serial", **aggregates)
    cumulative_window = Window.partitionBy("key").orderBy("serial")
    preceding_window = cumulative_window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = df.select(
        "*",
        F.sum(F.zeroifnull(x)).over(cumulative_window),
        F.max(x).over(cumulative_window),
        F.min(x).over(cumulative_window),
        F.max(x).over(preceding_window),
        F.last(x, True).over(cumulative_window),
        F.last(x, True).over(preceding_window),
    )
    assert_rows_equal(actual_df, expected_df)


def test_labels_connected_components_of_chain_and_star_graphs_per_scope(spark):
    chain = Random(6).sample(range(100), 100)
    edges = [("chain", a, b) for a, b in zip(chain, chain[1:], strict=False)]
    edges += [("hub", 99, leaf) for leaf in range(50, 100)] * 2
    nodes = [(scope, node) for scope in ("chain", "hub") for node in range(100)]
    actual_df = label_components(
        spark.createDataFrame(nodes, "scope string, node long"),
        "node",
        spark.createDataFrame(edges, "scope string, a long, b long"),
        "label",
        ["scope"],
    )
    assert_rows_equal(
        actual_df,
        [(scope, n, 0 if scope == "chain" else min(n, 50)) for scope, n in nodes],
    )


def test_lookup_join_splits_skewed_key_unlike_plain_join(spark, configure, plan_of):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        }
    )
    skewed_df = spark.range(100_000, numPartitions=8).selectExpr(
        "if(id % 20 = 0, id, 1) AS key", "id"
    )
    counts_df = skewed_df.groupBy("key").count()

    def uses_skew_join(joined_df) -> bool:
        totals_df = joined_df.groupBy("key").agg(F.sum(F.col("id") * F.col("count")))
        totals_df.collect()
        return "skew=true" in plan_of(totals_df)

    assert not uses_skew_join(skewed_df.join(counts_df, "key"))
    assert uses_skew_join(lookup_join(skewed_df, counts_df, ["key"]))


def test_lookup_join_matches_int_and_long_keys(spark):
    lookup_df = spark.createDataFrame([(1, "one")], "id int, name string")
    assert_rows_equal(
        lookup_join(spark.range(2), lookup_df, ["id"], "left"), [(0, None), (1, "one")]
    )


def test_enrich_stream_broadcasts_only_small_lookup_tables(spark, as_if_huge, plan_of):
    df = spark.range(100).selectExpr("id % 2 AS key", "id")
    for n_lookup_rows, expect_broadcast in ((2, True), (50, False)):
        joined_df = enrich_stream(
            df, spark.range(n_lookup_rows).toDF("key"), ["key"], ["id"]
        )
        assert ("Broadcast" in plan_of(joined_df)) == expect_broadcast
        assert_rows_equal(joined_df, df)


def test_top_k_limits_each_group_before_shuffle(spark, plan_of):
    df = spark.range(100).selectExpr("id % 2 AS key", "id")
    assert "row_number(), 3, Partial" in plan_of(
        scans.top_k_per_group(df, ["key"], [F.col("id")], 3)
    )


@pytest.mark.parametrize(
    "query",
    [
        archive.report_order_events,
        archive.backtest_headers,
        backtests.trade_balances,
        backtests.run_correlations,
        backtests.optimal_risk_fraction,
        parameters.sweep_detail,
        entries.horizon_grid,
        entries.stop_target_grid,
        entries.entry_hour_walk_forward,
        parameters.sweep_grid_coverage,
    ],
)
def test_core_plans_stay_in_the_jvm_and_join_on_keys(
    spark, small_archive, plan_of, query
):
    plan = plan_of(query(spark, small_archive))
    for node in ("Python", "InArrow", "Cartesian", "NestedLoop", "SinglePartition"):
        assert node not in plan


def test_report_is_decoded_and_split_only_once(spark, small_archive, plan_of):
    plan = plan_of(archive.report_order_events(spark, small_archive))
    assert plan.count("(?i)<table") == plan.count("(?i)<tr") == 1


def test_scans_use_column_pruning_and_predicate_pushdown(spark, small_archive, plan_of):
    monthly_plan = plan_of(
        backtests.summary_by_month(spark, small_archive), "formatted"
    )
    assert not any(
        token in monthly_plan for token in ("stop_loss", "SortAggregate", "Join")
    )
    rollup_plan = plan_of(backtests.archive_rollup(spark, small_archive), "formatted")
    assert "PushedFilters: [IsNotNull(profit)" in rollup_plan
    assert "body" not in plan_of(
        archive.report_run_keys(spark, small_archive), "formatted"
    )


def get_shuffled_columns(df) -> list[str]:
    """Return the output columns of each shuffle exchange in the physical plan."""
    stack = [df._jdf.queryExecution().executedPlan().executedPlan()]
    shuffled_columns = []
    while stack:
        node = stack.pop()
        stack += [node.children().apply(n) for n in range(node.children().size())]
        if node.nodeName() == "Exchange":
            shuffled_columns.append(node.output().mkString(" "))
    return shuffled_columns


def test_inputs_shared_by_multiple_branches_are_staged(
    spark, small_archive, as_if_huge, plan_of
):
    events_df = read_table(spark, small_archive, "order_events")
    trades_plan = plan_of(ledger.build_trade_table(events_df), "formatted")
    assert "order_events" not in trades_plan and trades_plan.count(") Exchange") <= 4
    assert "tracker_ticks" not in plan_of(
        entries.move_by_hour(spark, small_archive), "formatted"
    )


def test_parameter_strings_are_pruned_before_shuffle(spark, small_archive, configure):
    single_split_shuffles = get_shuffled_columns(
        inputs.load_swept_passes(spark, small_archive)
    )
    assert sum("profit" in columns for columns in single_split_shuffles) == 1
    split_bytes = os.path.getsize(table_path(small_archive, "sweep_passes")) // 50
    configure({"spark.sql.files.maxPartitionBytes": str(split_bytes)})
    multi_split_shuffles = get_shuffled_columns(
        inputs.load_swept_passes(spark, small_archive)
    )
    assert not any("params" in columns for columns in multi_split_shuffles)


def test_scoped_settings_are_restored_after_error(spark):
    conf_keys = ("spark.sql.legacy.javaCharsets", "spark.sql.shuffle.partitions")
    original_values = [spark.conf.get(key) for key in conf_keys]
    with pytest.raises(KeyError), scoped_settings(
        spark, {conf_keys[0]: "true", conf_keys[1]: "3"}
    ):
        raise KeyError
    assert [spark.conf.get(key) for key in conf_keys] == original_values


def test_scratch_scope_deletes_only_data_staged_within_it(spark):
    shared_dir = staging.get_shared_dir(spark).removeprefix("file:")
    df = spark.range(3)
    existing_dfs = staging.stage_as_parquet(df), staging.materialize(df)
    existing_entries = set(os.listdir(shared_dir))
    with pytest.raises(KeyError), staging.scratch_scope(spark):
        staging.run_concurrently(
            spark, lambda: staging.stage_as_parquet(df), lambda: staging.materialize(df)
        )
        output = staging.new_scratch_dir(spark, "output")
        df.write.parquet(output)
        raise KeyError
    assert set(os.listdir(shared_dir)) - existing_entries == {os.path.basename(output)}
    assert [staged_df.count() for staged_df in existing_dfs] == [3, 3]


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        staging.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
