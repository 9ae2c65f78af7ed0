"""Significance tests for run profitability, with multiple-testing correction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pipmill.functions.statistics import sharpe_ratio, student_t_sf
from pipmill.keys import RUN_ID_KEYS, Keys
from pipmill.plans import scans
from pipmill.plans.staging import materialize


def compute_run_significance(
    closing_events: DataFrame,
    false_discovery_rate: float = 0.1,
    run_keys: Keys = RUN_ID_KEYS,
) -> DataFrame:
    """Apply a one-sided t-test to each run's mean profit, with Benjamini-Hochberg correction.

    The expected fraction of false positives among runs flagged ``significant`` is at most
    ``false_discovery_rate``. A run with zero profit variance is not tested: its ``t_value``,
    ``p_value`` and ``q_value`` are null, and it is excluded from the correction.
    """
    t_value = sharpe_ratio(F.col("profit")) * F.sqrt(F.count("*"))
    run_stats = closing_events.groupBy(*run_keys).agg(
        F.count("*").alias("n_trades"),
        F.avg("profit").alias("profit_mean"),
        t_value.alias("t_value"),
    )
    p_value = student_t_sf(F.col("t_value"), F.col("n_trades") - 1)
    test_results = materialize(run_stats.withColumn("p_value", p_value))
    is_significant = (F.col("q_value") <= false_discovery_rate).eqNullSafe(True)
    with_q_values = test_results.join(
        compute_q_values(test_results, run_keys), list(run_keys), "left"
    )
    return with_q_values.withColumn("significant", is_significant)


def compute_q_values(test_results: DataFrame, keys: Keys) -> DataFrame:
    """Compute the Benjamini-Hochberg ``q_value`` for each test with a non-null ``p_value``.

    Both the ranking and the running minimum span the whole table, so they use chunked scans.
    """
    p_values = test_results.select(*keys, "p_value").filter(
        F.col("p_value").isNotNull()
    )
    n_tests = p_values.count()
    ranked = scans.with_row_number(p_values, [], ["p_value", *keys], "rank", start=1)
    reverse_ranked = ranked.withColumn("n_weaker", n_tests - F.col("rank"))
    q_value = scans.running_min(n_tests * F.col("p_value") / F.col("rank"))
    return scans.scan_by_sequence(
        reverse_ranked, [], "n_weaker", q_value=q_value
    ).select(*keys, "q_value")
