"""From the passes of parameter sweeps to statistics per parameter set.

Strategies sweep different parameters, so a set is the array ``param_values``, in the order of the
strategy's parameter file. That lets one plan serve all strategies without listing their names.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pipmill.functions.parameters import (
    parse_parameters,
    parameter_marker,
    extract_parameter_values,
)
from pipmill.functions.statistics import share, sharpe_ratio
from pipmill.functions.text import evaluate_once, finite_number, finite_numbers
from pipmill.keys import PARAMETER_SET_KEYS, RUN_KEYS, SWEEP_KEYS, Keys
from pipmill.plans import scans
from pipmill.plans.joins import lookup_join
from pipmill.plans.quantiles import aggregate_with_quantiles
from pipmill.plans.sizes import largest_group
from pipmill.plans.staging import with_columns_evaluated_once, materialize

PASS_KEY = (*RUN_KEYS, "pass_no")
PASS_MEASURES = (
    "profit",
    "total_trades",
    "profit_factor",
    "expected_payoff",
    "drawdown",
    "drawdown_pct",
)

# The measures whose minimum, mean and maximum a summary shows, by the prefix of their columns.
_RANGED_MEASURES = {
    "profit": "profit",
    "trades": "total_trades",
    "pf": "profit_factor",
    "payoff": "expected_payoff",
}
_RANGE_STATISTICS = {"min": F.min, "mean": F.avg, "max": F.max}

SUMMARY_COLUMNS = (
    "cnt",
    "profit_sum",
    "sr",
    *(
        f"{prefix}_{suffix}"
        for prefix in _RANGED_MEASURES
        for suffix in _RANGE_STATISTICS
    ),
)


def explode_pass_parameters(passes: DataFrame) -> DataFrame:
    """One row per pass and parameter name, swept or not, with its value as text and as a number."""
    return (
        passes.select(*PASS_KEY, "params")
        .distinct()
        .select(*PASS_KEY, F.inline(parse_parameters(F.col("params"))))
        .withColumn("number_value", finite_number(F.col("text_value")))
    )


def build_swept_markers(swept_names: DataFrame) -> DataFrame:
    """For each strategy that sweeps something, the ``markers`` to look for in parameter texts."""
    markers = F.transform("names", parameter_marker).alias("markers")
    return swept_names.filter(F.size("names") > 0).select("strategy", markers)


def parse_param_values(marked_passes: DataFrame) -> DataFrame:
    """Turn ``markers`` into the numbers that ``params`` gives, leaving out passes that lack any."""
    numbers = evaluate_once(
        extract_parameter_values(F.col("params"), F.col("markers")), finite_numbers
    )
    valued = with_columns_evaluated_once(marked_passes, param_values=numbers)
    return valued.filter(F.col("param_values").isNotNull()).drop("markers")


def with_param_values(passes: DataFrame, swept_names: DataFrame) -> DataFrame:
    """The passes that have a number for each swept name of their strategy, with these numbers."""
    return parse_param_values(
        lookup_join(passes, build_swept_markers(swept_names), ["strategy"])
    )


def get_swept_passes(passes: DataFrame, swept_names: DataFrame) -> DataFrame:
    """Loaded passes with their ``param_values``, each once however often it is stored."""
    # Unlike distinct(), aggregates that a query does not use are pruned from its scan.
    once = [F.min(name).alias(name) for name in PASS_MEASURES]
    return (
        with_param_values(passes, swept_names)
        .groupBy(*PASS_KEY, "param_values")
        .agg(*once)
    )


def build_sweep_detail(swept: DataFrame, periods: DataFrame) -> DataFrame:
    """The passes of all periods with their ``test_period`` label, null if no period fits."""
    labels = periods.select("strategy", "period_end", "test_period")
    return lookup_join(swept, labels, ["strategy", "period_end"], "left").select(
        *RUN_KEYS, "test_period", "param_values", *PASS_MEASURES
    )


def aggregate_set_statistics(
    swept: DataFrame, columns: Keys = SUMMARY_COLUMNS
) -> DataFrame:
    """The chosen statistics of each parameter set over its passes. Absent periods are not zeros."""
    return swept.groupBy(*PARAMETER_SET_KEYS).agg(
        *[_statistic_column(name).alias(name) for name in columns]
    )


def with_set_index(sets: DataFrame) -> DataFrame:
    """Number each sweep's sets as ``idx``, from 0 in ascending order of their values."""
    others = [name for name in sets.columns if name not in SWEEP_KEYS]
    return scans.with_row_number(sets, SWEEP_KEYS, ["param_values"], "idx").select(
        *SWEEP_KEYS, "idx", *others
    )


def build_sweep_summary(swept: DataFrame, columns: Keys = SUMMARY_COLUMNS) -> DataFrame:
    """The numbered statistics of every parameter set."""
    return with_set_index(aggregate_set_statistics(swept, columns))


def period_profits(swept: DataFrame) -> DataFrame:
    """The mean ``profit`` of each set's passes in each period in which it was tested."""
    return swept.groupBy(*PARAMETER_SET_KEYS, "period_end").agg(
        F.avg("profit").alias("profit")
    )


def compute_sensitivity(swept: DataFrame, swept_parameters: DataFrame) -> DataFrame:
    """Profit by the value of each swept parameter alone, pooling periods and other parameters."""
    passes = materialize(swept.select(*PARAMETER_SET_KEYS, "profit"))
    keys = [*SWEEP_KEYS, "position", "param_value"]
    each_value = F.posexplode("param_values").alias("position", "param_value")
    profits = aggregate_with_quantiles(
        passes.select(*SWEEP_KEYS, each_value, "profit"),
        keys,
        [
            F.count("*").alias("cnt"),
            F.avg("profit").alias("profit_mean"),
            share(F.col("profit") > 0).alias("profitable_share"),
        ],
        "profit",
        {"profit_median": 0.5},
        size_bound=largest_group(passes, SWEEP_KEYS),
    )
    sets = passes.select(*PARAMETER_SET_KEYS).distinct().select(*SWEEP_KEYS, each_value)
    described = profits.join(
        sets.groupBy(*keys).agg(F.count("*").alias("n_sets")), keys
    )
    return lookup_join(described, swept_parameters, ["strategy", "position"]).select(
        *SWEEP_KEYS,
        "name",
        "param_value",
        "cnt",
        "n_sets",
        "profit_mean",
        "profit_median",
        "profitable_share",
    )


def _statistic_column(name: str) -> Column:
    match name:
        case "cnt":
            return F.count("*")
        case "n_periods":
            return F.count_distinct("period_end")
        case "last_period_end":
            return F.max("period_end")
        case "profit_sum":
            return F.sum("profit")
        case "sr":
            return sharpe_ratio(F.col("profit"))
        case "worst_drawdown":
            return F.max("drawdown")
    prefix, _, suffix = name.partition("_")
    return _RANGE_STATISTICS[suffix](_RANGED_MEASURES[prefix])
