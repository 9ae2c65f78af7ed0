"""Analysis of the profit surface over a sweep's parameter grid.

Two parameter sets are neighbours if they differ in exactly one parameter, and the two values are
adjacent among those tested in the sweep. Neighbours are found by computing their coordinates and
looking them up with an equi-join, so the cost is linear in the number of sets, not quadratic.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pipmill.keys import PARAMETER_SET_KEYS, SWEEP_KEYS
from pipmill.operators import sweeps
from pipmill.plans import scans
from pipmill.plans.components import label_components
from pipmill.plans.joins import lookup_join
from pipmill.plans.staging import materialize

# Identifies a grid axis: one swept parameter within a sweep.
AXIS_KEY = (*SWEEP_KEYS, "position")


def replace_element_at(values: Column, position: Column, value: Column) -> Column:
    """Return the array ``values`` with the element at zero-based ``position`` set to ``value``."""
    return F.transform(
        values,
        lambda element, index: F.when(index == position, value).otherwise(element),
    )


def explode_coordinates(param_sets: DataFrame) -> DataFrame:
    """Explode each parameter set into one row per parameter with its ``position`` and ``value``."""
    return param_sets.select(
        "*", F.posexplode("param_values").alias("position", "value")
    )


def get_axis_steps(param_sets: DataFrame) -> DataFrame:
    """Pair each axis ``value`` with the next lower one, ``below``. The lowest value has no row."""
    axis_values = explode_coordinates(param_sets).select(*AXIS_KEY, "value").distinct()
    previous_value = scans.running_last(F.col("value"), inclusive=False)
    return scans.scan_sorted(
        axis_values, AXIS_KEY, ["value"], below=previous_value
    ).dropna()


def find_neighbour_pairs(param_sets: DataFrame) -> DataFrame:
    """Return each pair of neighbours once, as the indexes ``a`` and ``b`` with their mean profits."""
    neighbour_values = replace_element_at(
        F.col("param_values"), F.col("position"), F.col("below")
    )
    with_steps = lookup_join(
        explode_coordinates(param_sets),
        get_axis_steps(param_sets),
        [*AXIS_KEY, "value"],
    )
    candidates = with_steps.select(
        *SWEEP_KEYS,
        neighbour_values.alias("param_values"),
        F.col("idx").alias("a"),
        F.col("profit_mean").alias("profit_a"),
    )
    tested_sets = param_sets.withColumnsRenamed({"idx": "b", "profit_mean": "profit_b"})
    return candidates.join(tested_sets, list(PARAMETER_SET_KEYS)).drop("param_values")


def compute_neighbourhood_profit(sweep_results: DataFrame) -> DataFrame:
    """Compute the mean and minimum profit over each parameter set and its neighbours.

    A low minimum exposes an isolated peak that is likely due to chance.
    """
    param_sets = materialize(sweeps.build_sweep_summary(sweep_results, ["profit_mean"]))
    both_directions = F.stack(F.lit(2), "a", "profit_b", "b", "profit_a").alias(
        "idx", "profit_mean"
    )
    neighbourhood_stats = (
        find_neighbour_pairs(param_sets)
        .select(*SWEEP_KEYS, both_directions)
        .unionByName(param_sets.drop("param_values"))
        .groupBy(*SWEEP_KEYS, "idx")
        .agg(
            (F.count("*") - 1).cast("int").alias("n_neighbours"),
            F.avg("profit_mean").alias("plateau_mean"),
            F.min("profit_mean").alias("plateau_min"),
        )
    )
    return param_sets.join(neighbourhood_stats, [*SWEEP_KEYS, "idx"])


def find_profitable_regions(sweep_results: DataFrame) -> DataFrame:
    """Find the connected components of parameter sets with a positive mean profit in each grid."""
    param_sets = materialize(sweeps.build_sweep_summary(sweep_results, ["profit_mean"]))
    edges = find_neighbour_pairs(param_sets).filter(
        (F.col("profit_a") > 0) & (F.col("profit_b") > 0)
    )
    profitable_sets = param_sets.filter(F.col("profit_mean") > 0)
    return (
        label_components(profitable_sets, "idx", edges, "region_idx", SWEEP_KEYS)
        .groupBy(*SWEEP_KEYS, "region_idx")
        .agg(
            F.count("*").alias("n_sets"),
            F.avg("profit_mean").alias("region_mean"),
            F.min_by("idx", F.struct(-F.col("profit_mean"), "idx")).alias("best_idx"),
        )
    )
