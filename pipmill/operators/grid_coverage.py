"""Measure how much of the grid declared in a parameter file was tested in each period."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pipmill.functions.parameters import parameter_marker, extract_parameter_values
from pipmill.functions.text import evaluate_once, finite_numbers
from pipmill.keys import RUN_KEYS
from pipmill.plans.joins import lookup_join

# Tolerance for matching a value to a grid point, as a fraction of the step size.
_TOLERANCE = 1e-6


def compute_grid_coverage(
    passes: DataFrame, ranges_by_strategy: DataFrame
) -> DataFrame:
    """Compute the pass count, off-grid pass count and fraction of the grid tested per sweep period.

    ``at_limit`` lists the parameters for which the most profitable on-grid pass is at a range
    boundary, which suggests widening that range. Ties go to the lowest ``pass_no`` and duplicates
    count once. Without a complete grid, every metric except ``n_passes`` is null.

    Grid indices are computed arithmetically, so the grid is never enumerated, however large.
    """
    is_complete = F.forall("ranges", lambda axis: axis["n_values"].isNotNull())
    grids = ranges_by_strategy.filter((F.size("ranges") > 0) & is_complete).select(
        "strategy", "ranges"
    )
    grids_with_markers = grids.withColumn(
        "markers", F.transform("ranges.name", parameter_marker)
    )
    values = evaluate_once(
        extract_parameter_values(F.col("params"), F.col("markers")), finite_numbers
    )
    on_grid = F.col("steps").isNotNull()
    period_stats = (
        lookup_join(passes, grids_with_markers, ["strategy"], "left")
        .select(
            *RUN_KEYS,
            "pass_no",
            "profit",
            _grid_indices(values, F.col("ranges")).alias("steps"),
        )
        .distinct()
        .groupBy(*RUN_KEYS, "steps")
        .agg(
            F.count("*").alias("n_passes"),
            F.min(F.struct(-F.col("profit"), "pass_no")).alias("standing"),
        )
        .groupBy(*RUN_KEYS)
        .agg(
            F.sum("n_passes").alias("n_passes"),
            F.sum(F.when(on_grid, 0).otherwise(F.col("n_passes"))).alias("n_stray"),
            F.count("steps").alias("n_tested"),
            F.min_by("steps", F.when(on_grid, F.col("standing"))).alias("winner"),
        )
    )
    has_grid = F.col("ranges").isNotNull()
    grid_size = F.aggregate(
        "ranges.n_values", F.lit(1.0), lambda product, count: product * count
    )
    return lookup_join(period_stats, grids, ["strategy"], "left").select(
        *RUN_KEYS,
        "n_passes",
        *[
            F.when(has_grid, F.col(name)).alias(name)
            for name in ("n_stray", "n_tested")
        ],
        (F.col("n_tested") / grid_size).alias("coverage"),
        F.array_compact(F.zip_with("winner", "ranges", _boundary_parameter_name)).alias(
            "at_limit"
        ),
    )


def _grid_indices(values: Column, ranges: Column) -> Column:
    """Return each value's zero-based index in its range, or null if any value is off the grid."""

    def to_grid_index(value: Column, axis: Column) -> Column:
        start = axis["range_start"]
        step = axis["range_step"]
        nearest_index = F.rint((value - start) / step).try_cast("bigint")
        is_close = F.abs(value - (start + nearest_index * step)) <= _TOLERANCE * F.abs(
            step
        )
        return F.when(
            is_close & nearest_index.between(0, axis["n_values"] - 1), nearest_index
        )

    def null_if_incomplete(indices: Column) -> Column:
        return F.when(F.forall(indices, lambda step: step.isNotNull()), indices)

    return evaluate_once(F.zip_with(values, ranges, to_grid_index), null_if_incomplete)


def _boundary_parameter_name(step: Column, axis: Column) -> Column:
    last_index = axis["n_values"] - 1
    return F.when((last_index > 0) & ((step == 0) | (step == last_index)), axis["name"])
