"""Running maximum favourable and adverse excursions (MFE, MAE) per order, not clamped at 0.

Tick counts per order are computed first. Normal-sized orders need one shuffle into bounded-size
partitions and one window. Oversized orders are pre-aggregated to one row per shift before the
shuffle, then scanned in chunks.
Per-shift rows are always on the left side of an outer join, which Spark never broadcasts.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pipmill.keys import RUN_ID_KEYS, Keys
from pipmill.operators.cohorts import get_shift_ranges, count_ticks
from pipmill.plans import scans
from pipmill.plans.joins import lookup_join
from pipmill.plans.sizes import (
    dispatch_by_group_size,
    repartition_for_sort,
    measure_group_sizes,
)

# The number of bars after entry at which runs are compared by a single ratio.
DEFAULT_HORIZON = 10


def mean_profit_by_shift(ticks: DataFrame, run_keys: Keys = RUN_ID_KEYS) -> DataFrame:
    """Return the mean non-null profit per order and shift as ``value``, omitting all-null shifts."""
    non_null_ticks = ticks.filter(F.col("pl").isNotNull())
    return non_null_ticks.groupBy(*run_keys, "order_no", "shift").agg(
        F.avg("pl").alias("value")
    )


def compute_excursions(ticks: DataFrame, run_keys: Keys = RUN_ID_KEYS) -> DataFrame:
    """Compute ``mfe`` and ``mae`` per order and observed shift; null until the first non-null profit."""
    order_keys = [*run_keys, "order_no"]
    sizes = measure_group_sizes(ticks, order_keys)
    return dispatch_by_group_size(
        ticks,
        order_keys,
        ordinary=lambda df: _excursions_windowed(df, order_keys, sizes.total),
        oversized=lambda df: _excursions_chunked(df, order_keys),
        size_bound=sizes.largest,
    )


def excursions_with_entries(
    ticks: DataFrame, entries: DataFrame, run_keys: Keys = RUN_ID_KEYS
) -> DataFrame:
    """Compute excursions and join them to ``entries``, the materialized entries of these ticks."""
    order_keys = [*run_keys, "order_no"]
    sizes = count_ticks(entries)
    return dispatch_by_group_size(
        ticks,
        order_keys,
        # The window output is already partitioned by the join keys, so it is not shuffled again.
        ordinary=lambda df: _excursions_windowed(df, order_keys, sizes.total).join(
            entries, order_keys, "left"
        ),
        oversized=lambda df: lookup_join(
            _excursions_chunked(df, order_keys), entries, order_keys
        ),
        size_bound=sizes.largest,
    )


def excursions_at_horizon(
    ticks: DataFrame, horizon: int, run_keys: Keys = RUN_ID_KEYS
) -> DataFrame:
    """Return the non-null excursions at one shift. Later ticks are skipped and no window is needed."""
    return (
        ticks.filter(F.col("shift") <= horizon)
        .groupBy(*run_keys, "order_no")
        .agg(
            F.max("shift").alias("shift"),
            F.max("pl").alias("mfe"),
            F.min("pl").alias("mae"),
        )
        .filter((F.col("shift") == horizon) & F.col("mfe").isNotNull())
    )


def build_horizon_grid(
    ticks: DataFrame, entries: DataFrame, run_keys: Keys = RUN_ID_KEYS
) -> DataFrame:
    """Return one row per order and shift in its run's range, with null excursions for missing ticks."""
    order_keys = [*run_keys, "order_no"]
    sizes = count_ticks(entries)
    entries_with_range = lookup_join(
        entries, get_shift_ranges(ticks, run_keys), run_keys
    )
    columns = [*order_keys, "shift", "entry_year", "entry_hour", "mfe", "mae"]

    def build_windowed(df: DataFrame) -> DataFrame:
        excursions = _excursions_windowed(df, order_keys, sizes.total)
        return _fill_missing_steps(excursions, entries_with_range, order_keys).select(
            *columns
        )

    def build_chunked(df: DataFrame) -> DataFrame:
        grid = entries_with_range.join(
            df.select(*order_keys).distinct(), order_keys, "left_semi"
        ).withColumn("shift", F.explode(F.sequence("min_shift", "max_shift")))
        return grid.join(
            _excursions_chunked(df, order_keys), [*order_keys, "shift"], "left"
        ).select(*columns)

    return dispatch_by_group_size(
        ticks, order_keys, build_windowed, build_chunked, sizes.largest
    )


def _excursions_windowed(ticks: DataFrame, order_keys: Keys, n_ticks: int) -> DataFrame:
    """Compute running excursions with a window, keeping the last row per shift.

    That row's frame includes every tick at the shift, regardless of how ties are ordered.
    """
    running_window = scans.cumulative_window(order_keys, ["shift"])
    next_shift = F.lead("shift").over(Window.partitionBy(*order_keys).orderBy("shift"))
    excursions = repartition_for_sort(ticks, order_keys, n_ticks).select(
        *order_keys,
        "shift",
        F.max("pl").over(running_window).alias("mfe"),
        F.min("pl").over(running_window).alias("mae"),
        next_shift.eqNullSafe(F.col("shift")).alias("is_repeated"),
    )
    return excursions.filter(~F.col("is_repeated")).drop("is_repeated")


def _excursions_chunked(ticks: DataFrame, order_keys: Keys) -> DataFrame:
    shift_extremes = ticks.groupBy(*order_keys, "shift").agg(
        F.max("pl").alias("mfe"), F.min("pl").alias("mae")
    )
    running_extremes = {
        "mfe": scans.running_max(F.col("mfe")),
        "mae": scans.running_min(F.col("mae")),
    }
    return scans.scan_by_sequence(
        shift_extremes, order_keys, "shift", **running_extremes
    )


def _fill_missing_steps(
    excursions: DataFrame, entries_with_range: DataFrame, order_keys: Keys
) -> DataFrame:
    """Explode each row to fill adjacent missing shifts with nulls, so the dense grid is never shuffled."""
    shift_window = Window.partitionBy(*order_keys).orderBy("shift")
    adjacent_shifts = {
        "previous": F.lag("shift").over(shift_window),
        "following": F.lead("shift").over(shift_window),
    }
    first_shift = F.when(F.col("previous").isNull(), F.col("min_shift")).otherwise(
        F.col("shift")
    )
    last_shift = F.coalesce(F.col("following") - 1, "max_shift")
    is_observed = F.col("horizon") == F.col("shift")
    return (
        excursions.withColumns(adjacent_shifts)
        .join(entries_with_range, list(order_keys), "left")
        .withColumn("horizon", F.explode(F.sequence(first_shift, last_shift)))
        .withColumns(
            {name: F.when(is_observed, F.col(name)) for name in ("mfe", "mae")}
        )
        .withColumn("shift", F.col("horizon"))
    )
