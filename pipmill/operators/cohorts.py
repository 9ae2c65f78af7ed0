"""Derive entry times for tracked orders and group them into cohorts by entry year and hour."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pipmill.functions.times import pad_two_digits, wall_clock
from pipmill.keys import RUN_ID_KEYS, Keys
from pipmill.plans.joins import lookup_join
from pipmill.plans.sizes import Sizes


def get_order_entries(
    ticks: DataFrame,
    run_keys: Keys = RUN_ID_KEYS,
    zone: str = "UTC",
    log_order: Keys = (),
) -> DataFrame:
    """Return each order's wall-clock entry time in ``zone``, with its year and hour.

    The entry is the order's earliest tick, or its first by the ``log_order`` columns if given.
    """
    entry_epoch = (
        F.min_by("tick_epoch", F.struct(*log_order))
        if log_order
        else F.min("tick_epoch")
    )
    orders = ticks.groupBy(*run_keys, "order_no").agg(
        entry_epoch.alias("entry_epoch"), F.count("*").alias("n_rows")
    )
    entry_time = wall_clock(F.col("entry_epoch"), zone)
    return orders.select(
        *run_keys,
        "order_no",
        "entry_epoch",
        entry_time.alias("entry_time"),
        F.year(entry_time).alias("entry_year"),
        F.hour(entry_time).alias("entry_hour"),
        "n_rows",
    )


def count_ticks(entries: DataFrame) -> Sizes:
    """Return the tick count of the largest order and the total across all orders."""
    return Sizes.of(entries, "n_rows")


def count_cohort_orders(
    entries: DataFrame, cohort_keys: Keys, run_keys: Keys = RUN_ID_KEYS
) -> DataFrame:
    """Count the orders in each cohort, regardless of which shifts they reach."""
    return entries.groupBy(*run_keys, *cohort_keys).agg(F.count("*").alias("n_orders"))


def get_shift_ranges(ticks: DataFrame, run_keys: Keys = RUN_ID_KEYS) -> DataFrame:
    """Return ``min_shift`` and ``max_shift`` for each run."""
    return ticks.groupBy(*run_keys).agg(
        F.min("shift").alias("min_shift"), F.max("shift").alias("max_shift")
    )


def cohort_domain(
    ticks: DataFrame, entries: DataFrame, run_keys: Keys = RUN_ID_KEYS
) -> DataFrame:
    """Return the dimensions of each run's result sheets: entry years, entry hours and shift range."""
    entry_dimensions = entries.groupBy(*run_keys).agg(
        F.count("*").alias("n_orders"),
        F.sort_array(F.collect_set("entry_year")).alias("entry_years"),
        F.sort_array(F.collect_set("entry_hour")).alias("entry_hours"),
    )
    return entry_dimensions.join(get_shift_ranges(ticks, run_keys), list(run_keys))


def year_cohort() -> Column:
    """Return an order's entry-year cohort label, such as ``Y2021``."""
    return F.concat(F.lit("Y"), F.col("entry_year").cast("string"))


def hour_cohort() -> Column:
    """Return an order's entry-hour cohort label, such as ``H09``."""
    return F.concat(F.lit("H"), pad_two_digits(F.col("entry_hour")))


def select_cohort_ticks(
    ticks: DataFrame,
    entries: DataFrame,
    cohorts: Sequence[str],
    run_keys: Keys = RUN_ID_KEYS,
) -> DataFrame:
    """Return all ticks of the orders in the given cohorts, once per matching ``cohort``."""
    cohort_orders = entries.select(
        *run_keys,
        "order_no",
        F.explode(F.array(year_cohort(), hour_cohort())).alias("cohort"),
    ).filter(F.col("cohort").isin(*cohorts))
    return lookup_join(ticks, cohort_orders, [*run_keys, "order_no"]).select(
        "cohort", *ticks.columns
    )
