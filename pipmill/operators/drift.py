"""Detect drift in an entry signal's profit distribution with two-sample Kolmogorov-Smirnov tests."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pipmill.keys import RUN_ID_KEYS, Keys
from pipmill.operators.cohorts import count_ticks
from pipmill.plans import scans
from pipmill.plans.joins import lookup_join
from pipmill.plans.sizes import (
    dispatch_by_group_size,
    repartition_for_sort,
    partitioned_lookup_join,
)
from pipmill.plans.staging import materialize, stage_as_parquet

# The 95% quantile of the Kolmogorov distribution.
KS_CRITICAL_VALUE = 1.358


def detect_yearly_drift(
    ticks: DataFrame,
    entries: DataFrame,
    critical_value: float = KS_CRITICAL_VALUE,
    run_keys: Keys = RUN_ID_KEYS,
) -> DataFrame:
    """Compare each entry year's open profits at a shift with those of the nearest earlier year.

    ``distance`` is the maximum gap between the two empirical CDFs, and ``gap_pl`` is the lowest
    profit at which it occurs. Null profits are excluded and duplicate ticks are counted.

    Ticks of the later year are weighted by the earlier year's sample size, and ticks of the earlier
    year by the negated sample size of the later year, so the gap is an exact running sum. One task
    computes it for all years of a run and shift; oversized groups are split across tasks.
    """
    order_keys = [*run_keys, "order_no"]
    shift_keys = [*run_keys, "shift"]
    sizes = count_ticks(entries)

    def with_entry_year(df: DataFrame) -> DataFrame:
        entry_years = entries.select(*order_keys, "entry_year")
        return partitioned_lookup_join(df, entry_years, order_keys, sizes).drop(
            "order_no"
        )

    gaps = dispatch_by_group_size(
        ticks.filter(F.col("pl").isNotNull()).select(*order_keys, "shift", "pl"),
        shift_keys,
        # Double the row estimate because a tick is used in up to two comparisons.
        ordinary=lambda df: _max_cdf_gaps_local(
            repartition_for_sort(with_entry_year(df), shift_keys, 2 * sizes.total),
            shift_keys,
        ),
        oversized=lambda df: _max_cdf_gaps_distributed(
            materialize(with_entry_year(df)), shift_keys
        ),
    )
    n, m = F.col("n_ticks"), F.col("n_previous")
    ks_statistic = F.abs("widest.gap").cast("double") / (n.cast("double") * m)
    return gaps.select(
        *shift_keys,
        "entry_year",
        "previous_year",
        "n_ticks",
        "n_previous",
        ks_statistic.alias("distance"),
        F.col("widest.pl").alias("gap_pl"),
        (ks_statistic > critical_value * F.sqrt(1 / n + 1 / m)).alias("drifted"),
    )


def _max_cdf_gaps_local(ticks: DataFrame, shift_keys: Keys) -> DataFrame:
    """Compute maximum CDF gaps for ticks partitioned by ``shift_keys``, without another shuffle."""
    year_keys = [*shift_keys, "entry_year"]
    year_window = Window.partitionBy(*shift_keys).orderBy("entry_year")
    # Adding 0 normalizes -0.0 to 0.0, as grouping by profit does.
    current_sample = F.collect_list(F.col("pl") + 0.0).alias("own")
    previous_sample = F.when(F.isnotnull("previous_year"), F.col("earlier")).otherwise(
        F.array()
    )
    in_current_sample = F.col("place") < F.col("n_ticks")
    weight = F.when(in_current_sample, F.col("n_previous")).otherwise(-F.col("n_ticks"))
    metadata_columns = ("previous_year", "n_ticks", "n_previous")
    return (
        ticks.groupBy(*year_keys)
        .agg(current_sample, F.count("*").alias("n_ticks"))
        .withColumns(
            {
                **_previous_year_columns(year_window),
                "earlier": F.lag("own").over(year_window),
            }
        )
        .dropna(subset=[*shift_keys, "n_previous"])
        .select(
            *year_keys,
            *metadata_columns,
            F.posexplode(F.concat("own", previous_sample)).alias("place", "pl"),
        )
        .withColumn(
            "gap", F.sum(weight).over(Window.partitionBy(*year_keys).orderBy("pl"))
        )
        .groupBy(*year_keys)
        .agg(*[F.first(name).alias(name) for name in metadata_columns], _max_cdf_gap())
    )


def _max_cdf_gaps_distributed(ticks: DataFrame, shift_keys: Keys) -> DataFrame:
    """Compute the same result as ``_max_cdf_gaps_local`` for groups too large for one task."""
    year_keys = [*shift_keys, "entry_year"]
    year_window = Window.partitionBy(*shift_keys).orderBy("entry_year")
    next_year_columns = {
        "next_year": F.lead("entry_year").over(year_window),
        "n_next": F.lead("n_ticks").over(year_window),
    }
    tick_counts = ticks.groupBy(*year_keys).agg(F.count("*").alias("n_ticks"))
    year_stats = stage_as_parquet(
        tick_counts.withColumns(
            {**_previous_year_columns(year_window), **next_year_columns}
        )
    )
    comparison_weights = F.stack(
        F.lit(2), "entry_year", "n_previous", "next_year", -F.col("n_next")
    )
    weights = (
        lookup_join(ticks, year_stats, year_keys)
        .select(*shift_keys, "pl", comparison_weights.alias("entry_year", "weight"))
        .filter(F.col("weight").isNotNull())
        .groupBy(*year_keys, "pl")
        .agg(F.sum(F.col("weight").cast("decimal(19, 0)")).alias("weight"))
    )
    gaps = scans.scan_sorted(
        weights, year_keys, ["pl"], gap=scans.total(F.col("weight"))
    )
    return year_stats.drop(*next_year_columns).join(
        gaps.groupBy(*year_keys).agg(_max_cdf_gap()), year_keys
    )


def _previous_year_columns(year_window: WindowSpec) -> dict[str, Column]:
    return {
        "previous_year": F.lag("entry_year").over(year_window),
        "n_previous": F.lag("n_ticks").over(year_window),
    }


def _max_cdf_gap() -> Column:
    return F.min(F.struct((-F.abs("gap")).alias("gap"), "pl")).alias("widest")
