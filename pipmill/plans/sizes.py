"""Measure group sizes to use a cheap plan for ordinary groups and a skew-safe plan for large ones."""

import math
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pipmill.keys import Keys
from pipmill.plans.joins import lookup_join
from pipmill.plans.staging import materialize, stage_as_parquet
from pipmill.session import get_max_group_rows, get_rows_per_task

Transform = Callable[[DataFrame], DataFrame]


class Sizes(NamedTuple):
    """The row count of the largest group and the total row count, both 0 for an empty table."""

    largest: int
    total: int

    @classmethod
    def of(cls, group_counts: DataFrame, count_column: str) -> "Sizes":
        """Build from a DataFrame with one row per group and the group size in ``count_column``."""
        largest, total = group_counts.agg(
            F.max(count_column), F.sum(count_column)
        ).first()
        return cls(largest or 0, total or 0)


def measure_group_sizes(df: DataFrame, keys: Keys) -> Sizes:
    """Compute the group ``Sizes`` in one pass over the key columns."""
    return Sizes.of(df.groupBy(*keys).count(), "count")


def largest_group(df: DataFrame, keys: Keys) -> int:
    """Return the row count of the largest group, or 0 for an empty table."""
    return measure_group_sizes(df, keys).largest


def repartition_for_sort(df: DataFrame, keys: Keys, n_rows: int) -> DataFrame:
    """Repartition by ``keys`` into enough partitions to sort ``n_rows`` narrow rows.

    Spark sizes tasks by compressed bytes and never exceeds the session's partition count. Highly
    compressible rows take ten times that space in a sort, so partitions are sized by row count.
    """
    spark = df.sparkSession
    if n_rows <= get_rows_per_task(spark):
        return df.repartition(*keys)
    cores = spark.sparkContext.defaultParallelism
    return df.repartition(
        cores * math.ceil(n_rows / (cores * get_rows_per_task(spark))), *keys
    )


def dispatch_by_group_size(
    df: DataFrame,
    keys: Keys,
    ordinary: Transform,
    oversized: Transform,
    size_bound: int | None = None,
) -> DataFrame:
    """Apply ``ordinary`` to groups within the session's row limit and ``oversized`` to the rest.

    The size check reads only the key columns and shuffles only counts. It is skipped if the caller
    supplies a low enough ``size_bound`` from a cheaper table. If any group is oversized, the rows
    are flagged and staged once, and each branch filters on the flag. The staged table is not
    partitioned by the flag, because that would make every write task sort all its rows.
    """
    limit = get_max_group_rows(df.sparkSession)
    if size_bound is not None and size_bound <= limit:
        return ordinary(df)
    oversized_groups = materialize(
        df.groupBy(*keys).count().filter(F.col("count") > limit)
    )
    if oversized_groups.isEmpty():
        return ordinary(df)
    # Staging gives Spark the true table size, so it can broadcast the flags without a shuffle.
    flags = stage_as_parquet(
        oversized_groups.select(*keys, F.lit(1).alias("_oversized"))
    )
    flagged = stage_as_parquet(lookup_join(df, flags, keys, "left"))
    ordinary_result = ordinary(
        flagged.filter(F.isnull("_oversized")).select(*df.columns)
    )
    return ordinary_result.unionByName(
        oversized(flagged.filter("_oversized = 1").select(*df.columns))
    )


def partitioned_lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Keys, sizes: Sizes
) -> DataFrame:
    """Inner-join to a ``lookup_df`` that grows with ``df``, so both sides must be sorted.

    ``sizes`` holds upper bounds for the group sizes of ``df``. Oversized groups are still split.
    """
    if sizes.total <= get_rows_per_task(df.sparkSession):
        return lookup_join(df, lookup_df, keys)

    def sort_merge_join(ordinary: DataFrame) -> DataFrame:
        left, right = (
            repartition_for_sort(side, keys, sizes.total)
            for side in (ordinary, lookup_df)
        )
        return left.join(right.hint("merge"), list(keys))

    return dispatch_by_group_size(
        df,
        keys,
        sort_merge_join,
        lambda skewed_df: lookup_join(skewed_df, lookup_df, keys),
        sizes.largest,
    )
