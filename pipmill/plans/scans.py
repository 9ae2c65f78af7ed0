"""Running aggregates and row numbers over groups of any size.

A window partitioned by run processes the whole run in one task. To avoid that, each group is split
into consecutive chunks. One window runs within each chunk, a second window over per-chunk summaries
computes the prefix aggregate of the preceding chunks, and that prefix is joined back to the rows.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pipmill.keys import Keys
from pipmill.plans.staging import materialize
from pipmill.session import get_chunk_rows

CHUNK_COLUMN = "_chunk"


class RunningAggregate(NamedTuple):
    """Defines how to aggregate rows and merge the partial results of consecutive chunks."""

    value: Column
    fold: Callable[[Column], Column]
    summarize: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    inclusive: bool


def total(value: Column) -> RunningAggregate:
    """Return the running sum of a non-null ``value``, including the current row."""
    return RunningAggregate(
        value,
        fold=F.sum,
        summarize=lambda sort_key: F.sum(value),
        merge=lambda prefix, current: F.zeroifnull(prefix) + current,
        inclusive=True,
    )


def running_max(value: Column, *, inclusive: bool = True) -> RunningAggregate:
    """Return the running maximum of ``value``, including the current row if ``inclusive``."""
    return RunningAggregate(
        value,
        fold=F.max,
        summarize=lambda sort_key: F.max(value),
        merge=F.greatest,
        inclusive=inclusive,
    )


def running_min(value: Column) -> RunningAggregate:
    """Return the running minimum of ``value``, including the current row."""
    return RunningAggregate(
        value,
        fold=F.min,
        summarize=lambda sort_key: F.min(value),
        merge=F.least,
        inclusive=True,
    )


def running_last(value: Column, *, inclusive: bool = True) -> RunningAggregate:
    """Return the last non-null ``value`` so far, including the current row if ``inclusive``."""
    return RunningAggregate(
        value,
        fold=lambda column: F.last(column, ignorenulls=True),
        summarize=lambda sort_key: F.max_by(value, F.when(value.isNotNull(), sort_key)),
        merge=lambda prefix, current: F.coalesce(current, prefix),
        inclusive=inclusive,
    )


def cumulative_window(
    keys: Keys, order_by: Keys, *, inclusive: bool = True
) -> WindowSpec:
    """Return a window over all preceding rows, plus the current row if ``inclusive``."""
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return window.rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)


def chunk_by_sequence(df: DataFrame, sequence_column: str) -> DataFrame:
    """Assign chunks by ranges of an integer column. Its uniqueness per group bounds chunk size."""
    return df.withColumn(
        CHUNK_COLUMN,
        F.expr(f"`{sequence_column}` div {get_chunk_rows(df.sparkSession)}"),
    )


def scan_by_sequence(
    df: DataFrame, keys: Keys, sequence_column: str, **aggregates: RunningAggregate
) -> DataFrame:
    """Add running ``aggregates`` per group, ordered by a sequence number such as ``event_no``."""
    return _scan(
        chunk_by_sequence(df, sequence_column), keys, [sequence_column], aggregates
    )


def scan_sorted(
    df: DataFrame, keys: Keys, order_by: Keys, **aggregates: RunningAggregate
) -> DataFrame:
    """Add running ``aggregates`` per group, ascending by ``order_by``, which must have no ties.

    The chunks are Spark's range partitions. Their boundaries are sampled, so the rows are
    materialized to ensure that both passes see the same boundaries.
    """
    chunked = df.repartitionByRange(*keys, *order_by).withColumn(
        CHUNK_COLUMN, F.spark_partition_id()
    )
    return _scan(materialize(chunked), keys, order_by, aggregates)


def with_row_number(
    df: DataFrame, keys: Keys, order_by: Keys, name: str, start: int = 0
) -> DataFrame:
    """Number each group's rows from ``start``, ascending by ``order_by``."""
    numbered = scan_sorted(df, keys, order_by, **{name: total(F.lit(1))})
    return numbered.withColumn(name, F.col(name) + (start - 1))


def top_k_per_group(
    df: DataFrame, keys: Keys, order_by: list[Column], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with their one-based rank in ``place``.

    Spark pushes a row number limit below the shuffle, so each task shuffles at most ``k`` rows
    per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= k)


def _scan(
    df: DataFrame, keys: Keys, order_by: Keys, aggregates: dict[str, RunningAggregate]
) -> DataFrame:
    chunk_keys = [*keys, CHUNK_COLUMN]
    sort_key = F.col(order_by[0]) if len(order_by) == 1 else F.struct(*order_by)
    chunk_summaries = df.groupBy(*chunk_keys).agg(
        *[agg.summarize(sort_key).alias(name) for name, agg in aggregates.items()]
    )
    prefix_window = cumulative_window(keys, [CHUNK_COLUMN], inclusive=False)
    # A group's first chunk has no prefix, so single-chunk groups add no rows to the join.
    prefixes = chunk_summaries.select(
        *chunk_keys,
        F.count("*").over(prefix_window).alias("_n_earlier"),
        *[
            agg.fold(F.col(name)).over(prefix_window).alias(f"_inherited_{name}")
            for name, agg in aggregates.items()
        ],
    ).filter(F.col("_n_earlier") > 0)
    partial_results = df.withColumns(
        {
            f"_own_{name}": agg.fold(agg.value).over(
                cumulative_window(chunk_keys, order_by, inclusive=agg.inclusive)
            )
            for name, agg in aggregates.items()
        }
    )
    other_columns = [
        name for name in df.columns if name != CHUNK_COLUMN and name not in aggregates
    ]
    return partial_results.join(prefixes, chunk_keys, "left").select(
        *["`" + name.replace("`", "``") + "`" for name in other_columns],
        *[
            agg.merge(F.col(f"_inherited_{name}"), F.col(f"_own_{name}")).alias(name)
            for name, agg in aggregates.items()
        ],
    )
