"""How much of a result is luck: resampled edge ratios and reshuffled drawdowns.

All randomness is derived from the rows' keys, so results depend neither on storage order, nor on
settings, nor on which tasks had to be retried. Runs of every size are resampled as a whole,
although no task holds more than a bounded part of one.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pipmill.functions.statistics import edge_ratio
from pipmill.keys import RUN_ID_KEYS, Keys
from pipmill.operators.drawdowns import summarize_profit_curves, merge_curve_segments
from pipmill.plans import scans
from pipmill.plans.joins import lookup_join
from pipmill.plans.staging import repartition_fixed, materialize
from pipmill.session import get_chunk_rows

# The helpers below travel with their tasks, so that executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# How many values NumPy handles at a time, which bounds the memory of a task.
_MAX_BATCH_ELEMENTS = 2**18

_SEGMENT_SCHEMA = "n_trades bigint, gain double, high double, low double, fall double"


def bootstrap_edge_ratio(
    excursions: DataFrame,
    run: Keys = RUN_ID_KEYS,
    min_orders: int = 20,
    confidence: float = 0.9,
    n_resamples: int = 1000,
    seed: int = 0,
    block_orders: int = 16384,
) -> DataFrame:
    """A bootstrap interval for each run's edge ratio, from its orders' excursions at one horizon.

    A resample draws as many orders as the run has, with replacement. One multinomial draw says how
    many come from each block of ``block_orders``, and each block then draws its own.
    """

    def resample(block: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        mfe = block["mfe"].to_numpy()
        mae = block["mae"].to_numpy()
        run_seed, first, size = (
            block[name][0].as_py() for name in ("seed", "place", "n_observed")
        )
        counts = count_block_draws(run_seed, size, first, block_orders, n_resamples)
        random = np.random.default_rng([run_seed, first, first + len(block)])
        sums = np.empty((2, n_resamples))
        n_batches = min(n_resamples, 1 + counts.sum() // _MAX_BATCH_ELEMENTS)
        for batch in np.array_split(np.arange(n_resamples), n_batches):
            draw = np.repeat(np.arange(len(batch)), counts[batch])
            drawn = random.integers(len(block), size=len(draw))
            sums[:, batch] = [
                np.bincount(draw, values[drawn], len(batch)) for values in (mfe, mae)
            ]
        keys = {name: pa.repeat(block[name][0], n_resamples) for name in run}
        return pa.table(
            {**keys, "draw": np.arange(n_resamples), "mfe": sums[0], "mae": sums[1]}
        )

    ratio = edge_ratio(F.sum("mfe"), F.sum("mae"))
    orders = materialize(excursions.select(*run, "order_no", "mfe", "mae"))
    totals = (
        orders.groupBy(*run)
        .agg(F.count("*").alias("n_observed"), ratio.alias("edge_ratio"))
        .filter(F.col("n_observed") >= min_orders)
    )
    blocks = lookup_join(
        scans.with_row_number(orders, run, ["order_no"], "place"), totals, run
    ).withColumns(
        {
            "block": F.expr(f"place div {block_orders}"),
            "seed": F.shiftrightunsigned(F.xxhash64(F.lit(seed), *run), 1),
        }
    )
    tail = (1 - confidence) / 2
    bounds = F.percentile("ratio", [tail, 1 - tail])
    intervals = (
        repartition_fixed(blocks, [*run, "block"])
        .groupBy(*run, "block")
        .applyInArrow(
            resample, _build_schema(orders, run, "draw bigint, mfe double, mae double")
        )
        .groupBy(*run, "draw")
        .agg(ratio.alias("ratio"))
        .groupBy(*run)
        .agg(bounds[0].alias("ci_low"), bounds[1].alias("ci_high"))
    )
    return totals.join(intervals, list(run))


def count_block_draws(
    seed: int, size: int, first: int, block_size: int, n_resamples: int
) -> np.ndarray:
    """How many of each resample's ``size`` draws fall into the block that starts at ``first``.

    The draws are halved again and again by binomials whose seeds all blocks share. That is exactly
    one multinomial, of which a block works out only its own branch.
    """
    low = 0
    high = size
    counts = np.full(n_resamples, size)
    while high - low > block_size:
        middle = low + (high - low + block_size - 1) // block_size // 2 * block_size
        random = np.random.default_rng([seed, low, high])
        lower = random.binomial(counts, (middle - low) / (high - low))
        if first < middle:
            high, counts = middle, lower
        else:
            low, counts = middle, counts - lower
    return counts


def simulate_drawdowns(
    closings: DataFrame, run: Keys = RUN_ID_KEYS, n_orderings: int = 400, seed: int = 0
) -> DataFrame:
    """Each run's actual deepest fall beside its median and 95% quantile over random orderings.

    An ordering sorts the run's trades by a hash of the trade and the ordering's number. A long run
    is cut into slices by ranges of that hash, and their stretches of the profit curve are joined. A
    run of one slice has the very same orderings, but need not shuffle them.
    """
    chunk = get_chunk_rows(closings.sparkSession)

    def reshuffle_whole(trades: pa.Table) -> pa.Table:
        profits, parts = trades["profit"].to_numpy(), []
        for orderings in _batch_permutations(n_orderings, len(trades)):
            curves = profits[np.argsort(_places(trades, orderings))]
            parts.append(
                _summarize_segments(trades, run, orderings, curves, len(trades))
            )
        return pa.concat_tables(parts)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for trades in filter(len, batches):
            n_slices = trades["n_slices"].to_numpy()
            for orderings in _batch_permutations(n_orderings, len(trades)):
                places = _places(trades, orderings)
                repeated = trades.take(np.tile(np.arange(len(trades)), len(orderings)))
                dealt = {
                    "slice": ((places >> 32) * n_slices >> 31).ravel(),
                    "ordering": orderings.repeat(len(trades)),
                    "place": places.ravel(),
                }
                yield pa.record_batch(
                    {name: repeated[name] for name in (*run, "profit")} | dealt
                )

    def reshuffle_slice(dealt: pa.Table) -> pa.Table:
        dealt = dealt.sort_by([("ordering", "ascending"), ("place", "ascending")])
        orderings, sizes = np.unique(dealt["ordering"].to_numpy(), return_counts=True)
        # Curves are padded to one length with profits of 0, which leave them as they are.
        curves = np.zeros((len(sizes), sizes.max()))
        curves[np.arange(sizes.max()) < sizes[:, None]] = dealt["profit"].to_numpy()
        return _summarize_segments(dealt, run, orderings, curves, sizes)

    trades = materialize(closings.select(*run, "order_no", "event_no", "profit"))
    slices = trades.groupBy(*run).agg(F.ceil(F.count("*") / chunk).alias("n_slices"))
    lots = trades.select(
        *run, "profit", F.xxhash64(F.lit(seed), *run, "order_no").alias("lot")
    )
    sized = materialize(lookup_join(lots, slices, run))
    schema = _build_schema(
        trades, run, f"slice bigint, ordering bigint, {_SEGMENT_SCHEMA}"
    )
    short = repartition_fixed(
        sized.filter("n_slices = 1").withColumn("slice", F.col("n_slices") - 1), run
    )
    long = sized.filter("n_slices > 1").mapInArrow(
        deal,
        _build_schema(
            trades, run, "profit double, slice bigint, ordering bigint, place bigint"
        ),
    )
    batch = F.expr(f"ordering div {max(_MAX_BATCH_ELEMENTS // chunk, 1)}")
    stretches = short.groupBy(*run).applyInArrow(reshuffle_whole, schema)
    stretches = stretches.union(
        long.groupBy(*run, "slice", batch).applyInArrow(reshuffle_slice, schema)
    )
    quantiles = F.percentile("fall", [0.5, 0.95])
    falls = (
        merge_curve_segments(stretches, [*run, "ordering"], ["slice"])
        .groupBy(*run)
        .agg(quantiles[0].alias("fall_p50"), quantiles[1].alias("fall_p95"))
    )
    actual = summarize_profit_curves(trades, run).withColumnRenamed(
        "max_fall", "actual_fall"
    )
    return actual.drop("net_profit").join(falls, list(run))


def _batch_permutations(n_orderings: int, n_trades: int) -> list[np.ndarray]:
    n_batches = min(n_orderings, 1 + n_orderings * n_trades // _MAX_BATCH_ELEMENTS)
    return np.array_split(np.arange(n_orderings), n_batches)


def _places(trades: pa.Table | pa.RecordBatch, orderings: np.ndarray) -> np.ndarray:
    """Each trade's 63-bit sort key in each ordering: that step of SplitMix64, seeded by its lot."""
    steps = (orderings.astype(np.uint64)[:, None] + np.uint64(1)) * np.uint64(
        0x9E3779B97F4A7C15
    )
    keys = trades["lot"].to_numpy().view(np.uint64) + steps
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        keys = (keys ^ keys >> np.uint64(shift)) * np.uint64(factor)
    return (keys >> np.uint64(1)).view(np.int64)


def _summarize_segments(
    group: pa.Table,
    run: Keys,
    orderings: np.ndarray,
    curves: np.ndarray,
    sizes: np.ndarray | int,
) -> pa.Table:
    """Reduce each row of profits to what ``join_stretches`` needs."""
    level = curves.cumsum(axis=1)
    peak = np.maximum.accumulate(level.clip(min=0), axis=1)
    return pa.table(
        {name: pa.repeat(group[name][0], len(orderings)) for name in (*run, "slice")}
        | {
            "ordering": orderings,
            "n_trades": np.full(len(orderings), sizes),
            "gain": level[:, -1].copy(),
            "high": peak.max(axis=1),
            "low": level.min(axis=1),
            "fall": (peak - level).max(axis=1),
        }
    )


def _build_schema(rows: DataFrame, run: Keys, others: str) -> str:
    types = dict(rows.dtypes)
    return ", ".join([*(f"`{name}` {types[name]}" for name in run), others])
